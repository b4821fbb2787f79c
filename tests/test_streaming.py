"""Tests for streaming jobs with late data, restarts and replayed batches. All data is synthetic."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kinmart.sources import schemas
from kinmart.sources.mart import Mart
from kinmart.sources.tables import StoredTable
from kinmart.streaming import customers, receipts, results_sql, wifi
from kinmart.streaming.feeds import read_file_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    run_duckdb_query,
    collect_rows,
    table,
    unreadable,
)


class FileFeed:
    """File streaming source for one table, backed by a folder that tests append Parquet files to."""

    def __init__(self, spark, base_path, name):
        self.spark = spark
        self.name = name
        self.path = str(base_path / name)
        self.deliver()

    def deliver(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )

    def stream(self):
        return read_file_stream(self.spark, self.name, self.path)


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, tmp_path / "mart")


@pytest.fixture
def registry(spark):
    return table(
        spark,
        schemas.REGISTRY,
        [{"id": source_id, "userid": "u"} for source_id in ("WIFI-1", "WIFI-2")],
    )


def test_late_session_merges_two_visits(spark, tmp_path, mart, registry):
    def make_session(account_id, started, closed=None):
        return {
            "id": account_id,
            "empreendimento": "V",
            "started": to_ts(started),
            "closed": closed and to_ts(closed),
        }

    def to_ts(time_of_day):
        return at(f"2024-05-01 {time_of_day}")

    def run_batch(*sessions):
        feed.deliver(*sessions)
        wifi.maintain_visits(feed.stream(), registry, mart).awaitTermination()
        return (
            wifi.get_visit_table(mart)
            .read()
            .select("visit_start", "visit_end", "sessions")
        )

    feed = FileFeed(spark, tmp_path, schemas.WIFI_SESSIONS)
    initial_df = run_batch(
        make_session(1, "10:00", "10:10"),
        make_session(2, "10:40", "10:00"),
        make_session(1, "15:00"),
    )
    afternoon_visit = (to_ts("15:00"), to_ts("15:00"), 1)
    assert_same_rows(
        initial_df,
        [
            (to_ts("10:00"), to_ts("10:10"), 1),
            (to_ts("10:40"), to_ts("10:40"), 1),
            afternoon_visit,
        ],
    )
    merged_df = run_batch(
        make_session(2, "09:50", "10:10:00.000001"), make_session(1, "15:00")
    )
    assert_same_rows(merged_df, [(to_ts("09:50"), to_ts("10:40"), 3), afternoon_visit])


def test_later_receipt_version_replaces_existing_only_if_it_sorts_first(
    spark, tmp_path, mart, registry
):
    def make_receipt(transaction_id, day):
        return {
            "transacaoid": transaction_id,
            "id": "WIFI-1",
            "data": at(f"2024-05-0{day}"),
        }

    feed = FileFeed(spark, tmp_path, schemas.RECEIPTS)
    leases_df = table(spark, schemas.LEASES, [])
    for batch in (
        [make_receipt(txn_id, 2) for txn_id in ("A", "B", None)],
        [make_receipt("A", 1), make_receipt("B", 3), make_receipt(None, 1)],
    ):
        feed.deliver(*batch)
        receipts.maintain_transactions(
            feed.stream(), leases_df, registry, mart
        ).awaitTermination()
    expected = [
        ("A", at("2024-05-01")),
        ("B", at("2024-05-02")),
        (None, at("2024-05-01")),
    ]
    assert_same_rows(
        receipts.read_live_transactions(mart).select("transacaoid", "data"), expected
    )


def test_pending_signups_persist_across_restarts(spark, tmp_path, mart):
    signup_feed = FileFeed(spark, tmp_path, schemas.SIGNUPS)
    registry_feed = FileFeed(spark, tmp_path, schemas.REGISTRY)

    def run_and_read_statuses():
        customers.maintain_signups(
            signup_feed.stream(), registry_feed.stream(), mart
        ).awaitTermination()
        return customers.read_signups_with_status(mart).select("id", "userid", "status")

    signup_feed.deliver({"id": "A"}, {"id": "A"}, {"id": None})
    assert_same_rows(
        run_and_read_statuses(),
        [("A", None, "waiting")] * 2 + [(None, None, "rejected")],
    )
    registry_feed.deliver({"id": "A", "userid": "u"})
    assert_same_rows(
        run_and_read_statuses(),
        [("A", "u", "released")] * 2 + [(None, None, "rejected")],
    )


def test_registry_keeps_first_assigned_user_id(spark, tmp_path, mart):
    feed = FileFeed(spark, tmp_path, schemas.CUSTOMERS)
    for batch in (
        [{"id": "A", "cpf": "1"}, {"id": "B"}],
        [{"id": "A", "cpf": "2"}, {"id": "B", "email": "b@"}],
    ):
        feed.deliver(*batch)
        customers.maintain_registry(feed.stream(), mart).awaitTermination()
    expected = [
        (source_id, hashlib.sha256(key).hexdigest()[:20])
        for source_id, key in (("A", b"1"), ("B", b"B"))
    ]
    assert_same_rows(mart.table(schemas.REGISTRY).read(), expected)


def test_streamed_user_ids_come_from_registry_or_source_record_hashes(spark, messy):
    existing_ids = dict(
        run_duckdb_query(messy, "SELECT id, userid FROM userid_registry").fetchall()
    )
    statement = """SELECT id, substr(sha256(coalesce(cpf, email || nome, id)), 1, 20) FROM stg_clientes
        WHERE id IS NOT NULL AND coalesce(email, cpf) IS NOT NULL"""
    candidates = defaultdict(set)
    for source_id, candidate in run_duckdb_query(messy, statement).fetchall():
        candidates[source_id].add(candidate)
    result = collect_rows(customers.stream_assign_user_ids(spark, messy))
    assert sorted(source_id for source_id, _, _ in result) == sorted(
        existing_ids.keys() | candidates.keys()
    )
    for source_id, user_id, is_new in result:
        assert is_new == (source_id not in existing_ids)
        assert user_id in (
            candidates[source_id] if is_new else {existing_ids[source_id]}
        )


@pytest.mark.parametrize(
    "job, statement, stop_after",
    [
        (
            customers.stream_latest_customers,
            results_sql.LATEST_CUSTOMER_RECORDS,
            "live_clientes",
        ),
        (
            customers.stream_waiting_signups,
            results_sql.SIGNUPS_BY_STATUS,
            "live_cadastros",
        ),
        (
            receipts.stream_transactions,
            results_sql.MAINTAINED_TRANSACTIONS,
            "live_transacoes",
        ),
        (wifi.stream_wifi_traffic, results_sql.HOURLY_TRAFFIC, "live_wifi_traffic"),
        (wifi.stream_wifi_visits, results_sql.SESSIONIZED_VISITS, "live_wifi_visits"),
    ],
    ids=["customers", "signups", "transactions", "traffic", "visits"],
)
def test_replay_after_mid_batch_failure_is_idempotent(
    spark, messy, tmp_path, monkeypatch, job, statement, stop_after
):
    original_commit = StoredTable._commit

    def commit_then_fail(self, version):
        original_commit(self, version)
        if self.path.endswith(stop_after) and version.label.endswith(" 1"):
            raise InterruptedError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "_commit", commit_then_fail)
        job(spark, messy, tmp_path)
    assert_matches_sql(job(spark, messy, tmp_path), messy, statement)


@pytest.mark.parametrize("maintain", [wifi.maintain_traffic, wifi.maintain_visits])
def test_late_session_does_not_scan_unaffected_partitions(
    spark, tmp_path, mart, registry, maintain
):
    def run_batch(*start_times):
        feed.deliver(
            *(
                {"id": 1, "empreendimento": "V", "started": at(f"2024-{start}")}
                for start in start_times
            )
        )
        maintain(feed.stream(), registry, mart).awaitTermination()

    feed = FileFeed(spark, tmp_path, schemas.WIFI_SESSIONS)
    is_traffic = maintain is wifi.maintain_traffic
    run_batch(*(f"{month:02d}-02" for month in range(1, 13)))
    patterns = [
        "live_*/*/*=20240[1-7]",
        "*_sessions/*/*=202409",
        "*_sessions/*/*=20241[01]",
    ]
    with unreadable(
        file
        for pattern in patterns
        for file in Path(mart.path).glob(f"{pattern}/*.parquet")
    ) as unreadable_files:
        run_batch("08-02 00:20", "12-03")
    assert len(unreadable_files) == (10 if is_traffic else 17)
    output_table = (
        wifi.get_traffic_table(mart) if is_traffic else wifi.get_visit_table(mart)
    )
    assert_same_rows(output_table.read().groupBy("sessions").count(), [(1, 12), (2, 1)])
