"""Tests for erasing, merging, splitting and updating mart users against hand-computed results. All data is synthetic."""

import shutil
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kinmart.plans import corrections, reconciliation, steps
from kinmart.plans import mart as jobs
from kinmart.plans.incremental import incremental_customers
from kinmart.sources import schemas, tables
from kinmart.sources.mart import REDIRECTS, SPLITS, Mart
from kinmart.streaming.customers import stream_latest_customers
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    stopping_after,
    table,
    unreadable,
)
from tests.test_identity import key
from tests.test_refresh import (
    ANA,
    BIA,
    MARIA,
    NAMELESS,
    RECORDS,
    REGISTRY,
    collect_mart_tables,
    make_example_staging,
)

TAX_ID = "12345678900"


def add_customer_changes(source, *changes):
    return source.replacing(
        {
            schemas.CUSTOMER_CHANGES: table(
                source.spark, schemas.CUSTOMER_CHANGES, changes
            )
        }
    )


def dump_parquet_contents(folder):
    return "".join(
        str(pq.ParquetFile(file).read().to_pylist())
        for file in Path(folder).rglob("*.parquet")
    )


def test_erasure_is_resumable_complete_and_persists_after_refresh(spark, tmp_path):
    requests = table(
        spark,
        schemas.ERASURE_REQUESTS,
        [{"id": id_} for id_ in ("WIFI-2", "WIFI-2", "APP-5", None)],
    )
    source = make_example_staging(spark).replacing({schemas.ERASURE_REQUESTS: requests})
    mart = Mart(spark, tmp_path)
    jobs.mart_refresh(spark, source, tmp_path)
    jobs.mart_interests(spark, source, tmp_path, trial=True)
    with stopping_after("erasures"):
        corrections.erase_people(spark, source, tmp_path)

    report = {
        name: counts
        for name, *counts in collect_rows(
            corrections.erase_people(spark, source, tmp_path)
        )
    }
    assert report["userid_registry"] == [2, 1, 5, 4] and report["d_interesses"] == [
        2,
        1,
        0,
        0,
    ]
    assert report["f_transacoes"] == [1, 1, 2, 2]
    contents = dump_parquet_contents(tmp_path)
    assert BIA in contents and not any(
        value in contents for value in (ANA, "APP-1", "WIFI-2", "Ana Lima")
    )

    returning_record = (
        "APP-9",
        "111",
        "Ana Lima",
        None,
        None,
        None,
        None,
        None,
        at("2024-01-01"),
    )
    jobs.mart_refresh(
        spark, make_example_staging(spark, [*RECORDS, returning_record]), tmp_path
    )
    assert not any(
        value in str(collect_mart_tables(mart))
        for value in (ANA, "APP-1", "WIFI-2", "APP-9")
    )


def test_versions_from_earlier_runs_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    registry_table = Mart(spark, tmp_path).table(schemas.REGISTRY)
    registry_table.replace(spark.range(1))
    monkeypatch.delitem(tables._made, registry_table.path)
    registry_table.replace(spark.range(2))
    registry_table.replace(spark.range(3))
    registry_table.tidy()
    assert registry_table.leftovers() == [f"{registry_table.path}/stored_version=1"]
    assert sorted(path.name for path in tmp_path.glob("*/*=?")) == [
        "stored_version=1",
        "stored_version=3",
    ]


def test_erasure_purges_all_tables_and_reports_stale_versions(
    spark, tmp_path, monkeypatch
):
    entries = [
        {"id": source_id, "userid": userid} for source_id, userid in REGISTRY.items()
    ]
    overrides = {schemas.REGISTRY: entries, schemas.ERASURE_REQUESTS: [{"id": "APP-1"}]}
    source = make_example_staging(spark).replacing(
        {name: table(spark, name, rows) for name, rows in overrides.items()}
    )
    mart = Mart(spark, tmp_path)
    pii_values = (ANA, "APP-1", "WIFI-2", "Ana Lima", "'id': 2")
    for job in (
        jobs.export_customer_dimension,
        reconciliation.reconcile_transactions,
        stream_latest_customers,
    ):
        job(spark, source, tmp_path)
    steps.snapshot_staging(spark, source, tmp_path, schemas.WIFI_SESSIONS)
    incremental_customers(spark, add_customer_changes(source), tmp_path)
    monkeypatch.setattr(tables, "_made", defaultdict(set))

    with pytest.raises(corrections.IncompleteErasureError) as exc_info:
        corrections.erase_people(spark, source, tmp_path)
    current = "".join(
        dump_parquet_contents(folder)
        for name in mart.table_names()
        for folder in mart.table(name).folders()
    )
    assert (
        BIA in current
        and not any(value in current for value in pii_values)
        and ANA in dump_parquet_contents(tmp_path)
    )
    assert ("d_clientes", 1, 1, 3, 3) in collect_rows(exc_info.value.report)
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    assert {
        erased
        for _, erased, *_ in collect_rows(
            corrections.erase_people(spark, source, tmp_path)
        )
    } == {0}

    returning_records = [
        {"id": id_, "cpf": "111", "nome": "Ana Lima", "batch_no": 1}
        for id_ in ("APP-1", "APP-9")
    ]
    incremental_customers(
        spark, add_customer_changes(source, *returning_records), tmp_path
    )
    reconciliation.reconcile_transactions(spark, source, tmp_path)
    assert not any(value in dump_parquet_contents(tmp_path) for value in pii_values)
    with pytest.raises(RuntimeError, match="cannot be resumed after an erasure"):
        stream_latest_customers(spark, source, tmp_path)


def test_merge_is_resumable_and_redirects_new_ids(spark, tmp_path):
    def make_source(*id_pairs):
        extra_records = [
            (f"APP-{n}", cpf, f"Eva {n}", *[None] * 5, at(f"20{n}-01-01"))
            for n, cpf in id_pairs
        ]
        return make_example_staging(spark, [*RECORDS, *extra_records])

    formatted_tax_id = "123.456.789-00"
    mart = Mart(spark, tmp_path)
    source = make_source((20, TAX_ID), (21, TAX_ID), (22, formatted_tax_id))
    jobs.mart_refresh(spark, source, tmp_path)
    with stopping_after(schemas.REGISTRY):
        corrections.apply_user_merges(spark, source, tmp_path)
    merged_df = corrections.apply_user_merges(spark, source, tmp_path).where(
        "former_users > 1"
    )
    assert_same_rows(merged_df, [(key(TAX_ID), 2, 3, "Eva 22", at("2022-01-01"), 0)])
    assert_same_rows(
        mart.table(REDIRECTS).read(), [(key(formatted_tax_id), key(TAX_ID))]
    )
    assert key(formatted_tax_id) not in str(collect_mart_tables(mart))
    new_entries_df = jobs.assign_user_ids(
        spark, make_source((23, formatted_tax_id)), tmp_path
    ).where("is_new")
    assert_same_rows(new_entries_df, [("APP-23", key(TAX_ID), True)])


def test_split_is_resumable_and_later_jobs_ignore_placeholders(spark, tmp_path):
    def make_placeholder_record(number, email):
        return (
            f"APP-{number}",
            "000",
            f"Eva {number}",
            None,
            None,
            email,
            None,
            None,
            at(f"20{number}-01-01"),
        )

    def make_change(number):
        return dict(
            zip(
                schemas.columns(schemas.CUSTOMERS),
                make_placeholder_record(number, "c@"),
            ),
            batch_no=1,
        )

    valid_record = ("APP-1", TAX_ID, *RECORDS[0][2:])
    source = make_example_staging(
        spark,
        [
            valid_record,
            make_placeholder_record(20, "a@"),
            make_placeholder_record(21, None),
        ],
    )
    mart = Mart(spark, tmp_path)
    incremental_customers(spark, add_customer_changes(source), tmp_path)
    jobs.mart_refresh(spark, source, tmp_path)
    with stopping_after(schemas.REGISTRY):
        corrections.split_placeholder_users(spark, source, tmp_path)
    reassignments = [
        ("APP-20", key("000"), key("a@Eva 20")),
        ("APP-21", key("000"), key("APP-21")),
    ]
    expected = [
        (*reassignments[0], None, "Eva 20", 0),
        (*reassignments[1], None, None, 0),
    ]
    assert_same_rows(
        corrections.split_placeholder_users(spark, source, tmp_path), expected
    )
    assert_same_rows(mart.table(SPLITS).read(), reassignments)
    tables_after_split = collect_mart_tables(mart)
    assert key("000") not in str(tables_after_split) + str(
        collect_rows(mart.table("current_clientes").read())
    )

    assert_same_rows(
        corrections.split_placeholder_users(spark, source, tmp_path), expected
    )
    for name, rows in collect_mart_tables(mart).items():
        assert_same_rows(rows, tables_after_split[name])
    customers_df = incremental_customers(
        spark, add_customer_changes(source, make_change(22)), tmp_path
    ).where("nome LIKE 'Eva%'")
    assert_same_rows(
        customers_df.select("userid", "cpf"),
        [(key("a@Eva 20"), None), (key("c@Eva 22"), None)],
    )
    new_entries_df = jobs.assign_user_ids(
        spark,
        make_example_staging(spark, [make_placeholder_record(23, "d@")]),
        tmp_path,
    ).where("is_new")
    assert_same_rows(new_entries_df, [("APP-23", key("d@Eva 23"), True)])


def test_single_id_batch_skips_most_files_and_matches_full_refresh(spark, tmp_path):
    def make_record(number):
        return (
            f"APP-{number}0000",
            f"{number}",
            "Eva",
            None,
            None,
            f"{number}@",
            None,
            "01001000",
            at("2020-01-01"),
        )

    def list_active_files(mart_dir):
        mart = Mart(spark, mart_dir)
        folders = [
            Path(path)
            for name in mart.table_names()
            for path in mart.table(name).folders()
        ]
        return {
            file.relative_to(mart_dir)
            for path in folders
            for file in path.glob("*.parquet")
        }

    records = [make_record(number) for number in range(300)]
    original_dir = tmp_path / "a"
    copy_dir = tmp_path / "b"
    source = make_example_staging(spark, records)
    incremental_customers(
        spark, add_customer_changes(source), original_dir, partitions=20
    )
    initial_files = list_active_files(shutil.copytree(original_dir, copy_dir))
    record_without_tax_id = (
        "WIFI-1",
        None,
        "Eva",
        None,
        None,
        "7@",
        None,
        None,
        at("2024-01-01"),
    )
    changed_source = add_customer_changes(
        source,
        dict(
            zip(schemas.columns(schemas.CUSTOMERS), record_without_tax_id), batch_no=1
        ),
    )
    incremental_customers(spark, changed_source, original_dir)
    with unreadable(
        copy_dir / file for file in initial_files & list_active_files(original_dir)
    ) as skipped_files:
        updated_df = incremental_customers(spark, changed_source, copy_dir)
    assert len(skipped_files) >= 0.95 * len(initial_files) > 100
    assert_same_rows(
        updated_df,
        collect_rows(
            jobs.mart_customers(
                spark, make_example_staging(spark, [*records, record_without_tax_id])
            )
        ),
    )


def test_incremental_update_is_resumable_and_rebuilds_only_affected_users(
    spark, tmp_path
):
    def make_source(*changes):
        return add_customer_changes(make_example_staging(spark), *changes)

    incremental_customers(spark, make_source(), tmp_path, partitions=1_000)
    # This user's other record had its tax ID and phone filled in from the deleted record.
    source = make_source({"id": "APP-1", "deleted": True, "batch_no": 1}).replacing(
        {schemas.CUSTOMERS: None}
    )
    with stopping_after("d_clientes"):
        incremental_customers(spark, source, tmp_path)
    dimension_df = incremental_customers(spark, source, tmp_path).select(
        "userid", "cpf", "telefone"
    )
    assert_same_rows(
        dimension_df,
        [
            (ANA, None, None),
            (BIA, None, None),
            (NAMELESS, None, None),
            (MARIA, "333", None),
        ],
    )
    latest_dir = Mart(spark, tmp_path).table("d_clientes").folders()[-1]
    assert_same_rows(spark.read.parquet(latest_dir).select("userid"), [(ANA,)])


def test_every_receipt_is_published_or_quarantined(spark, tmp_path, monkeypatch):
    report_df = reconciliation.reconcile_transactions(
        spark, make_example_staging(spark), tmp_path
    )
    expected = [
        ("published", 3, 1100.0),
        ("duplicate", 1, 100.0),
        ("before_cut", 1, 50.0),
        ("unresolved", 1, 50.0),
    ]
    assert_same_rows(report_df.groupBy("outcome").sum("row_count", "amount"), expected)
    quarantine_df = (
        Mart(spark, tmp_path)
        .table(reconciliation.QUARANTINE)
        .read()
        .select("transacaoid", "id")
    )
    assert_same_rows(quarantine_df, [("T1", "APP-8"), ("T2", "APP-1"), ("T3", "APP-5")])

    original_dropped_receipts = reconciliation.dropped_receipts
    monkeypatch.setattr(
        reconciliation,
        "dropped_receipts",
        lambda *args: original_dropped_receipts(*args).where("id != 'APP-5'"),
    )
    with pytest.raises(
        reconciliation.ReconciliationError, match="V1 for month 2020-01-01"
    ):
        reconciliation.reconcile_transactions(
            spark, make_example_staging(spark), tmp_path
        )
