"""Tests that stored tables tolerate interrupted writes and detect corruption. The corrupt files are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinmart.operators.rows import literal_table
from kinmart.sources import files, scratch
from kinmart.sources.layouts import Layout, partition_by_month, bucket_by_key
from kinmart.sources.lookups import LookupTables
from kinmart.sources.tables import CorruptTableError, KeyedTable, StoredTable
from tests.support import (
    assert_same_rows,
    at,
    collect_plan_metric,
    get_physical_plan,
    session_settings,
)

KEY_LENGTH_LAYOUT = Layout("key", "length({0})")
LAYOUTS = {
    "plain": Layout(),
    "partitions": KEY_LENGTH_LAYOUT,
    "buckets": bucket_by_key("key", 3),
}


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, "key string, value int", rows)


@pytest.fixture(params=LAYOUTS)
def table(spark, tmp_path, request, as_if_large):
    return KeyedTable(
        spark, str(tmp_path / "someone's table"), ["key"], LAYOUTS[request.param]
    )


def test_reading_missing_table_returns_default_or_raises(table, pairs):
    assert not table.exists()
    assert_same_rows(table.read(default=pairs()), [])
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_overwritten_from_its_own_snapshot(table, pairs):
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])
    table.replace(pairs())
    assert_same_rows(table.read(), [])


def test_failed_write_is_not_visible_to_readers(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    key = F.when(F.col("id") == 3, F.raise_error("stop")).otherwise("b")
    failing_df = spark.range(4, numPartitions=4).select(key, "id")
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("key", "value"))
    pairs(("uncommitted", 0)).write.parquet(f"{table.path}/stored_version=9")
    assert_same_rows(table.read(), [("a", 1)])
    table.append(pairs(("c", 3)))
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])


@pytest.mark.parametrize(
    "damage", ["cut file", "garbled file", "garbled commit", "foreign file"]
)
def test_corrupt_table_raises_instead_of_reading_as_empty(spark, table, pairs, damage):
    table.replace(pairs(("a", 1)))
    data_file = next(Path(table.folders()[0]).glob("*.parquet"))
    target_file, content = {
        "cut file": (data_file, b""),
        "garbled file": (data_file, b"x" * data_file.stat().st_size),
        "garbled commit": (next(Path(table.path).glob("*.json")), b"{"),
        "foreign file": (Path(table.path) / "part-0.parquet", data_file.read_bytes()),
    }[damage]
    target_file.write_bytes(content)
    error, message = (
        (Exception, "FAILED_READ_FILE")
        if damage == "garbled file"
        else (CorruptTableError, None)
    )
    with session_settings(
        spark, {"spark.sql.files.ignoreCorruptFiles": True}
    ), pytest.raises(error, match=message):
        table.read(default=pairs()).collect()


def test_write_with_repeated_label_is_skipped(table, pairs):
    for value in (1, 2):
        table.replace(pairs(("a", value)), "first")
    for value in (3, 4):
        table.append(pairs(("b", value)), "second")
    for value in (5, 6):
        table.upsert(pairs(("c", value)), "third")
    assert table.label() == "third"
    assert_same_rows(table.read(), [("a", 1), ("b", 3), ("c", 5)])


def test_upsert_inserts_updates_and_deletes_rows(table, pairs):
    table.upsert(pairs(("a", 1), ("bb", 1), (None, 1)))
    table.upsert(pairs(("bb", 2), ("c", 2), (None, 2)))
    table.upsert(
        pairs(("ddd", 3)), replacing=pairs(("a", 3), ("c", 3), ("ddd", 3)).select("key")
    )
    table.append(pairs(("c", 4)))
    expected = [("bb", 2), ("c", 4), ("ddd", 3), (None, 2)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.spark.read.parquet(*table.folders()), expected)
    assert not any(
        operator in get_physical_plan(table.read())
        for operator in ("Join", "Union", "Exchange")
    )
    assert table.spark.catalog.listTables() == []


def test_append_to_bucketed_table_shuffles_only_new_rows(
    spark, tmp_path, pairs, as_if_large, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), LAYOUTS["buckets"])
    shuffled_row_counts = []
    table.replace(pairs(*((str(n), n) for n in range(100))))

    def fake_write_buckets(df, folder, key, buckets):
        shuffled_row_counts.extend(
            collect_plan_metric(df.repartition(buckets, key), "shuffleRecordsWritten")
        )

    monkeypatch.setattr("kinmart.sources.tables.write_buckets", fake_write_buckets)
    table.append(pairs(("new", 0)))
    assert shuffled_row_counts == [1]


def test_scratch_files_are_written_to_shared_checkpoint_folder(spark):
    checkpoint_folder = scratch.get_checkpoint_folder(spark).removeprefix("file:")
    assert checkpoint_folder == spark.conf.get(
        "spark.checkpoint.dir", checkpoint_folder
    )
    assert all(
        checkpoint_folder in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scope_deletes_only_its_own_scratch_files(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        temp_file = scratch.materialize(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file)
    assert retained_df.count() == 3


def test_upserts_rewrite_only_affected_partitions_and_keep_storage_bounded(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_LENGTH_LAYOUT)
    table.upsert(pairs(("untouched", 0), *((f"{n:04d}", n) for n in range(5_000))))
    (unaffected_folder,), file_counts = (
        folder for folder in table.folders() if folder.endswith("=9")
    ), set()
    for batch_id in range(12):
        table.upsert(
            pairs(("0000", batch_id)),
            str(batch_id),
            replacing=pairs((f"{batch_id + 1:04d}", None)),
        )
        table.tidy(versions=2)
        file_counts.add(len([*tmp_path.rglob("*.parquet"), *tmp_path.glob("*.json")]))
    assert (
        unaffected_folder in table.folders()
        and len(table.folders()) == 2
        and file_counts == {5}
    )
    assert_same_rows(
        table.read(),
        [("untouched", 0), ("0000", 11), *((f"{n:04d}", n) for n in range(13, 5_000))],
    )


def test_appends_prunes_and_overwrites_by_partition(
    spark, tmp_path, pairs, either_size
):
    StoredTable(spark, str(tmp_path)).replace(pairs(("a", 0), ("bb", 0)))
    StoredTable(spark, str(tmp_path), KEY_LENGTH_LAYOUT).arrange()
    table = StoredTable(spark, str(tmp_path))
    for rows in ([("c", 1)], [], [("c", 1)], [("dd", 2)]):
        table.append(pairs(*rows))
    pruned_df = table.read(near=scratch.materialize(pairs(("z", 9))))
    assert (
        "dynamicpruning" in get_physical_plan(pruned_df)
        and collect_plan_metric(pruned_df, "numPartitions")[0] == 1
    )
    assert_same_rows(pruned_df, [("a", 0), ("c", 1), ("c", 1)])
    table.update(lambda existing_df: existing_df.limit(0), pairs(("zz", 9)))
    assert_same_rows(table.read(), [("a", 0), ("c", 1), ("c", 1)])
    assert len(table.folders()) == 1


@pytest.mark.parametrize(
    "since, until, months",
    [
        ("2024-01-01", "2024-02-01", 1),
        ("2023-12-31 12:00", None, 3),
        (None, "2024-01-01 00:00:00.000001", 4),
    ],
)
def test_time_range_read_prunes_partitions(spark, tmp_path, since, until, months):
    times = list(
        map(
            at,
            [
                "1999-05-05",
                "2023-12-31",
                "2024-01-01",
                "2024-01-31 23:59:59.999999",
                "2024-02-01",
            ],
        )
    )
    table = StoredTable(spark, str(tmp_path), partition_by_month("time"))
    table.replace(
        literal_table(spark, "time timestamp_ntz", [(time,) for time in (*times, None)])
    )
    filtered_df = table.between("time", since, until)
    assert collect_plan_metric(filtered_df, "numFiles") == [months]
    assert_same_rows(
        filtered_df,
        [
            (t,)
            for t in times
            if at(since or "0001-01-01") <= t < at(until or "9999-01-01")
        ],
    )


def test_lookup_tables_find_rows_by_each_key_in_one_partition(spark, tmp_path):
    def make_people_df(*rows):
        return scratch.materialize(
            literal_table(spark, "id string, email string", rows)
        )

    rows = [*((f"{n}", f"{n // 2}") for n in range(40)), (None, "7"), ("7", None)]
    lookup_tables = LookupTables(spark, str(tmp_path), ["id", "email"], partitions=4)
    lookup_tables.table.replace(lookup_tables.copies(make_people_df(*rows)))
    email_matches_df = lookup_tables.having(
        "email", make_people_df(("1", "7"), ("2", None))
    )
    assert (
        collect_plan_metric(email_matches_df, "numFiles")[0] == 1
        and len(lookup_tables.table.folders()) == 8
    )
    assert_same_rows(email_matches_df, [("14", "7"), ("15", "7"), (None, "7")])
    lookup_tables.exchange(
        going=make_people_df(("7", "3"), (None, "7")), coming=make_people_df(("7", "7"))
    )
    assert_same_rows(
        lookup_tables.having("id", make_people_df(("7", "1"))),
        [("7", None), ("7", "7")],
    )
    assert_same_rows(
        lookup_tables.read(), {*rows, ("7", "7")} - {("7", "3"), (None, "7")}
    )
