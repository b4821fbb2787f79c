"""Test that jobs changing a few customers or receipts shuffle few unaffected rows. All rows are synthetic."""

from pathlib import Path
from typing import NamedTuple

import pytest

from kinmart.plans import corrections, reconciliation
from kinmart.plans import mart as jobs
from kinmart.plans.incremental import (
    CURRENT_RECORDS,
    incremental_customers,
    current_records_store,
)
from kinmart.sources import files, schemas
from kinmart.sources.layouts import partition_by_hash
from kinmart.sources.lookups import IndexedLookupTables, LookupTables
from kinmart.sources.mart import Mart
from kinmart.streaming.feeds import upsert_first_per_key
from tests.support import (
    assert_same_rows,
    collect_plan_metric,
    get_physical_plan,
    collect_rows,
    make_staging,
    stopping_after,
    table,
)
from tests.test_refresh import collect_mart_tables

NUM_PEOPLE = 3_000
LOW_SHUFFLE_THRESHOLD = NUM_PEOPLE // 5


class WriteMetrics(NamedTuple):
    folder: str
    columns: list[str]
    shuffled: int
    plan: str


@pytest.fixture
def writes(as_if_large, monkeypatch):
    """Record metrics for each subsequent Parquet write, including the number of rows shuffled."""
    metrics, original_write = [], files.write_parquet

    def measure_and_write(df, folder, *args):
        probe_df = df.select("*")
        metrics.append(
            WriteMetrics(
                folder,
                df.columns,
                sum(collect_plan_metric(probe_df, "shuffleRecordsWritten")),
                get_physical_plan(probe_df),
            )
        )
        original_write(df, folder, *args)

    monkeypatch.setattr(files, "write_parquet", measure_and_write)
    return metrics


def sum_shuffled_for_column(column, writes):
    return sum(write.shuffled for write in writes if column in write.columns)


def numbered(spark, name, num_rows=NUM_PEOPLE, **column_exprs):
    """Generate an input table from SQL expressions over the row number ``n``. Unspecified columns are null."""
    df = spark.range(num_rows, numPartitions=2).toDF("n")
    dtypes = table(spark, name, []).dtypes
    return df.selectExpr(
        *(
            f"cast({column_exprs.get(column, 'null')} AS {dtype}) AS {column}"
            for column, dtype in dtypes
        )
    )


def make_bulk_staging(spark, cpf_expr="10000000000 + n", **tables):
    """Build staging data with one record and one receipt for each of ``NUM_PEOPLE`` customers."""
    id_expr = "concat('APP-', n)"
    date_expr = "'2020-01-01'"
    records = numbered(
        spark,
        schemas.CUSTOMERS,
        id=id_expr,
        cpf=cpf_expr,
        nome="'Eva'",
        email="concat(n, '@')",
        atualizado=date_expr,
    )
    receipts = numbered(
        spark, schemas.RECEIPTS, transacaoid="n", id=id_expr, data=date_expr, valor="n"
    )
    return make_staging(spark).replacing(
        {schemas.CUSTOMERS: records, schemas.RECEIPTS: receipts, **tables}
    )


def test_batch_touching_every_partition_shuffles_few_existing_rows(
    spark, tmp_path, writes
):
    updates_df = (
        make_bulk_staging(spark)[schemas.CUSTOMERS]
        .where("id LIKE '%77'")
        .replace("Eva", "Ivo", "nome")
    )
    source = make_bulk_staging(
        spark,
        customer_changes=updates_df.selectExpr(
            "*", "1 AS batch_no", "false AS deleted"
        ),
    )
    dimension_df = incremental_customers(spark, source, tmp_path, partitions=2)
    assert_same_rows(
        dimension_df.groupBy("nome").count(), [("Eva", NUM_PEOPLE - 30), ("Ivo", 30)]
    )
    for name in (CURRENT_RECORDS, "d_clientes"):
        _, incremental_write = (
            write for write in writes if f"/{name}/" in write.folder
        )
        assert (
            incremental_write.shuffled
            < Mart(spark, tmp_path).table(name).read().count() / 10
        )
    assert (
        Mart(spark, tmp_path)
        .table(CURRENT_RECORDS)
        .read()
        .where("nome IS NOT NULL")
        .count()
        == NUM_PEOPLE
    )


def test_initial_load_reruns_if_interrupted_before_dimension_write(spark, tmp_path):
    source = make_bulk_staging(
        spark, customer_changes=table(spark, schemas.CUSTOMER_CHANGES, [])
    )
    with stopping_after(CURRENT_RECORDS):
        incremental_customers(spark, source, tmp_path)
    assert incremental_customers(spark, source, tmp_path).count() == NUM_PEOPLE


def test_full_copy_lookup_tables_convert_to_indexes(spark, tmp_path):
    df = spark.range(6).selectExpr(
        "nullif(string(id), '0') AS id", "string(id div 2) AS email"
    )
    full_copy, indexed = (
        lookup_cls(spark, str(tmp_path), ["id", "email"], 4)
        for lookup_cls in (LookupTables, IndexedLookupTables)
    )
    full_copy.table.replace(full_copy.copies(df), "7")
    indexed.convert()
    assert (
        indexed.table.label() == "7"
        and indexed.table.read().dropna(subset="email").count() == 6
    )
    assert_same_rows(
        indexed.having("email", df.where("id = '1'")), [(None, "0"), ("1", "0")]
    )


def test_user_split_rebuilds_only_affected_users_and_matches_full_refresh(
    spark, tmp_path, writes, monkeypatch
):
    source, mart = make_bulk_staging(
        spark, "if(n < 9, '000', string(10000000000 + n))"
    ), Mart(spark, tmp_path)
    # Once its placeholder is removed, APP-1 is filled with APP-50's tax ID and then supplies that user's postcode.
    donor_records = [
        {"id": "APP-1", "cpf": "000", "nome": "Eva", "email": "1@", "cep": "01001000"},
        {"id": "WEB-1", "cpf": "10000000050", "nome": "Eva", "email": "1@"},
    ]
    # After deduplication, receipt 2 belongs to a buyer unaffected by the split and receipt 60 to an affected one.
    duplicate_exprs = {
        "transacaoid": "if(n = 0, 2, 60)",
        "id": "if(n = 0, 'APP-70', 'APP-3')",
        "data": "'2019-01-01'",
    }
    extra_rows = {
        schemas.CUSTOMERS: table(spark, schemas.CUSTOMERS, donor_records),
        schemas.RECEIPTS: numbered(spark, schemas.RECEIPTS, 2, **duplicate_exprs),
    }
    source = source.replacing(
        {name: source[name].unionByName(df) for name, df in extra_rows.items()}
    )
    assert corrections.split_placeholder_users(spark, source, tmp_path).count() == 9
    assert sum_shuffled_for_column("valor", writes) < 1.5 * NUM_PEOPLE
    assert [write for write in writes if "/d_clientes/" in write.folder][
        -1
    ].shuffled < LOW_SHUFFLE_THRESHOLD
    monkeypatch.undo()
    tables_after_split = collect_mart_tables(mart)
    jobs.mart_refresh(spark, source, tmp_path)
    for name, rows in collect_mart_tables(mart).items():
        assert_same_rows(tables_after_split[name], rows)


def test_upsert_shuffles_few_existing_rows_and_limits_file_count(
    spark, tmp_path, writes
):
    target_table = Mart(spark, tmp_path).keyed_table(
        "live", "key", layout=partition_by_hash("key", 2)
    )

    def upsert_batch(keys, version):
        upsert_first_per_key(
            target_table,
            keys.selectExpr("nullif(id, 0) AS key", f"{version} AS version"),
            ["version"],
            str(version),
        )

    upsert_batch(spark.range(NUM_PEOPLE), 2)
    writes.clear()
    upsert_batch(spark.range(-10, 10), 1)
    upsert_batch(spark.range(-20, 20), 3)
    assert sum_shuffled_for_column("version", writes) < LOW_SHUFFLE_THRESHOLD
    assert_same_rows(
        target_table.read().groupBy("version").count(),
        [(1, 20), (2, NUM_PEOPLE - 10), (3, 10)],
    )
    assert all(
        len(list(Path(folder).glob("*.parquet"))) <= 3
        for folder in target_table.folders()
    )


def test_user_merge_rebuilds_only_merged_users(spark, tmp_path, writes):
    source = make_bulk_staging(
        spark, "if(n = 0, '100.000.000-01', string(10000000000 + n))"
    )
    users = corrections.apply_user_merges(spark, source, tmp_path)
    assert_same_rows(
        users.groupBy("id_count", "nome").count(),
        [(1, "Eva", NUM_PEOPLE - 2), (2, "Eva", 1)],
    )
    assert [write for write in writes if "/d_clientes/" in write.folder][
        -1
    ].shuffled < LOW_SHUFFLE_THRESHOLD
    assert sum_shuffled_for_column("merged_userid", writes) < LOW_SHUFFLE_THRESHOLD


def test_erasure_hashes_each_table_once_and_removes_index_entries(
    spark, tmp_path, request
):
    erasure_requests = table(spark, schemas.ERASURE_REQUESTS, [{"id": "APP-7"}])
    source = make_bulk_staging(
        spark,
        erasure_requests=erasure_requests,
        customer_changes=table(spark, schemas.CUSTOMER_CHANGES, []),
    )
    incremental_customers(spark, source, tmp_path)
    jobs.mart_refresh(spark, source, tmp_path)
    writes = request.getfixturevalue("writes")
    assert ("f_transacoes", 1, 1, NUM_PEOPLE - 1, NUM_PEOPLE - 1) in collect_rows(
        corrections.erase_people(spark, source, tmp_path)
    )
    hash_write_columns = [
        write.columns
        for write in writes
        if "/f_transacoes/" in write.plan and "sha2(" in write.plan
    ]
    assert hash_write_columns == [["userid", "count"]]
    assert current_records_store(Mart(spark, tmp_path)).table.read().count() == 4 * (
        NUM_PEOPLE - 1
    )


def test_quarantine_shuffles_few_published_receipts(spark, writes):
    buyer_id_expr = "if(n = 5, 'nobody', string(n % 50))"
    transaction_id_expr = "if(n < 2, null, if(n < 4, 2, n))"
    receipts = numbered(
        spark,
        schemas.RECEIPTS,
        transacaoid=transaction_id_expr,
        id=buyer_id_expr,
        data="'2020-01-01'",
    )
    dropped_df = reconciliation.dropped_receipts(
        receipts, numbered(spark, schemas.REGISTRY, 50, id="n", userid="n")
    )
    expected = [("1", "no_number"), ("3", "duplicate"), ("nobody", "unresolved")]
    assert_same_rows(dropped_df.select("id", "outcome"), expected)
    full_rows_shuffled = sum_shuffled_for_column(
        "receipt", writes
    ) + sum_shuffled_for_column("valor", writes)
    assert (
        full_rows_shuffled
        + sum(collect_plan_metric(dropped_df, "shuffleRecordsWritten"))
        < LOW_SHUFFLE_THRESHOLD
    )
