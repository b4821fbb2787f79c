"""Regression tests for the physical plan properties that let jobs scale to large data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from kinmart.operators.fill import fill_tax_ids
from kinmart.operators.identity import new_entries
from kinmart.plans import brands, builders, cleansing, mart_sql
from kinmart.plans.mart import mart_transactions
from kinmart.plans.refresh import Refresh
from kinmart.sources import files
from kinmart.sources.mart import FULL_REFRESH_TABLES, Mart
from kinmart.sources.schemas import CUSTOMERS, RECEIPTS, REGISTRY
from kinmart.sources.staging import open_staging, read_tables
from tests.support import (
    assert_matches_sql,
    collect_plan_metric,
    get_physical_plan,
    session_settings,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "job",
    [
        cleansing.repair_emails,
        cleansing.normalize_phones,
        cleansing.age_bands,
        cleansing.resolve_gender,
    ],
)
def test_cleansing_uses_no_shuffles_or_python_udfs(spark, tiny, job):
    plan = get_physical_plan(job(spark, tiny))
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert "cep" not in plan


def test_fill_attributes_uses_one_shuffle_and_sort(spark, tiny, capsys):
    filled_df = cleansing.fill_attributes(spark, tiny)
    plan = get_physical_plan(filled_df)
    assert count_shuffles(plan) == plan.count("Sort [") == plan.count("Window [") == 1
    filled_df.explain("formatted")
    assert f"Exchange\nInput [{len(filled_df.columns)}]" in capsys.readouterr().out


def test_deduplicate_purchases_pushes_down_date_filter_and_prunes_columns(spark, tiny):
    plan = get_physical_plan(
        builders.deduplicate_purchases(
            *read_tables(spark, tiny, RECEIPTS, REGISTRY), columns=[]
        )
    )
    assert "GreaterThanOrEqual(data,2017-01-01T00:00)" in plan
    assert "struct<transacaoid:string,id:string,data:timestamp_ntz>" in plan
    assert count_shuffles(plan) == 1


def test_id_assignment_reads_only_identity_columns(spark, tiny):
    records, registry = read_tables(spark, tiny, CUSTOMERS, REGISTRY)
    plan = get_physical_plan(new_entries(fill_tax_ids(records), registry))
    assert "telefone" not in plan and "nascimento" not in plan
    assert count_shuffles(plan) == 2


def test_large_registry_join_broadcasts_only_hot_keys(spark, messy, as_if_large):
    plan = get_physical_plan(
        builders.resolve_receipts(*read_tables(spark, messy, RECEIPTS, REGISTRY))
    )
    shuffle_plan, broadcast_plan = plan.split("BroadcastExchange")
    assert "SortMergeJoin" in shuffle_plan and "xxhash64(id" in broadcast_plan


def test_attributes_are_filled_once_despite_id_skew(
    spark, messy, as_if_large, monkeypatch
):
    write_plans = []
    original_write = files.write_parquet
    monkeypatch.setattr(
        files,
        "write_parquet",
        lambda df, path: write_plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    records, registry = read_tables(spark, messy, CUSTOMERS, REGISTRY)
    skewed_df = records.withColumn(
        "id", F.when(F.hash("id") % 3 == 0, "PDV-1").otherwise(F.col("id"))
    )
    plan = get_physical_plan(builders.select_surviving_records(skewed_df, registry))
    assert (
        "BroadcastHashJoin" in plan and "SortMergeJoin" in plan and "lead(" not in plan
    )
    assert sum("lead(nome" in write_plan for write_plan in write_plans) == 1


def get_ancestor_operators(plan: str, line_number: int) -> list[str]:
    """Return the operator names from the given plan line up to the root, inclusive."""
    names, indent = [], float("inf")
    for line in reversed(plan.splitlines()[: line_number + 1]):
        operator_match = re.search(r"[A-Z]\w+", line)
        if operator_match.start() < indent:
            names = [*names, operator_match[0]]
            indent = operator_match.start()
    return names


def test_refresh_joins_do_not_shuffle_saved_registry(
    spark, messy, tmp_path, as_if_large
):
    refresh = Refresh(open_staging(spark, messy))
    mart = Mart(spark, tmp_path)
    refresh.register(mart)
    registry = mart.table(REGISTRY).read()
    for df in [
        *(refresh.build(name, registry) for name in FULL_REFRESH_TABLES),
        new_entries(refresh.records, registry),
    ]:
        plan = get_physical_plan(df)
        scan_line_numbers = [
            n
            for n, line in enumerate(plan.splitlines())
            if f"{REGISTRY}/stored_version" in line
        ]
        paths_to_join = [
            re.match(r".*?\w+Join", " ".join(get_ancestor_operators(plan, number)))[
                0
            ].split()
            for number in scan_line_numbers
        ]
        assert any(path[-1] == "SortMergeJoin" for path in paths_to_join)
        assert not any("Exchange" in path for path in paths_to_join)


def test_transaction_fact_date_range_prunes_year_partitions(spark, tiny, tmp_path):
    period_df = mart_transactions(
        spark, tiny, tmp_path, since=date(2022, 6, 1), until=date(2024, 1, 1)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2022\)[^]]*<= 2023\)",
        get_physical_plan(period_df),
    )
    assert collect_plan_metric(period_df, "numFiles") == [
        len(list(tmp_path.glob("f_transacoes/*/*=202[23]/*.parquet")))
    ]
    assert_matches_sql(
        period_df,
        tiny,
        f"{mart_sql.TRANSACTION_FACT} WHERE data >= '2022-06-01' AND data < '2024-01-01'",
    )


def test_small_transaction_fact_writes_one_file_per_year(spark, tiny, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        mart_transactions(spark, tiny, tmp_path)
    assert {
        len(list(year_dir.glob("*.parquet")))
        for year_dir in tmp_path.glob("f_transacoes/*/*=20*")
    } == {1}


def test_store_names_are_cleaned_only_after_aggregation(spark, tiny, monkeypatch):
    write_plans = []
    original_write = files.write_parquet
    monkeypatch.setattr(
        files,
        "write_parquet",
        lambda df, path: write_plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    brands.unify_store_names(spark, tiny)
    scans = [
        line for plan in write_plans for line in plan.splitlines() if RECEIPTS in line
    ]
    assert scans and all(
        re.search(r"DataFilters: \[isnotnull\(loja#\d+\)\]", scan) for scan in scans
    )
