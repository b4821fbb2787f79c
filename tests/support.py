"""Test helpers for building small inputs and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.operators.rows import literal_table
from kinmart.operators.skew import MIN_HOT_ROWS_CONF
from kinmart.sources import schemas
from kinmart.sources.staging import Staging
from kinmart.sources.tables import StoredTable

# Exercise the large-data code paths on small tables by disabling automatic broadcast joins and splitting hot keys.
LARGE_DATA_SETTINGS = {MIN_HOT_ROWS_CONF: 5, "spark.sql.autoBroadcastJoinThreshold": -1}

at = datetime.fromisoformat


class JobResult(NamedTuple):
    """A job's output columns, collected rows and physical plan."""

    columns: list[str]
    rows: list[tuple]
    plan: str


def run_jobs_concurrently(
    spark: SparkSession, data_dir: str, jobs: Iterable[Callable]
) -> dict[Callable, Future]:
    """Run jobs concurrently, since a small job leaves most cores idle. Each future holds a ``JobResult`` or an exception."""

    def run_job(job: Callable) -> JobResult:
        result_df = job(spark, data_dir)
        return JobResult(
            result_df.columns, collect_rows(result_df), get_physical_plan(result_df)
        )

    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema, filling unspecified columns with null."""
    values = [
        [row.get(column) for column in schemas.columns(table_name)] for row in rows
    ]
    return literal_table(spark, schemas.SCHEMAS[table_name], values)


def make_staging(spark: SparkSession, **tables: Iterable[Mapping]) -> Staging:
    """Build a ``Staging`` from the given rows. Unspecified tables are empty if they are source tables, otherwise absent."""
    rows_by_table = dict.fromkeys(schemas.SOURCE_TABLES, ()) | tables
    return Staging(
        spark,
        lambda name: (
            table(spark, name, rows_by_table[name]) if name in rows_by_table else None
        ),
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results."""
    df = literal_table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance because summation order varies."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            return [repr(v) for v in row if not isinstance(v, float)], [
                v for v in row if isinstance(v, float)
            ]

        return sorted(map(tuple, rows), key=sort_key)

    actual_rows = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(v, rel=1e-9, abs=1e-7, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_duckdb_query(data_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run ``query`` in DuckDB over the Parquet tables in ``data_dir`` and return the cursor."""
    connection = duckdb.connect()
    for table_name in schemas.SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.execute(query)


def assert_matches_sql(
    result: DataFrame | JobResult, data_dir: str, query: str
) -> None:
    """Assert that ``result`` has the columns and rows that DuckDB returns for ``query``."""
    cursor = run_duckdb_query(data_dir, query)
    assert result.columns == [column[0] for column in cursor.description]
    assert_same_rows(
        result.rows if isinstance(result, JobResult) else result, cursor.fetchall()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metric(df: DataFrame, metric_name: str) -> list[int]:
    """Execute ``df`` and return the metric's value for each physical plan node that reports it."""

    def walk_plan(plan) -> Iterator:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from walk_plan(
                plan.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else plan.plan()
            )
        else:
            yield plan
            for i in range(plan.children().size()):
                yield from walk_plan(plan.children().apply(i))

    collect_rows(df)
    node_metrics = (
        node.metrics() for node in walk_plan(df._jdf.queryExecution().executedPlan())
    )
    return [
        metrics.apply(metric_name).value()
        for metrics in node_metrics
        if metrics.contains(metric_name)
    ]


@contextmanager
def stopping_after(table_name: str):
    """Simulate a crash right after the first commit to ``table_name``, and assert that it interrupts the block."""
    original_commit = StoredTable._commit

    def commit_and_crash(self, marker):
        original_commit(self, marker)
        if self.path.endswith(f"/{table_name}"):
            raise InterruptedError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_commit", commit_and_crash)
        yield


@contextmanager
def unreadable(paths: Iterable[Path]):
    """Temporarily corrupt the given files so that the block fails if it reads any of them."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        path.write_bytes(b"x" * len(content))
    yield list(original_contents)
    for path, content in original_contents.items():
        path.write_bytes(content)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
