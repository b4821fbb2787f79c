"""Bucketed Parquet folders, which can be joined on the bucket key without a shuffle.

Spark only gets bucketing metadata from a catalog, so the folder is registered as a uniquely named external table while
it is written or opened. The session's built-in catalog is sufficient, and dropping an external table keeps its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinmart.sources import files


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"kinmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write ``df`` to a new folder, bucketed by ``key`` with one sorted file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
        .options(**files.WRITE_OPTIONS)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(spark, folder)
        )


def read_buckets(
    spark: SparkSession, folder: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by :func:`write_buckets` with the same ``key`` and ``num_buckets``."""
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    options = ", ".join(
        f"{option} '{value}'" for option, value in files.READ_OPTIONS.items()
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS ({options})"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
