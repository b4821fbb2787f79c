"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.operators.rows import literal_table

# Column names the operators use internally, added to inputs to test for name collisions.
COLLIDING_COLUMNS = "key row findings found bytes sketch language encoded node component count pos col start end".split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. The output is deterministic for the same arguments."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def add_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with ``num_partitions`` partitions."""
    return literal_table(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def read_test_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a test table as a list of row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))
