"""Streaming sources for the staging tables, and helpers shared by the streaming jobs.

Late data must never be dropped, so no job uses a watermark, and without one Spark's state store would grow
unbounded. Instead, each micro-batch is merged into stored tables using the same skew-safe operators as the
batch jobs. The tables are partitioned, so a micro-batch reads only the partitions its rows map to, however
late they arrive, and rewrites only those it changes. A running job vacuums the old versions it wrote.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinmart.operators.bloom import split_by_possible_match, split_by_possible_duplicate
from kinmart.operators.rows import keep_first_per_key, anti_join
from kinmart.sources import schemas, scratch
from kinmart.sources.mart import REPLAY_FOLDER, Mart
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Staging
from kinmart.sources.tables import KeyedTable, StoredTable

# Keyword arguments for ``DataStreamWriter.trigger``. None processes all available data and then stops.
Trigger = Mapping[str, str | bool] | None

REPLAY_BATCHES = 3
# A reader's snapshot of a live table stays valid for this many micro-batches before its files may be vacuumed.
RETAINED_VERSIONS = 10


def read_file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a staging table as a stream from the Parquet files that arrive in ``folder``."""
    # By default, Spark would ignore a late file more than a week older than the newest one.
    reader = spark.readStream.schema(schemas.SCHEMAS[table]).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_as_stream(
    staging: Staging, table: str, mart: Mart, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a staging table as roughly ``num_batches`` micro-batches to backfill a streaming job.

    The table is snapshotted in the mart, so a restart sees the same files even if staging changes. An erasure
    rewrites the snapshot, making it impossible to tell which rows were processed, so resuming then raises an error.
    """
    snapshot = mart.table(f"{REPLAY_FOLDER}/{table}")
    if snapshot.label() is not None:
        raise RuntimeError(
            f"the backfill from {table} cannot be resumed after an erasure"
        )
    if not snapshot.exists():
        df = staging[table].select(schemas.columns(table))
        snapshot.replace(df, rows_per_file=ceil(df.count() / num_batches))
    files_per_batch = max(1, len(snapshot.read().inputFiles()) // num_batches)
    return read_file_stream(
        staging.spark, table, snapshot.folders()[0], files_per_batch
    )


def start_foreach_batch(
    stream: DataFrame,
    mart: Mart,
    name: str,
    merge_fn: Callable[[DataFrame, str], None],
    tables: Sequence[StoredTable],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that calls ``merge_fn`` with each micro-batch and a label for its writes to ``tables``.

    The checkpoint is kept in the mart. A batch retried after a restart has the same label, so writes are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.short_lived(mart.spark):
            merge_fn(batch_df, f"{name} {batch_id}")
        for table in tables:
            table.tidy(RETAINED_VERSIONS)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{mart.path}/_progress/{name}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def upsert_first_per_key(
    table: KeyedTable, incoming_df: DataFrame, order_by: Sequence[Column], label: str
) -> None:
    """Upsert into ``table``, keeping the first row per key by ``order_by`` across existing and incoming rows.

    Only rows with potentially duplicate keys are compared. The remaining existing rows are not shuffled.
    """
    incoming_df = materialize(incoming_df)
    existing_df = table.read(default=incoming_df.limit(0), near=incoming_df)
    if table.exists():
        existing_df, _ = split_by_possible_match(existing_df, incoming_df, table.key)
    candidates_df = existing_df.withColumn("_new", F.lit(False)).unionByName(
        incoming_df.withColumn("_new", F.lit(True))
    )
    possible_duplicates_df, unique_df = split_by_possible_duplicate(
        candidates_df, table.key
    )
    deduped_new_df = materialize(
        keep_first_per_key(
            possible_duplicates_df, table.key, [*order_by, F.asc("_new")]
        )
        .where("_new")
        .drop("_new")
    )
    upserts_df = (
        deduped_new_df
        if unique_df is None
        else deduped_new_df.unionByName(unique_df.where("_new").drop("_new"))
    )
    replaced_keys_df = deduped_new_df.select(table.key)
    table.update(
        lambda df: anti_join(df, replaced_keys_df, table.key).unionByName(upserts_df),
        upserts_df,
        label,
        replaced_keys_df,
    )
