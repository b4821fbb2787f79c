"""Incremental maintenance of the transaction fact table from a stream of receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinmart.operators.rows import ascending
from kinmart.plans import builders
from kinmart.session import get_shuffle_partitions
from kinmart.sources.layouts import partition_by_key_range
from kinmart.sources.mart import Destination, Mart
from kinmart.sources.schemas import LEASES, RECEIPTS, REGISTRY
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, open_staging
from kinmart.streaming.feeds import (
    Trigger,
    start_foreach_batch,
    upsert_first_per_key,
    replay_as_stream,
)

LIVE_FACT = "live_transacoes"


def maintain_transactions(
    receipts: DataFrame,
    leases: DataFrame,
    registry: DataFrame,
    mart: Mart,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert each micro-batch of receipts into the fact table, keyed on ``transacaoid``.

    A version that arrives later but sorts first replaces the existing row. The sort order includes the buyer's
    source id, so the table stores ``id`` in addition to the fact columns.
    """
    layout = partition_by_key_range("transacaoid", get_shuffle_partitions(mart.spark))
    fact_table = mart.keyed_table(LIVE_FACT, "transacaoid", layout=layout)
    tenants_df = materialize(builders.deduplicate_tenants(leases))

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df = builders.with_amount_band(
            builders.with_tenant(
                builders.resolve_receipts(batch_df, registry), tenants_df
            )
        )
        upsert_first_per_key(
            fact_table,
            enriched_df.select(*builders.FACT_COLUMNS, "id"),
            ascending(*builders.RECEIPT_ORDER),
            label,
        )

    return start_foreach_batch(
        receipts, mart, "transactions", upsert_batch, [fact_table], trigger
    )


def read_live_transactions(mart: Mart) -> DataFrame:
    """Read the live fact table, with the same columns as the full-refresh version."""
    return (
        mart.keyed_table(LIVE_FACT, "transacaoid").read().select(*builders.FACT_COLUMNS)
    )


def stream_transactions(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Stream all receipts from ``source`` and return the resulting live fact table."""
    staging = open_staging(spark, source)
    mart = Mart(spark, destination)
    _, leases, registry = staging.tables(RECEIPTS, LEASES, REGISTRY)
    maintain_transactions(
        replay_as_stream(staging, RECEIPTS, mart), leases, registry, mart
    ).awaitTermination()
    return read_live_transactions(mart)
