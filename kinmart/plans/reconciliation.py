"""Reconcile staged receipts: each must be either in the transaction fact or quarantined with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.bands import nan_to_null
from kinmart.functions.times import timestamp_ntz_literal, month_start
from kinmart.operators.bloom import semi_join_on_key, split_by_possible_duplicate
from kinmart.operators.identity import with_userid, drop_erased
from kinmart.operators.rows import keep_first_per_key, union_all, anti_join
from kinmart.operators.skew import materialize_if_large
from kinmart.plans.builders import RECEIPT_ORDER, receipts_since
from kinmart.plans.defaults import RECEIPTS_SINCE
from kinmart.plans.mart import mart_transactions
from kinmart.sources.mart import ERASURES, Destination, Mart
from kinmart.sources.schemas import RECEIPTS, REGISTRY
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, open_staging

QUARANTINE = "f_transacoes_quarantine"
# Floating-point sums depend on order, so allow this difference relative to the sum of absolute amounts.
_ROUNDING_TOLERANCE = 1e-9


class ReconciliationError(RuntimeError):
    """Raised when the combined totals of the stored fact and quarantine tables don't match staging."""


def dropped_receipts(receipts: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the original rows excluded from the transaction fact, with the first matching reason as ``outcome``.

    Unregistered buyers and duplicate transaction ids are detected from the key columns alone, so few other
    receipts are shuffled.
    """
    timestamp = F.col("data")
    out_of_range = receipts.where(
        timestamp.isNull() | (timestamp < timestamp_ntz_literal(RECEIPTS_SINCE))
    )
    recent = receipts_since(receipts).select(
        "id", "transacaoid", F.struct("*").alias("receipt")
    )
    unregistered_ids = materialize_if_large(
        anti_join(recent.select("id").distinct(), registry, ["id"], null_safe=False)
    )
    unresolved = semi_join_on_key(recent, unregistered_ids, "id").unionByName(
        recent.where(F.isnull("id"))
    )
    possible_duplicates, _ = split_by_possible_duplicate(recent, ["transacaoid"])
    resolved = materialize_if_large(
        with_userid(materialize_if_large(possible_duplicates), registry).select(
            "receipt.*"
        )
    )
    sort_keys = [
        nan_to_null(F.col(name)) if name == "valor" else F.col(name)
        for name in RECEIPT_ORDER
    ]
    duplicates = resolved.exceptAll(
        keep_first_per_key(
            resolved, ["transacaoid"], [key.asc_nulls_last() for key in sort_keys]
        )
    )
    rejections = (
        (out_of_range, F.when(timestamp.isNull(), "undated").otherwise("before_cut")),
        (unresolved.select("receipt.*"), F.lit("unresolved")),
        (
            duplicates,
            F.when(F.isnull("transacaoid"), "no_number").otherwise("duplicate"),
        ),
    )
    return union_all(df.withColumn("outcome", reason) for df, reason in rejections)


def _aggregate_by_outcome(df: DataFrame) -> DataFrame:
    amount = F.coalesce(nan_to_null(F.col("valor")).cast("double"), F.lit(0.0))
    return df.groupBy(
        "empreendimento", month_start(F.col("data")).alias("month"), "outcome"
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(amount).alias("amount"),
        F.sum(F.abs(amount)).alias("turnover"),
    )


def reconcile_transactions(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish the transaction fact and quarantine; return row counts and amounts by venue, month and outcome.

    Totals are computed from the two stored tables, and the job fails if they don't reconcile with staging.
    Receipts of users erased from the mart are neither stored nor counted.
    """
    staging = open_staging(spark, source)
    mart = Mart(spark, destination)
    fact = mart_transactions(spark, staging, mart.path).withColumn(
        "outcome", F.lit("published")
    )
    receipts = staging[RECEIPTS]
    quarantine = mart.table(QUARANTINE)
    erasures = mart.table(ERASURES)
    if erasures.exists():
        receipts = materialize_if_large(drop_erased(receipts, erasures.read(), "id"))
    quarantine.replace(dropped_receipts(receipts, mart.table(REGISTRY).read()))
    staged = receipts.withColumn("outcome", F.lit("staged"))
    dfs = (
        df.select("empreendimento", "data", "valor", "outcome")
        for df in (fact, quarantine.read(), staged)
    )
    totals = materialize(_aggregate_by_outcome(union_all(dfs)))
    is_staged = F.col("outcome") == "staged"
    diffs = {
        name: F.sum(F.when(is_staged, -1).otherwise(1) * F.col(name))
        for name in ("row_count", "amount")
    }
    is_mismatch = (diffs["row_count"] != 0) | (
        F.nanvl(F.abs(diffs["amount"]), F.lit(0.0))
        > _ROUNDING_TOLERANCE * F.sum("turnover")
    )
    if (
        mismatch := totals.groupBy("empreendimento", "month")
        .agg(is_mismatch.alias("is_off"))
        .where("is_off")
        .first()
    ):
        raise ReconciliationError(
            f"the receipts of venue {mismatch.empreendimento} for month {mismatch.month} don't add up"
        )
    return totals.where(~is_staged).drop("turnover")
