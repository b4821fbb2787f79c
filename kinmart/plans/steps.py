"""Refresh steps exposed as standalone jobs, for tracing the lineage of a row or value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.bands import amount_band, amount_band_rank, nan_to_null
from kinmart.functions.ids import candidate_userid
from kinmart.operators.bloom import screened_lookup
from kinmart.operators.cleansing import (
    normalize_gender,
    with_gender_override,
    with_inferred_gender,
)
from kinmart.operators.fill import spread_attributes, with_contact_key
from kinmart.operators.identity import (
    is_identifiable,
    latest_records,
    latest_record_order,
    with_userid,
)
from kinmart.operators.ordered import following, previous
from kinmart.operators.rows import ascending, keep_first_per_key
from kinmart.operators.sampling import uniform_sample
from kinmart.operators.skew import materialize_if_large, salted_join
from kinmart.plans import builders
from kinmart.plans.defaults import SAMPLE_SIZE, SEED
from kinmart.plans.refresh import upsert_crosswalk
from kinmart.sources.mart import Destination, Mart
from kinmart.sources.schemas import (
    CROSSWALK,
    CUSTOMERS,
    FIRST_NAMES,
    LEASES,
    RECEIPTS,
    REGISTRY,
)
from kinmart.sources.staging import Source, open_staging, read_table, read_tables


def staged_rows(
    spark: SparkSession, source: Source, table: str = CUSTOMERS
) -> DataFrame:
    """Read a staging table as a refresh does, validating its required columns."""
    return read_table(spark, source, table)


def distinct_rows(
    spark: SparkSession, source: Source, table: str = CUSTOMERS
) -> DataFrame:
    """Read a staging table and drop exact duplicate rows."""
    return read_table(spark, source, table).distinct()


def sample_rows(
    spark: SparkSession,
    source: Source,
    table: str = CUSTOMERS,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of a staging table."""
    return uniform_sample(read_table(spark, source, table), size, seed)


def snapshot_staging(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    table: str = CUSTOMERS,
) -> DataFrame:
    """Overwrite and return the destination's snapshot of a staging table, to preserve a refresh's input."""
    snapshot = Mart(spark, destination).table(table)
    snapshot.replace(read_table(spark, source, table))
    return snapshot.read()


def adopt_registry(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Initialize the destination's registry from the source if it is missing, then read it back."""
    mart = Mart(spark, destination)
    mart.adopt(open_staging(spark, source), [REGISTRY])
    return mart.table(REGISTRY).read()


def sync_crosswalk(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Upsert the current registry into the crosswalk without registering new ids."""
    mart = Mart(spark, destination)
    mart.adopt(open_staging(spark, source))
    upsert_crosswalk(mart.table(CROSSWALK), mart.table(REGISTRY).read())
    return mart.table(CROSSWALK).read()


def fill_backward(spark: SparkSession, source: Source) -> DataFrame:
    """Backward-fill missing customer attributes from later records with the same tax id."""
    return spread_attributes(read_table(spark, source, CUSTOMERS), donors=[following])


def fill_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill missing customer attributes within each tax id, giving a point-in-time view."""
    return spread_attributes(read_table(spark, source, CUSTOMERS), donors=[previous])


def identifiable_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer records that have an email address or a tax id."""
    return read_table(spark, source, CUSTOMERS).where(is_identifiable())


def recent_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer records updated after the dimension's cutoff date."""
    return read_table(spark, source, CUSTOMERS).where(builders.is_recent())


def records_by_recency(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer records in the dimension's deduplication order, newest first."""
    # Sorting by partition id last distributes duplicate rows across tasks to avoid skew.
    return read_table(spark, source, CUSTOMERS).orderBy(
        *latest_record_order(), F.spark_partition_id()
    )


def unregistered_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer records whose source id is not yet in the registry."""
    records, registry = read_tables(spark, source, CUSTOMERS, REGISTRY)
    return screened_lookup(
        records.where(F.col("id").isNotNull()),
        registry.select("id"),
        ["id"],
        "left_anti",
    )


def own_candidate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each customer record's candidate user id without filling values from other records."""
    records = with_contact_key(read_table(spark, source, CUSTOMERS)).select(
        "id", "cpf", "nomeemail"
    )
    return records.withColumn(
        "userid", candidate_userid(F.col("cpf"), F.col("nomeemail"), F.col("id"))
    )


def latest_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest raw record for each registered user."""
    return latest_records(with_userid(*read_tables(spark, source, CUSTOMERS, REGISTRY)))


def guessed_genders(spark: SparkSession, source: Source) -> DataFrame:
    """Infer missing genders from first names, with no other cleansing."""
    records, first_names = read_tables(spark, source, CUSTOMERS, FIRST_NAMES)
    inferred = with_inferred_gender(records, first_names, "guess")
    return inferred.select("id", "nome", F.coalesce("genero", "guess").alias("genero"))


def forced_genders(spark: SparkSession, source: Source) -> DataFrame:
    """Apply name-based overrides to stored genders, with no other cleansing."""
    records, first_names = read_tables(spark, source, CUSTOMERS, FIRST_NAMES)
    overridden = with_gender_override(records, first_names, "forced")
    return overridden.select(
        "id", "nome", F.coalesce("forced", "genero").alias("genero")
    )


def stated_genders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's gender, both raw and normalized to one of the dimension's three values."""
    raw_gender = F.col("genero")
    records = read_table(spark, source, CUSTOMERS)
    return records.select(
        "id",
        raw_gender.alias("genero_raw"),
        normalize_gender(raw_gender).alias("genero"),
    )


def recent_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return receipts on or after the fact's cutoff date, with NaN amounts converted to null."""
    return builders.prepare_receipts(read_table(spark, source, RECEIPTS))


def rekeyed_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return recent receipts whose source id is registered, with the resolved user id."""
    return builders.resolve_receipts(*read_tables(spark, source, RECEIPTS, REGISTRY))


def receipts_with_leases(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join recent receipts to all matching lease rows, using null-safe equality.

    The date filter and lease column pruning are pushed down to the source. If the lease table is too large
    to broadcast, hot keys are salted to distribute their receipts across all tasks.
    """
    receipts, leases = read_tables(spark, source, RECEIPTS, LEASES)
    recent = builders.prepare_receipts(receipts)
    lease_lookup = materialize_if_large(builders.rename_lease_columns(leases))
    joined = salted_join(
        recent, lease_lookup, builders.LEASE_KEY, "left", null_safe=True
    )
    return joined.select(*recent.columns, *builders.TENANT_COLUMNS)


def first_receipt_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest version of each receipt, without filtering by buyer or date."""
    receipts = read_table(spark, source, RECEIPTS).withColumn(
        "valor", nan_to_null(F.col("valor"))
    )
    return keep_first_per_key(
        receipts, ["transacaoid"], ascending(*builders.RECEIPT_ORDER)
    )


def receipt_amount_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return each receipt's amount and amount band."""
    amount = F.col("valor")
    return read_table(spark, source, RECEIPTS).select(
        "transacaoid",
        nan_to_null(amount).alias("valor"),
        amount_band(amount).alias("faixa_valor"),
    )


def amount_band_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rank and receipt count of each non-empty amount band."""
    counts = (
        receipt_amount_bands(spark, source)
        .groupBy("faixa_valor")
        .agg(F.count("*").alias("receipts"))
    )
    return counts.select(
        "faixa_valor",
        amount_band_rank(F.col("faixa_valor")).alias("ordem_faixa_valor"),
        "receipts",
    )
