"""Jobs that check staging data quality and reconcile the rows a refresh keeps and drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
)

from kinmart.functions.bands import nan_to_null
from kinmart.functions.ids import (
    contact_key,
    has_valid_check_digits,
    source_system,
    tax_digits,
)
from kinmart.functions.text import lower_trimmed
from kinmart.operators.fill import ATTRIBUTES, spread_attributes, fill_tax_ids
from kinmart.operators.identity import is_identifiable, with_userid, with_wifi_source_id
from kinmart.operators.rows import join_on, keep_first_per_key, literal_table, union_all
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.plans.builders import (
    LEASE_KEY,
    TENANT_COLUMNS,
    is_recent,
    rename_lease_columns,
    deduplicate_purchases,
    receipts_since,
    count_rows_per_user,
)
from kinmart.plans.refresh import Refresh
from kinmart.sources import schemas
from kinmart.sources.mart import ACTIVITY_TABLES, TRANSACTION_FACT
from kinmart.sources.schemas import CUSTOMERS, LEASES, RECEIPTS, REGISTRY, SOURCE_TABLES
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import (
    Source,
    open_staging,
    read_table,
    read_tables,
    require_columns,
)


def validate_staging(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the source tables have their declared columns, and profile every column.

    A missing column raises an error. Dirty values are only counted, with NaN treated as null.
    """
    tables = dict(zip(SOURCE_TABLES, read_tables(spark, source, *SOURCE_TABLES)))
    for table, df in tables.items():
        require_columns(df, table, schemas.columns(table))
    fields = [(table, field) for table, df in tables.items() for field in df.schema]

    def unpivot_columns(table: str) -> Column:
        table_fields = [
            (index, field)
            for index, (field_table, field) in enumerate(fields)
            if field_table == table
        ]
        return F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(index).alias("field"), _as_text(field).alias("value")
                    )
                    for index, field in table_fields
                )
            )
        )

    value_counts = (
        union_all(df.select(unpivot_columns(table)) for table, df in tables.items())
        .groupBy("field", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    profiles = value_counts.groupBy("field").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(value.isNull(), count)).alias("null_count"),
        F.sum(F.when(value.rlike(r"\A\s*\z"), count)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
    )
    field_names = [
        (index, table, field.name) for index, (table, field) in enumerate(fields)
    ]
    field_lookup = literal_table(
        spark, "field int, table_name string, column_name string", field_names
    )
    return field_lookup.join(profiles, "field", "left").drop("field").fillna(0)


def _as_text(field: StructField) -> Column:
    """Convert a field to strings that are equal exactly when the values are. Only string fields can be blank."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return value
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero turns -0.0 into 0.0.
        return (nan_to_null(value) + 0.0).cast("string")
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, BinaryType
    ):
        return value.cast("string")
    return F.when(value.isNotNull(), F.to_json(F.array(value)))


def customer_record_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count each source's customer records by outcome: published to the dimension, or the reason for exclusion."""
    refresh = Refresh(open_staging(spark, source), tables=())
    records = refresh.staging[CUSTOMERS]
    candidates = with_userid(
        records.where(is_identifiable()).select("id", "atualizado"), refresh.registry
    )
    # Records that tie on timestamp and id have the same source and outcome, so no further tie-breaker is needed.
    latest = keep_first_per_key(
        candidates, ["userid"], [F.desc_nulls_last("atualizado"), F.asc("id")]
    )
    # Count every candidate as superseded, then move one count to the actual outcome of each user's latest record.
    initial_outcome = (
        F.when(F.col("id").isNull(), "no_id")
        .when(~is_identifiable(), "unidentifiable")
        .otherwise("superseded")
    )
    final_outcome = F.when(is_recent(), "published").otherwise("stale")
    adjustments = F.stack(
        F.lit(2), final_outcome, F.lit(1), F.lit("superseded"), F.lit(-1)
    ).alias("outcome", "records")
    initial_counts = records.select(
        "id", initial_outcome.alias("outcome"), F.lit(1).alias("records")
    )
    deltas = initial_counts.unionByName(latest.select("id", adjustments))
    grouped = deltas.groupBy(source_system(F.col("id")).alias("source"), "outcome")
    return grouped.agg(F.sum("records").alias("records")).where(F.col("records") > 0)


def fill_yield_by_source(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls per source system and attribute, before and after filling tax ids and attributes."""
    attributes = ("cpf", *ATTRIBUTES)
    records = read_table(spark, source, CUSTOMERS)
    flagged = records.withColumns(
        {f"{name}_was_null": F.isnull(name) for name in attributes}
    )
    filled = spread_attributes(
        materialize_if_large(fill_tax_ids(flagged).drop("nomeemail"))
    )
    attribute_stats = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.count("*").alias("records"),
            F.count_if(f"{name}_was_null").alias("missing_before"),
            F.count_if(F.isnull(name)).alias("missing_after"),
        )
        for name in attributes
    ]
    by_source = filled.groupBy(source_system(F.col("id")).alias("source")).agg(
        F.array(*attribute_stats).alias("tallies")
    )
    return by_source.select("source", F.inline("tallies"))


def tax_id_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Count each source's records by tax id validation result.

    Identity resolution uses the raw tax id, so this shows which sources cause false merges or splits.
    """
    raw_tax_id, digits = F.col("cpf"), F.col("digits")
    verdict = (
        F.when(raw_tax_id.isNull() | (F.trim(raw_tax_id) == ""), "missing")
        .when(F.regexp_count(raw_tax_id, F.lit("[0-9]")) != 11, "wrong_length")
        .when(digits.isNull(), "placeholder")
        .when(~has_valid_check_digits(digits), "wrong_check_digits")
        .when(digits != raw_tax_id, "punctuated")
        .otherwise("sound")
    )
    records = read_table(spark, source, CUSTOMERS).withColumn(
        "digits", tax_digits(raw_tax_id)
    )
    grouped = records.groupBy(
        source_system(F.col("id")).alias("source"), verdict.alias("verdict")
    )
    return grouped.agg(F.count("*").alias("records"))


def conflicting_tax_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find e-mail and name pairs with multiple tax ids, which make the tax id fill ambiguous."""
    records = read_table(spark, source, CUSTOMERS).where(
        F.col("email").isNotNull() & F.col("nome").isNotNull()
    )
    tax_id_counts = records.groupBy(
        contact_key(F.col("email"), F.col("nome")).alias("nomeemail"), "cpf"
    ).count()
    count = F.col("count")
    has_tax_id = F.col("cpf").isNotNull()
    groups = tax_id_counts.groupBy("nomeemail").agg(
        F.sum(count).alias("records"),
        F.count("cpf").alias("cpf_count"),
        F.sum(F.when(has_tax_id, 0).otherwise(count)).alias("records_without_cpf"),
        F.min_by("cpf", F.when(has_tax_id, F.struct(-count, "cpf"))).alias("top_cpf"),
        F.max(F.when(has_tax_id, count)).alias("top_cpf_records"),
    )
    return groups.where(F.col("cpf_count") > 1)


def shared_contact_values(
    spark: SparkSession, source: Source, min_names: int = 5
) -> DataFrame:
    """Find likely placeholders: tax ids, e-mail addresses and phones shared by at least ``min_names`` names."""
    records = read_table(spark, source, CUSTOMERS).withColumn(
        "name", lower_trimmed(F.col("nome"))
    )
    contact_values = records.unpivot(
        ["id", "name"], ["cpf", "email", "telefone"], "field", "value"
    ).dropna(subset="value")
    value_counts = contact_values.groupBy("field", "value").agg(
        F.count_distinct("name").alias("name_count"), F.count("*").alias("records")
    )
    # Two distinct counts at once would triple the shuffle, so ids are counted only for the few values that qualify.
    shared = materialize(value_counts.where(F.col("name_count") >= min_names))
    matched = lookup(contact_values.drop("name"), shared, ["field", "value"])
    return matched.groupBy(shared.columns).agg(F.count_distinct("id").alias("id_count"))


def unresolved_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count each activity table's rows and ids by resolution status, showing what re-keying drops and why."""
    staging = open_staging(spark, source)
    id_tables = (schemas.RECEIPTS, schemas.INTERESTS, schemas.SIGNUPS)
    wifi_tables = (schemas.WIFI_SESSIONS, schemas.WIFI_COUNTERS)
    staging.tables(CUSTOMERS, REGISTRY, *id_tables, *wifi_tables)
    tables = {name: staging[name] for name in id_tables} | {
        name: with_wifi_source_id(staging[name]) for name in wifi_tables
    }
    activity = union_all(
        df.select(F.lit(name).alias("table_name"), "id") for name, df in tables.items()
    )
    statuses = ["registered", "new", "unidentifiable"]
    ranked_ids = (
        staging[REGISTRY]
        .select("id", F.lit(0).alias("rank"))
        .union(
            staging[CUSTOMERS].select("id", F.when(is_identifiable(), 1).otherwise(2))
        )
    )
    known_ids = ranked_ids.groupBy("id").agg(F.min("rank").alias("rank"))
    status = F.coalesce(
        F.when(F.col("id").isNull(), "null_id"),
        F.get(F.lit(statuses), "rank"),
        F.lit("unknown"),
    )
    # Pre-aggregate so that the join sees at most one row per id and table.
    id_counts = (
        activity.groupBy("table_name", "id").count().join(known_ids, "id", "left")
    )
    return id_counts.groupBy("table_name", status.alias("status")).agg(
        F.sum("count").alias("row_count"), F.count("id").alias("id_count")
    )


def users_missing_from_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Find users with activity but no dimension row, with the reason: ``stale`` or ``no_record``."""
    refresh = Refresh(open_staging(spark, source), list(ACTIVITY_TABLES.values()))
    identifiable = (
        refresh.staging[CUSTOMERS].where(is_identifiable()).select("id", "atualizado")
    )
    records = with_userid(identifiable, refresh.registry)
    # Build neither table: only the fact's buyers matter, and the dimension has exactly the users with a recent record.
    purchases = deduplicate_purchases(
        refresh.staging[RECEIPTS], refresh.registry, columns=[]
    )
    activity = {
        column: purchases if table == TRANSACTION_FACT else refresh.preview(table)
        for column, table in ACTIVITY_TABLES.items()
    }
    counts = count_rows_per_user(
        {"records": records, "recent_records": records.where(is_recent()), **activity}
    )
    missing = counts.where((F.col("recent_records") == 0) & (F.greatest(*activity) > 0))
    reason = F.when(F.col("records") > 0, "stale").otherwise("no_record")
    return missing.select("userid", reason.alias("reason"), *activity)


def contract_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each lease referenced by a receipt has zero, one or multiple tenants in the lease table."""
    receipts, leases = read_tables(spark, source, RECEIPTS, LEASES)
    receipt_counts = (
        receipts_since(receipts)
        .groupBy(*LEASE_KEY)
        .agg(F.count("*").alias("receipt_rows"))
    )
    lease_counts = (
        rename_lease_columns(leases)
        .groupBy(*LEASE_KEY)
        .agg(
            F.count("*").alias("contract_rows"),
            F.count_distinct(F.struct(*TENANT_COLUMNS)).alias("tenants"),
        )
    )
    status = (
        F.when(F.col("tenants") == 0, "missing")
        .when(F.col("tenants") == 1, "matched")
        .otherwise("ambiguous")
    )
    coverage = join_on(
        receipt_counts, lease_counts, LEASE_KEY, "left", null_safe=True
    ).fillna(0, ["contract_rows", "tenants"])
    return coverage.withColumn("status", status)


def transaction_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate receipts and summarize how their versions differ in buyer, timestamp and amount."""
    receipts, registry = read_tables(spark, source, RECEIPTS, REGISTRY)
    keyed_receipts = receipts.where(F.col("transacaoid").isNotNull())
    # Duplicates are rare. Finding them by transaction id alone keeps other receipts out of the wide aggregations.
    duplicate_ids = materialize_if_large(
        keyed_receipts.groupBy("transacaoid")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    duplicates = lookup(
        keyed_receipts.withColumn("valor", nan_to_null(F.col("valor"))),
        duplicate_ids,
        ["transacaoid"],
        "left_semi",
    )
    versions = materialize_if_large(
        duplicates.groupBy(duplicates.columns).agg(F.count("*").alias("_copies"))
    )
    return (
        with_userid(versions, registry, keep_unresolved=True)
        .groupBy("transacaoid")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.count_distinct("userid").alias("user_count"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
            F.min("data").alias("first_data"),
            F.max("data").alias("last_data"),
        )
    )
