"""Jobs that show the row-level effect of each fill or cleansing rule on the customer records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.ids import source_system
from kinmart.functions.times import strict_time, time_text
from kinmart.operators import cleansing
from kinmart.operators.fill import (
    spread_attributes,
    overwrite_with_group_min,
    fill_tax_ids,
)
from kinmart.operators.free_dates import with_inferred_date
from kinmart.operators.identity import with_userid
from kinmart.operators.world_phones import with_international_phone
from kinmart.plans.defaults import AS_OF
from kinmart.sources.schemas import (
    CUSTOMERS,
    EMAIL_RULES,
    FIRST_NAMES,
    NUMBERING_PLAN,
    REGISTRY,
    SIGNUPS,
)
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_table, read_tables, require_columns


def _select_with_raw_copy(
    records: DataFrame, column: str, *extra_columns: str
) -> DataFrame:
    return records.select(
        "id", *extra_columns, F.col(column).alias(f"{column}_raw"), column
    )


def fill_tax_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return all customer records, filling missing tax ids from records with the same e-mail address and name."""
    return fill_tax_ids(read_table(spark, source, CUSTOMERS))


def fill_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return all customer records, filling missing attributes from records with the same tax id."""
    return spread_attributes(read_table(spark, source, CUSTOMERS))


def resolve_gender(
    spark: SparkSession, source: Source, keep_declared: bool = False
) -> DataFrame:
    """Return each record's raw gender, its resolved gender and the rule that was applied."""
    records, first_names = read_tables(spark, source, CUSTOMERS, FIRST_NAMES)
    return cleansing.with_resolved_gender(
        _select_with_raw_copy(records, "genero", "nome"), first_names, keep_declared
    )


def repair_emails(
    spark: SparkSession, source: Source, exact: bool = False
) -> DataFrame:
    """Return each record's e-mail address before and after correcting domain typos."""
    records, rules = read_tables(spark, source, CUSTOMERS, EMAIL_RULES)
    repaired = cleansing.with_repaired_email(
        _select_with_raw_copy(records, "email"), rules, exact
    )
    return repaired.withColumn(
        "changed", ~F.col("email").eqNullSafe(F.col("email_raw"))
    )


def normalize_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's raw phone number and, if it matches the numbering plan, its international format."""
    records, plan = read_tables(spark, source, CUSTOMERS, NUMBERING_PLAN)
    return cleansing.with_standard_phone(
        _select_with_raw_copy(records, "telefone"), plan
    )


def normalize_phones_worldwide(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize phone numbers from any country to international format, with extension and validation result."""
    records, plan = read_tables(spark, source, CUSTOMERS, NUMBERING_PLAN)
    return with_international_phone(_select_with_raw_copy(records, "telefone"), plan)


def age_bands(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return each record's raw and parsed birth date, with the derived age and age band."""
    return cleansing.with_age_band(
        _select_with_raw_copy(read_table(spark, source, CUSTOMERS), "nascimento"), as_of
    )


def parse_birth_dates_any_format(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Parse each record's birth date using the date format inferred for its source system."""
    records = _select_with_raw_copy(read_table(spark, source, CUSTOMERS), "nascimento")
    return with_inferred_date(records, "nascimento", source_system(F.col("id")), as_of)


def first_signup(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sign-up with its user's earliest sign-up time across all their ids, formatted as a string."""
    signups, registry = read_tables(spark, source, SIGNUPS, REGISTRY)
    require_columns(signups, SIGNUPS, ["cadastro", "origem"])
    signup_times = signups.select("id", "origem", "cadastro")
    if dict(signup_times.dtypes)["cadastro"] != "timestamp_ntz":
        # Parse eagerly so that a malformed timestamp fails the job even if no later step evaluates its row.
        signup_times = materialize(
            signup_times.withColumn("cadastro", strict_time(F.col("cadastro")))
        )
    with_earliest = overwrite_with_group_min(
        with_userid(signup_times, registry, keep_unresolved=True), "userid", "cadastro"
    )
    return with_earliest.select(
        "id", "origem", "userid", time_text(F.col("cadastro")).alias("cadastro")
    )
