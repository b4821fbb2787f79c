"""Jobs that suggest repairs for data a refresh drops or gets wrong. Suggestions are for manual review only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.contacts import mail_host
from kinmart.functions.text import first_name
from kinmart.operators.cleansing import FEMALE, MALE, with_repaired_email
from kinmart.operators.rows import join_on, keep_first_per_key, union_all
from kinmart.operators.similarity import find_within_edit_distance
from kinmart.plans.builders import LEASE_KEY, rename_lease_columns
from kinmart.sources.schemas import (
    CUSTOMERS,
    EMAIL_RULES,
    FIRST_NAMES,
    INTERESTS,
    LEASES,
    RECEIPTS,
    REGISTRY,
    SIGNUPS,
)
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_tables


def suggest_email_rules(
    spark: SparkSession, source: Source, max_distance: int = 2, min_ratio: int = 20
) -> DataFrame:
    """Find email hosts that, after repair, still look like typos of a host at least ``min_ratio`` times as common."""
    records, rules = read_tables(spark, source, CUSTOMERS, EMAIL_RULES)
    repaired = with_repaired_email(records.select("email"), rules)
    host_counts = materialize(
        repaired.groupBy(mail_host(F.col("email")).alias("name")).count()
    ).dropna()
    common_hosts = host_counts.where(F.col("count") >= min_ratio)
    candidates = (
        find_within_edit_distance(host_counts, common_hosts, max_distance)
        .toDF("host", "suggestion", "distance")
        .join(host_counts.toDF("host", "host_rows"), "host")
        .join(common_hosts.toDF("suggestion", "suggestion_rows"), "suggestion")
        .where(
            (F.col("distance") > 0)
            & (F.col("suggestion_rows") >= min_ratio * F.col("host_rows"))
        )
    )
    best_matches = keep_first_per_key(
        candidates,
        ["host"],
        [F.asc("distance"), F.desc("suggestion_rows"), F.asc("suggestion")],
    )
    return best_matches.select(
        "host", "host_rows", "suggestion", "suggestion_rows", "distance"
    )


def extend_first_names(
    spark: SparkSession, source: Source, min_answers: int = 3
) -> DataFrame:
    """Return the first-name lookup extended with new names, labeled from customers' stated genders.

    A name is labeled male or female at 90% agreement, and "mostly" at 70%. Each source id counts
    once per name and gender. The result can be used as the ``first_names`` table in the next refresh.
    """
    records, name_lookup = read_tables(spark, source, CUSTOMERS, FIRST_NAMES)
    gender = F.col("genero")
    labeled_records = records.where(gender.isin(MALE, FEMALE) & F.col("id").isNotNull())
    responses = labeled_records.select(
        first_name(F.col("nome")).alias("first_name"), "id", gender
    ).distinct()
    female_count = F.count_if(gender == FEMALE)
    male_count = F.count_if(gender == MALE)
    total = F.count("*")
    label = (
        F.when(10 * female_count >= 9 * total, "female")
        .when(10 * male_count >= 9 * total, "male")
        .when(10 * female_count >= 7 * total, "mostly_female")
        .when(10 * male_count >= 7 * total, "mostly_male")
        .otherwise("either")
    )
    inferred_labels = responses.groupBy("first_name").agg(
        label.alias("label"), total.alias("answers")
    )
    candidates = inferred_labels.where(
        (F.col("answers") >= min_answers) & (F.col("first_name") != "")
    )
    return union_all(
        [
            name_lookup.select("first_name", "label", "forced"),
            candidates.join(name_lookup, "first_name", "left_anti"),
        ]
    )


def recover_mangled_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Match unregistered ids in receipts, interests and signups to the registry, ignoring case and whitespace.

    Return each id that has exactly one match, with its row count and the matching registered id.
    """
    registry, *activity_dfs = read_tables(
        spark, source, REGISTRY, RECEIPTS, INTERESTS, SIGNUPS
    )
    normalized_id = F.upper(F.regexp_replace("id", r"\s", "")).alias("plain")
    id_counts = (
        union_all(df.select("id") for df in activity_dfs)
        .groupBy("id")
        .agg(F.count("*").alias("row_count"))
    )
    unregistered_ids = id_counts.join(registry, "id", "left_anti").select(
        "id", "row_count", normalized_id
    )
    id_lookup = registry.groupBy(normalized_id).agg(
        F.count("*").alias("choices"),
        F.min("id").alias("registered_id"),
        F.min("userid").alias("userid"),
    )
    recovered = unregistered_ids.join(id_lookup.where(F.col("choices") == 1), "plain")
    return recovered.select("id", "row_count", "registered_id", "userid")


def _normalize_lease_number() -> Column:
    return F.nullif(F.ltrim(F.trim("contrato"), F.lit("0")), F.lit("")).alias("number")


def recover_lease_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find lease numbers on receipts that fail the lease join only because of leading zeros or surrounding spaces.

    Return each number that has exactly one match at its venue, with the matching lease and its receipt count
    (all dates, including null). As in the mart, the join on venue is null-safe.
    """
    receipts, leases = read_tables(spark, source, RECEIPTS, LEASES)
    receipt_counts = receipts.groupBy(*LEASE_KEY).agg(
        F.count("*").alias("receipt_rows")
    )
    lease_lookup = (
        rename_lease_columns(leases)
        .groupBy("empreendimento", _normalize_lease_number())
        .agg(
            F.min("contrato").alias("listed_contrato"),
            F.max("contrato").alias("last"),
            F.min("rede").alias("rede"),
        )
        .where(F.col("listed_contrato") == F.col("last"))
    )
    normalized = receipt_counts.select("*", _normalize_lease_number()).dropna(
        subset="number"
    )
    matched = join_on(
        normalized, lease_lookup, ["empreendimento", "number"], null_safe=True
    )
    recovered = matched.where(F.col("contrato") != F.col("listed_contrato"))
    return recovered.select(*receipt_counts.columns, "listed_contrato", "rede")
