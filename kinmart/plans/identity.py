"""Identity resolution jobs that find split identities in the registry and consolidate each user's attributes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.ids import (
    contact_key,
    is_placeholder_tax_id,
    source_system,
    surrogate_key,
    tax_digits,
)
from kinmart.functions.text import lower_trimmed, blank_to_null
from kinmart.functions.times import timestamp_ntz_literal, newest_first
from kinmart.operators.cleansing import with_standard_phone
from kinmart.operators.fill import ATTRIBUTES, fill_tax_ids
from kinmart.operators.graph import build_star_edges, with_clusters
from kinmart.operators.identity import (
    build_candidate_entries,
    extend_registry,
    new_entries,
    with_userid,
)
from kinmart.operators.minhash import BAND_WIDTH, find_near_duplicates
from kinmart.operators.ordered import (
    OrderedGroups,
    following,
    previous,
    exclusive_running_sum,
)
from kinmart.operators.overlap import build_baskets, count_shared_users
from kinmart.operators.rows import ascending, literal_table
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.sources.mart import Destination, Mart
from kinmart.sources.schemas import CUSTOMERS, NUMBERING_PLAN, REGISTRY
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_table, read_tables

CONTACT_DETAILS = ("email", "telefone", "cep")
REPLAYED_REGISTRY = "userid_registry_replayed"
YEARLY_RUNS = tuple(date(year, 1, 1) for year in range(2021, 2025))


def split_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Find tax ids that map to multiple user ids, which happens because assigned ids never change.

    ``is_current`` flags the user id that a new record with that tax id would be assigned.
    """
    customers, registry = read_tables(spark, source, CUSTOMERS, REGISTRY)
    records = materialize_if_large(
        fill_tax_ids(customers).select("id", "cpf", "email", "nomeemail", "atualizado")
    )
    user_tax_ids = with_userid(
        records.select("id", "cpf").dropna(), extend_registry(records, registry)
    )
    id_counts = materialize(
        user_tax_ids.groupBy("cpf", "userid").agg(
            F.count_distinct("id").alias("id_count")
        )
    )
    split_tax_ids = (
        id_counts.groupBy("cpf")
        .agg(F.count("*").alias("user_count"))
        .where(F.col("user_count") > 1)
    )
    return lookup(id_counts, split_tax_ids, ["cpf"]).withColumn(
        "is_current", F.col("userid") == surrogate_key(F.col("cpf"))
    )


def registry_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find registered source ids that would get a different user id, or none, if the registry were rebuilt today."""
    customers, registry = read_tables(spark, source, CUSTOMERS, REGISTRY)
    rebuilt = build_candidate_entries(fill_tax_ids(customers)).withColumnRenamed(
        "userid", "fresh_userid"
    )
    fresh_userid = F.col("fresh_userid")
    drifted = (
        registry.select("id", "userid")
        .join(rebuilt, "id", "left")
        .where(~fresh_userid.eqNullSafe(F.col("userid")))
    )
    return drifted.withColumn(
        "drift", F.when(fresh_userid.isNull(), "lost").otherwise("changed")
    )


def replay_id_assignment(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_dates: Sequence[date] = YEARLY_RUNS,
) -> DataFrame:
    """Backfill a registry by simulating a run on each date, followed by a final run over all records.

    ``first_run`` is the number of the run that registered the id. The registry is saved after each run, so
    a restart with the same destination resumes from there.
    """
    customers = read_table(spark, source, CUSTOMERS)
    registry_table = Mart(spark, destination).table(REPLAYED_REGISTRY)
    empty_registry = literal_table(spark, "id string, userid string, first_run int", [])
    run_inputs = [
        *(
            customers.where(F.col("atualizado") < timestamp_ntz_literal(day))
            for day in run_dates
        ),
        customers,
    ]
    for run in range(int(registry_table.label() or 0) + 1, len(run_inputs) + 1):
        registry = registry_table.read(default=empty_registry)
        added = new_entries(fill_tax_ids(run_inputs[run - 1]), registry).withColumn(
            "first_run", F.lit(run)
        )
        registry_table.append(added, label=str(run))
    return registry_table.read()


def source_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shared user count and Jaccard similarity for each pair of source systems."""
    user_sources = read_table(spark, source, REGISTRY).withColumn(
        "source", source_system(F.col("id"))
    )
    shared = F.col("shared")
    return count_shared_users(build_baskets(user_sources, "source")).select(
        F.col("a").alias("source_a"),
        F.col("b").alias("source_b"),
        shared.alias("shared_users"),
        "users_a",
        "users_b",
        (shared / (F.col("users_a") + F.col("users_b") - shared)).alias("jaccard"),
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster source ids into connected components, linked by a shared tax id or a shared email and name."""
    records = read_table(spark, source, CUSTOMERS).where(F.col("id").isNotNull())
    email = lower_trimmed(F.col("email"))
    name = lower_trimmed(F.col("nome"))
    # The length prefix makes the concatenation unambiguous, and the colon prevents collisions with tax ids.
    email_name_key = F.concat(F.length(email).cast("string"), F.lit(":"), email, name)
    match_keys = F.explode(F.array(tax_digits(F.col("cpf")), email_name_key))
    edges = build_star_edges(
        records.select(F.col("id").alias("node"), match_keys.alias("link")).dropna()
    )
    ids = records.select("id").distinct()
    return with_clusters(
        ids, "id", edges, F.col("id"), head="cluster_id", size="cluster_size"
    )


def merge_split_users(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a merge map from each group of user ids connected by tax ids to the one with the most source ids."""
    customers, registry = read_tables(spark, source, CUSTOMERS, REGISTRY)
    user_tax_ids = with_userid(
        customers.select("id", tax_digits(F.col("cpf")).alias("link")).dropna(),
        registry,
    )
    edges = build_star_edges(user_tax_ids.select(F.col("userid").alias("node"), "link"))
    users = registry.groupBy("userid").count()
    most_ids_first = F.struct(-F.col("count"), "userid")
    return with_clusters(
        users, "userid", edges, most_ids_first, head="merged_userid", size="group_size"
    ).drop("count")


def households(spark: SparkSession, source: Source, max_sharing: int = 25) -> DataFrame:
    """Group registered users into households by shared emails and phone numbers, to deduplicate mailings.

    Phone numbers are normalized before matching, and ``household_id`` is the minimum ``userid``. Placeholder contacts
    and users are excluded from matching. A contact is a placeholder if more than ``max_sharing`` users share it, or if
    it is a phone number ending in eight identical digits. A user is a placeholder if their id was derived from a
    placeholder email, or from a tax id with fewer than two distinct digits.
    """
    customers, registry, numbering_plan = read_tables(
        spark, source, CUSTOMERS, REGISTRY, NUMBERING_PLAN
    )
    records = with_standard_phone(
        with_userid(customers.select("id", "email", "telefone"), registry),
        numbering_plan,
    )
    email, phone = F.col("email"), F.col("telefone")
    normalized_email = F.when(email.contains("@"), lower_trimmed(email))
    contacts = F.explode(
        F.array(normalized_email, F.when(~phone.rlike(r"(\d)\1{7}\z"), phone))
    )
    user_contacts = materialize(
        records.select(F.col("userid").alias("node"), contacts.alias("link"))
        .dropna()
        .distinct()
    )
    overused_contacts = materialize(
        user_contacts.groupBy("link")
        .count()
        .where(F.col("count") > max_sharing)
        .drop("count")
    )
    contact_keys = customers.select(
        normalized_email.alias("link"), contact_key(email, F.col("nome")).alias("key")
    )
    placeholder_keys = lookup(
        contact_keys, overused_contacts, ["link"], "left_semi"
    ).select("key")
    placeholder_keys = placeholder_keys.union(
        customers.where(is_placeholder_tax_id(F.col("cpf"))).select("cpf")
    )
    placeholder_users = materialize(
        placeholder_keys.distinct().select(surrogate_key(F.col("key")).alias("node"))
    )
    valid_contacts = lookup(
        lookup(user_contacts, overused_contacts, ["link"], "left_anti"),
        placeholder_users,
        ["node"],
        "left_anti",
    )
    users = registry.select("userid").distinct()
    return with_clusters(
        users,
        "userid",
        build_star_edges(valid_contacts),
        F.col("userid"),
        "household_id",
        "household_size",
    )


def approx_duplicate_people(
    spark: SparkSession,
    source: Source,
    threshold: float = 0.8,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find pairs of near-duplicate profiles (name and email local part) that exact matching misses."""
    records = read_table(spark, source, CUSTOMERS).where(
        F.col("id").isNotNull() & (F.col("nome") != "") & (F.col("email") != "")
    )
    profile = F.lower(F.concat("nome", F.lit(" "), F.substring_index("email", "@", 1)))
    profiles = materialize(
        records.groupBy(profile.alias("text")).agg(F.min("id").alias("id"))
    )
    pairs = find_near_duplicates(profiles, threshold, band_width=band_width)
    for side in ("a", "b"):
        pairs = pairs.join(profiles.toDF(f"text_{side}", f"id_{side}"), f"text_{side}")
    return pairs.select(
        F.col("text_a").alias("profile_a"),
        F.col("text_b").alias("profile_b"),
        "id_a",
        "id_b",
        "jaccard",
    )


def golden_record(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's latest non-blank value of every attribute, even if their latest record lacks it."""
    customers, registry = read_tables(spark, source, CUSTOMERS, REGISTRY)

    def get_latest_value(column: str) -> Column:
        sort_key = F.struct(
            newest_first(F.col("atualizado")).alias("age"), F.col(column).alias("value")
        )
        return F.min(F.when(blank_to_null(F.col(column)).isNotNull(), sort_key))[
            "value"
        ].alias(column)

    return (
        with_userid(customers, registry)
        .groupBy("userid")
        .agg(
            *map(get_latest_value, ("cpf", *ATTRIBUTES)),
            F.max("atualizado").alias("atualizado"),
            F.count("*").alias("records"),
        )
    )


def contact_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each user's contact details, as numbered versions with no validity gaps."""
    customers, registry = read_tables(spark, source, CUSTOMERS, REGISTRY)
    valid_from = F.col("valid_from")
    details = F.struct(*CONTACT_DETAILS)
    updates = customers.select(
        "id", *CONTACT_DETAILS, F.col("atualizado").alias("valid_from")
    ).where(valid_from.isNotNull())
    records = materialize_if_large(with_userid(updates, registry).drop("id"))
    versions = (
        OrderedGroups.of(records, ["userid"], ascending("valid_from", *CONTACT_DETAILS))
        .scan(earlier_time=previous("valid_from"))
        .where(~valid_from.eqNullSafe(F.col("earlier_time")))
        .scan(earlier_details=previous(details))
        .where(~details.eqNullSafe(F.col("earlier_details")))
        .scan(
            earlier_versions=exclusive_running_sum(F.lit(1)),
            valid_to=following("valid_from"),
        )
        .rows()
    )
    version_no = (F.col("earlier_versions") + 1).cast("int").alias("version_no")
    return versions.select(
        "userid", version_no, *CONTACT_DETAILS, "valid_from", "valid_to"
    )
