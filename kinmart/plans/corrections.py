"""Jobs that correct identities in a published mart by erasing, merging or splitting users.

Each job first persists its corrections, which later refreshes respect, then applies all stored corrections to the
tables. Applying them is idempotent, so a rerun completes an interrupted job. If the destination has no complete mart,
one is published first. No run fully builds a table twice: after publishing a mart, it rebuilds only the affected
users.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.ids import is_placeholder_tax_id, surrogate_key
from kinmart.operators.bloom import BloomFilter, screened_lookup, semi_join_on_key
from kinmart.operators.fill import fill_tax_ids, with_contact_key
from kinmart.operators.identity import (
    build_candidate_entries,
    find_erased_values,
    erasure_tombstone,
    apply_redirects,
)
from kinmart.operators.rows import literal_table, union_all
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.plans import patches
from kinmart.plans.builders import count_rows_per_user
from kinmart.plans.defaults import AS_OF
from kinmart.plans.identity import merge_split_users
from kinmart.plans.incremental import (
    CURRENT_RECORDS,
    current_records_store,
    rekey_records,
)
from kinmart.plans.mart import table_sizes
from kinmart.plans.refresh import Refresh, open_staging_for_mart, without_placeholders
from kinmart.session import run_concurrently
from kinmart.sources import scratch
from kinmart.sources.mart import (
    ACTIVITY_TABLES,
    CUSTOMER_DIMENSION,
    ERASURES,
    MART_TABLES,
    REDIRECTS,
    REPLAY_FOLDER,
    SPLITS,
    Destination,
    Mart,
)
from kinmart.sources.schemas import CROSSWALK, CUSTOMERS, ERASURE_REQUESTS, REGISTRY
from kinmart.sources.staging import Source, open_staging

PERSONAL_DATA_TABLES = (*MART_TABLES, REGISTRY)


class IncompleteErasureError(RuntimeError):
    """Raised when all current tables are purged, but stale ``folders`` from earlier runs may still hold erased rows.

    The library only deletes what it wrote itself, so the caller must delete them. ``report`` is the job's result.
    """

    def __init__(self, folders: Sequence[str], report: DataFrame):
        super().__init__(
            "\n".join(
                [
                    "to finish the erasure, remove these unused folders of earlier runs:",
                    *folders,
                ]
            )
        )
        self.folders = list(folders)
        self.report = report


class _ErasureResult(NamedTuple):
    """A table's erased row and user counts, and its stale folders from other runs."""

    rows: int
    users: int
    leftovers: list[str]


def _publish_unless_complete(refresh: Refresh, mart: Mart) -> bool:
    """Publish the mart if any table is missing.

    Returns True if it was published, in which case it is known to match the staging data of ``refresh``.
    """
    if all(mart.table(name).exists() for name in PERSONAL_DATA_TABLES):
        return False
    mart.adopt(refresh.staging)
    refresh.publish(mart)
    return True


def _record_erasures(mart: Mart, requests: DataFrame) -> DataFrame:
    """Append tombstones for the requesters' user ids, source ids and retired ids, and return all tombstones."""
    crosswalk = mart.table(CROSSWALK).read()
    erasure_log = mart.table(ERASURES)
    redirects = mart.table(REDIRECTS)
    users = materialize_if_large(
        crosswalk.join(requests.select("id").distinct(), "id", "left_semi")
        .select("userid")
        .distinct()
    )
    tombstone_dfs = [
        users.select(erasure_tombstone("userid")),
        lookup(crosswalk, users, ["userid"]).select(erasure_tombstone("id")),
    ]
    if redirects.exists():
        retired_users = lookup(
            redirects.read(), users.toDF("merged_userid"), ["merged_userid"]
        )
        tombstone_dfs.append(retired_users.select(erasure_tombstone("userid")))
    tombstones = union_all(tombstone_dfs)
    erasure_log.append(
        tombstones.join(
            erasure_log.read(default=tombstones.limit(0)),
            tombstones.columns,
            "left_anti",
        )
    )
    return erasure_log.read()


def _erase_from_table(
    mart: Mart, name: str, tombstones: DataFrame, bloom_filter: BloomFilter | None
) -> _ErasureResult:
    """Rewrite a table without its tombstoned ids, if it contains any.

    Ids are hashed in a single pass over each id column. Later steps compare against the unhashed matches.
    """
    table = mart.table(name)
    rows_erased = 0
    users_erased = 0
    if table.exists():
        remaining = table.read()
        if not (
            id_columns := [
                column for column in ("userid", "id") if column in remaining.columns
            ]
        ):
            return _ErasureResult(0, 0, [])
        for column in id_columns:
            matches = scratch.materialize(
                find_erased_values(remaining, tombstones, column, bloom_filter)
            )
            id_count, row_count = matches.agg(F.count("*"), F.sum("count")).first()
            if not id_count:
                continue
            before = materialize_if_large(remaining) if rows_erased else remaining
            remaining = screened_lookup(
                before, matches.drop("count"), [column], "left_anti"
            ).to(before.schema)
            rows_erased += row_count
            if column == "userid":
                users_erased += id_count
            elif "userid" in id_columns:
                users_erased += _count_users(before) - _count_users(remaining)
        if rows_erased and name.startswith(REPLAY_FOLDER):
            table.replace(remaining, f"erasure {uuid.uuid4()}")
        elif rows_erased and name == CURRENT_RECORDS:
            # Rebuild the index so that pointers to erased records are removed too.
            store = current_records_store(mart)
            table.correct(store.copies(store.rows_in(remaining)))
        elif rows_erased:
            table.correct(remaining)
    table.tidy()
    return _ErasureResult(rows_erased, users_erased, table.leftovers())


def _count_users(df: DataFrame) -> int:
    return df.agg(F.count_distinct("userid")).first()[0]


def erase_people(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Apply erasure requests to the mart and its registry, and return erasure counts per table.

    A request for one source id erases that user from every table in the destination that has source or user ids,
    including exports, snapshots, the quarantine, live tables and the trial copy. Stop the jobs that write those
    first. Hashed ids are kept as tombstones, so that later refreshes do not register them again.

    The job deletes its scratch data and the superseded versions written by this process. If earlier runs left
    any behind, it raises :class:`IncompleteErasureError` with their folders after completing all other work.
    """
    mart = Mart(spark, destination)
    staging = open_staging_for_mart(mart, source)
    refresh = Refresh(staging, as_of=as_of)
    requests = staging[ERASURE_REQUESTS]
    with scratch.short_lived(spark):
        _publish_unless_complete(refresh, mart)
    with scratch.short_lived(spark):
        tombstones = _record_erasures(mart, requests)
        bloom_filter = BloomFilter.of(tombstones, tombstones.columns)
        results = run_concurrently(
            spark,
            lambda name: _erase_from_table(mart, name, tombstones, bloom_filter),
            mart.table_names(),
        )
    counts = [
        (name, results[name].rows, results[name].users) for name in PERSONAL_DATA_TABLES
    ]
    erasure_counts = literal_table(
        spark, "table_name string, rows_erased long, users_erased long", counts
    )
    report = erasure_counts.join(table_sizes(mart, PERSONAL_DATA_TABLES), "table_name")
    if stale_folders := [
        folder for result in results.values() for folder in result.leftovers
    ]:
        raise IncompleteErasureError(stale_folders, report)
    return report


def apply_user_merges(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge user ids that share a tax id across the mart, and return one report row per resulting user.

    The ``userid_redirects`` table maps every retired user id to the current one.
    """
    mart = Mart(spark, destination)
    staging = open_staging_for_mart(mart, source)
    refresh = Refresh(staging, as_of=as_of)
    just_published = _publish_unless_complete(refresh, mart)
    registry, crosswalk, redirects = map(mart.table, (REGISTRY, CROSSWALK, REDIRECTS))
    merge_map = merge_split_users(spark, staging.replacing({REGISTRY: registry.read()}))
    new_redirects = scratch.materialize(
        merge_map.where(F.col("userid") != F.col("merged_userid")).drop("group_size")
    )
    updated_redirects = apply_redirects(
        redirects.read(default=new_redirects.limit(0)), new_redirects, "merged_userid"
    )
    redirects.replace(updated_redirects.unionByName(new_redirects).distinct())
    all_redirects = redirects.read()
    former_crosswalk = crosswalk.read()
    registry.replace(apply_redirects(registry.read(), all_redirects))

    def republish(name: str) -> None:
        table = mart.table(name)
        if name != CUSTOMER_DIMENSION:
            table.replace(apply_redirects(table.read(), all_redirects))
        elif just_published:
            users = scratch.materialize(
                all_redirects.select("userid")
                .union(all_redirects.select("merged_userid"))
                .distinct()
            )
            rebuilt = patches.rebuild_dimension_rows(
                refresh, refresh.records, registry.read(), users
            )
            table.replace(patches.replace_user_rows(table.read(), users, rebuilt))
        else:
            table.replace(refresh.build(name, registry.read()))

    run_concurrently(spark, republish, (CUSTOMER_DIMENSION, *ACTIVITY_TABLES.values()))
    rekey_records(mart)
    # Update the crosswalk last, so that a rerun after an interruption can still find the former user ids.
    crosswalk.replace(apply_redirects(former_crosswalk, all_redirects))
    return _build_merge_report(
        mart,
        apply_redirects(former_crosswalk.select("userid").distinct(), all_redirects),
    )


def _read_activity_userids(mart: Mart) -> DataFrame:
    return union_all(
        mart.table(name).read().select("userid") for name in ACTIVITY_TABLES.values()
    )


def _build_merge_report(mart: Mart, former_users: DataFrame) -> DataFrame:
    crosswalk = mart.table(CROSSWALK).read()
    counts = count_rows_per_user(
        {
            "former_users": former_users,
            "id_count": crosswalk,
            "activity_rows": _read_activity_userids(mart),
        }
    )
    report = counts.where(F.col("id_count") > 0).join(
        mart.table(CUSTOMER_DIMENSION).read(), "userid", "left"
    )
    return report.select(
        "userid", "former_users", "id_count", "nome", "atualizado", "activity_rows"
    )


def _record_splits(mart: Mart, records: DataFrame) -> DataFrame:
    """Log the ``former_userid`` and new ``userid`` of each ``id`` of a placeholder user, and return all splits."""
    split_log = mart.table(SPLITS)
    redirects = mart.table(REDIRECTS)
    registry = mart.table(REGISTRY).read()
    tax_id = F.col("cpf")
    placeholders = (
        records.where(is_placeholder_tax_id(tax_id)).select(tax_id).distinct()
    )
    placeholder_users = scratch.materialize(
        placeholders.select(surrogate_key(tax_id).alias("userid"))
    )
    all_entries = registry.unionByName(
        mart.table(CROSSWALK).read().join(registry, "id", "left_anti")
    )
    affected_ids = materialize_if_large(
        lookup(all_entries, placeholder_users, ["userid"]).select(
            "id", F.col("userid").alias("former_userid")
        )
    )
    keyed_records = with_contact_key(
        records.select("id", "cpf", "nome", "email", "atualizado")
    )
    affected_records = materialize_if_large(
        semi_join_on_key(keyed_records, affected_ids, "id")
    )
    related_records = materialize_if_large(
        semi_join_on_key(keyed_records, affected_records, "nomeemail").unionByName(
            affected_records.where(F.isnull("nomeemail"))
        )
    )
    candidates = affected_ids.join(
        build_candidate_entries(fill_tax_ids(without_placeholders(related_records))),
        "id",
        "left",
    )
    reassignments = candidates.withColumn(
        "userid", F.coalesce("userid", surrogate_key(F.col("id")))
    )
    if redirects.exists():
        reassignments = apply_redirects(
            scratch.materialize(reassignments), redirects.read()
        )
    split_log.append(
        reassignments.join(
            split_log.read(default=reassignments.limit(0)), "id", "left_anti"
        )
    )
    return split_log.read()


def _republish_split_users(
    refresh: Refresh, mart: Mart, former_registry: DataFrame, splits: DataFrame
) -> None:
    """Update the tables that ``refresh`` published with ``former_registry`` to match the corrected registry."""
    registry = mart.table(REGISTRY).read()
    retired_users = scratch.materialize(
        splits.select(F.col("former_userid").alias("userid")).distinct()
    )
    reassigned_ids = scratch.materialize(
        semi_join_on_key(
            registry,
            materialize_if_large(
                semi_join_on_key(former_registry, retired_users, "userid")
            ),
            "id",
        )
    )

    def republish(name: str) -> None:
        if name == CUSTOMER_DIMENSION:
            records, changed = patches.nullify_placeholder_tax_ids(refresh)
            affected = union_all(
                [
                    retired_users,
                    reassigned_ids,
                    semi_join_on_key(registry, changed, "id"),
                ]
            )
            users = scratch.materialize(affected.select("userid").distinct())
            rebuilt = patches.rebuild_dimension_rows(refresh, records, registry, users)
        else:
            users = retired_users
            rebuilt = patches.rebuild_activity_rows(
                refresh.staging, name, registry, reassigned_ids
            )
        mart.table(name).replace(
            patches.replace_user_rows(mart.table(name).read(), users, rebuilt)
        )

    run_concurrently(
        mart.spark, republish, (CUSTOMER_DIMENSION, *ACTIVITY_TABLES.values())
    )


def split_placeholder_users(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Split users wrongly merged by a placeholder tax id, and return one report row per reassigned source id.

    Each source id gets the user id derived from its records with placeholders ignored. ``userid_splits`` stores the
    former and new user ids. From then on, every job publishing to this destination treats placeholder tax ids as null.
    """
    staging = open_staging(spark, source)
    mart = Mart(spark, destination)
    refresh = Refresh(open_staging_for_mart(mart, staging), as_of=as_of)
    just_published = _publish_unless_complete(refresh, mart)
    former_registry = mart.table(REGISTRY).read()
    splits = _record_splits(mart, staging[CUSTOMERS])
    reassignments = splits.withColumnRenamed("userid", "own_userid")
    corrected_userid = F.when(
        F.col("userid") == F.col("former_userid"), F.col("own_userid")
    ).otherwise(F.col("userid"))
    for table in map(mart.table, (REGISTRY, CROSSWALK)):
        # Join on id only to preserve the table's bucketing.
        table.replace(
            table.read()
            .join(reassignments, "id", "left")
            .select("id", corrected_userid.alias("userid"))
        )
    # Ids excluded because their placeholder user was erased may now be eligible, which requires a full refresh.
    if just_published and not mart.table(ERASURES).exists():
        _republish_split_users(refresh, mart, former_registry, splits)
    else:
        Refresh(open_staging_for_mart(mart, staging), as_of=as_of).publish(mart)
    rekey_records(mart)

    reassigned_ids = materialize_if_large(
        splits.drop("userid").join(mart.table(CROSSWALK).read(), "id")
    )
    customers = semi_join_on_key(
        mart.table(CUSTOMER_DIMENSION).read().select("userid", "cpf", "nome"),
        reassigned_ids,
        "userid",
    )
    activity_counts = count_rows_per_user(
        {
            "activity_rows": semi_join_on_key(
                _read_activity_userids(mart), reassigned_ids, "userid"
            )
        }
    )
    profiles = materialize_if_large(customers.join(activity_counts, "userid", "full"))
    report = lookup(reassigned_ids, profiles, ["userid"], "left").fillna(
        0, "activity_rows"
    )
    return report.select(
        "id", "former_userid", "userid", "cpf", "nome", "activity_rows"
    )
