"""Incrementally update the customer dimension from changed records, producing the same result as a full refresh.

A change propagates in three ways. Records with the same e-mail address and name may be filled with a different tax id.
Records with the same tax id may be filled with different attributes. And any of a user's records may become, or cease
to be, their latest. Only the affected users are rebuilt.

To support this, the mart stores the current records, each with its filled tax id and ``userid``. They are stored by
``userid`` and indexed by the other three keys. The registry and the dimension are partitioned by their own keys. So a
batch reads and rewrites only the partitions that hold affected users, and shuffles little more than those users' rows.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.ids import contact_key
from kinmart.operators.bloom import semi_join_on_key, split_by_possible_duplicate
from kinmart.operators.fill import fill_tax_ids, with_contact_key
from kinmart.operators.identity import is_identifiable, with_userid, drop_erased
from kinmart.operators.rows import join_on, union_all, anti_join
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.plans.builders import build_customer_dimension
from kinmart.plans.defaults import AS_OF
from kinmart.plans.refresh import (
    get_new_registry_entries,
    apply_placeholder_policy,
    open_staging_for_mart,
)
from kinmart.session import get_shuffle_partitions
from kinmart.sources import schemas, scratch
from kinmart.sources.layouts import partition_by_hash, partition_by_key_range
from kinmart.sources.lookups import IndexedLookupTables
from kinmart.sources.mart import CUSTOMER_DIMENSION, ERASURES, Destination, Mart
from kinmart.sources.schemas import CUSTOMER_CHANGES, CUSTOMERS, REGISTRY, RULE_TABLES
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source

CURRENT_RECORDS = "current_clientes"
_COLUMNS = schemas.columns(CUSTOMERS)
# Label prefix for records whose initial dimension has not been saved yet.
_LOADING = "loading"


def current_records_store(
    mart: Mart, partitions: int | None = None
) -> IndexedLookupTables:
    """Return the store of distinct current records. Its label is the number of the last applied batch."""
    keys = ("userid", "filled_cpf", "nomeemail", "id")
    derived_keys = {"nomeemail": contact_key(F.col("email"), F.col("nome"))}
    return IndexedLookupTables(
        mart.spark, f"{mart.path}/{CURRENT_RECORDS}", keys, partitions, derived_keys
    )


def _deduplicate(records: DataFrame) -> DataFrame:
    candidates, unique = split_by_possible_duplicate(records.select(_COLUMNS), _COLUMNS)
    return (
        materialize_if_large(candidates.distinct())
        if unique is None
        else unique.unionByName(materialize(candidates.distinct()))
    )


def _with_filled_tax_id(records: DataFrame) -> DataFrame:
    """Add ``nomeemail`` and ``filled_cpf`` to distinct records, materializing the fill so that it runs once."""
    with_tax_ids = fill_tax_ids(records.withColumn("stored_cpf", F.col("cpf")))
    filled = with_tax_ids.withColumns(
        {"filled_cpf": F.col("cpf"), "cpf": F.col("stored_cpf")}
    )
    return with_contact_key(materialize(filled.drop("stored_cpf", "nomeemail")))


def _apply_filled_tax_id(records: DataFrame) -> DataFrame:
    return records.withColumn("cpf", F.col("filled_cpf")).drop("filled_cpf", "userid")


def _resolve_userids(records: DataFrame, registry: DataFrame, mart: Mart) -> DataFrame:
    """Add ``userid`` and drop erased users. Only erased users can be identifiable but unregistered."""
    resolved = with_userid(records, registry, keep_unresolved=True)
    erasures = mart.table(ERASURES)
    if not erasures.exists():
        return resolved
    is_erased = F.isnotnull("id") & is_identifiable() & F.isnull("userid")
    return drop_erased(materialize(resolved.where(~is_erased)), erasures.read(), "id")


def _register_new_ids(records: DataFrame, mart: Mart) -> DataFrame:
    """Append the new ids in ``records`` to the registry, and return the entries for both existing and new ids."""
    registry = mart.table(REGISTRY)
    existing_entries = materialize_if_large(
        semi_join_on_key(registry.read(near=records), records, "id")
    )
    new_entries = materialize(
        get_new_registry_entries(_apply_filled_tax_id(records), existing_entries, mart)
    )
    registry.append(new_entries)
    return existing_entries.unionByName(new_entries)


def _compute_record_changes(
    mart: Mart, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Register a batch's ids and return ``(deletes, inserts)``. A record whose filled tax id changes is in both."""
    store = current_records_store(mart)
    superseded = materialize(store.having("id", batch))
    incoming = with_contact_key(batch.where(~F.col("deleted").eqNullSafe(True)))
    same_contact = materialize_if_large(
        store.having("nomeemail", union_all([superseded, incoming]))
    )
    related = materialize(
        lookup(same_contact, superseded.select("id").distinct(), ["id"], "left_anti")
    )
    filled = _with_filled_tax_id(
        materialize_if_large(
            union_all([related, incoming]).select(*_COLUMNS, "userid").distinct()
        )
    )
    unresolved = filled.where(F.isnull("userid")).drop("userid")
    updated = filled.where(F.isnotnull("userid")).unionByName(
        _resolve_userids(unresolved, _register_new_ids(unresolved, mart), mart)
    )
    signed = union_all(
        df.withColumn("sign", F.lit(sign))
        for df, sign in ((superseded, -1), (related, -1), (updated, 1))
    )
    net_changes = materialize(
        signed.groupBy(superseded.columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )
    return net_changes.where("sign < 0").drop("sign"), net_changes.where(
        "sign > 0"
    ).drop("sign")


def apply_changes(
    mart: Mart,
    batch: DataFrame,
    rules: Sequence[DataFrame],
    as_of: date,
    label: str | None,
) -> None:
    """Apply one batch to the registry, the dimension and the current records. This is idempotent.

    All existing records for the batch's ids are replaced by the batch rows that are not marked ``deleted``.
    """
    store = current_records_store(mart)
    store.convert()
    deletes, inserts = _compute_record_changes(mart, batch)

    def get_updated_records(key: str, keys_df: DataFrame) -> DataFrame:
        matched = materialize_if_large(store.having(key, keys_df))
        unchanged = join_on(
            matched, deletes.select(_COLUMNS), _COLUMNS, "left_anti", null_safe=True
        )
        return unchanged.unionByName(
            lookup(inserts, keys_df.select(key).distinct(), [key], "left_semi")
        )

    changed = deletes.unionByName(inserts)
    affected_users = materialize(
        changed.unionByName(store.having("filled_cpf", changed))
        .select("userid")
        .dropna()
        .distinct()
    )
    user_records = materialize(get_updated_records("userid", affected_users))
    input_records = materialize(
        get_updated_records("filled_cpf", user_records).unionByName(
            user_records.where(F.isnull("filled_cpf"))
        )
    )
    rebuilt = build_customer_dimension(
        _apply_filled_tax_id(input_records),
        user_records.select("id", "userid").distinct(),
        *rules,
        as_of=as_of,
    )
    dimension = mart.table(CUSTOMER_DIMENSION)
    dimension.update(
        lambda df: anti_join(df, affected_users, ["userid"]).unionByName(rebuilt),
        affected_users,
        reach=affected_users,
    )
    # Update the records last, so that a rerun after a failure computes the same changes.
    store.exchange(deletes, inserts, label)


def rekey_records(mart: Mart) -> None:
    """Re-resolve the current records, if the mart stores any, after user ids have changed in the registry."""
    store = current_records_store(mart)
    if store.table.exists():
        filled = _with_filled_tax_id(
            _deduplicate(apply_placeholder_policy(store.read(), mart))
        )
        store.table.correct(
            store.copies(_resolve_userids(filled, mart.table(REGISTRY).read(), mart))
        )


def _build_initial_dimension(
    mart: Mart, records: DataFrame, rules: Sequence[DataFrame], as_of: date
) -> DataFrame:
    if mart.table(ERASURES).exists():
        # The store excludes erased records, but a full refresh still uses them to fill nulls.
        return build_customer_dimension(
            _apply_filled_tax_id(records),
            mart.table(REGISTRY).read(),
            *rules,
            as_of=as_of,
        )
    resolved = current_records_store(mart).read().withColumn("cpf", F.col("filled_cpf"))
    return build_customer_dimension(resolved, None, *rules, as_of=as_of)


def incremental_customers(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
    partitions: int | None = None,
) -> DataFrame:
    """Apply each pending batch of ``customer_changes`` to the destination and return the customer dimension.

    A destination's first run starts with a full load of the customer records; later runs don't read them. That run
    splits each table into ``partitions`` partitions, by default the session's shuffle partition count. A batch is
    cheap as long as it affects far fewer users than there are partitions.
    """
    mart = Mart(spark, destination)
    partitions = partitions or get_shuffle_partitions(spark)
    staging = open_staging_for_mart(mart, source)
    changes, *rules = staging.tables(CUSTOMER_CHANGES, *RULE_TABLES)
    store = current_records_store(mart, partitions)
    registry = mart.table(REGISTRY, partition_by_key_range("id", partitions))
    dimension = mart.table(CUSTOMER_DIMENSION, partition_by_hash("userid", partitions))
    registry.arrange()
    if not store.table.exists() or (store.table.label() or "").startswith(_LOADING):
        initial_records = _with_filled_tax_id(_deduplicate(staging[CUSTOMERS]))
        existing_entries = registry.read(
            default=staging[REGISTRY].select("id", "userid")
        )
        registry.replace(
            existing_entries.unionByName(
                get_new_registry_entries(
                    _apply_filled_tax_id(initial_records), existing_entries, mart
                )
            )
        )
        store.table.replace(
            store.copies(_resolve_userids(initial_records, registry.read(), mart)),
            f"{_LOADING} {uuid.uuid4()}",
        )
        write_dimension = (
            dimension.replace
            if partitions % get_shuffle_partitions(spark)
            else dimension.replace_arranged
        )
        write_dimension(_build_initial_dimension(mart, initial_records, rules, as_of))
        store.table.relabel(None)
    dimension.arrange()
    last_applied = store.table.label()
    pending = (
        changes.where(F.col("batch_no") > int(last_applied))
        if last_applied
        else changes
    )
    # Collects only one row per batch.
    for (batch_no,) in sorted(pending.select("batch_no").distinct().collect()):
        with scratch.short_lived(spark):
            apply_changes(
                mart,
                changes.where(F.col("batch_no") == batch_no),
                rules,
                as_of,
                str(batch_no),
            )
    return dimension.read()
