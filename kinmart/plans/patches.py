"""Partial rebuilds of published tables for selected users. All other rows are copied without a shuffle.

The results match a full refresh, provided that the tables were published from the same staging data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinmart.functions.ids import is_placeholder_tax_id
from kinmart.operators.bloom import (
    screened_lookup,
    semi_join_on_key,
    split_by_possible_match,
)
from kinmart.operators.fill import fill_tax_ids, with_contact_key
from kinmart.operators.skew import materialize_if_large
from kinmart.plans.builders import build_customer_dimension
from kinmart.plans.refresh import Refresh, build_activity_table, without_placeholders
from kinmart.sources import schemas
from kinmart.sources.mart import TRANSACTION_FACT
from kinmart.sources.schemas import CUSTOMERS, RECEIPTS, RULE_TABLES
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Staging


def replace_user_rows(
    published: DataFrame, users: DataFrame, rebuilt: DataFrame
) -> DataFrame:
    """Replace the ``published`` rows for ``users`` with ``rebuilt``. ``users`` must be unique on ``userid``."""
    return rebuilt.unionByName(
        screened_lookup(published, users, ["userid"], "left_anti")
    )


def rebuild_dimension_rows(
    refresh: Refresh, records: DataFrame, registry: DataFrame, users: DataFrame
) -> DataFrame:
    """Rebuild the dimension rows for ``users`` from their ``records`` and any others with the same tax ids."""
    entries = materialize(semi_join_on_key(registry, users, "userid"))
    user_records = materialize(
        semi_join_on_key(records.drop("nomeemail"), entries, "id")
    )
    input_records = materialize_if_large(
        semi_join_on_key(records.drop("nomeemail"), user_records, "cpf").unionByName(
            user_records.where(F.isnull("cpf"))
        )
    )
    rules = refresh.staging.tables(*RULE_TABLES)
    return build_customer_dimension(
        input_records, entries, *rules, as_of=refresh.as_of, options=refresh.options
    )


def rebuild_activity_rows(
    staging: Staging, table: str, registry: DataFrame, entries: DataFrame
) -> DataFrame:
    """Rebuild an activity table's rows for the source ids in ``entries``, a subset of ``registry``."""
    if table != TRANSACTION_FACT:
        return build_activity_table(staging, table, entries)
    transaction_ids = materialize_if_large(
        semi_join_on_key(
            staging[RECEIPTS].select("id", "transacaoid"), entries, "id"
        ).drop("id")
    )
    versions = materialize_if_large(
        split_by_possible_match(staging[RECEIPTS], transaction_ids, ["transacaoid"])[0]
    )
    # Deduplication must also consider other registered buyers' versions, so include them with a null userid.
    buyers = materialize_if_large(
        semi_join_on_key(registry.select("id"), versions, "id").join(
            entries, "id", "left"
        )
    )
    return build_activity_table(
        staging.replacing({RECEIPTS: versions}), table, buyers
    ).where(F.isnotnull("userid"))


def nullify_placeholder_tax_ids(refresh: Refresh) -> tuple[DataFrame, DataFrame]:
    """Return the refresh's records with placeholder tax ids treated as null, and the ids that may be affected.

    Tax ids are refilled only for records that share an email address and name with a placeholder record.
    """
    raw_records = with_contact_key(
        refresh.staging[CUSTOMERS].select(schemas.columns(CUSTOMERS))
    )
    placeholder_records = materialize(
        refresh.records.where(is_placeholder_tax_id(F.col("cpf"))).select(
            "id", "nomeemail"
        )
    )
    contact_keys = materialize(
        placeholder_records.select("nomeemail").dropna().distinct()
    )
    refilled = materialize(
        fill_tax_ids(
            materialize_if_large(
                without_placeholders(
                    semi_join_on_key(raw_records, contact_keys, "nomeemail")
                )
            )
        )
    )
    other_records = without_placeholders(
        screened_lookup(refresh.records, contact_keys, ["nomeemail"], "left_anti")
    )
    tax_id_matches = semi_join_on_key(
        refresh.records.select("id", "cpf"), refilled, "cpf"
    )
    affected_ids = (
        placeholder_records.select("id")
        .union(refilled.select("id"))
        .union(tax_id_matches.select("id"))
    )
    return refilled.unionByName(other_records), materialize(affected_ids)
