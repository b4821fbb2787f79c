"""DataFrame transformations that build the mart tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.bands import amount_band, amount_band_rank, nan_to_null
from kinmart.functions.ids import source_system
from kinmart.functions.times import birth_date, timestamp_ntz_literal
from kinmart.operators import cleansing
from kinmart.operators.bloom import split_by_possible_duplicate
from kinmart.operators.fill import ATTRIBUTES, spread_attributes
from kinmart.operators.free_dates import with_inferred_date
from kinmart.operators.identity import (
    is_identifiable,
    latest_records,
    with_userid,
    with_wifi_source_id,
)
from kinmart.operators.ordered import number_rows
from kinmart.operators.rows import ascending, keep_first_per_key, union_all
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.operators.world_phones import with_international_phone
from kinmart.plans.defaults import AS_OF, CUSTOMERS_AFTER, RECEIPTS_SINCE
from kinmart.sources import schemas

DIMENSION_COLUMNS = ("userid", "cpf", *ATTRIBUTES, "faixa_etaria", "atualizado")
LEASE_KEY = ("empreendimento", "contrato")
TENANT_COLUMNS = ("rede", "categoria", "ramo")
# Deduplication keeps the first version of a receipt in ascending order of these columns.
RECEIPT_ORDER = ("data", "id", "loja", "origem", "valor", *LEASE_KEY, "campanhaid")
FACT_COLUMNS = (
    *(
        "transacaoid",
        "userid",
        "loja",
        "data",
        "origem",
        "valor",
        "faixa_valor",
        "ordem_faixa_valor",
    ),
    *(*LEASE_KEY, "campanhaid", *TENANT_COLUMNS),
)


@dataclass(frozen=True)
class DimensionOptions:
    """``world_phones`` and ``free_dates`` enable fallback parsers for values the strict parsers leave null.

    ``newest_first`` sorts the rows within and across files, and numbers them in a leading ``row_no`` column.
    """

    world_phones: bool = False
    free_dates: bool = False
    newest_first: bool = False


def is_recent(after: date = CUSTOMERS_AFTER) -> Column:
    """Return whether a customer record was updated strictly after the cutoff, or null if it is undated."""
    return F.col("atualizado") > timestamp_ntz_literal(after)


def select_surviving_records(
    records: DataFrame, registry: DataFrame | None, after: date = CUSTOMERS_AFTER
) -> DataFrame:
    """Return each user's latest record, if it is recent, with nulls filled from their other records.

    Tax ids in ``records`` must already be filled. Stale records supply fill values, so the date filter runs after
    the fill. It can run before deduplication, since a stale record is the latest only if all are stale. If
    ``registry`` is None, the records must already have ``userid``, which avoids a shuffle.
    """
    identifiable = records.where(is_identifiable())
    columns = schemas.columns(schemas.CUSTOMERS)
    if registry is None:
        filled = spread_attributes(identifiable.select(*columns, "userid"))
        return latest_records(filled.where(is_recent(after) & F.isnotnull("userid")))
    filled = spread_attributes(identifiable.select(columns))
    return latest_records(
        with_userid(materialize_if_large(filled.where(is_recent(after))), registry)
    )


def _with_phone_fallback(people: DataFrame, plan: DataFrame | None) -> DataFrame:
    strict = cleansing.with_standard_phone(
        people.withColumn("_as_typed", F.col("telefone")), plan
    )
    fallback = with_international_phone(
        strict.withColumns(
            {"_strict": F.col("telefone"), "telefone": F.col("_as_typed")}
        ),
        plan,
    )
    # Exclude short codes, which have no country code and can't be used to contact a customer.
    phone = F.coalesce(
        "_strict", F.when(F.isnotnull("country_code"), F.col("telefone"))
    )
    return fallback.withColumn("telefone", phone).select(people.columns)


def _with_birth_date_fallback(people: DataFrame, as_of: date) -> DataFrame:
    raw = materialize_if_large(people).withColumn("_born", F.col("nascimento"))
    inferred = with_inferred_date(raw, "_born", source_system(F.col("id")), as_of)
    parsed_date = F.coalesce(birth_date(F.col("nascimento")), "_born")
    return inferred.withColumn("nascimento", parsed_date).select(people.columns)


def clean_customers(
    people: DataFrame,
    first_names: DataFrame | None = None,
    email_rules: DataFrame | None = None,
    numbering_plan: DataFrame | None = None,
    as_of: date = AS_OF,
    world_phones: bool = False,
) -> DataFrame:
    """Standardize gender, e-mail address, phone and birth date for the dimension, and add age bands."""
    return (
        people.transform(cleansing.with_resolved_gender, first_names)
        .transform(cleansing.with_repaired_email, email_rules)
        .transform(
            _with_phone_fallback if world_phones else cleansing.with_standard_phone,
            numbering_plan,
        )
        .transform(cleansing.with_age_band, as_of)
    )


def build_customer_dimension(
    records: DataFrame,
    registry: DataFrame | None,
    first_names: DataFrame | None = None,
    email_rules: DataFrame | None = None,
    numbering_plan: DataFrame | None = None,
    as_of: date = AS_OF,
    after: date = CUSTOMERS_AFTER,
    options: DimensionOptions = DimensionOptions(),
) -> DataFrame:
    """Build one cleaned, age-banded row per user. Cleaning runs last, so it never affects identity resolution."""
    people = select_surviving_records(records, registry, after)
    if options.free_dates:
        people = _with_birth_date_fallback(people, as_of)
    cleaned = clean_customers(
        people, first_names, email_rules, numbering_plan, as_of, options.world_phones
    )
    dimension = cleaned.select(*DIMENSION_COLUMNS)
    if options.newest_first:
        return number_rows(
            materialize_if_large(dimension),
            [F.desc("atualizado"), F.asc("userid")],
            "row_no",
        )
    return dimension


def receipts_since(receipts: DataFrame, since: date = RECEIPTS_SINCE) -> DataFrame:
    """Return receipts dated on or after the cutoff. The filter is pushed down to the source."""
    return receipts.where(F.col("data") >= timestamp_ntz_literal(since))


def prepare_receipts(receipts: DataFrame, since: date = RECEIPTS_SINCE) -> DataFrame:
    """Select the declared columns of receipts since the cutoff and convert NaN amounts to null."""
    recent = receipts_since(receipts, since).select(schemas.columns(schemas.RECEIPTS))
    return recent.withColumn("valor", nan_to_null(F.col("valor")))


def resolve_receipts(
    receipts: DataFrame, registry: DataFrame, since: date = RECEIPTS_SINCE
) -> DataFrame:
    """Return all receipt versions since the cutoff that have a registered buyer, with their ``userid``."""
    return with_userid(prepare_receipts(receipts, since), registry)


def deduplicate_purchases(
    receipts: DataFrame,
    registry: DataFrame,
    columns: Sequence[str] = RECEIPT_ORDER,
    since: date = RECEIPTS_SINCE,
) -> DataFrame:
    """Return one version of each resolved receipt, with ``transacaoid``, ``userid``, ``data`` and ``columns``.

    Receipts with a null transaction id are treated as duplicates of each other. Tie-breakers after the last
    requested column cannot change the result, so those columns are neither read nor shuffled.
    """
    sort_columns = RECEIPT_ORDER[: max(map(RECEIPT_ORDER.index, ("id", *columns))) + 1]
    deduplicated = keep_first_per_key(
        resolve_receipts(receipts, registry, since),
        ["transacaoid"],
        ascending(*sort_columns),
    )
    return deduplicated.select(
        *dict.fromkeys(("transacaoid", "userid", "data", *columns))
    )


def rename_lease_columns(leases: DataFrame) -> DataFrame:
    """Select the lease key and tenant columns, renaming the key to match the receipts table."""
    return leases.select(
        F.col("ue").alias("empreendimento"), "contrato", *TENANT_COLUMNS
    )


def deduplicate_tenants(leases: DataFrame) -> DataFrame:
    """Return one tenant per lease, keeping the first in ascending order if there are several."""
    return keep_first_per_key(
        rename_lease_columns(leases), LEASE_KEY, ascending(*TENANT_COLUMNS)
    )


def with_tenant(receipts: DataFrame, tenant_by_lease: DataFrame) -> DataFrame:
    """Add tenant columns to each receipt with a null-safe left join. Unknown leases produce nulls."""
    return lookup(receipts, tenant_by_lease, LEASE_KEY, "left", null_safe=True)


def with_amount_band(receipts: DataFrame) -> DataFrame:
    """Add ``faixa_valor`` and its rank, ``ordem_faixa_valor``."""
    banded = receipts.withColumn("faixa_valor", amount_band(F.col("valor")))
    return banded.withColumn(
        "ordem_faixa_valor", amount_band_rank(F.col("faixa_valor"))
    )


def transaction_fact(
    receipts: DataFrame,
    leases: DataFrame,
    registry: DataFrame,
    since: date = RECEIPTS_SINCE,
) -> DataFrame:
    """Build the transaction fact table: one row per purchase, with its buyer, tenant and amount band.

    Leases are deduplicated before the join, so receipts never fan out and tenant columns stay out of the
    deduplication shuffle. Nearly all receipts without duplicates also skip that shuffle.
    """
    possible_duplicates, unique = split_by_possible_duplicate(
        receipts_since(receipts, since), ["transacaoid"]
    )
    purchases = deduplicate_purchases(
        (
            possible_duplicates
            if unique is None
            else materialize_if_large(possible_duplicates)
        ),
        registry,
        since=since,
    )
    if unique is not None:
        purchases = purchases.unionByName(resolve_receipts(unique, registry, since))
    return with_amount_band(with_tenant(purchases, deduplicate_tenants(leases))).select(
        *FACT_COLUMNS
    )


def interest_table(interests: DataFrame, registry: DataFrame) -> DataFrame:
    """Re-key declared brand interests by ``userid``, without cleaning or deduplication."""
    return with_userid(interests.select("id", "marca", "origem"), registry).select(
        "userid", "marca", "origem"
    )


def signup_fact(signups: DataFrame, registry: DataFrame) -> DataFrame:
    """Re-key sign-ups by user, returning all staging columns except ``id``, followed by ``userid``."""
    return with_userid(signups.drop("userid"), registry).drop("id")


def wifi_session_fact(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """Re-key the raw Wi-Fi sessions by ``userid``."""
    return _rekey_by_userid(
        sessions.select(schemas.columns(schemas.WIFI_SESSIONS)), registry
    )


def wifi_behavior_table(counters: DataFrame, registry: DataFrame) -> DataFrame:
    """Re-key the Wi-Fi portal's counters by ``userid``. A user with two accounts at a venue has two rows."""
    return _rekey_by_userid(
        counters.select(schemas.columns(schemas.WIFI_COUNTERS)), registry
    )


def _rekey_by_userid(accounts: DataFrame, registry: DataFrame) -> DataFrame:
    return with_userid(with_wifi_source_id(accounts), registry).select(
        "userid", *accounts.drop("id").columns
    )


def count_rows_per_user(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows for each ``userid`` in any of the tables, with one count column per table.

    All tables share one pre-aggregated shuffle, which avoids join fan-out.
    """
    tagged = union_all(
        df.select("userid", F.lit(index).alias("tag"))
        for index, df in enumerate(tables.values())
    )
    return tagged.groupBy("userid").agg(
        *(
            F.count_if(F.col("tag") == index).alias(name)
            for index, name in enumerate(tables)
        )
    )
