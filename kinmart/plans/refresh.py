"""Refresh the mart: validate the inputs, save the updated registry, then publish tables from it."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinmart.functions.ids import is_placeholder_tax_id
from kinmart.operators.fill import fill_tax_ids, with_contact_key
from kinmart.operators.identity import new_entries, apply_redirects, drop_erased
from kinmart.operators.sampling import uniform_sample
from kinmart.operators.skew import is_small
from kinmart.plans import builders
from kinmart.plans.builders import DimensionOptions
from kinmart.plans.defaults import AS_OF, SAMPLE_SIZE, SEED
from kinmart.session import run_concurrently
from kinmart.sources import mart as marts
from kinmart.sources import schemas
from kinmart.sources.mart import (
    CUSTOMER_DIMENSION,
    ERASURES,
    MART_TABLES,
    REDIRECTS,
    SPLITS,
    Mart,
)
from kinmart.sources.schemas import CROSSWALK, CUSTOMER_CHANGES, CUSTOMERS, REGISTRY
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, Staging, open_staging
from kinmart.sources.tables import StoredTable

# Staging tables required by each mart table; the first is the driving table.
REQUIRED_INPUTS = {
    marts.CUSTOMER_DIMENSION: (schemas.CUSTOMERS, *schemas.RULE_TABLES),
    marts.TRANSACTION_FACT: (schemas.RECEIPTS, schemas.LEASES),
    marts.INTEREST_TABLE: (schemas.INTERESTS,),
    marts.SIGNUP_FACT: (schemas.SIGNUPS,),
    marts.WIFI_SESSION_FACT: (schemas.WIFI_SESSIONS,),
    marts.WIFI_BEHAVIOR_TABLE: (schemas.WIFI_COUNTERS,),
    schemas.CROSSWALK: (),
}
_ACTIVITY_BUILDERS = {
    marts.TRANSACTION_FACT: builders.transaction_fact,
    marts.INTEREST_TABLE: builders.interest_table,
    marts.SIGNUP_FACT: builders.signup_fact,
    marts.WIFI_SESSION_FACT: builders.wifi_session_fact,
    marts.WIFI_BEHAVIOR_TABLE: builders.wifi_behavior_table,
}
SAMPLED_TABLES = (
    schemas.CUSTOMERS,
    schemas.RECEIPTS,
    schemas.INTERESTS,
    schemas.SIGNUPS,
)


def without_placeholders(records: DataFrame) -> DataFrame:
    """Replace placeholder tax ids in customer records with null."""
    return records.withColumn(
        "cpf", F.when(~is_placeholder_tax_id(F.col("cpf")), F.col("cpf"))
    )


def apply_placeholder_policy(records: DataFrame, mart: Mart) -> DataFrame:
    """Nullify placeholder tax ids if ``mart`` has already split the users merged on them."""
    return without_placeholders(records) if mart.table(SPLITS).exists() else records


def open_staging_for_mart(mart: Mart, source: Source) -> Staging:
    """Open ``source`` with the placeholder policy of ``mart`` applied to its customer tables."""
    staging = open_staging(mart.spark, source)
    customer_tables = (CUSTOMERS, CUSTOMER_CHANGES)
    return Staging(
        mart.spark,
        lambda name: (
            apply_placeholder_policy(staging[name], mart)
            if name in customer_tables
            else staging[name]
        ),
    )


def get_new_registry_entries(
    records: DataFrame, registry: DataFrame, mart: Mart
) -> DataFrame:
    """Return the entries that ``records`` add to ``registry``, redirecting retired ids and dropping erased ones."""
    entries = new_entries(records, registry)
    redirects = mart.table(REDIRECTS)
    erasures = mart.table(ERASURES)
    if redirects.exists():
        entries = apply_redirects(materialize(entries), redirects.read())
    for column in ("id", "userid") if erasures.exists() else ():
        entries = drop_erased(materialize(entries), erasures.read(), column)
    return entries


class Refresh:
    """Builds and publishes some or all mart tables from a single state of the staging data.

    The constructor validates every required input, so a missing column fails the job before
    anything is written.
    """

    def __init__(
        self,
        staging: Staging,
        tables: Sequence[str] = MART_TABLES,
        as_of: date = AS_OF,
        options: DimensionOptions = DimensionOptions(),
    ):
        staging.tables(
            CUSTOMERS,
            REGISTRY,
            *(name for table in tables for name in REQUIRED_INPUTS[table])
        )
        self.staging = staging
        self.tables = tuple(tables)
        self.as_of = as_of
        self.options = options

    @cached_property
    def records(self) -> DataFrame:
        """Customer records with missing tax ids filled, materialized for reuse if the dimension also needs them."""
        records = fill_tax_ids(
            self.staging[CUSTOMERS].select(schemas.columns(CUSTOMERS))
        )
        if CUSTOMER_DIMENSION not in self.tables:
            return records
        return with_contact_key(materialize(records.drop("nomeemail")))

    @cached_property
    def registry(self) -> DataFrame:
        """The source registry plus the ids this refresh would add. Writes only to scratch space."""
        source_registry = self.staging[REGISTRY].select("id", "userid")
        if len(self.tables) < 2 or is_small(source_registry):
            return source_registry.unionByName(
                materialize(new_entries(self.records, source_registry))
            )
        scratch_mart = Mart(self.staging.spark)
        self.register(scratch_mart)
        return scratch_mart.table(REGISTRY).read()

    def preview(self, table: str) -> DataFrame:
        """Build ``table`` without publishing it, for use in downstream reports."""
        return self.build(table, self.registry)

    def register(self, mart: Mart, run_id: str | None = None) -> None:
        """Add new ids to the mart's registry, initializing it from the source registry if it doesn't exist."""
        registry_table = mart.table(REGISTRY)
        if registry_table.exists():
            registry_table.append(
                get_new_registry_entries(self.records, registry_table.read(), mart),
                run_id,
            )
        else:
            source_registry = self.staging[REGISTRY].select("id", "userid")
            registry_table.replace(
                source_registry.unionByName(
                    get_new_registry_entries(self.records, source_registry, mart)
                ),
                run_id,
            )

    def publish(self, mart: Mart, run_id: str | None = None) -> None:
        """Save the registry, then publish the tables concurrently from that registry version.

        A mart without a registry starts from the source's. Rerunning after an interruption completes the refresh.
        Reusing the ``run_id`` skips completed tables; omitting it rewrites everything.
        """
        registry_table = mart.table(REGISTRY)
        if run_id is None or registry_table.label() != run_id:
            self.register(mart, run_id)
        registry = registry_table.read()

        def publish_table(name: str) -> None:
            if name == CROSSWALK:
                upsert_crosswalk(mart.table(name), registry, run_id)
            else:
                mart.table(name).replace(self.build(name, registry), run_id)

        pending = [
            name
            for name in self.tables
            if run_id is None or mart.table(name).label() != run_id
        ]
        run_concurrently(mart.spark, publish_table, pending)

    def build(self, table: str, registry: DataFrame) -> DataFrame:
        """Build the customer dimension or an activity table using ``registry``."""
        if table == CUSTOMER_DIMENSION:
            rules = (self.staging[name] for name in schemas.RULE_TABLES)
            return builders.build_customer_dimension(
                self.records, registry, *rules, as_of=self.as_of, options=self.options
            )
        return build_activity_table(self.staging, table, registry)


def build_activity_table(
    staging: Staging, table: str, registry: DataFrame
) -> DataFrame:
    """Build one of the five activity tables, resolving user ids through ``registry``."""
    return _ACTIVITY_BUILDERS[table](*staging.tables(*REQUIRED_INPUTS[table]), registry)


def upsert_crosswalk(
    crosswalk: StoredTable, registry: DataFrame, label: str | None = None
) -> None:
    """Upsert the registry into the published crosswalk, keeping ids that exist only in the crosswalk.

    When large, both tables are bucketed identically, so neither is shuffled.
    """
    published = crosswalk.read(default=registry.limit(0))
    crosswalk.replace(
        published.join(registry, "id", "left_anti").unionByName(registry), label
    )


def sample_staging(
    staging: Staging,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    tables: Sequence[str] = SAMPLED_TABLES,
) -> Staging:
    """Return staging with ``tables`` replaced by independent samples, for a trial run."""

    def sample_table(table: str) -> DataFrame:
        df = (
            builders.receipts_since(staging[table])
            if table == schemas.RECEIPTS
            else staging[table]
        )
        return materialize(
            uniform_sample(df.withColumn("_table", F.lit(table)), size, seed).drop(
                "_table"
            )
        )

    return staging.replacing(run_concurrently(staging.spark, sample_table, tables))
