"""Jobs that build and publish the customer mart, in full or one table at a time.

Each returns what it published as read back from ``destination``. Without a destination it publishes to a
new scratch directory. The source is never modified. With ``trial``, a single-table job delegates to
:func:`trial_one_table`.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.times import timestamp_ntz_literal
from kinmart.operators.rows import literal_table, union_all
from kinmart.plans.builders import DimensionOptions, count_rows_per_user
from kinmart.plans.defaults import AS_OF, RECEIPTS_SINCE, SAMPLE_SIZE, SEED
from kinmart.plans.refresh import (
    REQUIRED_INPUTS,
    SAMPLED_TABLES,
    Refresh,
    build_activity_table,
    get_new_registry_entries,
    sample_staging,
    open_staging_for_mart,
)
from kinmart.sources import mart as marts
from kinmart.sources.mart import (
    CUSTOMER_DIMENSION,
    MART_TABLES,
    FULL_REFRESH_TABLES,
    Destination,
    Mart,
)
from kinmart.sources.schemas import CROSSWALK, CUSTOMERS, REGISTRY, SOURCE_TABLES
from kinmart.sources.staging import Source, open_staging

DIMENSION_EXPORT = "d_clientes_export"


def mart_refresh(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
    run_id: str | None = None,
    trial: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Rebuild the whole mart against one updated registry, and report row and user counts per table.

    A new destination starts from copies of the source's registry and crosswalk. Reuse a ``run_id`` to
    resume an interrupted run. With ``trial``, this delegates to :func:`mart_trial_run`.
    """
    if trial:
        return mart_trial_run(spark, source, destination, as_of, seed)
    mart = Mart(spark, destination)
    refresh = Refresh(open_staging_for_mart(mart, source), as_of=as_of)
    mart.adopt(refresh.staging)
    refresh.publish(mart, run_id)
    return table_sizes(mart)


def table_sizes(mart: Mart, tables: Sequence[str] = MART_TABLES) -> DataFrame:
    """Return the ``row_count`` and ``user_count`` of each given mart table, by ``table_name``."""
    published = {name: mart.table(name).read().select("userid") for name in tables}
    return _count_per_table(
        mart.spark,
        published,
        row_count=F.count("*"),
        user_count=F.count_distinct("userid"),
    )


def mart_trial_run(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
    seed: int = SEED,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Run a trial refresh on sampled inputs, and report input and output row counts for each fully refreshed table.

    The trial starts from production's identity state, but publishes only under ``<destination>/trial``.
    """
    production = Mart(spark, destination)
    staging = open_staging_for_mart(production, source)
    staging.tables(*SOURCE_TABLES, REGISTRY, CROSSWALK)
    identity_state = {
        name: production.table(name).read(default=staging[name])
        for name in (REGISTRY, CROSSWALK)
    }
    samples = sample_staging(staging, size, seed).replacing(identity_state)
    trial_mart = production.trial()
    trial_mart.reset(samples)
    for name in (marts.ERASURES, marts.REDIRECTS):
        if production.table(name).exists():
            trial_mart.table(name).replace(production.table(name).read())
    Refresh(samples, as_of=as_of).publish(trial_mart)
    tagged_tables = {
        name: union_all(
            df.select(F.lit(is_input).alias("is_input"))
            for is_input, df in (
                (True, samples[REQUIRED_INPUTS[name][0]]),
                (False, trial_mart.table(name).read()),
            )
        )
        for name in FULL_REFRESH_TABLES
    }
    return _count_per_table(
        spark,
        tagged_tables,
        rows_read=F.count_if("is_input"),
        row_count=F.count_if(~F.col("is_input")),
    )


def trial_one_table(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    table: str = marts.TRANSACTION_FACT,
    as_of: date = AS_OF,
    seed: int = SEED,
    size: int = SAMPLE_SIZE,
    options: DimensionOptions = DimensionOptions(),
) -> DataFrame:
    """Build one table from a sample of its primary staging table, and publish it only under ``<destination>/trial``.

    The production registry is used as is. For the dimension, the sample's new ids are added but not saved.
    """
    primary_input = REQUIRED_INPUTS.get(table, ())[:1]
    if not set(primary_input) & set(SAMPLED_TABLES):
        raise ValueError(f"{table} cannot be tried on a sample")
    production = Mart(spark, destination)
    samples = sample_staging(
        open_staging_for_mart(production, source), size, seed, primary_input
    )
    registry = (
        production.table(REGISTRY)
        .read(default=samples[REGISTRY])
        .select("id", "userid")
    )
    if table == CUSTOMER_DIMENSION:
        refresh = Refresh(samples, [table], as_of, options)
        df = refresh.build(
            table,
            registry.unionByName(
                get_new_registry_entries(refresh.records, registry, production)
            ),
        )
    else:
        df = build_activity_table(samples, table, registry)
    trial_table = production.trial().table(table)
    trial_table.replace(df)
    return trial_table.read()


def _count_per_table(
    spark: SparkSession, tables: Mapping[str, DataFrame], **counts: Column
) -> DataFrame:
    """Compute one row of counts per table in a single aggregation. Empty tables get zeros."""
    combined = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    table_counts = combined.groupBy("table_name").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    table_names = literal_table(
        spark, "table_name string", [(name,) for name in tables]
    )
    return table_names.join(table_counts, "table_name", "left").fillna(0)


def mart_first_load(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the mart without inheriting any identity state, and report each user's row counts across its tables."""
    mart = Mart(spark, destination)
    Refresh(
        open_staging_for_mart(mart, source).replacing({REGISTRY: None}), as_of=as_of
    ).publish(mart)
    table_by_column = {
        "id_count": CROSSWALK,
        "in_dimension": CUSTOMER_DIMENSION,
        **marts.ACTIVITY_TABLES,
    }
    counts = count_rows_per_user(
        {column: mart.table(name).read() for column, name in table_by_column.items()}
    )
    return counts.withColumn("in_dimension", F.col("in_dimension") > 0)


def mart_next_refresh(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
    first_run_on: date = date(2024, 1, 1),
) -> DataFrame:
    """Show how the customer dimension changes from one refresh to the next.

    The first run inherits no registry and reads only records updated before ``first_run_on``. The second reads
    all records, and extends the registry saved by the first.
    """
    staging = open_staging(spark, source).replacing({REGISTRY: None})
    initial_staging = staging.replacing(
        {
            CUSTOMERS: staging[CUSTOMERS].where(
                F.col("atualizado") < timestamp_ntz_literal(first_run_on)
            )
        }
    )
    mart_path = Mart(spark, destination).path
    before = mart_customers(spark, initial_staging, mart_path, as_of)
    return dimension_changes(before, mart_customers(spark, staging, mart_path, as_of))


def dimension_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two dimension versions: mark each ``userid`` added, removed, same or changed, and list changed columns."""
    compare_cols = sorted(set(after.columns) - {"userid"})
    old, new = F.col("old"), F.col("new")
    joined = before.select("userid", F.struct(*compare_cols).alias("old")).join(
        after.select("userid", F.struct(*compare_cols).alias("new")), "userid", "full"
    )
    changed_cols = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_cols)
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    return joined.select(
        "userid",
        change_type.alias("change"),
        F.when(change_type == "changed", changed_cols).alias("changed_columns"),
    )


def assign_user_ids(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Register every new identifiable source id and save the registry. ``is_new`` marks this run's entries."""
    mart = Mart(spark, destination)
    refresh = Refresh(open_staging_for_mart(mart, source), tables=())
    registry = mart.table(REGISTRY)
    existing_ids = registry.read(default=refresh.staging[REGISTRY]).select(
        "id", F.lit(False).alias("is_new")
    )
    refresh.register(mart)
    return registry.read().join(existing_ids, "id", "left").fillna({"is_new": True})


def mart_user_ids(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Upsert the updated registry into the crosswalk ``d_userid``, and report the action taken for each id."""
    mart = Mart(spark, destination)
    refresh = Refresh(open_staging_for_mart(mart, source), [CROSSWALK])
    crosswalk = mart.table(CROSSWALK)
    mart.adopt(refresh.staging, [CROSSWALK])
    before = crosswalk.read().toDF("id", "published")
    refresh.publish(mart)
    registered = (
        mart.table(REGISTRY).read().select("id", F.lit(True).alias("registered"))
    )
    action = (
        F.when(F.isnull("published"), "inserted")
        .when(F.isnull("registered"), "kept")
        .when(F.col("published") == F.col("userid"), "unchanged")
        .otherwise("updated")
    )
    joined = crosswalk.read().join(before, "id", "left").join(registered, "id", "left")
    return joined.select("id", "userid", action.alias("action"))


def _publish_table(
    spark: SparkSession,
    source: Source,
    destination: Destination,
    table: str,
    trial: bool = False,
    **settings,
) -> DataFrame:
    if trial:
        return trial_one_table(spark, source, destination, table, **settings)
    mart = Mart(spark, destination)
    Refresh(open_staging_for_mart(mart, source), [table], **settings).publish(mart)
    return mart.table(table).read()


def mart_customers(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
    options: DimensionOptions = DimensionOptions(),
    trial: bool = False,
) -> DataFrame:
    """Publish the customer dimension ``d_clientes``: one cleaned, age-banded row per user."""
    return _publish_table(
        spark,
        source,
        destination,
        CUSTOMER_DIMENSION,
        trial,
        as_of=as_of,
        options=options,
    )


def export_customer_dimension(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish ``d_clientes_export``: the dimension, newest first, with international phone and free-form date parsing.

    The table is a single directory whose files, read in name order, hold the rows in ``row_no`` order.
    """
    options = DimensionOptions(world_phones=True, free_dates=True, newest_first=True)
    mart = Mart(spark, destination)
    refresh = Refresh(
        open_staging_for_mart(mart, source), [CUSTOMER_DIMENSION], as_of, options
    )
    refresh.register(mart)
    export = mart.table(DIMENSION_EXPORT)
    export.replace(refresh.build(CUSTOMER_DIMENSION, mart.table(REGISTRY).read()))
    return export.read()


def mart_transactions(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    trial: bool = False,
    since: date = RECEIPTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Publish ``f_transacoes``: one row per receipt, with its buyer, tenant and amount band.

    The full fact table is published. ``since`` and ``until`` only filter the rows that are returned.
    """
    if trial:
        return trial_one_table(spark, source, destination, marts.TRANSACTION_FACT)
    mart = Mart(spark, destination)
    Refresh(open_staging_for_mart(mart, source), [marts.TRANSACTION_FACT]).publish(mart)
    return mart.transactions(since, until)


def mart_interests(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    trial: bool = False,
) -> DataFrame:
    """Publish ``d_interesses``: each user's declared brand interests."""
    return _publish_table(spark, source, destination, marts.INTEREST_TABLE, trial)


def mart_signups(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    trial: bool = False,
) -> DataFrame:
    """Publish ``f_cadastros``: each user's sign-ups, with the staging columns passed through."""
    return _publish_table(spark, source, destination, marts.SIGNUP_FACT, trial)


def mart_wifi_sessions(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish ``f_historico_acessos_individuais_wifi``: each person's Wi-Fi sessions."""
    return _publish_table(spark, source, destination, marts.WIFI_SESSION_FACT)


def mart_wifi_behavior(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish ``d_comportamento_wifi``: the Wi-Fi portal's counters, mapped to user ids."""
    return _publish_table(spark, source, destination, marts.WIFI_BEHAVIOR_TABLE)
