"""Jobs that normalize and fuzzy-match customer-entered brand names and the store names on receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.text import normalize_name, clean_name
from kinmart.operators.graph import resolve_chains, with_clusters
from kinmart.operators.similarity import (
    SIMILARITY_CUTOFF,
    find_similar_between,
    find_similar_pairs,
)
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.operators.spellings import (
    build_alias_table,
    select_best_matches,
    distinct_names,
    distinct_spellings,
    with_unified_names,
)
from kinmart.operators.transliteration import with_ascii_spelling
from kinmart.sources.schemas import INTERESTS, LEASES, RECEIPTS
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_table, read_tables


def _count_raw_brands(interests: DataFrame) -> DataFrame:
    return (
        interests.where(F.col("marca").isNotNull())
        .groupBy("marca")
        .agg(F.count("*").alias("row_count"))
    )


def _read_brand_names(spark: SparkSession, source: Source) -> DataFrame:
    return distinct_names(
        distinct_spellings(read_table(spark, source, INTERESTS), "marca", "criado")
    )


def _count_brands_ignoring_case(interests: DataFrame) -> DataFrame:
    grouped = _count_raw_brands(interests).groupBy(
        normalize_name(F.col("marca")).alias("name")
    )
    return materialize(grouped.agg(F.sum("row_count").alias("row_count"))).where(
        F.col("name").isNotNull()
    )


def clean_brand_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw brand name with its cleaned form (ASCII letters and single spaces) and row count."""
    raw_brands = _count_raw_brands(read_table(spark, source, INTERESTS))
    return raw_brands.select(
        "marca", clean_name(F.col("marca")).alias("name"), "row_count"
    )


def transliterate_brand_names(
    spark: SparkSession, source: Source, units: DataFrame | None = None
) -> DataFrame:
    """Transliterate each raw brand name to ASCII before cleaning, so that non-Latin names aren't erased.

    ``units`` overrides the built-in transliteration table.
    """
    raw_brands = materialize_if_large(
        _count_raw_brands(read_table(spark, source, INTERESTS))
    )
    return with_ascii_spelling(raw_brands, "marca", units).select(
        "marca", "ascii_name", "name", "row_count"
    )


def similar_names(
    spark: SparkSession, source: Source, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Return all ordered pairs of similar brand names, flagging each name's best match."""
    pairs = materialize(find_similar_pairs(_read_brand_names(spark, source), cutoff))
    best_matches = select_best_matches(pairs).select(
        "name", F.col("candidate").alias("best")
    )
    return lookup(pairs, best_matches, ["name"]).select(
        *pairs.columns, (F.col("candidate") == F.col("best")).alias("is_best")
    )


def best_name_match(
    spark: SparkSession, source: Source, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Return the best fuzzy match for each brand name that is similar to at least one other."""
    return select_best_matches(
        find_similar_pairs(_read_brand_names(spark, source), cutoff)
    )


def brand_aliases(
    spark: SparkSession, source: Source, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Build the mapping from brand name to alias, for manual review and reuse."""
    return build_alias_table(_read_brand_names(spark, source), cutoff)


def resolve_alias_chains(
    spark: SparkSession, source: Source, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Resolve aliases transitively, returning each brand name with its final name and hop count."""
    aliases = materialize(
        brand_aliases(spark, source, cutoff).select("name", "alias")
    ).toDF("node", "target")
    return aliases.join(resolve_chains(aliases.dropna()), "node", "left").select(
        F.col("node").alias("name"),
        F.coalesce("end", "node").alias("final_name"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
    )


def unify_brands(
    spark: SparkSession, source: Source, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Return every declared interest with its raw and standardized brand name."""
    interests = read_table(spark, source, INTERESTS)
    df = interests.select(
        "id", "origem", "criado", F.col("marca").alias("marca_raw"), "marca"
    )
    return with_unified_names(df, "marca", "criado", cutoff)


def unify_store_names(
    spark: SparkSession, source: Source, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Return every receipt with its raw and standardized store name. Numbered branches are merged."""
    df = read_table(spark, source, RECEIPTS).select(
        "transacaoid", "data", F.col("loja").alias("loja_raw"), "loja"
    )
    return with_unified_names(df, "loja", "data", cutoff)


def brand_clusters(
    spark: SparkSession, source: Source, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Cluster similar brand names into connected components, ignoring case. The most frequent name is canonical."""
    names = _count_brands_ignoring_case(read_table(spark, source, INTERESTS))
    edges = find_similar_pairs(names, cutoff).select(
        F.col("name").alias("a"), F.col("candidate").alias("b")
    )
    frequency_order = F.struct(-F.col("row_count"), "name")
    return with_clusters(
        names, "name", edges, frequency_order, head="canonical", size="cluster_size"
    )


def match_brands_to_chains(
    spark: SparkSession, source: Source, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Match each brand name to the most similar tenant chain. Unmatched brands have demand but no store."""
    interests, leases = read_tables(spark, source, INTERESTS, LEASES)
    names = _count_brands_ignoring_case(interests)
    normalized_chains = leases.groupBy(normalize_name(F.col("rede")).alias("name")).agg(
        F.max("rede").alias("rede")
    )
    chains = materialize(normalized_chains).where(F.col("name").isNotNull())
    scored = find_similar_between(names, chains, cutoff).join(
        chains.withColumnRenamed("name", "candidate"), "candidate"
    )
    best_matches = scored.groupBy("name").agg(
        F.max(F.struct("score", "rede")).alias("best")
    )
    return names.join(best_matches, "name", "left").select(
        "name", "row_count", "best.rede", "best.score"
    )
