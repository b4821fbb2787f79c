"""Clean the names in a column and unify near-duplicate spellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.text import clean_name
from kinmart.operators.bloom import screened_lookup
from kinmart.operators.graph import resolve_chains
from kinmart.operators.rows import keep_first_per_key
from kinmart.operators.similarity import SIMILARITY_CUTOFF, find_similar_pairs
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.sources.scratch import materialize


def distinct_spellings(df: DataFrame, column: str, timestamp_column: str) -> DataFrame:
    """Return each distinct non-null ``spelling`` in ``column`` with its cleaned ``name`` and ``first_seen`` time.

    Rows are grouped before cleaning, so each spelling is cleaned only once.
    """
    by_spelling = df.where(F.col(column).isNotNull()).groupBy(
        F.col(column).alias("spelling")
    )
    return by_spelling.agg(F.min(timestamp_column).alias("first_seen")).withColumn(
        "name", clean_name(F.col("spelling"))
    )


def distinct_names(spellings: DataFrame) -> DataFrame:
    """Materialize each cleaned ``name`` from :func:`distinct_spellings` with its earliest ``first_seen``."""
    return materialize(
        spellings.groupBy("name").agg(F.min("first_seen").alias("first_seen"))
    )


def select_best_matches(pairs: DataFrame) -> DataFrame:
    """Select the highest-scoring pair for each name, breaking ties by candidate in descending order."""
    return keep_first_per_key(pairs, ["name"], [F.desc("score"), F.desc("candidate")])


def _first_seen_sort_key(timestamp_column: str, name_column: str) -> Column:
    return F.struct(
        F.col(timestamp_column).isNull().alias("undated"),
        F.col(timestamp_column).alias("seen"),
        F.col(name_column).alias("name"),
    )


def build_alias_table(names: DataFrame, cutoff: float = SIMILARITY_CUTOFF) -> DataFrame:
    """Return ``name``, ``first_seen``, ``best_match`` and ``alias`` for each name from :func:`distinct_names`."""
    return assign_aliases(names, select_best_matches(find_similar_pairs(names, cutoff)))


def assign_aliases(names: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the alias table (see :func:`build_alias_table`) from the output of :func:`select_best_matches`.

    Names are considered in first-seen order. Each is aliased to its best match, but is skipped if that match
    came earlier and was not itself skipped. The rule needs no sequential processing: along a chain of
    successively earlier matches every second name is skipped, so the parity of a name's hop count decides.
    """
    best_matches = matches.select("name", F.col("candidate").alias("best_match"))
    timestamped_matches = lookup(
        materialize_if_large(best_matches),
        names.toDF("best_match", "match_seen"),
        ["best_match"],
    )
    matched = materialize(names.join(timestamped_matches, "name", "left"))
    backward_edges = matched.where(
        _first_seen_sort_key("match_seen", "best_match")
        < _first_seen_sort_key("first_seen", "name")
    )
    chains = resolve_chains(
        backward_edges.select(
            F.col("name").alias("node"), F.col("best_match").alias("target")
        ).dropna()
    )
    is_skipped = F.coalesce(F.col("hops").bitwiseAND(1) == 1, F.lit(False))
    return matched.join(
        chains.withColumnRenamed("node", "name"), "name", "left"
    ).select(
        "name",
        "first_seen",
        "best_match",
        F.when(~is_skipped, F.col("best_match")).alias("alias"),
    )


def with_unified_names(
    df: DataFrame, column: str, timestamp_column: str, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Replace each value of ``column`` with the alias of its cleaned name, falling back to the cleaned name.

    Spellings are ordered by ``timestamp_column``. Aliases are applied once, not resolved transitively.
    """
    spellings = materialize_if_large(distinct_spellings(df, column, timestamp_column))
    aliases = build_alias_table(distinct_names(spellings), cutoff).select(
        "name", "alias"
    )
    # Every name matches, but an inner join would push its null check below the aggregation and clean every input row.
    unified = lookup(spellings, aliases, ["name"], "left").select(
        F.col("spelling").alias(column), F.coalesce("alias", "name").alias("_unified")
    )
    changes = materialize(unified.where(F.col(column) != F.col("_unified")))
    replaced = screened_lookup(df, changes, [column], "left").withColumn(
        column, F.coalesce("_unified", column)
    )
    return replaced.select(df.columns)
