"""Reduce join shuffles by prefiltering rows with a Bloom filter of the other side's keys.

Spark only injects runtime Bloom filters into inner and semi joins with a small, filtered side. This implementation
also supports left and anti joins, and tables about 20 times too large to broadcast. False positives never affect
the result, because the exact join still runs afterwards.

The session config ``spark.kinmart.maxBloomKeys`` sets the maximum number of keys to build a filter for.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.operators.skew import is_small, lookup, needs_shuffle, align_key_types
from kinmart.sources.scratch import materialize

MAX_KEYS_CONF = "spark.kinmart.maxBloomKeys"
DEFAULT_MAX_KEYS = 20_000_000
# These values give a false positive rate of about 1 in 60.
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 5
_PROBE_SAMPLE_ROWS = 200


def _get_max_keys(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MAX_KEYS_CONF, str(DEFAULT_MAX_KEYS)))


def _word_index(keys: Sequence[str], n_words: int) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*keys), 6 * _BITS_PER_KEY) % n_words).alias(
        "_word"
    )


def _bits(keys: Sequence[str]) -> Column:
    positions = (
        F.shiftright(F.xxhash64(*keys), 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter (Putze et al., 2007) stored as a DataFrame of 64-bit words.

    All bits for a key are in the same word, so a membership test takes a single lookup.
    """

    keys: Sequence[str]
    words: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], n_keys: int | None = None
    ) -> "BloomFilter | None":
        """Build a filter on the ``keys`` of ``table``, or return None if it would be too large to broadcast."""
        n_keys = table.count() if n_keys is None else n_keys
        if n_keys > _get_max_keys(table):
            return None
        n_words = n_keys // _KEYS_PER_WORD + 1
        words = table.groupBy(_word_index(keys, n_words)).agg(
            F.bit_or(_bits(keys)).alias("_bits")
        )
        return cls(keys, materialize(words), n_words)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Key types must match the build table's."""
        probed_df = rows.select("*", _word_index(self.keys, self.n_words)).join(
            F.broadcast(self.words), "_word", "left"
        )
        may_match = _bits(self.keys).bitwiseAND(F.bitwise_not("_bits")).eqNullSafe(0)
        return tuple(
            probed_df.where(predicate).drop("_word", "_bits")
            for predicate in (may_match, ~may_match)
        )


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to those whose key may be in ``table``, without shuffling them.

    The result can include false positives. If the table is too large for a filter, all rows are returned.
    """
    bloom_filter = BloomFilter.of(table, keys)
    return bloom_filter.split(rows)[0] if bloom_filter else rows


def split_by_possible_match(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those whose key may be in ``table`` and those whose key definitely is not.

    Null is treated as a regular key value, and no key appears in both outputs.
    Return ``(rows, None)`` if ``rows`` is small or ``table`` is too large.
    """
    bloom_filter = (
        None
        if is_small(rows)
        else BloomFilter.of(align_key_types(table, rows, keys), keys)
    )
    return bloom_filter.split(rows) if bloom_filter else (rows, None)


def split_by_possible_duplicate(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Like :func:`split_by_possible_match`, for keys duplicated within ``rows``. Only key hashes are shuffled."""
    if is_small(rows):
        return rows, None
    hashed_df = rows.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().where(F.col("count") > 1).select("_hash")
    )
    candidate_df, unique_df = split_by_possible_match(
        hashed_df, duplicate_hashes, ["_hash"]
    )
    return (
        (rows, None)
        if unique_df is None
        else (candidate_df.drop("_hash"), unique_df.drop("_hash"))
    )


def _build_filter_if_selective(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> BloomFilter | None:
    """Build a filter on ``table`` if sampling shows that unmatched rows are the majority and outnumber its keys."""
    if not needs_shuffle(rows, table) or (n_keys := table.count()) > _get_max_keys(
        table
    ):
        return None
    if (n_rows := rows.count()) <= n_keys:
        return None
    key_hash = F.xxhash64(*keys)
    sample_df = rows.select(key_hash).sample(
        min(1.0, _PROBE_SAMPLE_ROWS / n_rows), seed=1
    )
    sampled_hashes = [value for (value,) in sample_df.collect()]
    matched_hashes = {
        value
        for (value,) in table.select(key_hash)
        .where(key_hash.isin(sampled_hashes))
        .collect()
    }
    miss_rate = sum(value not in matched_hashes for value in sampled_hashes) / max(
        len(sampled_hashes), 1
    )
    return (
        BloomFilter.of(table, keys, n_keys)
        if miss_rate > max(0.5, n_keys / n_rows)
        else None
    )


def screened_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup`, but if most rows are unmatched, a Bloom filter lets nearly all of those skip the shuffle."""
    table = align_key_types(table, rows, keys)
    bloom_filter = _build_filter_if_selective(rows, table, keys)
    if bloom_filter is None:
        return lookup(rows, table, keys, how)
    candidate_df, unmatched_df = bloom_filter.split(rows)
    # Spark would push a semi or anti join below the filter, so rewrite them as inner and left joins.
    flagged_table = (
        table.select(*keys) if how in ("left_semi", "left_anti") else table
    ).withColumn("_found", F.lit(True))
    if how in ("inner", "left_semi"):
        return lookup(candidate_df, flagged_table, keys).drop("_found")
    joined_df = lookup(candidate_df, flagged_table, keys, "left")
    joined_df = joined_df.where(F.isnull("_found")) if how == "left_anti" else joined_df
    return joined_df.drop("_found").unionByName(unmatched_df, allowMissingColumns=True)


def semi_join_on_key(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is non-null and present in ``other_df``."""
    return screened_lookup(
        rows, other_df.select(key).dropna().distinct(), [key], "left_semi"
    ).select(rows.columns)
