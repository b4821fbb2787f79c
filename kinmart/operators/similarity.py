"""Exact similarity joins on names: find every qualifying pair without an all-pairs comparison.

A high score allows only a few edits, so similar names share a blocking key from :mod:`name_keys` or, for long names,
:mod:`gapped_keys`. An equi-join on the keys generates candidate pairs, cheap bounds prune most false positives, and the
remaining pairs are scored in full. Keys can also be persisted as an index to match new names incrementally.

Each input table of names must have a distinct, non-null ``name`` as its first column, and is scanned several times.
"""

import json
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.kernels import matched_characters
from kinmart.operators import name_keys
from kinmart.operators.blocking import (
    TILE_ROWS,
    BlockingScheme,
    Members,
    join_blocks,
    join_on_block_keys,
    choose_blocking_scheme,
    repartition_pairs,
)
from kinmart.operators.bloom import bloom_prefilter
from kinmart.operators.gapped_keys import Segments
from kinmart.operators.rows import union_all
from kinmart.operators.skew import materialize_if_large

SIMILARITY_CUTOFF = 0.88

_MAX_MASKED_BUDGET = 8
_MAX_SEGMENTED_BUDGET = 30
# More masks make each key more selective, which is only worthwhile when many names are similar.
MASKS_PER_NAME = (21, 126, 495)
# Up to this total length, long names produce too few candidate pairs to justify computing key frequencies first.
FEW_LONG_CHARACTERS = 100_000


def find_similar_pairs(
    names: DataFrame, cutoff: float = SIMILARITY_CUTOFF, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``name``, ``candidate`` and ``score`` for each ordered pair of distinct names scoring at least ``cutoff``.

    The score is 2 * matched characters / combined length. It is not necessarily symmetric.
    """
    bounds = _CutoffBounds(cutoff)
    side = _Side.of(names, bounds)
    return _score_both_directions(
        _verify_candidates(
            _generate_candidates(side, side, bounds, _is_canonical_pair(), tile_rows),
            side,
            side,
            bounds,
        ),
        bounds,
    )


def find_similar_between(
    names: DataFrame, candidates: DataFrame, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Like :func:`find_similar_pairs`, but take candidates from a separate table. Identical names score 1."""
    bounds = _CutoffBounds(cutoff)
    left = _Side.of(names, bounds)
    right = _Side.of(candidates, bounds)
    is_strictly_longer = F.col("longer_size") > F.col("shorter_size")
    name_longer = _verify_candidates(
        _generate_candidates(left, right, bounds, F.lit(True)), left, right, bounds
    )
    name_shorter = _verify_candidates(
        _generate_candidates(right, left, bounds, is_strictly_longer),
        right,
        left,
        bounds,
    )
    return _score_pairs(
        name_longer.union(name_shorter.select("shorter", "longer")).toDF(
            "name", "candidate"
        ),
        bounds,
    )


def choose_mask_count(names: DataFrame, cutoff: float = SIMILARITY_CUTOFF) -> int:
    """Return the smallest number of masks per name that avoids generating too many candidate pairs."""
    members = Members.of(names)
    mask_counts = {
        _build_blocking_scheme(_CutoffBounds(cutoff), max_masks): max_masks
        for max_masks in MASKS_PER_NAME
    }
    return mask_counts[choose_blocking_scheme(members, members, mask_counts)]


def build_index_keys(
    names: DataFrame, masks: int, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Build the blocking keys to persist for ``names``. ``is_longer`` flags keys for the longer name of a pair.

    A name's keys are independent of other names, so new keys can be appended to an existing index as long as
    ``masks`` and ``cutoff`` are unchanged.
    """
    bounds = _CutoffBounds(cutoff)
    rows = Members.of(names).spread()
    key_builders = {True: _longer_keys, False: _shorter_keys}
    return union_all(
        build_keys(bounds, masks, rows).withColumn("is_longer", F.lit(is_longer))
        for is_longer, build_keys in key_builders.items()
    )


def find_new_similar_pairs(
    names: DataFrame,
    new_keys: DataFrame,
    old_keys: DataFrame,
    cutoff: float = SIMILARITY_CUTOFF,
) -> DataFrame:
    """Like :func:`find_similar_pairs`, but return only pairs that include at least one new name.

    ``names`` holds both old and new names; ``new_keys`` and ``old_keys`` come from :func:`build_index_keys`.
    Old names are never compared with each other, and a Bloom filter drops almost all old keys that no new name
    shares before the shuffle.
    """
    bounds = _CutoffBounds(cutoff)
    is_longer = F.col("is_longer")
    filtered_old_keys = materialize_if_large(
        bloom_prefilter(
            old_keys,
            new_keys.withColumn("is_longer", ~is_longer),
            ["block", "is_longer"],
        )
    )

    def join_index_keys(longer: DataFrame, shorter: DataFrame) -> DataFrame:
        longer = name_keys.in_role(longer.where(is_longer).drop("is_longer"), "longer")
        shorter = name_keys.in_role(
            shorter.where(~is_longer).drop("is_longer", "credit", "tokens"), "shorter"
        )
        return join_on_block_keys(
            longer, shorter, _is_canonical_pair() & bounds.may_match()
        )

    side = _Side.of(names, bounds)
    key_matches = join_index_keys(
        new_keys, new_keys.unionByName(filtered_old_keys)
    ).unionByName(join_index_keys(filtered_old_keys, new_keys))
    return _score_both_directions(
        _verify_candidates(key_matches, side, side, bounds), bounds
    )


def find_within_edit_distance(
    names: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``name``, ``candidate`` and ``distance`` for each pair within Levenshtein distance ``max_distance``."""
    # A substitution counts as one deletion plus one insertion.
    budget = 2 * max_distance

    def build_scheme(most: int) -> BlockingScheme:
        masks = F.from_json(
            F.lit(json.dumps(name_keys.build_deletion_masks(budget, most))),
            "array<string>",
        )

        def build_keys(rows: DataFrame, role: str) -> DataFrame:
            return name_keys.in_role(
                name_keys.masked_keys(name_keys.with_name_features(rows), masks), role
            )

        return BlockingScheme(
            lambda rows: build_keys(rows, "name"),
            lambda rows: build_keys(rows, "candidate"),
        )

    sides = Members.of(names), Members.of(candidates)
    within_bounds = F.abs(F.col("name_size") - F.col("candidate_size")) <= max_distance
    within_bounds &= name_keys.edit_distance_lower_bound("name", "candidate") <= budget
    key_matches = join_blocks(
        *sides,
        choose_blocking_scheme(*sides, map(build_scheme, MASKS_PER_NAME)),
        within_bounds,
    )
    pairs = name_keys.with_names(
        key_matches.select("name_id", "candidate_id").distinct(),
        name=names,
        candidate=candidates,
    )
    return pairs.withColumn(
        "distance", F.levenshtein("name", "candidate", max_distance)
    ).where(F.col("distance") >= 0)


class _CutoffBounds:
    """Length and edit bounds implied by a similarity cutoff, computed in exact arithmetic."""

    def __init__(self, cutoff: float):
        if not 0.6 <= cutoff < 1:
            raise ValueError("the cut-off must be at least 0.6 and below 1")
        self.cutoff = Fraction(str(cutoff))
        self.edit_rate = 2 * (1 - self.cutoff)

    def budget(self, longer_size: Column) -> Column:
        """Return the maximum number of edits between a name and a match of equal or shorter length."""
        return F.floor(_multiply_by_fraction(longer_size, self.edit_rate)).cast("int")

    def is_segmented(self, longer_size: Column) -> Column:
        """Return whether pairs whose longer name has this length are blocked on segment keys."""
        return self.budget(longer_size).between(
            _MAX_MASKED_BUDGET + 1, _MAX_SEGMENTED_BUDGET
        )

    def is_long(self, longer_size: Column) -> Column:
        """Return whether pairs whose longer name has this length are blocked on gapped keys."""
        return self.budget(longer_size) > _MAX_SEGMENTED_BUDGET

    def longest_partner(self, size: Column) -> Column:
        """Return the maximum length of a name that can match a name of length ``size``."""
        return F.floor(_multiply_by_fraction(size, (2 - self.cutoff) / self.cutoff))

    def matches_needed(self, total_size: Column) -> Column:
        """Return the minimum number of matched characters a pair needs to reach the cutoff."""
        return F.ceil(_multiply_by_fraction(total_size, self.cutoff / 2)).cast("int")

    def most_edits(self, total_size: Column) -> Column:
        """Return the maximum number of unmatched characters allowed in a pair."""
        return total_size - 2 * self.matches_needed(total_size)

    def may_match(self) -> Column:
        """Return whether a pair of joined keys passes the length, character and position filters."""
        longer_size = F.col("longer_size")
        shorter_size = F.col("shorter_size")
        min_matches = self.matches_needed(longer_size + shorter_size)
        return (
            shorter_size.between(min_matches, longer_size)
            & (
                name_keys.edit_distance_lower_bound("longer", "shorter")
                <= self.most_edits(longer_size + shorter_size)
            )
            & (F.col("longer_at") - F.col("shorter_at")).between(
                min_matches - shorter_size, longer_size - min_matches
            )
        )


class _Side(NamedTuple):
    """One side of a similarity join: its names and the total length of the long ones."""

    members: Members
    long_characters: int

    @classmethod
    def of(cls, names: DataFrame, bounds: _CutoffBounds) -> "_Side":
        size = F.length("name")
        long_size = F.when(bounds.is_long(bounds.longest_partner(size)), size)
        count, long_characters = names.agg(F.count("*"), F.sum(long_size)).first()
        return cls(Members(names, count), long_characters or 0)


def _multiply_by_fraction(size: Column, factor: Fraction) -> Column:
    return size.cast("long") * factor.numerator / factor.denominator


def _index_segment_keys(names: DataFrame, bounds: _CutoffBounds) -> DataFrame:
    size = F.col("size")
    segmented_names = names.where(bounds.is_segmented(size))
    segments = segmented_names.withColumn(
        "number", F.explode(F.sequence(F.lit(0), bounds.budget(size)))
    )
    return name_keys.segment_keys(
        segments, size, bounds.budget(size) + 1, F.col("number"), F.lit(0)
    )


def _probe_segment_keys(names: DataFrame, bounds: _CutoffBounds) -> DataFrame:
    """Build a probe key for each candidate length and each number of deletions and insertions before a segment."""
    size, partner_size, deleted, inserted = map(
        F.col, ("size", "partner", "deleted", "inserted")
    )
    min_matches = bounds.matches_needed(size + partner_size)
    max_partner_size = bounds.longest_partner(size).cast("int")
    probes = (
        names.where(
            (bounds.budget(max_partner_size) > _MAX_MASKED_BUDGET)
            & (bounds.budget(size) <= _MAX_SEGMENTED_BUDGET)
        )
        .withColumn("partner", F.explode(F.sequence(size, max_partner_size)))
        .where(bounds.is_segmented(partner_size))
        .withColumn(
            "deleted", F.explode(F.sequence(F.lit(0), partner_size - min_matches))
        )
        .withColumn("inserted", F.explode(F.sequence(F.lit(0), size - min_matches)))
    )
    return name_keys.segment_keys(
        probes,
        partner_size,
        bounds.budget(partner_size) + 1,
        deleted + inserted,
        inserted - deleted,
    )


def _masked_keys(
    names: DataFrame, most: int, min_budget: Column, max_budget: Column
) -> DataFrame:
    """Build keys using up to ``most`` deletion masks for each edit budget from ``min_budget`` to ``max_budget``."""
    masks_by_budget = [
        name_keys.build_deletion_masks(budget, most)
        for budget in range(_MAX_MASKED_BUDGET + 1)
    ]
    masks = F.from_json(F.lit(json.dumps(masks_by_budget)), "array<array<string>>")
    return name_keys.masked_keys(
        names, F.flatten(F.slice(masks, min_budget + 1, max_budget - min_budget + 1))
    )


def _longer_keys(
    bounds: _CutoffBounds, most: int, rows: DataFrame, with_long: bool = True
) -> DataFrame:
    """Build blocking keys for the longer name of a pair, using its own edit budget."""
    names = name_keys.with_name_features(rows)
    size = F.col("size")
    keys = [
        _masked_keys(names, most, bounds.budget(size), bounds.budget(size)),
        _index_segment_keys(names, bounds),
    ]
    if with_long:
        keys.append(
            Segments.widest(bounds.edit_rate, 1).all_keys(
                names.where(bounds.is_long(size))
            )
        )
    return union_all(keys)


def _shorter_keys(
    bounds: _CutoffBounds, most: int, rows: DataFrame, with_long: bool = True
) -> DataFrame:
    """Build blocking keys for the shorter name of a pair, covering the edit budget of every possible match."""
    names = name_keys.with_name_features(rows)
    size = F.col("size")
    max_partner_size = bounds.longest_partner(size)
    keys = [
        _masked_keys(names, most, bounds.budget(size), bounds.budget(max_partner_size)),
        _probe_segment_keys(names, bounds),
    ]
    if with_long:
        keys.append(
            Segments.widest(bounds.edit_rate, 1).partner_keys(
                names.where(bounds.is_long(max_partner_size)), max_partner_size
            )
        )
    return union_all(keys)


def _build_blocking_scheme(
    bounds: _CutoffBounds, most: int, with_long: bool = True
) -> BlockingScheme:
    return BlockingScheme(
        lambda rows: name_keys.in_role(
            _longer_keys(bounds, most, rows, with_long), "longer"
        ),
        lambda rows: name_keys.in_role(
            _shorter_keys(bounds, most, rows, with_long), "shorter"
        ),
    )


def _rarest_long_keys(
    longer: DataFrame, shorter: DataFrame, bounds: _CutoffBounds
) -> list[DataFrame]:
    """Build both sides' keys for long-name pairs: the most selective key type, pruned to the rarest keys needed."""
    size = F.col("size")
    max_partner_size = bounds.longest_partner(size)
    keys = Segments.widest(bounds.edit_rate, 2).rarest_keys(
        name_keys.with_name_features(longer).where(bounds.is_long(size)),
        name_keys.with_name_features(shorter).where(bounds.is_long(max_partner_size)),
        bounds.budget(size),
        max_partner_size,
    )
    return list(map(name_keys.in_role, keys, ("longer", "shorter")))


def _is_canonical_pair() -> Column:
    """Return a condition that keeps only one ordering of each pair in a self-join."""
    return (F.col("longer_size") > F.col("shorter_size")) | (
        F.col("longer_id") < F.col("shorter_id")
    )


def _generate_candidates(
    longer: _Side,
    shorter: _Side,
    bounds: _CutoffBounds,
    pair_filter: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join ``longer`` names to ``shorter`` (or equally long) names on their blocking keys, applying ``pair_filter``."""
    has_few_long = (
        min(longer.long_characters, shorter.long_characters) <= FEW_LONG_CHARACTERS
    )
    sides = (longer.members, shorter.members)
    join_condition = pair_filter & bounds.may_match()
    scheme = choose_blocking_scheme(
        *sides,
        map(
            partial(_build_blocking_scheme, bounds, with_long=has_few_long),
            MASKS_PER_NAME,
        ),
    )
    key_matches = join_blocks(*sides, scheme, join_condition, tile_rows)
    if has_few_long:
        return key_matches
    long_keys = _rarest_long_keys(longer.members.rows, shorter.members.rows, bounds)
    return union_all(
        [key_matches, join_on_block_keys(*long_keys, join_condition, tile_rows)]
    )


def _verify_candidates(
    key_matches: DataFrame, longer: _Side, shorter: _Side, bounds: _CutoffBounds
) -> DataFrame:
    """Deduplicate key matches into (``longer``, ``shorter``) name pairs and prune them by the edit bounds."""
    pair_columns = [
        "longer_id",
        "shorter_id",
        "longer_size",
        "shorter_size",
        "longer_tokens",
    ]
    is_long = bounds.is_long(F.col("longer_size"))
    max_edits = bounds.most_edits(F.col("longer_size") + F.col("shorter_size"))
    by_segment = repartition_pairs(
        key_matches, longer.members.size, *pair_columns[:2]
    ).groupBy(*pair_columns, "longer_at")
    pair_credits = (
        by_segment.agg(F.max("longer_credit").alias("credit"))
        .groupBy(pair_columns)
        .agg(F.sum("credit").alias("credit"))
    )
    pair_ids = pair_credits.where(
        ~is_long | (F.col("credit") >= F.col("longer_tokens") - max_edits)
    )
    pairs = name_keys.with_names(
        pair_ids, longer=longer.members.rows, shorter=shorter.members.rows
    )
    return pairs.where(
        is_long | (F.levenshtein("longer", "shorter") <= max_edits)
    ).select("longer", "shorter")


def _score_both_directions(pairs: DataFrame, bounds: _CutoffBounds) -> DataFrame:
    both_directions = F.stack(F.lit(2), "longer", "shorter", "shorter", "longer").alias(
        "name", "candidate"
    )
    return _score_pairs(pairs.select(both_directions), bounds)


def _score_pairs(pairs: DataFrame, bounds: _CutoffBounds) -> DataFrame:
    """Add a ``score`` to each (``name``, ``candidate``) pair and keep the pairs that reach the cutoff."""

    @F.pandas_udf("int")
    def count_matches(
        candidates: pd.Series, names: pd.Series, min_matches: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(matched_characters, candidates, names, min_matches), dtype="int32"
        )

    total_size = F.length("name") + F.length("candidate")
    min_matches = bounds.matches_needed(total_size)
    # Mark the UDF nondeterministic so Spark doesn't evaluate it once for the filter and again for the score.
    match_counts = pairs.withColumn(
        "matches", count_matches.asNondeterministic()("candidate", "name", min_matches)
    )
    score = F.coalesce(F.try_divide(2 * F.col("matches"), total_size), F.lit(1.0))
    return match_counts.where(F.col("matches") >= min_matches).select(
        "name", "candidate", score.alias("score")
    )
