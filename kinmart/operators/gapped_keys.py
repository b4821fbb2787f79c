"""Blocking keys for long names, built from segments that tolerate an edit or two and selected by rarity.

At the usual similarity threshold, a match may have an edit in every fourth character. The only substring it is
guaranteed to share is then four characters long, and any two long names share one. Three steps keep the keys selective.

1. Reorder each name so that letters from one half of the alphabet come first, preserving their relative order. This
   adds no edits, and ten characters now span about three words instead of one and a half.
2. Split the longer name into segments. Each segment gets a key for every way to delete a few of its characters, and
   each position in the other name gets a key for every way to skip a few inserted characters.
3. Apply a prefix filter. A *token* is a segment paired with an edit count. Selecting a segment's first t tokens matches
   every name in which that segment has fewer than t edits. No match is lost as long as a name selects more tokens in
   total than a match has edits (Qin et al., 2018), whichever tokens those are. Each name therefore selects those whose
   keys are rarest on the other side of the join. Shared boilerplate gets no tokens, and distinctive text gets the most.

Each key of the longer name also carries ``tokens``, the number of tokens the name selected, and ``credit``, the number
selected for its segment minus the key's edits. A pair's total credit must cover the tokens that edits cannot explain.
"""

import json
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmart.operators.bloom import bloom_prefilter
from kinmart.operators.name_keys import NAME_FEATURE_COLUMNS
from kinmart.operators.prefix_filter import select_rarest_tokens, with_frequency
from kinmart.session import get_shuffle_partitions
from kinmart.sources.scratch import materialize

# Two halves of the alphabet with similar total frequency in Portuguese names. All other characters map to underscore.
_FRONT, _BACK = "arildcpbhxqy", "eosn mtuvgfzjkw_"
# Each window of characters is packed into a single integer as base-32 digits.
_DIGITS = "123456789abcdefghijklmnopqrs"
_DIGIT_BITS = 5
_WINDOW = 12
# Maximum fraction of its tokens that a name should require. The slack lets it skip frequent tokens.
_REQUIRED_KEY_FRACTION = Fraction(85, 100)
# Select one extra token per this many required tokens, so a single chance key match does not produce a candidate pair.
_REQUIRED_KEYS_PER_EXTRA = 24


@dataclass(frozen=True)
class Segments:
    """Key generator for segments of ``width`` characters that tolerate up to ``edits`` deletions and insertions."""

    width: int
    edits: int

    @classmethod
    def widest(cls, edit_rate: Fraction, edits: int) -> "Segments":
        """Return the widest segments that give enough tokens at ``edit_rate`` edits per character and 30 in total."""
        return cls(
            min(
                floor(_REQUIRED_KEY_FRACTION * (edits + 1) / edit_rate), _WINDOW - edits
            ),
            edits,
        )

    def all_keys(self, names: DataFrame) -> DataFrame:
        """Generate keys for all tokens of each name as the longer side of a pair, independently of other names."""
        token_counts = {"taken": F.lit(self.edits + 1), "tokens": self._tokens()}
        return self._keys_taken(self._segments(names).withColumns(token_counts))

    def partner_keys(self, names: DataFrame, max_length: Column) -> DataFrame:
        """Generate keys for each name as the shorter side of a pair, for longer names of up to ``max_length``."""
        patterns = []
        for deletions, insertions in self._edit_counts():
            length, span = self.width - deletions, self.width - deletions + insertions
            layouts = (
                offsets
                for offsets in combinations(range(span), length)
                if offsets[-1] - offsets[0] == span - 1
            )
            patterns += [(deletions, insertions, offsets) for offsets in layouts]
        return self._keys(_sliding_windows(names, max_length), patterns).select(
            *NAME_FEATURE_COLUMNS, "at", "block"
        )

    def rarest_keys(
        self,
        longer_df: DataFrame,
        shorter_df: DataFrame,
        max_edits: Column,
        max_length: Column,
    ) -> tuple[DataFrame, DataFrame]:
        """Return keys for the rarest tokens that cover ``max_edits`` in ``longer_df``, and keys for ``shorter_df``.

        Both results are materialized. The shorter side has many keys, but most match no segment and are dropped by a
        Bloom filter before any shuffle.
        """
        num_partitions = get_shuffle_partitions(longer_df.sparkSession)
        segments = materialize(
            self._segments(longer_df.repartition(num_partitions, "id"))
        )
        longer_keys = self._segment_keys(segments).select(
            "id", "size", "at", "edits", "block"
        )
        shorter_keys = self.partner_keys(
            shorter_df.repartition(num_partitions, "id"), max_length
        )
        shorter_keys = materialize(
            bloom_prefilter(shorter_keys, longer_keys, ["block"])
        )
        tokens = with_frequency(longer_keys, "block", shorter_keys).groupBy(
            "id", "size", "at", "edits"
        )
        # A segment's tokens must be selected in order, so rank them by cumulative frequency.
        cumulative_freq = F.sum(F.sum("frequency")).over(
            Window.partitionBy("id", "at").orderBy("edits")
        )
        prefix_len = F.least(
            self._tokens(),
            max_edits + 1 + F.floor(max_edits / _REQUIRED_KEYS_PER_EXTRA),
        ).cast("int")
        prefix = select_rarest_tokens(
            tokens.agg(cumulative_freq.alias("frequency")),
            "id",
            prefix_len,
            "edits",
            "at",
        )
        counts = prefix.groupBy("id", "at").agg(F.count("*").cast("int").alias("taken"))
        selected = (
            segments.join(counts, ["id", "at"])
            .repartition(num_partitions, "id")
            .withColumn("tokens", prefix_len)
        )
        return materialize(self._keys_taken(selected)), shorter_keys

    def _edit_counts(self) -> list[tuple[int, int]]:
        return [
            (deletions, total - deletions)
            for total in range(self.edits + 1)
            for deletions in range(total + 1)
        ]

    def _tokens(self) -> Column:
        return F.floor(F.col("size") / self.width).cast("int") * (self.edits + 1)

    def _segments(self, names: DataFrame) -> DataFrame:
        start, size = F.col("at"), F.col("size")
        return _sliding_windows(names, size).where(
            (start % self.width == 0) & (start + self.width <= size)
        )

    def _segment_keys(self, segments: DataFrame) -> DataFrame:
        patterns = [
            (deletions, insertions, offsets)
            for deletions, insertions in self._edit_counts()
            for offsets in combinations(range(self.width), self.width - deletions)
        ]
        return self._keys(segments, patterns)

    def _keys_taken(self, segments: DataFrame) -> DataFrame:
        keys = self._segment_keys(segments).withColumn(
            "credit", F.col("taken") - F.col("edits")
        )
        return keys.where(F.col("credit") > 0).select(
            *NAME_FEATURE_COLUMNS, "at", "block", "credit", "tokens"
        )

    def _keys(
        self, windows: DataFrame, patterns: list[tuple[int, int, tuple[int, ...]]]
    ) -> DataFrame:
        """Hash each pattern's deletion and insertion counts and the characters at its offsets into a ``block`` key.

        Removing the gaps moves each character by only a few positions, so one shift and mask per distance is enough.
        """
        distances = range(self.edits + 1)
        pattern_rows = []
        for deletions, insertions, offsets in patterns:
            masks = [0 for _ in distances]
            for target, offset in enumerate(offsets):
                masks[offset - target] |= (1 << _DIGIT_BITS) - 1 << _DIGIT_BITS * target
            pattern_rows.append(
                {"deleted": deletions, "edits": deletions + insertions, "masks": masks}
            )
        pattern_array = F.from_json(
            F.lit(json.dumps(pattern_rows)),
            "array<struct<deleted: int, edits: int, masks: array<long>>>",
        )
        shifted = (
            F.shiftright("window", _DIGIT_BITS * n).bitwiseAND(F.col("masks")[n])
            for n in distances
        )
        packed_text = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
        block = F.xxhash64("magnitude", "deleted", "edits", packed_text)
        return windows.select("*", F.inline(pattern_array)).withColumn("block", block)


def _sliding_windows(names: DataFrame, max_length: Column) -> DataFrame:
    """Emit a packed ``window`` for each position ``at`` of each reordered name, first character in the lowest bits.

    Keys are bucketed by ``magnitude``, the bit length of the longer name's size. That size is at most ``max_length``.
    """
    normalized = F.lower(F.regexp_replace("name", "[^A-Za-z ]", "_"))
    reordered = F.concat(
        F.translate(normalized, _BACK, ""), F.translate(normalized, _FRONT, "")
    )
    digits = F.concat(
        F.translate(reordered, _FRONT + _BACK, _DIGITS), F.lit("0" * (_WINDOW - 1))
    )
    windows = F.posexplode(
        F.regexp_extract_all(digits, F.lit(f"(?=(.{{{_WINDOW}}}))."), 1)
    )
    magnitudes = F.explode(
        F.sequence(F.length(F.bin("size")), F.length(F.bin(max_length)))
    )
    exploded = names.withColumn("magnitude", magnitudes).select(
        *NAME_FEATURE_COLUMNS, "magnitude", windows.alias("at", "window")
    )
    return exploded.withColumn(
        "window", F.conv(F.reverse("window"), 1 << _DIGIT_BITS, 10).cast("long")
    )
