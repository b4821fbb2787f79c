"""Blocking keys that two names are guaranteed to share if they differ by only a few insertions or deletions.

Both key types apply the pigeonhole principle to the maximum number of such edits, ``max_edits``.

Masks, for short names: partition the alphabet into more than ``max_edits`` groups. The edited characters
then fall in only some of the groups, and deleting those groups from both names leaves identical text. Each
name therefore gets a key for every combination of groups. Keys are derived from the whole name, which keeps
blocks small even when thousands of names share a word such as "Modas".

Segments, for long names, where ``max_edits`` exceeds the useful number of groups (after Li, Deng, Wang and
Feng, 2011): split the longer name into ``max_edits + 1`` segments. The first segment at which the cumulative
edit count is below the cumulative segment count is unchanged, and is preceded by exactly as many edits as
segments. Its index and its position in the other name therefore both follow from how many of those edits are
deletions and how many are insertions. The key combines the longer name's length, the segment index and the
segment text, so a pair has a few dozen chances to collide rather than one for every pair of positions.

Names long enough to produce too many segment keys use :mod:`gapped_keys` instead.

Key rows are entirely numeric: the name's ``id``, ``size`` and ``letters``, a position ``at`` and the ``block``.
"""

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorted by descending frequency in Portuguese names, so that distributing the characters gives balanced groups.
_ALPHABET = "aeorisn ldmtucpvgbhfzjxqkwy.-_0123456789"
# Keys that retain seven eighths of a name are selective enough that more groups do not help.
_GROUPS_PER_EDIT = 8
NAME_FEATURE_COLUMNS = ("id", "size", "letters")


def build_deletion_masks(max_edits: int, max_masks: int) -> list[str]:
    """Build up to ``max_masks`` sets of characters to delete, such that any ``max_edits`` characters lie in one set."""
    num_groups = max_edits + 1
    while (
        num_groups < _GROUPS_PER_EDIT * max_edits
        and comb(num_groups + 1, max_edits) <= max_masks
    ):
        num_groups += 1
    groups = [
        _ALPHABET[i :: 2 * num_groups]
        + _ALPHABET[2 * num_groups - 1 - i :: 2 * num_groups]
        for i in range(num_groups)
    ]
    return [
        "".join(selected_groups) for selected_groups in combinations(groups, max_edits)
    ]


def with_name_features(names: DataFrame) -> DataFrame:
    """Return each ``name`` with its hash, length and packed letter counts.

    Each count is stored as a two-bit Gray code, so inserting or deleting a character flips exactly one bit.
    """

    def increment_count(bits: Column, character: Column) -> Column:
        offset = 2 * F.ascii(character).bitwiseAND(31)
        parity = F.getbit(bits, offset).bitwiseXOR(F.getbit(bits, offset + 1))
        return bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), offset + parity)
        )

    letters = F.aggregate(
        F.regexp_extract_all("name", F.lit("(?s)."), 0),
        F.lit(0).cast("long"),
        increment_count,
    )
    return names.select("name").withColumns(
        {"id": F.xxhash64("name"), "size": F.length("name"), "letters": letters}
    )


def masked_keys(names: DataFrame, masks: Column) -> DataFrame:
    """Generate a key per name and mask. Ignoring case and characters outside the alphabet can only add candidates."""
    normalized = F.lower(F.regexp_replace("name", "[^A-Za-z0-9 ._-]", ""))
    exploded = names.select(
        *NAME_FEATURE_COLUMNS, normalized.alias("plain")
    ).withColumn("mask", F.explode(masks))
    masked_text = F.call_function("translate", F.col("plain"), F.col("mask"), F.lit(""))
    return exploded.select(
        *NAME_FEATURE_COLUMNS,
        F.lit(0).alias("at"),
        F.xxhash64("mask", masked_text).alias("block"),
    )


def segment_keys(
    names: DataFrame,
    longer_size: Column,
    num_segments: Column,
    index: Column,
    shift: Column,
) -> DataFrame:
    """Generate the key for the substring offset by ``shift`` from segment ``index`` of a ``longer_size``-long name.

    Shorter segments are placed last, where a pair has the fewest ways to collide.
    """
    base_length = F.floor(longer_size / num_segments).cast("int")
    remainder = longer_size % num_segments
    start = index * base_length + F.least(index, remainder) + shift
    text = F.substring("name", start + 1, base_length + (index < remainder).cast("int"))
    return names.select(
        *NAME_FEATURE_COLUMNS,
        start.alias("at"),
        F.xxhash64(longer_size, index, text).alias("block"),
    )


def in_role(keys: DataFrame, role: str) -> DataFrame:
    """Prefix every column except the join key ``block`` with ``role``, for use as one side of a join."""
    return keys.withColumnsRenamed(
        {name: f"{role}_{name}" for name in keys.columns if name != "block"}
    )


def edit_distance_lower_bound(left_role: str, right_role: str) -> Column:
    """Compute a lower bound on the edit distance between the names in two roles from their letter counts."""
    return F.bit_count(
        F.col(f"{left_role}_letters").bitwiseXOR(F.col(f"{right_role}_letters"))
    )


def with_names(pairs: DataFrame, **tables: DataFrame) -> DataFrame:
    """Replace each ``<role>_id`` with a ``<role>`` column holding the name looked up in that role's table."""
    for role, names in tables.items():
        names_by_id = names.select(
            F.xxhash64("name").alias(f"{role}_id"), F.col("name").alias(role)
        )
        pairs = pairs.join(names_by_id, f"{role}_id")
    return pairs.drop(*(f"{role}_id" for role in tables))
