"""A prefix trie of conversation turns, built bottom-up by repeatedly removing the last turn.

Each conversation is encoded as a *path* with 20 bytes per turn: 128 bits of the SHA-256 of the role and text, plus the
word count. No text is shuffled. Starting at the deepest level, the conversations that end at each depth are grouped
with the nodes carried up from below. Each group becomes a node, which is carried up to the next level with its last
turn removed. A node's metrics are sums over its group, so they are final as soon as the node is built.

Consecutive levels share one shuffle as long as no prefix is skewed, since each task then holds complete subtrees. At a
skewed prefix, such as a system prompt shared by a third of all conversations, Spark regroups the carried nodes using
map-side partial aggregation. This reduces the prefix to a single row before the build continues.

Each row holds at most one *page* of turns. A page's path starts with a *stem*, a synthetic turn that represents all
earlier pages. Pages are processed deepest first, and each stem propagates its metrics to the previous page.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
    stable_argsort,
)
from kinmart.llm.batches import (
    binary_column,
    iter_chunks,
    flatten_to_bytes,
    iter_group_chunks,
)
from kinmart.llm.frames import saved, uniform, word_count
from kinmart.operators.ordered import OrderedGroups, exclusive_running_sum
from kinmart.operators.rows import union_all
from kinmart.operators.skew import lookup

MAX_PATHS_PER_GROUP = 512
TURNS_PER_PAGE = 8_192
# Expected number of sampled paths for a prefix that is exactly at the skew threshold.
_SAMPLES_PER_GROUP = 32
# The ids of conversations that end at a node are concatenated in ranges of size 2 ** _ID_RANGE_BITS.
_ID_RANGE_BITS = 12
_TURN_DTYPE = np.dtype([("high", "u8"), ("low", "u8"), ("words", ">u4")])
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NUMERIC_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "words")
_NODE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _NUMERIC_COLUMNS), "ending binary", "path binary"]
)


class PrefixTrie(NamedTuple):
    """A conversation trie. ``nodes`` has one row per distinct prefix of turns.

    - ``conv_id`` (the smallest id with the prefix) and ``depth`` (its turn count) identify a node and locate its text.
    - ``parent_conv_id`` identifies the parent, one level up. The root has depth 0 and no parent.
    - ``n_convs`` counts conversations with the prefix, ``n_children`` child nodes and ``n_leaves`` subtree leaves.
    - ``words`` is the word count of the last turn.
    - ``saved_tokens`` is the saving from computing each subtree node once: the sum of (``n_convs`` - 1) * ``words``.
    - ``ending`` is null unless a conversation ends at the node.

    ``ends`` maps each ``conv_id`` to the ``ending`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a hash of the ascending, comma-separated decimal ids ending at each.

        Hashing requires ordered input. Spark concatenates the ids into bounded chunks, sorts the chunks and streams
        them through the hash, so the full id list of a heavily duplicated conversation is never held in memory.
        """
        id_range = F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
        ids_csv = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).cast("binary")
        chunks = self.ends.groupBy("ending", id_range).agg(ids_csv.alias("ids"))
        sorted_chunks = chunks.repartition("ending").sortWithinPartitions(
            "ending", "range"
        )
        digests = sorted_chunks.mapInArrow(
            _compute_digests, "ending binary, ends_sha256 string"
        )
        terminal_nodes = self.nodes.where(F.isnotnull("ending")).join(
            digests.hint("merge"), "ending"
        )
        non_terminal_nodes = self.nodes.where(F.isnull("ending")).withColumn(
            "ends_sha256", F.sha2(F.lit(""), 256)
        )
        return non_terminal_nodes.unionByName(terminal_nodes)

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join ``nodes`` to the ``role`` and ``text`` of their last turn. ``turns`` must be the trie's original input.

        The result stores all conversations with shared turns deduplicated. To reconstruct one, follow
        ``parent_conv_id`` from its terminal node. The root has a null role and text; input nulls become empty strings.
        """
        join_keys = ["conv_id", "depth"]
        encoded = turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            _encode_turn(),
            *_role_and_text_columns(),
        ).dropna(subset="conv_id")
        ordered = OrderedGroups.of(encoded, ["conv_id"], [F.asc("turn"), F.asc("code")])
        numbered = (
            ordered.scan(before=exclusive_running_sum(F.lit(1)))
            .rows()
            .withColumn("depth", F.col("before") + 1)
        )
        return self.nodes.join(
            numbered.select(*join_keys, "role", "text"), join_keys, "left"
        )


def _role_and_text_columns() -> list[Column]:
    return [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]


def _encode_turn() -> Column:
    """Return a turn's 20-byte encoding as a hex string."""
    role, text = _role_and_text_columns()
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    return F.concat(
        F.substring(digest, 1, 32), F.lpad(F.hex(word_count(text)), 8, "0")
    ).alias("code")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for row in zip(batch["ending"].to_pylist(), batch["ids"])
    )
    output_rows = []
    for ending, group in groupby(chunks, itemgetter(0)):
        digest = hashlib.sha256(next(group)[1].as_py())
        for _, ids in group:
            digest.update(b"," + ids.as_py())
        output_rows.append({"ending": ending, "ends_sha256": digest.hexdigest()})
        if len(output_rows) == 10_000:
            yield pa.RecordBatch.from_pylist(output_rows)
            output_rows = []
    if output_rows:
        yield pa.RecordBatch.from_pylist(output_rows)


def _build_path_pages(
    turns: DataFrame, conversations: DataFrame | None, turns_per_page: int
) -> DataFrame:
    """Build the ``path`` for each ``page`` of each conversation. The last page is never full and has the ``ending``."""
    conv_id = F.col("conv_id").cast("long")
    is_end = F.lit(True).alias("is_end")
    encoded = saved(turns.select(conv_id, "turn", _encode_turn()))
    end_markers = union_all(
        df.select(conv_id, is_end) for df in (encoded, conversations) if df is not None
    ).distinct()
    combined = union_all([encoded, end_markers]).where(F.isnotnull("conv_id"))
    ordered = OrderedGroups.of(
        combined, ["conv_id"], [F.asc(name) for name in ("is_end", "turn", "code")]
    )
    numbered = ordered.scan(before=exclusive_running_sum(F.lit(1))).rows()
    pages = numbered.groupBy(
        "conv_id", F.floor(F.col("before") / turns_per_page).alias("page")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("before", "code")))["code"], ""
        ).alias("codes"),
        F.max("is_end").alias("is_last"),
    )
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    page_digest = F.sha2(F.concat_ws(":", "page", "codes"), 256)
    halves = (
        F.bit_xor(F.conv(F.substring(page_digest, i, 15), 16, 10).cast("long")).over(
            preceding
        )
        for i in (1, 16)
    )
    stem = F.rpad(
        F.concat_ws("", *(F.lpad(F.hex(half), 16, "0") for half in halves)),
        2 * _TURN_DTYPE.itemsize,
        "0",
    )
    paths = pages.withColumn("path", F.unhex(F.concat(stem, "codes")))
    ending = F.when(F.col("is_last"), F.unhex(F.substring(F.sha2("path", 256), 1, 32)))
    return paths.select(
        "conv_id", "page", "path", _path_depth().alias("depth"), ending.alias("ending")
    )


def _path_depth() -> Column:
    return (F.length("path") / _TURN_DTYPE.itemsize).cast("long")


def _aggregate_by_path(df: DataFrame) -> DataFrame:
    """Aggregate the metrics to one row per ``path``."""
    min_exprs = (F.min(name).alias(name) for name in ("conv_id", "ending"))
    return df.groupBy("path", "depth").agg(
        *min_exprs, *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _decode_paths(paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened turns of all paths, and the start offset and depth of each path."""
    data, offsets = flatten_to_bytes(paths)
    return (
        data.view(_TURN_DTYPE),
        offsets[:-1] // _TURN_DTYPE.itemsize,
        np.diff(offsets) // _TURN_DTYPE.itemsize,
    )


def _hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "path"):
        turns, starts, depths = _decode_paths(batch["path"])
        depth = concat_ranges(1, depths)
        prefix_sums = lengths_to_offsets(
            splitmix64(turns["high"] + depth.view(np.uint64)).view(np.int64)
        )
        yield pa.record_batch(
            {
                "depth": depth,
                "mark": prefix_sums[1:] - np.repeat(prefix_sums[starts], depths),
            }
        )


def _max_skewed_depth(pending: DataFrame, max_group_size: int) -> int:
    """Estimate from a sample the maximum depth at which over ``max_group_size`` paths share a prefix (at least 1)."""
    fraction = min(1.0, _SAMPLES_PER_GROUP / max_group_size)
    hashes = (
        pending.where(uniform("path") < fraction)
        .select("path")
        .mapInArrow(_hash_prefixes, "depth long, mark long")
    )
    skewed_prefixes = (
        hashes.groupBy("depth", "mark")
        .count()
        .where(F.col("count") > max_group_size * fraction)
    )
    return skewed_prefixes.agg(F.max("depth")).first()[0] or 1


def _common_prefix_lengths(
    turns: np.ndarray, starts: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the length, in turns, of each path's longest common prefix (LCP) with the previous path."""
    lcp = np.append(0, np.minimum(depths[1:], depths[:-1]))
    path_idx = segment_ids(lcp)
    level = concat_ranges(0, lcp)
    is_mismatch = turns[starts[path_idx] + level] != turns[starts[path_idx - 1] + level]
    np.minimum.at(lcp, path_idx[is_mismatch], level[is_mismatch])
    return lcp


def _build_subtree_nodes(batch: pa.RecordBatch, floor: int) -> pa.RecordBatch:
    """Build the nodes deeper than ``floor`` from complete subtrees, sorted by path so that each group is contiguous.

    Each subtree root has a null ``parent_conv_id`` and carries its parent's ``path`` instead.
    """
    turns, starts, depths = _decode_paths(batch["path"])
    lcp = _common_prefix_lengths(turns, starts, depths)
    by_depth = stable_argsort(depths)
    offsets = lengths_to_offsets(np.bincount(depths))
    # Each frontier node is represented by its first row, which stores its contribution to the parent.
    min_ids = batch["conv_id"].to_numpy().copy()
    sums = np.stack([batch[name].to_numpy() for name in _SUM_COLUMNS])
    frontier = np.empty(0, np.int64)
    levels = []
    parent_ids = []
    for depth in range(depths.max(), floor, -1):
        merged = np.sort(
            np.concatenate([frontier, by_depth[offsets[depth] : offsets[depth + 1]]])
        )
        group_starts = np.flatnonzero(lcp[merged] < depth)
        nodes = merged[group_starts]
        conv_id = np.minimum.reduceat(min_ids[merged], group_starts)
        n_convs, n_children, n_leaves, child_savings = np.add.reduceat(
            sums[:, merged], group_starts, axis=1
        )
        words = turns["words"][starts[nodes] + depth - 1]
        n_leaves = np.maximum(n_leaves, 1)
        saved_tokens = child_savings + (n_convs - 1) * words
        metrics = [
            conv_id,
            np.full_like(nodes, depth),
            n_convs,
            n_children,
            n_leaves,
            saved_tokens,
            words,
        ]
        levels.append(np.stack([nodes, *metrics]))
        parent_ids.append(conv_id[np.searchsorted(nodes, frontier, "right") - 1])
        min_ids[nodes], sums[:, nodes] = conv_id, [
            n_convs,
            np.ones_like(nodes),
            n_leaves,
            saved_tokens,
        ]
        frontier = nodes
    row_idx, conv_id, depth, *metrics = np.hstack(levels)
    is_top = depth == floor + 1
    parent_id = pa.array(
        np.concatenate([*parent_ids, np.zeros_like(frontier)]), mask=is_top
    )
    ending = batch["ending"].take(pa.array(row_idx, mask=depths[row_idx] != depth))
    parent_turns = turns[concat_ranges(starts[frontier], np.full_like(frontier, floor))]
    path = binary_column(parent_turns.tobytes(), is_top * floor * _TURN_DTYPE.itemsize)
    return pa.record_batch(
        [conv_id, depth, parent_id, *metrics, ending, path],
        [*_NUMERIC_COLUMNS, "ending", "path"],
    )


def _peeled_to(pending: DataFrame, floor: int) -> DataFrame:
    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_subtree_nodes(batch, floor)
            for batch in iter_group_chunks(batches, "subtree", "path")
        )

    subtree_key = F.xxhash64(F.substring("path", 1, (floor + 1) * _TURN_DTYPE.itemsize))
    paths = pending.where(F.col("depth") > floor).withColumn("subtree", subtree_key)
    return (
        paths.repartition("subtree")
        .sortWithinPartitions("subtree", "path")
        .mapInArrow(build_nodes, _NODE_SCHEMA)
    )


def _build_nodes_and_stems(
    paths: DataFrame, max_group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes for a set of distinct paths, and one row per stem with its children's aggregated metrics."""
    pending, floor, nodes = paths, None, []
    while floor != 1:
        floor = _max_skewed_depth(pending, max_group_size)
        subtrees = saved(_peeled_to(pending, floor))
        is_top = F.col("depth") == floor + 1
        frontier = (
            subtrees.where(is_top)
            .drop("ending")
            .withColumns({"depth": _path_depth(), "n_children": F.lit(1)})
        )
        parents = saved(
            _aggregate_by_path(
                union_all([frontier, pending.where(F.col("depth") == floor)])
            )
        )
        parent_ids = parents.select("path", F.col("conv_id").alias("parent_conv_id"))
        nodes += [
            subtrees.where(~is_top),
            lookup(subtrees.where(is_top).drop("parent_conv_id"), parent_ids, ["path"]),
        ]
        pending = parents.unionByName(paths.where(F.col("depth") < floor))
    return union_all(nodes), parents


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_group_size: int = MAX_PATHS_PER_GROUP,
    turns_per_page: int = TURNS_PER_PAGE,
) -> PrefixTrie:
    """Build a conversation trie from rows with an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may list additional ids; those without turns end at the root. ``max_group_size`` is an
    approximate limit on the distinct conversations a task processes together, and ``turns_per_page`` is the page size.
    Neither affects the resulting nodes.

    Turns are ordered by ``turn``, nulls first, with ties broken by hash. Every row counts as a turn, including
    duplicates. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts are never
    truncated, and words are split on ASCII whitespace. Other columns are ignored. If there are no conversations, the
    trie has no nodes, not even a root.
    """
    if min(max_group_size, turns_per_page) < 1:
        raise ValueError("a group has at least one path, and a page one turn")
    pages = saved(_build_path_pages(turns, conversations, turns_per_page))
    stems = None
    nodes = []
    for page in range(pages.agg(F.max("page")).first()[0] or 0, -1, -1):
        paths = pages.where(F.col("page") == page)
        path_metrics = paths.withColumns(
            {name: F.lit(int(name == "n_convs")) for name in _SUM_COLUMNS}
        )
        if stems is not None:
            # A stem is the end of the previous page, so any of its conversations can carry the metrics for all.
            stem_metrics = stems.drop("path", "depth", "n_convs").join(
                paths.drop("ending"), "conv_id"
            )
            path_metrics = union_all([path_metrics, stem_metrics])
        page_nodes, stems = _build_nodes_and_stems(
            saved(_aggregate_by_path(path_metrics)), max_group_size
        )
        nodes.append(
            page_nodes.withColumn("depth", page * turns_per_page + F.col("depth") - 1)
        )
    root = stems.withColumns(
        {
            "depth": F.lit(0),
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "words": F.lit(0),
        }
    )
    ends = pages.select("conv_id", "ending").dropna()
    return PrefixTrie(
        union_all([*nodes, root]).select(*_NUMERIC_COLUMNS, "ending"), ends
    )
