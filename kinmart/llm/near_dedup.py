"""Group near-duplicate documents by the Jaccard similarity of their word shingles, using HyperMinHash and LSH.

1. Sketch each document before any shuffle. Documents with identical shingle sets collapse into one *node*.
2. Assign nodes whose registers match on a whole band to the same LSH *bucket*.
3. Split buckets into blocks. Within a block, filter pairs by estimated similarity and verify those that may reach
   the threshold against the full shingle sets. Skip pairs that are already connected.
4. A multi-block bucket is now often a single connected component. If not, as with pages that share a template,
   re-bucket its nodes by their rarest shingles (prefix filtering). Any pair that reaches the threshold shares one of
   these, so no edge is lost however large the bucket is, and the template alone generates no candidates. Filter and
   verify the resulting pairs as in step 3.

In each shingle bucket, the largest group that needs no internal comparisons is not paired with itself. Only the nodes
outside that group are compared with the rest of the bucket, in *tiles* (pairs of blocks).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.llm import hyperminhash
from kinmart.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    slices_by_weight,
    concat_ranges,
    runs,
    splitmix64,
    stable_argsort,
)
from kinmart.llm.batches import (
    CHUNK_BYTES,
    byte_lengths,
    flatten_to_bytes,
    list_column,
    map_texts,
    rows_as_binary,
    struct_column,
    iter_group_chunks,
)
from kinmart.llm.frames import cluster_by_key, row_key, saved, with_group_aggregates
from kinmart.operators.bloom import bloom_prefilter
from kinmart.operators.graph import connected_components
from kinmart.operators.prefix_filter import select_rarest_tokens
from kinmart.operators.skew import lookup

# Pairs estimated up to this many standard deviations below the threshold are still verified exactly.
_MARGIN_STD_DEVS = 5
_PAIRS_PER_BATCH = 1 << 14
_PAIRS_PER_REQUEST = 1 << 20
_SHINGLES_PER_REQUEST = 1 << 20
# Sentinels for a shingle bucket: its band, and the class of nodes that can only match smaller nodes through it.
_ANY_BAND, _FOLLOWERS = -1, -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_rate`` is the probability that a pair exactly at ``threshold`` shares no band; it drops steeply for more
    similar pairs. The block sizes for steps 3 and 4 bound the work per task and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_nodes: int = 128
    tile_nodes: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle at least one word"
            )

    @property
    def band_width(self) -> int:
        """Number of registers per LSH band."""
        return hyperminhash.band_width(self.threshold, self.miss_rate)

    @property
    def exact(self) -> Fraction:
        """The threshold as a fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether ``intersection_size / union_size`` is at least the threshold, using exact arithmetic."""
        threshold = self.exact
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def _compute_sketch(config: SimilarityConfig) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        hashes, sizes = hyperminhash.compute_shingle_sets(texts, config.shingle_words)
        return struct_column(
            n_shingles=sizes,
            fingerprint=rows_as_binary(
                hyperminhash.compute_fingerprints(hashes, sizes)
            ),
            registers=rows_as_binary(hyperminhash.compute_sketches(hashes, sizes)),
        )

    return map_texts(
        F.col("text"),
        sketch_texts,
        "n_shingles long, fingerprint binary, registers binary",
        1 << 20,
    )


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row per ``node`` of each multi-node LSH ``bucket``, with the bucket's ``band`` and ``size``.

    Buckets with identical members are deduplicated, keeping the one with the lowest band.
    """
    band_bytes = 2 * config.band_width
    bands = range(hyperminhash.BUCKETS // config.band_width)
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in bands
    ]
    entries = nodes.select(
        "node", F.posexplode(F.array(*band_keys)).alias("band", "bucket")
    )
    with_stats = with_group_aggregates(
        entries, "bucket", size=F.count("*"), nodes=F.bit_xor(F.xxhash64("node"))
    )
    members = saved(with_stats.where(F.col("size") > 1))
    distinct_buckets = members.groupBy("nodes", "size").agg(
        F.min_by("bucket", "band").alias("bucket")
    )
    return lookup(members.drop("nodes"), distinct_buckets.select("bucket"), ["bucket"])


def _build_within_block_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split each bucket into blocks and build tiles that pair each block with itself."""
    block = F.pmod(
        F.xxhash64("node", "band"), F.ceil(F.col("size") / config.block_nodes)
    )
    return members.withColumns(
        {
            "component": F.col("node"),
            "room": F.lit(2**62),
            "block": block,
            "other_block": block,
        }
    )


def _find_unresolved_nodes(
    members: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each ``node``, with its ``component``, in a bucket that spans multiple blocks and multiple components."""
    oversized = members.where(F.col("size") > config.block_nodes).join(
        components, "node", "left"
    )
    oversized = saved(
        oversized.select(
            "bucket", "node", F.coalesce("component", "node").alias("component")
        )
    )
    buckets = oversized.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    return (
        lookup(oversized, buckets.where("is_mixed"), ["bucket"])
        .select("node", "component")
        .distinct()
    )


def _build_prefix_filter_buckets(
    nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each node to a ``bucket`` for every shingle that could be the rarest one it shares with a match.

    Such a pair shares no earlier shingle, so the number of shingles remaining in one node bounds the size of the
    other (positional filtering; Xiao, Wang, Lin and Yu, 2008). The ``room`` column holds this upper bound. It follows
    that the smaller node of a pair must have a ``room`` of at least its own size.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, sizes = hyperminhash.compute_shingle_sets(texts, config.shingle_words)
        return list_column(hashes.view(np.int64), sizes)

    size, (numerator, denominator) = (
        F.col("n_shingles"),
        config.exact.as_integer_ratio(),
    )
    bucket = F.explode(map_texts(F.col("text"), hash_shingles, "array<long>")).alias(
        "bucket"
    )
    shingles = with_group_aggregates(
        saved(nodes.select("node", "component", size, bucket)),
        "bucket",
        frequency=F.count("*"),
    )
    prefixes = select_rarest_tokens(
        shingles,
        "node",
        F.floor(size * (denominator - numerator) / denominator) + 1,
        "bucket",
    )
    max_match_size = (
        F.floor((size - F.col("place") + 1) * (numerator + denominator) / numerator)
        - size
    )
    postings = saved(
        prefixes.where(F.col("frequency") > 1)
        .withColumn("room", max_match_size)
        .drop("frequency", "place")
    )
    buckets = (
        postings.groupBy("bucket")
        .agg(F.min(F.when(size <= F.col("room"), size)).alias("smallest"))
        .dropna()
    )
    return (
        lookup(postings, buckets, ["bucket"])
        .where(F.col("room") >= F.col("smallest"))
        .drop("smallest")
    )


def _build_cross_component_tiles(
    holders: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair the nodes outside a shingle bucket's main class with all nodes in the bucket.

    The main class is the largest group that needs no internal comparisons: either a connected component or
    ``_FOLLOWERS``, the nodes that can only match smaller nodes.
    """
    only_matches_smaller = F.col("room") < F.col("n_shingles")
    classes = F.explode(
        F.array_compact(F.array("component", F.when(only_matches_smaller, _FOLLOWERS)))
    ).alias("class")
    class_counts = holders.select("bucket", classes).groupBy("bucket", "class").count()
    size = F.sum(F.when(F.col("class") != _FOLLOWERS, F.col("count"))).alias("size")
    bucket_stats = class_counts.groupBy("bucket").agg(
        size, F.max(F.struct("count", "class")).alias("main")
    )
    unresolved = lookup(
        holders,
        saved(bucket_stats.where(F.col("main.count") < F.col("size"))),
        ["bucket"],
    )
    n_non_main_blocks = F.ceil(
        (F.col("size") - F.col("main.count")) / config.tile_nodes
    )
    n_main_blocks = F.ceil(F.col("main.count") / config.tile_nodes)
    main_class = F.col("main.class")
    node_hash = F.xxhash64("node")
    is_non_main = F.when(main_class == _FOLLOWERS, ~only_matches_smaller).otherwise(
        F.col("component") != main_class
    )
    block = F.when(is_non_main, F.pmod(node_hash, n_non_main_blocks)).otherwise(
        n_non_main_blocks + F.pmod(node_hash, n_main_blocks)
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(is_non_main, n_non_main_blocks + n_main_blocks).otherwise(
            n_non_main_blocks
        )
        - 1,
    )
    with_blocks = unresolved.withColumns({"band": F.lit(_ANY_BAND), "block": block})
    return with_blocks.withColumn("other_block", F.explode(other_blocks))


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield row index pairs that pass the size and sketch filters. LSH pairs count only in their first shared band."""
    tile, side, band, component, sizes, max_match_size = (
        tiles[name].to_numpy()
        for name in ("tile", "side", "band", "component", "n_shingles", "room")
    )
    registers = (
        flatten_to_bytes(tiles["registers"])[0].view(np.uint16).reshape(len(tile), -1)
    )
    band_width = config.band_width
    n_bands = hyperminhash.BUCKETS // config.band_width
    multipliers = splitmix64(np.arange(1, band_width + 1, dtype=np.uint64))
    band_keys = (
        registers[:, : n_bands * band_width].reshape(len(tile), n_bands, band_width)
        @ multipliers
    )
    tile_start, tile_end = runs(run_start_mask(tile))
    side_start, side_end = runs(run_start_mask(tile, side))
    # Side 0 is a block's self-join, where each row pairs with later rows. Otherwise side -1 pairs with side 1.
    first_partner = np.where(
        side == 0,
        np.arange(1, len(tile) + 1),
        np.repeat(side_end, side_end - side_start),
    )
    counts = np.repeat(tile_end, tile_end - tile_start) - first_partner
    for rows in slices_by_weight(counts, _PAIRS_PER_BATCH):
        a, b = pairs = np.stack(
            [
                rows.start + segment_ids(counts[rows]),
                concat_ranges(first_partner[rows], counts[rows]),
            ]
        )
        sizes_compatible = config.reached(
            np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        )
        a, b = pairs = pairs[:, sizes_compatible & (component[a] != component[b])]
        a, b = pairs = pairs[
            :, (sizes[a] <= max_match_size[b]) & (sizes[b] <= max_match_size[a])
        ]
        band_matches = band_keys[a] == band_keys[b]
        a, b = pairs = pairs[
            :,
            np.where(
                band[a] == _ANY_BAND,
                band_matches.any(axis=1),
                band_matches.argmax(axis=1) == band[a],
            ),
        ]
        estimate, n_buckets = hyperminhash.estimate_jaccard(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        margin = (
            _MARGIN_STD_DEVS
            * np.sqrt(config.threshold * (1 - config.threshold) / n_buckets)
            + 1 / n_buckets
        )
        yield pairs[:, estimate >= config.threshold - margin]


def _build_verification_requests(
    tiles: pa.RecordBatch, pairs: np.ndarray
) -> pa.RecordBatch:
    """Batch row pairs into requests that list each node once and whose shingle sets fit in one task."""
    nodes, first_row, node_idx = np.unique(
        tiles["node"].to_numpy(), return_index=True, return_inverse=True
    )
    a, b = np.sort(node_idx[pairs], axis=0)
    unique_idx = np.unique(a * len(nodes) + b, return_index=True)[1]
    a = a[unique_idx]
    b = b[unique_idx]
    tile = tiles["tile"].to_numpy()[pairs[0, unique_idx]]
    sizes = tiles["n_shingles"].to_numpy()[first_row] * (
        np.bincount(np.concatenate([a, b]), minlength=len(nodes)) > 0
    )
    chunk = lengths_to_offsets(sizes)[:-1] // (_SHINGLES_PER_REQUEST // 2)
    request_offset = (chunk[a] * (chunk[-1] + 1) + chunk[b]) * len(nodes)
    order = stable_argsort(request_offset + a)
    left_keys = (request_offset + a)[order]
    node_keys = np.union1d(request_offset + a, request_offset + b)
    partner_counts = np.searchsorted(left_keys, node_keys, "right") - np.searchsorted(
        left_keys, node_keys
    )
    # Pairs are unique within a tile, so a request is identified by its first pair and that pair's tile.
    first_pair = order[np.searchsorted(left_keys, node_keys - node_keys % len(nodes))]
    request_id = splitmix64(
        splitmix64(nodes[a[first_pair]].view(np.uint64))
        + nodes[b[first_pair]].view(np.uint64)
    )
    request_id += tile[first_pair].view(np.uint64)
    node = nodes[node_keys % len(nodes)]
    partners = list_column(nodes[b[order]], partner_counts)
    return pa.record_batch(
        {"request": request_id.view(np.int64), "node": node, "partners": partners}
    )


def _verify_pairs(
    request: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the pairs that reach the threshold. ``request`` must be sorted by node."""
    nodes = request["node"].to_numpy()
    hashes, sizes = hyperminhash.compute_shingle_sets(
        request["text"], config.shingle_words
    )
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    offsets = lengths_to_offsets(sizes)
    last_seen_in = np.full(len(unique_hashes), -1, np.int32)
    component = np.arange(len(nodes))
    for a in np.flatnonzero(request["partners"].value_lengths()):
        partners = np.searchsorted(nodes, request["partners"][a].values)
        partners = partners[component[partners] != component[a]]
        last_seen_in[shingle_ids[offsets[a] : offsets[a + 1]]] = a
        is_shared = (
            last_seen_in[shingle_ids[concat_ranges(offsets[partners], sizes[partners])]]
            == a
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[partners])[:-1], dtype=np.int64
        )
        matches = partners[
            config.reached(overlap, sizes[a] + sizes[partners] - overlap)
        ]
        if len(matches):
            matched_components, first_match = np.unique(
                component[matches], return_index=True
            )
            component[np.isin(component, matched_components)] = component[a]
            yield from ((nodes[a], b) for b in nodes[matches[first_match]])


def _find_edges(
    tiled: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges ``(a, b)`` between nodes in the same tile but different components."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in iter_group_chunks(batches, "tile", "registers"):
            buffer, n_pairs = [], 0
            for pairs in _iter_candidate_pairs(tiles, config):
                buffer = [*buffer, pairs]
                n_pairs = n_pairs + pairs.shape[1]
                if n_pairs >= _PAIRS_PER_REQUEST:
                    yield _build_verification_requests(tiles, np.hstack(buffer))
                    buffer, n_pairs = [], 0
            if n_pairs:
                yield _build_verification_requests(tiles, np.hstack(buffer))

    def verify_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in iter_group_chunks(batches, "request", "text", chunk_bytes=0):
            a, b = (
                np.array(list(_verify_pairs(request, config)), np.int64)
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch({"a": a, "b": b})

    tile = F.xxhash64(
        "bucket", F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    side = F.signum(F.col("block") - F.col("other_block")).cast("int")
    tile_members = tiled.select(
        tile.alias("tile"), side.alias("side"), "band", "room", "component", "node"
    )
    with_sketches = tile_members.join(
        candidates.select("node", "n_shingles", "registers"), "node"
    )
    requests = cluster_by_key(with_sketches, "tile", "side").mapInArrow(
        generate_requests, "request long, node long, partners array<long>"
    )
    with_texts = saved(requests).join(candidates.select("node", "text"), "node")
    return saved(
        cluster_by_key(with_texts, "request", "node").mapInArrow(
            verify_requests, "a long, b long"
        )
    )


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    members = saved(_bucket_members(nodes, config))
    texts = docs.select(row_key().alias("key"), "text")
    candidate_keys = nodes.select("node", "key").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    # Recomputing sketches for the few candidates is cheaper than carrying every node's registers through the join.
    sketched = (
        texts.join(candidate_keys, "key")
        .dropDuplicates(["key"])
        .withColumn("sketch", _compute_sketch(config))
    )
    candidates = saved(
        sketched.select("node", "text", "sketch.n_shingles", "sketch.registers")
    )
    edges = _find_edges(_build_within_block_tiles(members, config), candidates, config)
    components = saved(connected_components(edges))
    if members.where(F.col("size") > config.block_nodes).isEmpty():
        return components
    postings = saved(
        _build_prefix_filter_buckets(
            candidates.join(
                saved(_find_unresolved_nodes(members, components, config)), "node"
            ),
            config,
        )
    )
    extra_edges = _find_edges(
        _build_cross_component_tiles(postings, config), candidates, config
    )
    return (
        components
        if extra_edges.isEmpty()
        else saved(connected_components(extra_edges.union(components)))
    )


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketched = docs.select(
        "doc_id", row_key().alias("key"), _compute_sketch(config).alias("sketch")
    )
    sketched = saved(sketched.select("doc_id", "key", "sketch.*"))
    by_fingerprint = sketched.where(F.col("n_shingles") > 0).groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        *(
            F.min(name).alias(name)
            for name in ("doc_id", "key", "n_shingles", "registers")
        )
    )
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()))
    labelled = nodes.select("fingerprint", "doc_id", "node").join(
        _find_connected_components(docs, nodes, config), "node", "left"
    )
    labelled = saved(labelled.withColumn("component", F.coalesce("component", "node")))
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    fingerprint_groups = saved(
        lookup(labelled, component_ids, ["component"]).select(
            "fingerprint", "component", "component_id"
        )
    )
    assignments = lookup(
        sketched.drop("registers"), fingerprint_groups, ["fingerprint"], "left"
    )
    assignments = assignments.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return assignments.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if the row has that id.
    Rows are grouped by text alone, so ids may be duplicated or null; ``component_id`` is null only if every id in the
    component is null.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one
    shingle; a text that is null or has no words has no shingles and matches nothing. Texts are never truncated, other
    columns are ignored, and empty input gives an empty result.
    """
    return _assign_duplicate_groups(docs, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row, with the minimum id, from each group of :func:`near_duplicate_groups`.

    Rows with no words are dropped only if they duplicate both the id and the text of another row.
    """
    assignments = saved(_assign_duplicate_groups(docs, config))
    key = F.col("key")
    row = F.struct("*").alias("row")
    singleton_key = F.when(F.isnull("component"), key).alias("alone")
    survivors = (
        assignments.where("kept")
        .groupBy("component", singleton_key)
        .agg(F.min(key).alias("key"))
    )
    key_counts = (
        assignments.groupBy(key)
        .count()
        .join(survivors.select(key, F.lit(True).alias("chosen")), "key", "left")
    )
    # Most rows are unique and retained, so join only the dropped or repeated keys to the texts, often by broadcast.
    duplicate_keys = saved(
        key_counts.where(F.isnull("chosen") | (F.col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(row_key().alias("key"), row)
    repeated_survivors = duplicate_keys.where("chosen")
    deduplicated = lookup(keyed_docs, duplicate_keys, ["key"], "left_anti")
    if not repeated_survivors.isEmpty():
        deduplicated = deduplicated.union(
            lookup(keyed_docs, repeated_survivors, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")


def _join_pair_values(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join the values in ``table`` to each pair: ``ours`` on ``key``, and ``theirs`` on the often skewed ``other``."""
    with_other_value = lookup(
        pairs.select("key", "other"), table.toDF("other", "theirs"), ["other"]
    )
    return with_other_value.join(table.toDF("key", "ours"), "key")


def _distinct_pair_keys(pairs: DataFrame) -> DataFrame:
    return saved(
        pairs.select(F.explode(F.array("key", "other")).alias("key")).distinct()
    )


def filter_similar_pairs(
    docs: DataFrame, pairs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Filter distinct ``pairs`` of row keys (``key``, ``other``) to those whose texts in ``docs`` are near duplicates.

    Size and sketch filters remove nearly all non-matches first, so texts are joined only for likely pairs. Before
    each step, a size-checked Bloom filter drops rows that are in no remaining pair, ahead of the shuffle.
    """

    @F.arrow_udf("boolean")
    def is_likely_match(left: pa.Array, right: pa.Array) -> pa.Array:
        registers = (
            flatten_to_bytes(side.field("registers"))[0].view(np.uint16)
            for side in (left, right)
        )
        sizes = (side.field("n_shingles").to_numpy() for side in (left, right))
        estimate, n_buckets = hyperminhash.estimate_jaccard(
            *(side.reshape(len(left), -1) for side in registers), *sizes
        )
        std_dev = np.sqrt(config.threshold * (1 - config.threshold) / n_buckets)
        return pa.array(
            estimate >= config.threshold - _MARGIN_STD_DEVS * std_dev - 1 / n_buckets
        )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        is_match = np.zeros(len(left), bool)
        for chunk in slices_by_weight(
            byte_lengths(left) + byte_lengths(right), CHUNK_BYTES
        ):
            sides = [
                hyperminhash.compute_shingle_sets(texts[chunk], config.shingle_words)
                for texts in (left, right)
            ]
            set_pairs = zip(
                *(
                    np.split(hashes, lengths_to_offsets(sizes)[1:-1])
                    for hashes, sizes in sides
                )
            )
            overlap = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
            )
            is_match[chunk] = config.reached(
                overlap, sum(sizes for _, sizes in sides) - overlap
            )
        return pa.array(is_match)

    def filter_pairs(
        candidates: DataFrame, table: DataFrame, predicate: Column
    ) -> DataFrame:
        return saved(
            _join_pair_values(candidates, table).select(
                "key", "other", predicate.alias("passes")
            )
        ).where("passes")

    texts, (numerator, denominator) = (
        docs.select(row_key().alias("key"), "text"),
        config.exact.as_integer_ratio(),
    )
    pairs = saved(pairs)
    paired_docs = bloom_prefilter(texts, _distinct_pair_keys(pairs), ["key"]).select(
        "key", _compute_sketch(config).alias("sketch")
    )
    sketched = saved(
        paired_docs.select(
            "key", "sketch.n_shingles", "sketch.registers"
        ).dropDuplicates(["key"])
    )
    sizes_compatible = (
        F.least("ours", "theirs") * denominator
        >= F.greatest("ours", "theirs") * numerator
    )
    size_filtered = filter_pairs(
        pairs,
        sketched.select("key", "n_shingles").where(F.col("n_shingles") > 0),
        sizes_compatible,
    )
    sketches = bloom_prefilter(
        sketched, _distinct_pair_keys(size_filtered), ["key"]
    ).select("key", F.struct("n_shingles", "registers"))
    likely_pairs = filter_pairs(
        size_filtered, sketches, is_likely_match("ours", "theirs")
    )
    candidate_keys = _distinct_pair_keys(likely_pairs)
    candidate_texts = saved(
        bloom_prefilter(texts, candidate_keys, ["key"])
        .dropDuplicates(["key"])
        .join(candidate_keys, "key")
    )
    # Force a sort-merge join: near duplicates compress so well that their files would look small enough to broadcast.
    return filter_pairs(
        likely_pairs, candidate_texts.hint("merge"), is_near_duplicate("ours", "theirs")
    ).drop("passes")
