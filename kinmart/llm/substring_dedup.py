"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix arrays.

A single suffix array over the whole corpus would have to be built in one task. Instead, Spark partitions the text so
that identical windows land in the same shard, and each shard is sorted independently with external induced sorting:

1. Assign each window a content-defined anchor. A window whose anchor occurs only once cannot be a duplicate.
2. Route the remaining windows to a block of text that contains their anchor, using the same block for every
   occurrence. A copied passage is therefore shuffled as one segment to the same shard as its source. Identical
   segments are counted and deduplicated first.
3. Scan each shard's suffix array. Two windows are duplicates if every longest common prefix (LCP) between them is at
   least one window long.

A very frequent anchor would skew its shard, so its distinct segments go through a second pass in which each whole
window is its own anchor. Everything routed to a segment is then a substring of it, so the number of distinct segments
stays small however frequent the anchor is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmart.llm.anchors import iter_anchor_runs
from kinmart.llm.batches import flatten_to_bytes, iter_group_chunks
from kinmart.llm.frames import (
    cluster_by_key,
    row_key,
    saved,
    unique_column_name,
    join_results,
    with_group_aggregates,
)
from kinmart.llm.induced_sort import MAX_PREFIX, iter_suffixes_descending
from kinmart.llm.spill import Workspace
from kinmart.operators.skew import lookup
from kinmart.sources.scratch import new_path

_MAX_SEGMENT_BYTES = 1 << 14


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    ``min_bytes`` is the minimum length of a repeat. The other settings bound per-task work and do not affect results.
    An anchor with more than ``max_holders`` runs is treated as skewed. ``shard_bytes`` is the target shard size, but a
    route is never split across shards. A shard's text and each of its arrays and queues spill to shared storage once
    they exceed ``memory_entries``.
    """

    min_bytes: int = 200
    max_holders: int = 256
    shard_bytes: int = 8 << 20
    memory_entries: int = 2 << 20

    def __post_init__(self):
        if not 1 <= self.min_bytes <= MAX_PREFIX:
            raise ValueError(f"min_bytes must be from 1 to {MAX_PREFIX}")
        if min(self.shard_bytes, self.memory_entries) < 1:
            raise ValueError("shard_bytes and memory_entries must be positive")


def _emit_anchor_runs(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in iter_anchor_runs(*flatten_to_bytes(batch["bytes"]), window, gram):
            yield pa.record_batch({"key": batch["key"].take(runs.pop("text")), **runs})


def _route_runs(texts: DataFrame, gram: int, search: RepeatSearchConfig) -> DataFrame:
    """Return the window runs whose anchor repeats, each with a ``route`` key and a ``crowded`` flag for skew."""
    schema = "key struct<high: long, low: long>, first int, windows int, anchor long, places int"
    runs = saved(
        texts.mapInArrow(partial(_emit_anchor_runs, search.min_bytes, gram), schema)
    )
    block_hash = F.xxhash64("key", (F.col("first") / _MAX_SEGMENT_BYTES).cast("int"))
    with_stats = with_group_aggregates(
        runs,
        "anchor",
        holders=F.count("*"),
        occurrences=F.sum("places"),
        source=F.min(block_hash),
    )
    is_skewed = (F.col("holders") > search.max_holders) & F.lit(gram < search.min_bytes)
    route = F.when(is_skewed, F.col("anchor")).otherwise(F.col("source"))
    repeated_runs = with_stats.where(F.col("occurrences") > 1)
    return repeated_runs.select(
        "key", "first", "windows", route.alias("route"), is_skewed.alias("crowded")
    )


def _extract_segments(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Merge adjacent runs with the same route, returning their ``bytes`` and a 128-bit content hash as ``segment``."""
    text_window = Window.partitionBy("key").orderBy("first")
    run_end = F.col("first") + F.col("windows")
    merge_key = F.struct(
        "route", "crowded", (F.col("first") / _MAX_SEGMENT_BYTES).cast("int")
    )
    extends_previous = (F.lag(run_end).over(text_window) == F.col("first")) & (
        F.lag(merge_key).over(text_window) == merge_key
    )
    with_starts = runs.distinct().withColumn(
        "opening", F.when(extends_previous, None).otherwise(F.col("first"))
    )
    grouped = with_starts.withColumn(
        "opening", F.max("opening").over(text_window)
    ).groupBy("key", "opening", "route", "crowded")
    bounds = grouped.agg(F.max(run_end).alias("stop")).groupBy("key")
    bounds = bounds.agg(
        F.collect_list(F.struct("opening", "stop", "route", "crowded")).alias("cuts")
    )
    segment_bytes = F.substring(
        "bytes", F.col("opening") + 1, F.col("stop") - F.col("opening") + window - 1
    )
    segments = (
        texts.join(saved(bounds), "key")
        .select("key", "bytes", F.inline("cuts"))
        .withColumn("bytes", segment_bytes)
    )
    digest = F.struct(
        F.xxhash64("bytes").alias("high"), F.xxhash64(F.lit(1), "bytes").alias("low")
    )
    return segments.select(
        "key", "opening", "route", "crowded", "bytes", digest.alias("segment")
    )


def _mark_repeated_windows(
    text: np.ndarray, segment_ends: np.ndarray, window: int, workspace: Workspace
) -> np.ndarray:
    """Return a mask of the positions where a repeated window starts, ignoring windows that cross a segment boundary."""
    crosses_boundary = workspace.zeros(len(text), bool)
    is_repeated = workspace.zeros(len(text), bool)
    for distance in range(1, window):
        crosses_boundary[segment_ends - distance] = True
    starts = np.zeros(0, np.int64)
    groups = np.zeros(0, np.int64)
    last_group = 0
    for positions, lcp in iter_suffixes_descending(text, window, workspace):
        chunk_groups = last_group + np.cumsum(lcp < window)
        is_valid = ~crosses_boundary[positions]
        starts = np.append(starts[-1:], positions[is_valid])
        groups = np.append(groups[-1:], chunk_groups[is_valid])
        matches = np.flatnonzero(groups[1:] == groups[:-1])
        last_group = chunk_groups[-1]
        is_repeated[starts[matches]] = is_repeated[starts[matches + 1]] = True
    return is_repeated


def _windows_to_spans(
    keys: pa.Array, offsets: np.ndarray, is_repeated: np.ndarray, window: int
) -> pa.RecordBatch:
    """Convert the windows flagged in ``is_repeated`` to byte spans relative to each segment."""
    boundaries = np.union1d(
        offsets, 1 + np.flatnonzero(is_repeated[1:] != is_repeated[:-1])
    )
    run_starts = boundaries[:-1][is_repeated[boundaries[:-1]]]
    run_ends = boundaries[1:][is_repeated[boundaries[:-1]]]
    segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    start = run_starts - offsets[segment_idx]
    end = run_ends + window - 1 - offsets[segment_idx]
    return pa.record_batch({"key": keys.take(segment_idx), "start": start, "end": end})


def _find_shard_repeats(
    chunks: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the byte spans of each segment that are covered by windows repeated within the shard.

    Bytes are streamed into the workspace chunk by chunk. Only a key and an offset per segment stay in memory.
    """
    chunk_index: list[tuple[pa.Array, np.ndarray]] = []

    def register_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_to_bytes(chunk["bytes"])
        chunk_index.append(
            (chunk["key"], offsets + (chunk_index[-1][1][-1] if chunk_index else 0))
        )
        return data

    text = workspace.joined(map(register_chunk, chunks))
    is_repeated = _mark_repeated_windows(
        text,
        np.concatenate([offsets[1:] for _, offsets in chunk_index]),
        window,
        workspace,
    )
    for keys, offsets in chunk_index:
        yield _windows_to_spans(
            keys, offsets - offsets[0], is_repeated[offsets[0] : offsets[-1]], window
        )


def _filter_unresolved_routes(
    route_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop routes in which every segment has an exact duplicate, since those are already known to repeat in full."""
    for segments in route_batches:
        route = segments["route"].to_numpy()
        if (
            is_unresolved := np.isin(route, route[segments["copies"].to_numpy() == 1])
        ).any():
            yield segments.filter(is_unresolved)


def _search_shards(
    search: RepeatSearchConfig, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_bytes = min(search.memory_entries, search.shard_bytes)
    chunks = _filter_unresolved_routes(
        iter_group_chunks(batches, "route", "bytes", chunk_bytes)
    )
    for first_chunk in chunks:
        shard = chain(
            [first_chunk], islice(chunks, search.shard_bytes // chunk_bytes - 1)
        )
        with Workspace(folder, search.memory_entries) as workspace:
            yield from _find_shard_repeats(shard, search.min_bytes, workspace)


def _merge_spans_by_key(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted ``spans`` array per ``key``."""
    text_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = spans.distinct().withColumn(
        "opening",
        F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start")),
    )
    grouped = with_starts.withColumn(
        "start", F.max("opening").over(text_window)
    ).groupBy("key", "start")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return (
        grouped.agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(sorted_spans.alias("spans"))
    )


def _find_repeated_spans(
    texts: DataFrame, gram: int, search: RepeatSearchConfig
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows, for each ``key`` whose ``bytes`` contain any."""
    occurrences = saved(
        _extract_segments(texts, _route_runs(texts, gram, search), search.min_bytes)
    )
    grouped = occurrences.groupBy(
        F.col("segment").alias("key"), "route", "crowded", "bytes"
    )
    segments = saved(
        grouped.agg(F.count("*").alias("copies")).withColumn("size", F.length("bytes"))
    )
    shards = cluster_by_key(
        segments.where(~F.col("crowded")).select("key", "route", "copies", "bytes"),
        "route",
    )
    search_partition = partial(
        _search_shards, search, new_path(texts.sparkSession, "suffixes")
    )
    spans = shards.mapInArrow(
        search_partition, "key struct<high: long, low: long>, start long, end long"
    )
    spans = spans.union(
        segments.where(F.col("copies") > 1).select("key", F.lit(0), "size")
    )
    if not (skewed := segments.where("crowded").select("key", "bytes")).isEmpty():
        spans = spans.union(
            _find_repeated_spans(skewed, search.min_bytes, search).select(
                "key", F.inline("spans")
            )
        )
    segment_spans = saved(_merge_spans_by_key(spans)).withColumnRenamed(
        "key", "segment"
    )
    with_spans = lookup(
        occurrences.select("key", "opening", "segment"), segment_spans, ["segment"]
    )
    text_offsets = {name: F.col(name) + F.col("opening") for name in ("start", "end")}
    return saved(
        _merge_spans_by_key(
            with_spans.select("key", "opening", F.inline("spans"))
            .withColumns(text_offsets)
            .drop("opening")
        )
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with ``spans`` removed. Casting to string and back allows ``array_join`` and changes no bytes."""
    starts = F.array_prepend(spans["end"], F.lit(0))
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_bytes`` long and occurs more than once in ``docs``.

    Texts are compared as UTF-8 bytes, and null is treated as empty. All occurrences are removed, including the first,
    whether the match is in another row (even an identical one) or overlaps it in the same text. Matches never span
    texts, and null or duplicate ids have no effect. Texts of any length are searched in full. Empty input gives empty
    output.

    Adds or overwrites these columns: ``n_bytes``, the merged ``removed`` spans ``[start, end)``, their total length
    ``n_removed``, and the remaining ``kept`` bytes. ``kept`` may not be valid UTF-8, since a span can end inside a
    multi-byte character.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(row_key().alias("key"), text_bytes.alias("bytes")).where(
        F.length("bytes") >= search.min_bytes
    )
    joined, result_col = join_results(
        docs, _find_repeated_spans(texts, -(-search.min_bytes // 3), search)
    )
    bytes_col = unique_column_name(joined, "bytes")
    spans = F.coalesce(
        F.col(result_col)["spans"],
        F.array().cast("array<struct<start: long, end: long>>"),
    )
    output_columns = {
        "n_bytes": F.length(bytes_col).cast("long"),
        "removed": spans,
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        ),
        "kept": _remove_spans(F.col(bytes_col), spans),
    }
    return (
        joined.withColumn(bytes_col, text_bytes)
        .withColumns(output_columns)
        .drop(result_col, bytes_col)
    )
