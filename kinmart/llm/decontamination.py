"""Detect benchmark contamination in training documents, using suffix arrays over the training corpus.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for the
suffixes of the benchmark items. When matching windows (word n-grams), suffixes that start with the same window are
searched only once, and windows containing a bigram absent from the shard are skipped. A separate table maps each
window to the items that contain it.

The benchmark is broadcast in blocks of bounded size. With a single block the corpus is never shuffled. With multiple
blocks, each requires one pass over the corpus, and only the matches are materialised.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
)
from kinmart.llm.batches import iter_chunks, list_column, map_texts, struct_column
from kinmart.llm.frames import saved, unique_column_name
from kinmart.llm.word_suffixes import SuffixArray
from kinmart.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, tokenize
from kinmart.operators.rows import union_all
from kinmart.operators.skew import lookup, salted_join

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
_SHARD_BYTES = 4 << 20
_PAIR_BITS = 24
_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<start: long, end: long>>, windows array<long>"
)
_LONGEST_MATCH_SCHEMA = (
    "item_id string, item_start long, n_words long, doc_id long, doc_start long"
)


def _hash_windows(words: TokenizedTexts, window: int) -> tuple[np.ndarray, ...]:
    """Return the item index, global word offset, width and 64-bit hash of every window."""
    counts = np.maximum(words.per_text - window + 1, words.per_text > 0)
    item_idx = segment_ids(counts)
    first_word = concat_ranges(lengths_to_offsets(words.per_text)[:-1], counts)
    width = np.minimum(words.per_text[item_idx], window)
    word_hashes = words.hashes()
    hashes = width.astype(np.uint64)
    for shift in range(width.max(initial=0)):
        hashes = np.where(
            shift < width,
            splitmix64(hashes + word_hashes.take(first_word + shift, mode="clip")),
            hashes,
        )
    return item_idx, first_word, width, hashes.view(np.int64)


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items encoded as word ids, with a terminator after each item.

    The last four arrays have one entry per distinct window. ``kin`` is a group id shared by windows that occur in
    exactly the same items.
    """

    ids: pa.Array
    sizes: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    start: np.ndarray
    width: np.ndarray
    hashes: np.ndarray
    kin: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Items":
        words = tokenize(block["text"].combine_chunks(), NOT_ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        terminated = np.insert(
            word_ids, lengths_to_offsets(words.per_text)[1:], len(vocabulary)
        ).astype(np.int32)
        item_idx, first_word, width, hashes = _hash_windows(words, window)
        hashes, unique_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        item_set_hashes = np.zeros(len(hashes), np.uint64)
        np.add.at(item_set_hashes, inverse, splitmix64(item_idx.view(np.uint64) + 1))
        group_ids = np.unique(item_set_hashes, return_inverse=True)[1].astype(np.int32)
        start, width = (
            values[unique_idx].astype(np.int32)
            for values in (first_word + item_idx, width)
        )
        return cls(
            block["item_id"].combine_chunks(),
            words.per_text,
            vocabulary,
            terminated,
            start,
            width,
            hashes,
            group_ids,
        )


def _bigram_slots(word_ids: np.ndarray) -> np.ndarray:
    bigrams = (word_ids[:-1].astype(np.int64) << 32) + word_ids[1:]
    return (
        (bigrams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> (64 - _PAIR_BITS)
    ).view(np.int64)


class _SuffixArrayShard:
    """A document shard's suffix array, sorted to ``depth`` words, with the items encoded in the same vocabulary."""

    def __init__(self, texts: pa.Array, items: _Items, depth: int):
        words = tokenize(texts, NOT_ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        self.items = items
        self.n_words = words.per_text
        self.offsets = lengths_to_offsets(words.per_text + 1)
        # End each document with a unique sentinel so that matches cannot cross document boundaries.
        text = np.insert(
            word_ids,
            lengths_to_offsets(words.per_text)[1:],
            len(vocabulary) + np.arange(len(texts)),
        )
        self.suffixes = SuffixArray(text, depth)
        shard_word_ids = (
            pc.index_in(items.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        self.patterns = np.append(shard_word_ids, -1)[items.words]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to a document index and a word offset within that document."""
        doc_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return doc_idx, positions - self.offsets[doc_idx]

    def findings(self) -> pa.Array:
        """Return each document's word count, merged match spans, and one matched window hash per ``kin`` group."""
        items, n_docs = self.items, len(self.n_words)
        candidates = self._possible_windows()
        longest, _ = self.suffixes.longest_matches(
            self.patterns, items.start[candidates], items.width[candidates]
        )
        matched = candidates[longest == items.width[candidates]]
        low, high = self.suffixes.occurrences(
            self.patterns, items.start[matched], items.width[matched]
        )
        window_idx = np.repeat(matched, high - low)
        positions = self.suffixes.order[concat_ranges(low, high - low)]
        starts, ends = merge_spans(positions, positions + items.width[window_idx])
        (span_doc, word_offset), (hit_doc, _) = self.locate(starts), self.locate(
            positions
        )
        spans = struct_column(start=word_offset, end=word_offset + ends - starts)
        unique_idx = np.unique(
            hit_doc * len(items.kin) + items.kin[window_idx], return_index=True
        )[1]
        return struct_column(
            n_words=self.n_words,
            matches=list_column(spans, np.bincount(span_doc, minlength=n_docs)),
            windows=list_column(
                items.hashes[window_idx[unique_idx]],
                np.bincount(hit_doc[unique_idx], minlength=n_docs),
            ),
        )

    def _possible_windows(self) -> np.ndarray:
        has_bigram = np.zeros(1 << _PAIR_BITS, bool)
        start = self.items.start
        has_bigram[_bigram_slots(self.suffixes.text)] = True
        cumulative_misses = lengths_to_offsets(
            ~has_bigram[_bigram_slots(self.patterns)]
        )
        return np.flatnonzero(
            cumulative_misses[start + self.items.width - 1] == cumulative_misses[start]
        )


def _blocks(
    benchmark: DataFrame, block_bytes: int, window: int = WINDOW_WORDS
) -> Iterator[Broadcast]:
    """Broadcast the distinct items in blocks measuring at most ``block_bytes``. A single-item block may be larger."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    pending = [(items, 0)]
    while pending:
        block, depth = pending.pop()
        item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
        count, size = block.agg(F.count("*"), F.sum(item_bytes)).first()
        if count <= 1 or size <= block_bytes:
            # Broadcast only the fields: unlike a task closure, a broadcast does not serialise the class definition.
            yield items.sparkSession.sparkContext.broadcast(
                vars(_Items.of(block.toArrow(), window))
            )
        else:
            n_buckets = size // block_bytes + 1
            bucket = F.pmod(
                F.xxhash64(F.lit(depth), "item_id", "text", F.isnull("text")),
                F.lit(n_buckets),
            )
            pending += [(block.where(bucket == i), depth + 1) for i in range(n_buckets)]


def _find_benchmark_matches(block: Broadcast, window: int) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        return _SuffixArrayShard(texts, _Items(**block.value), window).findings()

    return map_texts(F.col("text"), search, _MATCHES_SCHEMA, _SHARD_BYTES)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one span. Spans must be in ascending order."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        new_words = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["words"] + new_words).alias("words"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    )["words"]


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the overlap between their ``text`` and a ``benchmark`` of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The following columns are
    added, replacing any existing columns of the same name:

    - ``n_words``: the word count, or 0 for null text;
    - ``matches``: sorted word spans ``[start, end)`` covered by matching windows;
    - ``n_hit``: the number of words in any match;
    - ``contaminated``: whether there are any matches;
    - ``windows``: hashes of enough matching windows for :func:`with_matched_item_ids` to identify every matched item.

    Rows are evaluated independently, so duplicate rows and null ids do not affect the result. Items with no words
    never match. Texts are searched in full regardless of length. An empty benchmark marks every row as uncontaminated,
    and empty ``docs`` produce an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    result_col, prior_col, key = (
        unique_column_name(docs, name) for name in ("found", "earlier", "key")
    )
    digest = F.unhex(F.md5("text"))
    fields = ("matches", "windows")
    blocks = _blocks(benchmark, block_bytes, window)
    block_results = []
    block = next(blocks)
    for next_block in blocks:
        results = docs.select(
            digest.alias(key), _find_benchmark_matches(block, window).alias(result_col)
        ).select(key, f"{result_col}.*")
        block_results.append(saved(results.where(F.size("matches") > 0)))
        block.destroy()
        block = next_block
    arrays = {field: F.col(result_col)[field] for field in fields}
    if block_results:
        merged = F.struct(
            *(F.flatten(F.collect_set(field)).alias(field) for field in fields)
        ).alias(prior_col)
        docs = lookup(
            docs.withColumn(key, digest),
            saved(union_all(block_results).groupBy(key).agg(merged)),
            [key],
            "left",
        )
        arrays = {
            field: F.coalesce(F.concat(array, F.col(prior_col)[field]), array)
            for field, array in arrays.items()
        }
    matches = F.sort_array(arrays["matches"])
    output_cols = {
        "n_words": F.col(result_col)["n_words"],
        "matches": matches,
        "n_hit": _count_covered_words(matches),
        "windows": F.sort_array(arrays["windows"]),
        "contaminated": F.size(arrays["matches"]) > 0,
    }
    return (
        docs.withColumn(result_col, _find_benchmark_matches(block, window))
        .withColumns(output_cols)
        .drop(result_col, prior_col, key)
    )


def with_matched_item_ids(
    results: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    **summaries: Column,
) -> DataFrame:
    """Add ``item_ids``, the ids of the matched items sorted as strings, to the output of :func:`with_contamination`.

    Items with a null id still produce matches but are not listed. When thousands of items share a prompt, the list is
    too large to store on every row. Pass ``summaries`` of ``item_ids`` to add those columns instead; they are computed
    once per distinct ``windows`` value. ``results`` is materialised first, so drop its text column before calling.
    """

    def hash_item_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for items in iter_chunks(batches, "text"):
            item_idx, _, _, hashes = _hash_windows(
                tokenize(items["text"], NOT_ALPHANUMERIC), window
            )
            yield pa.record_batch(
                {"window": hashes, "item_id": items["item_id"].take(item_idx)}
            )

    results = saved(results)
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    key = unique_column_name(results, "key")
    digest = F.unhex(F.md5(F.col("windows").cast("string")))
    window_sets = results.select("windows").distinct()
    window_sets = saved(
        window_sets.withColumn(key, digest).select(
            key, F.explode_outer("windows").alias("window")
        )
    )
    item_windows = items.mapInArrow(hash_item_windows, "window long, item_id string")
    matched_windows = saved(
        item_windows.join(
            window_sets.select("window").distinct(), "window", "left_semi"
        )
    )
    items_by_key = salted_join(
        window_sets, matched_windows, ["window"], "left"
    ).groupBy(key)
    items_by_key = items_by_key.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    lookup_df = (
        items_by_key.select(
            key, *(value.alias(name) for name, value in summaries.items())
        )
        if summaries
        else items_by_key
    )
    keyed = results.drop(*lookup_df.columns).withColumn(key, digest)
    return lookup(keyed, saved(lookup_df), [key]).drop(key)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` flags, and return the rest unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return (
        with_contamination(packed, benchmark, window)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def _find_longest_matches(
    block: Broadcast, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = _Items(**block.value)
    item_idx = segment_ids(items.sizes)
    offset = concat_ranges(0, items.sizes)
    starts = np.arange(len(item_idx)) + item_idx
    lengths = items.sizes[item_idx] - offset
    longest, doc_id, doc_start = np.zeros((3, len(item_idx)), np.int64)
    is_null_id = np.zeros(len(item_idx), bool)
    for docs in iter_chunks(batches, "text", _SHARD_BYTES):
        shard = _SuffixArrayShard(docs["text"], items, lengths.max(initial=0))
        n_matched, position = shard.suffixes.longest_matches(
            shard.patterns, starts, lengths
        )
        improved = np.flatnonzero(n_matched > longest)
        doc_idx, doc_start[improved] = shard.locate(position[improved])
        ids = docs["doc_id"].take(doc_idx)
        longest[improved], doc_id[improved], is_null_id[improved] = (
            n_matched[improved],
            ids.fill_null(0),
            ids.is_null(),
        )
    columns = [
        items.ids.take(item_idx),
        offset,
        longest,
        pa.array(doc_id, mask=is_null_id),
        doc_start,
    ]
    names = ["item_id", "item_start", "n_words", "doc_id", "doc_start"]
    yield pa.record_batch(columns, names).filter(longest >= min_words)


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact match in the corpus starting at each word of each benchmark item.

    Returns one row per ``item_id`` and word offset ``item_start`` whose longest match in any document has
    ``n_words`` of at least ``min_words``. ``doc_id`` and ``doc_start`` locate the match, with ties broken arbitrarily.
    Items that share an id are treated as one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    task_matches = union_all(
        texts.mapInArrow(
            partial(_find_longest_matches, block, max(min_words, 1)),
            _LONGEST_MATCH_SCHEMA,
        )
        for block in _blocks(benchmark, block_bytes)
    )
    best_match = F.max(F.struct("n_words", "doc_id", "doc_start")).alias("best")
    return (
        task_matches.groupBy("item_id", "item_start")
        .agg(best_match)
        .select("item_id", "item_start", "best.*")
    )
