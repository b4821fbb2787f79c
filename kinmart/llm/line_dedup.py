"""Remove blocks of lines that also appear in earlier documents, using pairwise alignment.

Candidate pairs are found by joining on *runs*: the shortest sequences of consecutive lines, starting or ending at a
given line, that reach the minimum block size. Every block is covered by its runs, so none is missed, regardless of
where its individual lines first appeared.

A shared run pairs a document with the earliest document containing it (its *partner*), so a run in n documents produces
n - 1 pairs. Rare runs are the best evidence of real overlap, so their partners are aligned first. A more frequent run
is processed only if some of its lines remain. There is no frequency cutoff, since that would let a text with thousands
of copies pass as boilerplate.

Runs only identify candidates; patience diff decides which lines are deleted. It first aligns two pages (chunks of
lines) in full. A diff preserves order and therefore misses moved or repeated blocks, so it is then rerun from the
position of the missed run in both pages.

Matching shuffles 64-bit line and run hashes instead of text, and for long documents only the pages around shared runs.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    splitmix64,
    stable_argsort,
)
from kinmart.llm.batches import list_column
from kinmart.llm.frames import row_key, saved, unique_column_name, join_results
from kinmart.llm.near_dedup import SimilarityConfig, filter_similar_pairs
from kinmart.llm.patience import common_blocks
from kinmart.operators.skew import lookup

MIN_BLOCK_BYTES = 30
MIN_KEPT_FRACTION = 0.2
PAGE_LINES = 128
_PAGE_MARGIN_LINES = PAGE_LINES // 2
_DELETIONS_TYPE = pa.struct(
    {"lines": pa.list_(pa.int64()), "copied_from": pa.list_(pa.int64())}
)


class _Page(NamedTuple):
    """The starting line number and the hashes of a range of consecutive lines."""

    first: int
    hashes: list[int]


class _MatchedPage(NamedTuple):
    """A page of an earlier document, with each shared run as (start, length, start in the earlier document)."""

    doc_id: int
    page: _Page
    runs: list[list[int]]


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_lines(docs_df: DataFrame) -> DataFrame:
    trimmed = F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(" \t\r")))
    lines_df = (
        docs_df.select("doc_id", "text")
        .dropna()
        .select(row_key().alias("key"), "doc_id", trimmed.alias("lines"))
    )
    return lines_df.select(
        "key",
        F.col("doc_id").cast("long"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", F.octet_length).alias("sizes"),
    ).dropDuplicates(["key"])


def _span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each span of ``hashes`` by combining its length with two power-of-two windows that cover it."""
    lengths = stops - starts
    span_hashes = lengths.astype(np.uint64)
    window_hashes = hashes.view(np.uint64)
    for level in range(int(lengths.max(initial=0)).bit_length()):
        width = 1 << level
        at_level = lengths >> level == 1
        span_hashes[at_level] = (
            splitmix64(span_hashes[at_level] + window_hashes[starts[at_level]])
            + window_hashes[stops[at_level] - width]
        )
        window_hashes = splitmix64(
            splitmix64(window_hashes[:-width]) + window_hashes[width:]
        )
    return span_hashes.view(np.int64)


def _shortest_runs(hashes: pa.Array, sizes: pa.Array, min_block_bytes: int) -> pa.Array:
    """Return each document's runs. Backward runs, which end at a given line, cover short lines at the end of a block."""
    line_counts = sizes.value_lengths().to_numpy()
    doc_indices = segment_ids(line_counts)
    doc_offsets = lengths_to_offsets(line_counts)
    byte_offsets = lengths_to_offsets(sizes.flatten().to_numpy())
    line_indices = np.arange(len(doc_indices))
    forward_stops = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_block_bytes)
    backward_starts = (
        np.searchsorted(byte_offsets, byte_offsets[1:] - min_block_bytes, "right") - 1
    )
    has_forward_run = forward_stops <= doc_offsets[doc_indices + 1]
    has_backward_run = (backward_starts >= doc_offsets[doc_indices]) & (
        forward_stops[backward_starts] != line_indices + 1
    )
    starts = np.concatenate(
        [line_indices[has_forward_run], backward_starts[has_backward_run]]
    )
    stops = np.concatenate(
        [forward_stops[has_forward_run], line_indices[has_backward_run] + 1]
    )
    fields = (
        _span_hashes(hashes.flatten().to_numpy(), starts, stops),
        starts - doc_offsets[doc_indices[starts]],
        stops - starts,
    )
    runs = pa.StructArray.from_arrays(fields, ["run", "start", "length"]).take(
        stable_argsort(starts)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(
            np.bincount(doc_indices[starts], minlength=len(line_counts))
        ),
        runs,
    )


def _with_runs(hashed_df: DataFrame, min_block_bytes: int) -> DataFrame:
    @F.arrow_udf("array<struct<run: long, start: long, length: long>>")
    def compute_runs(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
        return _shortest_runs(hashes, sizes, min_block_bytes)

    return hashed_df.withColumn("runs", compute_runs("hashes", "sizes"))


def _page_key(key: str, line_col: str) -> Column:
    return F.struct(
        F.col(key).alias("key"),
        (F.col(line_col) / PAGE_LINES).cast("int").alias("number"),
    )


def _find_page_pairs(hashed_df: DataFrame) -> DataFrame:
    """Pair each ``page`` with matching pages of earlier documents (``theirs``) and the ``shared`` runs starting on both."""
    runs_df = hashed_df.select("key", "doc_id", F.inline("runs"))
    run_stats_df = runs_df.groupBy("run").agg(
        F.min(F.struct("doc_id", "key", "start")).alias("origin"),
        F.max("doc_id").alias("latest"),
        F.count("*").alias("frequency"),
    )
    shared_runs_df = saved(
        run_stats_df.where(F.col("latest") > F.col("origin.doc_id")).drop("latest")
    )
    duplicates_df = lookup(runs_df, shared_runs_df, ["run"]).where(
        F.col("doc_id") > F.col("origin.doc_id")
    )
    page_keys = _page_key("key", "start").alias("page"), _page_key(
        "origin.key", "origin.start"
    ).alias("theirs")
    run = F.struct("start", "length", F.col("origin.start").alias("there"))
    return duplicates_df.groupBy(
        *page_keys, F.col("origin.doc_id").alias("doc_id")
    ).agg(
        F.min("frequency").alias("frequency"),
        F.sort_array(F.collect_list(run)).alias("shared"),
        F.max(F.col("start") + F.col("length")).alias("stop"),
        F.max(F.col("origin.start") + F.col("length")).alias("their_stop"),
    )


def _page_contents(hashed_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return line hashes and sizes for each paired ``page`` through its last shared run, with a margin on both sides."""
    page_stops_df = pairs_df.select("page", "stop").union(
        pairs_df.select("theirs", "their_stop")
    )
    pages_df = (
        page_stops_df.groupBy("page")
        .agg(F.max("stop").alias("stop"))
        .join(hashed_df, F.col("page.key") == F.col("key"))
    )
    first_line = F.greatest(
        F.col("page.number") * PAGE_LINES - _PAGE_MARGIN_LINES, F.lit(0)
    )
    length = (F.col("stop") + _PAGE_MARGIN_LINES - first_line).cast("int")
    sliced_cols = (
        F.slice(name, first_line + 1, length).alias(name)
        for name in ("hashes", "sizes")
    )
    return pages_df.select("page", first_line.alias("first"), *sliced_cols)


def _merge_runs(runs: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted ``runs`` that overlap or touch in both documents, yielding (start, stop, start in the partner)."""
    open_spans_by_shift: dict[int, tuple[int, int]] = {}
    for start, length, partner_start in runs:
        shift = partner_start - start
        span_start, span_stop = open_spans_by_shift.get(shift, (start, start))
        if start > span_stop:
            yield span_start, span_stop, span_start + shift
            span_start = start
        open_spans_by_shift[shift] = span_start, max(span_stop, start + length)
    yield from (
        (span_start, span_stop, span_start + shift)
        for shift, (span_start, span_stop) in open_spans_by_shift.items()
    )


def _verdict(
    page: _Page, sizes: list[int], partners: list[_MatchedPage], min_block_bytes: int
) -> dict:
    deleted, source_ids = [False] * len(sizes), set()

    def mark_duplicate_blocks(
        partner: _MatchedPage, page_slice: slice, partner_slice: slice
    ) -> None:
        for block in common_blocks(
            page.hashes[page_slice], partner.page.hashes[partner_slice]
        ):
            lines = slice(page_slice.start + block.start, page_slice.start + block.stop)
            if sum(sizes[lines]) >= min_block_bytes:
                deleted[lines] = [True] * len(block)
                source_ids.add(partner.doc_id)

    for partner in partners:
        is_aligned = False
        for start, stop, partner_start in _merge_runs(partner.runs):
            start = start - page.first
            stop = stop - page.first
            partner_start = partner_start - partner.page.first
            if not is_aligned and not all(deleted[start:stop]):
                mark_duplicate_blocks(partner, slice(0, None), slice(0, None))
                is_aligned = True
            if not all(deleted[start:stop]):
                mark_duplicate_blocks(
                    partner,
                    slice(start, stop + _PAGE_MARGIN_LINES),
                    slice(
                        partner_start, partner_start + stop - start + _PAGE_MARGIN_LINES
                    ),
                )
    return {
        "lines": [n for n, is_deleted in enumerate(deleted, page.first) if is_deleted],
        "copied_from": sorted(source_ids),
    }


def _split_like(values: list, list_array: pa.Array) -> list[list]:
    """Split the flat ``values`` into sublists with the same lengths as the lists in ``list_array``."""
    return [
        values[start:stop]
        for start, stop in pairwise(
            lengths_to_offsets(list_array.value_lengths().to_numpy()).tolist()
        )
    ]


def _to_int_lists(list_array: pa.Array) -> list[list[int]]:
    return _split_like(list_array.flatten().to_numpy().tolist(), list_array)


def _to_pages(rows: pa.Array) -> list[_Page]:
    return list(
        map(
            _Page,
            rows.field("first").to_numpy().tolist(),
            _to_int_lists(rows.field("hashes")),
        )
    )


def _compute_page_deletions(
    pages: pa.Array, partners: pa.Array, min_block_bytes: int
) -> pa.Array:
    flat_partners = partners.flatten()
    shared_runs = flat_partners.field("shared")
    runs = _split_like(
        np.column_stack(
            [field.to_numpy() for field in shared_runs.flatten().flatten()]
        ).tolist(),
        shared_runs,
    )
    matched_pages = list(
        map(
            _MatchedPage,
            flat_partners.field("doc_id").to_numpy().tolist(),
            _to_pages(flat_partners),
            runs,
        )
    )
    rows = zip(
        _to_pages(pages),
        _to_int_lists(pages.field("sizes")),
        _split_like(matched_pages, partners),
    )
    return pa.array([_verdict(*row, min_block_bytes) for row in rows], _DELETIONS_TYPE)


def _line_numbers_to_masks(lines: pa.Array) -> pa.Array:
    """Convert each non-empty list of line numbers to a boolean mask that ends at its largest line number."""
    counts = lines.value_lengths().to_numpy()
    line_numbers = lines.flatten().to_numpy()
    lengths = np.maximum.reduceat(line_numbers, lengths_to_offsets(counts)[:-1]) + 1
    flags = np.zeros(lengths.sum(), bool)
    flags[np.repeat(lengths_to_offsets(lengths)[:-1], counts) + line_numbers] = True
    return list_column(flags, lengths)


def _find_overlaps(
    docs_df: DataFrame, min_block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents' hashed lines and the page pairs that share a run."""
    hashed_df = saved(_with_runs(_hash_lines(docs_df), max(min_block_bytes, 1)))
    return hashed_df, saved(_find_page_pairs(hashed_df))


def _find_deletions(
    hashed_df: DataFrame, pairs_df: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Return the ``deleted`` line mask and ``copied_from`` ids for each document ``key`` with lines to delete."""
    min_block_bytes = max(min_block_bytes, 1)

    @F.arrow_udf("lines array<long>, copied_from array<long>")
    def compute_deletions(pages: pa.Array, partners: pa.Array) -> pa.Array:
        return _compute_page_deletions(pages, partners, min_block_bytes)

    contents_df = saved(_page_contents(hashed_df, pairs_df))
    partner_pages_df = lookup(
        pairs_df,
        contents_df.select(F.col("page").alias("theirs"), "first", "hashes"),
        ["theirs"],
    )
    partners_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "doc_id", "shared", "first", "hashes"))
    )
    pages_df = contents_df.join(
        partner_pages_df.groupBy("page").agg(partners_by_frequency.alias("partners")),
        "page",
    )
    deletions = compute_deletions(
        F.struct("first", "hashes", "sizes"), "partners"
    ).alias("verdict")
    page_deletions_df = (
        saved(pages_df.select("page.key", deletions))
        .select("key", "verdict.*")
        .where(F.size("lines") > 0)
    )
    doc_deletions_df = page_deletions_df.groupBy("key").agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _DELETIONS_TYPE.names)
    )
    deleted = F.arrow_udf(_line_numbers_to_masks, "array<boolean>")("lines").alias(
        "deleted"
    )
    return saved(
        doc_deletions_df.select(
            "key",
            deleted,
            F.sort_array(F.array_distinct("copied_from")).alias("copied_from"),
        )
    )


def _remaining_text(deleted: Column) -> Column:
    deduped_text = F.array_join(
        F.filter(
            _split_lines(), lambda _, index: ~F.get(deleted, index).eqNullSafe(True)
        ),
        "\n",
    )
    return F.when(deleted.isNull(), F.col("text")).otherwise(deduped_text)


def deduplicate_lines(
    docs_df: DataFrame, min_block_bytes: int = MIN_BLOCK_BYTES
) -> DataFrame:
    """Remove from each ``text`` every block of lines that also appears in a document with a smaller ``doc_id``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. A block is removed only
    if its lines total at least ``min_block_bytes``, which preserves isolated headings and braces. The earliest document
    containing a line always keeps every occurrence of it.

    Every row is returned with the original line count ``n_lines``, ``n_deleted`` and the source ids ``copied_from``,
    replacing any existing columns of those names. A null text stays null and has no lines. Rows with a null id are
    never matched, and rows with the same id are not matched with each other, so identical rows get identical results.
    Texts of any length are aligned in full, page by page. Empty input gives empty output.
    """
    joined_df, result_col = join_results(
        docs_df,
        _find_deletions(*_find_overlaps(docs_df, min_block_bytes), min_block_bytes),
    )
    deleted = F.col(result_col)["deleted"]
    output_cols = {
        "text": _remaining_text(deleted),
        "n_lines": F.coalesce(F.array_size(_split_lines()), F.lit(0)).cast("long"),
        "n_deleted": F.coalesce(
            F.array_size(F.array_remove(deleted, False)), F.lit(0)
        ).cast("long"),
        "copied_from": F.coalesce(
            F.col(result_col)["copied_from"], F.array().cast("array<long>")
        ),
    }
    return joined_df.withColumns(output_cols).drop(result_col)


def _find_edited_copies(
    docs_df: DataFrame, pairs_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``key`` of each document that is similar, but not identical, to an earlier document it is paired with."""
    doc_pairs_df = pairs_df.select("page.key", F.col("theirs.key").alias("other"))
    candidates_df = doc_pairs_df.where(
        F.col("key.low") != F.col("other.low")
    ).distinct()
    return (
        filter_similar_pairs(docs_df, candidates_df, config)
        .select("key", F.lit(True).alias("is_copy"))
        .distinct()
    )


def drop_duplicate_lines(
    docs_df: DataFrame,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    min_kept_share: float = MIN_KEPT_FRACTION,
    copies: SimilarityConfig | None = None,
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_lines` and drop the rows with too little text left.

    A row with deleted lines is dropped if the remainder is blank or less than ``min_kept_share`` of its original bytes:
    it is a near-duplicate whose few edited lines are not a usable document. Rows with no deletions are always kept.

    A copy with a small edit in each long line keeps most of its bytes, but once its other lines are removed it is too
    different from the original for later stages to detect. If ``copies`` is set, a row with deleted lines is therefore
    also dropped if it is similar under that config to an earlier document it is aligned with, comparing full input texts.
    """
    hashed_df, pairs_df = _find_overlaps(docs_df, min_block_bytes)
    deletions_df = _find_deletions(hashed_df, pairs_df, min_block_bytes)
    if copies is not None:
        deletions_df = saved(
            deletions_df.join(
                _find_edited_copies(docs_df, pairs_df, copies), "key", "left"
            )
        )
    joined_df, result_col = join_results(docs_df, deletions_df)
    if copies is not None:
        joined_df = joined_df.where(F.isnull(F.col(result_col)["is_copy"]))
    min_bytes_col = unique_column_name(joined_df, "needed")
    text_bytes = F.octet_length("text")
    min_bytes = F.when(F.isnotnull(result_col), min_kept_share * text_bytes)
    deduped_df = joined_df.withColumns(
        {
            "text": _remaining_text(F.col(result_col)["deleted"]),
            min_bytes_col: min_bytes,
        }
    )
    has_enough_text = (text_bytes >= F.col(min_bytes_col)) & F.col("text").rlike(r"\S")
    return deduped_df.where(F.isnull(min_bytes_col) | has_enough_text).drop(
        result_col, min_bytes_col
    )
