"""Write pages to WARC archives, and read archives in parallel blocks without an index.

The magic bytes that start a record can also appear inside a payload, even as part of a complete, well-formed record.
Each block's task therefore only emits candidate offsets, each with the offset where the next record would start. The
real records are those reachable from the start of the file. Pointer jumping finds them, first within each block and
then across blocks using joins, in a number of passes logarithmic in the number of blocks per file.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kinmart.llm import warc_format
from kinmart.llm.batches import iter_chunks
from kinmart.llm.frames import saved
from kinmart.llm.storage import list_file_blocks, new_file, open_file, task_file_name
from kinmart.operators.skew import lookup
from kinmart.session import get_shuffle_partitions
from kinmart.sources import files

BLOCK_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{content_hash.hex()}').urn}>"


def _format_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] not in (None, page["page_id"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["content"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_format.format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload), compress
    )


def _write_archive(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    records = (
        _format_page_record(page, date, compress)
        for chunk in iter_chunks(batches, "payload")
        for page in chunk.to_pylist()
    )
    if first_record := next(records, None):
        file_name = task_file_name(".warc.gz" if compress else ".warc")
        n_records = 1
        with new_file(folder, file_name) as archive:
            archive.write(first_record)
            for n_records, record in enumerate(records, 2):
                archive.write(record)
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "n_records": [n_records]}
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each archive's ``path`` and ``n_records``.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is stored as a response and the others as revisits of it. Rows tied for
    that id are all responses, and null ids sort lowest. Characters not allowed in a URI are percent-encoded, and a
    missing URL becomes ``about:blank``. Other columns are ignored.

    ``folder`` must be new or empty. Each non-empty partition writes one archive, so empty input writes none. Records
    are dated ``fetched_at``, which defaults to now. Payloads are never split across records.
    """
    spark = pages.sparkSession
    if files.list_folder(spark, str(folder)):
        raise FileExistsError(f"{folder} is not empty")
    folder = files.ensure_folder(spark, str(folder))
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_content = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = by_content.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    with_original = lookup(
        payloads, saved(duplicates.drop("copies")), ["content"], "left"
    )
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    return saved(
        with_original.mapInArrow(
            partial(_write_archive, folder, date, compress),
            "path string, n_records long",
        )
    )


@contextmanager
def _opened(
    path: str, start: int, end: int
) -> Iterator[tuple[warc_format.RangeReader, bool]]:
    """Yield a range reader over the whole file with one block buffered, and whether the file is compressed."""
    with open_file(path) as file:
        size = file.size()
        buffer = file.read_at(min(end + (1 << 16), size) - start, start)

        def read(offset: int, count: int) -> bytes:
            count = min(count, size - offset)
            if count <= 0:
                return b""
            if start <= offset <= start + len(buffer) - count:
                return buffer[offset - start : offset - start + count]
            return file.read_at(count, offset)

        yield read, read(0, len(warc_format.GZIP_MAGIC)) == warc_format.GZIP_MAGIC


def _scan_block_for_candidates(block: dict) -> pa.RecordBatch:
    start, end = block["start"], block["end"]
    with _opened(block["path"], start, end) as (read, compressed):
        magic = warc_format.GZIP_MAGIC if compressed else warc_format.RECORD_MAGIC
        data = read(start, end - start + len(magic) - 1)
        magic_offsets = (
            start + match.start() for match in re.finditer(re.escape(magic), data)
        )
        links = [
            (offset, successor)
            for offset in magic_offsets
            if (successor := warc_format.next_record_offset(read, offset, compressed))
        ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    successor_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    tail_idx = np.where(
        offsets[successor_idx] == successors, successor_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        tail_idx = tail_idx[tail_idx]
    path = pa.repeat(block["path"], len(offsets))
    size = np.full(len(offsets), block["size"])
    exits = successors[tail_idx]
    return pa.record_batch(
        {
            "path": path,
            "size": size,
            "offset": offsets,
            "next": successors,
            "exit": exits,
        }
    )


def find_record_candidates(blocks: DataFrame) -> DataFrame:
    """Return each candidate record ``offset`` in the blocks, with the offset of the ``next`` record.

    ``exit`` is the offset where the candidate's chain of records leaves the block or terminates.
    """
    return blocks.mapInArrow(
        lambda batches: (
            _scan_block_for_candidates(block)
            for batch in batches
            for block in batch.to_pylist()
        ),
        "path string, size long, offset long, next long, exit long",
    )


def _find_block_entry_points(blocks: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``offset`` where the record chain from the start of a file enters a block or terminates early."""
    reachable = blocks.where(F.col("start") == 0).select(
        "path", "size", F.col("start").alias("offset")
    )
    candidates = (
        saved(find_record_candidates(blocks))
        .where(F.col("exit") < F.col("size"))
        .drop("next")
    )
    max_file_size = candidates.agg(F.max("size")).first()[0]
    if max_file_size is None:
        return reachable
    join_keys = ["path", "size", "offset"]
    targets = reachable.union(candidates.select("path", "size", "exit")).distinct()
    jumps = candidates.join(targets, join_keys, "left_semi")
    # After k passes, the first 2 ** k entry points of each file are known and each jump advances by 2 ** k of them.
    for _ in range((-(-max_file_size // block_bytes)).bit_length()):
        jumps = saved(jumps)
        reachable = saved(
            reachable.union(
                reachable.join(jumps, join_keys).select("path", "size", "exit")
            )
        )
        next_jumps = jumps.toDF("path", "size", "exit", "further")
        jumps = jumps.join(next_jumps, ["path", "size", "exit"]).select(
            *join_keys, F.col("further").alias("exit")
        )
    return reachable


def _read_blocks(
    block_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records(path: str, size: int, offset: int) -> Iterator[tuple]:
        block_end = min(offset - offset % block_bytes + block_bytes, size)
        with _opened(path, offset, block_end) as (read, compressed):
            try:
                for start, fields, payload in warc_format.read_records(
                    read, offset, block_end, compressed
                ):
                    record_type, url = fields.get("warc-type"), fields.get(
                        "warc-target-uri"
                    )
                    yield path, start, record_type, url, list(
                        fields.items()
                    ), payload, warc_format.payload_digest(payload)
            except ValueError as error:
                if strict:
                    raise ValueError(f"{path}: {error}") from None

    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for rows in batched(iter_records(**entry), 256):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES, strict: bool = True
) -> DataFrame:
    """Read the records of the WARC archives at ``path``, which may be uncompressed or gzipped per record.

    The columns are ``path``, ``offset``, ``record_type``, ``url``, all ``headers`` keyed by lowercase name, the stored
    ``payload`` without HTTP headers, and the ``payload_digest`` computed from it. Empty files and folders yield no
    records. A corrupt or truncated file raises an error if ``strict`` is set; otherwise it is read up to the first
    invalid record.
    """
    entry_points = _find_block_entry_points(
        list_file_blocks(spark, path, block_bytes), block_bytes
    )
    repartitioned = entry_points.repartition(
        get_shuffle_partitions(spark), "path", "offset"
    )
    return repartitioned.mapInArrow(
        partial(_read_blocks, block_bytes, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit in ``records``, resolving each revisit to its original response.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, and are null if the original is missing. For a
    revisit, ``refers_to`` is the original's ``page_id``. ``path`` and ``offset`` locate the page's own record.
    """
    pages = saved(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            F.col("headers")["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            F.lit(None).cast("long").alias("refers_to"),
            "url",
            "path",
            "offset",
            F.col("headers")[
                F.when(F.col("record_type") == "revisit", "warc-refers-to").otherwise(
                    "warc-record-id"
                )
            ].alias("response"),
        )
    )
    responses = pages.where(F.col("record_type") == "response")
    inherited_cols = {
        "payload_bytes": "payload_bytes",
        "payload_digest": "payload_digest",
        "refers_to": "page_id",
    }
    originals = responses.groupBy("response").agg(
        *(F.max(source).alias(target) for target, source in inherited_cols.items())
    )
    revisits = lookup(
        pages.where(F.col("record_type") == "revisit").drop(*inherited_cols),
        originals,
        ["response"],
        "left",
    )
    return responses.unionByName(revisits).drop("response")
