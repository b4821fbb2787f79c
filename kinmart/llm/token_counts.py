"""Count tokens per document in flat token files that have no index.

Each file is a sequence of little-endian token ids, with an end-of-document (EOD) id after each document. Tasks scan
fixed-size blocks for that id independently. A prefix scan over one summary row per block then gives each block the
number of preceding documents and the start of its first document, which may be any number of blocks earlier.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmart.llm.batches import list_column
from kinmart.llm.frames import saved
from kinmart.llm.storage import list_file_blocks, open_file

BLOCK_TOKENS = 1 << 22
_BLOCK_SCAN_SCHEMA = "path string, start long, file_tokens long, n_ends long, last_end long, ends array<long>"


def _scan(block: dict, end_id: int, dtype: np.dtype) -> pa.RecordBatch:
    """Find the document end offsets in a block. End of file also ends a document if tokens follow the last EOD id."""
    if block["size"] % dtype.itemsize:
        raise ValueError(
            f"{block['path']} does not hold a whole number of {dtype.itemsize}-byte tokens"
        )
    with open_file(block["path"]) as file:
        tokens = np.frombuffer(
            file.read_at(block["end"] - block["start"], block["start"]), dtype
        )
    file_tokens = block["size"] // dtype.itemsize
    ends = block["start"] // dtype.itemsize + np.flatnonzero(tokens == end_id)
    if block["end"] == block["size"] and tokens[-1] != end_id:
        ends = np.append(ends, file_tokens)
    summary = [
        block["path"],
        block["start"],
        file_tokens,
        len(ends),
        ends.max(initial=-1),
    ]
    columns = [
        *([value] for value in summary),
        list_column(ends, np.array([len(ends)])),
    ]
    return pa.record_batch(
        columns, ["path", "start", "file_tokens", "n_ends", "last_end", "ends"]
    )


def document_token_counts(
    spark: SparkSession,
    path: str,
    end_id: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files at ``path``. The result also serves as an index of the files.

    The columns are the file's ``path``, the document's zero-based ``ordinal`` in it, the offset of its ``first_token``,
    ``n_tokens`` excluding the EOD id, and ``terminated``, which is false for tokens after a file's last EOD id. Two
    consecutive EOD ids delimit an empty document. Documents never span files, and an empty file or folder yields no
    rows. A file that ends mid-token raises an error, since either it is corrupt or ``token_bytes`` is wrong.
    """
    dtype = np.dtype(f"<u{token_bytes}")
    if not 0 <= end_id <= np.iinfo(dtype).max:
        raise ValueError(f"the end id {end_id} does not fit in {token_bytes} bytes")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _scan(block, end_id, dtype)
            for batch in batches
            for block in batch.to_pylist()
        )

    blocks = saved(
        list_file_blocks(spark, path, block_tokens * token_bytes).mapInArrow(
            scan_partition, _BLOCK_SCAN_SCHEMA
        )
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.select(
        "path",
        "start",
        F.coalesce(F.sum("n_ends").over(preceding_blocks), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    documents = blocks.join(prefix_stats, ["path", "start"]).select(
        "path",
        "file_tokens",
        "documents_before",
        F.posexplode(F.arrays_zip(previous_ends.alias("previous"), "ends")),
    )
    doc_start = F.col("col.previous") + 1
    doc_end = F.col("col.ends")
    return documents.select(
        "path",
        (F.col("documents_before") + F.col("pos")).alias("ordinal"),
        doc_start.alias("first_token"),
        (doc_end - doc_start).alias("n_tokens"),
        (doc_end < F.col("file_tokens")).alias("terminated"),
    )
