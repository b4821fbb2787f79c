"""Conversion between Arrow columns and NumPy arrays, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinmart.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    slices_by_weight,
    runs,
)

CHUNK_BYTES = 2 << 20


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` into values of the given byte lengths."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths))
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    ).cast(pa.binary())


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return binary_column(
        matrix.tobytes(), np.full(len(matrix), matrix.shape[1] * matrix.itemsize)
    )


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array with the given columns as its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of about ``chunk_bytes``. Texts are never split."""

    @F.arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slices_by_weight(byte_lengths(texts), chunk_bytes):
                yield func(texts[chunk])

    return map_chunks(text)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``batches`` in chunks containing about ``chunk_bytes`` of ``column`` data."""
    for batch in batches:
        for chunk in slices_by_weight(byte_lengths(batch[column]), chunk_bytes):
            yield batch[chunk]


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch],
    key: str,
    column: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks like :func:`iter_chunks` without splitting a group. Rows must be sorted by the integer ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        starts, ends = runs(run_start_mask(rows[key].to_numpy()))
        offsets = lengths_to_offsets(byte_lengths(rows[column]))
        group_slices = slices_by_weight(offsets[ends] - offsets[starts], chunk_bytes)
        chunks = [
            rows[starts[group_slice.start] : ends[group_slice.stop - 1]]
            for group_slice in group_slices
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
