"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kinmart.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from kinmart.llm.batches import binary_column, flatten_to_bytes

# Sets of word separators. Non-ASCII bytes are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE_TABLE = bytes(range(256)).lower()
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: concatenated word bytes, the byte length of each word and the word count per text."""

    data: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their token ids and the vocabulary."""
        encoded = binary_column(self.data, self.lengths).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word. Hashes are stable across batches."""
        windows = sliding_uint64(self.data)
        starts = lengths_to_offsets(self.lengths)[:-1]

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                splitmix64(windows[start] & _LOW_BYTES[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_block(starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_block(
                starts[word_indices] + block_offsets,
                self.lengths[word_indices] - block_offsets,
            ),
        )
        return hashes


def tokenize(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into non-empty words on ``separators`` and lowercase ASCII letters. Null texts yield no words."""
    data, offsets = flatten_to_bytes(texts)
    raw = data.tobytes()
    word_mask = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    padded_mask = np.insert(word_mask, offsets, False)
    boundaries = np.flatnonzero(padded_mask[1:] != padded_mask[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return TokenizedTexts(
        np.frombuffer(raw.translate(_LOWER_CASE_TABLE, separators), np.uint8),
        ends - starts,
        word_counts,
    )
