"""Compute the CRC-32 of every word n-gram without materializing the n-grams as strings.

A CRC can be updated incrementally, so each n-gram's checksum is derived from that of its (n-1)-gram prefix.
"""

import zlib

import numpy as np

from kinmart.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from kinmart.llm.words import TokenizedTexts

_CRC32_MASK = 0xFFFF_FFFF
# Lookup table: the result of feeding each byte value into a zeroed CRC register.
_CRC32_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _CRC32_MASK) ^ _CRC32_MASK for byte in range(256)],
    np.uint32,
)
# Words up to this length are vectorized, one byte position at a time. The few longer ones fall back to zlib.
_MAX_VECTORIZED_BYTES = 48


def _update_crc32(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC32_TABLE.take(registers.astype(np.uint8) ^ byte) ^ (registers >> 8)


class _WordChecksummer:
    """Updates one running checksum per word. Words are sorted by length, so unfinished ones form a contiguous slice."""

    def __init__(self, words: TokenizedTexts):
        self.data = words.data
        self.offsets = lengths_to_offsets(words.lengths)
        self.long = np.flatnonzero(words.lengths > _MAX_VECTORIZED_BYTES)
        lengths = np.where(
            words.lengths > _MAX_VECTORIZED_BYTES, 0, words.lengths
        ).astype(np.uint8)
        self.order = np.argsort(lengths, kind="stable")
        starts = self.offsets[self.order]
        finished_counts = np.cumsum(np.bincount(lengths))[:-1]
        self.columns = [
            words.data[position:].take(starts[n_finished:])
            for position, n_finished in enumerate(finished_counts)
        ]

    def continued(self, checksums: np.ndarray) -> np.ndarray:
        registers = ~checksums[self.order]
        result = np.empty_like(checksums)
        for column in self.columns:
            registers[-len(column) :] = _update_crc32(registers[-len(column) :], column)
        result[self.order] = ~registers
        for word_idx in self.long:
            result[word_idx] = zlib.crc32(
                self.data[self.offsets[word_idx] : self.offsets[word_idx + 1]],
                checksums[word_idx],
            )
        return result


def ngram_checksums(words: TokenizedTexts, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and CRC-32 of every space-joined n-gram of 1 to ``max_n`` words within a text."""
    checksummer = _WordChecksummer(words)
    text_idx = segment_ids(words.per_text)
    position = concat_ranges(0, words.per_text)
    text_indices = []
    checksums = []
    prefix_crcs = np.zeros(len(text_idx), np.uint32)
    for prefix_length in range(max_n):
        ngram_crcs = checksummer.continued(prefix_crcs)
        is_within_text = position >= prefix_length
        text_indices.append(text_idx[is_within_text])
        checksums.append(ngram_crcs[is_within_text])
        prefix_crcs = np.roll(~_update_crc32(~ngram_crcs, ord(" ")), 1)
    return np.concatenate(text_indices), np.concatenate(checksums)
