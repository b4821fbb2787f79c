"""SentencePiece normalisation that tracks the source byte offset of each normalised byte."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from kinmart.llm.arrays import lengths_to_offsets, concat_ranges

SPACE = ord(" ")
SPACE_SYMBOL = "▁"


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] > 127:
        value = value | (message[position] & 127) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message, such as a SentencePiece model file."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


@dataclass(frozen=True)
class Aligned:
    """Concatenated texts and their alignment to the original input.

    ``source`` holds the source offset of each byte. ``begins`` and ``ends`` hold the source span of each text.
    """

    data: np.ndarray
    offsets: np.ndarray
    source: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Return the texts with the bytes at ``positions`` removed. Positions must be in ascending order."""
        if not len(positions):
            return self
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        data = np.delete(self.data, positions)
        source = np.delete(self.source, positions)
        return replace(self, data=data, offsets=offsets, source=source)


class Normaliser:
    """Applies the rules in a model's normaliser spec. Space symbols are output as plain spaces."""

    def __init__(self, spec: bytes):
        fields = dict(iter_protobuf_fields(spec))
        self.adds_prefix, self.squeezes_spaces, self.escapes_spaces = (
            bool(fields.get(n, 1)) for n in (3, 4, 5)
        )
        # Precompiled charsmap layout: trie size, double-array trie, then the replacement strings its leaves point to.
        charsmap = fields.get(2, b"")
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self.units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self.replacements = np.frombuffer(charsmap[trie_end:], np.uint8)

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        """Normalise a batch of texts, which must be valid UTF-8."""
        source = np.arange(len(data), dtype=np.int32)
        continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
        for _ in range(3):
            source[continuation_idx] = source[continuation_idx - 1]
        texts = Aligned(data, offsets, source, offsets[:-1], offsets[1:])
        is_blank = data == SPACE
        if len(self.units):
            texts, is_blank = self._mapped(texts)
        if self.squeezes_spaces:
            texts = _collapse_spaces(texts, is_blank)
        texts = _replace_space_symbols(texts)
        if self.squeezes_spaces:
            texts = _strip_trailing_spaces(texts)
        if not self.adds_prefix:
            return texts
        # A text that becomes empty during normalisation still gets the prefix, unless trailing spaces are stripped.
        prefixed = np.diff(texts.offsets if self.squeezes_spaces else offsets) > 0
        starts = texts.offsets[:-1][prefixed]
        data = np.insert(texts.data, starts, SPACE)
        source = np.insert(texts.source, starts, texts.begins[prefixed])
        return replace(
            texts,
            data=data,
            offsets=texts.offsets + lengths_to_offsets(prefixed),
            source=source,
        )

    def _longest_prefixes(
        self, texts: Aligned
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a vectorised longest-prefix trie search. Return each match's start, size and replacement offset."""
        units, data = self.units, texts.data

        def child_base(node: np.ndarray) -> np.ndarray:
            return node ^ (units[node] >> 10 << ((units[node] & 0x200) >> 6))

        def has_label(node: np.ndarray, label: np.ndarray) -> np.ndarray:
            return (units.take(node, mode="clip") & 0x800000FF == label) & (label > 0)

        root = child_base(np.int64(0))
        labels = np.arange(256)
        starts = np.flatnonzero(has_label(root ^ labels, labels)[data])
        remaining_bytes = (
            texts.offsets[np.searchsorted(texts.offsets, starts, "right")] - starts
        )
        sizes, values = np.zeros((2, len(starts)), np.int64)
        active, node, depth = (
            np.arange(len(starts)),
            root ^ data[starts].astype(np.int64),
            1,
        )
        while len(active):
            base = child_base(node)
            has_leaf = units[node] & 0x100 > 0
            sizes[active[has_leaf]], values[active[has_leaf]] = (
                depth,
                units[base[has_leaf]] & 0x7FFFFFFF,
            )
            label = data.take(starts[active] + depth, mode="clip")
            can_extend = (depth < remaining_bytes[active]) & has_label(
                base ^ label, label
            )
            active, node, depth = (
                active[can_extend],
                (base ^ label)[can_extend],
                depth + 1,
            )
        return starts[sizes > 0], sizes[sizes > 0], values[sizes > 0]

    def _mapped(self, texts: Aligned) -> tuple[Aligned, np.ndarray]:
        """Apply the rules left to right. Return the texts and a mask of source bytes that map to a single space."""
        starts, sizes, values = self._longest_prefixes(texts)
        selected, last_end = np.ones(len(starts), bool), 0
        overlapping = 1 + np.flatnonzero(
            starts[1:] < np.maximum.accumulate(starts + sizes)[:-1]
        )
        for match in np.union1d(overlapping - 1, overlapping):
            selected[match] = starts[match] >= last_end
            last_end = starts[match] + sizes[match] if selected[match] else last_end
        starts = starts[selected]
        sizes = sizes[selected]
        values = values[selected]
        terminators = np.flatnonzero(self.replacements == 0)
        new_sizes = terminators[np.searchsorted(terminators, values)] - values
        repeats = np.ones(len(texts.data), np.int64)
        repeats[concat_ranges(starts, sizes)] = 0
        repeats[starts] = new_sizes
        new_offsets = lengths_to_offsets(repeats)
        data = np.repeat(texts.data, repeats)
        data[concat_ranges(new_offsets[starts], new_sizes)] = self.replacements[
            concat_ranges(values, new_sizes)
        ]
        is_blank = texts.data == SPACE
        is_blank[concat_ranges(starts, sizes)] = np.repeat(
            (new_sizes == 1) & (self.replacements[values] == SPACE), sizes
        )
        return (
            replace(
                texts,
                data=data,
                offsets=new_offsets[texts.offsets],
                source=np.repeat(texts.source, repeats),
            ),
            is_blank,
        )


def _collapse_spaces(texts: Aligned, is_blank: np.ndarray) -> Aligned:
    """Remove leading and repeated spaces, and advance ``begins`` past any leading blank source bytes."""
    non_blank = np.append(np.flatnonzero(~is_blank), len(is_blank))
    texts = replace(texts, begins=non_blank[np.searchsorted(non_blank, texts.begins)])
    is_space = texts.data == SPACE
    follows_boundary = np.append(True, is_space)
    follows_boundary[texts.offsets] = True
    return texts.without(np.flatnonzero(is_space & follows_boundary[:-1]))


def _replace_space_symbols(texts: Aligned) -> Aligned:
    """Replace literal space symbols with spaces, since they are indistinguishable from escaped spaces."""
    first, second, third = SPACE_SYMBOL.encode()
    positions = np.flatnonzero(texts.data[:-2] == first)
    positions = positions[
        (texts.data[positions + 1] == second) & (texts.data[positions + 2] == third)
    ]
    data = texts.data.copy()
    data[positions] = SPACE
    return replace(texts, data=data).without((positions[:, None] + [1, 2]).ravel())


def _strip_trailing_spaces(texts: Aligned) -> Aligned:
    """Remove trailing spaces, and move ``ends`` back to the source offset of the first removed space."""
    non_space = np.append(-1, np.flatnonzero(texts.data != SPACE))
    trim_starts = np.maximum(
        non_space[np.searchsorted(non_space, texts.offsets[1:]) - 1] + 1,
        texts.offsets[:-1],
    )
    n_trailing = texts.offsets[1:] - trim_starts
    ends = texts.ends.copy()
    ends[n_trailing > 0] = texts.source[trim_starts[n_trailing > 0]]
    return replace(texts, ends=ends).without(concat_ranges(trim_starts, n_trailing))
