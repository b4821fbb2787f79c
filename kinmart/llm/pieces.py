"""SentencePiece encoding and decoding, with each piece aligned to its byte span in the original text.

Texts are normalised here using the model's precompiled character map, tracking the source offset of each normalised
byte. The sentencepiece library then segments each distinct word in a chunk once, and the piece boundaries are mapped
back to source offsets. The ids are identical to those the library returns for the whole text.
"""

import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kinmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    slices_by_weight,
    concat_ranges,
)
from kinmart.llm.batches import (
    binary_column,
    flatten_to_bytes,
    list_column,
    map_texts,
    struct_column,
)
from kinmart.llm.charmap import (
    SPACE,
    SPACE_SYMBOL,
    Aligned,
    Normaliser,
    iter_protobuf_fields,
)
from kinmart.llm.frames import unique_column_name

DEFAULT_MODEL = "piece_bpe_32k.model"
_CHUNK_BYTES = 3 << 20
_IDS_PER_BATCH = 1 << 20
_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"

# Protobuf field numbers for the model, its trainer spec and its pieces, followed by enum values for those fields.
_PIECES, _TRAINING, _NORMALISER = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_UNIGRAM, _BPE, _USER_DEFINED = 1, 2, 4
# Appending this to a serialised model disables its character map, dummy prefix and whitespace collapsing.
_IDENTITY_NORMALISER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class _Codec:
    """The encoder and decoder that each task builds from a serialised model."""

    def __init__(self, model: bytes):
        fields = list(iter_protobuf_fields(model))
        options, rules = (
            b"".join(value for n, value in fields if n == number)
            for number in (_TRAINING, _NORMALISER)
        )
        self.normaliser = Normaliser(rules)
        options = dict(iter_protobuf_fields(options))
        self.library = SentencePieceProcessor(model_proto=model)
        self.segmenter = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALISER_SPEC
        )
        vocab_ids = list(range(self.library.vocab_size()))
        surfaces = [
            piece.replace(SPACE_SYMBOL, " ")
            for piece in self.library.id_to_piece(vocab_ids)
        ]
        self.widths = np.where(
            self.library.is_byte(vocab_ids),
            1,
            [len(surface.encode()) for surface in surfaces],
        )
        self.splits_at_words = not any(map(re.compile("[^ ] ").search, surfaces))
        self.pieces = [value for number, value in fields if number == _PIECES]
        self.is_ordinary = (
            options.get(_MODEL_TYPE, _UNIGRAM) in (_UNIGRAM, _BPE)
            and not options.get(_SPACE_AS_SUFFIX)
            and self.normaliser.escapes_spaces
            and " " in surfaces
            and self.library.eos_id() >= 0
        )

    def check(self) -> None:
        """Raise ``ValueError`` if this model would produce ids that differ from the library's."""
        if not self.is_ordinary:
            raise ValueError(
                "only unigram and BPE models with an end id, which mark the start of words, are supported"
            )
        pieces = (
            (dict(iter_protobuf_fields(piece)) for piece in self.pieces)
            if len(self.normaliser.units)
            else ()
        )
        for symbol in (
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ):
            surface = symbol.replace(SPACE_SYMBOL.encode(), b" ").strip(b" ")
            if (
                self.normaliser.apply(*flatten_to_bytes(pa.array([surface])))
                .data.tobytes()
                .strip(b" ")
                != surface
            ):
                raise ValueError(
                    f"the model's character map would alter its own symbol {symbol.decode()!r}"
                )

    def _segmented(
        self, words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids, the length of each piece in normalised bytes, and the piece count of each word."""
        encoded = pa.array(
            self.segmenter.encode(words, num_threads=1) if words else [],
            pa.list_(pa.int32()),
        )
        ids = encoded.values.to_numpy()
        counts = encoded.value_lengths().to_numpy()
        lengths = self.widths[ids]
        offsets = lengths_to_offsets(counts)
        # The unknown piece can cover any run of characters, so re-encode to strings to get its length.
        for i in np.unique(segment_ids(counts)[ids == self.library.unk_id()]):
            pieces = self.segmenter.encode(words[i].decode(), out_type=str)
            lengths[offsets[i] : offsets[i + 1]] = [
                len(piece.replace(SPACE_SYMBOL, " ").encode()) for piece in pieces
            ]
        return ids, lengths.astype(np.int32), counts

    def _pieces(self, texts: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and start offset of each piece in the normalised texts."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self.splits_at_words:
            is_boundary[1:-1] = (texts.data[1:] == SPACE) & (texts.data[:-1] != SPACE)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        results = [np.zeros((2, 0), np.int32)]
        for chunk in slices_by_weight(np.diff(boundaries), 2 * _CHUNK_BYTES):
            offsets = boundaries[chunk.start : chunk.stop + 1]
            words = binary_column(
                texts.data[offsets[0] : offsets[-1]], np.diff(offsets)
            ).dictionary_encode()
            ids, lengths, counts = self._segmented(
                words.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            word_idx = words.indices.to_numpy()
            idx = concat_ranges(lengths_to_offsets(counts)[word_idx], counts[word_idx])
            results.append(
                np.stack(
                    [ids[idx], offsets[0] + lengths_to_offsets(lengths[idx])[:-1]],
                    dtype=np.int32,
                )
            )
        return tuple(np.hstack(results))

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        data, offsets = flatten_to_bytes(texts)
        normalised = self.normaliser.apply(data, offsets)
        ids, positions = self._pieces(normalised)
        boundaries = np.searchsorted(positions, normalised.offsets)
        counts = np.diff(boundaries) + 1
        eos_idx = boundaries[1:] + np.arange(len(texts))
        starts = np.insert(
            normalised.source[positions], boundaries[1:], normalised.ends
        )
        starts -= np.repeat(offsets[:-1].astype(np.int32), counts)
        ends = np.roll(starts, -1)
        ends[eos_idx] = starts[eos_idx]
        columns = {
            "ids": np.insert(ids, boundaries[1:], self.library.eos_id()),
            "starts": starts,
            "ends": ends,
        }
        return {name: list_column(values, counts) for name, values in columns.items()}

    def decode(self, sequences: pa.Array) -> pa.Array:
        def decode_sequence(ids: pa.Array) -> str:
            ids = ids.drop_null().to_numpy()
            valid_ids = np.where(
                (ids >= 0) & (ids < len(self.widths)), ids, self.library.unk_id()
            )
            return self.library.decode(valid_ids.tolist()) if len(ids) else ""

        return pa.array(
            [
                decode_sequence(ids.values) if ids.is_valid else None
                for ids in sequences
            ],
            pa.string(),
        )


class PieceModel:
    """Column functions backed by a SentencePiece model that is broadcast to the executors.

    ``path`` is a local file on the driver. It defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            model = file.read()
        _Codec(model).check()
        self._model = spark.sparkContext.broadcast(model)
        self._built: _Codec | None = None

    def _codec(self) -> _Codec:
        self._built = self._built or _Codec(self._model.value)
        return self._built

    def _encode(self, decoded: bool, texts: pa.Array) -> pa.Array:
        fields = self._codec().encode(texts)
        return struct_column(
            **fields,
            **({"decoded": self._codec().decode(fields["ids"])} if decoded else {}),
        )

    def encode(self, text: Column, decoded: bool = False) -> Column:
        """Encode ``text`` as a struct of EOS-terminated ``ids`` and their byte spans ``[starts[i], ends[i])``.

        Spans are contiguous. When one character produces several pieces, the last gets its span and the others get
        empty spans, as does the EOS id. Null text is treated as empty and yields only the EOS id. Invalid UTF-8 is
        repaired first. ``decoded`` adds a field with the round-tripped text, computed in the same pass.
        """
        schema = f"{_ENCODED_SCHEMA}, decoded string" if decoded else _ENCODED_SCHEMA
        return map_texts(
            F.make_valid_utf8(text),
            partial(self._encode, decoded),
            schema,
            _CHUNK_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode id arrays to text. Null arrays stay null, null ids are skipped and out-of-range ids map to UNK."""

        @F.arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sequences in batches:
                for chunk in slices_by_weight(
                    sequences.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
                ):
                    yield self._codec().decode(sequences[chunk])

        return decode_batches(ids)


def with_pieces(docs: DataFrame, model: PieceModel, decoded: bool = False) -> DataFrame:
    """Encode ``text`` and add the :meth:`PieceModel.encode` fields as columns, replacing any with the same names.

    Each row is encoded independently and without truncation, so the row count is preserved, including for empty input.
    """
    tmp = unique_column_name(docs, "encoded")
    encoded = docs.withColumn(tmp, model.encode(F.col("text"), decoded))
    return encoded.withColumns(
        {field: F.col(tmp)[field] for field in encoded.schema[tmp].dataType.names}
    ).drop(tmp)
