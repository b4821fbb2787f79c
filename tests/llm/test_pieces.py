"""Tests for SentencePiece encoding with byte spans, using the sentencepiece library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from kinmart.llm.pieces import DEFAULT_MODEL, PieceModel, with_pieces
from kinmart.llm.reports import piece_digests
from tests.llm.support import (
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows, evaluate_column_function, collect_rows

FRAGMENTS = [
    *"  \t\n\r\x00\x01aeé▁ﬁ①Ａ😀𝒳́ ​¨�",
    "ｶﾞ",
    "각",
    "the",
    "<s>",
    "<0x41>",
    "word ",
]
TEXTS = [
    None,
    "",
    " ",
    "   ",
    "▁",
    "\x01",
    " two  spaces ",
    "a" * 20_000,
    " " * 100,
    random_text(1, 30_000),
]
TEXTS += ["".join(random.Random(n).choices(FRAGMENTS, k=n % 25)) for n in range(600)]


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def add_nfkc_charsmap(
    model: bytes, remove_extra_whitespaces: bool, add_dummy_prefix: bool
) -> bytes:
    """Append sentencepiece's built-in NFKC rules to a serialized model. Appended fields override earlier ones."""
    options = {
        "add_dummy_prefix": add_dummy_prefix,
        "remove_extra_whitespaces": remove_extra_whitespaces,
        "escape_whitespaces": True,
    }
    return (
        model
        + SentencePieceNormalizer(
            rule_name="nmt_nfkc", **options
        ).serialized_model_proto()
    )


@pytest.mark.parametrize("rules", [None, (True, True), (False, True), (True, False)])
def test_ids_spans_and_decoding_match_sentencepiece(spark, model_file, tmp_path, rules):
    if rules:
        (tmp_path / "mapped.model").write_bytes(
            add_nfkc_charsmap(model_file.read_bytes(), *rules)
        )
        model_file = tmp_path / "mapped.model"
    reference = SentencePieceProcessor(model_file=str(model_file))
    docs = add_colliding_columns(documents(spark, enumerate(TEXTS)), "ids")
    encoded = with_pieces(docs, PieceModel(spark, model_file), decoded=True)
    actual = collect_rows(
        encoded.select(
            F.coalesce("text", F.lit("")), "ids", "starts", "ends", "decoded"
        )
    )
    assert len(actual) == len(TEXTS)
    for text, ids, starts, ends, decoded in actual:
        assert ids == reference.encode(text, add_eos=True), text
        assert decoded == reference.decode(ids)
        assert starts[1:] == ends[:-1] and starts[-1] == ends[-1] <= len(text.encode())
        if 0 < len(text) < 1_000:
            char_spans = reference.encode_as_offset_mapping(text)["offsets"]
            byte_spans = [
                (len(text[:start].encode()), len(text[:end].encode()))
                for start, end in char_spans
            ]
            assert list(zip(starts, ends))[:-1] == byte_spans, text


def test_decodes_edge_case_ids(spark, model_file):
    reference = SentencePieceProcessor(model_file=str(model_file))
    sequences = [None, [], [1, 264, 0, 200, 2], [264, None, 264], [-1, 99_999]]
    expected = [
        None,
        "",
        reference.decode([1, 264, 0, 200, 2]),
        "a a",
        reference.decode([0, 0]),
    ]
    assert (
        evaluate_column_function(
            spark, PieceModel(spark).decode, sequences, "array<int>"
        )
        == expected
    )


def test_encode_decode_round_trip(spark):
    model = PieceModel(spark)
    # The last value is deliberately not UTF-8.
    texts = ["héllo  wörld".encode(), b"a\xffb"]
    decoded = evaluate_column_function(
        spark,
        lambda raw: model.decode(model.encode(raw.cast("string"))["ids"]),
        texts,
        "binary",
    )
    assert decoded == ["héllo  wörld", "a�b"]


def test_handles_empty_input(spark):
    assert collect_rows(with_pieces(documents(spark, []), PieceModel(spark))) == []


def test_report_matches_sentencepiece(spark, medium, model_file):
    reference = SentencePieceProcessor(model_file=str(model_file))

    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference.encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), reference.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        build_expected_row(*row)
        for row in read_test_columns(medium, "documents", "doc_id", "text")
    ]
    assert_same_rows(piece_digests(spark, medium), expected)
