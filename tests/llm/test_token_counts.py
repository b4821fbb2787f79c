"""Tests for per-document token counts in flat token files."""

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from kinmart.llm.token_counts import document_token_counts
from kinmart.llm.token_files import (
    PRETOKENIZER_PATTERN,
    count_tokens_by_document,
    read_ranks,
    write_token_files,
)
from tests.llm.support import (
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

END_TOKEN_ID = 0x0102
# Two adjacent copies of this token contain the bytes of END_TOKEN_ID at an unaligned (odd) offset.
LOOKALIKE_TOKEN_ID = 0x0201


@pytest.mark.parametrize(
    "token_bytes, block_tokens", [(2, 1), (2, 7), (4, 64), (2, 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    files = {
        "a b.bin": ([0, 0, 6, 7, 300, 1, 0], 0),
        "cut.bin": ([3], 20),
        "open.bin": ([], 14),
        "empty.bin": ([], 0),
    }
    expected = []
    for name, (lengths, n_trailing) in files.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            expected.append((name, ordinal, len(tokens), length, True))
            tokens += [LOOKALIKE_TOKEN_ID] * length + [END_TOKEN_ID]
        expected += (
            [(name, len(lengths), len(tokens), n_trailing, False)] if n_trailing else []
        )
        np.array(tokens + [LOOKALIKE_TOKEN_ID] * n_trailing, f"<u{token_bytes}").tofile(
            tmp_path / name
        )
    counts = document_token_counts(
        spark, str(tmp_path), END_TOKEN_ID, token_bytes, block_tokens
    )
    assert_same_rows(
        counts.withColumn("path", F.substring_index("path", "/", -1)), expected
    )


def test_handles_empty_directory(spark, tmp_path):
    assert collect_rows(document_token_counts(spark, str(tmp_path), END_TOKEN_ID)) == []


def test_rejects_truncated_token_and_out_of_range_end_id(spark, tmp_path):
    (tmp_path / "odd.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="whole number"):
        document_token_counts(spark, str(tmp_path), END_TOKEN_ID)
    with pytest.raises(ValueError, match="does not fit"):
        document_token_counts(spark, str(tmp_path), 70_000)


def make_reference_tokenizer():
    return tiktoken.Encoding(
        "plain",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=read_ranks(),
        special_tokens={},
    )


def write_and_count_tokens(docs, output_dir):
    return count_tokens_by_document(
        write_token_files(docs, str(output_dir), read_ranks()),
        str(output_dir),
        read_ranks(),
    )


def test_files_and_counts_match_reference_tokenizer_for_edge_case_rows(
    spark, tiny, tmp_path
):
    whitespace_runs = [
        " " * 1_000,
        " " * 1_001,
        " " * 10_000,
        "\n" * 2_501,
        " \t\n\xa0\u3000" * 900,
        f"{' ' * 2_000}\x1c" * 2,
    ]
    texts = [
        f"{prefix}{run}{suffix}"
        for run in whitespace_runs
        for prefix in ("", "a")
        for suffix in ("", "word", "'s", "?")
    ]
    texts += [
        None,
        "",
        "<|endoftext|>",
        random_text(1, 100_000),
        *(text for (text,) in read_test_columns(tiny, "documents", "text")),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    tokenizer = make_reference_tokenizer()
    counts = collect_rows(
        write_and_count_tokens(
            add_colliding_columns(
                documents(spark, rows), "file", "ordinal", "n_tokens"
            ),
            tmp_path,
        )
    )
    stored_ids = [
        (
            doc_id,
            np.fromfile(
                tmp_path / file, "<u2", n_tokens, offset=2 * first_token
            ).tolist(),
        )
        for doc_id, n_tokens, file, _, first_token in counts
    ]
    assert_same_rows(
        stored_ids,
        [(doc_id, tokenizer.encode_ordinary(text or "")) for doc_id, text in rows],
    )


def test_handles_whitespace_run_exceeding_tokenizer_limit(spark, tmp_path):
    short_run_token_count = len(
        make_reference_tokenizer().encode_ordinary(f"a{' ' * 10_000}word")
    )
    counts = write_and_count_tokens(
        documents(spark, [(1, f"a{' ' * 2_000_000}word")]), tmp_path
    )
    assert short_run_token_count == 10_001 and collect_rows(
        counts.select("n_tokens")
    ) == [(2_000_001,)]


def test_handles_empty_input(spark, tmp_path):
    assert collect_rows(write_and_count_tokens(documents(spark, []), tmp_path)) == []
