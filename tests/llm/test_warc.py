"""Tests for writing WARC archives and distinguishing real records from record-like payload content."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from kinmart.llm.reports import archived_pages
from kinmart.llm.storage import list_file_blocks
from kinmart.llm.warc import (
    build_page_index,
    read_warc,
    find_record_candidates,
    write_warc,
)
from kinmart.operators.rows import literal_table
from tests.llm.support import random_text, read_test_columns, add_colliding_columns
from tests.support import assert_same_rows, collect_rows


def make_warc_record(block: bytes, record_type: str = "resource") -> bytes:
    return (
        f"WARC/1.0\r\nwarc-type:\r\n {record_type}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


# Synthetic payloads with embedded records. In the last, the final embedded record ends at the same offset as the outer one.
DECOY_PAYLOADS = [
    b"WARC/1.0\r\n" * 30,
    make_warc_record(b"inner", "decoy") * 20,
    (make_warc_record(b"inner", "decoy") * 3)[:-4],
]
PAGES = [
    (1, "http://a.example/", "same"),
    (7, None, "same"),
    (3, "http://a.example/é \r\nX: y", "same"),
]
PAGES += [
    (4, "u", None),
    (5, "", ""),
    (6, "u" * 9_000, "é\r\n\r\n" + random_text(1, 20_000)),
    (None, "u", "same"),
]
PAGES += [(8, "u", "twice"), (8, "u", "twice"), (None, "u", "anonymous")]
PAGES += [(10 + n, "u", decoy.decode()) for n, decoy in enumerate(DECOY_PAYLOADS)] + [
    (n, "u", "hot") for n in range(20, 60)
]


def make_pages_df(spark, rows):
    return literal_table(spark, "page_id long, url string, html string", rows)


def build_expected_index(pages: list[tuple]) -> list[tuple]:
    index = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        index.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return index


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path, compress):
    output_dir = str(tmp_path / "new folder")
    pages_df = add_colliding_columns(
        make_pages_df(spark, PAGES), "payload", "content", "original"
    )
    assert sum(
        count for _, count in collect_rows(write_warc(pages_df, output_dir, compress))
    ) == len(PAGES)
    records_df = read_warc(spark, output_dir, block_bytes=30_000)
    assert_same_rows(
        [row[:5] for row in collect_rows(build_page_index(records_df))],
        build_expected_index(PAGES),
    )
    payloads = {payload for (payload,) in collect_rows(records_df.select("payload"))}
    assert payloads == {(html or "").encode() for _, _, html in PAGES}


@pytest.mark.parametrize("compress", [False, True])
def test_embedded_records_are_candidates_but_not_returned(spark, tmp_path, compress):
    def encode_record(block: bytes) -> bytes:
        return (
            gzip.compress(make_warc_record(block), compresslevel=0)
            if compress
            else make_warc_record(block)
        )

    payloads = [
        *DECOY_PAYLOADS,
        b"",
        encode_record(b"nested") * 4,
        *(random_text(n, n).encode() for n in range(25)),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(encode_record, payloads)))
    assert find_record_candidates(
        list_file_blocks(spark, str(tmp_path), 333)
    ).count() > len(payloads)
    records_df = read_warc(spark, str(tmp_path), block_bytes=333).orderBy("offset")
    assert collect_rows(records_df.select("record_type", "payload")) == [
        ("resource", payload) for payload in payloads
    ]


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=4)
    index_df = build_page_index(read_warc(spark, str(tmp_path)))
    assert_same_rows(
        index_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, 4), (4, None)],
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_truncated_archive_raises_unless_strict_is_disabled(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(b"cut off")[:-6]
    )
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_warc(spark, str(tmp_path)).collect()
    assert collect_rows(
        read_warc(spark, str(tmp_path), strict=False).select("payload")
    ) == [(b"whole",)]


def test_empty_input(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path / "none"))
    assert (
        collect_rows(build_page_index(read_warc(spark, str(tmp_path / "none")))) == []
    )


def test_archived_pages_report(spark, medium):
    pages = read_test_columns(medium, "pages", "page_id", "url", "html")
    assert_same_rows(
        [row[:5] for row in collect_rows(archived_pages(spark, medium))],
        build_expected_index(pages),
    )
