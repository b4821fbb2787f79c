"""Tests for reading legacy JSON registry files. All IDs and malformed files are synthetic."""

import gzip
import json
import random

import pytest
from kinmart.sources import legacy_json
from kinmart.sources.schemas import REGISTRY
from kinmart.sources.tables import CorruptTableError
from tests.support import assert_same_rows, session_settings

EDGE_CASE_IDS = [
    "APP-1",
    "app-1",
    "",
    " ",
    'a"b',
    "a\\",
    '", "',
    "a.b",
    "`",
    "\n\t\x00",
    "José",
    "🌸",
    "\u2028",
    "x" * 5_000,
]
MALFORMED_FILES = [
    b"",
    b'{"c": "3"',
    b'{"c": "3"} x',
    b'{"c": null}',
    b'{"c": 3}',
    b"[]",
    b'{"\xff": ""}',
    b'{"b": "9"}',
]
# M is a placeholder for a valid JSON object member (key-value pair).
MALFORMED_TEMPLATES = [
    "M,M",
    "{M,M",
    "M,{M}",
    "{M},M",
    "{M},",
    "{M,}",
    "{M,,M}",
    "{M},{M}",
    "{M M}",
    '{"b,M,":"2"}',
]


@pytest.mark.parametrize(
    "setting", [{}, {"separators": (",", ":")}, {"indent": 1, "ensure_ascii": False}]
)
def test_file_is_split_across_tasks_regardless_of_formatting(spark, tmp_path, setting):
    entries = {f"APP-{number}": f"{number:020x}" for number in range(5_000)}
    entries |= dict.fromkeys(
        [*EDGE_CASE_IDS, ", ", "{", 'a", ', ',"b":"c",', ",,\\,"], "},"
    )
    (tmp_path / "ids.json").write_text(json.dumps(entries, **setting), encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        assert (
            legacy_json._pieces(spark, str(tmp_path)).select("block").distinct().count()
            > 3
        )
        assert legacy_json._read_json_members(spark, str(tmp_path)).count() == len(
            entries
        )
        assert_same_rows(
            legacy_json.read_registry(spark, str(tmp_path)), entries.items()
        )


def test_members_containing_commas_are_reassembled_across_blocks(
    spark, tmp_path, either_size
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(',,":\\{} a', k=rng.randrange(30))) for _ in range(1_000)
    ]
    entries = dict(zip(texts[::2], texts[1::2])) | {
        "x," * 3_000: "spans several blocks"
    }
    (tmp_path / "ids.json").write_text(json.dumps(entries))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        assert_same_rows(
            legacy_json.read_registry(spark, str(tmp_path)), entries.items()
        )


def test_reads_compressed_files_and_byte_order_marks(spark, tmp_path):
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b'{"a": "1", "b": "2"}'))
    (tmp_path / "marked.json").write_text(
        '{"c": "3", "d": "4"}\n', encoding="utf-8-sig"
    )
    assert_same_rows(
        legacy_json.read_registry(spark, str(tmp_path)), zip("abcd", "1234")
    )


@pytest.mark.parametrize("damaged", MALFORMED_TEMPLATES)
def test_rejects_malformed_object_with_valid_members(spark, tmp_path, damaged):
    (tmp_path / "ids.json").write_text(damaged.replace("M", '"a":"1"'))
    with pytest.raises(CorruptTableError, match="damaged registry file"):
        legacy_json.read_registry(spark, str(tmp_path))
