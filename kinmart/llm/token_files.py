"""Write documents to flat token files and locate each document's tokens in them."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinmart.llm.frames import saved
from kinmart.llm.storage import new_file, task_file_name
from kinmart.llm.token_counts import document_token_counts
from kinmart.sources.files import ensure_folder

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The published pre-tokenization pattern for byte-level BPE vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# That pattern's lookahead overflows the tokenizer's stack on very long whitespace runs. The regex below matches the
# same pre-token it would produce: the whole run, minus the last character if other text follows. \x1c-\x1f are
# excluded because Python treats them as whitespace and the tokenizer does not.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RE = re.compile(
    rf"({_WHITESPACE_PATTERN}(?<!{_WHITESPACE_PATTERN}{{2}}){_WHITESPACE_PATTERN}{{1000,}}(?={_WHITESPACE_PATTERN}|\Z))"
)
_LOCATION_COLUMNS = ["doc_id", "file", "ordinal"]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a byte-level BPE vocabulary, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _end_id_and_token_bytes(ranks: dict[bytes, int]) -> tuple[int, int]:
    end_id = max(ranks.values()) + 1
    return end_id, 2 if end_id < 1 << 16 else 4


def write_token_files(
    docs: DataFrame, folder: str, ranks: dict[bytes, int]
) -> DataFrame:
    """Tokenize each ``text`` without truncation and write it to a new folder, followed by an end-of-document id.

    That id is the highest id in ``ranks`` plus one. Returns each row's ``doc_id``, its ``file`` and its ``ordinal``
    within that file. Null text is treated as empty. Every row becomes a document, even if its id is null or duplicated.
    Other columns are ignored, and empty input produces no documents.
    """
    folder, broadcast_ranks = ensure_folder(
        docs.sparkSession, folder
    ), docs.sparkSession.sparkContext.broadcast(ranks)
    end_id, token_bytes = _end_id_and_token_bytes(ranks)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings = {}
        file_name = task_file_name(".bin")
        n_written = 0

        def encode(text: str, pattern: str) -> list[int]:
            if pattern not in encodings:
                settings = {
                    "pat_str": pattern,
                    "mergeable_ranks": broadcast_ranks.value,
                    "special_tokens": {},
                }
                encodings[pattern] = tiktoken.Encoding("corpus", **settings)
            return encodings[pattern].encode_ordinary(text)

        with new_file(folder, file_name) as file:
            for batch in batches:
                for text in batch["text"]:
                    parts = enumerate(_LONG_WHITESPACE_RE.split(text.as_py() or ""))
                    for ids in (
                        *(
                            encode(part, r"\s+" if i % 2 else PRETOKENIZER_PATTERN)
                            for i, part in parts
                        ),
                        [end_id],
                    ):
                        file.write(np.array(ids, f"<u{token_bytes}").tobytes())
                ordinals, n_written = n_written + np.arange(
                    len(batch)
                ), n_written + len(batch)
                yield pa.record_batch(
                    [batch["doc_id"], pa.repeat(file_name, len(batch)), ordinals],
                    _LOCATION_COLUMNS,
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return saved(
        texts.mapInArrow(write_partition, "doc_id long, file string, ordinal long")
    )


def count_tokens_by_document(
    locations: DataFrame, folder: str, ranks: dict[bytes, int]
) -> DataFrame:
    """Scan the files and add ``n_tokens`` and ``first_token`` to the ``locations`` from :func:`write_token_files`."""
    counts = document_token_counts(
        locations.sparkSession, folder, *_end_id_and_token_bytes(ranks)
    )
    joined = counts.withColumn("file", F.substring_index("path", "/", -1)).join(
        locations, ["file", "ordinal"]
    )
    return joined.select("doc_id", "n_tokens", "file", "ordinal", "first_token")
