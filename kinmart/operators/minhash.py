"""Near-duplicate text detection using MinHash and locality-sensitive hashing (Broder, 1997)."""

from math import ceil, log, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.kernels import minhash_signatures
from kinmart.functions.text import jaccard, trigrams
from kinmart.operators.blocking import (
    TILE_ROWS,
    BlockingScheme,
    Members,
    join_blocks,
    repartition_pairs,
)
from kinmart.sources.scratch import materialize

# LSH false negative rate for a pair exactly at the threshold. It drops quickly for more similar pairs.
MISS_RATE = 0.015
# MinHashes per band. Each additional hash makes unrelated names collide about seven times less often but needs 25% more
# bands. Use eight for a few million texts and eleven for a billion.
BAND_WIDTH = 8
_SKETCH_WORDS = 3


def find_near_duplicates(
    texts: DataFrame,
    threshold: float,
    tile_rows: int = TILE_ROWS,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Return ``text_a``, ``text_b`` and ``jaccard`` for pairs with trigram Jaccard similarity of ``threshold`` or more.

    ``texts`` must be unique on ``text`` and is read twice. A few pairs may be missed, but every returned pair is
    verified against the full texts and ordered so that ``text_a < text_b``.

    Whether a pair is found depends only on its two texts. A skewed LSH bucket, such as one for a placeholder name, is
    compared exhaustively in tiles of ``tile_rows`` rows per side, so its cost is quadratic in its size.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError("the threshold must be at least 0.5 and below 1")
    num_texts = texts.count()
    num_bands = ceil(log(MISS_RATE) / log(1 - threshold**band_width))

    @F.pandas_udf("array<long>")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        return pd.Series(
            list(minhash_signatures(batch, num_bands, band_width, _SKETCH_WORDS))
        )

    valid_df = texts.where(F.length("text") >= 3)
    signatures = materialize(
        valid_df.select(
            F.xxhash64("text").alias("id"),
            "text",
            compute_signatures("text").alias("words"),
        )
    )

    def build_band_keys(df: DataFrame, role: str) -> DataFrame:
        sketch = [
            F.col("words")[num_bands + word].alias(f"{role}{word}")
            for word in range(_SKETCH_WORDS)
        ]
        return df.select(
            F.col("id").alias(role),
            *sketch,
            F.explode(F.slice("words", 1, num_bands)).alias("block"),
        )

    members = Members(signatures, num_texts)
    scheme = BlockingScheme(
        lambda df: build_band_keys(df, "a"), lambda df: build_band_keys(df, "b")
    )
    candidates = join_blocks(
        members,
        members,
        scheme,
        (F.col("a") < F.col("b")) & _passes_sketch_filter(threshold),
        tile_rows,
    )
    pairs = repartition_pairs(
        candidates.select("a", "b"), num_texts, "a", "b"
    ).distinct()
    for role in ("a", "b"):
        pairs = pairs.join(
            signatures.select(
                F.col("id").alias(role), F.col("text").alias(f"{role}_text")
            ),
            role,
        )
    tokenized = pairs.withColumns(
        {role: trigrams(F.col(f"{role}_text")) for role in ("a", "b")}
    )
    # Explode a single-element array so Spark does not inline the expensive expression repeatedly in the filter.
    similarity = F.explode(F.array(jaccard(F.col("a"), F.col("b")))).alias("jaccard")
    ordered_texts = F.least("a_text", "b_text").alias("text_a"), F.greatest(
        "a_text", "b_text"
    ).alias("text_b")
    return tokenized.select(*ordered_texts, similarity).where(
        F.col("jaccard") >= threshold
    )


def _passes_sketch_filter(threshold: float) -> Column:
    """Build a prefilter on one-bit MinHashes (Li and König, 2010) that almost never rejects a qualifying pair.

    It costs only a few instructions inside the join, and rejects texts that share nothing but a placeholder name.
    """
    num_bits = 64 * _SKETCH_WORDS
    p_mismatch = (1 - threshold) / 2
    hamming_distance = sum(
        F.bit_count(F.col(f"a{word}").bitwiseXOR(F.col(f"b{word}")))
        for word in range(_SKETCH_WORDS)
    )
    return hamming_distance <= num_bits * p_mismatch + 3.5 * sqrt(
        num_bits * p_mismatch * (1 - p_mismatch)
    )
