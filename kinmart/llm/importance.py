"""Select documents similar to a target dataset by importance resampling on hashed n-grams (Xie et al., 2023).

The first pass counts features per hash bucket over the full corpus and the full target. A bucket's *gain* is the log
ratio of its smoothed target and corpus frequencies, in integer thousandths. The second pass converts each document's
bucket counts to bit planes and multiplies them by the bit planes of the gains (:mod:`bit_planes`), so weights are exact
integers. Taking the top weights after adding Gumbel noise samples without replacement (Kool, van Hoof and Welling, 2019).

Only counts per bucket and per score are shuffled, never texts or features. The score counts give the exact cutoff, so
only the sampled documents are sorted, with five numeric columns each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.llm.batches import iter_chunks, map_texts, struct_column
from kinmart.llm.bit_planes import to_signed_bit_planes, weighted_counts
from kinmart.llm.frames import saved
from kinmart.llm.ngrams import ngram_checksums
from kinmart.llm.words import NOT_ALPHANUMERIC, tokenize
from kinmart.operators.ordered import number_rows

# Fixed-point scale: gains, weights and scores are natural logarithms multiplied by this and rounded down.
SCALE = 1000
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into ``buckets`` buckets with CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and bucket of each feature, and the word count of each text."""
        words = tokenize(texts, NOT_ALPHANUMERIC)
        text_indices, checksums = ngram_checksums(words, self.longest)
        return text_indices, checksums % self.buckets, words.per_text

    def histogram(self, df: DataFrame) -> np.ndarray:
        """Count the features in each bucket across the ``text`` column."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets, np.int64)
            for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
                totals += np.bincount(self.of(chunk["text"])[1], minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "features": totals[totals > 0]}
            )

        partial_counts_df = df.select("text").mapInArrow(
            count_partition, "bucket long, features long"
        )
        # Collects at most one row per bucket to the driver.
        bucket_counts = (
            partial_counts_df.groupBy("bucket")
            .agg(F.sum("features").alias("features"))
            .toArrow()
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts[
            "features"
        ].to_numpy()
        return totals


@dataclass(frozen=True)
class ImportanceModel:
    """A feature extractor and the gain (scaled log importance ratio) of each of its buckets."""

    features: HashedNgramFeatures
    gains: np.ndarray

    def weigh(self, text: Column) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down) for the full text.

        All three are 0 for a text that is null or has no words.
        """
        features = self.features
        gain_planes = to_signed_bit_planes(self.gains)

        def compute_weights(texts: pa.Array) -> pa.Array:
            text_indices, buckets, n_words = features.of(texts)
            n_features = np.bincount(text_indices, minlength=len(texts))
            weight = weighted_counts(
                text_indices, buckets, len(texts), gain_planes
            ) // np.maximum(n_features, 1)
            return struct_column(n_words=n_words, n_features=n_features, weight=weight)

        return map_texts(
            text,
            compute_weights,
            "n_words long, n_features long, weight long",
            _CHUNK_BYTES,
        )


def fit_importance_model(
    corpus_df: DataFrame,
    target_df: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit bucket gains by comparing every ``text`` in ``target_df`` and ``corpus_df``, duplicates included.

    Bucket counts use add-one smoothing, so an empty DataFrame is treated as the uniform distribution.
    """
    corpus_counts, target_counts = (
        (features.histogram(df) + 1).astype(float) for df in (corpus_df, target_df)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features, np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))


def _score_documents(
    docs_df: DataFrame, model: ImportanceModel, seed: int, *extra_cols: Column
) -> DataFrame:
    weighted_df = docs_df.select(
        "doc_id", *extra_cols, model.weigh(F.col("text")).alias("weighed")
    )
    flattened_df = weighted_df.select("*", "weighed.*").drop("weighed")
    return saved(
        flattened_df.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )


class _Cut(NamedTuple):
    """A sampling cutoff: the sample has the ``n_above`` rows above ``score`` and ``n_level`` of the rows tied at it."""

    score: int
    n_above: int
    n_level: int

    @classmethod
    def of(cls, eligible_df: DataFrame, share: float) -> "_Cut":
        if not 0 <= share <= 1:
            raise ValueError("the share must be between 0 and 1")
        # Safe to collect at any row count: scores are integers bounded by the range of the gains plus the noise.
        score_counts = sorted(
            eligible_df.groupBy("score").count().collect(), reverse=True
        )
        sample_size = math.floor(
            Fraction(str(share)) * sum(count for _, count in score_counts)
        )
        n_above = 0
        for score, count in score_counts:
            if n_above + count >= sample_size:
                return cls(score, n_above, sample_size - n_above)
            n_above += count
        return cls(0, 0, 0)


def _rank_by_score(scored_df: DataFrame, *tie_breakers: Column) -> DataFrame:
    return number_rows(
        scored_df,
        [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_words"), *tie_breakers],
        "place",
    )


def resample(
    docs_df: DataFrame,
    model: ImportanceModel,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for each input row.

    The score is the weight plus noise that depends only on ``seed`` and the id. Of the rows with at least ``min_words``
    words, the top ``share`` by score is sampled, with the row count rounded down. Sampled rows are ranked from 1, with
    the smaller id first on ties. All other rows have a null rank.

    A null id gets the same noise as an empty string and sorts last on ties. Duplicate rows are counted separately and
    get consecutive ranks. Texts are never truncated, and a null text has no words. Other columns are ignored, and
    empty input gives empty output.
    """
    scored_df = _score_documents(docs_df, model, seed)
    is_eligible = F.col("n_words") >= min_words
    cutoff = _Cut.of(scored_df.where(is_eligible), share)
    is_candidate = is_eligible & (F.col("score") >= cutoff.score)
    combined_df = _rank_by_score(scored_df.where(is_candidate)).unionByName(
        scored_df.where(~is_candidate), allowMissingColumns=True
    )
    rank = F.when(F.col("place") <= cutoff.n_above + cutoff.n_level, F.col("place"))
    return combined_df.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words"
    )


def filter_resampled(
    docs_df: DataFrame,
    model: ImportanceModel,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return the rows of ``docs_df`` that :func:`resample` selects, with all columns unchanged.

    Rows above the cutoff score are kept without a shuffle. Only rows tied at the cutoff are sorted, so that exactly
    the sampled number is kept even if some of them are duplicates.
    """
    row_struct = F.struct("*").alias("whole")
    row_id = F.monotonically_increasing_id().alias("number")
    eligible_df = _score_documents(docs_df, model, seed, row_struct, row_id).where(
        F.col("n_words") >= min_words
    )
    cutoff = _Cut.of(eligible_df, share)
    above_cutoff_df = eligible_df.where(F.col("score") > cutoff.score)
    tied_df = eligible_df.where(F.col("score") == cutoff.score)
    sampled_ties_df = _rank_by_score(tied_df.drop("whole"), F.asc("number")).where(
        F.col("place") <= cutoff.n_level
    )
    return above_cutoff_df.unionByName(
        tied_df.join(sampled_ties_df, "number", "left_semi")
    ).select("whole.*")
