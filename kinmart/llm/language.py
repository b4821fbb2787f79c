"""Language identification with a byte-level convolutional network trained on the labelled part of a corpus."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.llm.arrays import segment_ids, concat_ranges
from kinmart.llm.batches import flatten_to_bytes, map_texts, struct_column
from kinmart.llm.byte_network import (
    TRAINING_BATCH_SIZE,
    WINDOW,
    WINDOW_BYTES,
    ByteNetwork,
    extract_windows,
    train_network,
)
from kinmart.llm.frames import saved, uniform, unique_column_name
from kinmart.operators.rows import literal_table
from kinmart.operators.sampling import sample_by_hash

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
_LETTER_PATTERN = r"\pL"
_WINDOWS_PER_BATCH = 16_384


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each class. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language ``lang_pred`` and its probability ``score``.

        The full text is split into windows, whose probabilities are averaged with letter counts as weights. Ties are
        broken alphabetically. A text that is null or has no letters gets ``und`` with score 0, as does every text if
        the model had no training data.
        """
        return map_texts(text, self._predict, "lang_pred string, score double")

    def _predict(self, texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.network is not None:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            row_indices = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
            probabilities = self._shares(texts.filter(has_letter))
            class_ids[row_indices], score[row_indices] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return struct_column(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            score=score,
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_to_bytes(texts)
        window_counts = -(-np.diff(offsets) // WINDOW)
        text_indices = segment_ids(window_counts)
        starts = offsets[text_indices] + WINDOW * concat_ranges(0, window_counts)
        totals = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch_text_indices = text_indices[i : i + _WINDOWS_PER_BATCH]
            batch_starts = starts[i : i + _WINDOWS_PER_BATCH]
            windows = extract_windows(
                data[batch_starts[0] : batch_starts[-1] + 2 * WINDOW],
                batch_starts - batch_starts[0],
                offsets[batch_text_indices + 1] - batch_starts,
            )
            letter_counts = (((windows | 32) - ord("a") < 26) | (windows > 127)).sum(
                axis=1
            )
            np.add.at(
                totals,
                batch_text_indices,
                self.network.probabilities(windows) * letter_counts[:, None],
            )
        return totals / totals.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame, sample_rows: int = 20_000, steps: int = 400, seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, ignoring rows where either is null or the text is empty.

    The network is fitted on at most ``sample_rows`` distinct texts, stratified equally by language so that rare
    languages are learned too. Spark samples the windows for all training ``steps`` from the full length of those texts.
    The sample depends only on the texts, not on their order or partitioning.
    """
    df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("binary")
    ).dropna()
    lang_counts = df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    fractions = [
        (lang, sample_rows / len(lang_counts) / count) for lang, count in lang_counts
    ]
    df = df.join(
        F.broadcast(
            literal_table(df.sparkSession, "lang string, share double", fractions)
        ),
        "lang",
    )
    candidates_df = df.select(
        (uniform("text") / F.col("share")).alias("draw"), "lang", "text"
    )
    candidates_df = saved(
        candidates_df.where(
            (F.col("draw") < 1) & (F.length("text") > 0)
        ).dropDuplicates(["draw", "lang"])
    )
    sampled_df = sample_by_hash(candidates_df, F.col("draw"), sample_rows)
    if not (n_texts := sampled_df.count()):
        return LanguageModel((), None)

    def sample_window(index: Column) -> Column:
        start = F.pmod(
            F.xxhash64("draw", index),
            F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1,
        )
        return F.substring("text", start.cast("int") + 1, WINDOW_BYTES)

    windows = F.transform(
        F.sequence(F.lit(0), F.lit(steps * TRAINING_BATCH_SIZE // n_texts)),
        sample_window,
    )
    train_table = sampled_df.select(
        "lang", F.explode(windows).alias("window")
    ).toArrow()
    train_table = train_table.sort_by([("lang", "ascending"), ("window", "ascending")])
    languages, class_ids = np.unique(
        train_table["lang"].to_numpy(), return_inverse=True
    )
    network = train_network(
        *flatten_to_bytes(train_table["window"].combine_chunks()),
        class_ids,
        steps,
        seed,
    )
    return LanguageModel(tuple(languages), network)


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns predicted from ``text``, replacing any existing columns of those names.

    Each row is scored independently by :meth:`LanguageModel.predict`, so the row count is unchanged, even if it is 0.
    """
    prediction_col = unique_column_name(docs_df, "language")
    fields = {field: F.col(prediction_col)[field] for field in ("lang_pred", "score")}
    return (
        docs_df.withColumn(prediction_col, model.predict(F.col("text")))
        .withColumns(fields)
        .drop(prediction_col)
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all trained languages. If it is omitted and the model has none, any text with a letter passes.
    """
    if languages is None and not model.languages:
        return docs_df.where(F.col("text").rlike(_LETTER_PATTERN))
    prediction_col = unique_column_name(docs_df, "language")
    allowed_languages = (
        set(model.languages) - {UNDETERMINED} if languages is None else languages
    )
    is_allowed = F.col(prediction_col)["lang_pred"].isin(sorted(allowed_languages))
    scored_df = docs_df.withColumn(prediction_col, model.predict(F.col("text")))
    return scored_df.where(
        is_allowed & (F.col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)
