"""Tests for the byte-level CNN and language identification."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinmart.llm import language
from kinmart.llm.byte_network import extract_windows, train_network
from kinmart.llm.language import filter_by_language, train_language_model, with_language
from kinmart.llm.reports import corpus_table, predicted_languages
from kinmart.operators.rows import literal_table
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows, evaluate_column_function, collect_rows

ALPHABETS = {"aa": "aeioutns", "bb": "kzrwyéüa", "cc": "абвгдеёж"}


def make_labelled_df(spark, rows):
    return literal_table(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(n, 40, letters))
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    edge_cases = [
        (None, "no label"),
        ("aa", None),
        ("dd", ""),
        *[("bb", random_text(1, 40, ALPHABETS["bb"]))] * 100,
    ]
    return train_language_model(
        add_colliding_columns(
            make_labelled_df(spark, rows + edge_cases), "share", "draw"
        ),
        steps=100,
    )


def test_gradients_match_finite_differences():
    data = np.frombuffer(random_text(1, 100).encode(), np.uint8)
    offsets = np.array([0, 200, 400])
    classes = np.array([0, 1])
    windows = extract_windows(data, offsets[:-1], np.diff(offsets))

    def compute_loss(perturbation: np.ndarray) -> float:
        network = train_network(data, offsets, classes, steps=1, seed=0)
        network.filters += perturbation
        return -np.log(network.probabilities(windows)[[0, 1], classes]).mean()

    gradient = train_network(data, offsets, classes, steps=1, seed=0).gradients(
        windows, classes
    )[0]
    assert (
        compute_loss(0.01 * gradient) - compute_loss(-0.01 * gradient)
    ) / 0.02 == pytest.approx((gradient**2).sum(), rel=0.05)


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = f"{random_text(50, 2_000, ALPHABETS['aa'])} {random_text(51, 400_000, ALPHABETS['bb'])}"
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ½ — 😀", "und"),
        (4, "жаба", "cc"),
        (4, "жаба", "cc"),
    ]
    cases += [
        (None, "1 " * 900 + random_text(52, 20, ALPHABETS["aa"]), "aa"),
        (5, mixed_language_text, "bb"),
    ]
    docs = add_colliding_columns(
        documents(spark, [case[:2] for case in cases]), "score"
    )
    actual = collect_rows(
        with_language(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert_same_rows(
        [row[:2] for row in actual], [(doc_id, lang) for doc_id, _, lang in cases]
    )
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )
    assert filter_by_language(docs, model).count() == 4
    assert_same_rows(
        filter_by_language(docs, model, ["cc"]).select("doc_id", "score"),
        [(4, "extra")] * 2,
    )


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        "a",
        "12 жаба",
        random_text(60, 70, "aeiokzrw"),
        f"{random_text(61, 30, ALPHABETS['cc'])} {random_text(62, 45, 'aeiou')}",
    ]
    for text, prediction in zip(
        texts, evaluate_column_function(spark, model.predict, texts)
    ):
        probabilities = brute_force.predict_language_probabilities(model.network, text)
        assert prediction == {
            "lang_pred": model.languages[probabilities.argmax()],
            "score": pytest.approx(probabilities.max(), abs=1e-4),
        }


def test_ties_resolve_to_first_language(spark, model):
    uniform_network = replace(
        model.network,
        weights=0 * model.network.weights,
        intercept=0 * model.network.intercept,
    )
    (prediction,) = evaluate_column_function(
        spark, replace(model, network=uniform_network).predict, ["жаба"]
    )
    assert prediction == {"lang_pred": "aa", "score": pytest.approx(1 / 3)}


def test_training_windows_are_sampled_from_entire_text(spark, monkeypatch):
    seen_chars = set()
    monkeypatch.setattr(
        language,
        "train_network",
        lambda data, *_: seen_chars.update(data.tobytes().decode()),
    )
    train_language_model(
        make_labelled_df(
            spark, [("aa", "".join(letter * 20_000 for letter in "abcdefghij"))]
        ),
        steps=10,
    )
    assert seen_chars == set("abcdefghij")


def test_held_out_labels_do_not_affect_scores(spark, tiny, tmp_path):
    lang = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "wrong").otherwise(
        F.col("lang")
    )
    corpus_table(spark, tiny, "documents").withColumn("lang", lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        predicted_languages(spark, str(tmp_path)),
        collect_rows(predicted_languages(spark, tiny)),
    )


def test_handles_empty_input(spark, model):
    untrained = train_language_model(make_labelled_df(spark, []))
    assert collect_rows(with_language(documents(spark, [(1, "text")]), untrained)) == [
        (1, "text", "und", 0.0)
    ]
    assert collect_rows(
        filter_by_language(
            documents(spark, [(1, "text"), (2, "?"), (3, None)]), untrained
        )
    ) == [(1, "text")]
    assert collect_rows(with_language(documents(spark, []), model)) == []


def test_held_out_accuracy(spark, medium):
    labels = dict(read_test_columns(medium, "documents", "doc_id", "lang"))
    predictions = collect_rows(predicted_languages(spark, medium))
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.25 < len(is_correct) / len(predictions) < 0.4
        and np.mean(is_correct) > 0.97
    )
