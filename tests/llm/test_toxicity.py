"""Tests for the label model and the toxicity classifier it supervises. The abusive texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinmart.llm.label_model import ABSTAIN, fit_label_model
from kinmart.llm.reports import corpus_table, toxicity_scores
from kinmart.llm.toxicity import train_toxicity_model
from kinmart.llm.voters import hash_terms, mine_terms
from kinmart.operators.rows import literal_table
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_text,
    read_test_columns,
    add_colliding_columns,
)
from tests.support import assert_same_rows, evaluate_column_function, collect_rows


def make_labels_df(spark, rows):
    return literal_table(spark, "doc_id long, toxic int", rows)


def test_label_model_estimates_accuracies_and_downweights_correlated_voters():
    rng = np.random.default_rng(0)
    true_labels = (rng.random(20_000) < 0.3).astype(int)
    accuracies = [0.9, 0.85, 0.8, 0.6]
    votes = np.stack(
        [
            np.where(
                rng.random(len(true_labels)) < accuracy, true_labels, 1 - true_labels
            )
            for accuracy in accuracies
        ],
        axis=1,
    )
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3], votes[:, 3]])
    known_labels = np.where(np.arange(len(true_labels)) < 1_000, true_labels, ABSTAIN)
    patterns, counts = np.unique(
        np.column_stack([votes, known_labels]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns[:, :-1], counts, patterns[:, -1])
    assert model.accuracies[:4] == pytest.approx(accuracies, abs=0.04)
    assert model.correlations[3, 4] > 0.5 and model.correlations[0, 1] < 0.01
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > 0.92
        > 0.65
        > np.mean((votes.mean(axis=1) > 0.5) == true_labels)
    )


def test_learns_new_toxic_terms_from_labels_despite_dirty_rows(spark):
    toxic_terms = ["zorgle", "zorgling", "blartish", "ünflek"]
    rows = [
        (
            n,
            random_text(n, 60)
            + (
                ""
                if n % 5
                else f" {toxic_terms[n % 4]}, «{toxic_terms[n % 3].upper()}»"
            ),
        )
        for n in range(400)
    ]
    rows += [(400, None), (401, ""), (None, "no id"), rows[0]]
    rows += [(500 + n, f"zorgle {random_text(0, 60)}") for n in range(200)]
    labels = [(n, int(n % 5 == 0)) for n in range(250)] + [
        (500 + n, 1) for n in range(200)
    ]
    labels += [(None, 1), (1, None), (0, 0), (400, 1), (401, 0), (9_999, 1)]
    docs_df = add_colliding_columns(
        documents(spark, rows), "toxic", "evidence", "votes"
    )
    model = train_toxicity_model(
        docs_df, add_colliding_columns(make_labels_df(spark, labels), "text")
    )
    toxic_texts = [
        f"{random_text(900, 50)} Blartish! ÜNFLEK",
        f"{random_text(901, 30_000)} {'zorgle blartish ' * 500}",
    ]
    scores = evaluate_column_function(
        spark,
        model.score,
        [*toxic_texts, random_text(902, 50), random_text(0, 60), None, ""],
    )
    assert [score >= 0.3 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ] and scores[-1] == scores[-2]
    texts = [
        toxic_texts[0],
        rows[5][1],
        "Shut up, you FUCKING zorgler",
        "",
        random_text(903, 200),
    ]
    assert evaluate_column_function(spark, model.score, texts) == pytest.approx(
        [brute_force.score_toxicity(model, text) for text in texts]
    )


def test_term_mining_does_not_limit_term_length_or_count(spark):
    toxic_terms = ["x" * 500, *(f"w{n}" for n in range(2_500))]
    rows = [(" ".join(toxic_terms), 1)] * 3 + [(random_text(1, 100), 0)] * 100
    mined_terms = mine_terms(literal_table(spark, "text string, toxic int", rows))
    assert set(hash_terms(pa.array(toxic_terms)).tolist()) <= mined_terms.keys()


def test_held_out_labels_do_not_affect_scores(spark, medium, tmp_path):
    modified_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    corpus_table(spark, medium, "labels").withColumn(
        "toxic", modified_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    corpus_table(spark, medium, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)),
        collect_rows(toxicity_scores(spark, medium)),
    )


def test_built_in_voters_detect_toxicity_without_labels(spark):
    rows = [
        (n, random_text(n, 40) + (" shut up, you stupid idiot" if n % 8 == 0 else ""))
        for n in range(200)
    ]
    model = train_toxicity_model(documents(spark, rows), make_labels_df(spark, []))
    toxic_score, clean_score = evaluate_column_function(
        spark, model.score, ["what a stupid idiot", "what a fine day"]
    )
    assert toxic_score > 0.5 and clean_score < 0.1


def test_empty_tables(spark):
    model = train_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert collect_rows(documents(spark, []).select(model.score(F.col("text")))) == []
    assert 0 < evaluate_column_function(spark, model.score, ["anything"])[0] < 0.1


def test_held_out_f1_score(spark, medium):
    true_labels = dict(read_test_columns(medium, "labels", "doc_id", "toxic"))
    scored_rows = collect_rows(toxicity_scores(spark, medium))
    label_pairs = np.array(
        [
            (true_labels[doc_id], prediction)
            for doc_id, held_out, _, prediction in scored_rows
            if held_out and doc_id in true_labels
        ]
    )
    assert len(scored_rows) == len(
        read_test_columns(medium, "documents", "doc_id")
    ) and all(0 <= row[2] <= 1 for row in scored_rows)
    assert 2 * label_pairs.all(axis=1).sum() / label_pairs.sum() > 0.8
