"""Score text toxicity with weak supervision (Ratner et al., 2016).

1. Use labelled documents, if any, to mine additional lexicons and calibrate each voter's thresholds.
2. Apply every voter (labelling function) to every document and count the distinct vote patterns in Spark.
3. Fit a generative label model to those counts to estimate voter accuracies and correlations.
4. Train a linear classifier on its posterior labels, using continuous features and terms that no voter covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.llm.arrays import lengths_to_offsets, segment_ids
from kinmart.llm.batches import map_texts
from kinmart.llm.descent import minimise_with_adam
from kinmart.llm.frames import saved, uniform
from kinmart.llm.hyperminhash import compute_shingle_sets
from kinmart.llm.label_model import ABSTAIN, LabelModel, fit_label_model
from kinmart.llm.voters import (
    BUILT_IN_VOTERS,
    EVIDENCE_SCHEMA,
    VoterEnsemble,
    Voter,
    mine_terms,
    build_mined_voters,
)
from kinmart.operators.rows import keep_first_per_key
from kinmart.operators.sampling import sample_by_hash

# L2 penalties (Gaussian prior precisions) for the voter feature weights and the per-term weights.
_VOTER_PENALTY, _TERM_PENALTY = 0.3, 3.0
_TRAINING_STEPS = 400


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


class _Features:
    """Log-scaled classifier features: dense hit counts and hit rates per voter, and sparse term frequencies."""

    def __init__(self, evidence: pa.Array, ensemble: VoterEnsemble):
        length_norm = 1 / np.maximum(evidence.field("n_words").to_numpy(), 1)
        hits = _to_matrix(evidence.field("hits"), len(ensemble.voters))
        terms = evidence.field("terms")
        self.dense = np.log1p(np.hstack([hits, 100 * hits * length_norm[:, None]]))
        self.text = segment_ids(terms.value_lengths().to_numpy())
        self.term = terms.flatten().to_numpy()
        self.value = np.log1p(
            100 * length_norm[self.text] * evidence.field("counts").flatten().to_numpy()
        )

    def probabilities(
        self, intercept: np.ndarray, voter_weights: np.ndarray, term_weights: np.ndarray
    ) -> np.ndarray:
        term_logits = np.bincount(
            self.text, self.value * term_weights[self.term], len(self.dense)
        )
        return np.exp(
            -np.logaddexp(
                0, -(intercept + (self.dense * voter_weights).sum(axis=1) + term_logits)
            )
        )


def _fit_classifier(
    features: _Features, targets: np.ndarray, n_terms: int
) -> tuple[np.ndarray, ...]:
    """Fit logistic regression on soft labels. With no training data, every text scores as very likely non-toxic."""
    weights = np.full(1, -5.0), np.zeros(features.dense.shape[1]), np.zeros(n_terms)
    intercept, voter_weights, term_weights = weights

    def compute_gradients() -> list[np.ndarray]:
        error = features.probabilities(intercept, voter_weights, term_weights) - targets
        term_grad = np.bincount(
            features.term, features.value * error[features.text], n_terms
        )
        voter_grad = error @ features.dense
        return [
            error.sum(),
            voter_grad + _VOTER_PENALTY * voter_weights,
            term_grad + _TERM_PENALTY * term_weights,
        ]

    minimise_with_adam(weights, compute_gradients, _TRAINING_STEPS, rate=0.1)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model: the voter ensemble, the fitted label model and the classifier weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: tuple[np.ndarray, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores like text with no matches."""
        return map_texts(F.make_valid_utf8(text), self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _Features(self.panel.evidence(texts), self.panel).probabilities(
                *self.weights
            )
        )


def _extract_evidence(ensemble: VoterEnsemble) -> Column:
    return map_texts(F.col("text"), ensemble.evidence, EVIDENCE_SCHEMA).alias(
        "evidence"
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    hashes, sizes = compute_shingle_sets(texts, 5)
    return pa.array(
        np.append(hashes.view(np.int64), 0)[lengths_to_offsets(sizes)[:-1]],
        mask=sizes == 0,
    )


def _build_voter_ensemble(
    labelled: DataFrame, voters: Sequence[Voter], max_rows: int
) -> VoterEnsemble:
    """Combine ``voters`` with voters mined from ``labelled`` and calibrate their thresholds.

    Near-duplicates are counted once; otherwise all of their words would appear predictive.
    """
    with_minhash = labelled.withColumn(
        "family", map_texts(F.col("text"), _min_shingle_hash, "long")
    )
    examples = saved(
        keep_first_per_key(with_minhash, ["family", "toxic"], [F.xxhash64("text")])
    )
    log_odds = mine_terms(examples)
    voters = (*voters, *build_mined_voters(log_odds))
    ensemble = VoterEnsemble(
        voters,
        np.array(
            sorted(set(log_odds).union(*(voter.terms for voter in voters))), np.int32
        ),
    )
    sample = sample_by_hash(examples, uniform("family", "toxic"), max_rows)
    evidence = (
        sample.select("toxic", _extract_evidence(ensemble))
        .select("toxic", "evidence.n_words", "evidence.hits")
        .toArrow()
    )
    n_words = evidence["n_words"].to_numpy()
    toxic = evidence["toxic"].to_numpy() > 0
    hits_by_voter = _to_matrix(evidence["hits"].combine_chunks(), len(voters)).T
    return VoterEnsemble(
        tuple(
            voter.calibrated(hits, n_words, toxic)
            for voter, hits in zip(voters, hits_by_voter)
        ),
        ensemble.vocabulary,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    labelled_rows: int = 50_000,
    classifier_rows: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``labelled_rows`` labels are used, and all terms mined from them are kept. The label model is fitted on
    every distinct text, and the classifier on at most ``classifier_rows`` of them. Labels with a null in either column
    are ignored, and an id with conflicting labels is treated as toxic. With no labels, supervision comes only from
    ``voters`` at their existing thresholds. Counts of distinct vote patterns are collected to the driver, so use at
    most a few dozen voters. Other columns are ignored. With no documents, the model scores every text as non-toxic.
    """
    gold_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    gold_labels = gold_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    gold_labels = saved(
        sample_by_hash(saved(gold_labels), uniform("doc_id"), labelled_rows)
    )
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    texts = texts.join(F.broadcast(gold_labels), "doc_id", "left").drop("doc_id")
    ensemble = _build_voter_ensemble(texts.dropna(), voters, labelled_rows)

    evidence = texts.select(
        F.xxhash64("text").alias("content"), "toxic", _extract_evidence(ensemble)
    ).groupBy("content", "evidence")
    evidence = evidence.agg(F.coalesce(F.max("toxic"), F.lit(ABSTAIN)).alias("known"))
    votes = (
        voter.vote(F.col("evidence.hits")[i], F.col("evidence.n_words"))
        for i, voter in enumerate(ensemble.voters)
    )
    evidence = saved(evidence.withColumn("votes", F.array(*votes)))

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return _to_matrix(table["votes"].combine_chunks(), len(ensemble.voters))

    patterns = evidence.groupBy("votes", "known").count().toArrow()
    label_model = fit_label_model(
        to_vote_matrix(patterns),
        patterns["count"].to_numpy(),
        patterns["known"].to_numpy(),
    )
    sample = (
        sample_by_hash(evidence, uniform("content"), classifier_rows)
        .toArrow()
        .sort_by("content")
    )
    features = _Features(sample["evidence"].combine_chunks(), ensemble)
    weights = _fit_classifier(
        features,
        label_model.posterior(to_vote_matrix(sample)),
        len(ensemble.vocabulary),
    )
    return ToxicityModel(ensemble, label_model, weights)
