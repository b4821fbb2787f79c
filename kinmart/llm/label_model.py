"""A generative label model that infers a latent class from noisy, correlated voters (labelling functions).

Conditioned on the class, the votes follow a dependency tree that maximises the mutual information between linked
voters (Chow and Liu, 1968), so redundant voters count roughly once. The tree and its probability tables are fitted
by expectation maximisation on the counts of distinct vote patterns.
"""

from dataclasses import dataclass

import numpy as np

NEGATIVE, POSITIVE, ABSTAIN = 0, 1, 2
_NUM_VOTE_OUTCOMES = 3
_SMOOTHING = 0.05
_ITERATIONS = 30


@dataclass(frozen=True)
class LabelModel:
    """``pairs[y, i, a, j, b]`` is the probability that voter i votes a and voter j votes b, given class y."""

    prior: np.ndarray
    pairs: np.ndarray
    parents: dict[int, int]

    @property
    def singles(self) -> np.ndarray:
        """The marginal vote probabilities of each voter, by class."""
        return self.pairs[:, :, :, 0].sum(axis=3)

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each voter, excluding abstentions."""
        joint = self.prior[:, None, None] * self.singles[:, :, :ABSTAIN]
        return (
            joint[NEGATIVE, :, NEGATIVE] + joint[POSITIVE, :, POSITIVE]
        ) / joint.sum(axis=(0, 2))

    @property
    def correlations(self) -> np.ndarray:
        """The conditional mutual information of each pair of voters given the class, in nats."""
        marginal_products = np.einsum("yia,yjb->yiajb", self.singles, self.singles)
        return np.einsum(
            "y,yiajb->ij",
            self.prior,
            self.pairs * np.log(self.pairs / marginal_products),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        marginals = self.singles
        log_joint = np.log(self.prior[:, None] * marginals[:, 0, votes[:, 0]])
        for voter, parent in self.parents.items():
            conditional_probs = (
                self.pairs[:, parent, :, voter] / marginals[:, parent, :, None]
            )
            log_joint += np.log(conditional_probs)[:, votes[:, parent], votes[:, voter]]
        return np.exp(log_joint[POSITIVE] - np.logaddexp(*log_joint))


def _maximum_spanning_tree(weights: np.ndarray) -> dict[int, int]:
    """Return the child-to-parent mapping of a maximum spanning tree rooted at node 0."""
    parents: dict[int, int] = {}
    while unvisited := [node for node in range(1, len(weights)) if node not in parents]:
        child, parent = max(
            ((node, tree_node) for node in unvisited for tree_node in (0, *parents)),
            key=weights.__getitem__,
        )
        parents[child] = parent
    return parents


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a model to patterns of ``votes`` and their ``counts``. ``labels`` has each pattern's class, or ABSTAIN if unknown.

    Unlabelled patterns are initialised by soft majority vote. If both classes have labelled patterns, the total
    unlabelled weight is capped at the labelled weight, so a large volume of unlabelled data cannot override the labels.
    """
    is_labelled = labels != ABSTAIN
    weights = counts.astype(np.float64)
    if len(set(labels[is_labelled])) == 2:
        weights[~is_labelled] *= min(
            1, weights[is_labelled].sum() / max(weights[~is_labelled].sum(), 1)
        )
    n_positive = (votes == POSITIVE).sum(axis=1)
    n_negative = (votes == NEGATIVE).sum(axis=1)
    posterior = n_positive / np.maximum(n_positive + n_negative, 1)
    n_voters = votes.shape[1]
    one_hot = np.eye(_NUM_VOTE_OUTCOMES, dtype=np.float32)[votes].reshape(
        len(votes), n_voters * _NUM_VOTE_OUTCOMES
    )
    for _ in range(_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        expected_counts = np.stack([1 - posterior, posterior]) * weights
        pairs = (
            np.stack(
                [
                    (one_hot.T * class_counts) @ one_hot
                    for class_counts in expected_counts
                ]
            )
            + _SMOOTHING
        )
        class_totals = expected_counts.sum(axis=1) + _SMOOTHING * _NUM_VOTE_OUTCOMES**2
        pairs = (pairs / class_totals[:, None, None]).reshape(
            2, n_voters, _NUM_VOTE_OUTCOMES, n_voters, _NUM_VOTE_OUTCOMES
        )
        prior = class_totals / class_totals.sum()
        model = LabelModel(
            prior,
            pairs,
            _maximum_spanning_tree(LabelModel(prior, pairs, {}).correlations),
        )
        posterior = model.posterior(votes)
    return model
