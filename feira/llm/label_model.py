"""A generative label model for noisy, correlated labelling functions (LFs).

Given the latent binary label, each LF fires with a probability that may also depend on one other
LF, its parent. The parents form the tree with maximum mutual information (Chow and Liu, 1968), so
LFs that fire for the same reason are not counted as independent evidence. Expectation-maximisation
estimates both the tree and the probabilities. It needs only the frequency of each vote pattern,
which Spark counts over the whole corpus.
"""

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 1000
TOLERANCE = 1e-6

# Number of labelled rows at which the labels reach half of their maximum weight.
SUFFICIENT_LABEL_COUNT = 100

# Additive smoothing, so that unseen combinations have nonzero probability.
SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Class priors, pairwise vote distributions and the dependency tree of the LFs.

    ``joint`` is indexed [label, LF i, vote of i, LF j, vote of j], and sums to 1 for each label and
    pair of LFs. The first LF is the root and is its own parent.
    """

    priors: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of 0/1 votes."""
        lf_indices = np.arange(votes.shape[1])
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, lf_indices, votes, self.parents, parent_votes]
        parent_probs = self.joint.sum(axis=2)[:, lf_indices, self.parents, parent_votes]
        log_likelihood = np.log(joint_probs).sum(axis=2) - np.log(
            parent_probs[:, :, 1:]
        ).sum(axis=2)
        return sigmoid(
            log_likelihood[1]
            - log_likelihood[0]
            + np.log(self.priors[1] / self.priors[0])
        )

    def precisions(self) -> np.ndarray:
        """Return, for each LF, the probability of a positive label given that it fires."""
        fire_probs = self.priors[:, None] * np.einsum(
            "lvv->lv", self.joint[:, :, 1, :, 1]
        )
        return fire_probs[1] / fire_probs.sum(axis=0)

    def dependences(self) -> np.ndarray:
        """Return the mutual information of each pair of LFs, conditioned on the label."""
        return _conditional_mutual_information(self.priors, self.joint)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    prior_logits: np.ndarray,
    trust: float = 0,
) -> LabelModel:
    """Fit the model with EM on rows of 0/1 ``votes``, weighted by their ``counts``.

    ``labels`` holds each row's true label, or NaN. ``prior_logits`` are initial estimates of the
    log-odds that each LF adds. Votes alone often fit several solutions equally well, so labelled
    rows are upweighted to have the same influence at any corpus size. While labels are scarce,
    ``prior_logits`` also continue to count as evidence, scaled by ``trust``.
    """
    one_hot_votes = np.eye(2)[votes].reshape(len(votes), 2 * len(prior_logits))
    is_labelled = ~np.isnan(labels)
    smoothed_label_count = counts[is_labelled].sum() + SUFFICIENT_LABEL_COUNT
    weights = counts * np.where(
        is_labelled, max(counts.sum() / smoothed_label_count, 1), 1
    )
    posteriors = sigmoid(votes @ prior_logits)
    prior_odds = np.exp(
        trust * SUFFICIENT_LABEL_COUNT / smoothed_label_count * (votes @ prior_logits)
    )
    for _ in range(MAX_STEPS):
        adjusted_posteriors = (
            prior_odds * posteriors / (prior_odds * posteriors + (1 - posteriors))
        )
        soft_labels = np.where(is_labelled, labels, adjusted_posteriors)
        class_masses = np.stack([weights * (1 - soft_labels), weights * soft_labels])
        pair_counts = (
            np.stack(
                [(one_hot_votes.T * mass) @ one_hot_votes for mass in class_masses]
            )
            + SMOOTHING
        )
        totals = class_masses.sum(axis=1) + 4 * SMOOTHING
        joint = (pair_counts / totals[:, None, None]).reshape(
            2, len(prior_logits), 2, len(prior_logits), 2
        )
        priors = totals / totals.sum()
        model = LabelModel(
            priors,
            joint,
            _maximum_spanning_tree(_conditional_mutual_information(priors, joint)),
        )
        prev_posteriors = posteriors
        posteriors = model.posteriors(votes)
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=TOLERANCE):
            break
    return model


def _conditional_mutual_information(
    priors: np.ndarray, joint: np.ndarray
) -> np.ndarray:
    marginal_product = joint.sum(axis=2, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    return np.einsum("l,lvawb->vw", priors, joint * np.log(joint / marginal_product))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm from node 0)."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
