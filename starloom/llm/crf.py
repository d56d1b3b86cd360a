"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging.

Each token has one feature per template. Its emission score for a tag is the sum of its feature
weights, and *outside* always scores 0. Sequences have an implicit outside token at each end.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES_PER_TEMPLATE = 1 << 14


@dataclass(frozen=True)
class Crf:
    """A linear-chain CRF model.

    ``weights`` is indexed by template, tag (begin, inside) and feature; ``transitions`` is indexed
    by previous tag and next tag.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute each token's emission scores from one array of feature indices per template."""
        weight_sums = sum(
            table.take(indices, axis=1)
            for table, indices in zip(self.weights, features)
        )
        return np.column_stack([np.zeros_like(weight_sums[0]), *weight_sums])

    def decode(self, scores: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the most likely tags for all tokens; ``sequence_ids`` gives each token's sequence.

        Nearly all tokens are provably outside. Viterbi runs only on the spans between them, which
        gives exactly the same tags as decoding the full sequences.
        """
        tags = np.full(len(scores), OUTSIDE, np.int8)
        candidates = np.flatnonzero(self._may_be_tagged(scores))
        boundaries = np.flatnonzero(
            (np.diff(candidates) > 1) | (np.diff(sequence_ids[candidates]) != 0)
        )
        for span in np.split(candidates, boundaries + 1):
            tags[span] = self.viterbi(scores[span])
        return tags

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """Return the most likely tags for a single sequence."""
        best_scores = np.array([0, -np.inf, -np.inf])
        backpointers = []
        for token_scores in scores:
            path_scores = best_scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + token_scores
        tag = (best_scores + self.transitions[:, OUTSIDE]).argmax()
        tags = []
        for previous_tags in reversed(backpointers):
            tags.append(int(tag))
            tag = previous_tags[tag]
        return tags[::-1]

    def _may_be_tagged(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of tokens in any span that could score higher tagged than left outside."""
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_incoming = relative_transitions.max(axis=0)
        gains = np.maximum(
            scores[:, BEGIN] + max_incoming[BEGIN],
            scores[:, INSIDE] + max_incoming[INSIDE],
        )
        prefix_sums = np.concatenate([[0], np.cumsum(gains)])
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return max_span_gain + relative_transitions[BEGIN:, OUTSIDE].max() > 0


def fit(
    features: list[np.ndarray],
    tags: np.ndarray,
    sequence_ids: np.ndarray,
    *,
    epochs: int = 60,
    l2_penalty: float = 0.1,
) -> Crf:
    """Train a CRF with AdaGrad, maximising the L2-regularised log-likelihood of ``tags``."""
    model = Crf(
        np.zeros((len(features), 2, FEATURES_PER_TEMPLATE), np.float32),
        np.zeros((3, 3)),
    )
    model.transitions[OUTSIDE, INSIDE] = -np.inf
    _, seq_starts, seq_indices = np.unique(
        sequence_ids, return_index=True, return_inverse=True
    )
    positions = np.arange(len(tags)) - seq_starts[seq_indices] + 1
    # Batch the sequences, padding both ends with tokens that can only be tagged outside.
    observed = np.zeros((positions.max() + 2, len(seq_starts), 3))
    observed[..., OUTSIDE] = 1
    potentials = observed.copy()
    observed[positions, seq_indices] = np.eye(3)[tags]
    observed_pairs = observed[:-1].reshape(-1, 3).T @ observed[1:].reshape(-1, 3)

    grad_sq_sums = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    for _ in range(epochs):
        potentials[positions, seq_indices] = np.exp(
            model.scores(features).astype(float)
        )
        expected, expected_pairs = _compute_marginals(
            potentials, np.exp(model.transitions)
        )
        errors = np.ascontiguousarray(
            (observed - expected)[positions, seq_indices].T[BEGIN:]
        )
        feature_errors = [
            [np.bincount(f, e, FEATURES_PER_TEMPLATE) for e in errors] for f in features
        ]
        gradients = (
            np.array(feature_errors) - l2_penalty * model.weights,
            observed_pairs - expected_pairs,
        )
        for params, gradient, grad_sq_sum in zip(
            (model.weights, model.transitions), gradients, grad_sq_sums
        ):
            grad_sq_sum += gradient**2
            params += gradient / np.sqrt(grad_sq_sum)
    return model


def _compute_marginals(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get per-token tag marginals and expected transition counts."""
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.ones((*potentials.shape[:2], 1))
    for t in range(1, len(potentials)):
        forward[t] *= forward[t - 1] @ transitions
        scales[t] = forward[t].sum(axis=1, keepdims=True)
        forward[t] /= scales[t]
    expected_pairs = np.zeros_like(transitions)
    for t in range(len(potentials) - 1, 0, -1):
        weighted_backward = potentials[t] * backward[t] / scales[t]
        expected_pairs += forward[t - 1].T @ weighted_backward * transitions
        backward[t - 1] = weighted_backward @ transitions.T
    return forward * backward, expected_pairs
