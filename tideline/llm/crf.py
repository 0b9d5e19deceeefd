"""A linear-chain conditional random field (CRF), vectorized across chains.

Positions are described by *features*: one array per template, with values below
``FEATURE_VALUES``. ``bounds`` splits the positions into chains. All chains are processed in
lockstep, so the number of Python iterations equals the length of the longest chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tideline.llm import arrays

FEATURE_VALUES = 1024
Features = Sequence[np.ndarray]


@dataclass(frozen=True)
class ChainModel:
    """Emission weights by (template, value, label) and transitions by (previous, next) label.

    The last row of ``transitions`` holds the start-of-chain scores.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Features) -> np.ndarray:
        """Return the emission score of each label at each position."""
        scores = np.zeros((len(features[0]), self.weights.shape[2]), self.weights.dtype)
        for template_weights, values in zip(self.weights, features, strict=True):
            scores += template_weights.take(values, axis=0)
        return scores

    def decode(self, features: Features, bounds: np.ndarray) -> np.ndarray:
        """Return the highest-scoring label sequence for each chain using Viterbi decoding.

        Positions where label 0 is best regardless of the neighbouring labels are fixed up front.
        Only the segments between them are searched, which is exact and keeps very long chains cheap.
        """
        scores = self.emissions(features)
        is_boundary = np.zeros(len(scores) + 1, bool)
        is_boundary[bounds] = True
        is_ambiguous = self._may_leave_zero(scores)
        starts, ends = arrays.true_runs(is_ambiguous, is_boundary[:-1])
        scores = scores[is_ambiguous].astype(np.float64)
        segment_bounds = arrays.lengths_to_bounds(ends - starts)
        scores[segment_bounds[:-1]] += self.transitions[
            np.where(is_boundary[starts], -1, 0)
        ]
        scores[segment_bounds[1:][~is_boundary[ends]] - 1] += self.transitions[:-1, 0]
        labels = np.zeros(len(is_ambiguous), np.int64)
        labels[is_ambiguous] = _viterbi(scores, self.transitions[:-1], segment_bounds)
        return labels

    def _may_leave_zero(self, scores: np.ndarray) -> np.ndarray:
        """Flag positions where another label could tie or beat label 0, given its transitions."""
        incoming_gain = (self.transitions - self.transitions[:, :1]).max(axis=0)
        outgoing_gain = (self.transitions[:-1] - self.transitions[0]).max(
            axis=1, initial=0
        )
        candidates = zip(scores.T[1:], (incoming_gain + outgoing_gain)[1:])
        return np.any(
            [score + gain >= scores[:, 0] for score, gain in candidates], axis=0
        )


def fit_chain_model(
    features: Features,
    labels: np.ndarray,
    bounds: np.ndarray,
    n_labels: int,
    iterations: int = 50,
    l2_penalty: float = 0.3,
) -> ChainModel:
    """Fit a CRF with AdaGrad, maximising the conditional log-likelihood with an L2 penalty."""
    weights = np.zeros((len(features), FEATURE_VALUES, n_labels))
    model = ChainModel(weights, np.zeros((n_labels + 1, n_labels)))
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    steps = _steps(bounds)
    for _ in range(iterations):
        gradients = _gradients(model, features, labels, steps)
        for param, gradient, accumulator in zip(parameters, gradients, accumulators):
            gradient -= l2_penalty * param
            accumulator += gradient**2
            param += 0.5 * gradient / np.sqrt(accumulator)
    return ChainModel(weights.astype(np.float32), model.transitions)


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Overwrite ``scores`` with the best partial path scores, then backtrack to get the labels."""
    later_steps = _steps(bounds)[1:]
    for idx in later_steps:
        scores[idx] += (scores[idx - 1, :, None] + transitions).max(axis=1)
    labels = scores.argmax(axis=1)
    for idx in reversed(later_steps):
        labels[idx - 1] = (scores[idx - 1] + transitions.T[labels[idx]]).argmax(axis=1)
    return labels


def _steps(bounds: np.ndarray) -> list[np.ndarray]:
    """Group positions by time step: the first of every chain, then the second, and so on."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts = bounds[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=1)))
    return [starts[:count] + step for step, count in enumerate(active_counts.tolist())]


def _gradients(
    model: ChainModel, features: Features, labels: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute observed minus expected feature and transition counts using forward-backward."""
    scores = model.emissions(features)
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions, (first_step, *later_steps) = np.exp(model.transitions[:-1]), steps
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    forward[first_step] = _normalise_rows(
        exp_emissions[first_step] * np.exp(model.transitions[-1])
    )
    expected_transitions = np.zeros_like(exp_transitions)
    for idx in later_steps:
        forward[idx] = _normalise_rows(
            forward[idx - 1] @ exp_transitions * exp_emissions[idx]
        )
    for idx in reversed(later_steps):
        weighted_backward = exp_emissions[idx] * backward[idx]
        message = weighted_backward @ exp_transitions.T
        norm = (forward[idx - 1] * message).sum(axis=1, keepdims=True)
        expected_transitions += (
            (forward[idx - 1] / norm).T @ weighted_backward * exp_transitions
        )
        backward[idx - 1] = message / norm

    one_hot = np.eye(len(exp_transitions))[labels]
    residuals = one_hot - forward * backward
    feature_grads = [
        [np.bincount(values, residual, FEATURE_VALUES) for residual in residuals.T]
        for values in features
    ]
    non_initial = np.delete(np.arange(len(labels)), first_step)
    transition_grads = (
        one_hot[non_initial - 1].T @ one_hot[non_initial] - expected_transitions
    )
    return np.swapaxes(feature_grads, 1, 2), np.vstack(
        [transition_grads, residuals[first_step].sum(axis=0)]
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
