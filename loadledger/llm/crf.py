"""A linear-chain conditional random field (CRF) in NumPy, vectorised across sequences.

Each token has one value per feature template. A label sequence's score is the sum of the feature weights for each
token's label and the transition weights between adjacent labels. Label 0 is the start and end state of every sequence.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from loadledger.llm import ragged

_BATCH_SEQUENCES = 256
_LEARNING_RATE = 0.7


class _PackedSequences:
    """Sequences packed in time-major order, longest first: all first tokens, then all second tokens, and so on."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        step_offsets = ragged.lengths_to_offsets(batch_sizes)
        self.tokens = starts[order][ragged.ranges(0, batch_sizes)] + ragged.segment_ids(
            step_offsets
        )
        self.first = slice(0, batch_sizes[:1].sum())
        self.last = step_offsets[lengths[order][self.first] - 1] + np.arange(
            self.first.stop
        )
        # For each time step after the first, the (previous, current) token slices of the sequences still active.
        spans = list(pairwise(step_offsets.tolist()))
        self.moves = [
            (slice(prev, prev + end - start), slice(start, end))
            for (prev, _), (start, end) in pairwise(spans)
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights`` indexed by (template, label, value) and ``transitions`` by (previous, current) label."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        n_values: int,
        steps: int = 300,
    ) -> Self:
        """Train with mini-batch AdaGrad, maximising the conditional likelihood under a Gaussian prior."""
        n_labels = labels.max(initial=0) + 1
        n_sequences = len(offsets) - 1
        model = cls(
            np.zeros((len(features), n_labels, n_values)),
            np.zeros((n_labels, n_labels)),
        )
        parameters = model.weights, model.transitions
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        for _ in range(steps if n_labels > 1 else 0):
            batch_ids = rng.choice(
                n_sequences, min(n_sequences, _BATCH_SEQUENCES), replace=False
            )
            gradients = model._gradients(
                features,
                labels,
                _PackedSequences(offsets[batch_ids], lengths[batch_ids]),
            )
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators, strict=True
            ):
                gradient += 0.05 * parameter * len(batch_ids) / n_sequences
                accumulator += gradient**2
                parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return cls(
            model.weights.astype(np.float32), model.transitions.astype(np.float32)
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's label on the highest-scoring path through its sequence, using Viterbi decoding."""
        packed = _PackedSequences(offsets[:-1], np.diff(offsets))
        scores = self._emissions(features[:, packed.tokens])
        scores[:, packed.first] += self.transitions[0, :, None]
        for prev, curr in packed.moves:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = np.zeros(len(packed.tokens), np.intp)
        path[packed.last] = (scores[:, packed.last] + self.transitions[:, :1]).argmax(
            axis=0
        )
        for prev, curr in reversed(packed.moves):
            path[prev] = (
                scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[packed.tokens] = path
        return labels

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (len(self.transitions), features.shape[1]), self.weights.dtype
        )
        for weights, values in zip(self.weights, features, strict=True):
            scores += weights.take(values, axis=1)
        return scores

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray, packed: _PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed feature and transition counts with the scaled forward-backward algorithm."""
        features, labels = features[:, packed.tokens], labels[packed.tokens]
        scores = self._emissions(features)
        exp_emissions = np.exp(scores - scores.max(axis=0))
        exp_transitions = np.exp(self.transitions)
        forward = _normalise_columns(exp_emissions * exp_transitions[0, :, None])
        for prev, curr in packed.moves:
            forward[:, curr] = _normalise_columns(
                exp_emissions[:, curr] * (exp_transitions.T @ forward[:, prev])
            )
        backward = np.repeat(exp_transitions[:, :1], len(labels), axis=1)
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(packed.moves):
            weighted_backward = _normalise_columns(
                exp_emissions[:, curr] * backward[:, curr]
            )
            backward[:, prev] = exp_transitions @ weighted_backward
            normaliser = (forward[:, prev] * backward[:, prev]).sum(axis=0)
            transition_grad += exp_transitions * (
                (forward[:, prev] / normaliser) @ weighted_backward.T
            )
            np.subtract.at(transition_grad, (labels[prev], labels[curr]), 1)

        errors = _normalise_columns(forward * backward)
        errors[labels, np.arange(len(labels))] -= 1
        transition_grad[0] += errors[:, packed.first].sum(axis=1)
        transition_grad[:, 0] += errors[:, packed.last].sum(axis=1)
        n_values = self.weights.shape[2]
        return (
            np.array(
                [
                    [np.bincount(values, error, n_values) for error in errors]
                    for values in features
                ]
            ),
            transition_grad,
        )


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
