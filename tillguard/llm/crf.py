"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Each position has named features whose weights sum to the emission score for label 1. Each transition between
adjacent positions has a type (its *kind*), and each type has its own 2x2 matrix of transition scores.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np


class LabelledSequence(NamedTuple):
    """A labelled sequence. ``kinds`` holds the type of the transition into each position."""

    features: Sequence[Sequence[str]]
    kinds: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class LinearChainCRF:
    """A model with feature ``weights`` and ``transitions`` indexed by kind, previous label and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], kinds: Sequence[int]
    ) -> list[int]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        emissions = [
            sum(map(self.weights.get, names, repeat(0.0))) for names in features
        ]
        if not emissions:
            return []
        best, backpointers = (0.0, emissions[0]), []
        for emission, kind in zip(emissions[1:], kinds[1:]):
            from_0, from_1 = self.transitions[kind]
            to_0 = (best[0] + from_0[0], best[1] + from_1[0])
            to_1 = (best[0] + from_0[1], best[1] + from_1[1])
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best = max(to_0), max(to_1) + emission
        labels = [int(best[1] > best[0])]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def fit_crf(
    sequences: Sequence[LabelledSequence],
    n_kinds: int,
    l2: float = 0.3,
    max_iter: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood minus ``l2`` times half the squared parameter norm."""
    if not sequences:
        raise ValueError("there is nothing to learn from")
    nll = NegativeLogLikelihood(sequences, n_kinds)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = nll.loss(parameters)
        return loss + l2 * parameters @ parameters / 2, gradient + l2 * parameters

    weights, transitions = nll.split(
        _minimise_lbfgs(objective, np.zeros(nll.size), max_iter)
    )
    return LinearChainCRF(dict(zip(nll.names, weights.tolist())), transitions.tolist())


class NegativeLogLikelihood:
    """Negative log-likelihood of non-empty sequences, computed in one batch with the forward-backward algorithm."""

    def __init__(self, sequences: Sequence[LabelledSequence], n_kinds: int):
        position_features = [
            names for sequence in sequences for names in sequence.features
        ]
        self.names = sorted({name for names in position_features for name in names})
        self.size = len(self.names) + 4 * n_kinds
        feature_index = {name: idx for idx, name in enumerate(self.names)}
        self._features = np.array(
            [feature_index[name] for names in position_features for name in names],
            np.int64,
        )
        self._owners = np.repeat(
            np.arange(len(position_features)),
            [len(names) for names in position_features],
        )
        self._kinds = np.concatenate([sequence.kinds for sequence in sequences])
        self._labels = np.concatenate([sequence.labels for sequence in sequences])
        lengths = np.array([len(sequence.labels) for sequence in sequences])
        starts = np.cumsum(lengths) - lengths
        self._steps = [starts[lengths > step] + step for step in range(lengths.max())]
        self._later = np.setdiff1d(np.arange(len(position_features)), starts)

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient."""
        weights, transitions = self.split(parameters)
        labels, non_initial = self._labels, self._later
        emissions = np.bincount(self._owners, weights[self._features], len(labels))
        log_norms = np.logaddexp(0, emissions)
        emission_probs = np.exp(np.stack([-log_norms, emissions - log_norms], axis=1))
        factors = np.exp(transitions)[self._kinds] * emission_probs[:, None, :]

        forward = emission_probs.copy()
        backward = np.ones_like(emission_probs)
        scales = np.ones(len(labels))
        for positions in self._steps[1:]:
            unscaled = np.einsum(
                "na,nab->nb", forward[positions - 1], factors[positions]
            )
            scales[positions] = unscaled.sum(axis=1)
            forward[positions] = unscaled / scales[positions, None]
        factors /= scales[:, None, None]
        for positions in self._steps[:0:-1]:
            backward[positions - 1] = np.einsum(
                "nab,nb->na", factors[positions], backward[positions]
            )

        observed = (
            self._kinds[non_initial],
            labels[non_initial - 1],
            labels[non_initial],
        )
        loss = (
            log_norms.sum()
            + np.log(scales).sum()
            - (emissions * labels).sum()
            - transitions[observed].sum()
        )
        emission_grad = forward[:, 1] * backward[:, 1] - labels
        pair_probs = (
            forward[non_initial - 1, :, None]
            * factors[non_initial]
            * backward[non_initial, None, :]
        )
        transition_grad = np.stack(
            [
                pair_probs[observed[0] == kind].sum(axis=0)
                for kind in range(len(transitions))
            ]
        )
        np.subtract.at(transition_grad, observed, 1)
        return loss, np.append(
            np.bincount(self._features, emission_grad[self._owners], len(weights)),
            transition_grad,
        )


def _minimise_lbfgs(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )
        for step in (direction * 0.5**halvings for halvings in range(30)):
            next_value, next_gradient = objective(x + step)
            if next_value < value + 1e-4 * gradient @ step:
                break
        else:
            break
        history.append((step, next_gradient - gradient))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x
