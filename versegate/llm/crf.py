"""A linear-chain conditional random field (CRF) for binary sequence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from versegate.llm.batches import list_offsets
from versegate.llm.fitting import load_model, minimise, save_model

REG_PARAM = 0.3
MAX_ITERATIONS = 150


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    ``weights`` holds the emission weights for label 1, and ``transitions[step][prev_label][label]``
    holds the transition scores. Each item has named features and a ``step``: a small integer that
    identifies the type of transition from the previous item. Every sequence begins in an implicit
    start state with label 0.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls, sequences: pa.ListArray, n_steps: int, reg_param: float = REG_PARAM
    ) -> "ChainCrf":
        """Fit an L2-regularised CRF to sequences of (``features``, ``step``, ``label``)."""
        objective = _NegativeLogLikelihood(sequences, n_steps, reg_param)
        solution = minimise(
            objective, np.zeros(len(objective.names) + 4 * n_steps), MAX_ITERATIONS
        )
        weights, transitions = objective.split(solution)
        return cls(dict(zip(objective.names, weights.tolist())), transitions.tolist())

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing file."""
        save_model(path, type(self).__name__, **vars(self))

    @classmethod
    def load(cls, path: str) -> "ChainCrf":
        """Load a model written by ``save``."""
        return cls(**load_model(path, cls.__name__))

    def decode(
        self, features: Sequence[Sequence[str]], steps: Sequence[int]
    ) -> list[int]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to label 0."""
        best_0, best_1, backpointers = 0.0, -np.inf, []
        for feature_names, step in zip(features, steps):
            (t_00, t_01), (t_10, t_11) = self.transitions[step]
            scores_0 = (best_0 + t_00, best_1 + t_10)
            scores_1 = (best_0 + t_01, best_1 + t_11)
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            emission = sum([self.weights.get(name, 0.0) for name in feature_names])
            best_0 = max(scores_0)
            best_1 = max(scores_1) + emission
        label, labels = best_1 > best_0, []
        for backpointer in reversed(backpointers):
            labels.append(int(label))
            label = backpointer[labels[-1]]
        return labels[::-1]


class _NegativeLogLikelihood:
    """The regularised negative log-likelihood and its gradient, computed by forward-backward."""

    def __init__(self, sequences: pa.ListArray, n_steps: int, reg_param: float):
        features, steps, labels = map(
            sequences.flatten().field, ("features", "step", "label")
        )
        encoded = pc.dictionary_encode(features.flatten())
        self.names = encoded.dictionary.to_pylist()
        self._columns = encoded.indices.to_numpy()
        self._items = np.arange(len(features)).repeat(np.diff(list_offsets(features)))
        self._steps = steps.to_numpy()
        self._n_steps = n_steps
        self._penalty = reg_param

        offsets = list_offsets(sequences)
        starts, lengths = offsets[:-1], np.diff(offsets)
        self._firsts = starts[lengths > 0]
        self._lasts = offsets[1:][lengths > 0] - 1
        positions = range(1, lengths.max(initial=0))
        self._later = [starts[lengths > position] + position for position in positions]
        labels = labels.to_numpy()
        prev_labels = np.roll(labels, 1)
        prev_labels[self._firsts] = 0
        self._observed = np.zeros((len(labels), 2, 2))
        self._observed[np.arange(len(labels)), prev_labels, labels] = 1

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a flat parameter vector into emission weights and transition scores."""
        weights, transitions = np.split(parameters, [len(self.names)])
        return weights, transitions.reshape(self._n_steps, 2, 2)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = self.split(parameters)
        scores = transitions[self._steps]
        scores[:, :, 1] += np.bincount(
            self._items, weights[self._columns], len(scores)
        )[:, None]

        # Log-space forward scores (by previous label) and backward scores (by current label).
        alpha, beta = np.zeros((2, len(scores), 2))
        alpha[self._firsts, 1] = -np.inf
        for indices in self._later:
            path_scores = alpha[indices - 1, :, None] + scores[indices - 1]
            alpha[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(self._later):
            path_scores = scores[indices] + beta[indices, None, :]
            beta[indices - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
        edge_scores = alpha[:, :, None] + scores + beta[:, None, :]
        log_z = np.logaddexp.reduce(edge_scores[self._lasts].reshape(-1, 4), axis=1)

        item_log_z = log_z.repeat(self._lasts + 1 - self._firsts)
        residuals = np.exp(edge_scores - item_log_z[:, None, None]) - self._observed
        emission_grad = residuals[:, 0, 1] + residuals[:, 1, 1]
        weight_grad = np.bincount(
            self._columns, emission_grad[self._items], len(weights)
        )
        cells = residuals.reshape(-1, 4).T
        trans_grad = np.transpose(
            [np.bincount(self._steps, cell, self._n_steps) for cell in cells]
        )
        l2_grad = self._penalty * parameters
        loss = log_z.sum() - np.vdot(scores, self._observed) + l2_grad @ parameters / 2
        return loss, np.append(weight_grad, trans_grad) + l2_grad
