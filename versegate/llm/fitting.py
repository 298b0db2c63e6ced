"""Shared training utilities: sampling, optimisation and model persistence."""

import json
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from versegate.functions.hashing import hash_uniform
from versegate.sources.notes import read_state_file, write_note

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12
_OVERSAMPLING_STDDEVS = 6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of the key.

    Rows whose hash is very unlikely to be selected are filtered out on the map side. Otherwise
    every task would send its own top ``max_rows`` to the single task that applies the limit.
    """
    score = hash_uniform(*key_cols, purpose="fitting")
    return (
        df.filter(score < _sampling_fraction(max_rows, df.count()))
        .orderBy(score)
        .limit(max_rows)
    )


def distinct_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a ``bounded_sample`` of the distinct rows, regardless of how often each occurs.

    Duplicates share a hash, so distinct hashes are counted instead of rows. Only the hashes and the
    few rows that pass the pre-filter are shuffled.
    """
    score = hash_uniform(*df.columns, purpose="fitting")
    fraction = _sampling_fraction(max_rows, df.select(score).distinct().count())
    return df.filter(score < fraction).distinct().orderBy(score).limit(max_rows)


def save_model(path: str, kind: str, **parameters) -> None:
    """Write model parameters, including arrays, to a single JSON file on any filesystem."""
    payload = json.loads(json.dumps(parameters, default=np.ndarray.tolist))
    write_note(SparkSession.active(), path, {"kind": kind, **payload})


def load_model(path: str, kind: str) -> dict:
    """Load the parameters written by ``save_model``. Arrays are returned as lists."""
    parameters = read_state_file(SparkSession.active(), path)
    if parameters.pop("kind", None) != kind:
        raise FileNotFoundError(f"No completely saved {kind} at {path}.")
    return parameters


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


def minimise(
    objective: Objective,
    x0: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (loss, gradient)."""
    x, history = x0, deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(x + step)
        while not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 2
            if not np.linalg.norm(step) > _MIN_STEP_SIZE:
                return x
            new_loss, new_gradient = objective(x + step)
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        converged = loss - new_loss <= tolerance * max(abs(loss), 1.0)
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return x


def _sampling_fraction(max_rows: int, n_rows: int) -> float:
    return (max_rows**0.5 + _OVERSAMPLING_STDDEVS / 2) ** 2 / max(n_rows, 1)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    last_step, last_grad_diff = history[-1]
    direction *= (last_step @ last_grad_diff) / (last_grad_diff @ last_grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
