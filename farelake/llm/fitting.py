"""Lightweight solvers for fitting models on a bounded sample of labelled rows."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64

_MAX_NEWTON_ITERATIONS = 50


def collect_deterministic_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to `max_rows` rows in hash order, so the sample is independent of storage layout."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows).collect()


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic_regression(
    examples: np.ndarray, l2_penalty: float, prior: np.ndarray | None = None
) -> np.ndarray:
    """Fit weights w that minimise the sum of log(1 + exp(-x @ w)) over the rows x of `examples`.

    Rows of the negative class must be negated. `l2_penalty` regularises the weights towards
    `prior`, which defaults to zero.
    """
    prior_mean = np.zeros(examples.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        l2_term = l2_penalty / 2 * np.sum((weights - prior_mean) ** 2)
        return np.logaddexp(0, -examples @ weights).sum() + l2_term

    weights = prior_mean
    for _ in range(_MAX_NEWTON_ITERATIONS):
        errors = sigmoid(-examples @ weights)
        gradient = l2_penalty * (weights - prior_mean) - errors @ examples
        hessian = (examples.T * errors * (1 - errors)) @ examples + l2_penalty * np.eye(
            len(prior_mean)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


class Adam:
    """Adam optimiser that updates named parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self._parameters = parameters
        self._mean = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._square = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient**2 - self._square[name])
            mean = self._mean[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._square[name] / (1 - 0.99**self._steps))
            self._parameters[name][...] -= learning_rate * mean / (rms + 1e-8)
