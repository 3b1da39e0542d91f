"""Training of a fully connected classifier with relu units on labelled vectors.

Each partition follows the gradient on its own rows, a batch at a time. Spark averages the weights that the partitions
arrive at, weighted by their rows, and the next round starts there. Only one set of weights ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cormorant.session import cut_lineage

Weights = list[np.ndarray]
#: How often a round goes through each Arrow batch.
SWEEPS = 8
_STEP_ROWS = 64


def starting_weights(sizes: tuple[int, ...], seed: int) -> Weights:
    """One matrix per layer, with a row per unit. The last column holds the biases."""
    rng = np.random.default_rng(seed)
    return [np.column_stack([rng.normal(0, (2 / n) ** 0.5, (m, n)), np.zeros(m)]) for n, m in zip(sizes, sizes[1:])]


def gradients(weights: Weights, features: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradient of the mean cross-entropy between the softmax of the outputs and the labels."""
    inputs = [features]
    for number, layer in enumerate(weights, 1):
        values = inputs[-1] @ layer[:, :-1].T + layer[:, -1]
        inputs.append(np.maximum(values, 0) if number < len(weights) else values)
    errors = np.exp(inputs[-1] - inputs[-1].max(axis=1, keepdims=True))
    errors /= errors.sum(axis=1, keepdims=True)
    errors[np.arange(len(labels)), labels] -= 1
    errors /= len(labels)
    found = []
    for layer, values in zip(weights[::-1], inputs[-2::-1]):
        found.append(np.column_stack([errors.T @ values, errors.sum(axis=0)]))
        errors = errors @ layer[:, :-1] * (values > 0)
    return found[::-1]


class Descent:
    """Adam: steps along the mean gradient, scaled by its usual size."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.steps = [layer.copy() for layer in weights], rate, 0
        self.means, self.squares = ([np.zeros_like(layer) for layer in weights] for _ in range(2))

    def learn(self, features: np.ndarray, labels: np.ndarray) -> None:
        self.steps += 1
        rate = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for layer, mean, square, gradient in zip(self.weights, self.means, self.squares, gradients(self.weights, features, labels)):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            layer -= rate * mean / (np.sqrt(square) + 1e-8)


def train_classifier(rows: DataFrame, sizes: tuple[int, ...], rounds: int = 12, rate: float = 0.003, seed: int = 7) -> Weights:
    """Weights of a network of the given layer sizes, learnt from the columns ``features`` and ``label``.

    Features are arrays of ``sizes[0]`` finite numbers, labels are output units. Without rows the starting weights return.
    """
    rows = cut_lineage(rows.select(F.col("features").cast("array<double>"), F.col("label").cast("int")))
    weights = starting_weights(sizes, seed)
    ends = np.cumsum([layer.size for layer in weights])[:-1]

    for number in range(rounds):
        start, step = weights, rate * (1 - number / rounds)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            descent, seen, rng = Descent(start, step), 0, np.random.default_rng(number)
            for batch in batches:
                labels = batch.column(1).to_numpy()
                features = batch.column(0).flatten().to_numpy().reshape(len(labels), -1)
                seen += len(labels)
                for _ in range(SWEEPS):
                    order = rng.permutation(len(labels))
                    for first in range(0, len(order), _STEP_ROWS):
                        some = order[first : first + _STEP_ROWS]
                        descent.learn(features[some], labels[some])
            if seen:
                flat = np.concatenate([layer.ravel() for layer in descent.weights])
                yield pa.record_batch({"place": np.arange(len(flat)), "total": flat * seen, "n": np.full(len(flat), seen)})

        learnt = rows.mapInArrow(learn, "place long, total double, n long").groupBy("place")
        means = learnt.agg((F.sum("total") / F.sum("n")).alias("mean")).toArrow().sort_by("place")["mean"].to_numpy()
        if len(means):
            weights = [part.reshape(layer.shape) for part, layer in zip(np.split(means, ends), weights)]
    return weights
