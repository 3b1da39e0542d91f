"""K-means over vectors of any length.

Points are rows (key, vector), the vectors of one length and finite. Parallel seeding oversamples: in each of a few
passes every point is drawn with a chance that grows with its distance from the points drawn before, about twice the
number of clusters a pass. The driver settles these few, weighted by the points nearest to each, into the first
centroids. Each further round is one pass that sums up, per task, the points of each cluster. Only sums, of a size that
the number of clusters and the vectors' length set, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cormorant.operators.kmeans import spread_start
from cormorant.session import cut_lineage

SEED_PASSES = 5
#: A mean this close to its centroid, as a share of the root mean square of all distances, has settled.
TOLERANCE = 0.002


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the lowest on a tie, and the squared distance to it."""
    cluster, best = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.inf)
    for number, centroid in enumerate(centroids):
        distance = ((vectors - centroid) ** 2).sum(axis=1)
        cluster[distance < best] = number
        best = np.minimum(best, distance)
    return cluster, best


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        yield batch, batch["vector"].flatten().to_numpy().reshape(-1, length)


def _tally(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each centroid: the number of points nearest to it, their summed squared distance, and their sum."""
    k, length = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, length + 2))
        for _, vectors in _matrices(batches, length):
            cluster, squared = nearest(vectors, centroids)
            np.add.at(sums, cluster, np.column_stack([np.ones(len(vectors)), squared, vectors]))
        yield pa.record_batch({"place": pa.array(np.arange(sums.size)), "value": pa.array(sums.ravel())})

    summed = points.select("vector").mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value"))
    total = np.zeros(k * (length + 2))
    for place, value in summed.collect():
        total[place] = value
    return total.reshape(k, length + 2)


def _select(points: DataFrame, centroids: np.ndarray, chosen: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Different vectors that ``chosen`` picks by squared distance and ``draw``: vector, squared."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _matrices(batches, centroids.shape[1]):
            _, squared = nearest(vectors, centroids)
            rows = pa.array(chosen(squared, batch["draw"].to_numpy()))
            yield pa.record_batch({"vector": batch["vector"].filter(rows), "squared": pa.array(squared).filter(rows)})

    return points.select("vector", "draw").mapInArrow(pick, "vector array<double>, squared double").dropDuplicates(["vector"])


def _start(points: DataFrame, k: int, seed: int) -> np.ndarray:
    drawn = np.array([points.select("vector").orderBy(F.xxhash64("vector", F.lit(seed)), "vector").first()[0]])
    for number in range(SEED_PASSES):
        error = _tally(points, drawn)[:, 1].sum()
        if error == 0:
            break
        # Equal vectors share their draw, so copies cannot crowd in.
        draw = F.shiftrightunsigned(F.xxhash64("vector", F.lit(seed), F.lit(number)), 11) * 2.0**-53
        more = _select(points.withColumn("draw", draw), drawn, lambda squared, draw: draw * error < 2 * k * squared)
        drawn = np.concatenate([drawn, np.array([r.vector for r in more.orderBy("vector").collect()]).reshape(-1, drawn.shape[1])])
    weights = np.maximum(_tally(points, drawn)[:, 0], 1)
    centroids = spread_start(drawn, weights, k, seed)
    for _ in range(20):
        cluster, _ = nearest(drawn, centroids)
        sums = np.zeros((len(centroids), drawn.shape[1] + 1))
        np.add.at(sums, cluster, np.column_stack([weights, drawn * weights[:, None]]))
        centroids = np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), centroids)
    return np.concatenate([centroids, np.repeat(centroids[:1], k - len(centroids), axis=0)])


def fit_vectors(points: DataFrame, k: int, seed: int, most_rounds: int = 300) -> np.ndarray:
    """Fit k centroids to ``points``. None is left without points if there are k different vectors.

    Raises RuntimeError if the centroids do not settle within ``most_rounds`` rounds.
    """
    centroids = _start(points, k, seed)
    for _ in range(most_rounds):
        tally = _tally(points, centroids)
        held, means = tally[:, 0], tally[:, 2:] / np.maximum(tally[:, :1], 1)
        spread = np.sqrt(tally[:, 1].sum() / held.sum())
        empty = np.flatnonzero(held == 0)
        far = []
        if len(empty) and spread > 0:
            away = _select(points.withColumn("draw", F.lit(0.0)), centroids, lambda squared, _: squared > 0)
            far = [r.vector for r in away.orderBy(F.desc("squared"), "vector").limit(len(empty)).collect()]
        shift = np.linalg.norm(np.where(held[:, None] > 0, means - centroids, 0), axis=1).max()
        if not far and shift <= TOLERANCE * spread:
            return centroids
        centroids = np.where(held[:, None] > 0, means, centroids)
        centroids[empty[: len(far)]] = np.array(far).reshape(-1, centroids.shape[1])
    raise RuntimeError(f"k-means did not settle within {most_rounds} rounds")


def quantize(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Replace each vector by its centroid: key, cluster, centroid, distance. Equal vectors share a cluster."""
    kind = points.schema["key"].dataType.simpleString()
    schema = f"key {kind}, cluster int, centroid array<double>, distance double"
    points = cut_lineage(points.select("key", "vector"))
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], schema)
    centroids = fit_vectors(points, k, seed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _matrices(batches, centroids.shape[1]):
            cluster, squared = nearest(vectors, centroids)
            ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * centroids.shape[1])
            found = pa.ListArray.from_arrays(ends, pa.array(centroids[cluster].ravel()))
            yield pa.record_batch({"key": batch["key"], "cluster": pa.array(cluster), "centroid": found, "distance": pa.array(np.sqrt(squared))})

    return points.mapInArrow(assign, schema)
