"""Ordinary least squares with an intercept, fitted from one aggregation pass.

The fit needs only the feature means and the population covariance matrix of
(features, label). Spark's ``avg`` and ``covar_pop`` aggregates merge partial results
with a numerically stable update, so one pass over the rows with a map-side partial
aggregate yields them at any scale; only d + d(d+1)/2 + d + 2 numbers reach the driver,
where the d x d normal equations are solved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cormorant.session import cut_lineage

#: Triangles that are merged into one at each level of ``fit_by_qr``.
MERGED_AT_ONCE = 8


@dataclass(frozen=True)
class LinearFit:
    features: tuple[str, ...]
    label: str
    intercept: float
    coefficients: tuple[float, ...]
    n_rows: int
    label_std: float

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for name, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(name)
        return expr

    def residual(self) -> Column:
        return F.col(self.label) - self.prediction()


def moments(df: DataFrame, features: list[str], label: str) -> dict:
    """Count, means and population covariances of features and label, in one pass."""
    cols = [*features, label]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    return df.agg(*aggs).first().asDict()


def slopes(sxx: np.ndarray, sxy: np.ndarray) -> np.ndarray:
    """Least-squares slopes from covariances, solved on the correlation scale so that
    features of very different spread all count."""
    spread = np.sqrt(np.diag(sxx))
    spread = np.where(spread > 0, spread, 1.0)
    return np.linalg.lstsq(sxx / np.outer(spread, spread), sxy / spread, rcond=None)[0] / spread


def fit_ols(df: DataFrame, features: list[str], label: str) -> LinearFit:
    """Least-squares fit of ``label`` on ``features`` with an intercept, no penalty.

    Rows must already be clean (no null or non-finite values). With collinear features
    the minimum-norm solution for standardised features is returned.
    """
    m = moments(df, features, label)
    n = int(m["n"])
    if n == 0:
        raise ValueError("no rows to fit")
    d = len(features)
    sxx = np.zeros((d, d))
    sxy = np.zeros(d)

    def cov(a, b):
        key = f"c_{a}_{b}" if f"c_{a}_{b}" in m else f"c_{b}_{a}"
        return m[key] or 0.0

    for i, a in enumerate(features):
        sxy[i] = cov(a, label)
        for j, b in enumerate(features):
            sxx[i, j] = cov(a, b)
    beta = slopes(sxx, sxy)
    means = np.array([m[f"m_{c}"] for c in features])
    intercept = float(m[f"m_{label}"] - (means @ beta if d else 0.0))
    label_var = cov(label, label)
    return LinearFit(
        tuple(features), label, intercept, tuple(float(b) for b in beta), n, float(np.sqrt(max(label_var, 0.0)))
    )


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The upper triangular factor of ``rows``, padded to a square."""
    width = rows.shape[1]
    found = np.linalg.qr(rows, mode="r")
    return np.concatenate([found, np.zeros((width - len(found), width))])


def fit_by_qr(df: DataFrame, features: list[str], label: str) -> LinearFit:
    """Least-squares fit for many or nearly collinear features, with an intercept and no penalty.

    Each task reduces its rows to the triangular factor of (1, features, label), and a tree of merges joins these. That
    keeps the digits which sums of squares would lose, and its cost does not depend on the number of feature pairs.
    Rows must be clean.
    """
    width = len(features) + 2

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.column_stack([np.ones(len(batch)), *(column.to_numpy() for column in batch.columns)])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((width, width))
        for rows in matrices(batches):
            triangle = _triangle(np.concatenate([triangle, rows]))
        yield pa.record_batch({"triangle": pa.array([triangle.ravel()], pa.list_(pa.float64()))})

    def merge(group: pa.Table) -> pa.Table:
        rows = group["triangle"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        return pa.table({"triangle": pa.array([_triangle(rows).ravel()], pa.list_(pa.float64()))})

    columns = [F.col(f"`{name}`").cast("double").alias(f"c{place}") for place, name in enumerate([*features, label])]
    triangles = cut_lineage(df.select(*columns).mapInArrow(reduce_rows, "triangle array<double>"))
    n = triangles.count()
    while n > 1:
        n = math.ceil(n / MERGED_AT_ONCE)
        group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).alias("group")
        triangles = cut_lineage(triangles.select("triangle", group).groupBy("group").applyInArrow(merge, "triangle array<double>"))
        n = triangles.count()
    found = triangles.first()
    r = np.array(found[0]).reshape(width, width) if found else np.zeros((width, width))
    rows = round(r[0, 0] ** 2)
    if rows == 0:
        raise ValueError("no rows to fit")
    # Below the first row stand the columns without their means.
    centred, target = r[1:, 1:-1], r[1:, -1]
    spread = np.linalg.norm(centred, axis=0)
    spread = np.where(spread > 0, spread, 1.0)
    beta = np.linalg.lstsq(centred / spread, target, rcond=None)[0] / spread
    intercept = (r[0, -1] - r[0, 1:-1] @ beta) / r[0, 0]
    return LinearFit(tuple(features), label, float(intercept), tuple(map(float, beta)), rows, float(np.linalg.norm(target) / math.sqrt(rows)))
