"""K-means over long vectors, least squares with many columns, and networks read from a layer table."""

from __future__ import annotations

import numpy as np
import pytest

from cormorant.operators.least_squares import fit_by_qr
from cormorant.operators.network import logits_column, network_from_table
from cormorant.operators.vector_kmeans import quantize
from cormorant.plans.embeddings import quantize_vectors
from cormorant.plans.regression import regression_outliers_from_csv


def _check_codebook(found, vectors: dict, k: int):
    centroids = {r.cluster: tuple(r.centroid) for r in found}
    assert len(found) == len(vectors) and all(tuple(r.centroid) == centroids[r.cluster] for r in found)
    points = np.array([vectors[r[0]] for r in found], dtype=float)
    numbers = sorted(centroids)
    distance = np.linalg.norm(points[:, None] - np.array([centroids[n] for n in numbers]), axis=2)
    own = np.array([r.distance for r in found])
    assert own == pytest.approx(distance.min(axis=1), abs=1e-9)
    spread = np.sqrt((own**2).mean())
    for n in numbers:
        mean = points[[r.cluster == n for r in found]].mean(axis=0)
        assert np.linalg.norm(mean - centroids[n]) <= 0.01 * spread + 1e-9
    assert len(numbers) == min(k, len(np.unique(points, axis=0)))


@pytest.mark.parametrize("k", [1, 4, 9])
def test_codebook_of_made_up_vectors(spark, k):
    random = np.random.default_rng(k)
    spread = random.normal(size=(60, 5)).tolist()
    vectors = dict(enumerate(spread + [[9.0] * 5] * 50 + [[-100.0, 0, 0, 0, 0]]))
    points = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], "key long, vector array<double>")
    _check_codebook(quantize(points, k, seed=1).collect(), vectors, k)
    few = points.where("key between 61 and 63 or key < 2")
    _check_codebook(quantize(few, k, seed=1).collect(), {i: vectors[i] for i in (0, 1, 61, 62, 63)}, k)
    assert quantize(points.where("key < 0"), k, seed=1).collect() == []


def test_codebook_of_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    usable = lambda v: v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)
    vectors = {r.vec_id: r.embedding for r in table if usable(r.embedding)}
    _check_codebook(quantize_vectors(spark, sf001).collect(), vectors, 15)


def test_many_nearly_collinear_columns(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(900, 1)) + 1e-4 * random.normal(size=(900, 200)) + 1000
    y = x @ random.normal(size=200) + random.normal(size=900)
    names = [f"x.{i}" for i in range(200)]
    rows = spark.createDataFrame(np.column_stack([x, y]).tolist(), [*names, "y"]).repartition(20)
    fit = fit_by_qr(rows, names, "y")
    centred = x - x.mean(axis=0)
    beta = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    assert fit.n_rows == 900 and fit.label_std == pytest.approx(y.std())
    assert x @ np.array(fit.coefficients) + fit.intercept == pytest.approx(centred @ beta + y.mean(), abs=1e-5)


def test_outliers_from_csv(spark, tmp_path):
    random = np.random.default_rng(5)
    x = random.normal(size=(300, 3))
    y = x @ [1, -2, 3] + 4 + 0.1 * random.normal(size=300)
    y[:3] += 5
    lines = [",".join(map(repr, map(float, row))) for row in np.column_stack([x, y])]
    # Made-up damage: an empty field, words, and values that are not finite.
    bad = ["1,,2,3", "1,2,word,3", "1,2,3,NaN", "Infinity,1,2,3"]
    (tmp_path / "in.csv").write_text("\n".join(["a b,a.c,Outlier?,target", *lines, *bad, lines[0]]))
    found = regression_outliers_from_csv(spark, str(tmp_path / "in.csv"))
    assert found.columns == ["a b", "a.c", "Outlier?", "target", "Outlier"]
    data = np.column_stack([x, y])[[*range(300), 0]]
    design = np.column_stack([np.ones(301), data[:, :3]])
    residual = data[:, 3] - design @ np.linalg.lstsq(design, data[:, 3], rcond=None)[0]
    flags = np.abs(residual) > 3 * residual.std()
    assert sorted(map(tuple, found.collect())) == sorted((*map(float, row), int(flag)) for row, flag in zip(data, flags))


def test_network_is_read_layer_by_layer(spark):
    random, sizes = np.random.default_rng(6), [3, 40, 40, 5]
    layers = [(random.normal(size=(n, m)), random.normal(size=n)) for m, n in zip(sizes, sizes[1:])]
    rows = [
        (1, number, unit, w[unit].tolist(), float(b[unit]), "none" if number == 3 else "relu")
        for number, (w, b) in enumerate(layers, 1)
        for unit in reversed(range(len(b)))
    ]
    table = spark.createDataFrame(rows, "model_id long, layer int, unit int, weights array<double>, bias double, activation string")
    inputs = random.normal(size=(30, 3))
    expected = inputs
    for w, b in layers:
        expected = expected @ w.T + b
        expected = expected if len(b) == 5 else np.maximum(expected, 0)
    points = spark.createDataFrame([(i, x) for i, x in enumerate(inputs.tolist())] + [(99, None)], "i int, x array<double>")
    found = dict(points.select("i", logits_column(points["x"], network_from_table(table, 1, 3))).collect())
    assert found.pop(99) is None
    assert np.array([found[i] for i in range(30)]) == pytest.approx(expected)
    for wrong, message in (("layer != 2", "numbered"), ("unit != 7", "units are not"), ("layer > 9", "no layers")):
        with pytest.raises(ValueError, match=message):
            network_from_table(table.where(wrong), 1, 3)
    with pytest.raises(ValueError, match="expected 4 inputs"):
        network_from_table(table, 1, 4)
