"""Golden cases with odd rows, properties checked against plain-Python or NumPy
re-computations, and plan-shape checks."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from cormorant.plans import corpus, flock, inference, regression
from cormorant.sources.tables import FLOCK_FRAMES


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module")
def sf(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def test_ols_matches_numpy(spark, sf):
    d = os.path.join(sf, "sf0.01")
    clean = regression.clean_rows(regression.observations(spark, d)).toPandas()
    x = np.column_stack([np.ones(len(clean)), clean[["x1", "x2", "x3"]].to_numpy()])
    beta = np.linalg.lstsq(x, clean["y"].to_numpy(), rcond=None)[0]
    got = {r.term: r.value for r in regression.ols_coefficients(spark, d).collect()}
    assert [got["intercept"], got["x1"], got["x2"], got["x3"]] == pytest.approx(list(beta), rel=1e-6, abs=1e-8)
    resid = clean["y"].to_numpy() - x @ beta
    flags = {r.obs_id: r.Outlier for r in regression.regression_outliers(spark, d).collect()}
    want = dict(zip(clean["obs_id"], (np.abs(resid) > 3 * resid.std()).astype(int)))
    assert flags == want


def test_mlp_logits_match_numpy(spark, sf):
    d = os.path.join(sf, "odd")
    layers = inference.layer_table(spark, d).filter("model_id = 101").orderBy("layer", "unit").collect()
    by = {}
    for r in layers:
        by.setdefault(r.layer, []).append(r)
    got = {r.row_id: r.logits for r in inference.mlp_logits(spark, d).collect()}
    for r in inference.feature_rows(spark, d).collect():
        f = r.features
        ok = f is not None and len(f) == 128 and all(v is not None and not math.isnan(v) for v in f)
        if not ok:
            assert got[r.row_id] is None
            continue
        h = np.array(f, dtype=np.float64)
        for layer in sorted(by):
            w = np.array([u.weights for u in by[layer]])
            b = np.array([u.bias for u in by[layer]])
            h = w @ h + b
            if by[layer][0].activation == "relu":
                h = np.maximum(h, 0)
        assert got[r.row_id] == pytest.approx(list(h), rel=1e-5, abs=1e-5)


def _flock_dir(spark, tmp_path, rows):
    spark.createDataFrame(rows, FLOCK_FRAMES).write.parquet(f"{tmp_path}/flock_frames.parquet")
    return str(tmp_path)


def test_flock_boundaries(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2026, 6, 1)
    v = [1.0, 0.0, 0.0]
    # Made-up snapshot: birds 1 and 2 coincide, bird 3 sits exactly at the radius from
    # bird 1, bird 4 is far away, a repeated row, a short and a NaN position; a second
    # snapshot holds one bird and no leader.
    rows = [
        (1, 0, 0, [0.0, 0.0, 0.0], v, t),
        (1, 0, 1, [50.0, 0.0, 0.0], v, t),
        (1, 0, 2, [50.0, 0.0, 0.0], v, t),
        (1, 0, 3, [60.0, 0.0, 0.0], None, t),
        (1, 0, 3, [60.0, 0.0, 0.0], None, t),
        (1, 0, 4, [500.0, 0.0, 0.0], v, t),
        (1, 0, 5, [1.0, 2.0], v, t),
        (1, 0, 6, [float("nan"), 0.0, 0.0], v, t),
        (1, 1, 7, [3.0, 3.0, 3.0], v, t),
    ]
    d = _flock_dir(spark, tmp_path, rows)
    pairs = {(r.bird_id, r.other_id) for r in flock.radius_neighbor_pairs(spark, d).collect()}
    assert pairs == set()
    near = {r.bird_id: r for r in flock.nearest_other_bird(spark, d).collect()}
    assert (near[1].nearest_id, near[1].distance) == (2, 0.0)
    assert (near[2].nearest_id, near[2].distance) == (1, 0.0)
    assert (near[3].nearest_id, near[3].distance) == (1, 10.0)
    assert near[4].nearest_id == 3 and near[4].isolated
    assert near[4].pull_x == pytest.approx((60.0 - 500.0) * 440.0**2)
    assert near[7].nearest_id is None and near[7].pull_x is None
    counts = {r.bird_id: r.neighbors for r in flock.neighbor_counts(spark, d).collect()}
    assert counts == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 7: 0}
    lead = {r.bird_id for r in flock.leader_direction(spark, d).collect()}
    assert lead == {1, 2, 3, 4}
    step = {r.bird_id for r in flock.flock_update_step(spark, d).collect()}
    assert step == {1, 2, 4, 7}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_stays_native(spark, sf):
    plan = _plan(corpus.word_count_top20(spark, os.path.join(sf, "sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_radius_join_is_an_equi_join(spark, sf):
    plan = _plan(flock.radius_neighbor_pairs(spark, os.path.join(sf, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
