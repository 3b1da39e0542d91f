"""Neighbour searches against plain comparisons of all points."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cormorant.operators import spatial

COLUMNS = "flock long, id long, x double, y double, z double"


def made_up_points() -> list[tuple]:
    """Two flocks around the origin, some points at exactly the search distance or at one place, far ones and a lone one."""
    rng = random.Random(5)
    places = [tuple(rng.gauss(0, 9) for _ in range(3)) for _ in range(120)]
    places += [(100.0, 0.0, 0.0), (103.0, 4.0, 0.0), (103.0, 4.0, 0.0), (95.0, 0.0, 0.0), (-4000.0, 9.0, 0.1), (0.0, -700.0, 5.0)]
    return [(i % 2, i, *p) for i, p in enumerate(places)] + [(2, 0, 1.0, 1.0, 1.0)]


def distances(rows: list[tuple]) -> dict[tuple, float]:
    return {(p[0], p[1], q[1]): math.dist(p[2:], q[2:]) for p in rows for q in rows if p[0] == q[0]}


def test_candidates_are_the_points_within_reach(spark):
    rows = made_up_points()
    points = spark.createDataFrame(rows, COLUMNS)
    got = [(r.flock, r.id, r.other_id) for r in spatial.candidate_pairs(points, points, ["flock"], "id", F.lit(5.0)).collect()]
    assert sorted(got) == sorted(pair for pair, d in distances(rows).items() if d <= 5.0)


def test_all_neighbours_of_a_point_are_found_by_one_task(spark):
    rows = made_up_points()
    points = spark.createDataFrame(rows, COLUMNS)
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        found = spatial.radius_pairs(points, ["flock"], "id", 10.0).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = {pair: d for pair, d in distances(rows).items() if pair[1] != pair[2] and 0 < d < 10}
    assert {(r.flock, r.id, r.other_id): r.distance for r in found} == pytest.approx(want)
    assert len(found) == len(want)
    assert len({(r.flock, r.id, r.task) for r in found}) == len({(r.flock, r.id) for r in found})
    assert len({r.task for r in found}) > 1


@pytest.mark.parametrize("few_points", [0, 5_000])
def test_nearest_point_with_stragglers(spark, monkeypatch, few_points):
    monkeypatch.setattr(spatial, "FEW_POINTS", few_points)
    rows = made_up_points()
    apart = distances(rows)
    want = {p[:2]: min(((apart[p[0], p[1], q[1]], q[1]) for q in rows if q[0] == p[0] and q[1] != p[1]), default=(None, None)) for p in rows}
    got = spatial.nearest_other(spark.createDataFrame(rows, COLUMNS), ["flock"], "id").collect()
    assert len(got) == len(rows)
    for r in got:
        distance, nearest = want[r.flock, r.id]
        assert r.nearest_id == nearest
        assert r.distance == (None if distance is None else pytest.approx(distance))
