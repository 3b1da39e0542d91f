"""Mined hard negatives equal a plain search over all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cormorant.llm import hard_negatives as mining


def _plain_search(rows, is_anchor, positives=5, negatives=10):
    """rows: {id: (vector, label)} with whole numbers."""
    found = set()
    for anchor, (vector, label) in rows.items():
        if not is_anchor(anchor):
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (v, _) in rows.items() if i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if rows[i][1] == label][:positives]:
            fits = [i for i in ranked if rows[i][1] != label and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            found |= {(anchor, positive, k + 1, i, scores[positive], scores[i]) for k, i in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("largest", [9, 10**8])
def test_equals_plain_search_with_odd_rows(spark, monkeypatch, largest):
    monkeypatch.setattr(mining, "SHARD_ROWS", 150)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(mining, "STEP", 16)
    chosen = random.Random(3)
    rows = {i: ([chosen.randint(-largest // 3, largest) for _ in range(chosen.choice([4, 4, 3]))], chosen.randint(0, 2)) for i in range(400)}
    rows |= {i: ([5, 5, 5, 5], i % 3) for i in range(400, 500)} | {500: ([0, 0, 0, 0], 1), 505: ([], 1), 510: ([1, 1, 1, 1], 9)}
    odd = [(None, [1, 2, 3, 4], 1), (900, None, 1), (905, [1, None], 1), (910, [1, 2, 3, 4], None), (0, *rows[0]), (7, *rows[7])]
    table = spark.createDataFrame([(i, v, k) for i, (v, k) in rows.items()] + odd, "id long, vector array<long>, label int")
    found = mining.hard_negatives(table.withColumn("score", F.lit("clash")), F.col("id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == _plain_search(rows, lambda i: i % 5 == 0)


def test_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    rows = {}
    for r in table:
        if r.label is not None and r.embedding is not None and all(x is not None and abs(x) < float("inf") for x in r.embedding):
            rows[r.vec_id] = [int(x * 256 // 1) for x in r.embedding], (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
    found = mining.embedding_hard_negatives(spark, sf001)
    assert {tuple(r) for r in found.collect()} == _plain_search(rows, lambda i: i % 100 == 0)


def test_no_rows(spark):
    table = spark.createDataFrame([], "id long, vector array<long>, label int")
    assert mining.hard_negatives(table, F.col("id") % 5 == 0).collect() == []
