"""Streams over tables stored as folders, written side tables, and row order across files. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cormorant.functions.text import remove_words
from cormorant.operators.least_squares import fit_ols
from cormorant.operators.network import valid_features
from cormorant.plans import corpus, regression
from cormorant.streaming import jobs


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    for name in ("book_lines", "reg_obs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    streamed = jobs.streaming_word_count(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in streamed} == {tuple(r) for r in corpus.word_frequencies_job(spark, sf0001).collect()}
    flags = jobs.streaming_regression_outliers(spark, str(tmp_path))
    assert flags.count() == regression.regression_outliers(spark, sf0001).count() > 0


def test_stream_of_a_missing_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.streaming_word_count(spark, str(tmp_path))


def test_lines_come_back_in_book_order_from_several_files(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(corpus, "output_path", lambda *_: str(tmp_path / "lines"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(r.book_id, r.line_no, r.line_id) for r in corpus.load_book_lines(spark, sf0001).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "lines").glob("part-*"))) > 1
    assert rows == sorted(rows)


def test_unusable_regression_rows_are_set_aside(spark, monkeypatch, tmp_path):
    rows = [(1, 1.0, 1.0, 1.0, 1.0), (2, None, 1.0, 1.0, 1.0), (3, 1.0, float("nan"), 1.0, None), (3, 1.0, float("nan"), 1.0, None)]
    table = spark.createDataFrame(rows, "obs_id long, x1 double, x2 double, x3 double, y double")
    table.write.parquet(str(tmp_path / "reg_obs.parquet"))
    monkeypatch.setattr(regression, "output_path", lambda *_: str(tmp_path / "checked"))
    checked = {r.obs_id: (r.copies, r.status) for r in regression.validate_reg_obs(spark, str(tmp_path)).collect()}
    assert checked == {1: (1, "ok"), 2: (1, "x1"), 3: (2, "x2,y")}
    aside = spark.read.parquet(str(tmp_path / "checked-quarantine"))
    assert {(r.obs_id, r.x1, r.status) for r in aside.collect()} == {(2, None, "x1"), (3, 1.0, "x2,y")}


def test_infinite_features_are_scored(spark):
    rows = [([1.0, float("inf")],), ([1.0, float("nan")],), ([1.0, None],), ([1.0],), (None,)]
    found = spark.createDataFrame(rows, "f array<double>").select(valid_features(F.col("f"), 2)).collect()
    assert [r[0] for r in found] == [True, False, False, False, False]


def test_features_of_very_different_spread_keep_their_slopes(spark):
    rng = np.random.default_rng(3)
    small, large = rng.normal(size=200) * 1e-6, rng.normal(size=200) * 1e6
    rows = [(float(a), float(b), float(2e6 * a + 3e-6 * b + 1)) for a, b in zip(small, large, strict=True)]
    fit = fit_ols(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y")
    assert np.allclose(fit.coefficients, [2e6, 3e-6], rtol=1e-6)


def test_removed_words_keep_order_and_repeats(spark):
    tokens = F.array(*map(F.lit, ["b", "a", "b", "c"]))
    assert spark.range(1).select(remove_words(tokens, ["a"]), remove_words(tokens, [])).first()[:] == (["b", "b", "c"], ["b", "a", "b", "c"])
