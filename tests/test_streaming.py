"""Streaming jobs stopped and restarted: the table is split into part files, the
stream runs over the first parts, more parts land, and the same job resumes from its
checkpoint. The final state must equal the batch result, with nothing lost or
counted twice, whatever the micro-batch boundaries."""

from __future__ import annotations

import os

import pytest

from cormorant.plans import corpus, flock, inference, regression
from cormorant.sources.tables import read_table
from cormorant.streaming import jobs
from cormorant.streaming.runner import StreamFolders


def _split(spark, src_dir: str, name: str, parts: int, dest: str) -> list[str]:
    """Copy table ``name`` into ``parts`` files named ``name-<i>.parquet`` in stored
    order; returns their paths (not yet in ``dest``)."""
    df = read_table(spark, src_dir, name)
    staged = f"{dest}-staged"
    df.coalesce(1).write.parquet(f"{staged}/all")
    pdf = spark.read.parquet(f"{staged}/all").toPandas()
    os.makedirs(staged, exist_ok=True)
    paths = []
    bounds = [round(i * len(pdf) / parts) for i in range(parts + 1)]
    schema = df.schema
    for i in range(parts):
        chunk = spark.createDataFrame(pdf.iloc[bounds[i] : bounds[i + 1]], schema).coalesce(1)
        out = f"{staged}/p{i}"
        chunk.write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        paths.append(os.path.join(out, part))
    return paths


def _land(paths: list[str], dest: str, name: str, start: int) -> None:
    os.makedirs(dest, exist_ok=True)
    for i, p in enumerate(paths):
        os.link(p, os.path.join(dest, f"{name}-{start + i:04d}.parquet"))


@pytest.fixture(scope="module")
def sf0001() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def _restart(spark, tmp_path, src, name, run, side_tables=()):
    dest = str(tmp_path / "tables")
    paths = _split(spark, src, name, 4, dest)
    os.makedirs(dest, exist_ok=True)
    for side in side_tables:
        os.symlink(os.path.join(src, f"{side}.parquet"), os.path.join(dest, f"{side}.parquet"))
    folders = StreamFolders(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    _land(paths[:2], dest, name, 0)
    run(dest, folders)
    _land(paths[2:], dest, name, 2)
    return run(dest, folders)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_resumes(spark, tmp_path, sf0001):
    got = _restart(spark, tmp_path, sf0001, "book_lines",
                   lambda d, f: jobs.streaming_word_count(spark, d, folders=f))
    assert _rows(got) == _rows(corpus.word_frequencies_job(spark, sf0001))


def test_line_dedup_resumes(spark, tmp_path, sf0001):
    got = _restart(spark, tmp_path, sf0001, "book_lines",
                   lambda d, f: jobs.streaming_line_dedup(spark, d, folders=f))
    want = corpus.lines(spark, sf0001).select(*got.columns)
    assert got.count() == want.count()
    assert _rows(got.select("line_id", "value")) == _rows(want.select("line_id", "value"))


def test_hourly_counts_sum_to_batch(spark, tmp_path, sf0001):
    got = _restart(spark, tmp_path, sf0001, "book_lines",
                   lambda d, f: jobs.hourly_word_counts_stream(spark, d, folders=f))
    total = got.groupBy("word").sum("count").withColumnRenamed("sum(count)", "count")
    assert _rows(total) == _rows(corpus.word_frequencies_job(spark, sf0001))


def test_flock_stats_resume(spark, tmp_path, sf0001):
    got = _restart(spark, tmp_path, sf0001, "flock_frames",
                   lambda d, f: jobs.streaming_flock_frame_stats(spark, d, folders=f))
    want = flock.flock_centroid_per_frame(spark, sf0001)
    g = {(r.run_id, r.frame): r for r in got.collect()}
    w = {(r.run_id, r.frame): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k].birds == w[k].birds
        assert g[k].cx == pytest.approx(w[k].cx, rel=1e-9, abs=1e-9)
        assert (g[k].mean_speed is None) == (w[k].mean_speed is None)


def test_regression_flags_resume(spark, tmp_path, sf0001):
    got = _restart(spark, tmp_path, sf0001, "reg_obs",
                   lambda d, f: jobs.streaming_regression_outliers(spark, d, folders=f))
    want = regression.regression_outliers(spark, sf0001).select("obs_id", "Outlier")
    assert _rows(got) == _rows(want)


def test_mlp_classify_resumes(spark, tmp_path, sf0001):
    got = _restart(spark, tmp_path, sf0001, "feature_rows",
                   lambda d, f: jobs.streaming_mlp_classify(spark, d, folders=f), ("mlp_layers",))
    want = inference.mlp_classify(spark, sf0001)
    assert _rows(got.select("row_id", "prediction")) == _rows(want.select("row_id", "prediction"))


def test_bigrams_of_books_after_restart(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "LINES_PER_STATE", 16)
    run = lambda tables, folders: jobs.streaming_per_book_bigram_counts(spark, tables, folders=folders, files_per_trigger=1)
    got = _restart(spark, tmp_path, sf0001, "book_lines", run)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in corpus.per_book_bigram_counts(spark, sf0001).collect()}
