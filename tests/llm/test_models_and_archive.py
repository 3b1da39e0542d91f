"""Learnt operators by held-out accuracy and recall, the web archive by its round trip, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cormorant.llm.quality import quality_per_document, train_quality, with_quality
from cormorant.llm.vector_index import build_index, nearest, usable
from cormorant.llm.web_archive import original_records, read_archive, sha1_base32, write_archive


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    scored = quality_per_document(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (3, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in with_quality(docs, train_quality(docs, labels)).collect()} == {0.5}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0, 2.0]), (None, [1.0] * 8)]
    own = usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    assert own.count() == 601
    found = nearest(build_index(own), own.where("id % 50 = 0 or id = 905")).orderBy("query_id", "rank").toPandas()
    assert not (found.query_id == 905).any()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -9
        hits += len(set(np.lexsort((np.arange(600), -scores))[:5]) & set(found.vec_id[found.query_id == query]))
    assert hits >= 0.9 * 5 * 12
    assert list(found.vec_id[found.query_id == 100]) == [101, 102, 103, 104, 105]


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (5, "http://b", "<p>é</p>"), (3, None, None), (2, "u", ""), (None, "n", "<p>é</p>"), (7, "x\r\ny", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archive(table, str(tmp_path / "archive"))
    archive = read_archive(spark, str(tmp_path / "archive"))
    assert archive.select("address").distinct().count() == spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3
    assert sorted(bytes(r.payload).decode() for r in archive.collect()) == sorted(p[2] or "" for p in pages)
    records = [bytes(r.record) for r in original_records(archive).collect()]
    assert sum(b"WARC-Type: response" in r for r in records) == 3
    response = next(r for r in records if b"<urn:page:5>" in r and b"Type: response" in r)
    assert response.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode()) and b"Content-Length: 9\r\n" in response
    digest = spark.range(1).select(sha1_base32(F.lit(b"abc"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()


def test_damaged_payloads_fail(spark, tmp_path):
    folder = tmp_path / "archive"
    write_archive(spark.createDataFrame([(1, "u", "good")], "page_id long, url string, html string"), str(folder))
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.lit(b"bad"))
    payloads.write.parquet(str(tmp_path / "other/payloads"))
    spark.read.parquet(f"{folder}/headers").write.parquet(str(tmp_path / "other/headers"))
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, str(tmp_path / "other")).collect()


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    before = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns[: len(before.columns)] == before.columns
    kept = result.toPandas()
    assert 0 < len(kept) < before.count()
    assert kept.doc_id.is_unique and not kept.text.str.contains("@mail").any()
    assert (kept.n_chars == kept.text.str.len()).all()


def test_documents_taken_for_bad_ones_go(spark, sf0001, monkeypatch):
    import corpus_pipeline

    monkeypatch.setattr(corpus_pipeline, "train_quality", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "with_quality", lambda docs, machine, into: docs.withColumn(into, F.col("doc_id") / 100))
    docs = spark.createDataFrame([(34,), (40,), (49,), (50,), (90,)], "doc_id long")
    assert {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, sf0001).collect()} == {50, 90}


def test_one_row_of_each_group_stays(spark):
    import corpus_pipeline

    text = " ".join(f"word{i}" for i in range(30))
    rows = [(3, text), (2, text), (2, text), (5, "another text of more than five words"), (None, text), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["2", "5", "7", "None", "None"]


def test_different_texts_with_one_id_are_judged_apart(spark):
    import corpus_pipeline

    copied, clean, other = (" ".join(f"{kind}{i}" for i in range(30)) for kind in ("copied", "clean", "other"))
    rows = [(1, copied), (4, copied), (4, clean), (4, clean), (6, other), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(row) for row in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()}
    assert kept == {(1, copied), (4, clean), (6, other), (6, None)}
