"""Columns with the names that operators use inside, repeated ids, and texts that a plain sum over bytes cannot tell apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cormorant.llm.near_duplicates import near_duplicates
from cormorant.llm.personal_data import mask_personal_data
from cormorant.llm.rolling import RangeHash
from cormorant.llm.vector_index import build_index, nearest, usable


def test_masking_keeps_every_column(spark):
    docs = spark.createDataFrame([(1, "write to jo@example.org", 2, 3, 4)], "doc_id long, text string, _merged int, _personal_data int, _Personal_Data_email int")
    assert [tuple(r) for r in mask_personal_data(docs).collect()] == [(1, "write to <EMAIL>", 2, 3, 4)]


def test_pipeline_stages_keep_every_column_and_take_empty_tables(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    clash = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(["_quality", "_passages", "ids", "decoded", "n_tokens"])])
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, clash, sf0001)
        own = [column + "_" * (name == "encoding" and not column.startswith("_")) for column in clash.columns[-5:]]
        assert {tuple(r) for r in found.select(own).collect()} == {(0, 1, 2, 3, 4)}, name
        assert stage(spark, clash.where("doc_id < 0"), sf0001).collect() == []


def test_repeated_ids_fill_one_place(spark):
    rows = [(i, [1.0, i / 10]) for i in range(9)] + [(1, [1.0, 0.1])] * 7
    own = usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = nearest(build_index(own), own.where("id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_regular_words_stay_apart(spark):
    order = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[bit ^ flip] for bit in order) for flip in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs, words=3, percent=85).collect()} == {0, 1}


def test_equal_ranges_have_equal_hashes():
    data = np.frombuffer(b"some words, some other words, some words again" * 3, np.uint8)
    hashes = RangeHash(data)
    for size in (1, 7, 8, 9, 30, len(data), len(data) + 1):
        starts = np.arange(max(len(data) - size + 1, 0))
        found = hashes.windows(size)
        assert (found == hashes.ranges(starts, starts + size)).all()
        texts = [data[s : s + size].tobytes() for s in starts]
        assert len(set(found.tolist())) == len(set(texts)) == len(set(zip(texts, found.tolist())))
