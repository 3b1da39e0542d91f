"""Benchmark passages in texts against a comparison of every passage with every place of the text."""

import random

import numpy as np
import pytest

from cormorant.llm import contamination
from cormorant.llm.contamination import PASSAGE_BYTES, contaminated_documents, edit_budget, with_passages

LETTERS = "abcdefgh "


def fewest_edits(item: str, text: str) -> int | None:
    """Edits between the text and the passage nearest to it, None if they exceed the budget."""
    item, text = (np.frombuffer(value.lower().encode(), dtype=np.uint8) for value in (item, text))
    if not len(item):
        return None
    size = min(len(item), PASSAGE_BYTES)
    passages = np.lib.stride_tricks.sliding_window_view(item, size)
    steps = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(text) + 1), dtype=int)
    for i in range(size):
        below = costs + 1
        below[:, 1:] = np.minimum(below[:, 1:], costs[:, :-1] + (text != passages[:, i : i + 1]))
        costs = np.minimum.accumulate(below - steps, axis=1) + steps
    edits = int(costs.min())
    return edits if edits <= edit_budget(size) else None


def words(rng: random.Random, size: int) -> str:
    return "".join(rng.choices(LETTERS, k=size))


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def test_passages_equal_a_full_comparison(spark, tmp_path):
    rng = random.Random(4)
    items = [(n, words(rng, size)) for n, size in enumerate([8, 20, 39, 40, 60, 96, 97, 130, 250, 400])] + [(90, ""), (91, None)]
    docs = [(0, ""), (1, None), (2, words(rng, 3000))]
    for _, text in items[:-2] * 12:
        start = rng.randrange(max(len(text) - PASSAGE_BYTES, 0) + 1)
        copy = edited(rng, text[start : start + rng.choice([PASSAGE_BYTES, 105, 140])], rng.randrange(14))
        docs.append((len(docs), words(rng, rng.randrange(60)) + copy.upper() + words(rng, rng.randrange(60))))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items + items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    expected = {(d, i, fewest_edits(item or "", text or "")) for d, text in docs for i, item in items}
    expected = {found for found in expected if found[2] is not None}
    rows = [tuple(row) for row in contaminated_documents(spark, str(tmp_path)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert {edits for *_, edits in rows} == set(range(10))


def test_items_shorter_than_a_gram_match_equal_texts_only(spark):
    docs = spark.createDataFrame([(1, "Yes"), (2, "yes and no"), (3, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "yes"), (8, "YES"), (9, "")], "item_id long, text string")
    found = {row.doc_id: sorted(p.item_id for p in row.passages) for row in with_passages(docs, items).collect()}
    assert found == {1: [7, 8], 2: [], 3: []}


def test_the_end_of_a_very_long_item_is_found(spark):
    rng = random.Random(5)
    item = words(rng, 1_300_000)
    docs = spark.createDataFrame([(1, "so: " + item[-300:]), (2, item[700_001:700_120]), (3, words(rng, 300))], "doc_id long, text string")
    found = with_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {row.doc_id: [tuple(p) for p in row.passages] for row in found} == {1: [(7, 0)], 2: [(7, 0)], 3: []}


@pytest.mark.parametrize("block_bytes", [100, 1000])
def test_blocks_of_the_benchmark_find_the_same(spark, monkeypatch, block_bytes):
    rng = random.Random(6)
    texts = [words(rng, 120) for _ in range(12)]
    docs = spark.createDataFrame([(n, texts[n] + texts[n - 1]) for n in range(12)], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    monkeypatch.setattr(contamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    found = {row.doc_id: {p.item_id for p in row.passages} for row in with_passages(docs, items).collect()}
    assert found == {n: {n, (n - 1) % 12} for n in range(12)}
