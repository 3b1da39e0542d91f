"""Word pairs of books against a plain walk through their lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from cormorant.plans import corpus
from cormorant.sources.tables import BOOK_LINES


def test_bigrams_split_each_line_once(spark, tmp_path):
    # Made-up books: repeated rows, a null, an empty and a blank line, stop words only, one word only, and far line numbers.
    books = {
        1: {1: "Red fox, red fox", 2: None, 3: "the and of", 4: "runs", 5: "", 9000: "red fox sleeps", 9001: " \t", 20000: "red"},
        2: {1: "fox", 2: "Don't   stop"},
        3: {7: "alone"},
    }
    words = {1: "red fox red fox runs red fox sleeps red", 2: "fox dont stop", 3: "alone"}
    t = dt.datetime(2026, 6, 1)
    rows = [(100_000 * b + n, b, f"{b}.txt", n, text, t) for b, lines in books.items() for n, text in lines.items()]
    spark.createDataFrame(rows + rows[::2], BOOK_LINES).write.parquet(f"{tmp_path}/book_lines.parquet")

    found = corpus.per_book_bigram_counts(spark, str(tmp_path))
    want = Counter((b, f"{x} {y}") for b, text in words.items() for x, y in zip(text.split(), text.split()[1:]))
    assert {(r.book_id, r.bigram): r["count"] for r in found.collect()} == want
    assert "regexp" not in found._jdf.queryExecution().optimizedPlan().toString()
