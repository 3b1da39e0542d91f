"""Text, CSV and image files: order, numbers and contents survive, also where Spark cuts a file into many ranges."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from cormorant.functions.text import DEFAULT_STOP_WORDS, TITLE_STOP_WORDS
from cormorant.plans.corpus import text_corpus_report


@pytest.fixture(params=[64, 128 << 20])
def range_bytes(request, spark):
    """Run a test with tiny byte ranges, so that lines and records cross them, and with usual ones."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


#: Made-up prose with empty lines, titles, capitals and words that a line end separates.
TEXTS = {
    "one.txt": "The Countess met Lord Grey.\n\n" + "Snow fell on the old bridge;\nold bridge, old snow!\n" * 9,
    "two.txt": "It's cold\r\nbridge café 42\n  \nqueen of snow",
    "deep/three.txt": "\n".join(random.Random(1).choices(["snow bridge", "bridge", "", "a duke", "river"], k=60)),
    "empty.txt": "",
}


def _write(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_corpus_report_equals_plain_counts(spark, tmp_path, range_bytes):
    counts = {name: Counter() for name in ("words", "content", "bigrams", "bigrams_custom")}
    for text in TEXTS.values():
        counts["words"].update(re.findall("[a-z0-9_]+", text.lower()))
        letters = re.sub(r"[^A-Za-z\s]", "", text).lower().split()
        content = [w for w in letters if w not in DEFAULT_STOP_WORDS]
        custom = [w for w in content if w not in TITLE_STOP_WORDS]
        counts["content"].update(content)
        counts["bigrams"].update(map(" ".join, zip(content, content[1:])))
        counts["bigrams_custom"].update(map(" ".join, zip(custom, custom[1:])))
    expected = set()
    for (name, found), k in zip(counts.items(), (20, 15, 10, 10)):
        ranked = sorted(found.items(), key=lambda item: (-item[1], item[0]))[:k]
        expected |= {(name, rank, term, n) for rank, (term, n) in enumerate(ranked, 1)}
    assert {tuple(r) for r in text_corpus_report(spark, _write(tmp_path, TEXTS)).collect()} == expected


def test_corpus_report_splits_each_line_once(spark, tmp_path):
    plan = text_corpus_report(spark, _write(tmp_path, TEXTS))._jdf.queryExecution().optimizedPlan().toString()
    assert "content#" in plan and "regexp" not in plan


#: Made-up fields with everything that can trip over quotes and byte ranges.
FIELDS = [
    "plain", None, "", "two\nlines", "\n\n", 'say "hi"', '"', '""\n"', "a, b", " edge ", "cr\r\nlf", "long\n" * 40, "x" * 200, "café 😀", "\r", "plain",
    "back\\slash", "#1", "ends with quote\"", ",", "null", "\ttab",
]


def _as_field(text: str | None) -> str:
    return "" if text is None else '"' + text.replace('"', '""') + '"' if text == "" or re.search(r'[,"\r\n]|^\s|\s$', text) else text
