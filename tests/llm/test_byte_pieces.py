"""Byte-level encoding equals the tiktoken library, and decoding gives the text back."""

from __future__ import annotations

import hashlib
import random
import struct

import tiktoken
from pyspark.sql import functions as F

from cormorant.llm.byte_pieces import WORD_PATTERN, byte_encoded_documents, decode, encode, read_ranks


def _library():
    return tiktoken.Encoding("plain", pat_str=WORD_PATTERN, mergeable_ranks=read_ranks(), special_tokens={})


def _odd_texts() -> list[str | None]:
    """Made-up texts: edge cases of splitting and merging, and random strings."""
    chosen = random.Random(5)
    letters = "ab eéЖ漢😀'\n\t  \x1c\x85.12½don't"
    return [
        None, "", " ", "a", "  two  spaces \n\n", "<|endoftext|> is text", "aaaaaaa " + "=" * 999, "l" * 20_001, "I'll we've 'S",
        "mississippi " * 50, "\x00﻿​", "é ㎏ Ⅷ ²", *("".join(chosen.choices(letters, k=80)) for _ in range(200)),
        "".join(chosen.choices("abcdefgh", k=3000)),
    ]


def test_equals_library_and_decodes_back(spark):
    texts, ranks, library = _odd_texts(), read_ranks(), _library()
    rows = [(i // 2 if i % 7 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode(encode(docs, ranks), ranks).collect()
    expected = sorted((str(k), library.encode_ordinary(t or ""), (t or "").encode()) for k, t, _ in rows)
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in found) == expected
    assert all(bytes(r.packed) == struct.pack(f"<{len(r.ids)}I", *r.ids) for r in found)


def test_empty_table(spark):
    ranks = read_ranks()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, ranks), ranks).collect() == []


def test_digests_of_documents(spark, sf0001):
    library = _library()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    expected = set()
    for doc in docs:
        ids = library.encode_ordinary(doc.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.add((doc.doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(doc.text.encode()).hexdigest()))
    assert {tuple(r) for r in byte_encoded_documents(spark, sf0001).collect()} == expected
