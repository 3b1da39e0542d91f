"""Alignments equal a plain comparison of all byte ranges, with the first tokenizer run by its own library."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cormorant.llm import token_alignment
from cormorant.llm.token_alignment import align, aligned_documents, link_statistics, read_vocabularies


def _ranges(sizes):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends))


def _plain_alignments(texts):
    """(ids of A, ids of B, groups, links) of each text, comparing every token of A with every one of B."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes = {i: piece for piece, i in read_vocabularies().ranks.items()}
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        b_pieces = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, b_side.id_to_piece(b))]
        if not text or b"".join(b_pieces) != f" {text}".encode():
            yield [], [], "", []
            continue
        a_ranges, b_ranges = _ranges([len(a_bytes[i]) for i in a]), _ranges(list(map(len, b_pieces)))
        links = [(i, j) for i, (s, e) in enumerate(a_ranges) for j, (t, f) in enumerate(b_ranges) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in a_ranges} & {e for _, e in b_ranges}):
            inside = lambda ids, ranges: ",".join(str(i) for i, (s, e) in zip(ids, ranges) if s >= start and e <= end)
            groups.append(f"{inside(a, a_ranges)}|{inside(b, b_ranges)}")
            start = end
        yield a, b, ";".join(groups), [(a[i], b[j]) for i, j in links]


def _plain_statistics(rows):
    found = list(_plain_alignments([text for _, text in rows]))
    counts, highest = Counter(pair for *_, links in found for pair in links), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for (key, _), (a, b, groups, links) in zip(rows, found):
        best = sum(counts[pair] == highest[pair[1]] for pair in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if a else ""
        yield key, len(a), len(b), groups.count("|"), len(links), best, sum(counts[pair] for pair in links), digest


#: Made-up texts: white space, marks that a tokenizer may change, special tokens as text, several scripts.
ODD = [
    None, "", " ", "\n", "  indented text ", "tab\tand \r\n line", "▁ a sign that pieces use for spaces", "<s> and </s> and <|endoftext|>",
    "<0x41> A", "naïve café ﬁ ½ ①", "漢字とかな 😀👍🏽", "\x00\x01", "antidisestablishmentarianism " * 9, "ab" * 300, "same text", "same text",
]


@pytest.mark.parametrize("block_links", [1, token_alignment.BLOCK_LINKS])
def test_statistics_of_odd_texts(spark, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    rows = [(i // 2 if i != 5 else None, text) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_a int")
    found = link_statistics(docs, read_vocabularies()).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(_plain_statistics(rows), key=repr)


def test_groups_hold_equal_bytes(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    expected = {i: (a, b, groups.count("|")) for i, (a, b, groups, _) in enumerate(_plain_alignments(ODD))}
    found = align(docs, read_vocabularies()).collect()
    assert {r.doc_id: (r.a, r.b, len(r.a_ends)) for r in found} == expected


def test_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    short = [tuple(d) for d in docs if len(d.text or "") < 2000]
    docs = spark.createDataFrame(short, "doc_id long, text string")
    assert {tuple(r) for r in link_statistics(docs, read_vocabularies()).collect()} == set(_plain_statistics(short))
    assert aligned_documents(spark, sf0001).columns[-1] == "groups_sha256"


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_statistics(docs, read_vocabularies()).collect() == []
