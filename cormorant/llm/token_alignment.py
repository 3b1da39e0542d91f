"""Aligns the tokens of two tokenizers: a byte-level one (A) and one of pieces with byte fallback (B).

Both read the same bytes, a space and the text. Each side gets a table from the byte offset where a token ends to the
token's place. The offsets that both tables hold, in order, cut the two lists of ids into groups. Within a
group, tokens whose byte ranges overlap are linked. ``link_statistics`` counts each linked pair of ids over all texts.

Null and empty texts, and texts whose bytes the pieces do not give back, have no tokens. Strings of special tokens are
plain text. Any row gets its own result, also where keys repeat or are null.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.byte_pieces import WORD_PATTERN
from cormorant.session import output_path

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: Links in a block, unless a single text has more. Pairs are counted per block before Spark adds the counts up.
BLOCK_LINKS = 1 << 21


class Vocabularies(NamedTuple):
    """``ranks``: the bytes of A's tokens and their ids. ``model``: B's serialized model."""

    ranks: dict[bytes, int]
    model: bytes


class Alignment(NamedTuple):
    """Ids of both sides, and for each group the number of tokens up to its end."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and all others from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """Read BYTE_VOCABULARY_FILE and PIECE_MODEL_FILE from ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY_FILE), encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    byte_of = _byte_of_character()
    ranks = {bytes(map(byte_of.get, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    with open(os.path.join(folder, PIECE_MODEL_FILE), "rb") as file:
        return Vocabularies(ranks, file.read())


class Aligner:
    """Encodes and aligns single texts."""

    def __init__(self, vocabularies: Vocabularies):
        ranks = vocabularies.ranks
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.model)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # Decimal ids with each mark that can follow them in ``written``.
        self.marked = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_sizes), len(self.b_sizes)))]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> Alignment:
        b = self.b.encode(text) if text else []
        if not b or b"".join(map(self.b_bytes.__getitem__, b)) != f" {text}".encode():
            return Alignment(*(np.zeros(0, np.int64) for _ in range(4)))
        a, b = np.array(self.a.encode_ordinary(f" {text}")), np.array(b)
        a_stops, b_stops = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_places, b_places = np.zeros((2, a_stops[-1] + 1), np.int64)
        a_places[a_stops], b_places[b_stops] = np.arange(1, len(a) + 1), np.arange(1, len(b) + 1)
        common = np.flatnonzero(a_places * b_places)
        return Alignment(a, b, a_places[common], b_places[common])

    def links(self, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """Places of linked tokens. As groups end where both sides do, no link leaves its group."""
        a_stops, b_stops = np.cumsum(self.a_sizes[found.a]), np.cumsum(self.b_sizes[found.b])
        first = np.searchsorted(b_stops, a_stops - self.a_sizes[found.a], "right")
        counts = np.searchsorted(b_stops, a_stops, "left") - first + 1
        before = np.cumsum(counts) - counts
        return np.repeat(np.arange(len(counts)), counts), np.repeat(first - before, counts) + np.arange(counts.sum())

    def written(self, found: Alignment) -> str:
        """Write the groups as ``a1,a2|b1;a3|b2,b3``."""
        a_counts, b_counts = (np.diff(ends, prepend=0) for ends in (found.a_ends, found.b_ends))
        order, kinds = np.zeros(len(found.a) + len(found.b), np.int64), len(self.marked) // 3
        a, b = found.a.copy(), found.b.copy()
        a[found.a_ends - 1] += kinds
        b[found.b_ends - 1] += 2 * kinds
        order[np.arange(len(a)) + np.repeat(found.b_ends - b_counts, a_counts)] = a
        order[np.arange(len(b)) + np.repeat(found.a_ends, b_counts)] = b
        return "".join(map(self.marked.__getitem__, order.tolist()))[:-1]


def align(texts: DataFrame, vocabularies: Vocabularies, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and align texts. Returns the key, the ids ``a`` and ``b``, and the groups' ``a_ends`` and ``b_ends``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabularies)
    texts = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(shared.value)
        for batch in batches:
            for row in range(len(batch)):
                found = aligner.align(batch["text"][row].as_py())
                lists = [pa.array([part.astype(np.int32)], pa.list_(pa.int32())) for part in found]
                yield pa.RecordBatch.from_arrays([batch["key"].slice(row, 1), *lists], [key, *Alignment._fields])

    kinds = ", ".join(f"{name} array<int>" for name in Alignment._fields)
    return texts.mapInArrow(run, f"`{key}` {texts.schema['key'].dataType.simpleString()}, {kinds}")


def _link_blocks(texts: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Align texts (key, text) and pack them into blocks.

    A block has its distinct pairs of ids (B's id in the upper half) with their counts, and a compressed ``payload``: a row
    for each text with its key, its numbers, the digest of its groups and the place of every link's pair among the pairs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, texts_done, pairs = Aligner(shared.value), [], []

        def block(keys: pa.Array) -> pa.RecordBatch:
            coded = pa.array(np.concatenate(pairs)).dictionary_encode()
            counts = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            ends = pa.array(np.cumsum([0, *map(len, pairs)]))
            columns = [keys, *map(pa.array, zip(*texts_done)), pa.LargeListArray.from_arrays(ends, coded.indices)]
            texts_done.clear(), pairs.clear()
            rows = pa.RecordBatch.from_arrays(columns, ["key", "n_a", "n_b", "n_groups", "n_links", "written", "places"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(rows)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (coded.dictionary, pa.array(counts))]
            return pa.RecordBatch.from_arrays([*lists, pa.array([sink.getvalue().to_pybytes()])], ["pairs", "counts", "payload"])

        for batch in batches:
            first, links = 0, 0
            for row in range(len(batch)):
                found = aligner.align(batch["text"][row].as_py())
                a, b = aligner.links(found)
                pairs.append(found.b[b] << 32 | found.a[a])
                digest = hashlib.sha256(aligner.written(found).encode()).hexdigest() if len(found.a) else ""
                texts_done.append((len(found.a), len(found.b), len(found.a_ends), len(a), digest))
                links += len(a)
                if links >= BLOCK_LINKS or row == len(batch) - 1:
                    yield block(batch["key"].slice(first, row + 1 - first))
                    first, links = row + 1, 0

    return texts.mapInArrow(run, "pairs array<long>, counts array<long>, payload binary")


def link_statistics(texts: DataFrame, vocabularies: Vocabularies, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare each text's links with those of all texts.

    Returns the key, n_a, n_b, n_groups, n_links, ``n_best`` (links whose pair is the most frequent of its B id, ties
    included), ``count_sum`` (over links, how often their pair is linked in all texts) and ``groups_sha256``, the digest
    of the groups written as ``a1,a2|b1;a3|b2,b3``, or an empty string without tokens.
    """
    spark = texts.sparkSession
    path = output_path(spark, "token-links")
    blocks = _link_blocks(texts.select(F.col(key).alias("key"), F.col(text).alias("text")), vocabularies)
    # Both tokenizers are slow, so that they run once and the links are read twice. Blocks are large, so that few share a
    # page or a row group, which are read as a whole.
    small = {"parquet.block.size": 1 << 24, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
    blocks.withColumn("block", F.monotonically_increasing_id()).write.options(compression="zstd", **small).parquet(path)
    blocks = spark.read.parquet(path)
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "own"))
    pairs = pairs.select("block", "place", "own.pairs", "own.counts")
    totals = pairs.groupBy("pairs").agg(F.sum("counts").alias("total"))
    highest = totals.groupBy(F.shiftright("pairs", 32).alias("b")).agg(F.max("total").alias("highest"))
    ranked = totals.join(highest, F.shiftright("pairs", 32) == F.col("b")).select("pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    by_block = pairs.join(ranked, "pairs").select(F.col("block").alias("of_block"), "place", "total", "best")

    def add_up(block: pa.Table, found: pa.Table) -> pa.Table:
        """The block's texts with what is found for its pairs. Only one block is held at a time."""
        rows = pa.ipc.open_stream(block["payload"][0].as_py()).read_all().combine_chunks()
        order, links = found["place"].to_numpy(), rows["places"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(rows["n_links"].to_numpy())
        for name, column in (("n_best", "best"), ("count_sum", "total")):
            of_pairs = np.zeros(len(order), np.int64)
            of_pairs[order] = pc.cast(found[column], pa.int64()).to_numpy()
            upto = np.concatenate([[0], np.cumsum(of_pairs[links])])[ends]
            rows = rows.append_column(name, pa.array(np.diff(upto, prepend=0)))
        names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
        return rows.select(["key", *names, "written"]).rename_columns([key, *names, "groups_sha256"])

    key_type = texts.schema[key].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    grouped = blocks.select("block", "payload").groupBy("block").cogroup(by_block.groupBy("of_block"))
    return grouped.applyInArrow(add_up, f"`{key}` {key_type}, {numbers}, groups_sha256 string")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Statistics of every document's links between the two tokenizers in ``tokenizer_dir``."""
    return link_statistics(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_vocabularies(tokenizer_dir))
