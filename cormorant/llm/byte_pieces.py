"""Byte-level byte-pair encoding with Spark's higher-order functions, and decoding by joining the pieces' bytes.

Spark splits each text by a pattern and packs texts into blocks with their distinct words. For each distinct word a
fold over its byte array merges, step by step, the adjacent pair with the lowest rank, wherever it occurs. The ranks
lie in literal arrays inside the query plan. Decoding looks the pieces up in a literal array and joins their bytes.

Null and empty texts have no ids and decode to no bytes. Special tokens have no meaning here: their strings are plain
text. Any row gets its own result, also where keys repeat or are null.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.word_blocks import join_ids, pack_words

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file: contractions, letters, digits, other signs, white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file: a base64 piece and its rank on each line. By default RANKS_FILE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """The rank of every pair of pieces that merges, as one literal.

    The pair (a, b) lies at ``shift[a] + b``: ``owner`` holds a there and ``rank`` the rank of the merged piece. The
    shifts are chosen so that no two pairs meet. ``single`` has the rank of each byte.
    """
    pairs = defaultdict(dict)
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                pairs[left][right] = rank
    n, random = max(ranks.values()) + 1, np.random.default_rng(0)
    room = 4 * sum(map(len, pairs.values())) + 1
    owner, rank_at, shift = np.full(room + n, -1), np.zeros(room + n, np.int64), np.zeros(n, np.int64)
    for left, row in sorted(pairs.items(), key=lambda pair: -len(pair[1])):
        rights, at = np.fromiter(row, np.int64), 0
        while (owner[rights + at] >= 0).any():
            at = int(random.integers(room))
        owner[rights + at], rank_at[rights + at], shift[left] = left, np.fromiter(row.values(), np.int64), at
    arrays = {
        "owner": [int(a) if a >= 0 else None for a in owner],
        "rank": [int(r) if a >= 0 else None for a, r in zip(owner, rank_at)],
        "shift": shift.tolist(),
        "single": [ranks[bytes([byte])] for byte in range(256)],
    }
    return F.from_json(F.lit(json.dumps(arrays)), ", ".join(f"{name} array<int>" for name in arrays))


def _merge_word(word: Column, known: Column) -> Column:
    """Fold ranked merges over one byte array."""

    def with_ranks(ids: Column) -> Column:
        def rank(left: Column, place: Column) -> Column:
            at = F.get(known["shift"], left) + F.get(ids, place + 1)
            return F.when(F.get(known["owner"], at) == left, F.get(known["rank"], at))

        return _let(F.transform(ids, rank), lambda r: F.struct(ids.alias("ids"), r.alias("ranks"), F.array_min(r).alias("best")))

    def merge_marked(now: Column) -> Column:
        """Replace the left id of each best pair and drop the right one."""

        def new_id(old: Column, place: Column) -> Column:
            taken = (place > 0) & (F.get(now["ranks"], place - 1) == now["best"])
            return F.when(F.get(now["ranks"], place) == now["best"], now["best"]).when(taken, None).otherwise(old)

        return F.filter(F.transform(now["ids"], new_id), lambda x: x.isNotNull())

    def merge_equal(now: Column, twice: Column) -> Column:
        """The same for a pair of equal ids, which can overlap itself: replacing text takes such pairs from the left."""
        spaced = lambda x: F.concat(F.lit(" "), x.cast("string"), F.lit(" "))
        text = spaced(F.array_join(now["ids"].cast("array<string>"), "  "))
        return F.split(F.trim(F.replace(text, F.concat(spaced(twice), spaced(twice)), spaced(now["best"]))), "  ").cast("array<int>")

    def step(now: Column, _: Column) -> Column:
        place = F.array_position(now["ranks"], now["best"]).cast("int")
        left = lambda at: F.get(now["ids"], at - 1)
        merged = _let(place, lambda at: F.when(left(at) == left(at + 1), merge_equal(now, left(at))).otherwise(merge_marked(now)))
        return F.when(now["best"].isNull(), now).otherwise(_let(merged, with_ranks))

    singles = F.transform(word, lambda byte: F.get(known["single"], byte.cast("int").bitwiseAND(255)))
    most_merges = F.sequence(F.lit(1), F.greatest(F.size(word) - 1, F.lit(1)))
    return F.aggregate(most_merges, _let(singles, with_ranks), step, lambda now: now["ids"])


def encode(texts: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode texts. Returns the key, ``ids``, and ``packed``: the ids as little-endian 32-bit integers."""
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(f"(?U){WORD_PATTERN}"), F.lit(0))
    blocks = pack_words(texts, key, words)
    encoded = _let(_rank_map(ranks), lambda known: F.transform("words", lambda word: _merge_word(word, known)))
    return join_ids(blocks.select("keys", "sizes", "places", encoded.alias("ids")), key)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = base64.b64encode(piece).decode()
    # As strings, because Spark joins arrays of these only. The bytes stay as they are.
    known = F.from_json(F.lit(json.dumps(pieces)), "array<binary>").cast("array<string>")
    return encoded.withColumn(into, F.array_join(F.transform(ids, lambda i: F.get(known, i)), "").cast("binary"))


def byte_encoded_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its packed ids and of the bytes decoded from them."""
    docs, ranks = spark.read.parquet(f"{tables_dir}/documents.parquet"), read_ranks(ranks_path)
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
