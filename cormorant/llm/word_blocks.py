"""Packs texts that were split into words into blocks, so that each distinct word of a block is handled once.

A block is one row: the keys of its texts, the number of words in each, the distinct words as byte arrays, and for
every word of the texts its place among the distinct ones. Once ids stand in place of the distinct words, ``join_ids``
puts the ids of whole texts together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a block, unless a single text has more.
BLOCK_WORDS = 1 << 23
#: Texts whose ids are put together at once.
ROWS_AT_ONCE = 512


def _rows_by_weight(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into runs that weigh at most ``most`` together, or hold one row."""
    ends, first = np.cumsum(weights), 0
    while first < len(weights):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield slice(first, last)
        first = last


def _as_byte_lists(words: pa.Array) -> pa.Array:
    """View binary values as lists of signed bytes."""
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int32)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(data or b"", np.int8)))


def pack_words(texts: DataFrame, key: str, words: Column) -> DataFrame:
    """Pack the texts' keys and words (never null) into blocks: keys, sizes, places, words (array<array<tinyint>>)."""
    texts = texts.select(F.col(key).alias("key"), words.alias("words"))
    key_type = texts.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_sizes = pc.list_value_length(batch["words"]).to_numpy()
            for rows in _rows_by_weight(all_sizes, BLOCK_WORDS):
                part = batch.slice(rows.start, rows.stop - rows.start)
                flat = part["words"].flatten().cast(pa.binary()).dictionary_encode()
                values = [part["key"], pa.array(all_sizes[rows]), flat.indices, _as_byte_lists(flat.dictionary)]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
                yield pa.RecordBatch.from_arrays(lists, ["keys", "sizes", "places", "words"])

    return texts.mapInArrow(pack, f"keys array<{key_type}>, sizes array<int>, places array<int>, words array<array<tinyint>>")


def join_ids(blocks: DataFrame, key: str) -> DataFrame:
    """Give every text of the blocks the ids of its words, in order.

    ``blocks`` has keys, sizes, places and ids (array<array<int>>, one for each distinct word). Returns the key, ``ids``
    and ``packed``: the same ids as little-endian 32-bit integers, the form in which token files store them.
    """
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, sizes, places, ids = (batch[name].slice(row, 1).flatten() for name in ("keys", "sizes", "places", "ids"))
                lengths = pc.list_value_length(ids).to_numpy()
                firsts, pieces = np.cumsum(lengths) - lengths, ids.flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes.to_numpy(), dtype=np.int64)])
                places = places.to_numpy()
                for first in range(0, len(keys), ROWS_AT_ONCE):
                    own_ends = ends[first : first + ROWS_AT_ONCE + 1]
                    own = places[own_ends[0] : own_ends[-1]]
                    counts = lengths[own]
                    stops = np.cumsum(counts, dtype=np.int64)
                    source = np.repeat(firsts[own] - stops + counts, counts) + np.arange(counts.sum())
                    joined = pieces[source].astype("<i4")
                    row_ends = np.concatenate([[0], stops])[own_ends - own_ends[0]].astype(np.int32)
                    found = pa.ListArray.from_arrays(pa.array(row_ends), pa.array(joined))
                    packed = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(row_ends * 4), pa.py_buffer(joined)])
                    yield pa.RecordBatch.from_arrays([keys.slice(first, ROWS_AT_ONCE), found, packed], [key, "ids", "packed"])

    return blocks.select("keys", "sizes", "places", "ids").mapInArrow(join, f"`{key}` {key_type}, ids array<int>, packed binary")
