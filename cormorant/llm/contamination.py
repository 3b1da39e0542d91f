"""Benchmark contamination: texts that hold a passage of a benchmark item, exactly or with few edits.

Any PASSAGE_BYTES in a row are a passage of an item; a shorter item is one passage. A text is contaminated by an item if
it holds one of its passages with at most one edit in ten. Case is ignored and any ASCII white space counts as a space.

By the q-gram lemma such a passage shares a minimum number of q-grams with the text, on neighbouring diagonals.
Shared q-grams are therefore counted in overlapping bands of diagonals. Only passages that reach the minimum within a band
are verified, by alignment within the band. Benchmarks are broadcast in blocks of bounded size, and each block is released
before the next one is sent.

Items below EDITED_BYTES must stand in the text unchanged. Those shorter than a q-gram stand in nearly every text, so they
only match texts that hold nothing else. Null and empty texts and items match nothing. Items that share a text are reported
each under their own id, repeated rows of one item once, and repeated texts once per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.rolling import RangeHash, lower_ascii, text_blocks
from cormorant.session import cut_lineage

PASSAGE_BYTES = 96
#: Shorter items must be found without an edit.
EDITED_BYTES = 40
EDIT_SHARE = 0.1
GRAM = 8
#: Diagonals in a band; bands overlap by half, which is more than the edits of a passage can shift it.
BAND = 20
#: Bytes of benchmark text that are broadcast at once.
BENCHMARK_BLOCK_BYTES = 4_000_000
#: Passages aligned at once.
_ALIGNED = 2048
_SLOTS = 1 << 20


def normalised(data: np.ndarray) -> np.ndarray:
    """Lower-case bytes with every white-space byte a space."""
    low = lower_ascii(data)
    return np.where((low >= 9) & (low <= 13), np.uint8(32), low)


@dataclass
class Benchmark:
    """Normalised items and an index from each q-gram to its places in them."""

    ids: np.ndarray
    texts: list[np.ndarray]

    def __post_init__(self) -> None:
        hashes = [RangeHash(text).windows(GRAM) for text in self.texts]
        grams = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, int)])[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.slots = np.zeros(_SLOTS, dtype=bool)
        self.slots[(self.grams % np.uint64(_SLOTS)).astype(np.int64)] = True
        self.longest = max((len(text) for text in self.texts), default=0)
        self.least = np.array([least_shared(min(len(text), PASSAGE_BYTES)) for text in self.texts], dtype=np.int64)
        self.tiny = {}
        for number, text in enumerate(self.texts):
            if 0 < len(text) < GRAM:
                self.tiny.setdefault(text.tobytes(), []).append(number)


def edit_budget(size: int) -> int:
    """Edits that a passage of ``size`` bytes may have."""
    return int(size * EDIT_SHARE) if size >= EDITED_BYTES else 0


def least_shared(size: int) -> int:
    """Q-grams that a passage of ``size`` bytes still shares with a text after all edits of its budget."""
    return max(size + 1 - GRAM * (1 + edit_budget(size)), 1)


def passage_edits(item: np.ndarray, text: np.ndarray, diagonal: int, places: np.ndarray) -> int | None:
    """Fewest edits of a passage of the item found in the text, starting near a diagonal; None if beyond the budget.

    The diagonal is a place in the text minus the place in the item. Starts up to BAND later count as near. ``places`` are
    those of the shared q-grams in the item, ascending. Only passages that hold enough of them are aligned.
    """
    size = min(len(item), PASSAGE_BYTES)
    budget, inner = edit_budget(size), size - GRAM
    starts = np.arange(max(int(places[0]) - inner, 0), min(int(places[-1]), len(item) - size) + 1)
    shared = np.searchsorted(places, starts + inner, side="right") - np.searchsorted(places, starts)
    whole = starts[shared == inner + 1]
    if len(whole):
        low = max(diagonal + int(whole[0]), 0)
        if item[whole[0] : whole[0] + size].tobytes() in text[low : low + size + BAND].tobytes():
            return 0
    starts = starts[shared >= least_shared(size)]
    width = BAND + 2 * budget + 1
    steps = np.arange(width)
    best = budget + 1
    for first in range(0, len(starts), _ALIGNED):
        some = starts[first : first + _ALIGNED]
        base = int(some[0])
        spots = np.arange(base, int(some[-1]) + size + width) + diagonal - budget
        inside = (spots >= 0) & (spots < len(text))
        near = np.where(inside, text[np.clip(spots, 0, len(text) - 1)].astype(np.int16), -1)
        windows = np.lib.stride_tricks.sliding_window_view(near, width)
        costs = np.zeros((len(some), width), dtype=np.int64)
        for i in range(size):
            changed = costs + (windows[some - base + i] != item[some + i][:, None])
            changed[:, :-1] = np.minimum(changed[:, :-1], costs[:, 1:] + 1)
            costs = np.minimum.accumulate(changed - steps, axis=1) + steps
            within = costs.min(axis=1) < best
            some, costs = some[within], costs[within]
            if not len(some):
                break
        else:
            best = int(costs.min())
        if best == 0:
            break
    return best if best <= budget else None


def find_passages(data: np.ndarray, offsets: np.ndarray, benchmark: Benchmark) -> list[tuple[int, int, int]]:
    """Row, item number and edits of every contaminated pair in one block of text."""
    text = normalised(data)
    short = np.flatnonzero(np.diff(offsets) < GRAM) if benchmark.tiny else []
    equal = [(int(row), item, 0) for row in short for item in benchmark.tiny.get(text[offsets[row] : offsets[row + 1]].tobytes(), [])]
    grams = RangeHash(text).windows(GRAM)
    spots = np.flatnonzero(benchmark.slots[(grams % np.uint64(_SLOTS)).astype(np.int64)])
    if not len(spots) or not len(benchmark.grams):
        return equal
    place = np.minimum(np.searchsorted(benchmark.grams, grams[spots]), len(benchmark.grams) - 1)
    row = np.searchsorted(offsets, spots, side="right") - 1
    found = (benchmark.grams[place] == grams[spots]) & (spots + GRAM <= offsets[row + 1])
    spots, place, row = spots[found], place[found], row[found]
    counts = benchmark.count[place]
    ends = np.cumsum(counts)
    hit = np.repeat(benchmark.first[place] - ends + counts, counts) + np.arange(int(counts.sum()))
    item = benchmark.item[hit]
    # Place in the text minus place in the item, moved up so that none is negative.
    diagonal = np.repeat(spots - offsets[row], counts) - benchmark.place[hit] + benchmark.longest
    bands = (len(text) + benchmark.longest) // BAND + 2
    pair = np.repeat(row, counts) * len(benchmark.texts) + item
    pairs = {}
    for shift in (0, BAND // 2):
        by_band = pair * bands + (diagonal + shift) // BAND
        order = np.argsort(by_band)
        keys, begins, shared = np.unique(by_band[order], return_index=True, return_counts=True)
        for k in np.flatnonzero(shared >= benchmark.least[keys // bands % len(benchmark.texts)]):
            which, band = divmod(int(keys[k]), bands)
            if pairs.get(which) == 0:
                continue
            r, i = divmod(which, len(benchmark.texts))
            places = np.unique(benchmark.place[hit[order[begins[k] : begins[k] + shared[k]]]])
            least = benchmark.least[i]
            if len(places) < least or (places[least - 1 :] - places[: len(places) - least + 1]).min() > PASSAGE_BYTES - GRAM:
                continue
            first = band * BAND - shift - benchmark.longest
            edits = passage_edits(benchmark.texts[i], text[offsets[r] : offsets[r + 1]], first, places)
            if edits is not None:
                pairs[which] = min(edits, pairs.get(which, edits))
    return equal + [(*divmod(which, len(benchmark.texts)), edits) for which, edits in pairs.items()]


def benchmark_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[Benchmark]:
    """The benchmark in blocks of about BENCHMARK_BLOCK_BYTES."""
    own = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).where("text != ''").distinct()
    total = own.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // BENCHMARK_BLOCK_BYTES)
    for block in range(blocks):
        rows = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = [normalised(np.frombuffer(row.text.encode(), dtype=np.uint8)) for row in rows]
        yield Benchmark(np.array([-1 if row.item_id is None else row.item_id for row in rows]), texts)


def with_passages(docs: DataFrame, items: DataFrame, text: str = "text", into: str = "passages") -> DataFrame:
    """Add the benchmark items of which each text holds a passage: array<struct<item_id, edits>>. An item without id is -1."""

    def finder(shared) -> callable:
        @F.arrow_udf("array<struct<item_id:long,edits:int>>")
        def find(texts: pa.Array) -> pa.Array:
            found = [
                (first + row, shared.value.ids[item], edits)
                for first, _, data, offsets in text_blocks(texts)
                for row, item, edits in find_passages(data, offsets, shared.value)
            ]
            rows, ids, edits = np.array(sorted(found), dtype=np.int64).reshape(-1, 3).T
            pairs = pa.StructArray.from_arrays([pa.array(ids), pa.array(edits, pa.int32())], ["item_id", "edits"])
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32()), pairs)

        return find

    context, shared = docs.sparkSession.sparkContext, None
    docs = docs.withColumn(into, F.array().cast("array<struct<item_id:bigint,edits:int>>"))
    for benchmark in benchmark_blocks(items):
        if shared is not None:
            docs = cut_lineage(docs)
            shared.destroy()
        shared = context.broadcast(benchmark)
        docs = docs.withColumn(into, F.concat(into, finder(shared)(F.col(text))))
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item that share a passage, with the edits between them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    # An inner explode would first filter by the number of passages, and so search the texts found twice.
    pairs = found.select("doc_id", F.explode_outer("passages").alias("passage")).where("passage is not null")
    return pairs.select("doc_id", "passage.item_id", "passage.edits")
