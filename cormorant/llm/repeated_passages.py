"""Remove passages that repeat anywhere in the corpus, byte for byte.

A byte goes if some string of PASSAGE bytes covers it that also starts at another place, in the same text or in any
other. Strings are judged on the input, overlaps count, and no string crosses the end of a text.

The texts are parsed into phrases at triggers, the places where a rolling hash is smallest among its neighbours. Every
string of PASSAGE bytes holds a trigger, and equal strings hold equal ones, so each belongs to exactly one phrase, the
one of its smallest trigger. The dictionary of distinct phrases then settles nearly the whole corpus:

- all strings of a phrase that occurs twice are repeated;
- all strings of a phrase whose trigger occurs nowhere else are unique;
- only where different phrases share a trigger, their strings are themselves counted.

Counting works on sorted fingerprints. Texts are packed into blocks, each block sends its distinct fingerprints to the
bucket of their value range, and the bucket returns how often each occurs in the corpus. Fingerprints spread evenly and
repeated ones are merged before they are sent, so frequent passages do not gather anywhere.

Null and empty texts lose nothing. Repeated rows repeat each other's passages. Ids only pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.rolling import RangeHash, text_blocks
from cormorant.session import cut_lineage, output_path

#: Length of a repeated string, of a trigger, and the places a trigger is smallest among (a power of two).
PASSAGE = 200
NEIGHBOURS = 128
TRIGGER = PASSAGE - NEIGHBOURS + 1
#: Text in a packed block, and text whose fingerprints share a bucket.
BLOCK_BYTES = 1 << 22
BUCKET_BYTES = 1 << 24


@dataclass
class Parse:
    """Phrases of consecutive texts: first string, number of strings, and fingerprints of trigger and phrase."""

    starts: np.ndarray
    sizes: np.ndarray
    triggers: np.ndarray
    phrases: np.ndarray
    hashes: RangeHash

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """Places of all strings in the chosen phrases."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        return np.repeat(self.starts[chosen] - ends + sizes, sizes) + np.arange(int(sizes.sum()))


def parse(data: np.ndarray, offsets: np.ndarray) -> Parse:
    """Cut texts into phrases. Every string of PASSAGE bytes within a text belongs to one phrase."""
    hashes = RangeHash(data)
    rolling = hashes.windows(TRIGGER)
    smallest = (rolling >> np.uint64(32) << np.uint64(32)) | np.arange(len(rolling), dtype=np.uint64)
    reach = 1
    while reach < NEIGHBOURS and len(smallest):
        smallest = np.minimum(smallest[:-reach], smallest[reach:])
        reach *= 2
    whole = np.arange(len(smallest)) + PASSAGE <= np.repeat(offsets[1:], np.diff(offsets))[: len(smallest)]
    opens = np.ones(len(smallest), dtype=bool)
    opens[1:] = (smallest[1:] != smallest[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(opens & whole)
    breaks = np.append(np.flatnonzero(opens | ~whole), len(smallest))
    ends = breaks[np.searchsorted(breaks, starts, side="right")]
    triggers = rolling[(smallest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return Parse(starts, ends - starts, triggers, hashes.ranges(starts, ends - 1 + PASSAGE), hashes)


def pack_blocks(texts: DataFrame, folder: str) -> DataFrame:
    """Store ids and texts in compressed blocks with stable numbers: block, size, payload."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, _ in text_blocks(batch["text"], BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(batch.slice(first, end - first))
                yield pa.record_batch({"size": pa.array([len(data)]), "payload": pa.array([sink.getvalue().to_pybytes()])})

    packed = texts.mapInArrow(pack, "size long, payload binary").withColumn("block", F.monotonically_increasing_id())
    packed.write.option("compression", "none").parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def _texts(payload: bytes) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in pa.ipc.open_stream(payload):
        for first, end, data, offsets in text_blocks(batch["text"]):
            yield batch.slice(first, end - first), data, offsets


def _sent(kind: int, block: int, values: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Distinct values with their counts, cut by bucket. Nothing is sent without values."""
    if not len(values):
        return
    distinct, counts = np.unique(values, return_counts=True)
    owner = ((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    names, begins = np.unique(owner, return_index=True)
    for name, first, end in zip(names, begins, [*begins[1:], len(distinct)], strict=True):
        yield kind, int(name), block, distinct[first:end].tobytes(), counts[first:end].astype(np.int32).tobytes()


_SENT = ["kind", "bucket", "block", "fingerprints", "counts"]


def _count_bucket(rows: pa.Table) -> pa.Table:
    """Corpus count of every fingerprint a block has sent; negative in the first block that holds it."""
    rows = rows.sort_by("block")
    parts = [np.frombuffer(v, np.uint64) for v in rows["fingerprints"].to_pylist()]
    counts = np.concatenate([np.frombuffer(v, np.int32) for v in rows["counts"].to_pylist()])
    _, firsts, place = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
    totals = np.minimum(np.bincount(place, counts), 2**31 - 1).astype(np.int32)[place]
    totals[firsts] *= -1
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return rows.select(["kind", "bucket", "block"]).append_column("totals", pa.array([t.tobytes() for t in np.split(totals, cuts)], pa.binary()))


def _corpus_counts(blocks: DataFrame, send: Callable[[dict], Iterator[tuple]]) -> DataFrame:
    """Send fingerprints from every block, count them in the corpus and gather each block's answers in order."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = list(send({name: batch[name][i].as_py() for name in batch.schema.names}))
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(_SENT, row, strict=True)) for row in rows], schema=sent)

    sent = pa.schema(zip(_SENT, [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()], strict=True))
    counted = (
        blocks.mapInArrow(emit, "kind int, bucket int, block long, fingerprints binary, counts binary")
        .groupBy("kind", "bucket")
        .applyInArrow(_count_bucket, "kind int, bucket int, block long, totals binary")
    )
    return cut_lineage(counted.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("kind", "bucket", "totals"))).alias("answers")))


def _answered(answers: list[dict] | None, kind: int, values: list[np.ndarray]) -> list[np.ndarray]:
    """Corpus counts of the values sent under a kind, in the shape they were sent from."""
    joined = np.concatenate([*values, np.zeros(0, np.uint64)])
    _, place = np.unique(joined, return_inverse=True)
    totals = [np.frombuffer(a["totals"], np.int32) for a in answers or [] if a["kind"] == kind]
    return np.split(np.concatenate([*totals, np.zeros(0, np.int32)])[place], np.cumsum([len(v) for v in values])[:-1])


@dataclass
class _Judged:
    """A parsed part of a block: which phrases repeat, and which must have their strings counted."""

    batch: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray
    parsed: Parse
    repeated: np.ndarray
    mixed: np.ndarray

    def fingerprints(self) -> np.ndarray:
        places = self.parsed.strings(self.mixed)
        return self.parsed.hashes.ranges(places, places + PASSAGE)


def _judge(row: dict) -> list[_Judged]:
    parts = [(*part, parse(*part[1:])) for part in _texts(row["payload"])]
    phrases = _answered(row["answers"], 0, [p.phrases for *_, p in parts])
    triggers = _answered(row["answers"], 1, [p.triggers for *_, p in parts])
    judged = []
    for (batch, data, offsets, parsed), phrase, trigger in zip(parts, phrases, triggers, strict=True):
        first = np.zeros(len(phrase), dtype=bool)
        first[np.unique(parsed.phrases, return_index=True)[1]] = True
        shared = np.abs(trigger) > np.abs(phrase)
        judged.append(_Judged(batch, data, offsets, parsed, np.abs(phrase) > 1, np.flatnonzero(shared & (phrase < 0) & first)))
    return judged


def _without_repeats(part: _Judged, counts: np.ndarray) -> pa.RecordBatch:
    size = len(part.data)
    places = np.concatenate([part.parsed.strings(np.flatnonzero(part.repeated)), part.parsed.strings(part.mixed)[np.abs(counts) > 1]])
    depth = np.cumsum(np.bincount(places, minlength=size + 1)[: size + 1] - np.bincount(places + PASSAGE, minlength=size + 1)[: size + 1])
    gone = depth[:size] > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    edges = part.offsets[:-1][part.offsets[:-1] < size]
    opens[edges] = gone[edges]
    removed, spans = (np.concatenate([[0], np.cumsum(mask)])[part.offsets] for mask in (gone, opens))
    kept = part.data[~gone].tobytes()
    cuts = part.offsets - removed
    return pa.record_batch(
        {
            "id": part.batch["id"],
            "n_bytes": pa.array(np.diff(part.offsets)),
            "n_removed": pa.array(np.diff(removed)),
            "n_spans": pa.array(np.diff(spans)),
            "kept": pa.array([kept[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
        }
    )


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining bytes."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = pack_blocks(texts, output_path(spark, "text-blocks"))
    buckets = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // BUCKET_BYTES + 8

    def phrases(row: dict) -> Iterator[tuple]:
        parsed = [parse(data, offsets) for _, data, offsets in _texts(row["payload"])]
        if parsed:
            yield from _sent(0, row["block"], np.concatenate([p.phrases for p in parsed]), buckets)
            yield from _sent(1, row["block"], np.concatenate([p.triggers for p in parsed]), buckets)

    def strings(row: dict) -> Iterator[tuple]:
        found = [part.fingerprints() for part in _judge(row)]
        if found:
            yield from _sent(2, row["block"], np.concatenate(found), buckets)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                parts = _judge(row)
                counts = _answered(row["strings"], 2, [part.fingerprints() for part in parts])
                for part, own in zip(parts, counts, strict=True):
                    yield _without_repeats(part, own)

    dictionary = _corpus_counts(blocks, phrases)
    judged = blocks.join(dictionary, "block", "left")
    counted = _corpus_counts(judged, strings).withColumnRenamed("answers", "strings")
    kind = dict(texts.dtypes)["id"]
    return judged.join(counted, "block", "left").mapInArrow(finish, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are gone."""
    found = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
