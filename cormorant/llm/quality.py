"""Quality classifier: a factorisation machine over hashed words and structure statistics of a text.

A document is a sparse vector of hashed lower-case words (of unit length) and a few statistics of its bytes and
words. The machine scores it with a bias, linear weights and low-rank interactions of all pairs of features, in
time linear in the features through the identity

    sum over pairs <v_i, v_j> x_i x_j = 1/2 sum over factors ((sum v_i x_i)^2 - sum (v_i x_i)^2).

Null and empty texts are scored by their statistics alone. Each row is scored by itself, so repeated rows, null ids
and further columns are allowed. Without labelled rows the score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.rolling import RangeHash, lower_ascii, text_blocks, word_bounds

WORD_BUCKETS = 1 << 13
FACTORS = 6
#: Labelled documents that train the machine, at most.
TRAINING_DOCUMENTS = 8_000
_EPOCHS = 12
_BATCH = 128
_STEP = 0.05

_UPPER, _LOWER, _DIGIT, _LINE, _MARK, _PLAIN = range(6)
_CLASSES = np.full(256, _LOWER)
_CLASSES[:128] = _MARK
_CLASSES[32] = _PLAIN
_CLASSES[[9, 10, 11, 12, 13]] = _LINE
_CLASSES[48:58] = _DIGIT
_CLASSES[65:91] = _UPPER
_CLASSES[97:123] = _LOWER
#: Shares of byte classes, then size, word length, repeated neighbours, distinct words, words with marks.
STATISTICS = 6 + 6


@dataclass
class Features:
    """Sparse word features of consecutive rows (bounds, buckets, values) and their dense statistics."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    statistics: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        """The chosen rows, in the given order."""
        sizes = np.diff(self.bounds)[rows]
        bounds = np.cumsum([0, *sizes])
        entries = np.arange(bounds[-1]) + np.repeat(self.bounds[rows] - bounds[:-1], sizes)
        return Features(bounds, self.buckets[entries], self.values[entries], self.statistics[rows])


def text_features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Features of the rows of one block of text."""
    rows = len(offsets) - 1
    sizes = np.diff(offsets)
    row_of = np.repeat(np.arange(rows), sizes)
    classes = np.bincount(row_of * 6 + _CLASSES[data], minlength=6 * rows).reshape(rows, 6)
    low = lower_ascii(data)
    starts, ends, owner = word_bounds(low, offsets)
    hashes = RangeHash(low).ranges(starts, ends)
    words = np.bincount(owner, minlength=rows)
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    marks = _CLASSES[low[ends - 1]] == _MARK
    doubled = marks.copy()
    doubled[ends - starts < 2] = False
    doubled &= _CLASSES[low[np.maximum(ends - 2, 0)]] == _MARK
    keys, counts = np.unique(owner * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    key_rows = keys // WORD_BUCKETS
    lengths = np.sqrt(np.bincount(key_rows, counts.astype(float) ** 2, minlength=rows))
    distinct = np.bincount(key_rows, minlength=rows)
    some = np.maximum(words, 1)
    statistics = np.column_stack(
        [
            classes / np.maximum(sizes, 1)[:, None],
            np.log1p(sizes),
            np.bincount(owner, ends - starts, minlength=rows) / some / 10,
            np.bincount(owner[1:], same, minlength=rows) / some,
            distinct / some,
            np.bincount(owner, marks, minlength=rows) / some,
            np.bincount(owner, doubled, minlength=rows) / some,
        ]
    )
    return Features(
        np.searchsorted(key_rows, np.arange(rows + 1)),
        (keys % WORD_BUCKETS).astype(np.int32),
        (counts / lengths[key_rows]).astype(np.float32),
        statistics,
    )


class FactorisationMachine:
    """Weights and factors of the hashed words, followed by those of the statistics."""

    def __init__(self, seed: int = 3) -> None:
        size = WORD_BUCKETS + STATISTICS
        self.bias = 0.0
        self.weights = np.zeros(size)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS))
        self.mean, self.scale = np.zeros(STATISTICS), np.ones(STATISTICS)

    def _rows(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, feature and value of every entry, with the statistics standardised."""
        rows = len(f.statistics)
        dense = np.clip((f.statistics - self.mean) / self.scale, -5, 5) / np.sqrt(STATISTICS)
        return (
            np.concatenate([np.repeat(np.arange(rows), np.diff(f.bounds)), np.repeat(np.arange(rows), STATISTICS)]),
            np.concatenate([f.buckets, np.tile(np.arange(STATISTICS) + WORD_BUCKETS, rows)]),
            np.concatenate([f.values, dense.ravel()]),
        )

    def _forward(self, rows: np.ndarray, which: np.ndarray, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        total = self.bias + np.bincount(rows, self.weights[which] * x, minlength=n)
        sums = np.empty((n, FACTORS))
        for k in range(FACTORS):
            parts = self.factors[which, k] * x
            sums[:, k] = np.bincount(rows, parts, minlength=n)
            total += 0.5 * (sums[:, k] ** 2 - np.bincount(rows, parts**2, minlength=n))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), sums

    def score(self, f: Features) -> np.ndarray:
        """Probability of label 1 for each row."""
        return self._forward(*self._rows(f), len(f.statistics))[0]

    def fit(self, documents: Features, labels: np.ndarray, seed: int = 4) -> None:
        """Minimise the logistic loss, both classes weighted alike, by adaptive gradient steps."""
        self.mean, self.scale = documents.statistics.mean(0), documents.statistics.std(0) + 1e-3
        share = np.clip(labels.mean(), 0.02, 0.98)
        weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        past_w, past_v, past_b = np.full(len(self.weights), 1e-6), np.full(self.factors.shape, 1e-6), 1e-6
        rng = np.random.default_rng(seed)
        for _ in range(_EPOCHS):
            order = rng.permutation(len(labels))
            for first in range(0, len(order), _BATCH):
                batch = order[first : first + _BATCH]
                rows, which, x = self._rows(documents.take(batch))
                score, sums = self._forward(rows, which, x, len(batch))
                error = (score - labels[batch]) * weights[batch] / len(batch)
                used, place = np.unique(which, return_inverse=True)
                scaled = error[rows] * x
                step = np.bincount(place, scaled) + 1e-5 * self.weights[used]
                past_w[used] += step**2
                self.weights[used] -= _STEP * step / np.sqrt(past_w[used])
                for k in range(FACTORS):
                    v = self.factors[which, k]
                    step = np.bincount(place, scaled * (sums[rows, k] - v * x)) + 1e-5 * self.factors[used, k]
                    past_v[used, k] += step**2
                    self.factors[used, k] -= _STEP * step / np.sqrt(past_v[used, k])
                past_b += error.sum() ** 2
                self.bias -= _STEP * error.sum() / np.sqrt(past_b)


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", most: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """Fit a machine to labelled documents (columns doc_id and quality, 0 or 1).

    At most ``most`` labels are used, chosen by a hash of their id; their documents are found by a broadcast join.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most)
    )
    labelled = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                f = text_features(data, offsets)
                bounds = pa.array(f.bounds, pa.int32())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(first, end - first),
                        "quality": batch["quality"].slice(first, end - first),
                        "buckets": pa.ListArray.from_arrays(bounds, pa.array(f.buckets)),
                        "values": pa.ListArray.from_arrays(bounds, pa.array(f.values)),
                        "statistics": pa.array(list(f.statistics), pa.list_(pa.float64())),
                    }
                )

    kind = dict(docs.dtypes)["doc_id"]
    found = labelled.select("doc_id", "quality", "text").mapInArrow(
        features, f"doc_id {kind}, quality int, buckets array<int>, values array<float>, statistics array<double>"
    )
    machine = FactorisationMachine()
    rows = found.toArrow()
    order = pc.sort_indices(rows["doc_id"]).to_numpy()
    labels = rows["quality"].to_numpy()[order]
    if len(np.unique(labels)) == 2:
        buckets, values, statistics = (rows[name].combine_chunks() for name in ("buckets", "values", "statistics"))
        documents = Features(
            buckets.offsets.to_numpy(),
            buckets.flatten().to_numpy(),
            values.flatten().to_numpy(),
            statistics.flatten().to_numpy().reshape(len(labels), -1),
        )
        machine.fit(documents.take(order), labels)
    else:
        machine.factors[:] = 0
    return machine


def with_quality(docs: DataFrame, machine: FactorisationMachine, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = [shared.value.score(text_features(data, offsets)) for _, _, data, offsets in text_blocks(texts)]
        return pa.array(np.concatenate([*blocks, np.zeros(0)]))

    return docs.withColumn(into, score(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """The third of all ids whose labels never train a model."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, learnt from labels outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return with_quality(docs, train_quality(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
