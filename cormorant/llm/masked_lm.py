"""Masked language model: a window network predicts every word from its neighbours on both sides.

Words are lower-cased runs without white space. Every word that occurs LEAST_COUNT times has a token of its own, so the
vocabulary grows with the corpus. A rarer word has the token of its last two bytes, and its other bytes are predicted
one by one, from the end to the start. So every word has its own probability, also one that training never saw.

The tokens are the leaves of a binary tree in which frequent ones lie near the root. Each node of the tree is a
logistic unit over the hidden layer, so a probability costs one short path instead of the whole vocabulary. Each
partition follows the gradient on its own texts. Spark sums what the partitions learnt, and the next round starts there.

A document's score is its pseudo-likelihood: the sum of the log-probabilities of its words, each given its true
neighbours. Null and empty texts have no words, a sum of 0 and no mean. Each row is scored by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.rolling import RangeHash, lower_ascii, text_blocks, word_bounds

#: Occurrences from which on a word has its own token.
LEAST_COUNT = 50
#: Rounds of training. Each text is learnt from in one of them.
ROUNDS = 4
#: Smaller corpora are gone through repeatedly, until so many words were seen.
LEAST_EXAMPLES = 4_000_000
_MOST_SWEEPS = 200
_HIDDEN = 24
_BATCH = 8192
_RATE = 0.1
#: Rows of a table that travel together.
_ROWS = 2048
#: Takes the place of a byte before the start of a word.
_STOP = 256
_LEFT, _RIGHT, _NODES = range(3)


@dataclass
class Words:
    """Words of one block: row, bounds, and a key whose lowest 16 bits are the last two bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    keys: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    low = lower_ascii(data)
    starts, ends, owner = word_bounds(low, offsets)
    endings = low[ends - 1].astype(np.int64)
    endings += np.where(ends - starts > 1, low[ends - 2].astype(np.int64) << 8, 0)
    keys = RangeHash(low).ranges(starts, ends).view(np.int64)
    return Words(low, starts, ends, owner, keys & ~0xFFFF | endings)


def _steps(data: np.ndarray) -> np.ndarray:
    """Code of each byte given the one behind it."""
    return data[1:].astype(np.int64) * (_STOP + 1) + data[:-1]


def count_tokens(docs: DataFrame, text: str = "text") -> pa.Table:
    """Frequent words and the endings of all others, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [find_words(data, offsets).keys for _, _, data, offsets in text_blocks(batch.column(0))]
            found, counts = np.unique(np.concatenate([*parts, np.zeros(0, np.int64)]), return_counts=True)
            yield pa.record_batch({"word": pa.array(found), "n": pa.array(counts)})

    words = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    token = F.when(F.col("n") >= LEAST_COUNT, F.col("word")).otherwise(F.col("word").bitwiseAND(0xFFFF))
    return words.groupBy(token.alias("token")).agg(F.sum("n").alias("n")).toArrow()


def token_tree(counts: np.ndarray) -> np.ndarray:
    """Both children of every node. Node m parts the tokens below m from the others; the root is the first child of 0."""
    mass = np.concatenate([[0], np.cumsum(counts)])
    children = np.zeros((len(counts), 2), dtype=np.int32)
    low, high, parent, side = np.array([[0], [len(counts)], [0], [0]])
    while (inner := high - low > 1).any():
        low, high, parent, side = low[inner], high[inner], parent[inner], side[inner]
        middle = np.clip(np.searchsorted(mass, (mass[low] + mass[high]) / 2), low + 1, high - 1)
        children[parent, side] = middle
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        parent, side = np.tile(middle, 2), np.repeat([0, 1], len(middle))
    return children


@dataclass
class WindowNetwork:
    """Adds the vectors of both neighbours in a hidden layer and predicts the token between them.

    ``counts`` belong to ``keys``. One more token stands for endings that training never saw, and one for the edge of a text.
    """

    keys: np.ndarray
    counts: np.ndarray
    tables: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        order = np.lexsort((self.keys, -self.counts))
        self.children = token_tree(np.append(self.counts[order], 1))
        self.unseen, self.edge = len(order), len(order) + 1
        tokens = np.empty(len(order), dtype=np.int64)
        tokens[order] = np.arange(len(order))
        by_key = np.argsort(self.keys)
        self.keys, self.tokens = self.keys[by_key], tokens[by_key]
        ending = (self.keys >= 0) & (self.keys <= 0xFFFF)
        self.endings = np.full(0x10000, self.unseen)
        self.endings[self.keys[ending]] = self.tokens[ending]
        self.tables = np.zeros((3, self.edge + 1, _HIDDEN), dtype=np.float32)
        self.tables[:_NODES] = np.random.default_rng(7).normal(0, 0.3, self.tables[:_NODES].shape)
        #: Sum of the squared gradients of each row, which shortens its steps.
        self.learnt = np.zeros(self.tables.shape[:2], dtype=np.float32)
        self.spelling = np.zeros((_STOP, _STOP + 1))

    def examples(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Left neighbour, right neighbour and token of every word, and which words are spelt."""
        tokens, spelt = self.endings[words.keys & 0xFFFF], np.ones(len(words.keys), dtype=bool)
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, words.keys), len(self.keys) - 1)
            spelt = self.keys[place] != words.keys
            tokens = np.where(spelt, tokens, self.tokens[place])
        left, right = np.full(len(tokens), self.edge), np.full(len(tokens), self.edge)
        same = words.owner[1:] == words.owner[:-1]
        left[1:][same] = tokens[:-1][same]
        right[:-1][same] = tokens[1:][same]
        return left, right, tokens, spelt

    def _learn(self, table: int, rows: np.ndarray, errors: np.ndarray) -> None:
        """Follow the gradient, given the errors of rows that lie side by side if they are equal."""
        starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        rows, gradient = rows[starts], np.add.reduceat(errors, starts)
        learnt = self.learnt[table].take(rows) + np.einsum("ij,ij->i", gradient, gradient) / _HIDDEN
        self.learnt[table][rows] = learnt
        gradient *= (_RATE / np.sqrt(learnt + 1e-12))[:, None]
        self.tables[table][rows] = self.tables[table].take(rows, 0) + gradient

    def predict(self, left: np.ndarray, right: np.ndarray, tokens: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log-probability of every token between its neighbours. Tokens ascend, so that each node's lie side by side."""
        hidden = np.tanh(self.tables[_LEFT].take(left, 0) + self.tables[_RIGHT].take(right, 0))
        hidden[:, 0] = 1
        found, back = np.zeros(len(tokens), dtype=np.float32), np.zeros_like(hidden)
        nodes, first = np.full(len(tokens), self.children[0, 0]), 0
        while (inside := nodes > 0).any():
            # Frequent tokens come first and have short paths, so nearly all that are done lie in front.
            done = int(inside.argmax())
            first, nodes, inside = first + done, nodes[done:], inside[done:]
            inner, outer = hidden[first:], self.tables[_NODES].take(nodes, 0)
            above = tokens[first:] >= nodes
            sign = np.where(above, np.float32(1), np.float32(-1))
            odds = np.exp(np.clip(-sign * np.einsum("ij,ij->i", inner, outer), -60, 60))
            found[first:] -= np.log1p(odds) * inside
            if learn:
                error = (sign * inside * odds / (1 + odds))[:, None]
                outer *= error
                back[first:] += outer
                self._learn(_NODES, nodes, error * inner)
            nodes = self.children.ravel().take(2 * nodes + above) * inside
        if learn:
            back *= 1 - hidden**2
            for table, rows in ((_LEFT, left), (_RIGHT, right)):
                order = np.argsort(rows)
                self._learn(table, rows[order], back.take(order, 0))
        return found

    def count_spelling(self, words: Words, spelt: np.ndarray) -> None:
        """Count the bytes in front of the endings of spelt words."""
        starts, ends = words.starts[spelt], words.ends[spelt] - 2
        long = ends >= starts
        edges = np.zeros(len(words.data) + 1, dtype=np.int8)
        edges[starts[long]] += 1
        edges[ends[long]] -= 1
        steps = _steps(words.data)[np.cumsum(edges[: max(len(words.data) - 1, 0)], dtype=np.int8) > 0]
        stops = words.data[starts[long]].astype(np.int64) * (_STOP + 1) + _STOP
        self.spelling += np.bincount(np.concatenate([steps, stops]), minlength=self.spelling.size).reshape(self.spelling.shape)

    def spell(self, words: Words, spelt: np.ndarray) -> np.ndarray:
        """Log-probability of what stands in front of each word's ending, 0 for words with their own token."""
        smooth = self.spelling + 0.1
        logs = np.log(smooth / smooth.sum(1, keepdims=True)).ravel()
        sums = np.concatenate([[0], np.cumsum(logs[_steps(words.data)])])
        ends = words.ends - 2
        stops = logs[words.data[words.starts].astype(np.int64) * (_STOP + 1) + _STOP]
        return np.where(spelt & (ends >= words.starts), sums[ends] - sums[words.starts] + stops, 0)

    def score(self, words: Words) -> np.ndarray:
        """Log-probability of every word."""
        left, right, tokens, spelt = self.examples(words)
        found, order = self.spell(words, spelt), np.argsort(tokens)
        for first in range(0, len(order), _BATCH):
            some = order[first : first + _BATCH]
            found[some] += self.predict(left[some], right[some], tokens[some])
        return found

    def fit(self, blocks: Iterator[Words], sweeps: int) -> None:
        """Learn from blocks of words, ``sweeps`` times from each."""
        rng = np.random.default_rng(3)

        def examples() -> Iterator[np.ndarray]:
            for words in blocks:
                *found, spelt = self.examples(words)
                self.count_spelling(words, spelt)
                yield np.stack(found)

        known = examples() if sweeps == 1 else [np.concatenate([np.zeros((3, 0), np.int64), *examples()], axis=1)] * sweeps
        for found in known:
            order = rng.permutation(found.shape[1])
            for first in range(0, len(order), _BATCH):
                some = order[first : first + _BATCH]
                self.predict(*found[:, some[np.argsort(found[2, some])]], learn=True)


def train_network(docs: DataFrame, text: str = "text") -> WindowNetwork:
    """Train on all texts of the corpus."""
    context = docs.sparkSession.sparkContext
    counted = count_tokens(docs, text)
    network = WindowNetwork(counted["token"].to_numpy(), counted["n"].to_numpy())
    total = int(network.counts.sum())
    sweeps = min(-(-LEAST_EXAMPLES // max(total, 1)), _MOST_SWEEPS)
    texts = docs.select(text).coalesce(context.defaultParallelism)
    for number in range(ROUNDS if total else 0):
        learn_round(texts, network, number, sweeps)
    return network


def learn_round(texts: DataFrame, network: WindowNetwork, number: int, sweeps: int) -> None:
    """Let every partition learn from its share of the round and add up what they learnt.

    Each row of a table moves by the mean of its moves, weighted by how much each partition learnt about it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(network)
    width = _HIDDEN + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = WindowNetwork.__new__(WindowNetwork)
        own.__dict__ |= start.__dict__ | {"tables": start.tables.copy(), "learnt": start.learnt.copy(), "spelling": np.zeros_like(start.spelling)}

        def blocks() -> Iterator[Words]:
            seen = 0
            for batch in batches:
                rows = np.arange((number - seen) % ROUNDS, len(batch), ROUNDS)
                seen += len(batch)
                for _, _, data, offsets in text_blocks(batch.column(0).take(pa.array(rows))):
                    yield find_words(data, offsets)

        own.fit(blocks(), sweeps)
        # One part at a time, since whole tables of moves would take as much memory again as the network.
        tables, old_tables = own.tables.reshape(-1, _HIDDEN), start.tables.reshape(-1, _HIDDEN)
        learnt, old_learnt = own.learnt.reshape(-1), start.learnt.reshape(-1)
        for first in range(0, len(tables), _ROWS):
            part = slice(first, first + _ROWS)
            weight = (learnt[part] - old_learnt[part])[:, None]
            if weight.any():
                moves = np.concatenate([(tables[part] - old_tables[part]) * weight, weight], axis=1)
                yield pa.record_batch({"part": pa.array([first]), "moves": pa.array([moves.tobytes()], pa.binary())})
        yield pa.record_batch({"part": pa.array([-1]), "moves": pa.array([own.spelling.astype(np.float32).tobytes()], pa.binary())})

    def add(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(moves.as_buffer(), dtype=np.float32).astype(float) for moves in table["moves"])
        return pa.table({"part": [key[0].as_py()], "moves": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "part long, moves binary"
    learnt = texts.mapInArrow(learn, schema).groupBy("part").applyInArrow(add, schema).toArrow()
    tables, sums = network.tables.reshape(-1, _HIDDEN), network.learnt.reshape(-1)
    for part, moves in zip(learnt["part"].to_pylist(), learnt["moves"], strict=True):
        values = np.frombuffer(moves.as_buffer(), dtype=np.float32)
        if part < 0:
            network.spelling += values.reshape(network.spelling.shape)
            continue
        values = values.reshape(-1, width)
        tables[part : part + len(values)] += values[:, :-1] / np.maximum(values[:, -1:], 1e-30)
        sums[part : part + len(values)] += values[:, -1]
    shared.destroy()


def with_pseudo_likelihood(docs: DataFrame, network: WindowNetwork, text: str = "text", into: str = "likelihood") -> DataFrame:
    """Add struct<words, log_likelihood> of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<words:long,log_likelihood:double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            for first, end, data, offsets in text_blocks(texts):
                found = find_words(data, offsets)
                words.append(np.bincount(found.owner, minlength=end - first))
                sums.append(np.bincount(found.owner, shared.value.score(found), minlength=end - first).astype(float))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(words)), pa.array(np.concatenate(sums))], ["words", "log_likelihood"]
            )

    return docs.withColumn(into, score(F.col(text)))


def likelihood_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document, in total and per word, under a network trained on all of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_pseudo_likelihood(docs, train_network(docs))
    words, total = F.col("likelihood.words"), F.col("likelihood.log_likelihood")
    return found.select(
        "doc_id", words.alias("n_words"), total.alias("log_likelihood"), F.when(words > 0, total / words).alias("mean_log_likelihood")
    )
