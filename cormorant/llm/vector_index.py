"""Approximate nearest neighbours over a sharded, robust-pruned directed graph.

Vectors are dealt into shards of bounded size by a hash of their id. Within a shard, greedy searches over the growing
graph propose neighbours for each vector, and relaxed distance pruning keeps a diverse few of them as edges. A query
runs a beam search in every shard; the best candidates of all shards are its neighbours.

Nearness is the cosine, in double precision on the original vectors; ties go to the smaller id. Equal vectors share
one graph node, so repeated vectors neither crowd out others nor get lost. Null, empty and zero vectors, vectors with
null or non-finite components, and rows without an id take no part. A query is never its own neighbour. Vectors are
only compared with others of the same length. Rows that repeat an id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cormorant.session import cut_lineage

#: Vectors in a shard, on average.
SHARD_VECTORS = 8192
#: Queries that search a shard together.
QUERY_BLOCK = 1024
DEGREE = 32
#: Candidates kept by the searches that build the graph, and by those that answer queries.
BUILD_BEAM = 64
BEAM = 160
#: A candidate goes if an edge leads this much closer to it (squared distances).
RELAXATION = 1.4
_BATCH = 1024
_ENTRIES = 12


def beam_search(points: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and similarities of the best nodes found for each query, best first. Unfilled places have similarity -inf.

    ``points`` and ``queries`` have unit length; ``graph`` lists each node's successors, padded with the node itself.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points)), dtype=bool)
    nodes = np.zeros((len(queries), beam), dtype=np.int64)
    near = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    done = np.zeros((len(queries), beam), dtype=bool)
    entries = entries[:beam]
    nodes[:, : len(entries)] = entries
    near[:, : len(entries)] = queries @ points[entries].T
    seen[:, entries] = True
    while True:
        open_near = np.where(done, -np.inf, near)
        best = open_near.argmax(1)
        active = np.flatnonzero(open_near[rows[:, 0], best] > -np.inf)
        if not len(active):
            order = np.argsort(-near, axis=1, kind="stable")
            return np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        done[active, best[active]] = True
        successors = graph[nodes[active, best[active]]]
        similar = np.einsum("qrd,qd->qr", points[successors], queries[active])
        similar[seen[active[:, None], successors]] = -np.inf
        seen[active[:, None], successors] = True
        all_near = np.concatenate([near[active], similar], axis=1)
        keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(all_near, keep, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], successors], axis=1), keep, 1)
        fresh = np.concatenate([done[active], np.isinf(similar)], axis=1)
        done[active] = np.take_along_axis(fresh, keep, 1)


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Choose at most DEGREE diverse successors for each node out of its candidates, nearest first."""
    candidates = np.sort(candidates, axis=1)
    repeated = np.zeros(candidates.shape, dtype=bool)
    repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
    vectors = points[candidates]
    distance = 2 - 2 * np.einsum("qcd,qd->qc", vectors, points[own])
    distance[repeated | (candidates == own[:, None])] = np.inf
    chosen = np.repeat(own[:, None], DEGREE, axis=1)
    rows = np.arange(len(own))
    alive = distance.copy()
    for k in range(DEGREE):
        best = alive.argmin(1)
        some = alive[rows, best] < np.inf
        if not some.any():
            break
        chosen[some, k] = candidates[rows, best][some]
        between = 2 - 2 * np.einsum("qcd,qd->qc", vectors, vectors[rows, best])
        alive[RELAXATION * between <= distance] = np.inf
        alive[rows, best] = np.inf
    return chosen


def build_graph(points: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Successors of every node, and the nodes where searches enter."""
    rng = np.random.default_rng(seed)
    count = len(points)
    order = rng.permutation(count)
    entries = order[:_ENTRIES]
    graph = rng.integers(0, count, (count, DEGREE))
    for first in range(0, count, _BATCH):
        batch = order[first : first + _BATCH]
        found, near = beam_search(points, graph, entries, points[batch], BUILD_BEAM)
        found = np.where(np.isinf(near), batch[:, None], found)
        graph[batch] = robust_prune(points, batch, np.concatenate([found, graph[batch]], axis=1))
        sources, targets = np.repeat(batch, DEGREE), graph[batch].ravel()
        by_target = np.argsort(targets, kind="stable")
        sources, targets = sources[by_target], targets[by_target]
        nodes, begins = np.unique(targets, return_index=True)
        place = np.arange(len(targets)) - np.repeat(begins, np.diff(np.append(begins, len(targets))))
        back = np.repeat(nodes[:, None], DEGREE, axis=1)
        fits = place < DEGREE
        back[np.searchsorted(nodes, targets[fits]), place[fits]] = sources[fits]
        for part in range(0, len(nodes), _BATCH):
            own = nodes[part : part + _BATCH]
            graph[own] = robust_prune(points, own, np.concatenate([graph[own], back[part : part + _BATCH]], axis=1))
    return graph, entries


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the vectors, ids and graph of a shard."""
    rows = rows.sort_values("id")
    vectors = np.array(rows.vector.tolist(), dtype=np.float64)
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    graph, entries = build_graph((distinct / np.linalg.norm(distinct, axis=1, keepdims=True)).astype(np.float32))
    node = node.ravel()
    order = np.argsort(node, kind="stable")
    parts = [distinct, rows.id.to_numpy(np.int64)[order], np.searchsorted(node[order], np.arange(len(distinct) + 1)), graph, entries]
    return pd.DataFrame([[rows.size_class.iloc[0], rows.shard.iloc[0], *(np.ascontiguousarray(p).tobytes() for p in parts)]])


_SHARD = "size_class int, shard int, vectors binary, ids binary, bounds binary, graph binary, entries binary"


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Rows that take part, as (id, vector, size_class). Rows that repeat an id count once."""
    vector = F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & sound & F.exists(vector, lambda x: x != 0))
        .dropDuplicates(["id"])
        .withColumn("size_class", F.size("vector"))
    )


def build_index(rows: DataFrame) -> DataFrame:
    """Index all usable rows: one row per shard, kept in the checkpoint folder."""
    shards = -(-rows.count() // SHARD_VECTORS)
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(max(shards, 1))).cast("int"))
    return cut_lineage(dealt.groupBy("size_class", "shard").applyInPandas(_index_shard, _SHARD))


def _search_shards(k: int) -> callable:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bounds, ids = np.frombuffer(row.bounds, np.int64), np.frombuffer(row.ids, np.int64)
                count = len(bounds) - 1
                vectors = np.frombuffer(row.vectors).reshape(count, -1)
                lengths = np.linalg.norm(vectors, axis=1)
                queries = np.stack([q["vector"] for q in row.queries]).astype(np.float64)
                unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
                nodes, near = beam_search(
                    (vectors / lengths[:, None]).astype(np.float32),
                    np.frombuffer(row.graph, np.int64).reshape(count, -1),
                    np.frombuffer(row.entries, np.int64),
                    unit.astype(np.float32),
                )
                found = []
                for q, own, close, query in zip(row.queries, nodes, near, queries, strict=True):
                    own = own[close > -np.inf]
                    scores = vectors[own] @ query / (lengths[own] * np.linalg.norm(query))
                    hits = [
                        (-score, vec_id)
                        for node, score in zip(own, scores, strict=True)
                        for vec_id in ids[bounds[node] : min(bounds[node] + k + 1, bounds[node + 1])]
                        if vec_id != q["id"]
                    ]
                    found += [(q["id"], vec_id, -score) for score, vec_id in sorted(hits)[:k]]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def nearest(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest indexed vectors of each query: query_id, rank from 1, vec_id, score."""
    blocks = -(-queries.count() // QUERY_BLOCK)
    blocked = (
        queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))))
        .groupBy("size_class", "block")
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    )
    pairs = blocked.join(index, "size_class").repartition(F.col("size_class"), F.col("shard"), F.col("block"))
    found = pairs.mapInPandas(_search_shards(k), "query_id long, vec_id long, score double").distinct()
    by_nearness = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_nearness)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, query_step: int = 50) -> DataFrame:
    """Five nearest neighbours of every embedding whose id is divisible by ``query_step``, among all others."""
    rows = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return nearest(build_index(rows), rows.where(F.col("id") % query_step == 0))
