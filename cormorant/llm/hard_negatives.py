"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

A row's score is its inner product with the anchor. Anchors are dealt into blocks and clustered there. Each cluster
sorts a shard of candidates once by an upper bound of their scores, which follows from the angle between a candidate
and the cluster's centre and the widest angle between the centre and a member. Every member walks this shared list and
stops where the bound shows that nothing better can follow, so the result is exact.

Vectors hold whole numbers. Rows without an id, a label or a vector, or with a null component, take no part. Rows that
repeat an id count once. Missing components of shorter vectors count as zero. Ties go to the smaller id.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cormorant.session import cut_lineage

#: Rows in a shard and anchors in a block, on average.
SHARD_ROWS = 16_384
BLOCK_ANCHORS = 2_048
#: Candidates of the shared list that members look at in one go.
STEP = 512
#: Stands for no limit, and for no candidate.
FAR = 1 << 62


class Found(NamedTuple):
    """The best candidates of each member and window: places of candidates and their scores, where ``filled``."""

    places: np.ndarray
    scores: np.ndarray
    filled: np.ndarray


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths, out = pc.list_value_length(vectors).to_numpy(), np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def cluster_anchors(vectors: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Number the clusters of vectors with similar directions."""
    units, _ = _units(vectors)
    centres = units[:: max(1, math.isqrt(len(units)))]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _units(sums)[0]
    return nearest


def walk_shared_lists(
    anchors: np.ndarray, clusters: np.ndarray, rows: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray, wanted: int
) -> Found:
    """Find each anchor's ``wanted`` best allowed rows with least <= 100 * score <= most, for every window of limits.

    Rows come in the order that decides ties. ``allowed`` has a row for each anchor and a column for each candidate;
    ``least`` and ``most`` have a column for each window.
    """
    n = len(rows)
    (units, norms), (row_units, row_norms) = _units(anchors), _units(rows)
    largest = norms.max(initial=0) * row_norms.max(initial=0)
    kind = np.int64 if largest * max(n, 100) < FAR else object
    exact = np.float64 if largest < 1 << 53 else kind
    left, right = anchors.astype(exact), rows.astype(exact)
    # Score and order in one number: a higher score wins, then an earlier row.
    best = np.full((*least.shape, wanted), -FAR * 2, kind)
    order_key = (n - 1 - np.arange(n)).astype(kind)
    for cluster in np.unique(clusters):
        active = np.flatnonzero(clusters == cluster)
        centre = _units(units[active].sum(0, keepdims=True))[0][0]
        pointed = active[norms[active] > 0]
        widest = np.arccos(np.clip(units[pointed] @ centre, -1, 1)).max(initial=0)
        apart = np.arccos(np.clip(row_units @ centre, -1, 1))
        bound = row_norms * np.cos(np.maximum(apart - widest, 0))
        shared = np.argsort(-bound, kind="stable")
        for first in range(0, n, STEP):
            # A little above the bound, for rounding errors.
            ahead = norms[active] * bound[shared[first]] + 1e-9 * (1 + largest)
            last_scores = best[active, :, -1] // n
            settled = (last_scores > ahead[:, None]) | (least[active] > 100 * ahead[:, None])
            active = active[~settled.all(1)]
            if not len(active):
                break
            part = shared[first : first + STEP]
            scores = (left[active] @ right[part].T).astype(kind)
            keys, fits = scores * n + order_key[part], allowed[np.ix_(active, part)]
            for window in range(least.shape[1]):
                low, high = least[active, window, None], most[active, window, None]
                inside = fits & (100 * scores >= low) & (100 * scores <= high)
                joined = np.concatenate([best[active, window], np.where(inside, keys, -FAR * 2)], axis=1)
                best[active, window] = np.sort(np.partition(joined, -wanted, axis=1)[:, -wanted:], axis=1)[:, ::-1]
    return Found((n - 1 - best % n).astype(np.int64) if n else best, best // max(n, 1), best > -FAR * 2)


def _search(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], same_label: bool, wanted: int) -> DataFrame:
    """The best rows of each shard for every anchor and window: anchor_id, window, id, score.

    ``anchors`` has block, cluster, id, vector, label and windows (an array of least and most).
    """
    blocks, shards = sizes
    id_type = rows.schema["id"].dataType.simpleString()

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        theirs = theirs.sort_by("id")
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (ours, theirs))
        ids, labels = theirs["id"].to_numpy(), theirs["label"].to_numpy()
        own_ids = ours["id"].to_numpy()
        allowed = ((ours["label"].to_numpy()[:, None] == labels) == same_label) & (own_ids[:, None] != ids)
        limits = np.array(ours["windows"].to_pylist(), np.int64).reshape(len(ours), -1, 2)
        found = walk_shared_lists(
            _matrix(ours["vector"], width), ours["cluster"].to_numpy(), _matrix(theirs["vector"], width), allowed, limits[..., 0], limits[..., 1], wanted
        )
        anchor, window, slot = np.nonzero(found.filled)
        places, scores = found.places[anchor, window, slot], found.scores[anchor, window, slot].astype(np.int64)
        return pa.table({"anchor_id": own_ids[anchor], "window": window.astype(np.int32), "id": ids[places], "score": scores})

    def search_filled(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        if len(ours) and len(theirs):
            return search(ours, theirs)
        return pa.table({"anchor_id": theirs["id"][:0], "window": pa.array([], pa.int32()), "id": theirs["id"][:0], "score": pa.array([], pa.int64())})

    everywhere = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    ours = anchors.select("*", everywhere(shards, "shard")).groupBy("block", "shard")
    theirs = rows.select("*", everywhere(blocks, "block")).groupBy("block", "shard")
    return ours.cogroup(theirs).applyInArrow(search_filled, f"anchor_id {id_type}, window int, id {id_type}, score long")


def _first(found: DataFrame, wanted: int) -> DataFrame:
    """Rank the finds of all shards and keep the first ``wanted`` of each anchor and window."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """Mine hard negatives for the anchors among ``rows`` (id, vector as array<bigint>, label).

    An anchor's positives are the best other rows of its label. For each of them, its negatives are the best rows of
    other labels that score between the two percentages of the positive's score. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~F.exists("vector", lambda x: x.isNull()), F.lit(False))
    rows = rows.select("id", "vector", "label", is_anchor.alias("is_anchor")).where(usable).dropDuplicates(["id"])
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    sizes = max(1, math.ceil(n_anchors / BLOCK_ANCHORS)), max(1, math.ceil(n / SHARD_ROWS))

    def with_clusters(block: pa.Table) -> pa.Table:
        width = pc.max(pc.list_value_length(block["vector"])).as_py()
        return block.append_column("cluster", pa.array(cluster_anchors(_matrix(block["vector"], width))))

    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    anchors = rows.where("is_anchor").select("id", "vector", "label", dealt(sizes[0]).alias("block"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    anchors = cut_lineage(anchors.groupBy("block").applyInArrow(with_clusters, f"{kinds}, cluster long"))
    rows = rows.select("id", "vector", "label", dealt(sizes[1]).alias("shard"))

    no_limits = F.array(F.array(F.lit(-FAR), F.lit(FAR)))
    found = _first(_search(anchors.withColumn("windows", no_limits), rows, sizes, True, positives), positives)
    best = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    # Anchors with fewer positives get windows that nothing fits.
    limits = F.transform(
        F.sequence(F.lit(0), F.lit(positives - 1)),
        lambda i: F.array(
            F.coalesce(F.get("positives", i)["score"] * least_percent, F.lit(FAR)),
            F.coalesce(F.get("positives", i)["score"] * most_percent, F.lit(-FAR)),
        ),
    )
    anchors = cut_lineage(anchors.join(best, anchors["id"] == best["anchor_id"]).drop("anchor_id").withColumn("windows", limits))
    mined = _first(_search(anchors.drop("positives"), rows, sizes, False, negatives), negatives)
    positive = F.get("positives", F.col("window"))
    return mined.join(anchors.select(F.col("id").alias("anchor_id"), "positives"), "anchor_id").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, on components in steps of 1/256.

    Every seventh embedding first moves to the next of the ten labels, so that each label has close neighbours elsewhere.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    exact = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform(exact, lambda x: F.floor(x * 256))
    rows = rows.where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"), moved.alias("label"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
