"""Near-duplicate texts by bottom-k sketches of word shingles, confirmed on the full shingle sets.

1. Equal shingle sets form one class, represented by its smallest id.
2. A single hash function orders all shingles; the smallest SKETCH of a set are its sketch. A set most of whose
   retained values occur in no other sketch cannot be similar to any other and is done.
3. Shingles that occur in one set only can never be shared. They bound how similar a set can be to any other, which
   settles most of the rest exactly.
4. Inverted lists of the smallest retained values propose pairs. Each set is first compared with the most central set
   of its lists. Only pairs that this leaves in different components are compared further, and long lists of such sets
   in blocks, so a large group of copies is not expanded into all of its pairs.
5. The sketch of the union estimates the similarity of a pair, and the full sets confirm it.

Two similar sets share none of the PROBES smallest values of their union with probability (1 - similarity) ** PROBES,
about 1e-10 at 85 percent.

Null and empty texts, and texts without words, are linked with nothing. Ids identify texts; rows without an id are
never linked. Repeated rows are kept and share their component.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.components import components
from cormorant.llm.rolling import RangeHash, lower_ascii, mix, text_blocks, word_bounds
from cormorant.session import cut_lineage

SKETCH = 32
PROBES = 12
#: Members of an inverted list whose pairs are proposed one by one; longer lists are compared in blocks.
LONG_LIST = 256
BLOCK = 512


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted 63-bit hashes of the distinct shingles of each row; a shorter text is one shingle."""
    low = lower_ascii(data)
    starts, ends, owner = word_bounds(low, offsets)
    hashes = RangeHash(low).ranges(starts, ends)
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    count = max(len(hashes) - words + 1, 0)
    joined = np.zeros(count, dtype=np.uint64)
    for k in range(words):
        joined = mix(joined + hashes[k : k + count] + np.uint64(k + 1))
    sets = []
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - first >= words:
            own = joined[first : end - words + 1]
        else:
            own = np.full(int(end > first), end - first, dtype=np.uint64)
            for value in hashes[first:end]:
                own = mix(own * np.uint64(31) + value)
        sets.append(np.unique(own >> np.uint64(1)).view(np.int64))
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def _sets(docs: DataFrame, words: int, whole: bool) -> DataFrame:
    """Per row (doc_id, text): size, key and sketch of its shingle set, or the whole set."""
    kind = dict(docs.dtypes)["doc_id"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                sets = shingle_sets(data, offsets, words)
                columns = {"doc_id": batch["doc_id"].slice(first, end - first)}
                if whole:
                    columns["shingles"] = _lists(sets)
                else:
                    columns["n_shingles"] = pa.array([len(s) for s in sets], pa.int64())
                    columns["set_key"] = pa.array([md5(s.tobytes()).digest() for s in sets], pa.binary())
                    columns["sketch"] = _lists([s[:SKETCH] for s in sets])
                yield pa.record_batch(columns)

    found = "shingles array<long>" if whole else "n_shingles long, set_key binary, sketch array<long>"
    return docs.mapInArrow(compute, f"doc_id {kind}, {found}")


def _unshared(values: DataFrame) -> DataFrame:
    """Number of values of each set (columns rep, value) that no other set holds."""
    owners = values.groupBy("value").agg(F.min("rep").alias("rep"), F.max("rep").alias("last"))
    return owners.where(F.col("rep") == F.col("last")).groupBy("rep").agg(F.count("*").alias("unshared"))


def _similar(shared: Column, sizes: Column, percent: int) -> Column:
    return 100 * shared >= percent * (sizes - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of similar sets: first by the sketch of their union, then by the sets themselves."""
    for column in ("sketch", "shingles"):
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("rep").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        a, b = F.col(f"{column}_a"), F.col(f"{column}_b")
        if column == "sketch":
            union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
            held = 3 * F.size(F.array_intersect(union, F.array_intersect(a, b))) >= F.size(union)
        else:
            held = _similar(F.size(F.array_intersect(a, b)), F.size(a) + F.size(b), percent)
        pairs = pairs.where(held).select("a", "b")
    return pairs


def _long_list_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of long lists, one for each two components that a pair of blocks connects.

    The members of a list are dealt into blocks of about BLOCK, those of its main component apart from the others. Each
    pair of blocks is compared in one task, also within each block, unless both belong to the main component.
    """
    outside = F.col("component") != F.col("main")
    counts = placed.groupBy("value").agg(
        F.ceil(F.count_if(outside) / BLOCK).cast("int").alias("outer"), F.ceil(F.count_if(~outside) / BLOCK).cast("int").alias("inner")
    )
    place = F.xxhash64("rep")
    every = F.sequence(F.lit(0), F.col("outer") + F.col("inner") - 1)
    dealt = (
        placed.join(counts, "value")
        .withColumn("own", F.when(outside, F.pmod(place, "outer")).otherwise(F.col("outer") + F.pmod(place, "inner")).cast("int"))
        .withColumn("other", F.explode(F.filter(every, lambda block: (block != F.col("own")) & (outside | (block < F.col("outer"))))))
    )
    kind = dict(placed.dtypes)["rep"]

    def compare(rows: pa.Table) -> pa.Table:
        shingles = rows["shingles"].combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        _, element, held = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        common = held[element] > 1
        owner, element = owner[common], (np.cumsum(held > 1) - 1)[element[common]]
        shared = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
        for first in range(0, int((held > 1).sum()), 4096):
            part = (element >= first) & (element < first + 4096)
            table = np.zeros((len(sizes), 4096), dtype=np.float32)
            table[owner[part], element[part] - first] = 1
            shared += table @ table.T
        component = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        linked = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) & (component[:, None] < component)
        a, b = np.nonzero(linked)
        chosen = np.unique(component[a] * len(sizes) + component[b], return_index=True)[1]
        reps = rows["rep"].combine_chunks()
        return pa.table({"a": reps.take(pa.array(a[chosen])), "b": reps.take(pa.array(b[chosen]))})

    return (
        dealt.withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("value", "low", "high", "rep", "component")
        .join(sets.select("rep", "shingles"), "rep")
        .groupBy("value", "low", "high")
        .applyInArrow(compare, f"a {kind}, b {kind}")
    )


def _links(texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between class representatives that connect every component of similar sets."""
    values = classes.select("rep", F.explode("sketch").alias("value"))
    linkable = (
        classes.join(_unshared(values), "rep", "left")
        .where(3 * (F.size("sketch") - F.coalesce("unshared", F.lit(0))) >= F.size("sketch"))
        .select("rep", "n_shingles", "sketch")
    )
    whole = _sets(texts.join(linkable.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), words, True)
    sets = cut_lineage(linkable.join(whole.withColumnRenamed("doc_id", "rep"), "rep"))
    unshared = _unshared(sets.select("rep", F.explode("shingles").alias("value")))
    members = (
        sets.select("rep", "n_shingles", F.slice("sketch", 1, PROBES).alias("probes"))
        .join(unshared, "rep", "left")
        .withColumn("core", F.col("n_shingles") - F.coalesce("unshared", F.lit(0)))
        .where(100 * F.col("core") >= percent * F.col("n_shingles"))
    )
    lists = cut_lineage(
        members.select("rep", "n_shingles", "core", (1 - F.col("core") / F.col("n_shingles")).alias("fringe"), F.explode("probes").alias("value"))
    )

    centres = lists.groupBy("value").agg(F.min(F.struct("fringe", "rep")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    to_centre = (
        lists.join(centres, "value")
        .where(F.col("rep") != F.col("centre.rep"))
        .groupBy("rep", F.col("centre.rep").alias("centre"))
        .agg(F.count("*").alias("n"))
        .groupBy(F.col("rep").alias("a"))
        .agg(F.max_by("centre", F.struct("n", "centre")).alias("b"))
    )
    first = cut_lineage(_confirmed(to_centre, sets, percent))

    placed = lists.join(components(first).withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep")
    )
    main = placed.groupBy("value").agg(
        F.min_by("component", F.struct("fringe", "rep")).alias("main"),
        F.count("*").alias("members"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    open_lists = main.where(F.col("low") != F.col("high")).drop("low", "high")
    placed = cut_lineage(placed.join(open_lists, "value").select("value", "rep", "n_shingles", "core", "component", "main", "members"))
    short = placed.where(F.col("members") <= LONG_LIST)
    apart, rest = short.where(F.col("component") != F.col("main")).alias("x"), short.alias("y")
    possible = _similar(F.least("x.core", "y.core"), F.col("x.n_shingles") + F.col("y.n_shingles"), percent)
    pairs = (
        apart.join(rest, (F.col("x.value") == F.col("y.value")) & (F.col("x.component") != F.col("y.component")) & possible)
        .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b"))
        .distinct()
    )
    long = _long_list_links(placed.where(F.col("members") > LONG_LIST), sets, percent)
    return first.unionByName(_confirmed(pairs, sets, percent)).unionByName(long)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Size of each row's shingle set and the smallest id of its component: doc_id, n_shingles, component_id.

    Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = cut_lineage(_sets(texts, words, False))
    classes = cut_lineage(
        rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    found = components(_links(texts, classes, words, percent)).withColumnRenamed("node", "rep")
    by_set = classes.select("set_key", "rep").join(found, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, over three-word shingles at 85 percent similarity."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, words=3, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
