"""Deduplication, frequency tables, ordering and ranking.

Ranking helpers never put a whole group through one window partition: a rank inside
a group is computed per bucket of the ordering key and shifted by the sizes of the
earlier buckets, so a group holding a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose repeated keys are whole-row copies.

    Planned as a hash aggregate on the key with a map-side partial step, so copies
    that sit in the same input split collapse before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def count_by(df: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    """Occurrences per key (partial and final hash aggregate)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(df: DataFrame, term: str, count: str = "count") -> DataFrame:
    """Descending count, then ascending term; Spark compares strings by UTF-8 bytes,
    which is code-point order."""
    return df.orderBy(F.col(count).desc(), F.col(term).asc())


def top_k(df: DataFrame, term: str, k: int, count: str = "count") -> DataFrame:
    """First ``k`` rows of ``sort_by_count``; planned as a map-side top-k
    (TakeOrderedAndProject), so only k rows per task reach the final merge."""
    return sort_by_count(df, term, count).limit(k)


def first_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, with their one-based ``rank``.

    The limit is part of the meaning; Spark plans it as a top-n per task, then one
    small sort of at most n rows.
    """
    cut = df.orderBy(F.col(key).asc()).limit(n)
    return cut.withColumn("rank", F.row_number().over(Window.orderBy(F.col(key).asc())).cast("int"))


def bucketed_rank(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "seq",
) -> DataFrame:
    """One-based ``row_number`` within ``group`` in ``order``, without a per-group window.

    ``bucket`` must be non-decreasing along ``order`` within a group (for example the
    leading order key divided by a constant). Rows are numbered inside each
    (group, bucket) window, and each bucket is shifted by the row count of the earlier
    buckets of its group, found from a small per-bucket table. Only that table, with one
    row per bucket, is windowed per group.
    """
    group = list(group)
    tagged = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(*order)
    ranked = tagged.withColumn("_local", F.row_number().over(in_bucket))
    sizes = tagged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        ranked.join(offsets, [*group, "_bucket"])
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )
