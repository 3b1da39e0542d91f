"""Bounded-memory frequency summaries.

``frequent_items`` keeps a Misra-Gries summary of at most ``capacity`` counters per
task. Each Arrow batch is counted, merged into the task's summary, and the summary is
pruned by subtracting its (capacity+1)-th largest counter. Summaries of all tasks are
then added up with one small aggregation (at most capacity rows per task are shuffled).
Every estimate is an undercount by at most N / (capacity + 1), where N is the number of
items, so a capacity of 4,000 keeps the error under 0.025% of N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summary_fn(item: str, capacity: int):
    def summarise(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[item].dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({item: summary.index.astype(str), "approx_count": summary.to_numpy()})

    return summarise


def frequent_items(items: DataFrame, item: str, capacity: int = 4000) -> DataFrame:
    """Estimated counts of the frequent values of column ``item``: ``item, approx_count``.

    Returns every value still tracked after merging; callers take the top rows.
    """
    schema = T.StructType(
        [T.StructField(item, T.StringType()), T.StructField("approx_count", T.LongType())]
    )
    partial = items.select(item).mapInPandas(_summary_fn(item, capacity), schema)
    return partial.groupBy(item).agg(F.sum("approx_count").alias("approx_count"))
