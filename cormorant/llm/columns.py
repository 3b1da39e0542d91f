"""Column names that do not clash with those of the caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with as many underscores behind it as it takes to differ from every column of ``df``."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def set_aside(df: DataFrame, *names: str) -> DataFrame:
    """Give the columns ``names``, where ``df`` has them, free names, so that new columns can take theirs."""
    for column in df.columns:
        if column.lower() in names:
            df = df.withColumnRenamed(column, free_name(df, column))
    return df
