"""Likely misprints: words that a corpus holds once, with the repeated word that each of them resembles most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.functions.text import letter_tokens
from cormorant.operators.pairs import words_near
from cormorant.operators.relational import count_by
from cormorant.session import cut_lineage
from cormorant.sources.tables import table_path


def suggest_words(counts: DataFrame, distance: int) -> DataFrame:
    """For each word with count 1, the nearest word with a higher count: word, suggestion, edit_distance, suggestion_count.

    Ties go to the more frequent word, then to the first in code point order. Words without one within ``distance`` edits
    have nulls.
    """
    once = counts.where("count = 1").select("word")
    repeated = counts.where("count > 1")
    near = words_near(once.select(F.col("word").alias("text")), repeated.select(F.col("word").alias("text")), distance)
    rated = near.join(repeated.withColumnRenamed("word", "other"), "other")
    best = rated.groupBy(F.col("text").alias("word")).agg(F.min(F.struct("edit_distance", (-F.col("count")).alias("rank"), "other")).alias("best"))
    return once.join(best, "word", "left").select(
        "word", F.col("best.other").alias("suggestion"), "best.edit_distance", (-F.col("best.rank")).alias("suggestion_count")
    )


def spelling_suggestions(spark: SparkSession, tables_dir: str, distance: int = 2) -> DataFrame:
    """Suggestions for every word that all documents together hold once."""
    tokens = spark.read.parquet(table_path(tables_dir, "documents")).select(F.explode(letter_tokens(F.col("text"))).alias("word"))
    return suggest_words(cut_lineage(count_by(tokens, "word")), distance)
