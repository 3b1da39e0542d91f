"""Corpus statistics over raw text lines: tokens, word and bigram frequencies.

Input is the ``book_lines`` table: one row per loaded line, where a re-delivered
line repeats the whole row under the same ``line_id``. Every job first collapses
copies by ``line_id`` (one shuffle of the raw rows), then tokenizes inside the task
and aggregates with map-side partial counts, so hot words such as "the" never load
one reducer.

Two tokenizers are in use (see ``cormorant.functions.text``): word tokens for the
word-count jobs and letter tokens minus stop words ("content tokens") for the
content-word and bigram jobs. Bigrams pair each content token with the next one of
its book, across line ends, built by ``cormorant.operators.sequence`` so that no book
is ever sequenced in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cormorant.functions.text import (
    TITLE_STOP_WORDS,
    content_tokens,
    is_blank,
    letter_tokens,
    remove_words,
    word_tokens,
)
from cormorant.operators.relational import count_by, distinct_by_key, sort_by_count, top_k
from cormorant.operators.sequence import bigram_text, inline_pairs, successor_pairs
from cormorant.operators.sketches import frequent_items
from cormorant.session import cut_lineage, output_path
from cormorant.sources.files import read_text_lines
from cormorant.sources.tables import read_table

LINE_KEYS = ("line_id", "book_id", "line_no")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``line_id``; copies are identical, so any copy will do."""
    return distinct_by_key(raw, ["line_id"])


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_lines(read_table(spark, tables_dir, "book_lines"))


# ---------------------------------------------------------------- token tables


def tokenized(lines_df: DataFrame, kind: str = "word", extra: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, book_id, line_no, tokens`` with the tokenizer named by ``kind``:
    ``word``, ``letter`` or ``content`` (letter tokens minus stop words and ``extra``)."""
    value = F.col("value")
    if kind == "word":
        tokens = word_tokens(value)
    elif kind == "letter":
        tokens = letter_tokens(value)
    elif kind == "content":
        tokens = content_tokens(value, extra)
    else:
        raise ValueError(f"unknown tokenizer {kind!r}")
    return lines_df.select(*LINE_KEYS, tokens.alias("tokens"))


def word_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into its ordered word tokens."""
    return tokenized(lines(spark, tables_dir), "word")


def letter_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into lower-case letter-only tokens."""
    return tokenized(lines(spark, tables_dir), "letter")


def content_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, its content words after default stop-word removal."""
    return tokenized(lines(spark, tables_dir), "content")


def content_tokens_custom_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, content words without the default stop words and the twelve titles."""
    return tokenized(lines(spark, tables_dir), "content", TITLE_STOP_WORDS)


# ---------------------------------------------------------------- word counts


def exploded(tokens_df: DataFrame, *keep: str) -> DataFrame:
    return tokens_df.select(*keep, F.explode("tokens").alias("word"))


def word_frequencies(lines_df: DataFrame, kind: str = "word", extra: tuple[str, ...] = ()) -> DataFrame:
    """``word, count`` over all lines, sorted by count descending, then word."""
    words = exploded(tokenized(lines_df, kind, extra))
    return sort_by_count(count_by(words, "word"), "word")


def write_sorted(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def read_back_sorted(spark: SparkSession, path: str, term: str) -> DataFrame:
    return sort_by_count(spark.read.parquet(path), term)


def word_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full word-token frequency table, written to the shared output folder and read back."""
    path = output_path(spark, "word_frequencies")
    write_sorted(word_frequencies(lines(spark, tables_dir)), path)
    return read_back_sorted(spark, path, "word")


def word_count_top20(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent word tokens."""
    words = exploded(tokenized(lines(spark, tables_dir), "word"))
    return top_k(count_by(words, "word"), "word", k)


def content_word_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full content-word frequency table, written and read back."""
    path = output_path(spark, "content_word_frequencies")
    write_sorted(word_frequencies(lines(spark, tables_dir), "content"), path)
    return read_back_sorted(spark, path, "word")


def content_word_count_top15(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent content words."""
    words = exploded(tokenized(lines(spark, tables_dir), "content"))
    return top_k(count_by(words, "word"), "word", k)


def per_book_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book_id, word, count``: word-token frequencies for each book separately."""
    words = exploded(tokenized(lines(spark, tables_dir), "word"), "book_id")
    return count_by(words, ["book_id", "word"])


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct word tokens and of token occurrences."""
    per_word = count_by(exploded(tokenized(lines(spark, tables_dir), "word")), "word")
    return per_word.agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_tokens"),
    )


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct word tokens (relative standard deviation
    ``rsd``), with the exact number of occurrences; one pass, no shuffle of words."""
    words = exploded(tokenized(lines(spark, tables_dir), "word"))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("approx_distinct_words"),
        F.count("word").cast("long").alias("total_tokens"),
    )


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20, capacity: int = 4000) -> DataFrame:
    """Approximate ``k`` most frequent word tokens from bounded per-task summaries."""
    words = exploded(tokenized(lines(spark, tables_dir), "word"))
    return top_k(frequent_items(words, "word", capacity), "word", k, "approx_count")


def book_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: rows delivered, distinct lines, null lines, blank lines and word tokens.

    Flags and token counts are computed from each raw row inside its task, so the
    shuffles that collapse copies and sum per book move a few numbers per row and
    never the text.
    """
    raw = read_table(spark, tables_dir, "book_lines")
    per_row = raw.select(
        "book_id",
        "line_id",
        F.col("value").isNull().cast("long").alias("is_null"),
        F.coalesce(is_blank(F.col("value")), F.lit(False)).cast("long").alias("is_blank"),
        F.size(word_tokens(F.col("value"))).cast("long").alias("n_tokens"),
    )
    per_line = per_row.groupBy("book_id", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("is_null").alias("is_null"),
        F.first("is_blank").alias("is_blank"),
        F.first("n_tokens").alias("n_tokens"),
    )
    return per_line.groupBy("book_id").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("is_null").cast("long").alias("null_lines"),
        F.sum("is_blank").cast("long").alias("blank_lines"),
        F.sum("n_tokens").cast("long").alias("tokens"),
    )


# ---------------------------------------------------------------- bigrams


def token_successors(lines_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``book_id, line_id, pos, word, next_word`` for every content token with a
    successor in its book, lines ordered by (line_no, line_id).

    Pairs within lines and across their ends each read the tokens, so lines are collapsed and split once and kept."""
    toks = cut_lineage(tokenized(lines_df, "content", extra))
    return successor_pairs(toks, "book_id", "line_id", ["line_no", "line_id"])


def token_successors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_successors(lines(spark, tables_dir))


def bigram_frequencies(lines_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``bigram, count`` of book-wide content-token pairs, sorted."""
    pairs = token_successors(lines_df, extra).select(bigram_text().alias("bigram"))
    return sort_by_count(count_by(pairs, "bigram"), "bigram")


def bigram_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = output_path(spark, "bigram_frequencies")
    write_sorted(bigram_frequencies(lines(spark, tables_dir)), path)
    return read_back_sorted(spark, path, "bigram")


def bigram_frequencies_custom_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = output_path(spark, "bigram_frequencies_custom")
    write_sorted(bigram_frequencies(lines(spark, tables_dir), TITLE_STOP_WORDS), path)
    return read_back_sorted(spark, path, "bigram")


def bigram_count_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    pairs = token_successors(lines(spark, tables_dir)).select(bigram_text().alias("bigram"))
    return top_k(count_by(pairs, "bigram"), "bigram", k)


def bigram_count_custom_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    pairs = token_successors(lines(spark, tables_dir), TITLE_STOP_WORDS).select(
        bigram_text().alias("bigram")
    )
    return top_k(count_by(pairs, "bigram"), "bigram", k)


def within_line_bigrams(lines_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``bigram`` rows for pairs that never cross a line end."""
    toks = tokenized(lines_df, "content", extra)
    return inline_pairs(toks, ["line_id"]).select(bigram_text().alias("bigram"))


def bigram_frequencies_within_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_count(count_by(within_line_bigrams(lines(spark, tables_dir)), "bigram"), "bigram")


def per_book_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = token_successors(lines(spark, tables_dir)).select(
        "book_id", bigram_text().alias("bigram")
    )
    return count_by(pairs, ["book_id", "bigram"])


def pair_associations(pairs: DataFrame, least_score: float) -> DataFrame:
    """``word, next_word, count, score`` of pairs that occur more often than chance explains.

    The score is the log-likelihood ratio between the counts of both words, together and apart, and those expected if the
    words were independent. It stays reliable for rare pairs, unlike ratios of frequencies.
    """
    counts = cut_lineage(count_by(pairs, ["word", "next_word"]))
    total = F.lit(float(counts.agg(F.sum("count")).first()[0] or 0))
    starts = counts.groupBy("word").agg(F.sum("count").cast("double").alias("starts"))
    ends = counts.groupBy("next_word").agg(F.sum("count").cast("double").alias("ends"))
    k, a, b = F.col("count"), F.col("starts"), F.col("ends")
    cells = [(k, a * b), (a - k, a * (total - b)), (b - k, (total - a) * b), (total - a - b + k, (total - a) * (total - b))]
    terms = [F.when(seen > 0, seen * F.log(seen / (expected / total))).otherwise(0.0) for seen, expected in cells]
    scored = counts.join(starts, "word").join(ends, "next_word").where(k * total > a * b)
    return scored.select("word", "next_word", "count", (2 * sum(terms[1:], terms[0])).alias("score")).where(F.col("score") >= least_score)


def bigram_associations(spark: SparkSession, tables_dir: str, least_score: float = 10.83) -> DataFrame:
    """Content-word pairs that stand together more often than chance explains. By default chance alone would give one pair
    in a thousand such a score."""
    return pair_associations(token_successors(lines(spark, tables_dir)).select("word", "next_word"), least_score)


# ---------------------------------------------------------------- clean line table


def load_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean line table: copies dropped, written and read back ordered by (book_id, line_no, line_id).

    The write is range-partitioned and sorted within partitions on that key, so the
    files hold the lines in book order without a single-task global sort.
    """
    clean = distinct_lines(read_table(spark, tables_dir, "book_lines")).select(
        "line_id", "book_id", "line_no", "file_path", "value", "ingested_at"
    )
    order = ["book_id", "line_no", "line_id"]
    path = output_path(spark, "load_book_lines")
    clean.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path).orderBy(*order)


# ---------------------------------------------------------------- text files


def text_corpus_report(spark: SparkSession, path: str) -> DataFrame:
    """The most frequent words, content words and bigrams of a text file or a folder of text files.

    One row per report and rank: the 20 first ``words``, 15 ``content`` words, 10 ``bigrams``, and 10 ``bigrams_custom``,
    for which the titles are stop words too. Bigrams cross line ends but not file ends.
    """
    value, stored = F.col("value"), output_path(spark, "text-tokens")
    texts = read_text_lines(spark, path).select(F.col("file_path").alias("book_id"), "line_no", F.col("line_no").alias("line_id"), "value")
    # The reports read the tokens several times, so each line is numbered and split once.
    texts.select(*LINE_KEYS, word_tokens(value).alias("words"), content_tokens(value).alias("content")).write.parquet(stored)
    texts = spark.read.parquet(stored)

    def bigrams(tokens: Column) -> DataFrame:
        return successor_pairs(texts.select(*LINE_KEYS, tokens.alias("tokens")), "book_id", "line_id", ["line_no", "line_id"]).select(bigram_text().alias("term"))

    terms = {
        "words": (20, texts.select(F.explode("words").alias("term"))),
        "content": (15, texts.select(F.explode("content").alias("term"))),
        "bigrams": (10, bigrams(F.col("content"))),
        "bigrams_custom": (10, bigrams(remove_words(F.col("content"), TITLE_STOP_WORDS))),
    }
    by_count = Window.partitionBy("report").orderBy(F.desc("count"), "term")
    parts = [top_k(count_by(found, "term"), "term", k).select(F.lit(name).alias("report"), "*") for name, (k, found) in terms.items()]
    return reduce(DataFrame.unionByName, parts).select("report", F.row_number().over(by_count).alias("rank"), "term", "count")
