"""Prepares a corpus for training: quality filter, near-duplicate removal, decontamination, masking, encoding.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir) and returns a DataFrame, which is written
as Parquet before the next stage reads it. All but the last keep the columns of ``documents``; further columns pass
through. Empty tables pass through every stage. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.columns import free_name, set_aside
from cormorant.llm.contamination import with_passages
from cormorant.llm.near_duplicates import near_duplicates
from cormorant.llm.personal_data import mask_personal_data
from cormorant.llm.quality import train_quality, with_quality
from cormorant.llm.word_pieces import decode, encode, read_vocabulary
from cormorant.session import output_path

#: Documents below this score are rejected. From one half on, the classifier takes a document for a good one.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from the table ``labels``."""
    machine = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = free_name(docs, "_quality")
    return with_quality(docs, machine, into=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat both id and text count as one document. Different texts that share an id are told apart by a hash of
    the text, so that each is judged by itself. Documents without an id stay.
    """
    key = "doc_id"
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        key = free_name(docs, "_document")
        own = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
        docs = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), own))
        docs = docs.where("doc_id is not null").dropDuplicates([key]).unionByName(docs.where("doc_id is null"))
    found = near_duplicates(docs, doc_id=key)
    copies = found.where(F.col("component_id") < F.col("doc_id")).select(F.col("doc_id").alias(key))
    kept = docs.join(copies, key, "left_anti")
    return kept.select([column for column in docs.columns if column == "doc_id" or column != key])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    passages = free_name(docs, "_passages")
    found = with_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), into=passages)
    return found.where(F.size(passages) == 0).drop(passages)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and update the text's length."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``ids``, the token ids of each text, ``n_tokens`` and ``decoded``. Columns that had these names get an underscore."""
    vocabulary, docs = read_vocabulary(), set_aside(docs, "ids", "n_tokens", "decoded")
    encoded = encode(docs, vocabulary).withColumn("n_tokens", F.size("ids").cast("long"))
    return decode(encoded, vocabulary)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_people),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
