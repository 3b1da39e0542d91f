"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of trusting the file footer) keeps column
types stable across files and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("book_id", T.LongType(), False),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

SENTENCES = T.StructType(
    [
        T.StructField("sentence_id", T.LongType(), False),
        T.StructField("sentence", T.StringType(), True),
    ]
)

FEATURE_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("features", T.ArrayType(T.FloatType(), True), True),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

MLP_LAYERS = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("layer", T.IntegerType(), False),
        T.StructField("unit", T.IntegerType(), False),
        T.StructField("weights", T.ArrayType(T.DoubleType(), True), False),
        T.StructField("bias", T.DoubleType(), False),
        T.StructField("activation", T.StringType(), False),
    ]
)

REG_OBS = T.StructType(
    [
        T.StructField("obs_id", T.LongType(), False),
        T.StructField("x1", T.DoubleType(), True),
        T.StructField("x2", T.DoubleType(), True),
        T.StructField("x3", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("image_id", T.StringType(), False),
        T.StructField("height", T.IntegerType(), False),
        T.StructField("width", T.IntegerType(), False),
        T.StructField("n_channels", T.IntegerType(), False),
        T.StructField("data", T.BinaryType(), True),
    ]
)

FLOCK_FRAMES = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("frame", T.IntegerType(), False),
        T.StructField("bird_id", T.LongType(), False),
        T.StructField("pos", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("vel", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("recorded_at", T.TimestampType(), False),
    ]
)

FRAME_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "book_lines": BOOK_LINES,
    "sentences": SENTENCES,
    "feature_rows": FEATURE_ROWS,
    "mlp_layers": MLP_LAYERS,
    "reg_obs": REG_OBS,
    "images": IMAGES,
    "flock_frames": FLOCK_FRAMES,
    "frame_files": FRAME_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
