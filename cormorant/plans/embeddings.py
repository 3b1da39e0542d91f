"""Jobs over the table ``embeddings`` (vec_id, embedding)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.functions.numeric import is_finite
from cormorant.operators import vector_kmeans
from cormorant.sources.tables import table_path


def quantize_vectors(spark: SparkSession, tables_dir: str, k: int = 15, seed: int = 42, dim: int = 64) -> DataFrame:
    """Fit a k-means codebook to the embeddings of ``dim`` finite numbers and replace each by its centroid."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    valid = table.where((F.size("embedding") == dim) & F.forall("embedding", is_finite))
    points = valid.select(F.col("vec_id").alias("key"), F.col("embedding").cast("array<double>").alias("vector"))
    return vector_kmeans.quantize(points, k, seed).withColumnRenamed("key", "vec_id")
