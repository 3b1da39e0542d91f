"""File-stream sources and restartable sinks.

A table ``name`` of a tables folder is streamed from ``name.parquet``, a file or a folder of
files, and from any ``name-<anything>.parquet`` that lands beside it later, in the order the
file source discovers them. ``files_per_trigger`` limits the files of a micro-batch.

Two sinks are used:

* **Append tables** (Parquet file sink). The sink's own commit log makes each
  micro-batch land exactly once, also after a restart from the checkpoint.
* **Upsert logs** for running aggregates. Each micro-batch writes the rows it changed
  (update output mode) into its own ``batch=<id>`` folder, overwriting that folder if
  the batch is replayed after a failure. Reading the log keeps, per key, the row of the
  highest batch id, which is the current value.

Both keep their progress in a checkpoint folder under the session's shared checkpoint
folder unless the caller names one; a job run again with the same folders resumes where
the previous run stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.session import output_path
from cormorant.sources.tables import SCHEMAS


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> StreamFolders:
        base = output_path(spark, job)
        return StreamFolders(f"{base}/output", f"{base}/checkpoint")


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` with its declared schema. A missing table raises at once."""
    path = f"{tables_dir}/{name}{{,-*}}.parquet"
    spark.read.schema(SCHEMAS[name]).parquet(path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def append_to_table(stream: DataFrame, folders: StreamFolders) -> None:
    """Run ``stream`` until every available file is processed, appending its rows to a
    Parquet table."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start(folders.output)
    )
    query.awaitTermination()


def upsert_log(stream: DataFrame, folders: StreamFolders) -> None:
    """Run an aggregating ``stream`` until every available file is processed, logging the
    rows each micro-batch changes under ``batch=<id>``."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folders.output}/batch={batch_id}")

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest(spark: SparkSession, folders: StreamFolders, key: Sequence[str], empty_schema: str) -> DataFrame:
    """Current value per key of an upsert log: the row of the highest batch id. A hash
    aggregate on the key with a map-side partial step."""
    try:
        log = spark.read.parquet(folders.output)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], empty_schema)
        raise
    values = [c for c in log.columns if c not in (*key, "batch")]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_batches(stream: DataFrame, folders: StreamFolders, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``stream`` until every available file is processed, handing each micro-batch
    and its id to ``handle``; ``handle`` must be idempotent for a given id."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
