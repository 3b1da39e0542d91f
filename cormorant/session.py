"""Session-level helpers: the shared folder for checkpoints and job outputs.

Jobs that cut lineage or write result tables use the folder named by the session's
``spark.checkpoint.dir`` (or one already set on the SparkContext). On a cluster that
folder must be shared storage every executor can reach, so nothing here ever falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting that deletes a query's shuffle files when the query ends.
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, registering the configured one.

    Raises if neither the SparkContext nor ``spark.checkpoint.dir`` names a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "iterative and writing jobs keep their state there"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/cormorant-output/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint so that later stages do not recompute it.

    Used between rounds of iterative jobs; survives executor loss because the data lives
    in the shared checkpoint folder rather than on the executors. The shuffle files behind the
    checkpoint are no longer needed and are dropped at once, so that rounds do not pile them up.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_DROP_SHUFFLE_FILES, "false")
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        # A query takes the setting when it is declared, hence the new one.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, before)
