"""Batch scoring of feature rows with fully connected networks.

Feature rows repeated under one ``row_id`` are copies and collapse first. A row is
valid when its features are a non-null array of exactly the network's input width with
no null, NaN or infinite element; invalid rows are kept with a null result. Networks
are read from the layer table (one row per output unit) and checked before scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.operators.network import (
    argmax,
    feature_status,
    gaussian_vectors,
    logits_column,
    network_from_table,
    seeded_logits_column,
    valid_features,
)
from cormorant.operators.network_training import train_classifier
from cormorant.operators.relational import distinct_by_key
from cormorant.session import output_path
from cormorant.sources.tables import read_table

N_INPUTS = 128
DEFAULT_MODEL = 101
DEFAULT_SEED = 7
#: Inputs, hidden units and classes of the network that is trained here.
TRAINED_SIZES = (N_INPUTS, 64, 64, 10)
# The timed deep network: 128 inputs, 50 hidden layers of 1,024 units, 10 classes.
DEEP_SIZES = (128, *([1024] * 50), 10)


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by_key(read_table(spark, tables_dir, "feature_rows"), ["row_id"])


def layer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mlp_layers")


def with_logits(rows: DataFrame, layers, n_inputs: int = N_INPUTS) -> DataFrame:
    feats = F.when(valid_features(F.col("features"), n_inputs), F.col("features"))
    return rows.withColumn("logits", logits_column(feats, layers))


def mlp_logits(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Output-layer values of the network for every distinct feature row."""
    layers = network_from_table(layer_table(spark, tables_dir), model_id, N_INPUTS)
    return with_logits(feature_rows(spark, tables_dir), layers).select("row_id", "logits")


def classify(rows: DataFrame, layers) -> DataFrame:
    return with_logits(rows, layers).withColumn("prediction", argmax(F.col("logits")))


def mlp_classify(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The batch inference job: predictions for every distinct row (null when invalid),
    written as a table and read back."""
    layers = network_from_table(layer_table(spark, tables_dir), model_id, N_INPUTS)
    out = classify(feature_rows(spark, tables_dir), layers).select("row_id", "prediction")
    path = output_path(spark, "mlp_classify")
    out.write.parquet(path)
    return spark.read.parquet(path)


def mlp_classify_stored_network(spark: SparkSession, tables_dir: str, layers_path: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Predictions of a network of any size, read from the layer table at ``layers_path``; null for unusable rows."""
    layers = network_from_table(spark.read.parquet(layers_path), model_id, N_INPUTS)
    # The network weighs more than the rows, so that rows are dealt out evenly before they are scored.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = feature_rows(spark, tables_dir).select("row_id", "features").repartition(tasks, "row_id")
    return classify(rows, layers).select("row_id", "prediction")


def largest_of_first_ten(rows: DataFrame) -> DataFrame:
    """Usable vectors with the place of the largest absolute value among their first ten elements as their label."""
    sizes = F.transform(F.slice("features", 1, 10), F.abs)
    return rows.where(valid_features(F.col("features"), N_INPUTS)).select("features", argmax(sizes).alias("label"))


def train_mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of a classifier with two hidden layers, trained on the stored vectors, as a layer table that scoring can read."""
    weights = train_classifier(largest_of_first_ten(feature_rows(spark, tables_dir)), TRAINED_SIZES)
    units = [
        (number, unit, values[:-1].tolist(), float(values[-1]), "relu" if number < len(weights) else "none")
        for number, layer in enumerate(weights, 1)
        for unit, values in enumerate(layer)
    ]
    return spark.createDataFrame(units, "layer int, unit int, weights array<double>, bias double, activation string")


def mlp_class_counts(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Rows per predicted class, every output class listed, plus invalid rows under null."""
    layers = network_from_table(layer_table(spark, tables_dir), model_id, N_INPUTS)
    preds = classify(feature_rows(spark, tables_dir), layers)
    counts = preds.groupBy("prediction").agg(F.count(F.lit(1)).alias("rows"))
    n_out = layers[-1].units
    classes = spark.range(n_out).select(F.col("id").cast("int").alias("prediction"))
    listed = classes.join(counts, "prediction", "left").select(
        "prediction", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
    invalid = counts.filter(F.col("prediction").isNull())
    null_row = spark.createDataFrame([(None, 0)], "prediction int, rows bigint")
    nulls = null_row.unionByName(invalid).agg(F.sum("rows").cast("long").alias("rows")).select(
        F.lit(None).cast("int").alias("prediction"), "rows"
    )
    return listed.unionByName(nulls)


def mlp_classify_each_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of every model of the layer table for every distinct row."""
    table = layer_table(spark, tables_dir)
    model_ids = [r[0] for r in table.select("model_id").distinct().orderBy("model_id").collect()]
    rows = feature_rows(spark, tables_dir)
    parts = []
    for m in model_ids:
        layers = network_from_table(table, m, N_INPUTS)
        parts.append(
            classify(rows, layers).select(F.lit(m).cast("long").alias("model_id"), "row_id", "prediction")
        )
    if not parts:
        return spark.createDataFrame([], "model_id bigint, row_id bigint, prediction int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and status of each distinct row's features; rows that are not ok go to a
    quarantine table."""
    rows = feature_rows(spark, tables_dir)
    checked = rows.select(
        "row_id",
        F.when(F.col("features").isNotNull(), F.size("features")).cast("int").alias("n_values"),
        feature_status(F.col("features"), N_INPUTS).alias("status"),
    )
    path = output_path(spark, "validate_feature_rows")
    checked.write.parquet(path)
    result = spark.read.parquet(path)
    result.filter(F.col("status") != "ok").write.parquet(f"{path}-quarantine")
    return result


def feature_argmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the largest feature of each valid row (null for invalid rows)."""
    rows = feature_rows(spark, tables_dir)
    ok = valid_features(F.col("features"), N_INPUTS)
    return rows.select("row_id", F.when(ok, argmax(F.col("features"))).alias("argmax"))


def random_inputs(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``id`` 0..n-1 with 128 standard-normal float features each, reproducible from
    the seed whatever the partitioning."""
    ids = spark.range(n)
    return ids.select("id", gaussian_vectors(ids, "id", N_INPUTS, seed).alias("features"))


def mlp_random_input_scoring(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    model_id: int = DEFAULT_MODEL,
) -> DataFrame:
    """The timed inference workload: n seeded random rows scored by a table model.
    When ``n`` is not given it is the number of distinct feature rows, so the workload
    follows the size of the data."""
    layers = network_from_table(layer_table(spark, tables_dir), model_id, N_INPUTS)
    if n is None:
        n = feature_rows(spark, tables_dir).count()
    inputs = random_inputs(spark, n, seed)
    scored = inputs.withColumn("prediction", argmax(logits_column(F.col("features"), layers)))
    return scored.select("id", "features", "prediction")


def mlp_deep_benchmark_scoring(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, sizes: tuple[int, ...] = DEEP_SIZES
) -> DataFrame:
    """Every valid distinct feature row scored by the default deep network with seeded
    random weights: row_id, prediction and the largest logit."""
    rows = feature_rows(spark, tables_dir).filter(valid_features(F.col("features"), sizes[0]))
    scored = rows.repartition(max(1, spark.sparkContext.defaultParallelism)).withColumn(
        "logits", seeded_logits_column(F.col("features"), seed, sizes)
    )
    return scored.select(
        "row_id", argmax(F.col("logits")).alias("prediction"), F.array_max("logits").alias("top_logit")
    )
