"""Least-squares fit of the regression table and three-sigma residual outliers.

The table's last column is the target and the others (but the key) are features.
Rows repeated under one ``obs_id`` are copies and collapse first; rows with a null or
non-finite value are set aside with the reason. The fit is one aggregation pass
(``cormorant.operators.least_squares``); residuals, their population deviation and the
flags are further column passes over the same clean rows, kept on executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.functions.numeric import is_finite
from cormorant.operators.least_squares import LinearFit, fit_by_qr, fit_ols
from cormorant.operators.relational import distinct_by_key
from cormorant.session import cut_lineage, output_path
from cormorant.sources.tables import read_table

KEY = "obs_id"
QUANTILE_PROBS = (0.5, 0.9, 0.99, 0.999)
# Below this fraction of the target's own deviation the residual spread is rounding
# noise of a perfect fit, and no row is flagged.
DEGENERATE_SPREAD = 1e-9


def feature_columns(df: DataFrame, key: str = KEY) -> tuple[list[str], str]:
    """(features, label): the label is the last column, the features all others but the key."""
    cols = [c for c in df.columns if c != key]
    return cols[:-1], cols[-1]


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by_key(read_table(spark, tables_dir, "reg_obs"), [KEY])


def with_status(df: DataFrame, key: str = KEY) -> DataFrame:
    """Adds ``status``: 'ok', or the comma-separated offending columns in column order."""
    features, label = feature_columns(df, key)
    bad = [F.when(~is_finite(F.col(c)), F.lit(c)) for c in [*features, label]]
    listed = F.concat_ws(",", *bad)
    return df.withColumn("status", F.when(listed == "", F.lit("ok")).otherwise(listed))


def clean_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    features, label = feature_columns(df, key)
    ok = F.lit(True)
    for c in [*features, label]:
        ok = ok & is_finite(F.col(c))
    return df.filter(ok)


def fitted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, LinearFit]:
    """Clean distinct rows (persisted, since the jobs pass over them several times) and
    the fit over them."""
    clean = clean_rows(observations(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    features, label = feature_columns(clean)
    return clean, fit_ols(clean, features, label)


def residual_spread(df_with_residual: DataFrame) -> float:
    sd = df_with_residual.agg(F.stddev_pop("residual")).first()[0]
    return float(sd or 0.0)


def outlier_flag(fit: LinearFit, sd: float, k: float = 3.0):
    if sd < DEGENERATE_SPREAD * fit.label_std:
        return F.lit(0)
    return (F.abs(fit.residual()) > F.lit(k * sd)).cast("int")


def ols_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term ('intercept' and each feature) with its coefficient and the
    number of clean rows."""
    _, fit = fitted(spark, tables_dir)
    rows = [("intercept", fit.intercept)] + list(zip(fit.features, fit.coefficients))
    return spark.createDataFrame(
        [(t, float(v), fit.n_rows) for t, v in rows], "term string, value double, n_rows bigint"
    )


def regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, fit = fitted(spark, tables_dir)
    return clean.select(KEY, fit.prediction().alias("prediction"), fit.residual().alias("residual"))


def residual_population_std(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    clean, fit = fitted(spark, tables_dir)
    resid = clean.select(fit.residual().alias("residual"))
    sd = residual_spread(resid)
    flagged = clean.select(outlier_flag(fit, sd, k).alias("f")).agg(F.sum("f")).first()[0] or 0
    return spark.createDataFrame(
        [(fit.n_rows, sd, k * sd, int(flagged))],
        "n_rows bigint, sd double, threshold double, flagged bigint",
    )


def flag_outliers(clean: DataFrame, fit: LinearFit, k: float = 3.0) -> DataFrame:
    """Input rows plus ``Outlier`` (1 where |residual| > k population deviations)."""
    sd = residual_spread(clean.select(fit.residual().alias("residual")))
    return clean.withColumn("Outlier", outlier_flag(fit, sd, k))


def regression_outliers(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """The outlier job: quarantine unusable rows, fit, flag, and write all columns plus
    ``Outlier`` as CSV with a header; returns the flagged table read back."""
    distinct = observations(spark, tables_dir)
    out_dir = output_path(spark, "regression_outliers")
    with_status(distinct).filter(F.col("status") != "ok").write.parquet(f"{out_dir}/quarantine")
    clean, fit = fitted(spark, tables_dir)
    flagged = flag_outliers(clean, fit, k)
    flagged.write.option("header", "true").csv(f"{out_dir}/flagged")
    clean.unpersist()
    return spark.read.schema(flagged.schema).option("header", "true").csv(f"{out_dir}/flagged")


def regression_outlier_summary(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Flagged rows and their largest |residual| on each side of the fit."""
    clean, fit = fitted(spark, tables_dir)
    sd = residual_spread(clean.select(fit.residual().alias("residual")))
    r = fit.residual()
    tagged = clean.select(
        F.when(r > 0, F.lit("above")).otherwise(F.lit("below")).alias("side"),
        F.abs(r).alias("a"),
        outlier_flag(fit, sd, k).alias("f"),
    ).filter(F.col("f") == 1)
    per_side = tagged.groupBy("side").agg(
        F.count(F.lit(1)).alias("flagged"), F.max("a").alias("max_abs_residual")
    )
    sides = spark.createDataFrame([("above",), ("below",)], "side string")
    return sides.join(per_side, "side", "left").select(
        "side", F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"), "max_abs_residual"
    )


def residual_quantiles_approx(
    spark: SparkSession, tables_dir: str, probs: tuple[float, ...] = QUANTILE_PROBS, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of |residual|; Spark's percentile sketch keeps the rank
    error within n / ``accuracy``."""
    clean, fit = fitted(spark, tables_dir)
    a = clean.select(F.abs(fit.residual()).alias("a"))
    qs = a.agg(F.percentile_approx("a", list(probs), accuracy).alias("q"))
    return qs.select(
        F.posexplode("q").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value")


def column_population_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column: values used (non-null, finite), mean and population deviation."""
    df = observations(spark, tables_dir)
    features, label = feature_columns(df)
    cols = [*features, label]
    aggs = []
    for c in cols:
        v = F.when(is_finite(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"n_{c}"), F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("n_values"),
                F.col(f"m_{c}").alias("mean"),
                F.col(f"s_{c}").alias("std"),
            )
            for c in cols
        ]
    )
    return wide.select(F.explode(stacked).alias("s")).select("s.*")


def validate_reg_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct ``obs_id``: how many times it was delivered and its status; rows that
    are not ok are written to a quarantine table."""
    raw = read_table(spark, tables_dir, "reg_obs")
    features, label = feature_columns(raw)
    per_id = raw.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in [*features, label]]
    )
    path = output_path(spark, "validate_reg_obs")
    with_status(per_id).write.parquet(path)
    checked = spark.read.parquet(path)
    checked.filter(F.col("status") != "ok").write.parquet(f"{path}-quarantine")
    return checked.select(KEY, "copies", "status")


def regression_outliers_from_csv(spark: SparkSession, path: str, k: float = 3.0) -> DataFrame:
    """Fit the last column of a CSV file or folder on all others and flag the outliers.

    The header gives the names. Lines with a field that is empty, no number or not finite are written to a quarantine
    table as they stand. The others are saved as CSV with a header and ``Outlier``, and returned as read back.
    """
    out_dir = output_path(spark, "regression_outliers_from_csv")
    text = spark.read.option("header", "true").csv(path)
    names = text.columns
    places = [f"c{place}" for place in range(len(names))]
    text = text.toDF(*places)
    numbers = [F.col(place).try_cast("double") for place in places]
    usable = F.forall(F.array(*numbers), is_finite)
    text.where(~usable).toDF(*names).write.parquet(f"{out_dir}/quarantine")
    clean = cut_lineage(text.where(usable).select(*[number.alias(place) for number, place in zip(numbers, places)]))
    schema = ", ".join(f"{place} double" for place in places) + ", Outlier int"
    if not clean.isEmpty():
        flagged = flag_outliers(clean, fit_by_qr(clean, places[:-1], places[-1]), k)
        flagged.toDF(*names, "Outlier").write.option("header", "true").csv(f"{out_dir}/flagged")
        return spark.read.schema(schema).option("header", "true").csv(f"{out_dir}/flagged").toDF(*names, "Outlier")
    return spark.createDataFrame([], schema).toDF(*names, "Outlier")
