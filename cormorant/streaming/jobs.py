"""Streaming jobs: running word, hourly and bigram counts, line deduplication, the
frame catalog, per-frame flock statistics, outlier flags and batch scoring, each over a
table read as a file stream.

Re-delivered rows are recognised by key with streaming deduplication state (kept by
the state store, partitioned by key across executors), with no watermark: a copy may
arrive any time after its original and must still be ignored, and late rows always
count. Every job runs the stream until all available files are processed and returns
the table its sink holds; run again with the same ``folders`` it resumes from the
checkpoint and processes only files it has not seen.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from cormorant.functions import vectors as V
from cormorant.operators.least_squares import LinearFit, slopes
from cormorant.operators.network import network_from_table
from cormorant.operators.sequence import bigram_text
from cormorant.plans import flock, frames, inference, regression
from cormorant.functions.text import word_tokens
from cormorant.plans.corpus import tokenized, within_line_bigrams
from cormorant.streaming.runner import StreamFolders, append_to_table, latest, run_batches, table_stream, upsert_log


def _folders(spark: SparkSession, job: str, folders: StreamFolders | None) -> StreamFolders:
    return folders or StreamFolders.fresh(spark, job)


def new_lines(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw line deliveries as a stream, each line_id passed on once."""
    return table_stream(spark, tables_dir, "book_lines", files_per_trigger).dropDuplicates(["line_id"])


def streaming_word_count(
    spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Running word-token counts; the final state equals the batch word frequencies."""
    folders = _folders(spark, "streaming_word_count", folders)
    words = tokenized(new_lines(spark, tables_dir, files_per_trigger), "word").select(F.explode("tokens").alias("word"))
    upsert_log(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")), folders)
    return latest(spark, folders, ["word"], "word string, count bigint")


def hourly_word_counts_stream(
    spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Word-token counts per UTC hour of load time; no row is dropped as late."""
    folders = _folders(spark, "hourly_word_counts_stream", folders)
    lines = new_lines(spark, tables_dir, files_per_trigger)
    words = lines.select(
        F.window("ingested_at", "1 hour").start.alias("window_start"),
        F.explode(word_tokens(F.col("value"))).alias("word"),
    )
    counts = words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
    upsert_log(counts, folders)
    return latest(spark, folders, ["window_start", "word"], "window_start timestamp, word string, count bigint")


def streaming_line_dedup(
    spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Appends each line_id the first time it arrives to a line table."""
    folders = _folders(spark, "streaming_line_dedup", folders)
    lines = new_lines(spark, tables_dir, files_per_trigger).select(
        "line_id", "book_id", "line_no", "file_path", "value", "ingested_at"
    )
    append_to_table(lines, folders)
    return spark.read.schema(lines.schema).parquet(folders.output)


def streaming_bigram_count_within_lines(
    spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of content-word pairs taken within each line."""
    folders = _folders(spark, "streaming_bigram_count_within_lines", folders)
    pairs = within_line_bigrams(new_lines(spark, tables_dir, files_per_trigger))
    upsert_log(pairs.groupBy("bigram").agg(F.count(F.lit(1)).alias("count")), folders)
    return latest(spark, folders, ["bigram"], "bigram string, count bigint")


#: Lines whose numbers share this range are kept in order together, as one state.
LINES_PER_STATE = 4096
LINE_STATE = "nos array<long>, ids array<long>, firsts array<string>, lasts array<string>"
PAIR_CHANGES = "book_id long, bucket long, word string, next_word string, change long"


def _pair_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Put new lines between the known ones of their bucket and report which pairs that adds and takes back.

    The last row has no ``change``: it holds the first and the last token of the whole bucket."""
    places, ends = [], []
    if state.exists:
        nos, ids, firsts, lasts = state.get
        places, ends = list(zip(nos, ids)), list(zip(firsts, lasts))
    changes = Counter()
    for batch in batches:
        for no, line, tokens in zip(batch["line_no"].tolist(), batch["line_id"].tolist(), batch["tokens"]):
            at = bisect_left(places, (no, line))
            if places[at : at + 1] == [(no, line)]:
                continue  # delivered before
            tokens = list(tokens)
            changes.update(zip(tokens, tokens[1:]))
            if at > 0:
                changes[ends[at - 1][1], tokens[0]] += 1
            if at < len(places):
                changes[tokens[-1], ends[at][0]] += 1
            if 0 < at < len(places):
                changes[ends[at - 1][1], ends[at][0]] -= 1
            places.insert(at, (no, line))
            ends.insert(at, (tokens[0], tokens[-1]))
    state.update(tuple(list(column) for column in (*zip(*places), *zip(*ends))))
    rows = [(*key, *pair, n) for pair, n in changes.items() if n]
    yield pd.DataFrame([*rows, (*key, ends[0][0], ends[-1][1], None)], columns=["book_id", "bucket", "word", "next_word", "change"]).astype({"change": "Int64"})


def streaming_per_book_bigram_counts(
    spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of each book's adjacent content words, across line ends, for lines in any order of arrival.

    A line that arrives between two others takes back the pair that joined them. The state of a bucket of line numbers
    keeps its lines' first and last tokens in order. Each micro-batch logs its changes of the counts and the ends of the
    buckets that it touched; pairs that cross from one bucket to the next follow from the latest ends."""
    folders = _folders(spark, "streaming_per_book_bigram_counts", folders)
    lines = tokenized(table_stream(spark, tables_dir, "book_lines", files_per_trigger), "content").where(F.size("tokens") > 0)
    keyed = lines.withColumn("bucket", F.floor(F.col("line_no") / LINES_PER_STATE)).groupBy("book_id", "bucket")
    changes = keyed.applyInPandasWithState(_pair_changes, PAIR_CHANGES, LINE_STATE, "append", "NoTimeout")
    run_batches(changes, folders, lambda batch, number: batch.write.mode("overwrite").parquet(f"{folders.output}/batch={number}"))
    log = spark.read.schema(f"{PAIR_CHANGES}, batch long").parquet(folders.output)
    ends = log.where("change is null").groupBy("book_id", "bucket").agg(F.max_by(F.struct("word", "next_word"), "batch").alias("ends"))
    following = F.lead("ends.word").over(Window.partitionBy("book_id").orderBy("bucket"))
    across = ends.select("book_id", F.col("ends.next_word").alias("word"), following.alias("next_word"), F.lit(1).cast("long").alias("change"))
    pairs = log.where("change is not null").select(across.columns).unionByName(across.where("next_word is not null"))
    counts = pairs.groupBy("book_id", bigram_text().alias("bigram")).agg(F.sum("change").alias("count"))
    return counts.where("count > 0")


def frame_catalog_stream(
    spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Appends each new frame file (folder, path, frame number, modification time) to
    the catalog table; a path seen before adds nothing."""
    folders = _folders(spark, "frame_catalog_stream", folders)
    listing = table_stream(spark, tables_dir, "frame_files", files_per_trigger).dropDuplicates(["path"])
    new_frames = frames.frames_of(listing.select("path", "modification_time")).select(
        "folder", "path", "frame_no", "modification_time"
    )
    append_to_table(new_frames, folders)
    return spark.read.schema(new_frames.schema).parquet(folders.output)


def streaming_flock_frame_stats(
    spark: SparkSession, tables_dir: str, folders: StreamFolders | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Per-snapshot bird count, mean position and mean speed, kept as running sums so
    late rows update their snapshot."""
    folders = _folders(spark, "streaming_flock_frame_stats", folders)
    birds = flock.clean_snapshots(table_stream(spark, tables_dir, "flock_frames", files_per_trigger))
    speed = V.norm(V.cols("vx", "vy", "vz"))
    sums = birds.groupBy(*flock.SNAPSHOT).agg(
        F.count(F.lit(1)).alias("birds"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum("z").alias("sz"),
        F.sum(speed).alias("ss"),
        F.count(speed).alias("ns"),
    )
    upsert_log(sums, folders)
    cur = latest(
        spark, folders, flock.SNAPSHOT,
        "run_id bigint, frame int, birds bigint, sx double, sy double, sz double, ss double, ns bigint",
    )
    return cur.select(
        *flock.SNAPSHOT,
        "birds",
        (F.col("sx") / F.col("birds")).alias("cx"),
        (F.col("sy") / F.col("birds")).alias("cy"),
        (F.col("sz") / F.col("birds")).alias("cz"),
        F.when(F.col("ns") > 0, F.col("ss") / F.col("ns")).alias("mean_speed"),
    )


def streaming_mlp_classify(
    spark: SparkSession,
    tables_dir: str,
    model_id: int = inference.DEFAULT_MODEL,
    folders: StreamFolders | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Appends a prediction (null for an unusable vector) for each new row_id."""
    folders = _folders(spark, "streaming_mlp_classify", folders)
    layers = network_from_table(inference.layer_table(spark, tables_dir), model_id, inference.N_INPUTS)
    rows = table_stream(spark, tables_dir, "feature_rows", files_per_trigger).dropDuplicates(["row_id"])
    scored = inference.classify(rows, layers).select("row_id", "received_at", "prediction")
    append_to_table(scored, folders)
    return spark.read.schema(scored.schema).parquet(folders.output)


# ---------------------------------------------------------------- outlier flags


MOMENT_SCHEMA = "batch long, n long, sums array<double>, cross array<double>"


def _batch_moments(clean: DataFrame, features: list[str], label: str, batch_id: int) -> DataFrame:
    """One row: count, column sums and the upper triangle of the centred cross products
    of (features..., label) of one micro-batch, centred on the batch means."""
    cols = [*features, label]
    means = [F.avg(c) for c in cols]
    stats = clean.agg(F.count(F.lit(1)).alias("n"), F.array(*means).alias("m"))
    centred = clean.crossJoin(F.broadcast(stats.select("m")))
    cross = [
        F.sum((F.col(a) - F.col("m")[i]) * (F.col(b) - F.col("m")[j]))
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
        if j >= i
    ]
    sums = F.array(*[F.sum(c) for c in cols])
    return centred.agg(F.lit(batch_id).cast("long").alias("batch"), F.count(F.lit(1)).alias("n"), sums.alias("sums"),
                       F.array(*cross).alias("cross"))


def combine_moments(rows: list, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge per-batch (n, sums, centred cross products) into the count, means and
    population covariance matrix of all rows (pairwise update, no raw-power sums)."""
    n_all, mean_all, m2_all = 0, np.zeros(d), np.zeros((d, d))
    for r in rows:
        n = int(r["n"])
        if n == 0:
            continue
        mean = np.array(r["sums"], dtype=float) / n
        m2 = np.zeros((d, d))
        it = iter(r["cross"])
        for i in range(d):
            for j in range(i, d):
                m2[i, j] = m2[j, i] = next(it) or 0.0
        delta = mean - mean_all
        total = n_all + n
        m2_all = m2_all + m2 + np.outer(delta, delta) * (n_all * n / total)
        mean_all = mean_all + delta * (n / total)
        n_all = total
    return n_all, mean_all, (m2_all / n_all if n_all else m2_all)


def fit_from_moments(rows: list, features: list[str], label: str) -> LinearFit:
    d = len(features) + 1
    n, mean, cov = combine_moments(rows, d)
    if n == 0:
        raise ValueError("no rows to fit")
    sxx, sxy = cov[:-1, :-1], cov[:-1, -1]
    beta = slopes(sxx, sxy)
    intercept = float(mean[-1] - mean[:-1] @ beta)
    return LinearFit(
        tuple(features), label, intercept, tuple(float(b) for b in beta), n, float(np.sqrt(max(cov[-1, -1], 0.0)))
    )


def streaming_regression_outliers(
    spark: SparkSession,
    tables_dir: str,
    k: float = 3.0,
    folders: StreamFolders | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Outlier flags against a least-squares fit over every clean row seen so far.

    Each micro-batch appends its new clean rows to a row table and its moment summary
    (count, sums, centred cross products) to a moment table, both under the batch id,
    so a replayed batch overwrites its own output. The fit state is the merge of all
    moment summaries; the flags are computed against it over the row table, so they
    change as rows arrive and equal the batch job once the whole table is read.
    """
    folders = _folders(spark, "streaming_regression_outliers", folders)
    stream = table_stream(spark, tables_dir, "reg_obs", files_per_trigger).dropDuplicates([regression.KEY])
    features, label = regression.feature_columns(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = regression.clean_rows(batch).persist()
        clean.write.mode("overwrite").parquet(f"{folders.output}/rows/batch={batch_id}")
        _batch_moments(clean, features, label, batch_id).write.mode("overwrite").parquet(
            f"{folders.output}/moments/batch={batch_id}"
        )
        clean.unpersist()

    run_batches(stream, folders, handle)
    moment_rows = spark.read.parquet(f"{folders.output}/moments").orderBy("batch").collect()
    fit = fit_from_moments([r.asDict() for r in moment_rows], features, label)
    rows = spark.read.parquet(f"{folders.output}/rows").drop("batch")
    sd = regression.residual_spread(rows.select(fit.residual().alias("residual")))
    return rows.select(regression.KEY, regression.outlier_flag(fit, sd, k).alias("Outlier"))
