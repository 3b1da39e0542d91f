"""Flock jobs over position snapshots: validation, neighbour joins, the leader,
cohesion, separation and speed rules, and one update step of every snapshot.

A snapshot is one (run_id, frame). Valid birds have a position of three finite numbers;
repeated deliveries of a (run_id, frame, bird_id) are identical and collapse to one row.
Bird 0 of each snapshot is the leader. All neighbour work is done by the cube joins in
``cormorant.operators.spatial``, never by pairing all birds of a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.functions import vectors as V
from cormorant.operators import spatial
from cormorant.operators.animation import animations, frame_blocks
from cormorant.session import cut_lineage, output_path
from cormorant.sources.files import write_files
from cormorant.sources.tables import read_table

SNAPSHOT = ["run_id", "frame"]
BIRD = ["run_id", "frame", "bird_id"]
LEADER_ID = 0
# Rule constants of the flock model.
SEPARATION_RADIUS = 10.0
ISOLATION_DISTANCE = 20.0
LEADER_DEAD_ZONE = 10.0
MIN_SPEED = 10.0
MAX_SPEED = 30.0
TIME_STEP = 0.25
#: Pictures are squares of so many pixels. They reach VIEW_REACH to each side of the point at VIEW_HEIGHT.
PICTURE_SIDE = 300
VIEW_REACH = 720.0
VIEW_HEIGHT = 450.0
#: Background, birds and leader, as R, G and B.
PICTURE_COLORS = bytes([255, 255, 255, 30, 60, 160, 220, 30, 30])
#: How long each frame is shown, in hundredths of a second.
FRAME_HUNDREDTHS = 10


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flock_frames")


def pos_problem() -> F.Column:
    """Why a row's position is unusable, or null when it is usable."""
    pos = F.col("pos")
    return (
        F.when(pos.isNull(), F.lit("null_pos"))
        .when(F.size(pos) != 3, F.lit("wrong_length"))
        .when(~V.finite_triple(pos), F.lit("non_finite"))
    )


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """One row per bird state with a usable position: key, x, y, z, vx, vy, vz (null
    unless vel holds 3 finite values) and recorded_at."""
    vel_ok = V.finite_triple(F.col("vel"))
    return (
        raw.filter(V.finite_triple(F.col("pos")))
        .dropDuplicates(BIRD)
        .select(
            *BIRD,
            *V.unpack(F.col("pos"), ("x", "y", "z")),
            *V.unpack(F.col("vel"), ("vx", "vy", "vz"), vel_ok),
            "recorded_at",
        )
    )


def valid_birds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_snapshots(frames(spark, tables_dir))


def load_flock_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean snapshot table, written to the shared output folder; rows with an unusable
    position go to a quarantine table with the reason."""
    raw = frames(spark, tables_dir)
    path = output_path(spark, "load_flock_snapshots")
    raw.withColumn("reason", pos_problem()).filter(F.col("reason").isNotNull()).write.parquet(f"{path}-quarantine")
    clean_snapshots(raw).write.parquet(path)
    return spark.read.parquet(path)


def radius_neighbor_pairs(spark: SparkSession, tables_dir: str, radius: float = SEPARATION_RADIUS) -> DataFrame:
    """Ordered pairs of distinct valid birds of a snapshot with 0 < distance < radius."""
    pairs = spatial.radius_pairs(valid_birds(spark, tables_dir), SNAPSHOT, "bird_id", radius)
    return pairs.select(*BIRD, "other_id", "distance")


def neighbor_counts(spark: SparkSession, tables_dir: str, radius: float = SEPARATION_RADIUS) -> DataFrame:
    """Per valid bird, the number of other birds closer than ``radius`` (zero included)."""
    birds = valid_birds(spark, tables_dir)
    counts = spatial.radius_pairs(birds, SNAPSHOT, "bird_id", radius).groupBy(*BIRD).agg(F.count(F.lit(1)).alias("n"))
    return birds.select(*BIRD).join(counts, BIRD, "left").select(
        *BIRD, F.coalesce("n", F.lit(0)).cast("long").alias("neighbors")
    )


def separation(birds: DataFrame, radius: float = SEPARATION_RADIUS) -> DataFrame:
    """Per valid bird: neighbours within ``radius`` and the separation push (zero if none)."""
    pairs = spatial.radius_pairs(birds, SNAPSHOT, "bird_id", radius)
    offsets = spatial.weighted_offset(pairs, BIRD)
    return birds.select(*BIRD).join(offsets, BIRD, "left").select(
        *BIRD,
        F.coalesce("neighbors", F.lit(0)).cast("long").alias("neighbors"),
        *[F.coalesce(f"sep_{a}", F.lit(0.0)).alias(f"sep_{a}") for a in spatial.AXES],
    )


def separation_offset(spark: SparkSession, tables_dir: str, radius: float = SEPARATION_RADIUS) -> DataFrame:
    return separation(valid_birds(spark, tables_dir), radius)


def cohesion(birds: DataFrame, isolation: float = ISOLATION_DISTANCE) -> DataFrame:
    """Per valid bird: nearest other bird, distance, isolation flag and the pull
    (q - p) d^2 applied when isolated; nulls for a bird alone in its snapshot."""
    near = spatial.nearest_other(birds.select(*BIRD, "x", "y", "z"), SNAPSHOT, "bird_id")
    isolated = F.col("distance") > F.lit(isolation)
    d2 = F.col("distance") * F.col("distance")
    pulls = [
        F.when(isolated, (F.col(f"n{a}") - F.col(a)) * d2).when(isolated.isNotNull(), F.lit(0.0)).alias(f"pull_{a}")
        for a in spatial.AXES
    ]
    return near.select(*BIRD, "nearest_id", "distance", isolated.alias("isolated"), *pulls)


def nearest_other_bird(spark: SparkSession, tables_dir: str, isolation: float = ISOLATION_DISTANCE) -> DataFrame:
    return cohesion(valid_birds(spark, tables_dir), isolation)


def isolated_birds(spark: SparkSession, tables_dir: str, isolation: float = ISOLATION_DISTANCE) -> DataFrame:
    near = spatial.nearest_other(valid_birds(spark, tables_dir).select(*BIRD, "x", "y", "z"), SNAPSHOT, "bird_id")
    return near.filter(F.col("distance") > F.lit(isolation)).select(*BIRD, "distance")


def leader_pull(birds: DataFrame, dead_zone: float = LEADER_DEAD_ZONE) -> DataFrame:
    """Per follower of a snapshot with a valid leader: distance to the leader and the
    unit vector toward it when farther than ``dead_zone``, else zero."""
    leader = birds.filter(F.col("bird_id") == LEADER_ID).select(
        *SNAPSHOT, *[F.col(a).alias(f"l{a}") for a in spatial.AXES]
    )
    followers = birds.filter(F.col("bird_id") != LEADER_ID)
    toward = V.sub(V.cols("lx", "ly", "lz"), V.cols("x", "y", "z"))
    d = V.norm(toward)
    far = d > F.lit(dead_zone)
    return followers.join(leader, SNAPSHOT).select(
        *BIRD,
        d.alias("distance"),
        *[F.when(far, c / d).otherwise(F.lit(0.0)).alias(f"dir_{a}") for c, a in zip(toward, spatial.AXES)],
    )


def leader_direction(spark: SparkSession, tables_dir: str, dead_zone: float = LEADER_DEAD_ZONE) -> DataFrame:
    return leader_pull(valid_birds(spark, tables_dir), dead_zone)


def speed_clamp(spark: SparkSession, tables_dir: str, lo: float = MIN_SPEED, hi: float = MAX_SPEED) -> DataFrame:
    """Speed of every bird state with a finite velocity, and the velocity rescaled into
    [lo, hi]; a resting bird stays at rest."""
    raw = frames(spark, tables_dir).filter(V.finite_triple(F.col("vel"))).dropDuplicates(BIRD)
    v = tuple(F.get(F.col("vel"), i) for i in range(3))
    speed = V.norm(v)
    clamped = V.scale(v, V.clamp_factor(speed, lo, hi))
    return raw.select(*BIRD, speed.alias("speed"), *[c.alias(n) for c, n in zip(clamped, ("vx", "vy", "vz"))])


def frame_stats(birds: DataFrame) -> DataFrame:
    """Per snapshot: valid birds, mean position and mean speed of the birds with a
    finite velocity."""
    speed = V.norm(V.cols("vx", "vy", "vz"))
    return birds.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("birds"),
        F.avg("x").alias("cx"),
        F.avg("y").alias("cy"),
        F.avg("z").alias("cz"),
        F.avg(speed).alias("mean_speed"),
    )


def flock_centroid_per_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frame_stats(valid_birds(spark, tables_dir))


def update_step(birds: DataFrame) -> DataFrame:
    """Advance every follower with a finite velocity by one time step: the new velocity
    is v + leader pull + cohesion pull + separation push clamped into the speed range,
    and the position moves by a quarter of it."""
    lead = leader_pull(birds).select(*BIRD, "dir_x", "dir_y", "dir_z")
    coh = cohesion(birds).select(*BIRD, "pull_x", "pull_y", "pull_z")
    sep = separation(birds).select(*BIRD, "sep_x", "sep_y", "sep_z")
    movers = birds.filter((F.col("bird_id") != LEADER_ID) & F.col("vx").isNotNull())
    joined = movers.join(lead, BIRD, "left").join(coh, BIRD, "left").join(sep, BIRD, "left")

    def part(prefix: str) -> V.Vec:
        a, b, c = (F.coalesce(F.col(f"{prefix}_{ax}"), F.lit(0.0)) for ax in spatial.AXES)
        return a, b, c

    w = V.add(V.add(V.add(V.cols("vx", "vy", "vz"), part("dir")), part("pull")), part("sep"))
    w = V.clamp_norm(w, MIN_SPEED, MAX_SPEED)
    new_pos = V.add(V.cols("x", "y", "z"), w, TIME_STEP)
    return joined.select(
        *BIRD,
        *[c.alias(n) for c, n in zip(new_pos, ("x", "y", "z"))],
        *[c.alias(n) for c, n in zip(w, ("vx", "vy", "vz"))],
    )


def flock_update_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update step of every snapshot. The valid snapshot table is read and cleaned
    once (checkpointed), the next-frame table is written to the shared output folder and
    read back."""
    birds = cut_lineage(valid_birds(spark, tables_dir))
    path = output_path(spark, "flock_update_step")
    update_step(birds).write.parquet(path)
    return spark.read.parquet(path)


def bird_pixels(birds: DataFrame) -> DataFrame:
    """Where the birds of each snapshot fall on a square picture: run_id, frame, pixel_y, pixel_x, birds, has_leader.

    The view is parallel, from the side and above, with the flock's starting point in the middle.
    """
    x, y, z = V.cols("x", "y", "z")
    across = -(x + y) / F.sqrt(F.lit(2.0))
    up = (x - y) / F.sqrt(F.lit(8.0)) + (z - VIEW_HEIGHT) * F.sqrt(F.lit(3.0)) / 2
    size = 2 * VIEW_REACH / PICTURE_SIDE
    placed = birds.select(
        *BIRD, F.floor((VIEW_REACH - up) / size).alias("pixel_y"), F.floor((across + VIEW_REACH) / size).alias("pixel_x")
    )
    shown = placed.where(F.col("pixel_y").between(0, PICTURE_SIDE - 1) & F.col("pixel_x").between(0, PICTURE_SIDE - 1))
    return shown.groupBy(*SNAPSHOT, F.col("pixel_y").cast("int").alias("pixel_y"), F.col("pixel_x").cast("int").alias("pixel_x")).agg(
        F.count("*").alias("birds"), F.max(F.col("bird_id") == LEADER_ID).alias("has_leader")
    )


def write_flock_animations(snapshots: DataFrame, pixels: DataFrame, folder: str) -> None:
    """Write ``run_<run_id>.gif`` for each run, with every snapshot in order, also those without a visible bird."""
    spot = F.struct((F.col("pixel_y") * PICTURE_SIDE + F.col("pixel_x")).alias("place"), F.when(F.col("has_leader"), 2).otherwise(1).alias("color"))
    drawn = pixels.groupBy(*SNAPSHOT).agg(F.collect_list(spot).alias("spots"))
    blocks = snapshots.select(*SNAPSHOT).distinct().join(drawn, SNAPSHOT, "left")
    blocks = blocks.select(*SNAPSHOT, frame_blocks(F.col("spots"), PICTURE_SIDE, FRAME_HUNDREDTHS).alias("block"))
    files = animations(blocks, "run_id", "frame", PICTURE_SIDE, PICTURE_COLORS)
    write_files(files.select(F.concat(F.lit("run_"), "run_id", F.lit(".gif")).alias("file"), "content"), folder)


def flock_animation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw every snapshot, save one animated GIF per run below the shared output folder, and return the drawn pixels."""
    path = output_path(spark, "flock_animation")
    bird_pixels(valid_birds(spark, tables_dir)).write.parquet(f"{path}/pixels")
    pixels = spark.read.parquet(f"{path}/pixels")
    write_flock_animations(frames(spark, tables_dir), pixels, f"{path}/animations")
    return pixels
