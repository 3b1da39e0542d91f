"""Distance joins between 3-D points of the same group (for example one snapshot).

Points are rows ``group..., id, x, y, z`` with one row per (group, id). Neither the
range join nor the nearest-neighbour search compares all pairs of a group:

* **Range join.** Space is cut into cubes of twice the search distance, so a point's
  partners lie in at most eight of them, two along each axis. One side is copied to those
  eight cube keys and equi-joined with the other side on (group, cube), then the exact
  distance filter runs. The join shuffles on the cube key, so a dense group is spread
  over many keys, and adaptive execution splits a cube that is still too large.
* **Nearest neighbour.** The same cube join with a search distance per group that starts
  near the mean spacing of the group. All points within that distance are seen, so the
  closest of them is the nearest. Points that see none retry with twice the distance.
  Each round is checkpointed, so lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cormorant.session import cut_lineage

AXES = ("x", "y", "z")
#: A cube's side in search distances. The bit above 2 covers rounding, so that no point at exactly the search distance is missed.
CUBE_SIDE = 2.000001
#: Up to so many points are broadcast to search for their neighbours. Their copies take about 7 MB, whatever the size of the input.
FEW_POINTS = 5_000


def _cubes_in_reach(reach: Column) -> Column:
    """The eight cubes that a point's search distance touches: two along each axis."""
    lower = [F.floor(F.col(a) / (reach * CUBE_SIDE) - 0.5).cast("long") for a in AXES]
    corners = [F.struct(*[(c + step).alias(f"_c{a}") for c, step, a in zip(lower, steps, AXES)]) for steps in product((0, 1), repeat=3)]
    return F.array(*corners)


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    reach: Column,
) -> DataFrame:
    """Pairs (left point, right point) of the same group that are at most ``reach`` apart.
    ``reach`` may be a literal or a column present on both inputs. Output columns:
    group..., id, x, y, z, other_id, ox, oy, oz, distance (self-pairs included)."""
    g = list(group_cols)
    lhs = left.select(*g, id_col, *AXES, F.explode(_cubes_in_reach(reach)).alias("_c")).select(
        *g, id_col, *AXES, "_c._cx", "_c._cy", "_c._cz"
    )
    rhs = right.select(
        *g,
        F.col(id_col).alias("other_id"),
        *[F.col(a).alias(f"o{a}") for a in AXES],
        *[F.floor(F.col(a) / (reach * CUBE_SIDE)).cast("long").alias(f"_c{a}") for a in AXES],
        reach.alias("_reach"),
    )
    joined = lhs.join(rhs, [*g, "_cx", "_cy", "_cz"]).drop("_cx", "_cy", "_cz")
    dx, dy, dz = (F.col(a) - F.col(f"o{a}") for a in AXES)
    return joined.withColumn("distance", F.sqrt(dx * dx + dy * dy + dz * dz)).filter(F.col("distance") <= F.col("_reach")).drop("_reach")


def radius_pairs(points: DataFrame, group_cols: Sequence[str], id_col: str, radius: float) -> DataFrame:
    """Ordered pairs of distinct points of a group with 0 < distance < radius (both
    bounds strict). Columns: group..., id, x, y, z, other_id, ox, oy, oz, distance."""
    pairs = candidate_pairs(points, points, group_cols, id_col, F.lit(float(radius))).filter(
        (F.col(id_col) != F.col("other_id")) & (F.col("distance") > 0.0) & (F.col("distance") < F.lit(float(radius)))
    )
    # The second point of a candidate pair is never copied, so all pairs of one point come out of one task and sum up there.
    return pairs.select(
        *group_cols,
        F.col("other_id").alias(id_col),
        *[F.col(f"o{a}").alias(a) for a in AXES],
        F.col(id_col).alias("other_id"),
        *[F.col(a).alias(f"o{a}") for a in AXES],
        "distance",
    )


def start_side(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: point count and a first search distance of twice the mean spacing
    estimated from the per-axis spread, never below 1e-6."""
    n = F.count(F.lit(1))
    spread = F.stddev_pop("x") * F.stddev_pop("y") * F.stddev_pop("z")
    extent = F.greatest(*[F.max(a) - F.min(a) for a in AXES])
    side = F.greatest(F.lit(2.0) * F.pow(spread / n, F.lit(1.0 / 3.0)), extent / n, F.lit(1e-6))
    return points.groupBy(*group_cols).agg(n.alias("_n"), side.alias("_side"))


def nearest_other(
    points: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    max_rounds: int = 200,
) -> DataFrame:
    """For every point, the nearest other point of its group (coincident points count at
    distance 0; ties go to the lowest id). Columns: group..., id, x, y, z, nearest_id,
    nx, ny, nz, distance; all five nearest columns are null for a point alone in its
    group."""
    g = list(group_cols)
    key = [*g, id_col]
    base = cut_lineage(points.select(*key, *AXES).join(start_side(points, g), g))
    lone = base.filter(F.col("_n") == 1)
    points = base.filter(F.col("_n") > 1).drop("_n")
    pending = asking = points
    found: list[DataFrame] = []
    for n_doubled in range(max_rounds):
        reach = F.col("_side") * 2.0**n_doubled
        cands = candidate_pairs(asking, points, g, id_col, reach).filter(F.col(id_col) != F.col("other_id"))
        best = cands.groupBy(*key).agg(
            F.min(F.struct("distance", "other_id", "ox", "oy", "oz")).alias("_b")
        )
        reached = cut_lineage(pending.join(best, key, "left"))
        found.append(
            reached.filter(F.col("_b").isNotNull()).select(
                *key,
                *AXES,
                F.col("_b.other_id").alias("nearest_id"),
                F.col("_b.ox").alias("nx"),
                F.col("_b.oy").alias("ny"),
                F.col("_b.oz").alias("nz"),
                F.col("_b.distance").alias("distance"),
            )
        )
        pending = reached.filter(F.col("_b").isNull()).drop("_b")
        n_pending = pending.count()
        if n_pending == 0:
            break
        # The last stragglers go to all points, which then need no shuffle.
        asking = F.broadcast(pending) if n_pending <= FEW_POINTS else pending
    else:
        raise RuntimeError("nearest-neighbour search did not converge")
    out = lone.select(
        *key,
        *AXES,
        F.lit(None).cast("long").alias("nearest_id"),
        *[F.lit(None).cast("double").alias(c) for c in ("nx", "ny", "nz", "distance")],
    )
    for part in found:
        out = out.unionByName(part)
    return out


def weighted_offset(pairs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inverse-square weighted mean offset of each point from its partners:
    sum((p - q) / d^2) / sum(1 / d^2), with the number of partners."""
    w = F.lit(1.0) / (F.col("distance") * F.col("distance"))
    sums = [F.sum((F.col(a) - F.col(f"o{a}")) * w).alias(f"_s{a}") for a in AXES]
    agg = pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("neighbors"), F.sum(w).alias("_w"), *sums)
    return agg.select(*key, "neighbors", *[(F.col(f"_s{a}") / F.col("_w")).alias(f"sep_{a}") for a in AXES])
