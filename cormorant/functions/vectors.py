"""Three-component vector arithmetic on (x, y, z) column triples.

Every helper builds native expressions, so the work stays inside whole-stage codegen.
Divisions are guarded with ``when`` so ANSI mode never sees a zero divisor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Vec = tuple[Column, Column, Column]


def cols(*names: str) -> Vec:
    a, b, c = (F.col(n) for n in names)
    return a, b, c


def norm(v: Vec) -> Column:
    """Euclidean length."""
    return F.sqrt(v[0] * v[0] + v[1] * v[1] + v[2] * v[2])


def distance(a: Vec, b: Vec) -> Column:
    return norm(sub(a, b))


def sub(a: Vec, b: Vec) -> Vec:
    return a[0] - b[0], a[1] - b[1], a[2] - b[2]


def add(a: Vec, b: Vec, scale: float | Column = 1.0) -> Vec:
    """Element-wise a + scale * b."""
    return a[0] + b[0] * scale, a[1] + b[1] * scale, a[2] + b[2] * scale


def scale(v: Vec, factor: Column | float) -> Vec:
    return v[0] * factor, v[1] * factor, v[2] * factor


def clamp_factor(length: Column, lo: float, hi: float, eps: float = 1e-10) -> Column:
    """Factor that rescales a vector of ``length`` into [lo, hi] keeping its direction;
    zero for a vector shorter than ``eps``."""
    return (
        F.when(length < F.lit(eps), F.lit(0.0))
        .when(length < F.lit(lo), F.lit(lo) / length)
        .when(length > F.lit(hi), F.lit(hi) / length)
        .otherwise(F.lit(1.0))
    )


def clamp_norm(v: Vec, lo: float, hi: float, eps: float = 1e-10) -> Vec:
    return scale(v, clamp_factor(norm(v), lo, hi, eps))


def finite_triple(arr: Column) -> Column:
    """True when ``arr`` is a non-null array of exactly 3 finite numbers."""
    return F.coalesce(
        arr.isNotNull()
        & (F.size(arr) == 3)
        & F.forall(arr, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf")))),
        F.lit(False),
    )


def unpack(arr: Column, names: Sequence[str], valid: Column | None = None) -> list[Column]:
    """The three elements of ``arr`` as named double columns, null unless ``valid``."""
    out = []
    for i, n in enumerate(names):
        e = F.get(arr, i).cast("double")
        out.append((F.when(valid, e) if valid is not None else e).alias(n))
    return out
