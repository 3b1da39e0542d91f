"""Fully connected network scoring with NumPy on Arrow batches.

A network is a list of layers ``(W, b, activation)``, W of shape (units, inputs).
Weights come either from a layer table (one row per output unit) or from a seeded
generator. Table weights are checked for shape and stored as one file per layer, which
the workers read in turn; generated weights are rebuilt inside each Python worker from
the seed. Either way no weight passes through the driver.

Scoring is a scalar pandas UDF: each Arrow batch of feature arrays becomes one matrix,
multiplied through the layers in float64. Rows whose features are null (invalid rows
are nulled before the UDF) give null logits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cormorant.session import output_path
from cormorant.sources.files import write_files

@dataclass(frozen=True)
class Layer:
    """A layer in a file: for each unit its bias and its weights, as 64-bit floats."""

    path: str
    units: int
    inputs: int
    activation: str  # "relu" or "none"


def network_from_table(layers_df: DataFrame, model_id: int, n_inputs: int) -> list[Layer]:
    """Validate one model of a layer table (``model_id, layer, unit, weights, bias, activation``) and store its layers.

    Each layer becomes a file in the shared folder of the session, written by the task that holds the layer. The driver
    only sees a summary of each layer, so the model can be of any size as long as a single layer fits a task.
    """
    model = layers_df.filter(F.col("model_id") == F.lit(model_id))
    found = model.groupBy("layer").agg(
        F.count(F.lit(1)).alias("units"),
        (F.count_distinct("unit") == F.max("unit") + 1).alias("numbered"),
        F.min("unit").alias("first"),
        F.min(F.size("weights")).alias("fewest"),
        F.max(F.size("weights")).alias("most"),
        F.sort_array(F.collect_set("activation")).alias("activations"),
    )
    found = found.orderBy("layer").collect()
    if not found:
        raise ValueError(f"model {model_id} has no layers")
    folder, layers = output_path(layers_df.sparkSession, "network"), []
    for position, layer in enumerate(found, start=1):
        if layer["layer"] != position:
            raise ValueError(f"model {model_id}: layers are not numbered 1..n")
        if not layer["numbered"] or layer["first"] != 0 or layer["units"] <= 0:
            raise ValueError(f"model {model_id} layer {position}: units are not 0..n-1")
        if len(layer["activations"]) != 1 or layer["activations"][0] not in ("relu", "none"):
            raise ValueError(f"model {model_id} layer {position}: mixed or unknown activation {set(layer['activations'])}")
        if not layer["fewest"] == layer["most"] == n_inputs:
            raise ValueError(f"model {model_id} layer {position}: expected {n_inputs} inputs")
        layers.append(Layer(f"{folder}/{position}.f64", layer["units"], n_inputs, layer["activations"][0]))
        n_inputs = layer["units"]

    def pack(units: pa.Table) -> pa.Table:
        units = units.sort_by("unit")
        weights = units["weights"].combine_chunks().flatten().to_numpy().reshape(len(units), -1)
        content = np.column_stack([units["bias"].to_numpy(), weights]).tobytes()
        return pa.table({"file": [f"{units['layer'][0].as_py()}.f64"], "content": pa.array([content], pa.binary())})

    packed = model.select("layer", "unit", "weights", "bias").groupBy("layer").applyInArrow(pack, "file string, content binary")
    write_files(packed, folder)
    return layers


def seeded_layers(seed: int, sizes: tuple[int, ...], dtype: str = "float32") -> list[tuple]:
    """Random network with PyTorch's default linear-layer initialisation,
    U(-1/sqrt(fan_in), 1/sqrt(fan_in)) for weights and biases, ReLU between layers;
    deterministic in (seed, sizes). Returns ``(W, b, is_relu)`` tuples."""
    layers = []
    for i, (n_in, n_out) in enumerate(zip(sizes[:-1], sizes[1:])):
        rng = np.random.default_rng([seed, i])
        bound = 1.0 / np.sqrt(n_in)
        w = rng.uniform(-bound, bound, size=(n_out, n_in)).astype(dtype)
        b = rng.uniform(-bound, bound, size=n_out).astype(dtype)
        layers.append((w, b, i < len(sizes) - 2))
    return layers


def _scorer(get_layers, dtype):
    """Batch scoring function for a pandas UDF. It references nothing from this package,
    so executors only need NumPy and pandas."""

    def score(features: pd.Series) -> pd.Series:
        import numpy as np
        import pandas as pd

        out = [None] * len(features)
        mask = features.notna().to_numpy()
        if mask.any():
            h = np.stack(features[mask].to_numpy()).astype(dtype)
            for w, b, relu in get_layers():
                h = h @ w.T + b
                if relu:
                    np.maximum(h, 0, out=h)
            for i, row in zip(np.flatnonzero(mask), h.astype(np.float64)):
                out[i] = row
        return pd.Series(out, dtype=object)

    return score


def logits_column(features: Column, layers: list[Layer]) -> Column:
    """Logits of a stored network for each feature array (null stays null).

    A batch of rows passes through one layer after the other, and each layer is read when its turn comes, so that a
    worker never holds more than one."""
    parts = [(layer.path.removeprefix("file:"), layer.units, layer.activation == "relu") for layer in layers]

    def stored():
        import numpy as np
        from pyarrow import fs as pafs

        for path, units, relu in parts:
            filesystem, place = pafs.FileSystem.from_uri(path)
            with filesystem.open_input_file(place) as file:
                values = np.frombuffer(file.read(), np.float64).reshape(units, -1)
            yield values[:, 1:], values[:, 0], relu

    fn = pandas_udf(_scorer(stored, np.float64), "array<double>")
    return fn(features)


def seeded_logits_column(features: Column, seed: int, sizes: tuple[int, ...]) -> Column:
    """Logits of the seeded random network (the same weights as ``seeded_layers``);
    weights are built once per Python worker, kept in a worker-level registry module,
    and never travel from the driver."""
    def layers():
        import sys
        import types

        import numpy as np

        def build(seed, sizes):
            out = []
            for i, (n_in, n_out) in enumerate(zip(sizes[:-1], sizes[1:])):
                rng = np.random.default_rng([seed, i])
                bound = 1.0 / np.sqrt(n_in)
                w = rng.uniform(-bound, bound, size=(n_out, n_in)).astype("float32")
                b = rng.uniform(-bound, bound, size=n_out).astype("float32")
                out.append((w, b, i < len(sizes) - 2))
            return out

        registry = sys.modules.setdefault("_cormorant_worker_models", types.ModuleType("_cormorant_worker_models"))
        models = registry.__dict__.setdefault("models", {})
        key = (seed, sizes)
        if key not in models:
            models.clear()
            models[key] = build(seed, sizes)
        return models[key]

    fn = pandas_udf(_scorer(layers, np.float32), "array<double>")
    return fn(features)


def argmax(values: Column) -> Column:
    """Zero-based index of the largest element; the lowest index wins a tie."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def valid_features(features: Column, n_inputs: int) -> Column:
    """Non-null array of exactly ``n_inputs`` elements, none null or NaN."""
    return F.coalesce(
        features.isNotNull()
        & (F.size(features) == n_inputs)
        & F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x)),
        F.lit(False),
    )


def feature_status(features: Column, n_inputs: int) -> Column:
    """First problem of a feature array: null, wrong_length, null_value, nan, else ok
    (infinite values count as nan)."""
    return (
        F.when(features.isNull(), F.lit("null"))
        .when(F.size(features) != n_inputs, F.lit("wrong_length"))
        .when(F.exists(features, lambda x: x.isNull()), F.lit("null_value"))
        .when(F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit("nan"))
        .otherwise(F.lit("ok"))
    )


def gaussian_vectors(ids: DataFrame, id_col: str, dim: int, seed: int) -> Column:
    """``dim`` standard-normal floats per row, a pure function of (seed, id, component):
    Box-Muller on two 53-bit uniforms hashed from those three numbers, so the values do
    not depend on partitioning and need no Python."""
    scale = 2.0 ** -53

    def uniform(j, salt):
        h = F.xxhash64(F.lit(seed), F.col(id_col), j * 2 + salt)
        return F.shiftrightunsigned(h, 11).cast("double") * F.lit(scale)

    def normal(j):
        u1 = F.lit(1.0) - uniform(j, 0)
        u2 = uniform(j, 1)
        return (F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * np.pi) * u2)).cast("float")

    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), normal)
