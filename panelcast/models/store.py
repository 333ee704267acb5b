"""Models as weights tables: one row per named tensor with its shape and flat values.

A weights table is small (its size depends on the model, never on the data),
so it is built on the driver, stored as Parquet and broadcast to score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("shape", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("values", T.ArrayType(T.DoubleType(), False), False),
])


def weights_table(spark: SparkSession, params: dict[str, np.ndarray]) -> DataFrame:
    """The weights table of named arrays (values flattened row-major)."""
    rows = [(name, [int(d) for d in np.shape(a)] or [1], [float(v) for v in np.ravel(a)])
            for name, a in params.items()]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA).coalesce(1)


def save_weights(spark: SparkSession, params: dict[str, np.ndarray], path: str) -> str:
    """Store a model's weights table at ``path`` (never overwriting)."""
    weights_table(spark, params).write.mode("errorifexists").parquet(path)
    return path


def load_weights(spark: SparkSession, path: str,
                 expected: dict[str, tuple[int, ...]] | None = None) -> dict[str, np.ndarray]:
    """Reload a weights table and check every tensor.

    Each row's value count must match its shape, and with ``expected`` the
    names and shapes must be exactly those given; any mismatch is an error.
    """
    rows = spark.read.schema(WEIGHTS_SCHEMA).parquet(path).collect()
    params: dict[str, np.ndarray] = {}
    for r in rows:
        shape = tuple(r["shape"])
        values = np.asarray(r["values"], dtype=np.float64)
        if values.size != int(np.prod(shape)):
            raise ValueError(f"tensor {r['name']!r} holds {values.size} values for shape {shape}")
        params[r["name"]] = values.reshape(shape)
    if expected is not None:
        got = {k: tuple(v.shape) for k, v in params.items()}
        want = {k: tuple(v) for k, v in expected.items()}
        if got != want:
            raise ValueError(f"stored shapes {got} do not match the model's {want}")
    return params
