"""Ordered train/test splits, per-key folds and training batches.

All of these work on a position column (see ``series.sequence_index``), so a
split never depends on storage order or on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import seeded_hash
from panelcast.operators.series import sequence_index


def fraction_cut(length: str | Column, fraction: float) -> Column:
    """floor(n * fraction) in double arithmetic (90 rows at 0.7 give 62)."""
    n = F.col(length) if isinstance(length, str) else length
    return F.floor(n.cast("double") * F.lit(float(fraction))).cast("bigint")


def side_at(index_col: str, cut: int | Column) -> Column:
    """'train' for positions before ``cut``, else 'test'."""
    c = F.lit(cut) if isinstance(cut, int) else cut
    return F.when(F.col(index_col) < c, F.lit("train")).otherwise(F.lit("test"))


def split_at(df: DataFrame, index_col: str, k: int, out_col: str = "side") -> DataFrame:
    """First ``k`` positions of every key train, the rest test."""
    return df.withColumn(out_col, side_at(index_col, k))


def split_fraction(df: DataFrame, index_col: str, length_col: str, fraction: float,
                   out_col: str = "side") -> DataFrame:
    """The first floor(n * fraction) positions of every key train, the rest test."""
    return df.withColumn(out_col, side_at(index_col, fraction_cut(length_col, fraction)))


def split_with_context(df: DataFrame, index_col: str, length_col: str, fraction: float,
                       context: int, out_col: str = "side") -> DataFrame:
    """Split at floor(n * fraction) and let the test side start ``context`` rows early.

    Rows in the overlap appear twice, once per side, so every test target has
    its full history on the test side.
    """
    i = F.col(index_col)
    cut = fraction_cut(length_col, fraction)
    sides = F.array_compact(F.array(
        F.when(i < cut, F.lit("train")),
        F.when(i >= F.greatest(cut - context, F.lit(0)), F.lit("test"))))
    return df.withColumn(out_col, F.explode(sides))


def blocked_folds(df: DataFrame, index_col: str, length_col: str, k: int = 10,
                  fold_col: str = "fold", out_col: str = "side") -> DataFrame:
    """One row per (row, fold): fold j tests positions [j*m, (j+1)*m), m = n div k.

    Positions at or beyond k*m are never tested; train and test are disjoint
    within each fold.
    """
    i = F.col(index_col)
    m = F.floor(F.col(length_col) / k)
    out = df.withColumn(fold_col, F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    out = out.withColumn(fold_col, F.col(fold_col).cast("int"))
    j = F.col(fold_col)
    test = (i >= j * m) & (i < (j + 1) * m)
    return out.withColumn(out_col, F.when(test, F.lit("test")).otherwise(F.lit("train")))


def test_fold(index_col: str, length_col: str, k: int = 10) -> Column:
    """The single fold whose test block holds the row, or NULL if it is never tested."""
    m = F.floor(F.col(length_col) / k)
    j = F.when(m > 0, F.floor(F.col(index_col) / m))
    return F.when(j < k, j.cast("int"))


def assign_batches(df: DataFrame, id_col: str, size: int, epochs: int, seed: int = 0,
                   drop_last: bool = True) -> DataFrame:
    """Reshuffled fixed-size batches for each epoch.

    For epoch e rows are ordered by the seeded hash of ``'<seed>:<e>:<id>'`` and
    then by id; batch = position div size. With ``drop_last`` the rows of a
    final short batch are left out. Each epoch is one long series, so positions
    come from the skew-safe range-partitioned numbering.
    """
    per_epoch = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    per_epoch = per_epoch.withColumn("epoch", F.col("epoch").cast("int"))
    h = seeded_hash(seed, F.concat_ws(":", F.col("epoch").cast("string"), F.col(id_col).cast("string")))
    per_epoch = per_epoch.withColumn("_h", h)
    numbered = sequence_index(per_epoch, ["epoch"], ["_h", id_col], index_col="_i", length_col="_n")
    out = numbered.withColumn("batch", F.floor(F.col("_i") / size).cast("bigint"))
    if drop_last:
        out = out.filter(F.col("_i") < F.floor(F.col("_n") / size) * size)
    return out.drop("_h", "_i", "_n")


def hash_split(df: DataFrame, key: str, every: int, seed: int = 0, out_col: str = "side") -> DataFrame:
    """'test' for keys whose seeded hash is divisible by ``every``, else 'train'."""
    test = (seeded_hash(seed, key) % every) == 0
    return df.withColumn(out_col, F.when(test, F.lit("test")).otherwise(F.lit("train")))


def rows_between(df: DataFrame, index_col: str, start: int, stop: int) -> DataFrame:
    """Rows whose position lies in the half-open range [start, stop)."""
    i = F.col(index_col)
    return df.filter((i >= start) & (i < stop))

