"""Categorical encodings with a fitted, sorted vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


START_CHARACTERS = 2


def fit_levels(df: DataFrame, col: str, level_col: str = "level") -> DataFrame:
    """The distinct non-NULL values of ``col`` sorted by code point, numbered from 0.

    Free text can have very many distinct values. So they are numbered within groups that
    share their first characters, and each group starts where the ones before it end; only
    the sizes of these groups meet in one task.
    """
    values = df.select(col).filter(F.col(col).isNotNull()).distinct().withColumn("_start", F.substring(col, 1, START_CHARACTERS))
    sizes = values.groupBy(F.col("_start").alias("_of")).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_of", (F.sum("_size").over(Window.orderBy("_of")) - F.col("_size")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_start").orderBy(col)) - 1 + F.col("_before")
    return values.join(before, F.col("_start") == F.col("_of")).select(col, rank.cast("int").alias(level_col))


def index_categories(df: DataFrame, col: str, level_col: str = "level",
                     levels: DataFrame | None = None) -> DataFrame:
    """Add each row's level in a fitted vocabulary (NULL for NULL or unseen values)."""
    vocab = levels if levels is not None else fit_levels(df, col, level_col)
    return df.join(vocab, col, "left")


def one_hot_columns(df: DataFrame, col: str, levels: Sequence[str]) -> DataFrame:
    """Replace ``col`` by one 0/1 integer column ``<col>_<level>`` per level; a NULL or
    unknown value gives all zeros."""
    flags = {f"{col}_{v}": F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)) for v in levels}
    return df.withColumns(flags).drop(col)
