"""Fitted scalers kept as small statistics tables.

Fitting is one aggregation (partial per map task, so any key skew is absorbed
before the shuffle). Applying joins the statistics back: with no grouping the
table has exactly one row and is broadcast; with grouping keys it has one row
per key and Spark picks the join (adaptive execution broadcasts it when it is
measured small and splits skewed keys otherwise).

Statistics are named ``<column>_min``/``_max`` or ``<column>_mean``/``_std`` so
that inversion looks them up by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum of each column over present values, per ``by`` group."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"{c}_min"), F.max(c).cast("double").alias(f"{c}_max")]
    return df.groupBy(*by).agg(*aggs)


def fit_standard(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and population standard deviation of each column, per ``by`` group."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    return df.groupBy(*by).agg(*aggs)


def attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join fitted statistics to the rows they apply to."""
    if not by:
        return df.crossJoin(F.broadcast(stats))
    return df.join(stats, list(by), "left")


def minmax_expr(c: str, out_range: tuple[float, float] = (0.0, 1.0)) -> Column:
    """(x - min) / (max - min) mapped into ``out_range``; a constant column gives the low end."""
    lo, hi = out_range
    x, mn, mx = F.col(c), F.col(f"{c}_min"), F.col(f"{c}_max")
    span = mx - mn
    unit = F.when(span == 0, F.lit(0.0)).otherwise((x - mn) / span)
    scaled = unit if (lo, hi) == (0.0, 1.0) else unit * (hi - lo) + lo
    return F.when(x.isNotNull(), scaled)


def standard_expr(c: str) -> Column:
    """(x - mean) / std, with a zero deviation taken as 1."""
    sd = F.col(f"{c}_std")
    return (F.col(c) - F.col(f"{c}_mean")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)


def inverse_minmax_expr(value: str | Column, stat_col: str) -> Column:
    """Map a [0, 1]-scaled value back to the units of ``stat_col``."""
    v = F.col(value) if isinstance(value, str) else value
    mn, mx = F.col(f"{stat_col}_min"), F.col(f"{stat_col}_max")
    return v * (mx - mn) + mn


def inverse_standard_expr(value: str | Column, stat_col: str) -> Column:
    """Map a z-score back to the units of ``stat_col``."""
    v = F.col(value) if isinstance(value, str) else value
    sd = F.col(f"{stat_col}_std")
    return v * F.when(sd == 0, F.lit(1.0)).otherwise(sd) + F.col(f"{stat_col}_mean")


def _stat_names(stats: DataFrame, by: Sequence[str]) -> list[str]:
    return [c for c in stats.columns if c not in by]


def apply_minmax(df: DataFrame, stats: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Scale ``cols`` with fitted min-max statistics; values outside the fit are not clipped."""
    joined = attach_stats(df, stats, by)
    return joined.withColumns({c: minmax_expr(c) for c in cols}).drop(*_stat_names(stats, by))


def apply_standard(df: DataFrame, stats: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Z-score ``cols`` with fitted statistics."""
    joined = attach_stats(df, stats, by)
    return joined.withColumns({c: standard_expr(c) for c in cols}).drop(*_stat_names(stats, by))


def minmax_table(stats: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Long form of min-max statistics: one row per (group, column) with min and max."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}_min").alias("min"),
                                 F.col(f"{c}_max").alias("max")) for c in cols])
    return stats.select(*by, F.inline(entries))


def minmax_from_table(table: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Wide min-max statistics rebuilt from their long form."""
    aggs = []
    for c in cols:
        aggs += [F.max(F.when(F.col("column") == c, F.col("min"))).alias(f"{c}_min"),
                 F.max(F.when(F.col("column") == c, F.col("max"))).alias(f"{c}_max")]
    return table.groupBy(*by).agg(*aggs)
