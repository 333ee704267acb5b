"""Cleaning operators: projections by name or position, sentinel filters and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null


def select_positions(df: DataFrame, positions: Sequence[int | slice]) -> DataFrame:
    """Keep columns by position, in the given order: single ones (negative positions count from the end) and slices."""
    cols = df.columns
    return df.select(*[c for p in positions for c in (cols[p] if isinstance(p, slice) else [cols[p]])])


def drop_sentinels(df: DataFrame, cols: Sequence[str], token: str = "-") -> DataFrame:
    """Keep rows where no listed column equals ``token``; NULLs are kept."""
    marked = F.lit(False)
    for c in cols:
        marked = marked | F.col(c).eqNullSafe(token)
    return df.filter(~marked)


def strict_int(c: str) -> Column:
    """A number as an int, cut toward zero; NaN and values beyond int stop the job."""
    x = F.col(c)
    fits = x.isNull() | ((x > -(2.0 ** 31) - 1) & (x < 2.0 ** 31))
    return F.when(fits, x.cast("int")).otherwise(F.raise_error(F.concat(F.lit(f"{c} is no int: "), x.cast("string"))))


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill missing values (NULL or NaN) with the mean of the column's present values.

    The means are one aggregate row, broadcast to every partition.
    """
    clean = df.withColumns({c: nan_to_null(c) for c in cols})
    means = clean.agg(*[F.avg(c).alias(f"_{c}_mean") for c in cols])
    filled = clean.crossJoin(F.broadcast(means))
    return filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_{c}_mean")) for c in cols}) \
                 .drop(*[f"_{c}_mean" for c in cols])
