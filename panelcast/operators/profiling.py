"""Table profiles: missing values, column statistics and class counts, plus row concatenation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import is_missing


def missing_counts(df: DataFrame, double_cols: Sequence[str] = ()) -> DataFrame:
    """One row per column: its name, the number of rows and how many values are missing.

    A value is missing when it is NULL, or NaN in one of ``double_cols``. All
    counts come from one aggregation pass; the wide result row is unpivoted.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(c, c in double_cols)).alias(f"_m{k}") for k, c in enumerate(cols)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                                 F.col(f"_m{k}").alias("missing")) for k, c in enumerate(cols)])
    return wide.select(F.inline(entries))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, count of present values (not NULL,
    not NaN) and, over present values, mean, minimum and maximum as doubles."""
    aggs = []
    names = []
    for k, field in enumerate(df.schema.fields):
        c = field.name
        numeric = isinstance(field.dataType, T.NumericType)
        is_double = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        present = ~is_missing(c, is_double)
        v = F.when(present, F.col(c))
        aggs.append(F.count_if(present).alias(f"_p{k}"))
        if numeric:
            aggs += [F.avg(v).alias(f"_a{k}"), F.min(v).cast("double").alias(f"_lo{k}"),
                     F.max(v).cast("double").alias(f"_hi{k}")]
        names.append((k, c, field.dataType.simpleString(), numeric))
    wide = df.agg(*aggs)
    null = F.lit(None).cast("double")
    entries = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"_p{k}").alias("present"),
        (F.col(f"_a{k}") if num else null).alias("mean"),
        (F.col(f"_lo{k}") if num else null).alias("minimum"),
        (F.col(f"_hi{k}") if num else null).alias("maximum")) for k, c, t, num in names])
    return wide.select(F.inline(entries))


def ranked_counts(df: DataFrame, col: str, count_col: str = "rows", rank_col: str = "rank") -> DataFrame:
    """Rows per value of ``col``, ranked by count descending (ties: smaller value first).

    The ranking runs over the aggregated table (one row per value), which is small.
    """
    from pyspark.sql import Window
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    rank = F.row_number().over(Window.orderBy(F.desc(count_col), F.asc(col)))
    return counts.select(col, count_col, rank.cast("int").alias(rank_col))


def concat_rows(frames: Sequence[DataFrame], source_col: str = "source_no") -> DataFrame:
    """Append tables with the same columns, keeping duplicates, each row tagged with the
    number of the table it came from."""
    tagged = [f.select(F.lit(k).cast("int").alias(source_col), *f.columns) for k, f in enumerate(frames)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f)
    return out
