"""Position-based operators over keyed, ordered series.

Spark rows have no position, so every operator here takes ``keys`` (the series
identity, possibly empty) and ``order`` (columns that, together with ``keys``,
identify a row uniquely).

Skew is the main design constraint: one key (a shared demo account, a busy
symbol) may hold a large share of all rows, and a window partitioned by the key
alone would run that whole series in one task. So long series are cut into buckets
by their leading order column, rows are numbered within buckets, and the row
counts of earlier buckets are added. Look-back windows run over fixed-size blocks
of positions, each block carrying a copy of the few rows it needs from the block
before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per look-back block; a block is the unit of work of a look-back window.
DEFAULT_BLOCK_ROWS = 8192

# Rows of one series that are numbered in one task. Longer series are cut into buckets; at most
# one series per this many rows is longer, which bounds the tables of long series and of buckets.
BUCKET_ROWS = 65_536


def _same_keys(keys: Sequence[str]) -> Column:
    """Join condition between ``keys`` and their copies named ``_of_<key>``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return cond


def _as_number(df: DataFrame, order: str | Column) -> Column:
    """The order column as a double that never falls where the column rises (NaN counts as missing)."""
    value = F.col(order) if isinstance(order, str) else order
    kind = df.select(value).schema[0].dataType
    if isinstance(kind, T.NumericType):
        return F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        day = F.unix_date(value.cast("date")).cast("double")
        if isinstance(kind, T.DateType):
            return day
        return day * 86400.0 + F.hour(value) * 3600 + F.minute(value) * 60 + F.second(value)
    raise TypeError(f"series are ordered by numbers or times first, not by {kind.simpleString()}")


def sequence_index(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   index_col: str = "i", length_col: str | None = None,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add the 0-based position of every row within its key, by ``order``.

    With ``length_col`` the series length is added as well. A series of more than
    ``bucket_rows`` rows is cut into equal ranges of its first order column, a number
    or a time. Every task numbers the rows of one (key, range) pair, and the row
    counts of the ranges before it, from an aggregate of a few rows per long
    series, are added. So the rows are shuffled once and nothing is written. Rows that share one
    value of the first order column stay together.

    ``df`` is evaluated up to three times and must give the same rows each time.
    """
    keys = list(keys)
    sort_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rows = df.withColumn("_lead", _as_number(df, order[0]))
    long = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min("_lead").alias("_low"), F.max("_lead").alias("_high"))
                .filter(F.col("_rows") > bucket_rows).withColumnsRenamed({k: f"_of_{k}" for k in keys}))
    part = F.floor((F.col("_lead") - F.col("_low")) / (F.col("_high") - F.col("_low")) * F.ceil(F.col("_rows") / bucket_rows))
    # Missing values sort first. A short series, or one with a single value, is one bucket.
    bucket = F.when(F.col("_high") > F.col("_low"), F.coalesce(part, F.lit(-1))).otherwise(0)
    last = [f"_of_{k}" for k in keys] + ["_lead", "_low", "_high"]
    rows = rows.join(F.broadcast(long), _same_keys(keys), "left").withColumn("_bucket", bucket).drop(*last)
    in_order = Window.partitionBy(*keys).orderBy("_bucket")
    before = (rows.filter(F.col("_rows").isNotNull()).groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
                  .withColumn("_before", F.sum("_count").over(in_order) - F.col("_count")).drop("_count")
                  .withColumnsRenamed({c: f"_of_{c}" for c in [*keys, "_bucket"]}))
    group = Window.partitionBy(*keys, "_bucket")
    rows = rows.withColumn("_place", F.row_number().over(group.orderBy(*sort_cols)) - 1)
    if length_col:
        rows = rows.withColumn(length_col, F.coalesce("_rows", F.count(F.lit(1)).over(group)))
    rows = rows.join(F.broadcast(before), _same_keys([*keys, "_bucket"]), "left")
    return (rows.withColumn(index_col, F.col("_place") + F.coalesce("_before", F.lit(0)))
                .drop("_rows", "_bucket", "_place", "_before", *[f"_of_{c}" for c in [*keys, "_bucket"]]))


def with_lookback(df: DataFrame, keys: Sequence[str], index_col: str, reach: int,
                  columns: dict[str, Callable[[WindowSpec], Column]],
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows in the same key.

    ``columns`` maps a new column name to a function of a window spec that is
    partitioned by key and block and ordered by ``index_col``; the function may
    use frames reaching back up to ``reach`` rows (for example
    ``lambda w: F.lag('x', 1).over(w)``). The series is cut into blocks of
    ``block_rows`` positions and the last ``reach`` rows of each block are copied
    into the next block, so every frame is complete while no task holds more
    than ``block_rows + reach`` rows of one series.
    """
    size = max(int(block_rows), int(reach), 1)
    i = F.col(index_col)
    home = F.floor(i / size)
    tail = (i % size) >= (size - reach) if reach > 0 else F.lit(False)
    expanded = (df.withColumn("_home", home)
                  .withColumn("_block", F.explode(F.when(tail, F.array(home, home + 1))
                                                   .otherwise(F.array(home)))))
    w = Window.partitionBy(*keys, "_block").orderBy(index_col)
    out = expanded.withColumns({name: fn(w) for name, fn in columns.items()})
    return out.filter(F.col("_block") == F.col("_home")).drop("_home", "_block")


def previous_value(df: DataFrame, keys: Sequence[str], index_col: str, value_col: str,
                   out_col: str) -> DataFrame:
    """Add the value of ``value_col`` one position earlier in the same key."""
    return with_lookback(df, keys, index_col, 1,
                         {out_col: lambda w: F.lag(value_col, 1).over(w)})


def sliding_windows(df: DataFrame, keys: Sequence[str], index_col: str,
                    features: Sequence[str], length: int, out_col: str = "x") -> DataFrame:
    """Attach to each row the ``length`` rows before it as an array of feature arrays.

    Rows t-length .. t-1 of the same key, oldest first, each as
    ``[features...]``; rows with fewer than ``length`` predecessors are dropped,
    so a series of n rows gives max(n - length, 0) windows. Arrays (not bare
    values) are collected so missing values keep their place.
    """
    step = F.array(*[F.col(c).cast("double") for c in features])
    frame = lambda w: F.collect_list(step).over(w.rowsBetween(-length, -1))
    out = with_lookback(df, keys, index_col, length, {out_col: frame})
    return out.filter(F.size(out_col) == length)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every key by ``order`` (all rows when fewer).

    ``row_number() <= k`` lets Spark insert a partial per-partition limit before
    the shuffle, so at most ``k`` rows per key leave each map task however
    large the key is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def block_positions(df: DataFrame, index_col: str, size: int) -> DataFrame:
    """Recover fixed-size blocks from a position: block = i div size, offset = i mod size."""
    i = F.col(index_col)
    return df.withColumns({"block": F.floor(i / size).cast("bigint"),
                           "offset": F.pmod(i, F.lit(size)).cast("int")})
