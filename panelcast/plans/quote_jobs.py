"""Jobs over the daily quotes table: reading ranges, ingest, ordering and scaling.

Quotes can hold exact repeated rows; all jobs but the raw range scan count
them once. Series are per symbol, ordered by trade date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.operators import scaling, splits
from panelcast.operators.series import first_rows, sequence_index
from panelcast.session import run_dir
from panelcast.sources.tables import SCHEMAS, read_table

SYMBOL = ["symbol"]
PRICES = ["open", "high", "low", "close", "adj_close"]
QUOTE_COLUMNS = SCHEMAS["quotes"].fieldNames()


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored quotes with exact repeated rows counted once."""
    return read_table(spark, data_dir, "quotes").distinct()


def priced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quotes with every price present."""
    q = distinct_quotes(spark, data_dir)
    cond = F.lit(True)
    for c in PRICES:
        cond = cond & F.col(c).isNotNull()
    return q.filter(cond)


def head_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` trading rows of every symbol."""
    q = distinct_quotes(spark, data_dir)
    return first_rows(q, SYMBOL, [F.asc("trade_date")], k).select(*QUOTE_COLUMNS)


HEAD_ROWS_SQL = """SELECT symbol, trade_date, open, high, low, close, adj_close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM (SELECT DISTINCT * FROM quotes)
) t WHERE rn <= 5"""


def tail_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The last ``k`` trading rows of every symbol."""
    q = distinct_quotes(spark, data_dir)
    return first_rows(q, SYMBOL, [F.desc("trade_date")], k).select(*QUOTE_COLUMNS)


TAIL_ROWS_SQL = HEAD_ROWS_SQL.replace("ORDER BY trade_date", "ORDER BY trade_date DESC")


def scan_quotes(spark: SparkSession, data_dir: str, symbols: list[str], start: dt.date,
                end: dt.date) -> DataFrame:
    """Stored quotes of ``symbols`` between ``start`` and ``end`` (both included), as stored.

    The symbol list and the date range are plain literals, so both reach the
    Parquet reader as pushed filters (and prune partitions of a table
    partitioned by symbol).
    """
    q = read_table(spark, data_dir, "quotes")
    return q.filter(F.col("symbol").isin(list(symbols)) & F.col("trade_date").between(start, end))


def first_symbols(spark: SparkSession, data_dir: str, k: int) -> list[str]:
    """The ``k`` smallest symbols by code point (a top-k, so at most ``k`` values)."""
    q = read_table(spark, data_dir, "quotes").select("symbol").filter(F.col("symbol").isNotNull())
    return [r.symbol for r in q.distinct().orderBy("symbol").limit(k).collect()]


def scan_quotes_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of the three smallest symbols from 2019-01-01 to 2020-12-31, repeats kept."""
    symbols = first_symbols(spark, data_dir, 3)
    return scan_quotes(spark, data_dir, symbols, dt.date(2019, 1, 1), dt.date(2020, 12, 31))


SCAN_QUOTES_RANGE_SQL = """SELECT * FROM quotes
WHERE symbol IN (SELECT DISTINCT symbol FROM quotes WHERE symbol IS NOT NULL ORDER BY symbol LIMIT 3)
  AND trade_date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'"""


def quote_problem(df: DataFrame):
    """Why a non-halted quote is invalid (a missing or non-positive price, or low above
    high), else NULL."""
    bad_price = F.lit(False)
    for c in PRICES:
        bad_price = bad_price | F.coalesce(nan_to_null(c) <= 0, F.lit(True))
    return (F.when(bad_price, F.lit("bad_price"))
             .when(F.col("low") > F.col("high"), F.lit("low_above_high")))


def quotes_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the quotes into a table partitioned by symbol.

    Repeated rows count once, halted days (no close or zero volume) are left
    out, and invalid price rows go to a quarantine table with their reason.
    Returns the clean table as read back from storage. The folders are named by a
    copy of the symbol, ``symbol_folder``: a folder name cannot tell an empty
    symbol from a missing one.
    """
    base = out_dir or run_dir(spark, "quotes_ingest")
    q = distinct_quotes(spark, data_dir)
    live = q.filter(F.col("close").isNotNull() & (F.col("volume") != 0))
    checked = live.withColumn("reason", quote_problem(live))
    (checked.filter(F.col("reason").isNotNull())
            .write.mode("errorifexists").parquet(f"{base}/quarantine"))
    (checked.filter(F.col("reason").isNull()).drop("reason").withColumn("symbol_folder", F.col("symbol"))
            .write.mode("errorifexists").partitionBy("symbol_folder").parquet(f"{base}/quotes"))
    stored = spark.read.schema(SCHEMAS["quotes"]).parquet(f"{base}/quotes")
    return stored.select(*QUOTE_COLUMNS)


QUOTES_INGEST_SQL = """SELECT * FROM (SELECT DISTINCT * FROM quotes) q
WHERE close IS NOT NULL AND volume <> 0
  AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND adj_close > 0 AND low <= high
  AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close))"""


def split_at(spark: SparkSession, data_dir: str, k: int = 2000) -> DataFrame:
    """Each symbol's first ``k`` rows with a close train, the rest test."""
    q = distinct_quotes(spark, data_dir).filter(F.col("close").isNotNull()).select("symbol", "trade_date")
    s = sequence_index(q, SYMBOL, ["trade_date"], index_col="i")
    return splits.split_at(s, "i", k).select("symbol", "trade_date", "i", "side")


SPLIT_AT_SQL = """SELECT symbol, trade_date, i, CASE WHEN i < 2000 THEN 'train' ELSE 'test' END AS side FROM (
  SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i
  FROM (SELECT DISTINCT * FROM quotes) q WHERE close IS NOT NULL) t"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and volume z-scored per symbol with population statistics."""
    cols = [*PRICES, "volume"]
    q = priced_quotes(spark, data_dir).withColumn("volume", F.col("volume").cast("double"))
    stats = scaling.fit_standard(q, cols, by=SYMBOL)
    return scaling.apply_standard(q, stats, cols, by=SYMBOL).select("symbol", "trade_date", *cols)


STANDARD_SCALE_SQL = """WITH q AS (SELECT DISTINCT * FROM quotes),
p AS (SELECT * FROM q WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND adj_close IS NOT NULL),
st AS (SELECT symbol, """ + ", ".join(
    f"avg({c}) AS {c}_m, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS {c}_s"
    for c in [*PRICES, "volume"]) + """ FROM p GROUP BY symbol)
SELECT symbol, trade_date, """ + ", ".join(
    f"({c} - {c}_m) / {c}_s AS {c}" for c in [*PRICES, "volume"]) + " FROM p JOIN st USING (symbol)"
