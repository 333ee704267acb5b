"""Jobs over workbooks that hold body-measure summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.session import run_dir
from panelcast.sources.tables import table_path
from panelcast.sources.workbooks import open_workbooks, sheet_table

SUMMARY_COLUMNS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("date", T.DateType()),
    *[T.StructField(name, T.DoubleType()) for name in ("height", "weight", "step", "burn", "eat", "sleep", "bmi")],
    T.StructField("label", T.IntegerType())])


def scan_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first sheets of all stored workbooks as one table.

    The opened sheets are stored once. Files that can't be opened are listed with the
    reason in the table ``unreadable`` beside them.
    """
    base = out_dir or run_dir(spark, "scan_workbooks")
    open_workbooks(spark.read.parquet(table_path(data_dir, "workbooks"))).write.parquet(f"{base}/sheets")
    sheets = spark.read.parquet(f"{base}/sheets")
    sheets.filter("problem IS NOT NULL").select("workbook_id", "file_name", "problem").write.parquet(f"{base}/unreadable")
    return sheet_table(sheets, SUMMARY_COLUMNS)
