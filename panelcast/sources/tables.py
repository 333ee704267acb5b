"""Declared schemas of the stored tables and a reader that enforces them.

Reading with a declared schema instead of inference keeps scans cheap (no
sampling pass), fixes the types every job sees, and lets Catalyst prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "lifelog": _schema(
        ("record_id", _L), ("person_id", _L), ("collect_datetime", _TS),
        ("uploaded_at", _TS), ("height", _D), ("weight", _D), ("step_count", _S),
        ("burn_calorie", _D), ("eat_calorie", _D), ("sleep", _D), ("bmi", _D),
        ("label", _I), ("source", _S)),
    "persons": _schema(
        ("person_id", _L), ("person_code", _S), ("gender", _I), ("grade", _I),
        ("birth", _S), ("height_cm", _D), ("is_supporter", _S), ("enrolled_at", _TS)),
    "body_survey": _schema(
        ("survey_id", _L), ("person_id", _L), ("surveyed_on", _DATE), ("height", _D),
        ("weight", _D), ("bmi", _D), ("waist", _S), ("step_count", _S)),
    "quotes": _schema(
        ("symbol", _S), ("trade_date", _DATE), ("open", _D), ("high", _D), ("low", _D),
        ("close", _D), ("adj_close", _D), ("volume", _L)),
    "admissions": _schema(
        ("applicant_id", _L), ("admit", _I), ("gre", _I), ("gpa", _D), ("rank", _I)),
    "flowers": _schema(
        ("flower_id", _L), ("sepal_length", _D), ("sepal_width", _D),
        ("petal_length", _D), ("petal_width", _D), ("species", _S)),
    "housing": _schema(
        ("tract_id", _L), ("crim", _D), ("zn", _D), ("indus", _D), ("chas", _I),
        ("nox", _D), ("rm", _D), ("age", _D), ("dis", _D), ("rad", _I), ("tax", _D),
        ("ptratio", _D), ("b", _D), ("lstat", _D), ("medv", _D)),
    "digits": _schema(
        ("image_id", _L), ("pixels", T.ArrayType(T.FloatType(), True)), ("label", _I)),
}

# Feature columns of the housing table, in model order.
HOUSING_FEATURES = ["crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad",
                    "tax", "ptratio", "b", "lstat"]

# The six lifelog measures used as model inputs, in window order.
LIFELOG_MEASURES = ["height", "weight", "burn_calorie", "eat_calorie", "sleep", "bmi"]

# Double-typed columns of each table, where NaN is read as missing.
DOUBLE_COLUMNS = {
    name: [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    for name, schema in SCHEMAS.items()
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """Path pattern a file stream can watch for table ``name``.

    A one-alternative glob matches the stored dataset whether it is a single
    Parquet file or a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
