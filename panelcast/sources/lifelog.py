"""The per-person activity and body log: current copies and cleaning.

Records can arrive several times: exact copies, and corrections with a later
``uploaded_at``. The *current* log keeps, per ``record_id``, the copy with the
greatest ``uploaded_at``; copies sharing that upload time are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null, parse_whole_number
from panelcast.sources.tables import DOUBLE_COLUMNS, SCHEMAS


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows that share a key and a version must be copies. Every column is picked by
    an aggregate of its own, so columns that a job does not use are neither read
    nor shuffled, and each map task first reduces its own copies.
    """
    others = [c for c in df.columns if c not in (key, version)]
    picked = df.groupBy(key).agg(F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in others])
    return picked.select(key, *[c for c in df.columns if c != key])


def nan_as_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def current_lifelog(raw: DataFrame) -> DataFrame:
    """Per record the latest upload, with NaN read as NULL; columns as stored."""
    cols = SCHEMAS["lifelog"].fieldNames()
    latest = latest_per_key(raw.select(*cols), "record_id", "uploaded_at")
    return nan_as_null(latest, DOUBLE_COLUMNS["lifelog"]).select(*cols)


def clean_lifelog_values(df: DataFrame) -> DataFrame:
    """Normalise the values of current lifelog rows.

    step_count becomes a whole number (blank, '-' and other text give NULL);
    heights below 3 are taken as metres and turned into centimetres; source is
    trimmed and lower-cased.
    """
    height: Column = F.col("height")
    return df.withColumns({
        "step_count": parse_whole_number("step_count"),
        "height": F.when(height < 3, height * 100.0).otherwise(height),
        "source": F.lower(F.trim("source")),
    })


def lifelog_quarantine_reason(df: DataFrame) -> Column:
    """Why a cleaned current row is unusable, or NULL when it is fine."""
    return F.when(F.col("weight").isNull() & F.col("height").isNull(),
                  F.lit("no_weight_and_height"))
