"""Scalar column expressions shared by the jobs.

Everything here builds a JVM-side ``Column`` so it stays inside whole-stage code
generation; nothing runs row by row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Half-open body-mass bands: A [10.5, 14.9), B [14.9, 19.3), C [19.3, 23.7),
# D [23.7, 28.1); values outside every band get no band.
BMI_BAND_EDGES = (10.5, 14.9, 19.3, 23.7, 28.1)
BMI_BAND_NAMES = ("A", "B", "C", "D")

# Species names by their numeric code 0, 1, 2.
SPECIES_BY_CODE = ("setosa", "versicolor", "virginica")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL."""
    return F.nanvl(col_(c), F.lit(None).cast(T.DoubleType()))


def is_missing(c: str | Column, is_double: bool) -> Column:
    """True when the value is NULL, or NaN for a double column."""
    if is_double:
        return col_(c).isNull() | F.isnan(col_(c))
    return col_(c).isNull()


def parse_double(c: str | Column) -> Column:
    """Trimmed text read as a decimal number; anything unreadable gives NULL.

    Only plain decimal notation is accepted (optional sign, digits, one point,
    optional exponent), so words such as 'NaN' or 'Infinity' are rejected too.
    """
    text = F.trim(col_(c))
    ok = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(ok, text.try_cast(T.DoubleType()))


def parse_whole_number(c: str | Column) -> Column:
    """Trimmed text read as a whole number; anything unreadable gives NULL."""
    text = F.trim(col_(c))
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast(T.LongType()))


def parse_digits(c: str | Column) -> Column:
    """Trimmed text made of digits only, as a double; anything else gives NULL."""
    text = F.trim(col_(c))
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast(T.DoubleType()))


def body_mass_index(weight_kg: str | Column, height_cm: str | Column) -> Column:
    """weight / (height / 100)^2; NULL when an input is missing, NaN or height is 0."""
    w = nan_to_null(weight_kg)
    h = nan_to_null(height_cm)
    return F.when(h != 0, w / F.pow(h / 100.0, 2))


def bmi_band(c: str | Column) -> Column:
    """Name of the half-open body-mass band holding the value, else NULL."""
    x = nan_to_null(c)
    out = None
    for lo, hi, name in zip(BMI_BAND_EDGES[:-1], BMI_BAND_EDGES[1:], BMI_BAND_NAMES):
        cond = (x >= lo) & (x < hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def normalise_species(c: str | Column) -> Column:
    """Trim and lower-case a species label, mapping codes '0', '1', '2' to names."""
    s = F.lower(F.trim(col_(c)))
    out = None
    for code, name in enumerate(SPECIES_BY_CODE):
        cond = s == F.lit(str(code))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(s)


def seeded_hash(seed: str | int, key: str | Column) -> Column:
    """Portable pseudo-random integer: the first eight hex digits of md5('seed:key').

    The same value is easy to compute in any SQL engine, so random splits and
    shuffles are reproducible outside Spark.
    """
    text = F.concat(F.lit(f"{seed}:"), col_(key).cast(T.StringType()))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast(T.LongType())


def held_out(key: str | Column, every: int, seed: str | int = 0) -> Column:
    """True for the rows whose seeded hash is divisible by ``every``."""
    return (seeded_hash(seed, key) % every) == 0


def as_timestamp(c: str | Column) -> Column:
    """Wall-clock timestamp column (the session time zone is UTC)."""
    return col_(c).cast(T.TimestampType())


def all_present(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is NULL (NaN must already be NULL)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
