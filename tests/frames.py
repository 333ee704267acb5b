"""Helpers that compare a Spark result with rows from DuckDB (or a brute-force list)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["lifelog", "persons", "body_survey", "quotes", "admissions", "flowers", "housing", "digits"]


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the stored tables, below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over views named after the stored tables."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(v):
    """Comparable form of a value: NaN -> None, arrays -> tuples, dates kept."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 6))
        if isinstance(v, (int, bool)):
            return (1, float(v))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(normalise(v) for v in r) for r in df.collect()]
    return df.columns, rows


def assert_same_rows(df, expected_cols, expected_rows, rel: float = 1e-9) -> None:
    cols, got = spark_rows(df)
    assert cols == list(expected_cols), f"columns {cols} != {list(expected_cols)}"
    want = [tuple(normalise(v) for v in r) for r in expected_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"


def assert_matches_sql(df, sql: str, folder: str, rel: float = 1e-9) -> None:
    cols, rows = duck_rows(sql, folder)
    assert_same_rows(df, cols, rows, rel)
