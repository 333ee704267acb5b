"""Jobs that order, window, split and scale the current lifelog.

Each job reads the stored lifelog, reduces it to the current copy of every
record and then applies one family of operators. The SQL constants state the
same results in plain SQL over a view named ``lifelog``; the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import all_present, as_timestamp
from panelcast.operators import scaling, splits
from panelcast.operators.series import block_positions, sequence_index, sliding_windows
from panelcast.sources.lifelog import current_lifelog
from panelcast.sources.tables import LIFELOG_MEASURES, read_table

PERSON = ["person_id"]
BY_TIME = ["collect_datetime", "record_id"]
SCALED_MEASURES = ["height", "weight", "burn_calorie", "eat_calorie", "sleep"]


def load_current_lifelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current copy of every lifelog record, NaN read as NULL."""
    return current_lifelog(read_table(spark, data_dir, "lifelog"))


def person_series(df: DataFrame) -> DataFrame:
    """Add each row's position ``i`` in its person's series (by time, then id) and length ``n``."""
    return sequence_index(df, PERSON, BY_TIME, index_col="i", length_col="n")


def complete_measures(df: DataFrame, cols=LIFELOG_MEASURES) -> DataFrame:
    """Rows where every listed measure is present."""
    return df.filter(all_present(cols))


# SQL for the current lifelog: latest upload per record, NaN as NULL.
CURRENT_LIFELOG_SQL = """
current_lifelog AS (
  SELECT record_id, person_id, collect_datetime, uploaded_at,
         CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
         CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
         step_count,
         CASE WHEN isnan(burn_calorie) THEN NULL ELSE burn_calorie END AS burn_calorie,
         CASE WHEN isnan(eat_calorie) THEN NULL ELSE eat_calorie END AS eat_calorie,
         CASE WHEN isnan(sleep) THEN NULL ELSE sleep END AS sleep,
         CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
         label, source
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY uploaded_at DESC) AS rn
        FROM lifelog) t
  WHERE rn = 1),
person_series AS (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY collect_datetime, record_id) - 1 AS i,
         count(*) OVER (PARTITION BY person_id) AS n
  FROM current_lifelog)"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every current record in its person's series, and the series length."""
    return person_series(load_current_lifelog(spark, data_dir)).select("record_id", "person_id", "i", "n")


ROW_INDEX_SQL = f"WITH {CURRENT_LIFELOG_SQL} SELECT record_id, person_id, i, n FROM person_series"


def slice_rows(spark: SparkSession, data_dir: str, start: int = 10, stop: int = 20) -> DataFrame:
    """Positions start..stop-1 (half-open) of each person's current log."""
    s = person_series(load_current_lifelog(spark, data_dir))
    return splits.rows_between(s, "i", start, stop).select(
        "record_id", "person_id", "i", as_timestamp("collect_datetime").alias("collect_datetime"), "weight")


SLICE_ROWS_SQL = f"""WITH {CURRENT_LIFELOG_SQL}
SELECT record_id, person_id, i, collect_datetime, weight FROM person_series WHERE i >= 10 AND i < 20"""


def block_ids(spark: SparkSession, data_dir: str, size: int = 83) -> DataFrame:
    """Number all current rows as one panel ordered by person and time, then cut it into
    fixed-size blocks: block = i div size, offset = i mod size."""
    cur = load_current_lifelog(spark, data_dir).select("record_id", "person_id", "collect_datetime")
    panel = sequence_index(cur, [], ["person_id", *BY_TIME], index_col="i")
    return block_positions(panel, "i", size).select("record_id", "i", "block", "offset")


BLOCK_IDS_SQL = f"""WITH {CURRENT_LIFELOG_SQL},
panel AS (SELECT record_id, row_number() OVER (ORDER BY person_id, collect_datetime, record_id) - 1 AS i
          FROM current_lifelog)
SELECT record_id, i, CAST(floor(i / 83) AS BIGINT) AS block, CAST(i % 83 AS INTEGER) AS "offset" FROM panel"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per body-mass class of the current log, ranked largest first (ties: smaller label)."""
    from panelcast.operators.profiling import ranked_counts
    return ranked_counts(load_current_lifelog(spark, data_dir), "label")


CLASS_COUNTS_SQL = f"""WITH {CURRENT_LIFELOG_SQL}
SELECT label, count(*) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank
FROM current_lifelog GROUP BY label"""


def one_hot_label(spark: SparkSession, data_dir: str, levels=(1, 2, 3)) -> DataFrame:
    """Body-mass class of each current record as a vector over a fixed vocabulary."""
    from panelcast.functions.arrays import one_hot
    cur = load_current_lifelog(spark, data_dir)
    return cur.select("record_id", "label", one_hot("label", levels).alias("label_vector"))


ONE_HOT_LABEL_SQL = f"""WITH {CURRENT_LIFELOG_SQL}
SELECT record_id, label, [CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END, CASE WHEN label = 2 THEN 1.0 ELSE 0.0 END,
       CASE WHEN label = 3 THEN 1.0 ELSE 0.0 END]::DOUBLE[] AS label_vector FROM current_lifelog"""


def _measure_windows(spark: SparkSession, data_dir: str, length: int, features=LIFELOG_MEASURES,
                     required=LIFELOG_MEASURES) -> DataFrame:
    cur = complete_measures(load_current_lifelog(spark, data_dir), required)
    s = person_series(cur)
    return sliding_windows(s, PERSON, "i", features, length, out_col="x")


def sliding_windows_job(spark: SparkSession, data_dir: str, length: int = 5) -> DataFrame:
    """Every window of ``length`` rows of six measures with the next row's class as target."""
    w = _measure_windows(spark, data_dir, length)
    return w.select("person_id", "record_id", "x", F.col("label").alias("y"))


_WINDOW_ROWS_SQL = f"""WITH {CURRENT_LIFELOG_SQL},
complete AS (
  SELECT * FROM current_lifelog
  WHERE height IS NOT NULL AND weight IS NOT NULL AND burn_calorie IS NOT NULL
    AND eat_calorie IS NOT NULL AND sleep IS NOT NULL AND bmi IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY collect_datetime, record_id) - 1 AS i FROM complete),
steps AS (
  SELECT t.person_id, t.record_id, t.label, t.bmi AS target_bmi, p.i AS pi, t.i AS ti,
         [p.height, p.weight, p.burn_calorie, p.eat_calorie, p.sleep, p.bmi] AS step
  FROM s t JOIN s p ON p.person_id = t.person_id AND p.i >= t.i - {{L}} AND p.i < t.i
  WHERE t.i >= {{L}})"""

SLIDING_WINDOWS_SQL = _WINDOW_ROWS_SQL.format(L=5) + """
SELECT person_id, record_id, list(step ORDER BY pi) AS x, any_value(label) AS y
FROM steps GROUP BY person_id, record_id"""


def autoregressive_windows(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Windows whose last column, bmi, is both a feature and the next-row target."""
    w = _measure_windows(spark, data_dir, length)
    return w.select("person_id", "record_id", "x", F.col("bmi").alias("y"))


AUTOREGRESSIVE_WINDOWS_SQL = _WINDOW_ROWS_SQL.format(L=7) + """
SELECT person_id, record_id, list(step ORDER BY pi) AS x, any_value(target_bmi) AS y
FROM steps GROUP BY person_id, record_id"""


def flatten_sample(spark: SparkSession, data_dir: str, length: int = 6) -> DataFrame:
    """Six-row windows of six measures flattened row-major into 36 values."""
    w = _measure_windows(spark, data_dir, length)
    return w.select("record_id", F.flatten("x").alias("flat"))


FLATTEN_SAMPLE_SQL = _WINDOW_ROWS_SQL.format(L=6) + """
SELECT record_id, flatten(list(step ORDER BY pi)) AS flat FROM steps GROUP BY record_id"""


def split_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.7) -> DataFrame:
    """Each person's first floor(0.7 n) rows train, the rest test."""
    s = person_series(load_current_lifelog(spark, data_dir))
    return splits.split_fraction(s, "i", "n", fraction).select("record_id", "person_id", "i", "side")


SPLIT_FRACTION_SQL = f"""WITH {CURRENT_LIFELOG_SQL}
SELECT record_id, person_id, i,
       CASE WHEN i < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS side
FROM person_series"""


def split_with_context(spark: SparkSession, data_dir: str, fraction: float = 0.7,
                       context: int = 7) -> DataFrame:
    """Split at 70% with the seven rows before the cut also on the test side."""
    s = person_series(load_current_lifelog(spark, data_dir))
    return splits.split_with_context(s, "i", "n", fraction, context).select(
        "record_id", "person_id", "i", "side")


SPLIT_WITH_CONTEXT_SQL = f"""WITH {CURRENT_LIFELOG_SQL},
c AS (SELECT *, floor(n * CAST(0.7 AS DOUBLE)) AS cut FROM person_series)
SELECT record_id, person_id, i, 'train' AS side FROM c WHERE i < cut
UNION ALL
SELECT record_id, person_id, i, 'test' AS side FROM c WHERE i >= greatest(cut - 7, 0)"""


def blocked_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per person ten contiguous test blocks; one row per (record, fold) with its side."""
    s = person_series(load_current_lifelog(spark, data_dir))
    return splits.blocked_folds(s, "i", "n", k).select("record_id", "person_id", "fold", "side")


BLOCKED_FOLDS_SQL = f"""WITH {CURRENT_LIFELOG_SQL},
f AS (SELECT CAST(j AS INTEGER) AS fold FROM range(10) t(j))
SELECT record_id, person_id, fold,
       CASE WHEN i >= fold * floor(n / 10) AND i < (fold + 1) * floor(n / 10) THEN 'test' ELSE 'train' END AS side
FROM person_series, f"""


def assign_batches(spark: SparkSession, data_dir: str, size: int = 16, epochs: int = 3) -> DataFrame:
    """Reshuffled batches of 16 current records for three epochs, short last batches left out."""
    cur = load_current_lifelog(spark, data_dir).select("record_id")
    return splits.assign_batches(cur, "record_id", size, epochs, seed=0).select("record_id", "epoch", "batch")


ASSIGN_BATCHES_SQL = f"""WITH {CURRENT_LIFELOG_SQL},
e AS (SELECT CAST(x AS INTEGER) AS epoch FROM range(3) t(x)),
h AS (SELECT record_id, epoch,
             row_number() OVER (PARTITION BY epoch ORDER BY
               ('0x' || substr(md5('0:' || epoch || ':' || record_id), 1, 8))::BIGINT, record_id) - 1 AS i,
             count(*) OVER (PARTITION BY epoch) AS n
      FROM current_lifelog, e)
SELECT record_id, epoch, CAST(floor(i / 16) AS BIGINT) AS batch FROM h WHERE i < floor(n / 16) * 16"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five measures scaled to [0, 1] by their table-wide minimum and maximum."""
    cur = load_current_lifelog(spark, data_dir)
    stats = scaling.fit_minmax(cur, SCALED_MEASURES)
    return scaling.apply_minmax(cur, stats, SCALED_MEASURES).select("record_id", *SCALED_MEASURES)


def _minmax_sql(c: str, stats: str = "st") -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {stats}.{c}_max = {stats}.{c}_min THEN 0.0 "
            f"ELSE ({c} - {stats}.{c}_min) / ({stats}.{c}_max - {stats}.{c}_min) END AS {c}")


def _stats_sql(cols, where: str = "") -> str:
    parts = ", ".join(f"min({c}) AS {c}_min, max({c}) AS {c}_max" for c in cols)
    return f"SELECT {parts} FROM current_lifelog {where}"


MINMAX_SCALE_SQL = (f"WITH {CURRENT_LIFELOG_SQL}, st AS ({_stats_sql(SCALED_MEASURES)}) "
                    f"SELECT record_id, {', '.join(_minmax_sql(c) for c in SCALED_MEASURES)} "
                    f"FROM current_lifelog, st")


def apply_scaler(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit min-max statistics on 2023 rows and apply them, unclipped, to 2024 rows.

    The fitted statistics are written as a (column, min, max) table under
    ``out_dir`` (a fresh run folder in the shared folder by default) and read
    back, so scoring uses exactly the stored statistics.
    """
    from panelcast.session import run_dir
    cur = load_current_lifelog(spark, data_dir)
    year = F.year("collect_datetime")
    stats = scaling.fit_minmax(cur.filter(year == 2023), SCALED_MEASURES)
    target = f"{out_dir or run_dir(spark, 'apply_scaler')}/minmax_stats"
    scaling.minmax_table(stats, SCALED_MEASURES).write.mode("errorifexists").parquet(target)
    stored = scaling.minmax_from_table(spark.read.parquet(target), SCALED_MEASURES)
    return scaling.apply_minmax(cur.filter(year == 2024), stored, SCALED_MEASURES).select(
        "record_id", *SCALED_MEASURES)


APPLY_SCALER_SQL = (f"WITH {CURRENT_LIFELOG_SQL}, "
                    f"st AS ({_stats_sql(SCALED_MEASURES, 'WHERE year(collect_datetime) = 2023')}) "
                    f"SELECT record_id, {', '.join(_minmax_sql(c) for c in SCALED_MEASURES)} "
                    f"FROM current_lifelog, st WHERE year(collect_datetime) = 2024")


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person min-max scaling of weight and its inverse, as a round-trip check."""
    cur = load_current_lifelog(spark, data_dir).select("record_id", "person_id", "weight")
    stats = scaling.fit_minmax(cur, ["weight"], by=PERSON)
    joined = scaling.attach_stats(cur, stats, PERSON)
    scaled = joined.withColumn("scaled", scaling.minmax_expr("weight"))
    restored = scaling.inverse_minmax_expr("scaled", "weight")
    return scaled.select("record_id", "weight", "scaled", restored.alias("restored"))


INVERSE_SCALE_SQL = f"""WITH {CURRENT_LIFELOG_SQL},
st AS (SELECT person_id, min(weight) AS weight_min, max(weight) AS weight_max FROM current_lifelog GROUP BY person_id),
sc AS (SELECT c.record_id, c.weight, st.weight_min, st.weight_max,
              CASE WHEN c.weight IS NULL THEN NULL WHEN st.weight_max = st.weight_min THEN 0.0
                   ELSE (c.weight - st.weight_min) / (st.weight_max - st.weight_min) END AS scaled
       FROM current_lifelog c JOIN st USING (person_id))
SELECT record_id, weight, scaled, scaled * (weight_max - weight_min) + weight_min AS restored FROM sc"""
