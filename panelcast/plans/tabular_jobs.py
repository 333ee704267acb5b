"""Jobs over the small labelled tables: flowers, admissions, housing and digits.

Cleaning, encoding, feature packing, image validation and least-squares
models. Every job is a single pass of built-in expressions (plus one small
aggregate where statistics are fitted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import arrays
from panelcast.functions.columns import SPECIES_BY_CODE, nan_to_null, normalise_species
from panelcast.operators import encoding, metrics
from panelcast.operators.cleaning import impute_mean
from panelcast.operators.profiling import column_profile
from panelcast.session import run_dir
from panelcast.sources.tables import HOUSING_FEATURES, read_table

FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
IMAGE_SIDE = 28
IMAGE_SIZE = IMAGE_SIDE * IMAGE_SIDE


def _flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    f = read_table(spark, data_dir, "flowers")
    return f.withColumns({c: nan_to_null(c) for c in FLOWER_MEASURES})


def impute_flower_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flower measures filled with the mean of the column's present values."""
    return impute_mean(_flowers(spark, data_dir), FLOWER_MEASURES).select("flower_id", *FLOWER_MEASURES)


IMPUTE_FLOWER_MEANS_SQL = """WITH f AS (SELECT flower_id, """ + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FLOWER_MEASURES) + """ FROM flowers),
m AS (SELECT """ + ", ".join(f"avg({c}) AS {c}_m" for c in FLOWER_MEASURES) + """ FROM f)
SELECT flower_id, """ + ", ".join(f"coalesce({c}, {c}_m) AS {c}" for c in FLOWER_MEASURES) + " FROM f, m"

_SPECIES_SQL = ("CASE trim(lower(species)) WHEN '0' THEN 'setosa' WHEN '1' THEN 'versicolor' "
                "WHEN '2' THEN 'virginica' ELSE trim(lower(species)) END")


def species_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flower's normalised species and its level, levels sorted by name."""
    f = read_table(spark, data_dir, "flowers").select("flower_id", normalise_species("species").alias("species"))
    return encoding.index_categories(f, "species", "level").select("flower_id", "species", "level")


SPECIES_LEVELS_SQL = f"""WITH f AS (SELECT flower_id, {_SPECIES_SQL} AS species FROM flowers),
lv AS (SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS level
       FROM (SELECT DISTINCT species FROM f WHERE species IS NOT NULL) d)
SELECT flower_id, species, level FROM f LEFT JOIN lv USING (species)"""


def species_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures passed through and one 0/1 column per known species."""
    f = read_table(spark, data_dir, "flowers").withColumn("species", normalise_species("species"))
    out = encoding.one_hot_columns(f, "species", SPECIES_BY_CODE)
    return out.select("flower_id", *FLOWER_MEASURES, *[f"species_{s}" for s in SPECIES_BY_CODE])


SPECIES_ONE_HOT_SQL = f"""SELECT flower_id, {', '.join(FLOWER_MEASURES)}, """ + ", ".join(
    f"CAST(coalesce({_SPECIES_SQL} = '{s}', false) AS INTEGER) AS species_{s}" for s in SPECIES_BY_CODE) + \
    " FROM flowers"


def flower_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label = 1 + position of the first largest measure, for flowers with all four measures."""
    f = _flowers(spark, data_dir).dropna(subset=FLOWER_MEASURES)
    return f.select("flower_id", arrays.argmax(F.array(*FLOWER_MEASURES), base=1).alias("label"))


FLOWER_ARGMAX_SQL = """SELECT flower_id, CAST(CASE
  WHEN sepal_length >= sepal_width AND sepal_length >= petal_length AND sepal_length >= petal_width THEN 1
  WHEN sepal_width >= petal_length AND sepal_width >= petal_width THEN 2
  WHEN petal_length >= petal_width THEN 3 ELSE 4 END AS INTEGER) AS label
FROM flowers WHERE NOT (isnan(sepal_length) OR isnan(sepal_width) OR isnan(petal_length)
  OR petal_width IS NULL OR isnan(petal_width))"""


def flower_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax over three measures used as logits, and a sigmoid of one."""
    f = read_table(spark, data_dir, "flowers")
    z = F.array("sepal_length", "sepal_width", "petal_length")
    return f.select("flower_id", arrays.softmax(z).alias("probs"), arrays.sigmoid("petal_length").alias("sigmoid"))


FLOWER_PROBABILITIES_SQL = """WITH z AS (SELECT flower_id, sepal_length AS a, sepal_width AS b, petal_length AS c,
  greatest(sepal_length, sepal_width, petal_length) AS m FROM flowers),
e AS (SELECT flower_id, exp(a - m) AS ea, exp(b - m) AS eb, exp(c - m) AS ec, c FROM z)
SELECT flower_id, [ea / (ea + eb + ec), eb / (ea + eb + ec), ec / (ea + eb + ec)] AS probs,
       1 / (1 + exp(-c)) AS sigmoid FROM e"""


def flower_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of three measures as logits against the species level."""
    f = read_table(spark, data_dir, "flowers").withColumn("species", normalise_species("species"))
    known = f.filter(F.col("species").isin(*SPECIES_BY_CODE))
    level = F.array_position(F.array(*[F.lit(s) for s in SPECIES_BY_CODE]), F.col("species")) - 1
    known = known.withColumn("level", level.cast("int"))
    return metrics.cross_entropy(known, F.array("sepal_length", "sepal_width", "petal_length"), "level")


FLOWER_CROSS_ENTROPY_SQL = f"""WITH f AS (SELECT {_SPECIES_SQL} AS s, sepal_length AS a, sepal_width AS b,
  petal_length AS c FROM flowers)
SELECT count(*) AS n, avg(ln(exp(a) + exp(b) + exp(c))
  - CASE s WHEN 'setosa' THEN a WHEN 'versicolor' THEN b ELSE c END) AS loss
FROM f WHERE s IN ('setosa', 'versicolor', 'virginica')"""


def admission_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete applicant as one step of three features and as three one-feature steps."""
    a = read_table(spark, data_dir, "admissions").withColumn("gpa", nan_to_null("gpa"))
    a = a.dropna(subset=["gre", "gpa"])
    feats = ["gre", "gpa", "rank"]
    return a.select("applicant_id", arrays.as_step(feats).alias("as_step"),
                    arrays.as_steps(feats).alias("as_steps"))


ADMISSION_SEQUENCES_SQL = """SELECT applicant_id,
  [[CAST(gre AS DOUBLE), gpa, CAST(rank AS DOUBLE)]] AS as_step,
  [[CAST(gre AS DOUBLE)], [gpa], [CAST(rank AS DOUBLE)]] AS as_steps
FROM admissions WHERE gre IS NOT NULL AND gpa IS NOT NULL AND NOT isnan(gpa)"""


def admission_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary cross-entropy of the stand-in probability (gpa - 2) / 2 against admit."""
    a = read_table(spark, data_dir, "admissions").withColumn("gpa", nan_to_null("gpa"))
    a = a.filter(F.col("gpa").isNotNull())
    return metrics.binary_log_loss(a, "admit", (F.col("gpa") - 2) / 2)


ADMISSION_LOG_LOSS_SQL = """WITH p AS (SELECT admit, least(greatest((gpa - 2) / 2, 1e-7), 1 - 1e-7) AS p
  FROM admissions WHERE gpa IS NOT NULL AND NOT isnan(gpa))
SELECT count(*) AS n, avg(-(admit * ln(p) + (1 - admit) * ln(1 - p))) AS loss FROM p"""


def housing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present count, mean, minimum and maximum of every housing column."""
    return column_profile(read_table(spark, data_dir, "housing"))


_HOUSING_TYPES = {"tract_id": "bigint", "chas": "int", "rad": "int"}
HOUSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_HOUSING_TYPES.get(c, 'double')}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{'' if c in _HOUSING_TYPES else f' AND NOT isnan({c})'}) AS present, "
    f"avg(v) AS mean, CAST(min(v) AS DOUBLE) AS minimum, CAST(max(v) AS DOUBLE) AS maximum "
    f"FROM (SELECT {c}, CASE WHEN {'false' if c in _HOUSING_TYPES else f'isnan({c})'} THEN NULL ELSE {c} END AS v "
    f"FROM housing) t"
    for c in ["tract_id", "crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio",
              "b", "lstat", "medv"])


def housing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen housing features packed into one ordered vector beside the target."""
    h = read_table(spark, data_dir, "housing")
    return h.select("tract_id", F.array(*[F.col(c).cast("double") for c in HOUSING_FEATURES]).alias("features"),
                    "medv")


HOUSING_FEATURES_SQL = ("SELECT tract_id, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in HOUSING_FEATURES)
                        + "] AS features, medv FROM housing")


def fit_room_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of medv on rm: n, slope, intercept and the line's MSE."""
    from panelcast.operators.linear import fit_line
    h = read_table(spark, data_dir, "housing").withColumn("rm", nan_to_null("rm")).filter(F.col("rm").isNotNull())
    return fit_line(h, "rm", "medv")


FIT_ROOM_LINE_SQL = """WITH h AS (SELECT rm, medv FROM housing WHERE rm IS NOT NULL AND NOT isnan(rm)),
c AS (SELECT count(*) AS n, regr_slope(medv, rm) AS slope, regr_intercept(medv, rm) AS intercept FROM h)
SELECT n, slope, intercept, (SELECT avg(pow(slope * rm + intercept - medv, 2)) FROM h) AS mse FROM c"""


# --- digit images -----------------------------------------------------------

def image_problem(pixels: str = "pixels"):
    """Why an image is not a valid 28 x 28 grey image, or NULL: 'null_pixels',
    'wrong_size' or 'bad_value' (a missing, NaN or out-of-range value)."""
    p = F.col(pixels)
    bad = F.exists(p, lambda v: v.isNull() | F.isnan(v) | (v < 0) | (v > 255))
    return (F.when(p.isNull(), F.lit("null_pixels"))
             .when(F.size(p) != IMAGE_SIZE, F.lit("wrong_size"))
             .when(bad, F.lit("bad_value")))


def validate_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every digit image, store valid images and quarantine the rest with a reason.

    Returns one row per image with its value count and reason (NULL when valid).
    """
    d = read_table(spark, data_dir, "digits")
    checked = d.select("image_id", "label", "pixels",
                       F.when(F.col("pixels").isNotNull(), F.size("pixels")).alias("n_values"),
                       image_problem().alias("reason"))
    base = out_dir or run_dir(spark, "validate_images")
    checked.filter(F.col("reason").isNull()).select("image_id", "pixels", "label") \
        .write.mode("errorifexists").parquet(f"{base}/images")
    checked.filter(F.col("reason").isNotNull()).select("image_id", "label", "n_values", "reason") \
        .write.mode("errorifexists").parquet(f"{base}/rejects")
    valid = spark.read.parquet(f"{base}/images").select("image_id", "label",
                                                        F.lit(IMAGE_SIZE).alias("n_values"),
                                                        F.lit(None).cast("string").alias("reason"))
    rejects = spark.read.parquet(f"{base}/rejects")
    return valid.unionByName(rejects)


VALIDATE_IMAGES_SQL = """SELECT image_id, label, CAST(len(pixels) AS INTEGER) AS n_values,
  CASE WHEN pixels IS NULL THEN 'null_pixels' WHEN len(pixels) <> 784 THEN 'wrong_size'
       WHEN len(list_filter(pixels, lambda v: v IS NULL OR isnan(v) OR v < 0 OR v > 255)) > 0 THEN 'bad_value'
  END AS reason FROM digits"""


def sized_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit images whose pixel array is present with exactly 784 values."""
    d = read_table(spark, data_dir, "digits")
    return d.filter(F.col("pixels").isNotNull() & (F.size("pixels") == IMAGE_SIZE))


def reshape_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 784-value digit reshaped row-major into 28 arrays of 28 doubles."""
    d = sized_images(spark, data_dir)
    flat = F.transform("pixels", lambda v: v.cast("double"))
    return d.select("image_id", arrays.reshape_sample(flat, IMAGE_SIDE, IMAGE_SIDE).alias("image"), "label")


RESHAPE_IMAGES_SQL = """SELECT image_id, list_transform(range(28), lambda r: list_transform(
    pixels[r * 28 + 1 : r * 28 + 28], lambda v: CAST(v AS DOUBLE))) AS image, label
FROM digits WHERE pixels IS NOT NULL AND len(pixels) = 784"""


def rescale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pixel divided by 255; NULL and empty arrays are kept as they are."""
    d = read_table(spark, data_dir, "digits")
    return d.select("image_id", arrays.rescale("pixels", 255.0).alias("pixels"), "label")


RESCALE_PIXELS_SQL = """SELECT image_id, list_transform(pixels, lambda v: CAST(v AS DOUBLE) / 255.0) AS pixels, label
FROM digits"""
