"""Exact duplicates of texts, with only possible repeats taking part in a shuffle.

Two passes over the hashes work like a Bloom filter. The first counts how many
rows set each cell of a large bit table; cells set once cannot belong to a
repeated hash, so only the others are kept. The second looks up the cells of
every hash: a row with a cell set once is unique and passes straight through,
and only the rest are grouped by hash. A false hit costs a little shuffling and
never changes the result. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bit_table import bit_table, cells_for, flag_members, places
from panelcast.llm.tables import id_and_text, read_table, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_hash(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text without white space; a missing text is empty."""
    bare = F.coalesce(text.cast("string"), F.lit(""))
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return F.sha2(bare, 256)


def flag_possible_repeats(rows: DataFrame, hashes: DataFrame, hash_col: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``: false only where the row's hash occurs once in ``hashes``.

    ``hashes`` holds the column ``hash_col`` of all rows and is read twice.
    """
    cells = cells_for(hashes.count())
    # Both places of one row may coincide; then the row sets the cell once.
    repeated = (hashes.select(F.explode(F.array_distinct(F.array(*places(F.col(hash_col), cells)))).alias("cell"))
                .groupBy("cell").count().filter("count > 1"))
    return flag_members(rows, F.col(hash_col), bit_table(repeated), cells, flag_col)


def copy_groups(rows: DataFrame) -> DataFrame:
    """Per ``text_sha256``: the row that stays (longest text, then smallest doc_id) and the group's size."""
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    return rows.groupBy(F.col("text_sha256").alias("group_sha256")).agg(
        best["doc_id"].alias("keep_id"), (-best["shorter"]).alias("keep_chars"), F.count(F.lit(1)).alias("group_size"))


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without white space; missing texts
    equal empty ones. Of equal texts the one with the most characters stays,
    then the one with the smallest ``doc_id`` (a missing id counts as largest).
    Rows that repeat an id and its text get the same answer. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    texts = id_and_text(docs)
    rows = stored(texts.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                               text_hash(F.col("text")).alias("text_sha256")), "text-hashes")
    flagged = flag_possible_repeats(rows, rows.select("text_sha256"), "text_sha256", "suspect")
    unique = flagged.filter(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    suspects = flagged.filter("suspect")
    grouped = suspects.join(copy_groups(suspects), F.col("text_sha256") == F.col("group_sha256")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    The same rule as :func:`find_exact_copies`; of rows that repeat an id and its
    text, one stays. Texts that occur once are never shuffled.
    """
    key, length = "_copy_sha256", "_copy_chars"
    hashed = docs.withColumns({key: text_hash(F.col("text")),
                               length: F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("long")})
    rows = stored(hashed.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(length).alias("n_chars"),
                                F.col(key).alias("text_sha256")), "text-hashes")
    flagged = flag_possible_repeats(hashed, rows.select(F.col("text_sha256").alias(key)), key, "_copy_suspect")
    groups = copy_groups(flag_possible_repeats(rows, rows.select("text_sha256"), "text_sha256", "suspect")
                         .filter("suspect"))
    groups = groups.toDF("_copy_group", "_copy_keep", "_copy_keep_chars", "_copy_size")
    staying = flagged.filter("_copy_suspect").join(
        groups, (F.col(key) == F.col("_copy_group")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_copy_keep"))
        & (F.col(length) == F.col("_copy_keep_chars"))).dropDuplicates([key])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return flagged.filter("not _copy_suspect").select(*columns).unionByName(staying.select(*columns))


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the exact copy that stays in its place."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))
