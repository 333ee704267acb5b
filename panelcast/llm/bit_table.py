"""Bloom-style membership tests as joins with a small table of bits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS_PER_ROW = 16
# At most this many cells: the table, which every executor receives, then has at
# most two million rows of two numbers. A crowded table only lets more rows pass.
MAX_CELLS = 1 << 27


def cells_for(rows: int) -> int:
    return min(MAX_CELLS, 1 << max(6, (CELLS_PER_ROW * rows).bit_length()))


def places(key: Column, cells: int) -> list[Column]:
    """The two cells of a key."""
    return [F.pmod(F.xxhash64(F.lit(seed), key), F.lit(cells)) for seed in (1, 2)]


def bit_table(cells: DataFrame) -> DataFrame:
    """Set cells (column ``cell``) as words of 64 bits: word, bits."""
    return cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits"))


def flag_members(rows: DataFrame, key: Column, table: DataFrame, cells: int, flag_col: str) -> DataFrame:
    """Add ``flag_col``: whether both cells of ``key`` are set in ``table``."""
    flagged, flag = rows, F.lit(True)
    for n, place in enumerate(places(key, cells)):
        word, bits = f"_{flag_col}_word{n}", f"_{flag_col}_bits{n}"
        flagged = flagged.join(F.broadcast(table.toDF(word, bits)), F.shiftright(place, 6) == F.col(word), "left")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
        flag &= F.coalesce(F.col(bits).bitwiseAND(bit) != 0, F.lit(False))
    return flagged.select(*[F.col(f"`{c}`") for c in rows.columns], flag.alias(flag_col))


def keep_members(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``key`` is, or by chance seems to be, in the single column of ``members``."""
    cells = cells_for(members.count())
    table = bit_table(members.select(F.explode(F.array(*places(F.col(members.columns[0]), cells))).alias("cell")))
    return flag_members(rows, F.col(key), table, cells, "_member").filter("_member").drop("_member")
