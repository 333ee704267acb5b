"""Read the first sheet of many XLSX workbooks as one table.

A workbook is a ZIP container of XML files. Tasks open the containers, each on its
own, and hand over the cells of the first tab as text, by row and column letter.
Which column a letter stands for, and what type it has, is decided by Spark
expressions over these rows.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import parse_double

SHEETS = "workbook_id long, file_name string, problem string, rows array<struct<number: int, cells: map<string, string>>>"
ROWS = pa.list_(pa.struct([("number", pa.int32()), ("cells", pa.map_(pa.string(), pa.string()))]))
MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Day 0 of date serials; workbooks made on old Macintosh systems count from 1904.
DAY_ZERO, DAY_ZERO_1904 = "1899-12-30", "1904-01-01"
LAST_SERIAL = 2_958_465  # 9999-12-31


def _text(item: ElementTree.Element) -> str:
    """Text of a string item: its own or that of its formatted runs, without phonetic hints."""
    parts = item.findall(f"{MAIN}t") + item.findall(f"{MAIN}r/{MAIN}t")
    return "".join(part.text or "" for part in parts)


def _letters(number: int) -> str:
    """Name of a column: A for 1, Z for 26, AA for 27."""
    name = ""
    while number:
        number, rest = divmod(number - 1, 26)
        name = chr(65 + rest) + name
    return name


def _number(letters: str) -> int:
    out = 0
    for letter in letters:
        out = out * 26 + ord(letter) - 64
    return out


def first_sheet(content: bytes) -> list[dict]:
    """Rows of the first tab: their number in the sheet and their cells, as text by column letter.

    Row 0 holds the workbook's day 0 under the letter A.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as file:
        book = ElementTree.fromstring(file.read("xl/workbook.xml"))
        links = ElementTree.fromstring(file.read("xl/_rels/workbook.xml.rels"))
        wanted = book.find(f"{MAIN}sheets/{MAIN}sheet").get(RELATION_ID)
        target = next(link.get("Target") for link in links if link.get("Id") == wanted)
        strings = []
        if "xl/sharedStrings.xml" in file.namelist():
            strings = [_text(item) for item in ElementTree.fromstring(file.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        settings = book.find(f"{MAIN}workbookPr")
        old = settings is not None and settings.get("date1904") in ("1", "true")
        rows = [{"number": 0, "cells": {"A": DAY_ZERO_1904 if old else DAY_ZERO}}]
        number = 0
        with file.open(posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != f"{MAIN}row":
                    continue
                number = int(row.get("r", number + 1))
                cells, column = {}, 0
                for cell in row.iter(f"{MAIN}c"):
                    place = re.match("[A-Z]+", cell.get("r", ""))
                    column = _number(place[0]) if place else column + 1
                    value = cell.findtext(f"{MAIN}v")
                    if cell.get("t") == "s" and value is not None:
                        value = strings[int(value)]
                    elif cell.get("t") == "inlineStr":
                        value = _text(cell.find(f"{MAIN}is"))
                    if value is not None:
                        cells[_letters(column)] = value
                rows.append({"number": number, "cells": cells})
                row.clear()
    return rows


def open_workbooks(files: DataFrame) -> DataFrame:
    """The first sheet of every file (workbook_id, file_name, content), one row per file.

    ``rows`` holds the sheet's rows. It is missing, and ``problem`` says why, if the
    file can't be opened as a workbook.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, content in enumerate(batch.column("content")):
                rows = problem = None
                try:
                    rows = [{**row, "cells": list(row["cells"].items())} for row in first_sheet(content.as_py() or b"")]
                except Exception as error:  # whatever a damaged file causes is reported under its name
                    problem = f"{type(error).__name__}: {error}"
                yield pa.RecordBatch.from_arrays(
                    [batch.column("workbook_id").slice(at, 1), batch.column("file_name").slice(at, 1),
                     pa.array([problem], pa.string()), pa.array([rows], ROWS)],
                    ["workbook_id", "file_name", "problem", "rows"])

    return files.select("workbook_id", "file_name", "content").mapInArrow(read, SHEETS)


def _typed(text: Column, kind: T.DataType, day_zero: Column) -> Column:
    """A cell's text as a value: numbers also where they were typed as text, days from serials."""
    if isinstance(kind, T.StringType):
        return text
    value = parse_double(text)
    if isinstance(kind, T.DateType):
        serial = F.when((value >= 0) & (value <= LAST_SERIAL), F.floor(value).cast("int"))
        return F.date_add(day_zero.cast("date"), serial)
    return value.try_cast(kind)


def sheet_table(sheets: DataFrame, columns: T.StructType) -> DataFrame:
    """One typed row per sheet row below the first, which names the columns in any order and case.

    Returns workbook_id, file_name, row_number and ``columns``. A column that a sheet
    lacks, a blank cell and text that spells no number are missing values.
    """
    row = lambda n: F.get(F.filter("rows", lambda r: r["number"] == n), F.lit(0))["cells"]
    below = sheets.filter("rows IS NOT NULL").select(
        "workbook_id", "file_name", row(0)["A"].alias("_zero"), F.map_entries(row(1)).alias("_names"),
        F.explode(F.filter("rows", lambda r: r["number"] > 1)).alias("_row"))
    letter = lambda name: F.get(F.filter("_names", lambda n: F.lower(F.trim(n["value"])) == name.lower()), F.lit(0))["key"]
    values = [_typed(F.col("_row.cells")[letter(f.name)], f.dataType, F.col("_zero")).alias(f.name) for f in columns]
    return below.select("workbook_id", "file_name", F.col("_row.number").alias("row_number"), *values)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The XLSX files of a folder, numbered by a hash of their path, for ``open_workbooks``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select(F.xxhash64("path").alias("workbook_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
