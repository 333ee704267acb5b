"""Workbook reading against a plain reader, on made-up odd files and on the stored ones."""

import datetime as dt
import io
import os
import re
import zipfile

import pytest

from frames import data_dir
from panelcast.plans.workbook_jobs import SUMMARY_COLUMNS, scan_workbooks
from panelcast.sources.workbooks import open_workbooks, sheet_table, workbook_files

NAMES = ["ID", "Date", "Height", "Weight", "Step", "Burn", "Eat", "Sleep", "BMI", "Label"]
X = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(sheet, strings=(), target="worksheets/sheet1.xml", settings=""):
    """A small workbook made up for the tests; its second tab is stored as the other sheet file."""
    relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook {X} xmlns:r="{relation}">{settings}<sheets><sheet name="a" sheetId="7" '
                                         'r:id="r9"/><sheet name="b" sheetId="1" r:id="r1"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels", f'<Relationships><Relationship Id="r1" Target="worksheets/other.xml"/>'
                                                    f'<Relationship Id="r9" Target="{target}"/></Relationships>')
        file.writestr("xl/worksheets/other.xml", f'<worksheet {X}><sheetData><row r="1"><c><v>1</v></c></row></sheetData></worksheet>')
        file.writestr("xl/worksheets/sheet1.xml", f"<worksheet {X}><sheetData>{sheet}</sheetData></worksheet>")
        if strings:
            file.writestr("xl/sharedStrings.xml", f"<sst {X}>{''.join(f'<si>{s}</si>' for s in strings)}</sst>")
    return out.getvalue()


def inline(text):
    return f'<c t="inlineStr"><is><t>{text}</t></is></c>'


def test_odd_workbooks(spark):
    head = "".join(f'<c r="{chr(65 + n)}1" t="s"><v>{n}</v></c>' for n in range(10))
    shared = workbook(
        f'<row r="1">{head}</row><row r="2"><c r="A2"><v>5</v></c><c r="B2" s="1"><v>45000</v></c><c r="D2" t="s"><v>10</v></c>'
        '<c r="E2" t="s"><v>11</v></c><c r="J2"><v>2</v></c></row><row r="4"><c r="C4"><v>1.5E2</v></c></row><row r="5"/>',
        [f"<t>{n}</t>" for n in NAMES] + ["<r><t>6</t></r><r><t>1.5</t></r><rPh><t>9</t></rPh>", "<t>-</t>"], "/xl/worksheets/sheet1.xml")
    plain = workbook(f'<row>{"".join(map(inline, ["label ", "DATE", "id", "x"]))}</row>'
                     f'<row>{inline(" 3 ")}<c><v>1.25</v></c>{inline("8")}<c/></row>', settings='<workbookPr date1904="1"/>')
    files = [(1, "shared.xlsx", shared), (2, "plain.xlsx", plain), (3, "cut.xlsx", shared[:300]), (4, "none.xlsx", None),
             (5, "empty.xlsx", workbook("")), (6, "text.xlsx", b"not a workbook")]
    sheets = open_workbooks(spark.createDataFrame(files, "workbook_id long, file_name string, content binary")).cache()
    bad = {r["file_name"] for r in sheets.filter("problem IS NOT NULL").collect()}
    assert bad == {"cut.xlsx", "none.xlsx", "text.xlsx"}
    rows = sorted(map(tuple, sheet_table(sheets, SUMMARY_COLUMNS).collect()))
    nothing = (None,) * 10
    assert rows == [(1, "shared.xlsx", 2, 5, dt.date(2023, 3, 15), None, 61.5, None, None, None, None, None, 2),
                    (1, "shared.xlsx", 4, None, None, 150.0, *nothing[3:]), (1, "shared.xlsx", 5, *nothing),
                    (2, "plain.xlsx", 2, 8, dt.date(1904, 1, 2), *nothing[3:], 3)]


def plain_rows(table):
    """The stored workbooks read with regular expressions; None for files that can't be opened."""
    for book in table.to_pylist():
        try:
            file = zipfile.ZipFile(io.BytesIO(book["content"]))
        except zipfile.BadZipFile:
            yield book["file_name"], None
            continue
        text = lambda name: file.read(name).decode()
        wanted = re.search(r'<sheet [^>]*r:id="(\w+)"', text("xl/workbook.xml"))[1]
        target = re.search(rf'Id="{wanted}"[^>]*Target="([^"]+)"', text("xl/_rels/workbook.xml.rels"))[1]
        strings = re.findall(r"<si><t[^>]*>(.*?)</t></si>", text("xl/sharedStrings.xml")) if "xl/sharedStrings.xml" in file.namelist() else []
        names = {}
        for number, row in re.findall(r'<row r="(\d+)">(.*?)</row>', text(f"xl/{target.removeprefix('/xl/')}")):
            cells = {}
            for letter, kind, inner in re.findall(r'<c r="([A-Z]+)\d+"([^>/]*)>(.*?)</c>', row):
                value = re.sub("<[^>]+>", "", inner)
                cells[letter] = strings[int(value)] if 't="s"' in kind else value
            if number == "1":
                names = {letter: name for letter, name in cells.items()}
                continue
            out = dict.fromkeys(NAMES)
            for letter, value in cells.items():
                try:
                    out[names[letter]] = float(value)
                except ValueError:
                    pass
            if out["Date"] is not None:
                out["Date"] = dt.date(1899, 12, 30) + dt.timedelta(days=int(out["Date"]))
            yield book["file_name"], (book["workbook_id"], book["file_name"], int(number), *out.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stored_workbooks_equal_a_plain_reader(spark, tmp_path, scale):
    import pyarrow.parquet as pq
    want = list(plain_rows(pq.read_table(os.path.join(data_dir(scale), "workbooks.parquet"))))
    got = scan_workbooks(spark, data_dir(scale), str(tmp_path / "out"))
    assert got.columns == ["workbook_id", "file_name", "row_number", *(n.lower() for n in NAMES)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((row for _, row in want if row), key=repr)
    unreadable = spark.read.parquet(str(tmp_path / "out" / "unreadable"))
    assert {r["file_name"] for r in unreadable.collect()} == {name for name, row in want if row is None}


def test_workbooks_of_a_folder(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook(f'<row>{inline("ID")}</row><row><c><v>4</v></c></row>'))
    (tmp_path / "notes.txt").write_text("no workbook")
    rows = sheet_table(open_workbooks(workbook_files(spark, str(tmp_path))), SUMMARY_COLUMNS).collect()
    assert [(r["file_name"], r["id"]) for r in rows] == [("a.xlsx", 4)]
