"""Uploaded CSV and XLSX files read into clean tables (files are made up for the test)."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from chartprep.sources import files

CSV = 'id,units,price,day,active,note\n1,"1,200",$5.00,2024-01-01,True,"say ""hi"""\n2,NA,$7.50,2024-01-02,False,\n3,35,"$1,000.00",2024-01-03,True,None\n'

SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Active</t></is></c><c r="D1" t="s"><v>2</v></c><c r="E1" t="s"><v>3</v></c></row>
<row r="2"><c r="A2"><v>1</v></c><c r="B2" s="1"><v>45292.5</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" t="s"><v>4</v></c><c r="E2" t="str"><f>A2*2</f><v>x2</v></c></row>
<row r="3"><c r="A3"><v>2</v></c><c r="B3" s="1"><v>45293</v></c><c r="C3" t="b"><v>0</v></c><c r="D3" t="s"><v>5</v></c></row>
<row r="4"><c r="A4"><v>3</v></c><c r="B4" s="1"><v>45294.25</v></c><c r="C4" t="b"><v>1</v></c><c r="D4" t="s"><v>6</v></c><c r="E4" t="inlineStr"><is><t>last</t></is></c></row>
</sheetData></worksheet>"""
SHEET2 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>"""
WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>id</t></si><si><t>day</t></si><si><t>price</t></si><si><t>note</t></si>
<si><t>$1,200.00</t></si><si><t>$7.5</t></si><si><t>$3</t></si></sst>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>"""


@pytest.fixture(scope="module")
def upload_dir():
    d = tempfile.mkdtemp(prefix="uploads-")
    with open(os.path.join(d, "upload.CSV"), "w") as f:
        f.write(CSV)
    with zipfile.ZipFile(os.path.join(d, "book.xlsx"), "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", SHEET1)
        z.writestr("xl/worksheets/sheet2.xml", SHEET2)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/styles.xml", STYLES)
    return d


def test_load_csv_and_workbook(spark, upload_dir):
    paths = [os.path.join(upload_dir, "upload.CSV"), os.path.join(upload_dir, "book.xlsx")]
    tables = files.load_uploads(spark, paths)
    csv = tables["upload.CSV"]
    assert csv.columns == ["id", "units", "price", "day", "active", "note"]
    types = dict(csv.dtypes)
    assert types["id"] == "bigint" and types["price"] == "double" and types["active"] == "boolean"
    # Integers with a gap become doubles, as the spreadsheet reader has them.
    assert types["units"] == "double" and types["day"] == "string"
    rows = [r.asDict() for r in csv.collect()]
    assert [r["price"] for r in rows] == [5.0, 7.5, 1000.0]
    assert [r["units"] for r in rows] == [1200, None, 35]
    assert [r["note"] for r in rows] == ['say "hi"', None, None]
    book = tables["book.xlsx"]
    assert book.columns == ["id", "day", "Active", "price", "note"]
    btypes = dict(book.dtypes)
    assert btypes["id"] == "bigint" and btypes["day"] == "timestamp_ntz" and btypes["Active"] == "boolean"
    assert btypes["price"] == "double" and btypes["note"] == "string"
    brows = [r.asDict() for r in book.collect()]
    assert [r["day"] for r in brows] == [dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3, 6)]
    assert [r["price"] for r in brows] == [1200.0, 7.5, 3.0]
    assert [r["note"] for r in brows] == ["x2", None, "last"]


def test_same_name_twice_is_refused(spark, upload_dir):
    other = tempfile.mkdtemp(prefix="uploads-")
    with open(os.path.join(other, "upload.CSV"), "w") as f:
        f.write(CSV)
    with pytest.raises(ValueError):
        files.load_uploads(spark, [os.path.join(upload_dir, "upload.CSV"), os.path.join(other, "upload.CSV")])


def test_headers_that_differ_in_case_and_header_only_files(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    for name, text in (("case.csv", "Amount,amount\n1,2\n"), ("head.csv", "a,b\n"), ("ids.csv", "id\n9007199254740993\n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    tables = files.load_uploads(spark, [os.path.join(folder, n) for n in ("case.csv", "head.csv", "ids.csv")])
    assert tables["case.csv"].columns == ["Amount", "amount.1"] and tables["case.csv"].collect() == [(1, 2)]
    assert tables["head.csv"].columns == ["a", "b"] and tables["head.csv"].count() == 0
    assert tables["ids.csv"].first().id == 9007199254740993


def test_loads_files_from_their_bytes(spark, upload_dir):
    def content(name):
        with open(os.path.join(upload_dir, name), "rb") as f:
            return f.read()

    book = content("book.xlsx")
    given = [
        (1, "a.csv", b'\xef\xbb\xbfpipe,n\r\n5" pipe,1\r\n"two\r\nlines",9007199254740993\r\n'), (2, "b.XLSX", book), (3, "half.xlsx", book[: len(book) // 2]),
        (4, "empty.csv", b""), (5, "head.csv", b"a,b\n"), (6, "notes.txt", b"a\n1\n"), (7, "none.csv", None), (8, "latin.csv", b"a\n\xff\n"),
    ]
    uploads = spark.createDataFrame([(i, n, None if c is None else bytearray(c)) for i, n, c in given], "upload_id long, file_name string, content binary")
    cells, columns, unreadable = files.load_files(uploads)
    got = {(r.upload_id, r.record_no, r.column_no): r for r in cells.collect()}
    assert {k[0] for k in got} == {1, 2}
    assert [got[1, i, 1].string_value for i in (1, 2)] == ['5" pipe', "two\nlines"]
    assert got[1, 2, 2].long_value == 9007199254740993 and got[1, 2, 2].double_value is None
    assert got[2, 1, 2].timestamp_value == dt.datetime(2024, 1, 1, 12) and got[2, 1, 4].double_value == 1200.0
    assert {r.upload_id for r in columns.collect()} == {1, 2, 5}
    assert {r.upload_id for r in unreadable.collect()} == {3, 4, 7, 8}


def workbook(**changed):
    """A workbook with some of its parts replaced."""
    parts = {"workbook.xml": WORKBOOK, "_rels/workbook.xml.rels": RELS, "worksheets/sheet1.xml": SHEET1, "sharedStrings.xml": SHARED, "styles.xml": STYLES}
    with io.BytesIO() as out:
        with zipfile.ZipFile(out, "w") as z:
            for name, text in parts.items():
                z.writestr(f"xl/{name}", changed.get(name.split("/")[-1].split(".")[0], text))
        return out.getvalue()


def test_damaged_workbooks_are_listed_and_the_others_loaded(spark, monkeypatch):
    # Corrupted on purpose for the test: each file is broken in another way.
    encrypted = bytearray(workbook())
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = encrypted.find(mark)
        while at >= 0:
            encrypted[at + flags] |= 1
            at = encrypted.find(mark, at + 4)
    given = [
        (1, "good.xlsx", workbook()), (2, "string.xlsx", workbook(sheet1=SHEET1.replace("<v>6</v>", "<v>99</v>"))),
        (3, "style.xlsx", workbook(sheet1=SHEET1.replace('s="1"', 's="x"'))), (4, "locked.xlsx", bytes(encrypted)),
        (5, "cut.xlsx", workbook(sheet1=SHEET1[:-80])), (6, "good.csv", b"a\n1\n"), (7, "nothing.xlsx", b""),
    ]
    uploads = spark.createDataFrame([(i, n, bytearray(c)) for i, n, c in given], "upload_id long, file_name string, content binary")
    cells, columns, unreadable = files.load_files(uploads)
    assert {r.upload_id for r in cells.collect()} == {r.upload_id for r in columns.collect()} == {1, 6}
    reasons = {r.file_name: r.reason for r in unreadable.collect()}
    assert reasons.keys() == {"string.xlsx", "style.xlsx", "locked.xlsx", "cut.xlsx", "nothing.xlsx"} and all(reasons.values())
    assert "encrypted" in reasons["locked.xlsx"]


def test_a_large_csv_file_is_read_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    lines = ["n,text"] + [f'{i},"line {i}\nof two, with é"' if i % 7 == 0 else f"{i},row {i}" for i in range(5000)]
    for name in ("large file é.csv", "other.csv"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\r\n".join(lines))
    with open(os.path.join(folder, "latin.csv"), "wb") as f:
        f.write(b"a\n\xe9\n")
    paths = [os.path.join(folder, n) for n in os.listdir(folder)]
    limits = {"spark.sql.files.maxPartitionBytes": "9000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        found = files.csv_path_lines(spark, paths)
        assert found.select(F.spark_partition_id()).distinct().count() > 1
        got = {}
        for r in found.collect():
            got.setdefault(r.file_name, {})[r.line_no] = r.line.rstrip("\r")
        expected = dict(enumerate("\n".join(lines).split("\n"), 1))
        assert sorted(got.values(), key=len) == [expected, expected]
        table = files.load_uploads(spark, paths)["other.csv"]
        assert table.count() == 5000 and table.where("n % 7 = 0 and text like '%two, with é'").count() == 715
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_files_of_one_layout_are_combined_with_one_type_per_column(spark):
    given = [
        (5, "jan.csv", "n,price\n1,$5\n2,$6\n"), (3, "feb.csv", "n,price\n3,tbd\n,$7\n" + "4,$8\n" * 20), (9, "head.csv", "n,price\n"), (2, "case.csv", "N,price\n1,x\n"),
        (1, "empty.csv", ""), (4, "order.csv", "price,n\n$5,1\n"), (7, "book.xlsx", workbook()), (6, "again.XLSX", workbook()), (8, "text.txt", "n,price\n1,2\n"),
    ]
    rows = [(i, n, bytearray(c if isinstance(c, bytes) else c.encode())) for i, n, c in given]
    uploads = spark.createDataFrame(rows, "upload_id long, file_name string, content binary")
    cells, members = files.combined_files(uploads)
    assert {(r.dataset_id, r.upload_id) for r in members.collect()} == {(3, 3), (3, 5), (3, 9), (2, 2), (4, 4), (6, 6), (6, 7)}
    got = {(r.upload_id, r.record_no, r.column_no): r for r in cells.collect()}
    assert len(got) == 2 * 2 + 22 * 2 + 2 + 2 + 2 * 15
    # A gap and a text in one file decide the types of both.
    assert {r.type for k, r in got.items() if r.dataset_id == 3} == {"double"}
    assert got[5, 1, 1].double_value == 1.0 and got[5, 2, 2].double_value == 6.0 and got[3, 1, 2].double_value is None
    alone, _, _ = files.load_files(uploads.where("upload_id in (2, 4)"))
    assert {tuple(r) for r in alone.collect()} == {tuple(got[k][c] for c in alone.columns) for k in got if k[0] in (2, 4)}
