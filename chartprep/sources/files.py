"""Reading uploaded CSV files and XLSX workbooks from their bytes into clean tables.

Each file becomes its physical lines or its stored cells, in the layouts of the ``csv_lines`` and
``sheet_cells`` tables; from there the same pipelines as for those tables find records, header names
and types.  A workbook is decoded on an executor with the standard library (``zipfile`` and
``xml.etree``): shared and inline strings, booleans, errors, cached formula results, number formats
and the 1904 date system.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.functions.text import NA_TOKENS
from chartprep.sources import combined, csv_text, typed, workbook

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Number formats built into the spreadsheet format, by id (those that need no definition in
# the workbook): general, fixed, grouped, percent, scientific, fraction, date and time formats.
BUILTIN_FORMATS = {
    0: "General", 1: "0", 2: "0.00", 3: "#,##0", 4: "#,##0.00", 9: "0%", 10: "0.00%",
    11: "0.00E+00", 12: "# ?/?", 13: "# ??/??", 14: "mm-dd-yy", 15: "d-mmm-yy", 16: "d-mmm",
    17: "mmm-yy", 18: "h:mm AM/PM", 19: "h:mm:ss AM/PM", 20: "h:mm", 21: "h:mm:ss",
    22: "m/d/yy h:mm", 37: "#,##0 ;(#,##0)", 38: "#,##0 ;[Red](#,##0)", 39: "#,##0.00;(#,##0.00)",
    40: "#,##0.00;[Red](#,##0.00)", 45: "mm:ss", 46: "[h]:mm:ss", 47: "mmss.0", 48: "##0.0E+0",
    49: "@",
}
# The kind of a row that says why a workbook can't be read, and the cells that leave a decoder at once.
DAMAGED, CELLS_AT_ONCE = "damaged", 20_000
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text_of(el) -> str:
    return "".join(t.text or "" for t in [*el.findall("m:t", _NS), *el.findall("m:r/m:t", _NS)])


def _elements(stream: IO[bytes], name: str) -> Iterator[ET.Element]:
    """The elements of one name in an XML stream; each is forgotten when the next one is asked for."""
    above: list[ET.Element] = []
    for event, element in ET.iterparse(stream, ("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == name:
            yield element
            above[-1].remove(element)


def _cell_formats(styles: ET.Element) -> list[str]:
    """The number format of each cell style."""
    custom = {int(f.get("numFmtId")): f.get("formatCode") for f in styles.findall("m:numFmts/m:numFmt", _NS)}
    known = BUILTIN_FORMATS | custom
    return [known.get(int(xf.get("numFmtId", "0")), "General") for xf in styles.findall("m:cellXfs/m:xf", _NS)]


def workbook_content(content: bytes) -> Iterator[tuple]:
    """The stored cells of every sheet of an XLSX workbook, in the columns of ``sheet_cells`` after upload_id.

    Sheets are read row by row, so memory holds the shared strings and one row, not a sheet.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = set(archive.namelist())
    part = lambda name: ET.fromstring(archive.read(name)) if name in names else ET.Element("none")
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    properties = book.find("m:workbookPr", _NS)
    date1904 = properties is not None and properties.get("date1904", "false").lower() in ("1", "true")
    targets = {r.get("Id"): r.get("Target") for r in part("xl/_rels/workbook.xml.rels").findall(f"{{{_PKG_REL_NS}}}Relationship")}
    formats = _cell_formats(part("xl/styles.xml"))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        with archive.open("xl/sharedStrings.xml") as stream:
            shared = [_text_of(item) for item in _elements(stream, f"{{{_NS['m']}}}si")]
    for sheet_no, sheet in enumerate(book.findall("m:sheets/m:sheet", _NS), start=1):
        target = targets.get(sheet.get(f"{{{_REL_NS}}}id"), f"worksheets/sheet{sheet_no}.xml")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        if path not in names:
            continue
        with archive.open(path) as stream:
            for row in _elements(stream, f"{{{_NS['m']}}}row"):
                for cell in row.findall("m:c", _NS):
                    place = _CELL_REF.match(cell.get("r", ""))
                    kind, style = cell.get("t", "n"), int(cell.get("s", "0"))
                    value = cell.findtext("m:v", None, _NS)
                    if kind == "inlineStr":
                        inline = cell.find("m:is", _NS)
                        value = _text_of(inline) if inline is not None else None
                    elif kind == "s" and value:
                        value = shared[int(value)]
                    if place and value is not None:
                        yield (
                            sheet_no, sheet.get("name"), int(place[2]), _column_number(place[1]), place[0], kind, value,
                            formats[style] if style < len(formats) else "General", cell.findtext("m:f", None, _NS), date1904,
                        )


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells of workbooks; one that can't be read to its end also gives a row of kind DAMAGED with the reason."""
    columns = [c.split()[0] for c in workbook.CELLS_SCHEMA.split(", ")]
    for batch in batches:
        for upload_id, content in zip(batch["upload_id"], batch["content"]):
            cells = workbook_content(bytes(content or b""))
            more = True
            while more:
                rows = []
                try:
                    rows.extend(islice(cells, CELLS_AT_ONCE))
                    more = len(rows) == CELLS_AT_ONCE
                except Exception as error:  # whatever is wrong with one file, the others are still loaded
                    rows, more = [(0, None, 0, 0, None, DAMAGED, f"{type(error).__name__}: {error}", None, None, None)], False
                yield pd.DataFrame([(upload_id, *row) for row in rows], columns=columns)


def csv_file_lines(files: DataFrame) -> DataFrame:
    """Physical lines of CSV files in the ``csv_lines`` layout; files that are not UTF-8 have none."""
    text = F.col("content").cast("string")
    lines = files.where(F.is_valid_utf8(text)).select("upload_id", F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    return lines.select("upload_id", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def csv_path_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Physical lines of CSV files at ``paths``, read in byte ranges, so that many tasks share a large file.

    A line's number is its place in its range plus the lines of the ranges before.  Has file_name besides the
    columns of ``csv_lines``; files that are not UTF-8 have no lines.
    """
    lines = spark.read.text(list(paths), lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("upload_id"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    ranges = stored(lines.groupBy("upload_id", "start").agg(
        F.min("at").alias("first"), F.count("*").alias("n"), F.bool_and(F.is_valid_utf8("line")).alias("valid")
    ))
    file = Window.partitionBy("upload_id")  # one row for each range
    before = F.coalesce(F.sum("n").over(file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("upload_id", "start", "first", before.alias("before"), F.bool_and("valid").over(file).alias("valid")).where("valid")
    line_no = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(ranges, ["upload_id", "start"]).select("upload_id", "file_name", line_no.alias("line_no"), "line")


def workbook_file_cells(files: DataFrame) -> DataFrame:
    """Stored cells of XLSX files in the ``sheet_cells`` layout, errors and NA tokens as missing.

    A file that can't be read also has a row of kind DAMAGED, whose value is the reason.
    """
    cells = files.select("upload_id", "content").mapInPandas(_decode_files, workbook.CELLS_SCHEMA)
    text = F.col("kind").isin(*workbook.TEXT_KINDS) & (F.col("row_no") > 1)
    missing = (F.col("kind") == "e") | (text & F.col("value").isin(*NA_TOKENS))
    return cells.withColumn("value", F.when(~missing, F.col("value")))


def _workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored cells of the workbooks that can be read, and the others with the reason."""
    books = stored(workbook_file_cells(files))  # so that each workbook is decoded once
    damaged = books.where(F.col("kind") == DAMAGED).select("upload_id", F.col("value").alias("reason"))
    return books.join(damaged, "upload_id", "left_anti"), damaged


def _tables(lines: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The typed cells and columns of CSV lines and workbook files, and the workbooks that can't be read."""
    csv_cells, csv_columns = typed.csv_typed(lines)
    sheets, damaged = _workbooks(books)
    book_cells, book_columns = typed.workbook_typed(sheets)
    return csv_cells.unionByName(book_cells), csv_columns.unionByName(book_columns), damaged


def combined_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CSV and XLSX files (upload_id, file_name, content) of the same kind and layout combined into datasets.

    Returns the typed cells with dataset_id and upload_id, and the datasets' files (upload_id, dataset_id),
    header-only files included.  Files that can't be read belong to no dataset.
    """
    name = F.lower("file_name")
    cells, names = csv_text.csv_tables(csv_file_lines(files.where(name.endswith(".csv"))))
    csv_cells, csv_files = combined.combine(cells, names, typed.csv_cells_typed)
    cells, names = workbook.workbook_tables(_workbooks(files.where(name.endswith(".xlsx")))[0])
    book_cells, book_files = combined.combine(cells, names, typed.workbook_cells_typed)
    return csv_cells.unionByName(book_cells), csv_files.union(book_files)


def load_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cleaned tables of CSV and XLSX files (upload_id, file_name, content), in long form.

    Returns their typed cells and their columns, as ``typed.csv_typed`` does, and the files that can't be read
    (upload_id, file_name, reason), whatever is wrong with them.  The ending of the name, in any case, picks
    the reader; other files are skipped.  Header-only files have columns but no cells, and unreadable files
    have neither.
    """
    name = F.lower("file_name")
    is_csv, is_book = name.endswith(".csv"), name.endswith(".xlsx")
    cells, columns, damaged = _tables(csv_file_lines(files.where(is_csv)), files.where(is_book))
    columns = stored(columns)
    lost = files.where(is_csv | is_book).select("upload_id", "file_name", F.octet_length("content").alias("size")).join(columns, "upload_id", "left_anti")
    reason = (
        F.when(F.coalesce("size", F.lit(0)) == 0, F.lit("the file is empty"))
        .otherwise(F.coalesce("reason", F.when(is_csv, F.lit("the file has no header, or is not UTF-8")).otherwise(F.lit("the first sheet is empty"))))
    )
    return cells, columns, lost.join(damaged, "upload_id", "left").select("upload_id", "file_name", reason.alias("reason"))


def _wide(cells: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Pivot one file's typed cells into a table with its own column names and types.

    Names that differ only in case get ``.1``, as Spark cannot tell them apart.
    """
    aggs, used = [], set()
    for column in columns:
        name = column["column_name"]
        while name.lower() in used:
            name += ".1"
        used.add(name.lower())
        value = F.when(F.col("column_no") == column["column_no"], F.col(f"{column['type']}_value"))
        aggs.append(F.first(value, ignorenulls=True).alias(name))
    return cells.groupBy("record_no").agg(*aggs).orderBy("record_no").drop("record_no")


def load_uploads(spark: SparkSession, paths: Sequence[str]) -> dict[str, DataFrame]:
    """Clean tables of uploaded CSV and XLSX files, keyed by file name.

    A table needs its column names before it is read, so the columns of these files, not their
    rows, reach the driver; use ``load_files`` for any number of files.  Two files of the same name
    are refused, and files that cannot be read are left out.
    """
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in paths]
    if len(set(names)) != len(names):
        raise ValueError("two uploads have the same file name")
    ending = lambda end: [p for p in paths if p.rstrip("/").lower().endswith(end)]
    lines = spark.createDataFrame([], "upload_id long, file_name string, line_no long, line string")
    books = spark.createDataFrame([], "upload_id long, file_name string, content binary")
    if ending(".csv"):
        lines = stored(csv_path_lines(spark, ending(".csv")))
    if ending(".xlsx"):
        books = spark.read.format("binaryFile").load(ending(".xlsx")).select(
            F.xxhash64("_metadata.file_path").alias("upload_id"), F.col("_metadata.file_name").alias("file_name"), "content"
        )
    cells, columns, _ = _tables(lines.drop("file_name"), books)
    files = lines.select("upload_id", "file_name").distinct().union(books.select("upload_id", "file_name"))
    cells = stored(cells)
    found: dict[tuple[str, int], list[Row]] = {}
    for row in columns.join(files, "upload_id").orderBy("column_no").collect():
        found.setdefault((row["file_name"], row["upload_id"]), []).append(row)
    return {name: _wide(cells.where(F.col("upload_id") == uid), rows) for (name, uid), rows in found.items()}
