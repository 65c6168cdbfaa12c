"""Reading the upload tables from a folder of Parquet files.

Each table is one Parquet data set ``<tables_dir>/<name>.parquet``.  Readers select only the
columns a job needs before anything else, so the scan reads no other column, and filters written
after the read are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The twelve data columns of a ledger-layout upload, in file order.
LEDGER_COLUMNS = (
    "entry_day", "month_start", "region", "channel", "category", "product_line",
    "amount_text", "discount_text", "units", "unit_price", "paid", "note",
)
# The text columns of a ledger upload, which the cleaner may promote to numbers.
LEDGER_TEXT_COLUMNS = (
    "entry_day", "region", "channel", "category", "product_line", "amount_text",
    "discount_text", "note",
)
LEDGER_KEY = ("upload_id", "row_no")
PIECE_ROWS = 65_536


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def ledger(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None, once: bool = True) -> DataFrame:
    """Ledger rows with each (upload_id, row_no) once, or, for results that repeats cannot change, as stored.

    A repeated row is an exact copy in every column, so a distinct over the projected columns
    (which include the row key) keeps each row once.  It is a hash aggregation, partial before
    its shuffle; the shuffle is spread by the row key, which never skews, and only the
    requested columns travel.
    """
    cols = list(LEDGER_KEY) + [c for c in (columns or LEDGER_COLUMNS) if c not in LEDGER_KEY]
    rows = read_table(spark, tables_dir, "ledger_entries", cols)
    return rows.distinct() if once else rows


def in_pieces(rows: DataFrame) -> DataFrame:
    """Ledger rows, each once, dealt out by ``piece``: their upload and a range of its row numbers.

    An upload may hold a tenth of all rows.  What is known of an upload therefore joins its rows by piece, so
    that no task gets a whole upload, and the rows need no other shuffle to find their copies.
    """
    piece = F.struct("upload_id", F.floor(F.col("row_no") / PIECE_ROWS).alias("range"))
    return rows.withColumn("piece", piece).repartition("piece").distinct()
