"""The streaming jobs: request de-duplication, hourly request counts, the upload catalog,
CSV cells from streamed lines, and running region totals of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.functions.times import hour_start
from chartprep.plans.requests import REQUEST_FIELDS
from chartprep.sources import csv_text
from chartprep.sources.export import write_by_upload
from chartprep.streaming.catalog import current_catalog
from chartprep.streaming.tables import kept_current, read_or_empty, run_until_caught_up, stream_dir, stream_table

REQUESTS_SCHEMA = (
    "request_id long, owner_id long, upload_id long, chart_type string, x_column string, "
    "y_column string, hue_column string, agg string, sort_order string, filter_column string, "
    "filter_value string, requested_at timestamp_ntz, received_at timestamp_ntz"
)
LEDGER_SCHEMA = (
    "upload_id long, row_no long, entry_day string, month_start timestamp_ntz, region string, "
    "channel string, category string, product_line string, amount_text string, discount_text string, "
    "units long, unit_price double, paid boolean, note string"
)
PROGRESS_SCHEMA = "upload_id long, last_line long, n_records long, header string"
LATE_AFTER = "24 hours"
_FIRST_ORDER = ["received_at"] + [c for c in REQUEST_FIELDS if c != "received_at"]


def _current_requests(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Each request's first delivery ``r`` and its number of deliveries, after all rows of the stream so far."""
    deliveries = stream_table(spark, tables_dir, "chart_requests", REQUESTS_SCHEMA)
    first = deliveries.groupBy("request_id").agg(F.min(F.struct(*_FIRST_ORDER)).alias("r"), F.count("*").alias("n_deliveries"))
    return kept_current(first, ["request_id"], f"{base}/requests", f"{base}/checkpoint")


def request_stream_dedup(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """De-duplicated chart requests, kept current from the request stream."""
    current = _current_requests(spark, tables_dir, base or stream_dir(spark, "request_stream_dedup", tables_dir))
    return current.select(
        "request_id", "r.owner_id", "r.upload_id", "r.chart_type", "r.requested_at",
        F.col("r.received_at").alias("first_received_at"), "n_deliveries",
    )


def request_stream_hourly_counts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Requests per hour and chart type, leaving out those first received over a day late.

    A later delivery can still move a request to another hour, so the hours are counted from the
    de-duplicated requests once the stream is caught up.  The too-late requests are counted in a side table
    (``late``) next to the counts.
    """
    base = base or stream_dir(spark, "request_stream_hourly_counts", tables_dir)
    late = F.col("r.received_at") > F.col("r.requested_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    hourly = _current_requests(spark, tables_dir, base).groupBy(
        hour_start(F.col("r.requested_at")).alias("window_start"), F.col("r.chart_type").alias("chart_type")
    ).agg(F.count_if(~late).alias("n"), F.count_if(late).alias("n_late"))
    hourly = stored(hourly)
    for name, column in (("counts", "n"), ("late", "n_late")):
        hourly.where(f"{column} > 0").select("window_start", "chart_type", column).write.mode("overwrite").parquet(f"{base}/{name}")
    return hourly.where("n > 0").select("window_start", "chart_type", "n")


def upload_stream_catalog(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The upload catalog, kept current from the stream of new uploads (upserts by owner and name)."""
    return current_catalog(spark, tables_dir, base or stream_dir(spark, "upload_stream_catalog", tables_dir))


def ledger_stream_region_totals(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Running units per region while ledger rows stream in, each row counted once.

    Repeats are dropped by the stream's de-duplication state (kept in the checkpoint, however
    late a repeat comes); each batch writes the totals that it changes.
    """
    base = base or stream_dir(spark, "ledger_stream_region_totals", tables_dir)
    rows = stream_table(spark, tables_dir, "ledger_entries", LEDGER_SCHEMA).select("upload_id", "row_no", "region", "units")
    totals = (
        rows.dropDuplicates(["upload_id", "row_no"])
        .where(F.col("region").isNotNull())
        .groupBy(F.col("region").alias("x"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("value"))
    )
    return kept_current(totals, ["x"], f"{base}/totals", f"{base}/checkpoint")


def csv_stream_scan(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """CSV cells from streamed lines, emitted once a file's records are complete.

    Each batch goes on in every file from where the last one stopped: it reads the lines that arrived
    and those that were waiting for an earlier line or a closing quote, and adds the cells of the records
    that these complete (partitioned by upload).  It keeps how far each file was read and which lines wait on.
    A line that arrives again is behind that point or among those waiting, so it counts once.  A batch that
    is run again after a failure reads only what earlier batches wrote, and replaces its own folders.
    """
    base = base or stream_dir(spark, "csv_line_cells", tables_dir)
    lines_path, progress_path, cells_path = f"{base}/lines", f"{base}/progress", f"{base}/cells"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reached = read_or_empty(session, progress_path, f"{PROGRESS_SCHEMA}, batch long").where(F.col("batch") < batch_id)
        progress = stored(reached.groupBy("upload_id").agg(F.max_by(F.struct("last_line", "n_records", "header"), "batch").alias("p")).select("upload_id", "p.*"))
        waiting = read_or_empty(session, f"{lines_path}/batch={batch_id - 1}", csv_text.LINES_SCHEMA)
        lines = waiting.unionByName(batch)
        records, changed = csv_text.next_records(lines, progress)
        headers = progress.where("header is not null").select("upload_id", F.lit(1).cast("long").alias("record_id"), F.col("header").alias("text"))
        cells, _ = csv_text.record_tables(records.unionByName(headers.join(records, "upload_id", "left_semi")))
        write_by_upload(cells, f"{cells_path}/batch={batch_id}")
        changed.write.mode("overwrite").parquet(f"{progress_path}/batch={batch_id}")
        now = changed.select("upload_id", "last_line").unionByName(progress.select("upload_id", "last_line")).groupBy("upload_id").agg(F.max("last_line").alias("last_line"))
        left = lines.join(now, "upload_id", "left").where(F.col("line_no") > F.coalesce("last_line", F.lit(0)))
        left.select("upload_id", "line_no", "line").dropDuplicates(["upload_id", "line_no"]).write.mode("overwrite").parquet(f"{lines_path}/batch={batch_id}")

    query = (
        stream_table(spark, tables_dir, "csv_lines", csv_text.LINES_SCHEMA).writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    cells = read_or_empty(spark, cells_path, "upload_id long, record_no long, column_no int, column_name string, cell string")
    return cells.drop("batch", "upload_part")


_FIRST_DELIVERY_ORDER = ", ".join(["received_at"] + [f"{c} NULLS FIRST" for c in REQUEST_FIELDS if c != "received_at"])

REQUEST_STREAM_DEDUP_SQL = f"""
SELECT request_id, owner_id, upload_id, chart_type, requested_at, received_at AS first_received_at, n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {_FIRST_DELIVERY_ORDER}) AS k,
         count(*) OVER (PARTITION BY request_id) AS n_deliveries
  FROM chart_requests) f WHERE k = 1
"""

REQUEST_STREAM_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', requested_at) AS window_start, chart_type, count(*) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {_FIRST_DELIVERY_ORDER}) AS k FROM chart_requests) f
WHERE k = 1 AND received_at <= requested_at + INTERVAL 24 HOURS GROUP BY 1, 2
"""

LEDGER_STREAM_REGION_TOTALS_SQL = """
SELECT region AS x, count(*) AS n_rows, CAST(coalesce(sum(units), 0) AS BIGINT) AS value
FROM (SELECT DISTINCT upload_id, row_no, region, units FROM ledger_entries) l WHERE region IS NOT NULL GROUP BY region
"""
