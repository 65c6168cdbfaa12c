"""The lasting upload catalog, to which each run adds the uploads that arrived since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartprep.sources.catalog import catalog_of
from chartprep.streaming.tables import kept_current, stream_table

UPLOADS_SCHEMA = (
    "upload_id long, owner_id long, file_name string, uploaded_at timestamp_ntz, n_bytes long, sheet_count int"
)


def current_catalog(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """The catalog kept at ``base``, after merging the new files of the uploads table into it.

    Files already merged are known from the checkpoint, so running again changes nothing.
    """
    catalog = catalog_of(stream_table(spark, tables_dir, "uploads", UPLOADS_SCHEMA))
    return kept_current(catalog, ["owner_id", "file_name"], f"{base}/catalog", f"{base}/checkpoint")
