"""Stream sources, and result tables that hold what each batch of a stream changed."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from chartprep.config import job_dir
from chartprep.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


# A stateful stream keeps its keys in RocksDB, so that a task's memory doesn't grow with them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """A file stream over a table with a fixed schema.

    A batch has a fixed cost for each partition of the state, so it takes files by their size, not by their number.

    A table stored as a folder is streamed as that folder; a table stored as one file is
    streamed from its folder with a file-name filter (``<name>*.parquet``), so later files of
    the same table are picked up as new batches.
    """
    path = table_path(tables_dir, name)
    fs, hpath = _fs(spark, path)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir.rstrip("/"))


def stream_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The shared folder of one streaming job over one source folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, "streams", name, tag)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def kept_current(totals: DataFrame, keys: list[str], path: str, checkpoint: str) -> DataFrame:
    """The rows of a streaming aggregation by ``keys``, after all of the stream that is there by now.

    The aggregation's state is in the checkpoint.  Each batch adds one folder at ``path`` with the rows that it
    changes and touches no other; a batch that is run again after a failure replaces its own folder.  The
    newest row of each key is the current one.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    spark = totals.sparkSession
    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    try:
        for key, value in _STATE_SETTINGS.items():
            spark.conf.set(key, value)
        query = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    run_until_caught_up(query)
    rows = read_or_empty(spark, path, StructType([*totals.schema, StructField("batch", LongType())]))
    values = [c for c in totals.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return newest.select(*keys, "row.*")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
