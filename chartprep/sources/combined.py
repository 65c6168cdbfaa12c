"""Files of the same layout, such as monthly exports, combined into one dataset each.

Files belong together if their column names are the same in number, order and exact text.  Types are decided
over all records of a dataset, as if they stood in one file, by the same rules as for single files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.config import stored

Typed = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def datasets(names: DataFrame) -> DataFrame:
    """``upload_id`` and ``dataset_id``, the smallest upload_id with the same header names."""
    layout = F.transform(F.array_sort(F.collect_list(F.struct("column_no", "column_name"))), lambda c: c["column_name"])
    layouts = stored(names.groupBy("upload_id").agg(layout.alias("layout")))
    first = stored(layouts.groupBy("layout").agg(F.min("upload_id").alias("dataset_id")))
    return stored(layouts.join(first, "layout").select("upload_id", "dataset_id"))


def combine(cells: DataFrame, names: DataFrame, typed: Typed) -> tuple[DataFrame, DataFrame]:
    """The typed cells of one kind of files with their ``dataset_id``, and the files of every dataset.

    ``cells`` and ``names`` are those of single files, and ``typed`` finds and applies their types.  Here it
    sees each dataset as one file, whose records are named by the file that they come from and their number there.
    """
    files = datasets(names)
    record = F.struct(F.col("upload_id").alias("file"), F.col("record_no").alias("record_no"))
    together = cells.join(files, "upload_id").withColumn("record_no", record).withColumn("upload_id", F.col("dataset_id")).drop("dataset_id")
    columns = names.join(files.where("upload_id = dataset_id").select("upload_id"), "upload_id", "left_semi")
    found, _ = typed(stored(together), columns)
    found = found.withColumnRenamed("upload_id", "dataset_id").withColumn("upload_id", F.col("record_no.file"))
    return found.withColumn("record_no", F.col("record_no.record_no")), files
