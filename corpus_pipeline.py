"""From raw documents to a training mix: filter, de-duplicate, decontaminate and mix a corpus.

Each stage takes what the one before kept, written as Parquet, and returns a table with the columns of
``documents`` (the last one adds ``epoch``).  Rows that share a doc_id stay or go together; rows
without one are never dropped as copies or as contaminated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.llm import decontamination, jobs, line_dedup, mixing, simhash, toxicity
from chartprep.sources.tables import read_table


def _changed_text(docs: DataFrame, before: DataFrame) -> DataFrame:
    """``docs`` in the columns of ``before``, with n_chars, if it is there, counted again."""
    counted = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
    return counted.select(*before.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    model = jobs.toxicity_model(spark, docs, tables_dir)
    return toxicity.score_texts(docs, model).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later repeats of runs of lines; those that held nothing else go."""
    blank = ~F.coalesce("text", F.lit("")).rlike(r"\S")
    return _changed_text(line_dedup.dedup_lines(docs.withColumn("_blank", blank)).where(F.col("_blank") | ~blank), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    found = simhash.near_duplicates(docs, jobs.MOST_BITS, jobs.SHINGLE)
    return docs.join(stored(found.where("doc_id <> component_id").select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(stored(hits.where("n_hit > 0").select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, numbered by ``epoch``."""
    taken = mixing.take_mix(docs).withColumnRenamed("_epoch", "epoch")
    return _changed_text(taken, docs.withColumn("epoch", F.lit(1)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
