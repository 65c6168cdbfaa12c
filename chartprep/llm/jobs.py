"""The corpus operators applied to whole tables, one job per operator."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.llm import chunk_dedup, collocations, decontamination, exact_dedup, hard_negatives, line_dedup, mixing, pseudonyms, quality, simhash, toxicity
from chartprep.sources.tables import read_table

SHINGLE, MOST_BITS = 3, 3
PSEUDONYM_KEY = "spark.chartprep.pseudonymKey"


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and whether to keep it."""
    return quality.score_quality(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash, in hex, and the smallest doc_id of its near-duplicates."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = simhash.near_duplicates(docs, MOST_BITS, SHINGLE)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without later repeats of runs of lines."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def substring_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without later repeats of passages."""
    return chunk_dedup.dedup_substrings(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with sources weighted 1, 2, 3 takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])
    return toxicity.train(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it is toxic."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    scored = toxicity.score_texts(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words inside passages of benchmark items, and a digest of those items."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms of the same format.

    The session's setting PSEUDONYM_KEY holds the secret key, which keeps pseudonyms linked between runs.  Without
    it each run makes a key of its own, so pseudonyms are linked within the run and nobody can undo them.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(16)
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), key)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def mined_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one vector in a hundred, among all vectors.

    The labels of one vector in seven are moved on by one first, so that close vectors also meet under
    different labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "label", "embedding"]).select(
        F.col("vec_id").alias("id"), label.cast("long").alias("label"), hard_negatives.quantised("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("id") % 100 == 0)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents", ["text", "lang"]))
