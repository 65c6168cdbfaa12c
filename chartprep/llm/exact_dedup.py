"""Exact duplicates, found by comparing short lists of chunk identifiers instead of whole texts.

A text is cut into chunks where its own content says so, so texts that share passages share chunks.
Equal chunks get one identifier, a digest; the distinct chunks are compared once to verify that no two
share one.  A text's recipe is the ordered list of its chunks' identifiers, so texts are equal if and only
if their recipes are.  Each distinct chunk is shuffled once and whole texts never, whatever their length
and however many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.config import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A chunk ends after the first of these places beyond 1,024 characters: white space, then a vowel and
# one more letter.  Text without such places is cut every 8,192 characters.
CHUNK = r"(?s).{1024,8192}?(?:(?<=\s[aeiou][a-z])|\z)|.{1,8192}"


def lowered(text: str) -> Column:
    """The text with A-Z, and no other letter, in lower case; a null text is empty."""
    given = F.coalesce(F.col(text), F.lit(""))
    # Without characters of several bytes, the fast built-in function changes just these letters.
    return F.when(F.octet_length(given) == F.char_length(given), F.lower(given)).otherwise(F.translate(given, UPPER, LOWER))


def chunks(text: Column) -> Column:
    """The chunks of a text in order, as an array; an empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def digest(chunk: Column, salt: int) -> Column:
    """128 bits of a chunk's hashes; each salt gives other ones."""
    return F.struct(F.xxhash64(F.lit(2 * salt), chunk).alias("high"), F.xxhash64(F.lit(2 * salt + 1), chunk).alias("low"))


def recipes(texts: DataFrame, digest: Callable[[Column, int], Column] = digest) -> DataFrame:
    """``texts`` with ``recipe``, the ordered list of its chunks' identifiers, instead of _text.

    The identifiers are verified: if two different chunks of the table share one, which with 128 bits is
    not to be expected at any size, all are made anew with another salt.
    """
    others = [c for c in texts.columns if c != "_text"]
    for salt in count():
        listed = stored(texts.select(*others, F.transform(chunks(F.col("_text")), lambda c: digest(c, salt)).alias("recipe")))
        # Copies of a chunk are merged before the shuffle, which deals the others out evenly.
        distinct = texts.select(F.explode(chunks(F.col("_text"))).alias("chunk")).select(digest(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return listed


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: Callable[[Column, int], Column] = digest) -> DataFrame:
    """One row per row of ``docs``: ``key``, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are so after lower-casing A-Z; null and empty texts are equal.  Of equal
    texts, the one with the largest key stays: ``keep_id``, which is null if none has a key.  Rows that
    repeat this key and text are one document and stay together.  ``text_sha256`` is of the lower-cased text.
    Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("_key"), lowered(text).alias("_text"))
    texts = texts.select("_key", F.sha2("_text", 256).alias("text_sha256"), "_text")
    rows = recipes(texts, digest)
    groups = stored(rows.groupBy("recipe").agg(F.max("_key").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    met = rows.join(groups, "recipe", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("_key")).otherwise(F.col("keep_id"))
    return met.select(
        F.col("_key").alias(key), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_key").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
