"""Mixing sources to target weights, down to the word.

Every document gets a random key, the hash of its id.  Within a source documents are taken in key
order until the source's budget is used up; a budget above the source's size repeats the source.
Where a document lies in that order, in words, is a distributed prefix sum: each source is cut into
ranges of the key that hold a bounded number of documents, the ranges' totals are summed up once,
and within a range the documents' words are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.config import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_DOCS = 10_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``target``, the words to take, to a table with one row per source and its source_size.

    Sources in name order (null last) weigh ``weights``, repeating, and share the sum of all sizes.
    No target exceeds ``most`` times its source's size; what is over goes to the others by weight.
    That makes each target the smaller of its limit and its weight times one common level, and the
    level is the largest of those at which, by rising limit per weight, the first sources are full.
    The table of sources is small next to their documents and is ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = F.array(*[F.lit(float(w)) for w in weights])
    limited = sources.select(
        "source", "source_size", (F.col("source_size") * float(most)).alias("limit"),
        F.get(every, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
    )
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = limited.withColumn("level", (total - full) / open_weight)
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(Window.partitionBy())).alias("target"))


def order_key(key: str) -> Column:
    """The random key by which documents are taken."""
    return F.xxhash64(F.lit("mix"), key)


def _taken(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """Each row's place in its source, how often its source is taken whole, and words taken beyond."""
    sized = stored(docs.select(F.col(key).alias("_key"), F.col(source).alias("source"), word_count(text).alias("size"), order_key(key).alias("order")))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ranges = F.ceil(F.col("n") / RANGE_DOCS).cast("long")
    per_source = stored(per_source.select("source", "source_size", ranges.alias("ranges")))
    names = per_source.select(F.col("source").alias("_source"), "ranges")
    high_bits = F.shiftrightunsigned("order", 33)
    placed = sized.join(names, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_key", "source", "size", high_bits.alias("high"), "order", F.shiftright(high_bits * F.col("ranges"), 31).alias("range")
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    totals = totals.select(F.col("source").alias("_source"), F.col("range").alias("_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    plan = source_targets(per_source).select(F.col("source").alias("_name"), "source_size", "target")
    plan = stored(totals.join(plan, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name"))
    within = Window.partitionBy("source", "range").orderBy("high", "order", "_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    met = ordered.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.floor(F.col("target") - times * F.col("source_size")) - F.col("offset") - F.col("before")
    return met.select(
        "source", "source_size", "target", times.cast("long").alias("times"), F.struct("high", "order", "_key", "size").alias("place"),
        F.greatest(F.lit(0), F.least("size", left)).cast("long").alias("beyond"),
    )


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``key``, size, source_size, target and taken (words the mix takes, repeats counted) of each row.

    Null and empty texts have size 0 and take nothing.  A null source is a source of its own.  The
    words taken from a source add up to its target, rounded down; its last document may be cut.
    Rows with equal keys and sizes are interchangeable.
    """
    taken = F.col("times") * F.col("place.size") + F.col("beyond")
    return _taken(docs, key, source, text).select(F.col("place._key").alias(key), "place.size", "source_size", "target", taken.alias("taken"))


def take_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: ``docs`` with a row for each time that one is taken, numbered by ``_epoch``.

    Per source only the place of the last document taken is joined to the texts, so these are never
    shuffled.  That document keeps its first words, set apart by single spaces.  Rows equal in key and
    size are taken alike.
    """
    last = F.max(F.when(F.col("beyond") > 0, F.struct("place", "beyond"))).alias("_last")
    cuts = stored(_taken(docs, key, source, text).groupBy(F.col("source").alias("_source")).agg(F.first("times").alias("_times"), last))
    place = F.struct(F.shiftrightunsigned(order_key(key), 33).alias("high"), order_key(key).alias("order"), F.col(key).alias("_key"), word_count(text).alias("size"))
    # The documents travel as one column, so that none of theirs can clash with those added here.
    given = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source).alias("source"), place.alias("place"))
    met = given.join(cuts, given["source"].eqNullSafe(cuts["_source"]))
    beyond = F.when(F.col("place") < F.col("_last.place"), F.col("place.size")).when(F.col("place") == F.col("_last.place"), F.col("_last.beyond")).otherwise(0)
    met = met.withColumn("beyond", beyond).where("place.size > 0")
    epochs = met.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times").cast("int")))).where("epoch < _times or beyond > 0")
    part = F.array_join(F.slice(F.regexp_extract_all(F.col("doc")[text], F.lit(WORD), F.lit(0)), F.lit(1), F.col("beyond").cast("int")), " ")
    whole = (F.col("epoch") < F.col("_times")) | (F.col("beyond") == F.col("place.size"))
    taken = F.when(whole, F.col("doc")[text]).otherwise(part)
    return epochs.select(*[(taken if c == text else F.col("doc")[c]).alias(c) for c in docs.columns], (F.col("epoch") + 1).alias("_epoch"))
