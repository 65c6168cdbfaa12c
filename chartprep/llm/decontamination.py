"""Benchmark decontamination: which words of a corpus lie inside passages of test items.

Both sides are winnowed.  A window is ``span`` consecutive words (an item with fewer words is one
window).  Of each window the smallest hash of ``gram`` consecutive words is kept as its mark, so
neighbouring windows mostly share one mark, and two texts with a window in common always share
that window's mark.  Corpus marks are joined with the items' marks; only where they meet are the
windows around the mark compared, which extends the hit to every word of the shared passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.llm.arrow_text import POWERS, byte_view, mapped, mixed, utf8, word_hashes, word_starts, word_table

# Words are runs of letters, digits and non-ASCII characters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
MARKED = "mark long, span int, words int, start int, windows array<long>"


def rolled(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive values."""
    size = len(hashes) - n + 1
    total = np.zeros(size, np.uint64)
    for j in range(n):
        total += hashes[j : j + size] * POWERS[j]
    return mixed(total)


def winnowed(hashes: np.ndarray, first: np.ndarray, span: int, gram: int):
    """Marks of all windows: (mark, row, start in the row, heads into windows, window hashes)."""
    size = len(hashes) - span + 1
    if size <= 0:
        return None
    grams, windows = rolled(hashes, gram), rolled(hashes, span)
    best, place = grams[:size].copy(), np.arange(size)
    for j in range(1, span - gram + 1):
        less = grams[j : j + size] < best
        np.copyto(best, grams[j : j + size], where=less)
        place[less] = np.flatnonzero(less) + j
    inside = np.flatnonzero(np.arange(size) + span <= np.repeat(first[1:], np.diff(first))[:size])
    if not len(inside):
        return None
    heads = np.flatnonzero(np.diff(place[inside], prepend=-1))
    at = inside[heads]
    row = np.searchsorted(first, at, side="right") - 1
    return best[at], row, at - first[row], heads, windows[inside]


def marks(texts: DataFrame, key: str, text: str, spans: list[int], gram: int) -> DataFrame:
    """The marks of every text with the hashes of their windows, for windows of each length.

    Each row has the number of words of its text; one more row per text has span 0 and no windows.
    """
    table = word_table(SEPARATORS)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, ends = byte_view(batch.column(1))
        codes = table[data]
        starts = word_starts(codes, ends)
        hashes, first = word_hashes(codes, starts), np.searchsorted(starts, ends)
        rows = len(ends) - 1
        none = np.zeros(0, np.uint64)
        # The marks of the rows with word counts only spread them over a join's partitions.
        found = [(np.arange(rows, dtype=np.uint64) * POWERS[1], np.arange(rows), np.zeros(rows, int), np.zeros(rows, int), none, 0)]
        for span in spans:
            part = winnowed(hashes, first, span, min(gram, span))
            if part:
                found.append((*part, span))
        begins, used = [], 0
        for *_, heads, windows, _ in found:
            begins.append(heads + used)
            used += len(windows)
        joined = [np.concatenate([f[i] for f in found]) for i in (0, 1, 2, 4)]
        offsets = np.append(np.concatenate(begins), used).astype(np.int32)
        return pa.record_batch({
            key: batch.column(0).take(pa.array(joined[1])),
            "mark": joined[0].view(np.int64),
            "span": np.concatenate([np.full(len(f[0]), f[5], np.int32) for f in found]),
            "words": np.diff(first)[joined[1]].astype(np.int32),
            "start": joined[2].astype(np.int32),
            "windows": pa.ListArray.from_arrays(offsets, joined[3].view(np.int64)),
        })

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, utf8(text)).mapInArrow(mapped(work), f"`{key}` {kind}, {MARKED}")


def benchmark_hits(
    docs: DataFrame, items: DataFrame, span: int = 10, gram: int = 5,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per ``key``: n_words, n_hit (words inside passages of items) and items (their ids).

    Null and empty texts have no words, and items without words never occur.  Rows that share a
    key, null included, count as one document: their word counts add up and a word place is hit
    if it is hit in any of them.  Repeated items count once, those with a null id are not listed.
    Other columns are ignored.  Two different passages pass for equal only if 64-bit hashes collide.
    """
    docs = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    items = items.select(F.col(item_key).alias("_item"), F.col(item_text).alias("_text"))
    lengths = marks(items, "_item", "_text", [], gram).where(f"words between 1 and {span - 1}")
    short = sorted(r["words"] for r in lengths.select("words").distinct().collect())
    wanted = stored(
        marks(items, "_item", "_text", [span, *short], gram)
        .where(F.col("span") == F.least("words", F.lit(span)))
        .select("_item", "mark", "span", F.explode("windows").alias("window"))
    )
    # Both tables are written, so the planner broadcasts them only if their real size allows it.
    item_marks = stored(wanted.select("mark", "span", F.lit(True).alias("_met")).distinct())
    item_windows = stored(wanted.groupBy("window", "span").agg(F.sort_array(F.collect_set("_item")).alias("_items")))
    near = (
        marks(docs, "_key", "_text", [span, *short], gram)
        .join(item_marks, ["mark", "span"], "left")
        .where("_met or span = 0")
        .select("_key", "span", "words", "start", F.posexplode_outer("windows").alias("_i", "window"))
    )
    hits = near.join(item_windows, ["window", "span"], "left").where("_items is not null or span = 0")
    place = F.when(F.col("span") > 0, F.struct((F.col("start") + F.col("_i")).alias("s"), (F.col("start") + F.col("_i") + F.col("span")).alias("e")))
    per_key = hits.groupBy("_key").agg(
        F.sum(F.when(F.col("span") == 0, F.col("words").cast("long"))).alias("n_words"),
        F.sort_array(F.collect_set(place)).alias("_places"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("items"),
    )
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct(
            F.greatest(a["end"], p["e"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), p["e"] - F.greatest(a["end"], p["s"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return per_key.select(F.col("_key").alias(key), "n_words", covered.alias("n_hit"), "items")
