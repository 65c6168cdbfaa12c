"""Frequent phrases and how firmly their words belong together, counted in suffix trees built in parts.

All counts are of one language.  The tree of all suffixes, cut off after the longest phrase, is too large for
one machine, so it is partitioned vertically, by prefixes:

1.  One pass counts words and pairs.  A word with more occurrences than one group may hold is extended to
    the pairs that it begins, and such a pair to three words.  The prefixes are then dealt into groups.
2.  A second pass sends each suffix to the group of its prefix, once for all its copies in a slice of text,
    and only as far as its pairs are frequent: a phrase can't be more frequent than a pair in it.
3.  Each group sorts its suffixes, which lays out its subtree, and reads the count of every phrase from the
    totals of the leaves below it.

Words are compared by 64-bit hashes, so two words pass for one only if these collide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.config import shuffle_partitions, stored
from chartprep.llm.arrow_text import POWERS, byte_view, mixed, slices, utf8, word_hashes, word_starts, word_table

SPACES, BREAKS = b"\x20\x09", b".,;:!?\x0a\x0b\x0c\x0d"
LONGEST = 4
# Occurrences that one group may hold, which bounds its memory.
GROUP = 1 << 20
# Frequent pairs are told to the tasks by a filter of this many bits.  Other pairs that pass only cost time.
FILTER_BITS = 26
SPREAD = 64


class Words:
    """The words of a slice of texts: their hashes, and whether each is followed by another in its piece."""

    def __init__(self, batch: pa.RecordBatch):
        data, ends = byte_view(batch.column(0))
        table = word_table(SPACES + BREAKS)
        table[0] = 0xFF  # a NUL is part of a word; 0xFF never occurs in UTF-8
        self.codes = table[data]
        self.starts = word_starts(self.codes, ends)
        self.row = np.searchsorted(ends, self.starts, side="right") - 1
        hashes = word_hashes(self.codes, self.starts)
        for i in np.flatnonzero(np.diff(np.append(self.starts, len(data))) > len(POWERS)):
            hashes[i] = xxhash.xxh3_64_intdigest(self.word(i))  # longer words than those hashes tell apart
        language = np.asarray(batch.column(1)).view(np.uint64)
        self.hashes = np.maximum(mixed(hashes ^ language[self.row]), np.uint64(1))
        piece = np.cumsum(np.isin(data, np.frombuffer(BREAKS, np.uint8)), dtype=np.int32)[self.starts] + self.row
        self.followed = piece[:-1] == piece[1:]
        self.pairs = mixed(self.hashes[:-1] * POWERS[1] + self.hashes[1:])

    def word(self, i: int) -> bytes:
        """The i-th word, lower-cased."""
        stop = self.starts[i + 1] if i + 1 < len(self.starts) else len(self.codes)
        return self.codes[self.starts[i] : stop].tobytes().split(b"\0", 1)[0].replace(b"\xff", b"\0")


def word_and_pair_counts(texts: DataFrame) -> DataFrame:
    """Counts n by size: of words (1) and pairs (2) by hash, of all words by lang (0).

    Rows of size 1 with a ``word`` count nothing; they tell which word a hash is, and its language.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(1 << 20, np.uint64)  # the last hash told at each place
        for batch in slices(batches, 0):
            words = Words(batch)
            hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            pairs, n_pairs = np.unique(words.pairs[words.followed], return_counts=True)
            place = (hashes >> np.uint64(44)).astype(np.int64)
            new = np.flatnonzero(told[place] != hashes)
            told[place] = hashes
            per_text = np.bincount(words.row, minlength=batch.num_rows)
            sizes = np.repeat([1, 2, 1, 0], [len(hashes), len(pairs), len(new), len(per_text)])
            counted = len(hashes) + len(pairs)
            languages = batch.column(2)
            yield pa.record_batch({
                "size": sizes.astype(np.int32),
                "hash": np.concatenate([hashes, pairs, hashes[new], np.zeros(len(per_text), np.uint64)]).view(np.int64),
                "word": pa.array([None] * counted + [words.word(i) for i in first[new].tolist()] + [None] * len(per_text), pa.binary()),
                "lang": pa.concat_arrays([pa.nulls(counted, pa.string()), languages.take(pa.array(words.row[first[new]])).cast(pa.string()), languages.cast(pa.string())]),
                "n": np.concatenate([n, n_pairs, np.zeros(len(new), np.int64), per_text]).astype(np.int64),
            })

    found = texts.mapInArrow(work, "size int, hash long, word binary, lang string, n long")
    return found.groupBy("size", "hash", "word", "lang").agg(F.sum("n").alias("n"))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each value of the first bits of a hash, set if one of the ``pairs`` has it; of fixed size."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = pairs.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    found[np.asarray(rows["at"])] = np.asarray(rows["bits"]).view(np.uint64)
    return found


def suffixes(texts: DataFrame, frequent: np.ndarray, heavy: tuple[np.ndarray, np.ndarray], groups: int) -> DataFrame:
    """Suffixes of two to LONGEST words (w1, w2, ...; 0 where cut off), with their number n and group.

    ``heavy`` has the hashes of the words and pairs that are too frequent for a group; ``prefix`` is the
    number of words that choose the group.
    """
    sent = texts.sparkSession.sparkContext.broadcast((frequent, *heavy))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, heavy_words, heavy_pairs = sent.value
        for batch in slices(batches, 0):
            words = Words(batch)
            place = words.pairs >> np.uint64(64 - FILTER_BITS)
            goes_on = words.followed & (frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1)
            at = np.flatnonzero(goes_on)
            suffix = np.zeros((len(at), LONGEST), np.uint64)
            suffix[:, 0], suffix[:, 1], left = words.hashes[at], words.hashes[at + 1], np.arange(len(at))
            for i in range(2, LONGEST):
                left = left[at[left] + i - 1 < len(goes_on)]
                left = left[goes_on[at[left] + i - 1]]
                suffix[left, i] = words.hashes[at[left] + i]
            _, first, n = np.unique(mixed(suffix @ POWERS[:LONGEST]), return_index=True, return_counts=True)
            suffix, pair = suffix[first], words.pairs[at[first]]
            prefix = 1 + np.isin(suffix[:, 0], heavy_words) + np.isin(pair, heavy_pairs)
            chosen = np.select([prefix == 1, prefix == 2], [suffix[:, 0], pair], mixed(pair + suffix[:, 2]))
            yield pa.record_batch({
                "group": (mixed(chosen) % np.uint64(groups)).astype(np.int32), "prefix": prefix.astype(np.int32), "n": n.astype(np.int64),
                **{f"w{i + 1}": suffix[:, i].copy().view(np.int64) for i in range(LONGEST)},
            })

    return texts.mapInArrow(work, "group int, prefix int, n long, " + ", ".join(f"w{i + 1} long" for i in range(LONGEST)))


def subtree_counts(group: pa.Table, least: int) -> pa.Table:
    """The phrases of two words and more in a group's subtree that occur ``least`` times, as hashes, with n.

    Pairs whose suffixes lie in several groups are given whatever their count here.
    """
    words = np.stack([np.asarray(group[f"w{i + 1}"]) for i in range(LONGEST)])
    order = np.lexsort(words[::-1])
    words, n, prefix = words[:, order], np.asarray(group["n"])[order], np.asarray(group["prefix"])[order]
    starts = np.arange(words.shape[1]) == 0
    phrases, sizes, totals = [], [], []
    for size in range(1, LONGEST + 1):
        starts[1:] |= words[size - 1, 1:] != words[size - 1, :-1]
        nodes = np.flatnonzero(starts)
        total = np.add.reduceat(n, nodes)
        kept = (words[size - 1, nodes] != 0) & ((total >= least) | (size < prefix[nodes])) & (size > 1)
        phrases.append(words[:size, nodes[kept]].T.ravel())
        sizes.append(np.full(kept.sum(), size))
        totals.append(total[kept])
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.table({"phrase": pa.ListArray.from_arrays(ends, np.concatenate(phrases)), "n": np.concatenate(totals)})


def phrase_counts(texts: DataFrame, counts: DataFrame, least: int) -> DataFrame:
    """Every phrase of one to LONGEST words that occurs at least ``least`` times, as hashes, with n."""
    spark = texts.sparkSession
    total = counts.where("size = 0").agg(F.sum("n")).first()[0] or 0
    # Enough groups for all tasks, and for none to hold more than it may.
    groups = max(4 * shuffle_partitions(spark), -(-total // GROUP))
    # At most ``groups`` words, and as many pairs, can be heavier than a group's share.
    share = counts.where(F.col("word").isNull() & (F.col("n") > max(total // groups, least)))
    heavy = [np.asarray(share.where(F.col("size") == size).select("hash").toArrow()["hash"]).view(np.uint64) for size in (1, 2)]
    frequent = pair_filter(counts.where(F.col("size") == 2).where(F.col("n") >= least))
    found = suffixes(texts, frequent, tuple(heavy), groups).groupBy("group").applyInArrow(lambda g: subtree_counts(g, least), "phrase array<long>, n long")
    longer = found.groupBy("phrase").agg(F.sum("n").alias("n"))
    words = counts.where("size = 1 and word is null").select(F.array("hash").alias("phrase"), "n")
    return stored(longer.union(words).where(F.col("n") >= least))


def _inner_phrases(phrase: Column) -> Column:
    """All shorter phrases of two words and more within a phrase."""
    size = F.size(phrase)
    within = lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice(phrase, at, n))
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), within))


def scored_phrases(counts: DataFrame, inner: int) -> DataFrame:
    """Phrases of two words and more with a (their count), score, cut, l and r.

    Phrases go that lie within a longer one with at least ``inner`` percent of their count.
    """
    phrases = counts.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    longer = phrases.where(F.size("phrase") > 2).select(F.explode(_inner_phrases(F.col("phrase"))).alias("phrase"), "a")
    longer = longer.groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, "phrase", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * inner, F.lit(True)))
    cuts = kept.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    part = lambda name, phrase: counts.select(F.col("phrase").alias(phrase), F.col("n").alias(name))
    cuts = (
        cuts.withColumn("first", F.slice("phrase", 1, F.col("cut"))).withColumn("rest", F.slice("phrase", F.col("cut") + 1, F.size("phrase")))
        .join(part("l", "first"), "first").join(part("r", "rest"), "rest")
    )
    score = F.expr("2000000 * cast(a as decimal(30, 0)) div (l + r)")
    best = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    return best.select("phrase", "a", "best.*")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, inner: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` firmest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Phrases have 2 to 4 words, within a piece between punctuation marks or line breaks, with A-Z lower-cased,
    and occur ``a`` >= ``least`` times.  A phrase is scored at the cut where it holds together least:
    2,000,000 * a / (l + r), rounded down, with the counts l and r of its two parts.  Phrases within a longer
    one with ``inner`` percent of their count or more are left out.  Ties go to more frequent phrases, then
    by text.  ``n`` counts the language's words.  A null language is ``und``; null texts are empty.
    """
    language = F.coalesce(F.col(lang), F.lit("und"))
    texts = docs.select(utf8(text), F.xxhash64(language).alias("_language"), language.alias("_lang"))
    counts = word_and_pair_counts(texts)
    counts = stored(counts.where(F.col("word").isNotNull() | (F.col("size") == 0) | (F.col("n") >= least)))
    scored = scored_phrases(phrase_counts(texts, counts, least), inner)
    # What each word that is in a phrase looks like.
    frequent = counts.where("size = 1 and word is null").select("hash")
    words = stored(counts.where("word is not null").join(frequent, "hash", "left_semi").select("hash", F.col("word").cast("string").alias("word"), "lang"))
    scored = scored.join(words.select(F.col("hash").alias("_first"), "lang"), F.col("phrase")[0] == F.col("_first")).drop("_first")
    # First the best of each of many parts of a language, then the best of these.
    order = (F.desc("score"), F.desc("a"))
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*order)
    top = scored.withColumn("_at", F.rank().over(spread)).where(F.col("_at") <= most)
    top = top.withColumn("_at", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("_at") <= most).drop("_at")
    top = stored(top)
    spelt = top.select("phrase", F.posexplode("phrase").alias("at", "hash")).join(words.drop("lang"), "hash")
    spelt = spelt.groupBy("phrase").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    totals = counts.where("size = 0").select("lang", "n")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))
    return (
        top.join(spelt, "phrase").join(totals, "lang").withColumn("rank", place).where(F.col("rank") <= most)
        .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
    )
