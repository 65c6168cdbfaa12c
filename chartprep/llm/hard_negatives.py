"""Hard negatives: rows of another label that score just below an anchor's positives.

A score is the inner product of two vectors of whole numbers.  Every vector is cut into segments, of
which the mean and the deviation are stored.  Over one segment of n components, two vectors a and b have

    sum(a * b) = n * (mean(a) * mean(b) + covariance(a, b)),  with |covariance| <= deviation(a) * deviation(b)

so these summaries bound a score from both sides.  A search first bounds with long segments, then with
short ones for what is left, and computes scores only for rows and anchors that may still meet.

Anchors are compared with all rows in blocks: each block is small enough to be sent to every task, and each
task keeps the best few rows for each anchor, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.config import job_dir, stored

# Components of a segment, from the first bounds to the last.
SEGMENTS = (16, 4)
# Anchors sent to the tasks at once, and rows that a task compares with them at once.
ANCHORS, ROWS = 4096, 1024
# Larger components could give scores beyond a long.
LARGEST = 1 << 25


def quantised(vector: str, scale: int = 256) -> Column:
    """The vector with each component x as floor(scale * x); null if it or a component is null or not finite.

    A vector with a component of 2^25 or more after scaling is null too, as its scores might not fit a long.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.when(fits, scaled)


def summaries(vectors: np.ndarray) -> np.ndarray:
    """For each segment length the means and the deviations of a vector's segments, times sqrt(length)."""
    found = []
    for n in SEGMENTS:
        parts = vectors.reshape(len(vectors), -1, n).astype(np.float64)
        means = parts.mean(axis=2)
        found += [means * n**0.5, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))]
    return np.concatenate(found, axis=1).astype(np.float32)


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summary: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Rows:
        wide = lambda name: np.asarray(batch[name].combine_chunks().flatten() if isinstance(batch, pa.Table) else batch[name].flatten()).reshape(batch.num_rows, -1)
        return cls(np.asarray(batch["id"]), np.asarray(batch["label"]), wide("vector"), wide("summary"))

    def norms(self) -> np.ndarray:
        """The lengths of the vectors; the means and deviations of one level hold all of it."""
        width = 2 * self.vectors.shape[1] // SEGMENTS[0]
        return np.sqrt((self.summary[:, :width].astype(np.float64) ** 2).sum(axis=1))


def summarised(vectors: DataFrame) -> DataFrame:
    """``vectors`` (id, label, vector), stored with the summaries; shorter vectors are filled up with zeros."""
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-max(longest, 1) // SEGMENTS[0]) * SEGMENTS[0]
    filled = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = summaries(np.asarray(batch["vector"].flatten()).reshape(batch.num_rows, width))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, found.ravel())], [*batch.schema.names, "summary"])

    return stored(filled.mapInArrow(work, "id long, label long, vector array<long>, summary array<float>"))


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all rows of a with all rows of b; floats are used only where they are exact."""
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if largest < 1 << 24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64) if largest < 1 << 53 else a @ b.T


class Search:
    """The best ``most`` rows for each anchor and each of its windows of scores (low to high, inclusive)."""

    def __init__(self, anchors: Rows, low: np.ndarray, high: np.ndarray, most: int, same_label: bool):
        self.anchors, self.least, self.high, self.most, self.same = anchors, low.copy(), high, most, same_label
        self.norms = anchors.norms()
        self.best = np.zeros((3, 0), np.int64)  # anchor and window, score, row id

    def may_meet(self, rows: Rows, a: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The anchors and rows, of those given, whose bounds still let them meet in a window."""
        least, high = self.least.min(axis=1), self.high.max(axis=1)
        slack = 1e-4 * self.norms * rows.norms().max() + 1  # the bounds are rounded, the scores are not
        at = 0
        for n in SEGMENTS:
            half = rows.vectors.shape[1] // n
            if not len(a) or not len(r):
                break
            ours, theirs = self.anchors.summary[a, at : at + 2 * half], rows.summary[r, at : at + 2 * half]
            middle, off = ours[:, :half] @ theirs[:, :half].T, ours[:, half:] @ theirs[:, half:].T
            near = (middle + off >= (least - slack)[a, None]) & (middle - off <= (high + slack)[a, None])
            a, r, at = a[near.any(axis=1)], r[near.any(axis=0)], at + 2 * half
        return a, r

    def add(self, rows: Rows) -> None:
        found = [self.best]
        for label in np.unique(self.anchors.labels):
            a, r = self.may_meet(rows, np.flatnonzero(self.anchors.labels == label), np.flatnonzero((rows.labels == label) == self.same))
            if not len(a) or not len(r):
                continue
            scores = exact_scores(self.anchors.vectors[a], rows.vectors[r])
            other = self.anchors.ids[a, None] != rows.ids[r]
            for w in range(self.high.shape[1]):
                inside = other & (scores >= self.least[a, w, None]) & (scores <= self.high[a, w, None])
                if len(r) > self.most and inside.sum() > 4 * self.most * len(a):
                    ranked = np.partition(np.where(inside, scores, np.iinfo(np.int64).min), len(r) - self.most, axis=1)
                    self.least[a, w] = np.maximum(self.least[a, w], ranked[:, len(r) - self.most])
                    inside &= scores >= self.least[a, w, None]
                i, j = np.nonzero(inside)
                found.append(np.stack([a[i] * self.high.shape[1] + w, scores[i, j], rows.ids[r[j]]]))
        if len(found) > 1:
            self.keep_best(np.concatenate(found, axis=1))

    def keep_best(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        place = np.arange(found.shape[1]) - first
        self.best = found[:, place < self.most]
        full = found[:, place == self.most - 1]
        flat = self.least.reshape(-1)
        flat[full[0]] = np.maximum(flat[full[0]], full[1])


def _best_rows(rows: DataFrame, block: tuple, most: int, same_label: bool) -> DataFrame:
    """Each task's best rows: anchor_id, slot (the window), id and score."""
    sent = rows.sparkSession.sparkContext.broadcast(block)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = sent.value
        search = Search(anchors, low, high, most, same_label)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                search.add(Rows.of(batch.slice(at, ROWS)))
        at, score, found = search.best
        yield pa.record_batch({"anchor_id": anchors.ids[at // high.shape[1]], "slot": at % high.shape[1], "id": found, "score": score})

    return rows.mapInArrow(work, "anchor_id long, slot long, id long, score long")


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, windows: Callable[[int, Rows], tuple[np.ndarray, np.ndarray]], most: int, same_label: bool) -> DataFrame:
    """The best ``most`` rows for each anchor and window: anchor_id, slot, id, score and rank, from 1."""
    path = job_dir(rows.sparkSession, "stored", fresh=True)
    schema = "anchor_id long, slot long, id long, score long"
    rows.sparkSession.createDataFrame([], schema).write.parquet(path)
    for number in range(blocks):
        table = anchors.where(F.col("block") == number).toArrow()
        if table.num_rows:
            block = Rows.of(table)
            _best_rows(rows, (block, *windows(number, block)), most, same_label).write.mode("append").parquet(path)
    place = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return rows.sparkSession.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive the best negatives: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has id and label (longs) and vector (an array of longs; see ``quantised``); other columns
    are ignored, and ``is_anchor`` is a condition on id.  An anchor's positives are its ``positives`` best
    other rows of its label.  Negatives have another label and ``low`` to ``high`` percent of the positive's
    score.  Higher scores come first, then smaller ids.  Rows with a null id, label or vector take no part;
    equal rows count once, and a row with the anchor's id is the anchor itself.  An anchor without positives, or a positive without
    negatives, gives no row.
    """
    rows = summarised(vectors.select("id", "label", "vector").where("id is not null and label is not null and vector is not null").distinct())
    chosen = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector", "summary")).alias("r")).select("id", "r.*")
    blocks = -(-chosen.count() // ANCHORS)
    anchors = stored(chosen.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))))
    lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    everything = lambda _, block: (np.full((len(block.ids), 1), lowest), np.full((len(block.ids), 1), highest))
    near = stored(_search(rows, anchors, blocks, everything, positives, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("slot")))

    def below_positives(number: int, block: Rows) -> tuple[np.ndarray, np.ndarray]:
        found = near.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == number).toArrow()
        # A window without a positive is empty.
        least, most = np.full((len(block.ids), positives), highest), np.full((len(block.ids), positives), lowest)
        order = np.argsort(block.ids)
        at, slot, score = order[np.searchsorted(block.ids, found["anchor_id"], sorter=order)], np.asarray(found["slot"]), np.asarray(found["positive_score"])
        least[at, slot], most[at, slot] = -(-score * low // 100), score * high // 100
        return least, most

    met = _search(rows, anchors, blocks, below_positives, negatives, False)
    return met.join(near, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
