"""SimHash near-duplicates, found through tables of distances to reference fingerprints.

A fingerprint is the bitwise majority over the hashes of a text's word shingles, so similar texts
differ in few of its 64 bits.  For every fingerprint the distances to a fixed set of reference
fingerprints are computed once, separately for five blocks of bits.

*   Two fingerprints that differ in at most three bits agree in at least two whole blocks, and
    so in all reference distances of those blocks: fingerprints meet by these distances.
*   Two fingerprints within d bits have distances to any reference that differ by at most d, so
    a pair is discarded as soon as one coordinate differs by more.
*   The bits of the pairs that are left are compared.

Exact copies share one fingerprint and are joined to it at the end; they never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.llm.arrow_text import mapped, utf8
from chartprep.llm.components import components

HASH_SEED = 42
REFERENCES = np.random.default_rng(7).integers(-(1 << 63), 1 << 63, 12)
BLOCK = 13
# Fingerprints that meet in one task; larger meetings are spread over several tasks.
MEETING = 2048


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text: bit i is 1 if it is set in over half the hashes of its shingles.

    Words are runs between ASCII white space, with A-Z lower-cased.  A text with fewer words than
    ``shingle`` is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (a long with the 64 bits) of every row; null texts are empty."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
        return pa.record_batch({key: batch.column(0), "fingerprint": found.view(np.int64)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, utf8(text)).mapInArrow(mapped(work), f"`{key}` {kind}, fingerprint long")


def _block_distances(block: int) -> Column:
    """The distances of one block of bits to all references, packed into a long."""
    mask = ((1 << BLOCK) - 1) << BLOCK * block & (1 << 64) - 1
    mask = mask - (1 << 64) if mask >> 63 else mask
    packed = F.lit(0).cast("long")
    for i, reference in enumerate(REFERENCES):
        apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(reference))).bitwiseAND(F.lit(mask)))
        packed = packed.bitwiseOR(F.shiftleft(apart.cast("long"), 4 * i))
    return packed


def _joined(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every node the smallest node that links a-b connect it to."""
    root = np.arange(nodes)
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _links(meeting: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each meeting, what pairs of at most ``most`` bits connect."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES.view(np.uint64)).astype(np.int8)
    root, at, lag = np.arange(len(prints)), np.arange(len(prints)), 1
    while True:
        at = at[at < len(prints) - lag]
        at = at[meeting[at] == meeting[at + lag]]
        if not len(at):
            break
        left = at
        for i in range(len(REFERENCES)):
            left = left[np.abs(table[left, i] - table[left + lag, i]) <= most]
        left = left[np.bitwise_count(prints[left] ^ prints[left + lag]) <= most]
        root = _joined(len(prints), root[left], root[left + lag])[root] if len(left) else root
        lag += 1
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return prints[moved], prints[root[moved]]


def near_links(prints: DataFrame, most: int = 3) -> DataFrame:
    """Links (a, b) that connect what pairs of distinct fingerprints within ``most`` bits connect.

    ``most`` may be at most 3, for which two of the five blocks always agree.
    """
    if not 0 <= most <= 3:
        raise ValueError("at most 3 differing bits are supported")
    blocks = prints.select("fingerprint", *[_block_distances(b).alias(f"b{b}") for b in range(5)])
    keys = F.array(*[F.xxhash64(F.lit(i), f"b{a}", f"b{b}") for i, (a, b) in enumerate(combinations(range(5), 2))])
    rows = stored(blocks.select("fingerprint", F.explode(keys).alias("meeting")))
    sizes = rows.groupBy("meeting").agg(F.ceil(F.count("*") / MEETING).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    met = (
        rows.join(sizes, "meeting")
        .select("meeting", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("meeting", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "fingerprint")
        .repartition("meeting").sortWithinPartitions("meeting")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
            # The last meeting may go on in the next batch.
            cut = int(np.searchsorted(rows[0], rows[0][-1])) if rows.shape[1] else 0
            rest = rows[:, cut:]
            a, b = _links(rows[0, :cut], rows[1, :cut].astype(np.uint64), most)
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})
        a, b = _links(rest[0], rest[1].astype(np.uint64), most)
        yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return met.mapInArrow(work, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, most: int = 3, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` (the smallest key reachable) of every row.

    Rows link when their fingerprints differ in at most ``most`` bits; texts without words have
    fingerprint 0 and link like any other.  Repeated rows stay repeated.  A row with a null key
    links others like any row, but a component takes a null id only if it has no other key.
    """
    prints = stored(fingerprints(docs, key, text, shingle))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("_least")))
    groups = stored(components(near_links(distinct, most)).withColumnRenamed("node", "fingerprint"))
    placed = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("_least").alias("component_id"))
    classes = stored(placed.join(named, "root").select("fingerprint", "component_id"))
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")
