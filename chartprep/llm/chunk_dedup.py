"""Substring de-duplication by content-defined chunks.

A gear hash rolls over the bytes of a text; where its low bits are zero, a chunk ends.  Cuts depend
only on the few bytes before them, so text inserted earlier shifts chunks but does not change them,
and a passage repeated anywhere falls into the same chunks.  Chunks are compared by 96 bits of a digest;
all but the first occurrence are repeats, and runs of repeats that are long enough are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.llm.arrow_text import byte_view, mapped, utf8
from chartprep.llm.cutting import without_spans

GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256).astype(np.uint16)
# A cut needs these bits of the 16-bit hash to be zero: one place in 16.
CUT_BITS = np.uint16(0xF000)
MIN_CHUNK, MAX_CHUNK = 16, 512


def cut_places(data: np.ndarray) -> np.ndarray:
    """Places after which a chunk may end: the gear hash of the 16 bytes before them says so.

    The hash doubles and adds the gear value of each byte, so after 16 bytes a byte has left it;
    here that sum is built from halves of 1, 2, 4 and 8 bytes.  No cut falls inside a character.
    """
    rolling = GEAR[data]
    for half in (1, 2, 4, 8):
        before = rolling[:-half] << np.uint16(half)
        rolling = rolling.copy()
        rolling[half:] += before
    places = np.flatnonzero(rolling & CUT_BITS == 0) + 1
    places = places[places < len(data)]
    return places[data[places] & 0xC0 != 0x80]


def chunk_ends(places: list[int], start: int, stop: int, data: bytes) -> list[int]:
    """The ends of the chunks of data[start:stop], none shorter than MIN_CHUNK but the last."""
    ends = []
    for place in [*places, stop]:
        while place - start > MAX_CHUNK:
            start += MAX_CHUNK
            while data[start] & 0xC0 == 0x80:
                start -= 1
            ends.append(start)
        if place - start >= MIN_CHUNK or place == stop > start:
            ends.append(place)
            start = place
    return ends


def chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """_key, _print (hash of the text), start, end and the digest (high, low) of every chunk."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        view, bounds = byte_view(batch.column(2))
        data, places = view.tobytes(), cut_places(view)
        low, high = np.searchsorted(places, bounds[:-1], side="right"), np.searchsorted(places, bounds[1:])
        places = places.tolist()
        rows, starts, ends = [], [], []
        for row, (start, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            found = chunk_ends(places[low[row] : high[row]], start, stop, data)
            rows += [row] * len(found)
            starts += [start, *found[:-1]] if found else []
            ends += found
        digests = b"".join([xxhash.xxh3_128_digest(data[s:e]) for s, e in zip(starts, ends)])
        parts = np.frombuffer(digests, np.int32).reshape(-1, 4)
        at = pa.array(rows, pa.int64())
        base = bounds[:-1][np.array(rows, np.int64)]
        return pa.record_batch({
            "_key": batch.column(0).take(at), "_print": batch.column(1).take(at),
            "start": (np.array(starts, np.int64) - base).astype(np.int32), "end": (np.array(ends, np.int64) - base).astype(np.int32),
            "high": parts[:, :2].copy().view(np.int64)[:, 0], "low": parts[:, 2].copy(),
        })

    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("_key"), F.hash(text).alias("_print"), utf8(text))
    return source.mapInArrow(mapped(work, 2), f"_key {kind}, _print int, start int, end int, high long, low int")


def dedup_substrings(docs: DataFrame, min_bytes: int = 128, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; all rows and columns stay.

    A passage is a run of chunks that all occurred before (smaller key, null first, then earlier
    place) and that holds at least ``min_bytes`` bytes.  Rows equal in key and text count as one.
    Null and empty texts are returned as they are; a text that only repeats others becomes empty.
    """
    place = F.struct("_key", "start", "_print")
    found = chunks(docs, key, text)
    first = stored(found.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    spans = found.join(first, ["high", "low"]).where(~place.eqNullSafe(F.col("first")))
    return without_spans(docs, spans, key, text, min_bytes)
