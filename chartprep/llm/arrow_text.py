"""Arrow text columns seen as NumPy bytes, so that a whole batch is worked on at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
POWERS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(256)], dtype=np.uint64)


def utf8(column: str) -> Column:
    """The text's UTF-8 bytes; a null text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and the row offsets into them (one more than rows)."""
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    ends = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterable[pa.RecordBatch], text: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of about ``size`` bytes of text, to bound temporary arrays."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = byte_view(batch.column(text))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def text_slices(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """A list of texts in slices, each with the number of texts before it."""
    done = 0
    for part in slices([pa.record_batch([pa.array(texts, pa.binary())], ["text"])], 0, size):
        yield done, part.column(0)
        done += part.num_rows


def mapped(work: Callable[[pa.RecordBatch], pa.RecordBatch], text: int = 1):
    """``work`` on every slice, as a function for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield work(part)

    return run


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """The code of each byte inside words: 0 for separators, else the byte, lower-cased A-Z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


def word_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words begin: after a separator or at the start of a row."""
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = ends[:-1][ends[:-1] < len(codes)]
    begins[rows] = inside[rows]
    return np.flatnonzero(begins)


def word_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from its bytes and their places in it."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    tail = codes[starts[0] :]
    lengths = np.diff(np.append(starts, len(codes)))
    place = np.arange(len(tail), dtype=np.int32) - np.repeat((starts - starts[0]).astype(np.int32), lengths)
    return mixed(np.add.reduceat(tail * POWERS[place & 255], starts - starts[0]))
