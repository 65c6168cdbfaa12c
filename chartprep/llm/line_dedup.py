"""Line de-duplication by winnowing: later repeats of runs of lines are deleted, the first occurrence stays.

A window is the shortest run of whole lines, from any line on, that holds at least ``min_chars``
characters: one long line, or several short ones.  Of each window the line with the smallest hash is
selected as its mark, so neighbouring windows mostly share one.  Two texts that share a window have that
window's mark in common, so only places whose mark is found elsewhere too are compared further.

There a match is extended to both sides: to the left by the windows that begin before the mark, to the right by
each window with more lines after it, until the next line's window is full and takes over.  These runs are
compared by hash with all earlier places, not only with the first place of the mark, and without pairs of places.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.llm.arrow_text import mapped, utf8
from chartprep.llm.cutting import without_spans

LINE = re.compile(rb"[^\n]*\S[^\n]*")


class Mark(NamedTuple):
    """A selected line, and the runs (start byte, end byte, hash) around it."""

    line: bytes
    runs: list[tuple[int, int, bytes]]


def marks(text: bytes, min_chars: int) -> list[Mark]:
    """The marks of all windows of a text, each with its windows and their extensions to the right.

    Lines are compared without outer white space.  Blank lines are skipped and belong to the line
    before them.
    """
    lines = [(m.start(), m[0].strip()) for m in LINE.finditer(text)]
    starts = [s for s, _ in lines] + [len(text)]
    hashes = [xxhash.xxh3_128_digest(line) for _, line in lines]
    sizes = [len(line.decode(errors="replace")) for _, line in lines]
    found, held, stop, selected = [], 0, 0, -1
    for i, size in enumerate(sizes):
        while held < min_chars and stop < len(sizes):
            held += sizes[stop]
            stop += 1
        if held < min_chars:
            break
        held -= size
        # The first of equal lines, so that equal windows have their marks at the same place.
        least = min(range(i, stop), key=hashes.__getitem__)
        if least != selected:
            selected = least
            found.append(Mark(hashes[least], []))
        end, after = stop, held
        found[-1].runs.append((starts[i], starts[end], xxhash.xxh3_128_digest(b"".join(hashes[i:end]))))
        while end < len(sizes) and after + sizes[end] < min_chars:
            after += sizes[end]
            end += 1
            found[-1].runs.append((starts[i], starts[end], xxhash.xxh3_128_digest(b"".join(hashes[i:end]))))
    return found


def marked_places(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """One row for each mark of every text: _key, _print, mark and runs."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(row, m) for row, t in enumerate(batch.column(2).to_pylist()) for m in marks(t, min_chars)]
        runs = [r for _, m in found for r in m.runs]
        start, end, run = zip(*runs) if runs else ((),) * 3
        halves = np.frombuffer(b"".join(run), np.int64).reshape(-1, 2)
        columns = [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
        ends = np.cumsum([0, *(len(m.runs) for _, m in found)]).astype(np.int32)
        row = pa.array([row for row, _ in found], pa.int64())
        return pa.record_batch({
            "_key": batch.column(0).take(row), "_print": batch.column(1).take(row),
            "mark": np.frombuffer(b"".join(m.line[:8] for _, m in found), np.int64),
            "runs": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "end", "run", "run2"])),
        })

    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("_key"), F.hash(text).alias("_print"), utf8(text))
    runs = "array<struct<start: int, end: int, run: long, run2: long>>"
    return source.mapInArrow(mapped(work, 2), f"_key {kind}, _print int, mark long, runs {runs}")


def repeated_line_spans(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """The byte spans (_key, _print, start, end) of runs that occur before in (key, place) order."""
    places = stored(marked_places(docs, key, text, min_chars))
    # Both small sides are stored, so that the joins can split a line that very many texts share over several tasks.
    met = stored(places.groupBy("mark").count().where("count > 1").select("mark"))
    runs = stored(places.join(met, "mark").select("_key", "_print", F.inline("runs")))
    place = F.struct("_key", "_print", "start")
    first = stored(runs.groupBy("run", "run2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return runs.join(first, ["run", "run2"]).where(~place.eqNullSafe(F.col("first"))).select("_key", "_print", "start", "end")


def dedup_lines(docs: DataFrame, min_chars: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later repeats of runs of lines deleted from ``text``; all rows and columns stay.

    The first occurrence is the one with the smallest key (null first), then the earliest place;
    a run repeated within a text is deleted there too.  Rows equal in key and text count as one.
    Null, empty and blank texts, and texts shorter than ``min_chars``, are returned as they are.  A
    text that repeats an earlier one, or a part of it, becomes empty.
    """
    return without_spans(docs, repeated_line_spans(docs, key, text, min_chars), key, text)
