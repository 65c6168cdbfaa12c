"""Streaming jobs: results after all rows equal the batch results, also across a restart."""

import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from chartprep.streaming import jobs


def _split_table(src_dir, name, parts):
    """A folder holding the table cut into ``parts`` files in row order, plus the folder."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="stream-src-")
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        piece = table.slice(i * step, step)
        path = os.path.join(out, f"{name}-{i:03d}.parquet.part")
        pq.write_table(piece, path)
        files.append(path)
    return out, files


def _release(files, upto):
    for f in files[:upto]:
        if os.path.exists(f):
            os.rename(f, f[: -len(".part")])


def _written(base):
    """The files, with their times, that the batches have written."""
    return {(f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{base}/*/batch=*/*.parquet")}


DEDUP_SQL = jobs.REQUEST_STREAM_DEDUP_SQL
HOURLY_SQL = jobs.REQUEST_STREAM_HOURLY_COUNTS_SQL
TOTALS_SQL = jobs.LEDGER_STREAM_REGION_TOTALS_SQL


def test_unreadable_csv_cells_are_an_error_and_absent_ones_an_empty_table(spark, odd):
    src, _ = _split_table(odd, "csv_lines", 4)
    base = tempfile.mkdtemp(prefix="stream-out-")
    assert jobs.csv_stream_scan(spark, src, base=base).count() == 0
    os.mkdir(f"{base}/cells")
    with open(f"{base}/cells/part-0.parquet", "w") as file:
        file.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.csv_stream_scan(spark, src, base=base).collect()


@pytest.mark.parametrize(
    "name,job",
    [
        ("chart_requests", jobs.request_stream_dedup),
        ("chart_requests", jobs.request_stream_hourly_counts),
        ("uploads", jobs.upload_stream_catalog),
        ("ledger_entries", jobs.ledger_stream_region_totals),
    ],
    ids=["dedup", "hourly", "catalog", "region_totals"],
)
def test_small_files_that_wait_together_are_one_batch(spark, odd, name, job):
    src, files = _split_table(odd, name, 5)
    base = tempfile.mkdtemp(prefix="stream-out-")
    _release(files, 5)
    job(spark, src, base=base)
    assert len(glob.glob(f"{base}/*/batch=*")) == 1


def test_csv_stream_reads_on_from_where_each_file_stopped(spark):
    # Made up for the test: lines come late, twice, and with a quoted line break across two batches.
    batches = [
        [(1, 1, "a,b"), (1, 2, "1,2"), (1, 3, '3,"x'), (2, 2, "late,header"), (3, 1, "")],
        [(1, 4, 'y"'), (1, 2, "1,2"), (1, 6, "7,8"), (3, 2, "h"), (3, 3, "\ufeffv")],
        [(1, 5, "5,6"), (1, 6, "7,8"), (2, 1, "p,q")],
    ]
    src, base = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    for i, rows in enumerate(batches):
        table = pa.table({c: pa.array(v, t) for c, v, t in zip(("upload_id", "line_no", "line"), zip(*rows), (pa.int64(), pa.int64(), pa.string()))})
        pq.write_table(table, f"{src}/csv_lines-{i}.parquet")
        cells = jobs.csv_stream_scan(spark, src, base=base)
    got = [[tuple(r) for r in spark.read.parquet(f"{base}/cells/batch={i}").drop("upload_part").sort("upload_id", "record_no", "column_no").collect()] for i in range(3)]
    assert got == [
        [(1, 1, 1, "a", "1"), (1, 1, 2, "b", "2")],
        [(1, 2, 1, "a", "3"), (1, 2, 2, "b", "x\ny"), (3, 1, 1, "h", "\ufeffv")],
        [(1, 3, 1, "a", "5"), (1, 3, 2, "b", "6"), (1, 4, 1, "a", "7"), (1, 4, 2, "b", "8"), (2, 1, 1, "p", "late"), (2, 1, 2, "q", "header")],
    ]
    assert sorted(map(tuple, cells.collect())) == sorted(sum(got, []))
