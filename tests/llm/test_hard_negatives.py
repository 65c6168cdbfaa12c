"""Hard negatives against scoring every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from chartprep.llm import hard_negatives, jobs

SCHEMA = "id long, label long, vector array<long>, summary string, block int"


def brute(rows, is_anchor, positives=5, negatives=10):
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v)})
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, vector in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-score(vector, v), j, other) for j, other, v in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p]
            out += [(i, positive, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(i, label, v, "x", 1) for i, label, v in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.hard_negatives(docs, F.col("id") % 10 == 0, **options).collect()))


def test_negatives_match_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)  # several blocks of anchors
    random = np.random.default_rng(3)
    centres = random.integers(-60, 60, (6, 20))
    vectors = centres[random.integers(0, 6, 400)] + random.integers(-25, 25, (400, 20))
    rows = [(i, int(random.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(60)]  # ties
    rows += [(500, None, [1] * 20), (501, 1, None), (None, 1, [1] * 20), (510, 1, []), (520, 2, [9] * 3), (530, 3, [0] * 20), rows[10], rows[11]]
    expected = brute(rows, lambda i: i % 10 == 0)
    assert mined(spark, rows) == expected and len(expected) > 500
    assert mined(spark, rows, positives=1, negatives=2) == brute(rows, lambda i: i % 10 == 0, 1, 2)


def test_large_components_are_scored_exactly(spark):
    big = hard_negatives.LARGEST - 1
    rows = [(0, 1, [big, 1, big]), (1, 1, [big, 3, big]), (2, 1, [big, 2, big]), (3, 2, [big // 2, 1, big]), (4, 2, [big // 2, 2, big])]
    assert mined(spark, rows) == brute(rows, lambda i: i == 0) != []


def test_bounds_hold_and_quantising_leaves_out_what_has_no_score(spark):
    random = np.random.default_rng(4)
    a, b = random.integers(-99, 99, (2, 50, 32))
    ours, theirs = hard_negatives.summaries(a), hard_negatives.summaries(b)
    at = 0
    for n in hard_negatives.SEGMENTS:
        half = 32 // n
        middle = (ours[:, at : at + half] * theirs[:, at : at + half]).sum(axis=1)
        off = (ours[:, at + half : at + 2 * half] * theirs[:, at + half : at + 2 * half]).sum(axis=1)
        assert (np.abs((a * b).sum(axis=1) - middle) <= off + 0.1).all()
        at += 2 * half
    values = [[0.5, -0.001], None, [1.0, None], [math.nan], [math.inf], [1e30], []]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v array<float>")
    got = [r[0] for r in rows.orderBy("i").select(hard_negatives.quantised("v")).collect()]
    assert got == [[128, -1], None, None, None, None, None, []]


def test_empty_tables_and_whole_tables(spark, odd):
    assert mined(spark, []) == []
    assert mined(spark, [(1, 1, [1]), (2, 2, [1])]) == []
    rows = []
    for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect():
        known = r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
        if known:
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding]))
    assert sorted(map(tuple, jobs.mined_hard_negatives(spark, odd).collect())) == brute(rows, lambda i: i % 100 == 0)
