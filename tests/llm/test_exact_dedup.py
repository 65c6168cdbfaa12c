"""Exact duplicates against comparing whole texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from chartprep.llm import exact_dedup, jobs


def brute(rows):
    groups = defaultdict(list)
    lowered = [(key, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for key, text in rows]
    for key, text in lowered:
        groups[text].append(key)
    out = []
    for key, text in lowered:
        keep = max((k for k in groups[text] if k is not None), default=None)
        out.append((key, keep, len(groups[text]), key == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def table(spark, rows):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, recipe string, _text int")


def odd_rows():
    rnd = random.Random(1)
    words = lambda n: " ".join(rnd.choices("the of and ÉTÉ Straße in er on İ at a b c d e f".split(), k=n))
    long = words(3000)
    texts = [None, "", " ", "One", "one", "ONE", "Été", "été", "x" * 40_000, "x" * 39_999 + "y", "😀" * 9000, long, long.lower(), long + ".", long[:-1], words(200_000)]
    texts += [long] * 30 + [words(5) for _ in range(30)]
    return [*enumerate(texts), (3, "One"), (None, "one"), (None, "no key"), (None, "no key")]


def test_groups_match_comparing_whole_texts(spark):
    rows = odd_rows()
    got = exact_dedup.exact_duplicates(table(spark, rows))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    # Rows without a key are kept only where no equal text has one.
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows)
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_chunks_that_share_an_identifier_get_new_ones(spark):
    weak = lambda chunk, salt: F.length(chunk) if salt < 2 else exact_dedup.digest(chunk, salt)
    rows = odd_rows()
    assert sorted(map(tuple, exact_dedup.exact_duplicates(table(spark, rows), digest=weak).collect()), key=str) == brute(rows)


def test_chunks_cover_a_text_and_resist_insertions(spark):
    rnd = random.Random(2)
    text = " ".join("".join(rnd.choices("aeioustrn", k=rnd.randint(1, 8))) for _ in range(20_000))
    rows = spark.createDataFrame([(text,), ("inserted " + text,)], "text string").select(exact_dedup.chunks(F.col("text"))).collect()
    ours, theirs = rows[0][0], rows[1][0]
    assert "".join(ours) == text and "".join(theirs) == "inserted " + text
    assert len(set(ours) & set(theirs)) > 0.8 * len(ours) > 20


def test_whole_documents(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.exact_duplicate_documents(spark, odd).collect()), key=str) == brute(rows)
