"""Phrase counts and scores against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from chartprep.llm import collocations, jobs


def brute(rows, least, most, inner=80):
    found, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        scored = []
        for p, a in phrases.items():
            if longer[p] * 100 < inner * a:
                score, cut = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, hash string")


@pytest.mark.parametrize("most", [7, 2000])
def test_phrases_match_counting_all_of_them(spark, most):
    rnd = random.Random(1)
    # A few words make up most of the text, so some prefixes are too heavy for one group.
    pool = ["the", "The", "of", "new", "York", "é", "naïve", "a\x00b", "x" * 300, "x" * 299 + "y", *map(str, range(40))]
    weights = [30, 5, 20, 9, 9, 3, 3, 2, 2, 2, *[1] * 40]
    texts = []
    for i in range(150):
        words = rnd.choices(pool, weights, k=rnd.randint(0, 120))
        text = "".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for w in words)
        texts.append((rnd.choice(["en", "en", "de", None, "und"]), text))
    texts += [("en", None), ("fr", ""), (None, " ., "), ("de", "the of " * 20_000), texts[0], texts[0]]
    got = collocations.collocations(table(spark, texts), least=5, most=most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = sorted(map(tuple, got.collect()))
    assert found == brute(texts, 5, most) and len(found) > 20


def test_empty_table_and_tables_without_phrases(spark):
    assert collocations.collocations(table(spark, [])).count() == 0
    assert collocations.collocations(table(spark, [("en", None), (None, "one word each")])).count() == 0


def test_whole_documents(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, jobs.phrase_collocations(spark, odd).collect())) == brute(rows, 30, 2000)
