"""SimHash, line and substring de-duplication against brute force on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chartprep.llm import chunk_dedup, components, line_dedup, simhash
from chartprep.llm.cutting import cut

SYLLABLES = "the of and in er on th an re ing tion ha ed es at ou wh ly ble ß é".split()
SCHEMA = "doc_id long, text string, score string, _key string"


def words(random_: random.Random, n: int) -> str:
    return " ".join("".join(random_.choices(SYLLABLES, k=random_.choice([1, 1, 2, 3, 4]))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MEETING", 8)  # so that large meetings are spread over tasks
    rnd = random.Random(1)
    base = words(rnd, 300).split()
    texts = [None, "", " \n", "One", "Two words", "one", words(rnd, 3000)]
    for _ in range(120):  # copies with one or two edits, many within a few bits of each other
        edited = list(base)
        for _ in range(rnd.randint(0, 2)):
            edited[rnd.randrange(300)] = "edit" + str(rnd.random())
        texts.append(" ".join(edited))
    texts += [words(rnd, rnd.randint(1, 50)) for _ in range(60)]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [brute_simhash(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(prints):
            for b in range(a):
                if (x ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == root


def test_links_within_a_meeting_connect_what_all_pairs_connect_in_any_order():
    def smallest(n, pairs):
        root = list(range(n))
        for _ in range(n):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    random_bits = np.random.default_rng(1)
    for _ in range(50):
        # Prints that differ from one base in a few of the same 14 bits form chains.
        flips = [random_bits.integers(0, 14, random_bits.integers(0, 9)) for _ in range(30)]
        prints = np.array(list({sum(1 << int(b) for b in set(f.tolist())) for f in flips}), np.uint64)
        random_bits.shuffle(prints)
        n, place = len(prints), {int(p): i for i, p in enumerate(prints)}
        near = [(i, j) for i in range(n) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 2]
        a, b = simhash._links(np.zeros(n, np.int64), prints, 2)
        assert smallest(n, [(place[int(x)], place[int(y)]) for x, y in zip(a, b)]) == smallest(n, near)


def test_simhash_of_an_empty_table_and_null_keys(spark):
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "x y z"), (7, "a b c d")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(rows).collect())
    assert got == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    with pytest.raises(ValueError):
        simhash.near_links(rows, 4)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(200, 230)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 200 for i in [*range(200, 230), 500]}}


def brute_lines(texts, least):
    seen, out = set(), []
    for text in texts:
        lines = []
        for line in (text or "").split("\n"):
            if line.strip() or not lines:
                lines.append([line])
            else:
                lines[-1].append(line)
        keys = [line[0].strip() for line in lines]
        gone = set()
        for i in range(len(keys)):
            for j in range(i + 1, len(keys) + 1):
                run = tuple(keys[i:j])
                if sum(map(len, run)) >= least:
                    if run in seen:
                        gone |= set(range(i, j))
                    seen.add(run)
        out.append("\n".join("\n".join(line) for i, line in enumerate(lines) if i not in gone))
    return out


def test_repeated_lines_match_brute_force(spark):
    rnd = random.Random(2)
    pool = [words(rnd, rnd.randint(1, 12)) for _ in range(25)] + ["  padded line of some length, with many words in it ", ""]
    texts = ["\n".join(["start", *rnd.choices(pool, k=rnd.randint(0, 9))]) for _ in range(80)]
    texts += [None, "", "\n".join(["same line again and again, long enough to count"] * 4), "no break " * 5000]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    expected = brute_lines(texts, 40)
    assert len(got) == len(texts) and got[0].asDict().keys() == set(docs.columns)
    for i, text in enumerate(texts):
        assert (got[i].text or "").rstrip("\n") == expected[i].rstrip("\n"), i
    assert got[80].text is None
    assert sum(a != (b or "") for a, b in zip(expected, texts)) > 20
    assert line_dedup.dedup_lines(table(spark, [])).count() == 0


def test_short_lines_at_both_ends_of_a_repeated_run_go_too(spark):
    line = "a line that is long enough to be a window of its own"
    texts = [f"{line}\nOther end", f"Hello\n{line}\nRegards\nAnn", f"Hello\n{line}\nRegards\nAnn", f"new\nHello\n{line}\nRegards\nBob"]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "Hello\nRegards\nAnn", 2: "", 3: "new\nBob"}


def test_rows_that_share_a_key_keep_their_own_texts(spark):
    line = "a line that is long enough to be a window of its own"
    rows = spark.createDataFrame([(1, line), (2, f"{line}\nnew"), (2, f"first\n{line}"), (2, "short"), (None, "null key"), (None, None)], "doc_id long, text string")
    got = sorted(str(r.text) for r in line_dedup.dedup_lines(rows).collect())
    assert got == sorted([line, "new", "first\n", "short", "null key", "None"])


def test_repeated_passages_go_and_other_text_stays(spark):
    rnd = random.Random(3)
    passage = words(rnd, 120)
    own = [(words(rnd, rnd.randint(5, 90)), words(rnd, rnd.randint(5, 90))) for _ in range(60)]
    texts = [f"{a} {passage} {b}" for a, b in own] + [words(rnd, 200) for _ in range(40)] + [None, "", "short", own[0][0], "é" * 3000]
    texts.append(texts[70])
    got = {r.doc_id: r.text for r in chunk_dedup.dedup_substrings(table(spark, texts)).collect()}
    assert got[0] == texts[0]
    for i, (a, b) in enumerate(own[1:], 1):
        assert len(got[i]) <= len(a) + len(b) + 0.35 * len(passage)
        # A few characters beside the passage may be the same as in an earlier text.
        assert got[i].startswith(a[:-12]) and got[i].endswith(b[12:])
    assert all(got[i] == texts[i] for i in range(60, 103))
    assert 0 < len(got[104]) < 3000  # it repeats itself
    assert got[105] == ""


def test_chunks_cover_a_text_and_resist_shifts():
    rnd = random.Random(4)
    import numpy as np

    def pieces(text):
        data = text.encode()
        ends = chunk_dedup.chunk_ends(chunk_dedup.cut_places(np.frombuffer(data, np.uint8)).tolist(), 0, len(data), data)
        return [data[a:b].decode() for a, b in zip([0, *ends], ends)]

    text = words(rnd, 2000)
    assert "".join(pieces(text)) == text and "".join(pieces("ß" * 5000)) == "ß" * 5000
    shifted = pieces("inserted words " + text)
    assert len(set(pieces(text)) - set(shifted)) <= 2


def test_cut_joins_touching_spans():
    assert cut("0123456789", [1, 3, 3, 5, 7, 8], 2) == "056789"
    assert cut("0123456789", [0, 10]) == ""


def test_fingerprints_do_not_depend_on_partitions(spark):
    rnd = random.Random(5)
    docs = table(spark, [words(rnd, 40) for _ in range(50)])
    one, many = (chunk_dedup.chunks(docs.repartition(n), "doc_id", "text").agg(F.sum(F.hash("*").cast("long")), F.count("*")).first() for n in (1, 7))
    assert one == many
