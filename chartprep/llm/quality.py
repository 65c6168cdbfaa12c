"""Text quality from weak labels: no labelled text is needed.

1.  Overlapping heuristic labellers vote good, bad or nothing on every text.
2.  Expectation-maximisation over the counts of all vote patterns estimates how often each labeller
    votes which way on good and on bad texts, and from that each pattern's probability of being good.
3.  These posterior labels of a bounded sample train a linear scorer over hashed features, which then
    scores every whole text, also those on which the labellers are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.llm.arrow_text import byte_view, mapped, text_slices, utf8, word_hashes, word_starts, word_table

TABLE = 1 << 16
SPACED = word_table(b"\x00 \t\n\x0b\x0c\r", lower=False)
SYMBOLS = np.isin(np.arange(256), list(b"#*%$&|<>{}[]=_~^\\+@/"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTERS = UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)
STOPS = np.isin(np.arange(256), list(b".,;:"))
SHOUTS = np.isin(np.arange(256), list(b"!?"))
# For each labeller: a share below the first limit votes good, above the second bad; a negative sign
# turns both around.  Between the limits, and on texts with too few words, it does not vote.
LABELLERS = {
    "symbols per character": (0.01, 0.04, 1),
    "capitals per letter": (0.15, 0.35, 1),
    "words that repeat the one before": (0.03, 0.12, 1),
    "letters per character": (0.93, 0.82, -1),
    "commas and stops per word": (0.02, 0.005, -1),
    "shouts per word": (0.03, 0.15, 1),
}
LEAST_WORDS = 8


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labeller shares (texts, labellers), hashed features of every byte, and the texts' offsets.

    The feature of a byte is its run of three characters; that of a word's first byte also says
    whether the word repeats the one before it.
    """
    data, ends = byte_view(column)
    codes = SPACED[data]
    starts = word_starts(codes, ends)
    hashes, first = word_hashes(codes, starts), np.searchsorted(starts, ends)
    repeats = np.zeros(len(starts), bool)
    repeats[1:] = hashes[1:] == hashes[:-1]
    repeats[first[:-1][first[:-1] < len(starts)]] = False
    sums = lambda values, at: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[at])
    words, filled = np.diff(first), sums(codes != 0, ends)
    share = lambda part, whole: part / np.maximum(whole, 1)
    shares = np.stack([
        share(sums(SYMBOLS[data], ends), filled), share(sums(UPPER[data], ends), sums(LETTERS[data], ends)), share(sums(repeats, first), words),
        share(sums(LETTERS[data], ends), filled), share(sums(STOPS[data], ends), words), share(sums(SHOUTS[data], ends), words),
    ], axis=1)
    shares[words < LEAST_WORDS] = np.nan
    run = codes.astype(np.uint32)
    run[1:] += codes[:-1] * np.uint32(257)
    run[2:] += codes[:-2] * np.uint32(66049)
    run[starts] += repeats * np.uint32(0x5BD1E995)
    return shares, (run * np.uint32(0x9E3779B1)) >> np.uint32(16), ends


def votes(shares: np.ndarray) -> np.ndarray:
    """The votes of each text as one number: a base-3 digit per labeller, 0 none, 1 bad, 2 good."""
    total = np.zeros(len(shares), np.int64)
    for i, (good, bad, sign) in enumerate(LABELLERS.values()):
        value = shares[:, i] * sign
        total += 3**i * np.where(value <= good * sign, 2, np.where(value >= bad * sign, 1, 0))
    return total


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of being good for each vote pattern, by expectation-maximisation.

    It starts from the share of good votes.  Labellers are taken as independent given the quality.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = ((digits == 2).sum(axis=1) + 1) / ((digits > 0).sum(axis=1) + 2) > 0.75
    good = np.where(good, 0.95, 0.05) if len(good) else np.zeros(0)
    good[(digits == 0).all(axis=1)] = 0.5
    for _ in range(rounds):
        odds = np.full(len(patterns), 0.0)
        for part, sign in ((good, 1), (1 - good, -1)):
            weight = part * counts
            odds += sign * np.log(weight.sum() + 1)
            for i in range(len(LABELLERS)):
                seen = np.bincount(digits[:, i], weights=weight, minlength=3) + 0.5
                # Silence says nothing about the quality.
                likely = np.append(0, np.log(seen[1:] / seen[1:].sum()))
                odds += sign * likely[digits[:, i]]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def fit(texts: list[bytes], good: list[float], steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights by hashed feature, and the rest, of a logistic scorer of a text's mean weight."""
    found = [np.zeros((3, 0))]
    for done, part in text_slices(texts):
        _, runs, ends = features(part)
        text = np.repeat(np.arange(len(part)), np.diff(ends))
        pairs, counts = np.unique(text * TABLE + runs, return_counts=True)
        found.append(np.stack([pairs // TABLE + done, pairs % TABLE, counts / np.diff(ends)[pairs // TABLE]]))
    text, run, share = np.concatenate(found, axis=1)
    text, run, value = text.astype(np.int32), run.astype(np.int32), share.copy()
    value /= np.sqrt(np.bincount(run, weights=value**2, minlength=TABLE) / max(1, len(texts)) + 1e-8)[run]
    scale = np.zeros(TABLE)
    scale[run] = value / share
    weights, rest, labels = np.zeros(TABLE), 0.0, np.array(good)
    balance = np.where(labels > 0.5, 0.5 / max(labels.mean(), 0.05), 0.5 / max(1 - labels.mean(), 0.05)) if len(labels) else labels
    for _ in range(steps):
        logit = np.bincount(text, weights=weights[run] * value, minlength=len(texts)) + rest
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) * balance / max(1, len(texts))
        weights -= 0.05 * (np.bincount(run, weights=error[text] * value, minlength=TABLE) + 1e-4 * weights)
        rest -= 0.5 * error.sum()
    return (weights * scale).astype(np.float32), rest


def score_quality(docs: DataFrame, most: int = 2500, longest: int = 20_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, score (0 to 1, higher is better), weak_label (the labellers' posterior) and keep.

    The scorer is fitted on at most ``most`` texts of up to ``longest`` characters, chosen by hash; all
    else covers every row.  ``keep`` is true from score 0.5 on.  Null and empty texts have no features
    and get the scorer's score for nothing.  Repeated rows get equal results.
    """

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({key: batch.column(0), "size": np.diff(byte_view(batch.column(1))[1]), "votes": votes(features(batch.column(1))[0])})

    kind = docs.schema[key].dataType.simpleString()
    voted = stored(docs.select(key, utf8(text)).mapInArrow(mapped(vote), f"`{key}` {kind}, size long, votes long"))
    # There are at most 3 ** labellers patterns.
    patterns = np.array([tuple(r) for r in voted.groupBy("votes").count().orderBy("votes").collect()], np.int64).reshape(-1, 2)
    good = posteriors(patterns[:, 0], patterns[:, 1])
    label = dict(zip(patterns[:, 0].tolist(), good.tolist()))
    chosen = voted.where((F.col("size") <= longest) & (F.col("votes") > 0)).select(F.col(key).alias("_key"), "votes").distinct().orderBy(F.xxhash64("_key"), "_key").limit(most)
    short = docs.where(F.length(text) <= longest).select(F.col(key).alias("_key"), utf8(text))
    sample = short.join(F.broadcast(chosen), "_key").select(text, "votes").limit(2 * most).collect()
    sample = sorted((bytes(r[0]), label[r[1]]) for r in sample)
    weights, rest = fit([t for t, _ in sample], [g for _, g in sample])

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        shares, runs, ends = features(batch.column(1))
        total = np.diff(np.append(0, np.cumsum(weights[runs], dtype=np.float64))[ends])
        logit = total / np.maximum(np.diff(ends), 1) + rest
        scores = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        return pa.record_batch({key: batch.column(0), "score": scores, "weak_label": np.array([label[v] for v in votes(shares).tolist()], np.float64), "keep": scores >= 0.5})

    return docs.select(key, utf8(text)).mapInArrow(mapped(score), f"`{key}` {kind}, score double, weak_label double, keep boolean")
