"""Toxicity scores from a small recurrent network over overlapping windows of words.

Every word gives three inputs: the evidence of the word itself, and the highest and the mean
evidence of its runs of four characters, which also catch new forms of known words.  Evidence is a
smoothed log-ratio of how many toxic and other training texts hold the word or run, less its
likely error, so that rare words give none.  A bidirectional gated recurrent network reads each window, attention pools
its states, and the most toxic window decides the score of the text.

The network is trained in NumPy on a bounded sample, always on the window of each text that it finds
most toxic so far.  Scoring runs on the executors over whole texts of any length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.arrow_text import byte_view, mapped, text_slices, utf8, word_hashes, word_starts, word_table
from chartprep.llm.decontamination import SEPARATORS

WINDOW, STEP, UNITS = 40, 30, 8
TABLE = 1 << 16
CODES = word_table(SEPARATORS)


class Model(NamedTuple):
    words: np.ndarray  # evidence by hashed word
    runs: np.ndarray  # evidence by hashed run of characters
    weights: dict[str, np.ndarray]


class Tokens(NamedTuple):
    words: np.ndarray  # hashed word of each word
    runs: np.ndarray  # hashed run of characters that ends at each byte; 0 between words
    starts: np.ndarray  # first byte of each word
    first: np.ndarray  # first word of each text, and the end


def tokens(column: pa.Array) -> Tokens:
    data, ends = byte_view(column)
    codes = CODES[data]
    starts = word_starts(codes, ends)
    one, run = codes.astype(np.uint32), codes.astype(np.uint32)
    alive = np.ones(len(codes), bool)
    for back in (1, 2, 3):  # characters before the word's start count as none
        alive[back:] &= codes[:-back] != 0 if back < len(codes) else False
        run[back:] = run[back:] * 257 + np.where(alive[back:], one[:-back], 0)
    run = (run * np.uint32(0x9E3779B1)) >> np.uint32(16) | np.uint32(1)
    run[codes == 0] = 0
    words = (word_hashes(codes, starts) >> np.uint64(48)).astype(np.int64)
    return Tokens(words, run, starts, np.searchsorted(starts, ends))


def inputs(t: Tokens, words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Three inputs for each word, and a row of zeros after the last."""
    out = np.zeros((len(t.words) + 1, 3), np.float32)
    if len(t.words):
        tail = runs[t.runs[t.starts[0] :]]
        at = t.starts - t.starts[0]
        out[:-1, 0] = words[t.words]
        out[:-1, 1] = np.maximum.reduceat(tail, at)
        out[:-1, 2] = np.add.reduceat(tail, at) / np.diff(np.append(at, len(tail)))
    return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and number of words of all windows; a text without words has an empty one."""
    sizes = np.diff(first)
    many = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(sizes)), many)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * STEP
    return text, first[text] + start, np.minimum(WINDOW, sizes[text] - start)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_window(x: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray], back: bool) -> tuple[np.ndarray, list]:
    """The states (words, windows, units) of one direction, and what training needs of each step."""
    d, n = "b" if back else "f", UNITS
    states, kept = np.zeros((*x.shape[:2], n), np.float32), []
    h = np.zeros((x.shape[1], n), np.float32)
    for t in range(len(x))[:: -1 if back else 1]:
        given, own = x[t] @ w["in" + d] + w["bias" + d], h @ w["own" + d]
        gates = sigmoid(given[:, : 2 * n] + own[:, : 2 * n])
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n :] + r * own[:, 2 * n :])
        kept.append((t, h, z, r, new, own[:, 2 * n :]))
        h = h + mask[t] * (1 - z) * (new - h)
        states[t] = h
    return states, kept


def forward(x: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray], training: bool = False):
    """The logit of every window; x is (words, windows, 3), mask (words, windows, 1) is 1 for words."""
    (ahead, kept_f), (back, kept_b) = (read_window(x, mask, w, b) for b in (False, True))
    states = np.concatenate([ahead, back], axis=2)
    attention = np.exp(np.clip(states @ w["look"], -30, 30)) * mask[..., 0]
    attention /= np.maximum(attention.sum(axis=0), 1e-9)
    pooled = np.einsum("tn,tnh->nh", attention, states)
    logit = pooled @ w["out"] + w["rest"]
    return (logit, states, attention, pooled, kept_f, kept_b) if training else logit


def gradients(x: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of the mean cross-entropy by every weight."""
    logit, states, attention, pooled, kept_f, kept_b = forward(x, mask, w, True)
    d_logit = (sigmoid(logit) - labels) / len(labels)
    d_pooled = d_logit[:, None] * w["out"]
    d_attention = np.einsum("tnh,nh->tn", states, d_pooled)
    d_look = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = attention[..., None] * d_pooled + d_look[..., None] * w["look"]
    out = {"out": pooled.T @ d_logit, "rest": d_logit.sum(), "look": np.einsum("tnh,tn->h", states, d_look)}
    for d, kept, part in (("f", kept_f, d_states[..., :UNITS]), ("b", kept_b, d_states[..., UNITS:])):
        for name in ("in", "own", "bias"):
            out[name + d] = np.zeros_like(w[name + d])
        carried = np.zeros_like(part[0])
        for t, h, z, r, new, own in reversed(kept):
            whole = part[t] + carried
            moved = whole * mask[t]
            d_new = moved * (1 - z) * (1 - new**2)
            d_z, d_r = moved * (h - new) * z * (1 - z), d_new * own * r * (1 - r)
            d_own = np.concatenate([d_z, d_r, d_new * r], axis=1)
            d_given = np.concatenate([d_z, d_r, d_new], axis=1)
            carried = whole - moved + moved * z + d_own @ w["own" + d].T
            out["own" + d] += h.T @ d_own
            out["in" + d] += x[t].T @ d_given
            out["bias" + d] += d_given.sum(axis=0)
    return out


def laid_out(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = np.arange(WINDOW)[:, None]
    inside = places < size
    return values[np.where(inside, start + places, len(values) - 1)], inside[..., None].astype(np.float32)


def window_logits(values: np.ndarray, start: np.ndarray, size: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    parts = [forward(*laid_out(values, start[i : i + 4096], size[i : i + 4096]), w) for i in range(0, len(start), 4096)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def held_by(ids: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How many texts of each label (0 and 1, two rows) hold each hashed id."""
    held = np.unique(text.astype(np.int64) * TABLE + ids)
    toxic = labels[held // TABLE] == 1
    return np.stack([np.bincount(held[which] % TABLE, minlength=TABLE) for which in (~toxic, toxic)])


def evidence(counts: np.ndarray, share: float) -> np.ndarray:
    """For each hashed id how much more often toxic texts hold it than others, less its likely error.

    Four texts with the usual share of toxic ones are added to each count, for rare words.
    """
    others, ours = counts[0] + 4 * (1 - share), counts[1] + 4 * share
    ratio = np.log(ours / others) - np.log(share / (1 - share))
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - 1.5 * np.sqrt(1 / ours + 1 / others), 0)).astype(np.float32)


def fit(texts: list[bytes], labels: list[int], rounds: int = 4, steps: int = 60) -> Model:
    """Train on texts with labels 1 (toxic) and 0; without both labels all scores are near 0."""
    labels, random = np.array(labels, np.float32), np.random.default_rng(5)
    weights = {"look": np.zeros(2 * UNITS), "out": random.normal(0, 0.3, 2 * UNITS), "rest": np.array(-4.0)}
    for d in "fb":
        weights |= {"in" + d: random.normal(0, 0.5, (3, 3 * UNITS)), "own" + d: random.normal(0, 0.3, (UNITS, 3 * UNITS)), "bias" + d: np.zeros(3 * UNITS)}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(TABLE, np.float32), np.zeros(TABLE, np.float32), weights | {"out": np.zeros(2 * UNITS, np.float32)})
    words, runs = np.zeros((2, TABLE)), np.zeros((2, TABLE))
    for done, part in text_slices(texts):
        t, own = tokens(part), labels[done : done + len(part)]
        of_word = np.repeat(np.arange(len(part)), np.diff(t.first))
        words += held_by(t.words, of_word, own)
        if len(t.starts):
            of_byte = np.repeat(of_word, np.diff(np.append(t.starts, len(t.runs))))
            runs += held_by(t.runs[t.starts[0] :], of_byte, own)
    words, runs = evidence(words, labels.mean()), evidence(runs, labels.mean())
    runs[0] = 0
    values, sizes = [], [np.zeros(1, int)]
    for _, part in text_slices(texts):
        t = tokens(part)
        values.append(inputs(t, words, runs)[:-1])
        sizes.append(np.diff(t.first))
    values = np.concatenate([*values, np.zeros((1, 3), np.float32)])
    text, start, size = windows(np.cumsum(np.concatenate(sizes)))
    score = np.add.reduceat(np.append(values[:, :2].sum(axis=1), 0), np.minimum(start, len(values) - 1))
    momentum, spread, done = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    for _ in range(rounds):
        order = np.lexsort((-score, text))
        top = order[np.unique(text[order], return_index=True)[1]]
        chosen = np.concatenate([top, np.flatnonzero((labels[text] == 0) & (random.random(len(text)) < 0.1))])
        for _ in range(steps):
            batch = random.choice(chosen, 512)
            grads = gradients(*laid_out(values, start[batch], size[batch]), weights, labels[text[batch]])
            done += 1
            for k, g in grads.items():
                momentum[k] = 0.9 * momentum[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g**2
                change = momentum[k] / (1 - 0.9**done) / (np.sqrt(spread[k] / (1 - 0.99**done)) + 1e-6)
                weights[k] = (weights[k] - 0.02 * change).astype(np.float32)
        score = window_logits(values, start, size, weights)
    return Model(words, runs, weights)


def train(docs: DataFrame, labels: DataFrame, most: int = 2500, longest: int = 20_000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fit on at most ``most`` texts of each label with up to ``longest`` characters, chosen by hash.

    These limits bound what reaches the Spark driver.  Null labels, and labels without a text, are
    left out.  A text labelled both ways is used both ways.
    """
    chosen = None
    for value in (0, 1):
        some = labels.where(F.col(label) == value).select(F.col(key).alias("_key"), F.lit(value).alias("_label")).distinct().orderBy(F.xxhash64("_key"), "_key").limit(most)
        chosen = some if chosen is None else chosen.union(some)
    # At most two rows for each text wanted, so this side is safe to broadcast.
    short = docs.where(F.length(text) <= longest).select(F.col(key).alias("_key"), utf8(text))
    rows = short.join(F.broadcast(chosen), "_key").select("_key", text, "_label")
    found = sorted(tuple(r) for r in rows.orderBy(F.xxhash64("_key")).limit(2 * most).collect())
    return fit([bytes(r[1]) for r in found], [r[2] for r in found])


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) added for every row.

    All overlapping windows of the whole text are scored and the highest counts.  Null and empty texts,
    and texts without words, have an empty window and so the network's score for no input.
    """

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        out = []
        for part in mapped(lambda b: b, 0)(iter([pa.record_batch([column], ["text"])])):
            t = tokens(part.column(0))
            which, start, size = windows(t.first)
            logits = window_logits(inputs(t, model.words, model.runs), start, size, model.weights)
            out.append(sigmoid(np.maximum.reduceat(logits, np.searchsorted(which, np.arange(len(part))))).astype(np.float64))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn("score", scored(utf8(text)))
