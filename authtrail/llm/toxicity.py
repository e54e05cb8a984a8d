"""Toxicity: a bidirectional gated recurrent network with attention pooling, in numpy.

Every word enters by two hashed tables learned from the labels: how strongly
the word itself, and on average and at most its character trigrams, speak for
toxicity.  Texts are cut into overlapping windows of words; each window is read
in both directions, attention pools the states, and a logistic unit scores the
pool.  A document scores as its worst window, mapped to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from authtrail.llm.samples import MOST_BYTES, labelled_texts
from authtrail.llm.scoring import add_text_score
from authtrail.llm.text import WORD, text_chunks, token_starts, tokens

WINDOW, STEP = 32, 24
WORD_BITS, CHAR_BITS, INPUTS, HIDDEN = 18, 14, 4, 8
CHUNK = 1 << 19


@dataclass
class Evidence:
    """Log-odds of toxicity by hashed word and hashed trigram, and how common each word is."""

    word: np.ndarray
    common: np.ndarray
    char: np.ndarray


@dataclass
class ToxicityModel:
    """Input tables, network parameters, and the line from worst window to log-odds of the document."""

    evidence: Evidence
    params: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class _Words:
    """Words of a run of texts: hashed ids, hashed trigrams of all of them, where each word and text begins."""

    word: np.ndarray
    trigram: np.ndarray
    begin: np.ndarray
    first: np.ndarray


def _words(buf: np.ndarray, starts: np.ndarray) -> _Words:
    """Letter and digit runs, lower-cased; punctuation is left out."""
    hashes, first = tokens(buf, starts, split_marks=True)
    at, kind = token_starts(buf, starts, split_marks=True)
    is_word, inside = kind[at] == WORD, kind == WORD
    folded = buf.astype(np.int32)
    folded[(buf >= 65) & (buf <= 90)] += 32
    folded[~inside] = 0
    padded = np.concatenate([np.zeros(1, np.int32), folded, np.zeros(1, np.int32)])
    code = (padded[:-2] * 961 + padded[1:-1] * 31 + padded[2:]) * 40503 >> 3 & ((1 << CHAR_BITS) - 1)
    place = np.concatenate([[0], np.cumsum(inside)])
    return _Words(
        (hashes[is_word] >> np.uint64(64 - WORD_BITS)).astype(np.int32),
        code[inside],
        place[at[is_word]],
        np.concatenate([[0], np.cumsum(is_word)])[first],
    )


def _inputs(evidence: Evidence, w: _Words) -> np.ndarray:
    """Input vector of every word."""
    x = np.zeros((w.word.size, INPUTS), np.float32)
    if w.word.size:
        chars = evidence.char[w.trigram]
        x[:, 0], x[:, 1] = evidence.word[w.word], evidence.common[w.word]
        x[:, 2] = np.add.reduceat(chars, w.begin) / np.diff(np.append(w.begin, chars.size))
        x[:, 3] = np.maximum.reduceat(chars, w.begin)
    return x


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start word, length) of the windows that cover every text; an empty text has one of length 0."""
    count = np.diff(first)
    n = 1 + np.maximum(0, -(-(count - WINDOW) // STEP))
    text = np.repeat(np.arange(count.size), n)
    start = STEP * (np.arange(text.size) - np.repeat(np.cumsum(n) - n, n))
    return text, first[text] + start, np.minimum(WINDOW, count[text] - start)


def _forward(p: dict[str, np.ndarray], x: np.ndarray, start: np.ndarray, length: np.ndarray, keep: bool = False):
    """Log-odds of each window; with ``keep`` also what the backward pass needs."""
    h = HIDDEN
    x = np.concatenate([x, np.zeros((1, INPUTS), np.float32)])
    live = np.arange(WINDOW)[:, None] < length
    place = np.where(live, start + np.arange(WINDOW)[:, None], x.shape[0] - 1)
    alive = live.astype(np.float32)[:, :, None]
    states = np.empty((2, WINDOW, start.size, h), np.float32)
    trace = []
    for side in (0, 1):
        gates = x @ p[f"in{side}"] + p[f"bias{side}"]
        state = np.zeros((start.size, h), np.float32)
        for t in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
            own, rec = gates[place[t]], state @ p[f"rec{side}"]
            both = _sigmoid(own[:, : 2 * h] + rec[:, : 2 * h])
            new = np.tanh(own[:, 2 * h :] + both[:, :h] * rec[:, 2 * h :])
            # Places past the end hold state zero: the backward reading starts
            # at the last word, and attention leaves them out of both.
            after = (new + both[:, h:] * (state - new)) * alive[t]
            if keep:
                trace.append((side, t, state, rec[:, 2 * h :], both[:, :h], both[:, h:], new))
            states[side, t] = state = after
    focus = states[0] @ p["focus"][:h] + states[1] @ p["focus"][h:]
    share = np.exp(np.where(live, focus - np.where(live, focus, -1e9).max(axis=0), -60))
    share /= share.sum(axis=0)
    pool = np.concatenate([np.einsum("tr,trh->rh", share, states[0]), np.einsum("tr,trh->rh", share, states[1])], axis=1)
    logit = pool @ p["out"] + p["out_bias"][0]
    return (logit, (x, place, alive, states, share, pool, trace)) if keep else logit


def _logits(p: dict[str, np.ndarray], x: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Log-odds of any number of windows in rising order, read in parts of bounded size."""
    out = []
    for i in range(0, start.size, 2048):
        own, n = start[i : i + 2048], length[i : i + 2048]
        out.append(_forward(p, x[own[0] : (own + n).max()], own - own[0], n))
    return np.concatenate(out)


def _backward(p: dict[str, np.ndarray], kept: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the parameters, given d loss / d log-odds of each window."""
    x, place, alive, states, share, pool, trace = kept
    h = HIDDEN
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["out"], g["out_bias"][0] = pool.T @ slope, slope.sum()
    to_pool = slope[:, None] * p["out"]
    to_share = np.einsum("trh,rh->tr", states[0], to_pool[:, :h]) + np.einsum("trh,rh->tr", states[1], to_pool[:, h:])
    to_focus = share * (to_share - (share * to_share).sum(axis=0))
    carry = [np.float32(0), np.float32(0)]
    for side in (0, 1):
        g["focus"][side * h : side * h + h] = np.einsum("trh,tr->h", states[side], to_focus)
    for side, t, before, rec_new, reset, update, new in reversed(trace):
        own = slice(side * h, side * h + h)
        d = (share[t][:, None] * to_pool[:, own] + to_focus[t][:, None] * p["focus"][own] + carry[side]) * alive[t]
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (before - new) * update * (1 - update)
        d_reset = d_new * rec_new * reset * (1 - reset)
        d_rec = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
        d_in = np.concatenate([d_reset, d_update, d_new], axis=1)
        g[f"in{side}"] += x[place[t]].T @ d_in
        g[f"bias{side}"] += d_in.sum(axis=0)
        g[f"rec{side}"] += before.T @ d_rec
        carry[side] = d * update + d_rec @ p[f"rec{side}"].T
    return g


def _evidence(runs: list[tuple[int, _Words]], marks: np.ndarray, learn: np.ndarray) -> Evidence:
    """Learn the input tables from the texts chosen by ``learn``: smoothed log-odds by text that holds the unit."""
    hits, seen = ([np.zeros(1 << bits) for bits in (WORD_BITS, CHAR_BITS)] for _ in range(2))
    for row, w in runs:
        text = np.repeat(np.arange(w.first.size - 1), np.diff(w.first))
        letters = np.repeat(text, np.diff(np.append(w.begin, w.trigram.size)))
        for k, (unit, owner) in enumerate(((w.word, text), (w.trigram, letters))):
            size = seen[k].size
            once = np.unique(owner.astype(np.int64) * size + unit)
            once = once[learn[row + once // size]]
            hits[k] += np.bincount(once % size, marks[row + once // size], size)
            seen[k] += np.bincount(once % size, minlength=size)
    prior = (marks[learn].sum() + 1) / (learn.sum() + 2)
    odds = []
    for hit, all_ in zip(hits, seen, strict=True):
        rate = (hit + 4 * prior) / (all_ + 4)
        odds.append((np.log(rate / (1 - rate)) - np.log(prior / (1 - prior))).astype(np.float32))
    return Evidence(odds[0], np.log1p(1000 * seen[0] / (learn.sum() + 1)).astype(np.float32) / 4, odds[1])


def train_toxicity(texts: pa.Array, marks: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01) -> ToxicityModel:
    """Fit on labelled texts; only a text's worst window learns from its label.

    The tables a text is trained with come from the other half of the texts,
    so that the network learns how far to trust them on unseen text; the
    finished model uses tables of all texts.  The worst window is looked for among
    all windows of a text, in training and calibration as in scoring.  With fewer
    than two classes every text gets the same score.
    """
    rng = np.random.default_rng(11)
    small = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    p = {"focus": small(2 * HIDDEN), "out": small(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}
    for side in (0, 1):
        p |= {f"in{side}": small(INPUTS, 3 * HIDDEN), f"rec{side}": small(HIDDEN, 3 * HIDDEN), f"bias{side}": np.zeros(3 * HIDDEN, np.float32)}
    runs = [(row, _words(buf, starts)) for row, _, buf, starts in text_chunks(texts, CHUNK)]
    everything = np.ones(marks.size, bool)
    if marks.size == 0 or marks.min() == marks.max():
        p["out"][:] = 0
        prior = (marks.sum() + 1) / (marks.size + 2)
        return ToxicityModel(_evidence(runs, marks, everything), p, 0.0, float(np.log(prior / (1 - prior))))
    half = rng.random(marks.size) < 0.5
    tables = [_evidence(runs, marks, half), _evidence(runs, marks, ~half)]
    inputs, starts, owners, lengths, before = [], [], [], [], 0
    for row, w in runs:
        text, start, length = _windows(w.first)
        on_half = np.repeat(half[row : row + w.first.size - 1], np.diff(w.first))[:, None]
        inputs.append(np.where(on_half, _inputs(tables[1], w), _inputs(tables[0], w)))
        starts.append(before + start), owners.append(row + text), lengths.append(length)
        before += w.word.size
    # The last row stands for places past a window's end.
    x = np.concatenate([*inputs, np.zeros((1, INPUTS), np.float32)])
    start, owner, length = (np.concatenate(v) for v in (starts, owners, lengths))
    first_window = np.searchsorted(owner, np.arange(marks.size))
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    steps = 0
    for _ in range(epochs):
        worst = np.lexsort((-_logits(p, x, start, length), owner))[first_window]
        for part in np.array_split(rng.permutation(worst), max(1, worst.size // batch)):
            steps += 1
            place = np.arange(WINDOW)
            own = x[np.where(place < length[part, None], start[part, None] + place, len(x) - 1)].reshape(-1, INPUTS)
            logit, kept = _forward(p, own, np.arange(part.size) * WINDOW, length[part], keep=True)
            g = _backward(p, kept, ((_sigmoid(logit) - marks[owner[part]]) / part.size).astype(np.float32))
            for k in p:
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.001 * (g[k] * g[k] - square[k])
                p[k] -= rate * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps) * mean[k] / (np.sqrt(square[k]) + 1e-8)
    model = ToxicityModel(_evidence(runs, marks, everything), p)
    _calibrate(model, np.maximum.reduceat(_logits(p, x, start, length), first_window), marks)
    return model


def _calibrate(model: ToxicityModel, worst: np.ndarray, marks: np.ndarray) -> None:
    """Fit the line from worst window to log-odds of the label by Newton steps."""
    x, line = np.stack([worst, np.ones_like(worst)], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        q = _sigmoid(x @ line)
        line -= np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (q - marks) + 0.1 * (line - [1, 0]))
    model.slope, model.offset = float(max(line[0], 0.05)), float(line[1])


def _worst(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    out = np.empty(len(texts))
    for first, last, buf, starts in text_chunks(texts, CHUNK):
        w = _words(buf, starts)
        text, start, length = _windows(w.first)
        logit = _logits(model.params, _inputs(model.evidence, w), start, length)
        out[first:last] = np.maximum.reduceat(logit, np.searchsorted(text, np.arange(last - first)))
    return out


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability that each whole text is toxic; all its windows are read."""
    return _sigmoid(model.slope * _worst(model, texts) + model.offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 6_000, max_bytes: int = MOST_BYTES) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents of ``max_bytes`` bytes together (``labels``: doc_id, toxic)."""
    texts, marks = labelled_texts(docs, labels, "toxic", usable, max_rows, max_bytes)
    return train_toxicity(texts, marks)


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "toxicity_score") -> DataFrame:
    """Add the toxicity score of each row's whole ``text``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_score(docs, lambda texts: score_texts(shared.value, texts), score_col)
