"""Document quality: hashed n-gram logistic regression trained by FTRL-proximal updates.

Features are single tokens and pairs of neighbours (punctuation apart from
words, case kept), hashed into ``2 ** bits`` weights.  A feature's value is its
count divided by the square root of the number of tokens, so a score is a
sparse dot product over the whole text in one pass.  All pairs of equal tokens
share one feature: repetition is told from any word, seen before or not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from authtrail.llm.samples import MOST_BYTES, labelled_texts
from authtrail.llm.scoring import add_text_score
from authtrail.llm.text import combine, text_chunks, tokens, within

REPEAT = np.uint64(0xD1B54A32D192ED03)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features and the intercept."""

    weights: np.ndarray
    bias: float

    @property
    def bits(self) -> int:
        return int(self.weights.size).bit_length() - 1


def _features(buf: np.ndarray, starts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, one after the other, and where each text's begin."""
    words, first = tokens(buf, starts, fold_case=False, split_marks=True)
    left = within(first, 2)
    pairs = combine(words[left], words[left + 1])
    pairs[words[left] == words[left + 1]] = REPEAT
    text_of = np.repeat(np.arange(first.size - 1), np.diff(first))
    both = np.concatenate([words, pairs])
    order = np.argsort(np.concatenate([text_of, text_of[left]]), kind="stable")
    counts = np.diff(first) + np.maximum(np.diff(first) - 1, 0)
    ids = (both[order] >> np.uint64(64 - bits)).astype(np.int64)
    return ids, np.concatenate([[0], np.cumsum(counts)])


def train_quality(
    texts: pa.Array,
    labels: np.ndarray,
    bits: int = 18,
    epochs: int = 4,
    alpha: float = 0.1,
    beta: float = 1.0,
    l1: float = 0.5,
    l2: float = 1.0,
) -> QualityModel:
    """Follow-the-regularised-leader on labelled texts, one text per update.

    Weights whose accumulated gradient stays within ``l1`` are exactly zero,
    which keeps chance words out.  Without texts the model scores 0.5.
    """
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == size, 0.0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rows = []
    for first, last, buf, starts in text_chunks(texts):
        ids, begin = _features(buf, starts, bits)
        for i in range(last - first):
            own, count = np.unique(ids[begin[i] : begin[i + 1]], return_counts=True)
            value = count / np.sqrt(max(1, begin[i + 1] - begin[i]))
            rows.append((np.append(own, size), np.append(value, 1.0), float(labels[first + i])))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, value, label = rows[k]
            w = weight(at)
            g = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weight(np.arange(size + 1))
    return QualityModel(w[:size].astype(np.float32), float(w[size]))


def score_texts(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Probability of good quality of each whole text."""
    out = np.empty(len(texts))
    for first, last, buf, starts in text_chunks(texts):
        ids, begin = _features(buf, starts, model.bits)
        total = np.concatenate([[0.0], np.cumsum(model.weights[ids], dtype=np.float64)])
        logit = (total[begin[1:]] - total[begin[:-1]]) / np.sqrt(np.maximum(1, np.diff(begin))) + model.bias
        out[first:last] = 1 / (1 + np.exp(-np.clip(logit, -35, 35)))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 12_000, max_bytes: int = MOST_BYTES) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents of ``max_bytes`` bytes together (``labels``: doc_id, quality)."""
    texts, marks = labelled_texts(docs, labels, "quality", usable, max_rows, max_bytes)
    return train_quality(texts, marks)


def score_quality(docs: DataFrame, model: QualityModel, score_col: str = "quality_score") -> DataFrame:
    """Add the quality score of each row's whole ``text``; null and empty texts get the intercept's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_score(docs, lambda texts: score_texts(shared.value, texts), score_col)
