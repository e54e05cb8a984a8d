"""Classifiers and fingerprints against plain versions, and what a fit may learn from; all rows are made up."""

import hashlib
import struct
import zlib
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from authtrail.llm import jobs, quality, toxicity


def test_regularised_leader_equals_one_weight_at_a_time():
    rng = np.random.default_rng(2)
    texts = pa.array([" ".join(f"w{k}" for k in rng.integers(0, 30, rng.integers(0, 40))) for _ in range(60)], pa.large_string())
    labels = (rng.random(60) < 0.5).astype(float)
    model = quality.train_quality(texts, labels, bits=10, epochs=2)
    size, alpha, l1 = 1 << 10, 0.1, 0.5
    rows = []
    for first, _, buf, starts in quality.text_chunks(texts):
        ids, begin = quality._features(buf, starts, 10)
        rows += [ids[a:b].tolist() for a, b in zip(begin[:-1], begin[1:])]
    z, n = [0.0] * (size + 1), [0.0] * (size + 1)

    def weight(i):
        keep = 0.0 if i == size else l1
        return 0.0 if abs(z[i]) <= keep else -(z[i] - np.sign(z[i]) * keep) / ((1 + n[i] ** 0.5) / alpha + 1)

    order = np.random.default_rng(7)
    for _ in range(2):
        for k in order.permutation(60):
            value = {i: rows[k].count(i) / max(1, len(rows[k])) ** 0.5 for i in set(rows[k])} | {size: 1.0}
            w = {i: weight(i) for i in value}
            p = 1 / (1 + np.exp(-sum(w[i] * x for i, x in value.items())))
            for i, x in value.items():
                g = (p - labels[k]) * x
                z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / alpha * w[i]
                n[i] += g * g
    assert model.bias == pytest.approx(weight(size))
    assert model.weights == pytest.approx([weight(i) for i in range(size)], abs=1e-6)


def small_network(rng):
    h = toxicity.HIDDEN
    p = {"focus": rng.normal(size=2 * h), "out": rng.normal(size=2 * h), "out_bias": rng.normal(size=1)}
    for side in (0, 1):
        p |= {f"in{side}": rng.normal(size=(toxicity.INPUTS, 3 * h)), f"rec{side}": rng.normal(size=(h, 3 * h)) / 3, f"bias{side}": rng.normal(size=3 * h)}
    return {k: v.astype(np.float32) for k, v in p.items()}


def read_by_hand(p, x):
    """Log-odds of one window, word by word."""
    h, sigmoid, states = toxicity.HIDDEN, lambda v: 1 / (1 + np.exp(-v)), []
    for side, order in ((0, range(len(x))), (1, range(len(x) - 1, -1, -1))):
        state, own = np.zeros(h), {}
        for t in order:
            given, rec = x[t] @ p[f"in{side}"] + p[f"bias{side}"], state @ p[f"rec{side}"]
            reset, update = sigmoid(given[:h] + rec[:h]), sigmoid(given[h : 2 * h] + rec[h : 2 * h])
            state = (1 - update) * np.tanh(given[2 * h :] + reset * rec[2 * h :]) + update * state
            own[t] = state
        states.append([own[t] for t in range(len(x))])
    both = np.concatenate(states, axis=1)
    share = np.exp(both @ p["focus"])
    return float(share / share.sum() @ both @ p["out"] + p["out_bias"][0])


def test_network_equals_a_plain_reading_and_its_gradient_is_right():
    rng = np.random.default_rng(5)
    p, x = small_network(rng), rng.normal(size=(40, toxicity.INPUTS)).astype(np.float32)
    start, length = np.array([0, 7, 30]), np.array([toxicity.WINDOW, 5, 10])
    logit, kept = toxicity._forward(p, x, start, length, keep=True)
    assert logit == pytest.approx([read_by_hand(p, x[s : s + n]) for s, n in zip(start, length)], abs=1e-4)
    slope = np.array([1.0, -0.5, 2.0], np.float32)
    g = toxicity._backward(p, kept, slope)
    for name in p:
        at = tuple(rng.integers(0, s) for s in p[name].shape)
        change = []
        for step in (0.01, -0.01):
            moved = {k: v.astype(np.float64) for k, v in p.items()}
            moved[name][at] += step
            change.append(sum(s * read_by_hand(moved, x[a : a + n].astype(np.float64)) for s, a, n in zip(slope, start, length)))
        assert g[name][at] == pytest.approx((change[0] - change[1]) / 0.02, abs=2e-3, rel=1e-2)


@pytest.mark.parametrize("job, label, parts, held, least", [(jobs.quality_scores, "quality", 3, 1, 0.5), (jobs.toxicity_scores, "toxic", 4, 2, 0.3)])
def test_held_out_labels_teach_nothing(spark, tmp_path, job, label, parts, held, least):
    """Turning the labels of the held-out fold round leaves all scores as they are."""
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(f"{'ab'[i % 2]}{k}" for k in rng.integers(0, 9, 30)), "x") for i in range(80)] + [(90, None, "x"), (91, "", "x"), (5, "again", "x"), (None, "no id", "x")]
    out = lambda i: zlib.crc32(str(i).encode()) % parts == held
    got = []
    for turned in (0, 1):
        folder = f"{tmp_path}/{turned}"
        marks = [(i, (i + turned * out(i)) % 2) for i in range(80)] + [(90, None), (None, 1), (7, 1)]
        spark.createDataFrame(docs, "doc_id long, text string, score string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(marks, f"doc_id long, {label} int").write.parquet(f"{folder}/labels.parquet")
        got.append(sorted((tuple(r) for r in job(spark, folder).collect()), key=str))
    assert got[0] == got[1] and len(got[0]) == len(docs)
    for doc_id, held_out, score, predicted in got[0]:
        assert 0 <= score <= 1 and predicted == (score >= least) and (doc_id is None or held_out == out(doc_id))


def lanes_by_hand(text):
    sums, pairs, bits, mask = [0] * 4, 0, [0] * 64, 2**32 - 1
    hashed = lambda data, seed: xxhash.xxh64_intdigest(data, seed)
    for paragraph in text.split("\n"):
        for k in (0, 1):
            h = hashed(paragraph.encode(), hashed(struct.pack("<i", k), 42))
            sums[2 * k] += h & mask
            sums[2 * k + 1] += h >> 32
        words = paragraph.split(" ")
        for a, b in zip_longest(words, words[1:]):
            h = hashed(a.encode(), 42)
            h = h if b is None else hashed(b.encode(), h)
            pairs += 1
            bits = [n + (h >> j & 1) for j, n in enumerate(bits)]
    return [s % 2**32 for s in sums] + [n % 2**24 for n in (pairs, *bits)]


def alike(a, b):
    if a == b:
        return 1.0
    x, y = (np.array([2 * c - v[4] for c in v[5:]], float) for v in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / size, 0, 1)) if size else 0.0


def test_fingerprints_equal_a_plain_version(spark, tmp_path):
    texts = {9: "a b c\nd e  f\n", 8: "", 7: None, 5: "É \U0001f600 x y z " * 30, 4: "a b c\nd e  f\n", 2: "one two three four five six seven"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    text = {i: t or "" for i, t in texts.items()}
    order = sorted(text, reverse=True)
    written = lambda lanes: "".join(f"{v:0{8 if i < 4 else 6}x}" for i, v in enumerate(lanes))
    rows = {r.doc_id: r for r in jobs.document_fingerprints(spark, str(tmp_path)).collect()}
    assert rows.keys() == text.keys()
    for k, i in enumerate(order):
        after, cut = text[order[(k + 1) % len(order)]], len(text[i]) // 3
        edited = text[i][: len(text[i]) - cut] + after[:cut]
        own, changed, following = map(lanes_by_hand, (text[i], edited, after))
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text[i]), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (written(own), written(changed))
        assert (r.near_edited, r.near_next) == (pytest.approx(alike(own, changed)), pytest.approx(alike(own, following)))


def test_fingerprints_of_repeated_and_missing_rows(spark, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, None)]
    for name, some in (("odd", rows), ("none", [])):
        spark.createDataFrame(some, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = jobs.document_fingerprints(spark, f"{tmp_path}/{name}").collect()
        assert len(got) == len(some) and len({r.fingerprint for r in got}) == (2 if some else 0)


def test_labelled_texts_stay_within_rows_and_bytes(spark):
    from authtrail.llm.samples import labelled_texts

    docs = spark.createDataFrame([(k, None if k == 3 else "é" * (k % 5 + 1) * 10) for k in range(40)] + [(7, "x" * 30)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)] + [(None, 1), (31, None)], "doc_id long, quality int")
    take = lambda rows, size: labelled_texts(docs, labels, "quality", None, rows, size)[0].to_pylist()
    whole = take(100, 1 << 20)
    assert len(whole) == 31
    total = sum(len(t.encode()) for t in whole)
    assert take(100, total) == whole
    some = take(100, total - 1)
    assert 0 < len(some) < 31 and sum(len(t.encode()) for t in some) < total
    assert len(take(5, 1 << 20)) in (5, 6)
    assert take(100, 0) in ([], [""]) and take(0, 100) == []
    assert all(t in whole for t in take(100, 500)) and sum(len(t.encode()) for t in take(100, 500)) <= 500
