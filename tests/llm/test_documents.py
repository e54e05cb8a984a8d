"""Text operators against brute force on small made-up corpora with odd rows."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from authtrail.llm import byte_bpe, fingerprints, jobs, katz, near_duplicates, neighbours, packing, quality, toxicity

SCHEMA = "doc_id long, text string, _score string, length string"


def words(rng, n, size=400):
    return " ".join(f"w{rng.zipf(1.3) % size}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: copies, near copies, null, empty, white space only, short, repeated and long ones."""
    rng = np.random.default_rng(5)
    texts = [words(rng, int(n)) for n in rng.integers(1, 120, 60)]
    base = words(rng, 100, 5000).split(" ")
    for k in range(40):
        copy = list(base)
        for place in rng.integers(0, 100, k % 7):
            copy[place] = f"changed{k}"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "One", "one two", "ONE\ttwo", texts[3], texts[3], "\u00e9\u00a0 \U0001f600 <|endoftext|>x  \n", words(rng, 30_000), "a" * 5000]
    return {i: t for i, t in enumerate(texts, 100)}


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in corpus.items()], SCHEMA).repartition(5)


def tokens(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_near_duplicates_equal_all_pairs(docs, corpus):
    sets = {}
    for i, t in corpus.items():
        w = tokens(t)
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} if len(w) >= 4 else ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 4, 80).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_of_groups_larger_than_a_block(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "CHUNK_ROWS", 7)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_empty_and_repeated_rows(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack_pieces(packing.tokenized_pieces(none, byte_bpe.read_ranks())).count() == 0
    assert neighbours.with_next_text(none).count() == 0
    assert katz.score_texts(none, katz.train_katz(none)).count() == 0
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(twice).collect()]
    assert sorted(rows, key=str) == [(1, 1, True), (1, 1, True), (None, None, True), (None, None, True)]


def test_pipeline_drops_copies_whatever_their_ids(spark):
    """Made-up rows: copies under one id, without an id, and an id that has both a copy and a text of its own."""
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(1, a), (1, a), (None, a), (2, a), (2, b), (None, c), (None, c), (5, d), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(1, a), (2, b), (None, c), (3, d)]


def test_pipeline_stages_keep_all_columns_of_odd_documents(spark, tmp_path):
    """Made-up rows with nulls, an empty text and columns named like the stages' own."""
    rows = [(1, "good words " * 20, "a", 5), (2, None, "b", None), (None, "", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _score string, _row_key int")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates):
        assert {tuple(r) for r in stage(spark, docs, str(tmp_path)).collect()} <= set(rows)
        assert stage(spark, docs.limit(0), str(tmp_path)).schema == docs.schema
    assert {tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()} == set(rows)
    assert corpus_pipeline.pack(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("order, sent", [(2, 4), (2, 1 << 17), (3, 4), (4, 1 << 17)])
def test_katz_equals_a_recursive_model(docs, corpus, order, sent):
    texts = {i: [1, *tokens(t), 0] for i, t in corpus.items()}
    count = Counter(w for t in texts.values() for w in t[1:])
    seen = lambda c: [sum(v == r for v in c.values()) for r in range(1, 7)]
    f, total = katz.good_turing(seen(count)), sum(count.values())
    less = lambda c, factors: c * factors[c - 1] if c <= 5 else c
    kept = sum(less(c, f) for c in count.values())
    p = {w: less(c, f) / total for w, c in count.items()} | {None: 1 - kept / total}
    given, weight, n_runs = defaultdict(dict), {}, 0

    def chance(h, w):
        return p[w] if not h else given[h][w] if h in given and w in given[h] else weight.get(h, 1) * chance(h[1:], w)

    for n in range(2, order + 1):
        runs, follows = Counter(tuple(t[k : k + n]) for t in texts.values() for k in range(len(t) - n + 1)), Counter()
        g, n_runs = katz.good_turing(seen(runs)), n_runs + len(runs)
        for r, c in runs.items():
            follows[r[:-1]] += c
        for r, c in runs.items():
            given[r[:-1]][r[-1]] = less(c, g) / (follows[r[:-1]] + 0.5)
        for h in follows:
            weight[h] = (1 - sum(given[h].values())) / (1 - sum(chance(h[1:], w) for w in given[h]))
        for h in list(follows)[:: 1 if n == 2 else 50]:
            assert sum(chance(h, w) for w in p) == pytest.approx(1)
    model = katz.train_katz(docs, order)
    assert model.runs.count() == n_runs
    for r in katz.score_texts(docs, model, sent, sent).collect():
        t = texts[r.doc_id]
        score = sum(math.log10(chance(tuple(t[max(0, k - order + 1) : k]), t[k])) for k in range(1, len(t)))
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t[1:])
        assert (r.n_tokens, r.n_known) == (len(t) - 1, len(t) - 1) and r.score == pytest.approx(score) and r.base_score == pytest.approx(base)


def test_katz_keeps_less_than_its_texts(spark):
    """Made-up texts of frequent words in random order, so that nearly all runs of three words are different."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"word{w}" for w in rng.integers(0, 3000, 2000)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    stored = lambda: sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir"), "katz").rglob("*") if f.is_file())
    before = stored()
    assert katz.score_texts(docs, katz.train_katz(docs.filter("doc_id % 10 > 0"))).count() == len(texts)
    assert stored() - before < sum(map(len, texts))


def test_katz_scores_the_texts_of_its_model(docs):
    """Made-up rows without id or text are scored with the others."""
    docs = docs.unionByName(docs.sparkSession.createDataFrame([(None, "a b"), (3, None)], "doc_id long, text string"), allowMissingColumns=True)
    learn = F.col("doc_id") % 10 > 2
    apart = katz.score_texts(docs, katz.train_katz(docs.filter(learn)), 1 << 12, 1 << 12).collect()
    model = katz.train_katz(docs, learn=learn)
    together = katz.score_texts(None, model, slice_runs=1 << 12).collect()
    assert model.train_tokens == sum(r.n_tokens for r in together if r.doc_id and r.doc_id % 10 > 2)
    assert len(together) == len(apart) == docs.count()
    for a, b in zip(*(sorted(map(tuple, rows), key=str) for rows in (apart, together)), strict=True):
        assert a == pytest.approx(b)


def test_texts_to_learn_from_and_score_are_stored_once(spark, tmp_path, monkeypatch):
    """Made-up texts of frequent words in random order."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"word{w}" for w in rng.integers(0, 3000, 2000)) for _ in range(40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    stored = lambda: sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir"), "katz").rglob("*.parquet"))
    before, put, kept = stored(), katz.Stored.put, []

    def measured(*args):
        table = put(*args)
        kept.append(stored() - before)
        return table

    monkeypatch.setattr(katz.Stored, "put", measured)
    assert jobs.language_model_scores(spark, str(tmp_path)).count() == len(texts)
    assert max(kept) < 1.6 * kept[0]


def test_byte_bpe_equals_the_library_and_round_trips(docs, corpus):
    ranks = byte_bpe.read_ranks()
    plain = byte_bpe.Codec(ranks).encoding
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        text = corpus[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_windows_grow_until_tokens_are_stable(monkeypatch):
    codec = byte_bpe.Codec(byte_bpe.read_ranks())
    rng = np.random.default_rng(2)
    parts = ["a", "the", " ", "  ", "\n", "\u00e9", "\u00a0", "\u2003", "\u6f22", "!", "1", "'s", "\x1c", "\U0001f600"]
    monkeypatch.setattr(byte_bpe, "WINDOW", 2)
    for leaf in (4, 16):
        monkeypatch.setattr(byte_bpe, "LEAF", leaf)
        for _ in range(400):
            text = "".join(rng.choice(parts, rng.integers(0, 90)))
            assert codec.encode(text).tolist() == codec.encoding.encode_ordinary(text)


def test_packing_places_every_token_once(docs, corpus):
    import os

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_pieces(packing.tokenized_pieces(docs, byte_bpe.read_ranks())).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        texts[r.doc_id][r.piece] = (r.start, np.frombuffer(r.ids, "<u4").tolist())
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in corpus.items():
        ids = [x for k in sorted(texts[i]) for x in texts[i][k][1]]
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert len(texts[i]) == -(-len(ids) // 2048)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1 + -(-sum(r.length for r in rows) // 2048) * 1.1


def test_fingerprints_ignore_order_and_take_edits(spark):
    texts = ["a b c\nd e f\ng h", "g h\na b c\nd e f", "a b c\nd e f", "g h", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    lanes = {r.k: r.lanes for r in fingerprints.fingerprint(df, ["k"]).collect()}
    assert lanes[0] == lanes[1] != lanes[2] and lanes[4] == lanes[5]
    pair = spark.createDataFrame([(lanes[0], lanes[2], lanes[3])], "a array<long>, b array<long>, c array<long>")
    r = pair.select(fingerprints.insert("b", "c"), fingerprints.delete("a", "c"), fingerprints.likeness(pair.a, pair.a), fingerprints.likeness(pair.a, pair.b)).first()
    assert r[0] == lanes[0] and r[1] == lanes[2] and r[2] == 1.0 and 0 < r[3] < 1


def test_next_text_follows_descending_ids(docs, corpus):
    ids = sorted(corpus, reverse=True)
    got = {r.doc_id: r.next_text for r in neighbours.with_next_text(docs).collect()}
    assert got == {i: corpus[ids[(k + 1) % len(ids)]] or "" for k, i in enumerate(ids)}


def test_classifiers_on_held_out_texts():
    """Made-up labels: insults make a text toxic, marks after words make it bad."""
    rng = np.random.default_rng(9)
    toxic, good = rng.random(1200) < 0.3, rng.random(1200) < 0.7
    texts = []
    for t, g in zip(toxic, good):
        own = words(rng, int(rng.integers(20, 200)), 3000).split(" ")
        if t:
            own[rng.integers(0, len(own))] = rng.choice(["idiot", "moron", "stupid"])
        texts.append(" ".join(own) if g else " ".join(w + "$$$" for w in own))
    all_ = pa.array(texts, pa.large_string())
    bad_taste = toxicity.train_toxicity(all_[:800], toxic[:800].astype(float))
    assert ((toxicity.score_texts(bad_taste, all_[800:]) >= 0.3) == toxic[800:]).mean() > 0.95
    taste = quality.train_quality(all_[:800], good[:800].astype(float))
    assert ((quality.score_texts(taste, all_[800:]) >= 0.5) == good[800:]).mean() > 0.98
    for model, score in ((bad_taste, toxicity.score_texts), (taste, quality.score_texts)):
        odd = score(model, pa.array(["", " ", "x" * 100_000], pa.large_string()))
        assert ((odd >= 0) & (odd <= 1)).all()
    nothing = pa.array([], pa.large_string())
    assert toxicity.score_texts(toxicity.train_toxicity(nothing, np.array([])), all_[:2]).tolist() == [0.5, 0.5]
    assert quality.score_texts(quality.train_quality(nothing, np.array([])), all_[:2]).tolist() == [0.5, 0.5]


def test_toxicity_learns_from_the_worst_of_all_windows():
    """Made-up texts: a word common in toxic ones fills eight windows, what makes them toxic stands in the last."""
    rng = np.random.default_rng(3)
    toxic, texts = rng.random(1900) < 0.5, []
    for t in toxic:
        own = [f"w{k}" for k in rng.integers(0, 300, 240)]
        if t or rng.random() < 0.5:
            own[10:200:24] = ["loud"] * 8
        if t:
            own[216:232] = ["mild"] * 16
        elif rng.random() < 0.8:
            own[220] = "mild"
        texts.append(" ".join(own))
    all_ = pa.array(texts, pa.large_string())
    model = toxicity.train_toxicity(all_[:1500], toxic[:1500].astype(float))
    assert ((toxicity.score_texts(model, all_[1500:]) >= 0.5) == toxic[1500:]).mean() > 0.95


def test_only_texts_to_compare_are_kept(docs, corpus):
    some = [i for i, t in sorted(corpus.items()) if t][:3]
    kept = near_duplicates._texts_of(docs, docs.filter(docs.doc_id.isin(some)).select("doc_id"))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: corpus[i] for i in some}
