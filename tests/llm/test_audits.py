"""Source divergence, token alignment and secret scan against plain versions, on made-up rows with odd ones among them."""

import hashlib
import os
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from authtrail.llm import alignment, byte_bpe, divergence, jobs, secret_scan


def audit_by_hand(rows, least_docs=10):
    count, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
        count[lang, source].update(words)
        in_docs[lang].update(set(words))
        sources[lang].add(source)
    out = set()
    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, names in sources.items():
        kept = [w for w, n in in_docs[lang].items() if n >= least_docs]
        share = {}
        for group in [*names, None]:
            own = sum((count[lang, s] for s in names), Counter()) if group is None else count[lang, group]
            total = sum(own[w] for w in kept)
            share[group] = {w: 1 + 10**9 * (own[w] + 2) // (total + 2 * len(kept)) for w in kept}
        for a in names:
            pairs = [(-sum(f(share[a][w], share[b][w]) for w in kept), b.encode(), b) for b in names if b != a]
            typical = [(-f(share[a][w], share[None][w]), w.encode(), w) for w in kept if count[lang, a][w] and share[a][w] > share[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:10])):
                out |= {(lang, a, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("cells, held", [(1 << 22, 1 << 18), (60, 20)])
def test_divergence_equals_sums_over_all_terms(spark, monkeypatch, cells, held):
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rng = np.random.default_rng(4)
    word = lambda: f"{'Wxéz'[rng.integers(4)]}{'abcdefgh'[min(7, rng.zipf(1.5) - 1)] * rng.integers(1, 4)}"
    rows = [(" ,1".join(word() for _ in range(rng.integers(0, 60))), "de" if k % 3 else "fr", f"s{min(6, rng.zipf(1.4))}") for k in range(300)]
    rows += [(None, None, None), ("", "de", "empty"), ("x", None, "s1"), ("É \u0080a", "es", ""), *[("A-a", "de", "Sé")] * 12]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(4)
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == audit_by_hand(rows)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_slices_keep_terms_whole(monkeypatch):
    text = "abc de  ééf,g".encode()
    for size in range(1, 20):
        monkeypatch.setattr(divergence, "SLICE", size)
        assert sum(divergence.terms(text), []) == re.findall(rb"[a-z\x80-\xff]+", text)


def test_merge_pieces_find_all_common_ends():
    rng = np.random.default_rng(8)
    for _ in range(200):
        a, b = (np.flatnonzero(rng.random(60) < rng.random()) for _ in range(2))
        for work in (1, 3, 16):
            in_a, in_b = alignment.common_ends(a, b, work)
            assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()
            assert all(0 <= e - s + t - r <= work for s, e, r, t in alignment.merge_pieces(a, b, work))


def align_by_hand(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    size = {rank: len(token) for rank, token in byte_bpe.Codec(byte_bpe.read_ranks()).token_bytes.items()}
    rows = {}
    for key, text in texts.items():
        text = text or ""
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        raw = [(i, bytes([int(p[1:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in pieces]
        groups = []
        if text and b"".join(p for _, p in raw) == (" " + text).encode():
            ends_a, ends_b, at = {}, {}, 0
            for i in a.encode(" " + text, add_special_tokens=False).ids:
                at += size[i]
                ends_a[at] = i
            at = 0
            for i, p in raw:
                at += len(p)
                ends_b[at] = i
            last = 0
            for end in sorted(ends_a.keys() & ends_b.keys()):
                groups.append([[i for e, i in ends.items() if last < e <= end] for ends in (ends_a, ends_b)])
                last = end
        rows[key] = groups
    links = {k: Counter((x, y) for g in groups for x in g[0] for y in g[1]) for k, groups in rows.items()}
    count = Counter(p for own in links.values() for p in own)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = {}
    for k, groups in rows.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[k] = (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), written, sum(links[k].values()),
            sum(n for p, n in links[k].items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in links[k].items()),
        )
    return out


@pytest.mark.parametrize("sent, links", [(1 << 20, 1 << 21), (20, 50)])
def test_alignment_equals_a_plain_version(spark, monkeypatch, sent, links):
    monkeypatch.setattr(alignment, "LINKS", links)
    rng = np.random.default_rng(6)
    parts = ["the ", "unbelievable", "Straße ", "  ", "\n", "1234 ", "漢字", "\U0001f600", "<s>", "<|endoftext|>", "aaaa", ", ", "qzx"]
    texts = {i: "".join(rng.choice(parts, rng.integers(1, 80))) for i in range(60)}
    texts |= {100: None, 101: "", 102: " ", 103: "▁", 104: "a\x00b", 105: "a" * 9000, 106: texts[1], 107: "é́", 108: "the " * 20_000, 109: "<unk>"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, links int").repartition(3)
    model, width = alignment.read_model()
    aligned = alignment.align_documents(docs, byte_bpe.read_ranks(), model)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in alignment.rate_links(aligned, width, sent).collect()}
    assert got == align_by_hand(texts)
    assert alignment.rate_links(aligned.limit(0), width).count() == 0


def test_secrets_are_found_and_harmless_strings_left(spark):
    """All credentials and digests here are made up for the test."""
    rng = np.random.default_rng(1)
    random = lambda n: "".join(rng.choice(list(string.ascii_letters + string.digits), n))
    sha, key = hashlib.sha256(b"x").hexdigest().upper(), random(40)
    texts = [
        'x PassWord = "abcdefghijkl" y', "token=short secret: password = abcdefghijklmnop", "AKIA" + "A1" * 7 + " AKIA" + "A" * 13,
        "0123456789abcdef 0123456789abcde", f"é\U0001f600 {key}.", f"{sha} 123e4567-e89b-12d3-a456-426614174000".replace("12d3", "12D3"),
        "a_very_long_identifier_name internationalization_of_everything 4111-1111-1111-1111-1111", None, "", "ſecret=abcdefghijkl", "=" * 100_000 + " " * 100_000,
    ]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, spans int").repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs, byte_bpe.read_ranks()).collect()}
    assert got == {
        0: [("assign", 2, 26)], 1: [], 2: [("access", 0, 18)], 3: [("hex", 0, 16)], 4: [("random", 3, 43)],
        5: [], 6: [], 7: [], 8: [], 9: [], 10: [],
    }
    assert secret_scan.find_secrets(docs.limit(0), byte_bpe.read_ranks()).count() == 0


def test_nearly_all_random_strings_are_found_and_no_words():
    """Made-up keys of several alphabets; words are every run of letters in the vocabulary joined by twos and threes."""
    rng = np.random.default_rng(2)
    encoding = byte_bpe.Codec(byte_bpe.read_ranks()).encoding
    for letters in (string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits):
        found = [len(secret_scan.scan("".join(rng.choice(list(letters), 32)), encoding, 1.75)) for _ in range(500)]
        assert np.mean(found) > 0.95
    words = [t.decode() for t in (encoding.decode_single_token_bytes(i) for i in range(5000, 20000)) if re.fullmatch(rb" [a-z]{5,}", t)]
    joined = ["_".join(w.strip() for w in rng.choice(words, 4)) for _ in range(2000)]
    assert not any(secret_scan.scan(text, encoding, 1.75) for text in joined)


def test_digests_of_secret_spans_leave_out_random_strings(spark, tmp_path):
    """Made-up credentials."""
    text = "api-key apikey:abcdefabcdefabcdefab qZ7xK9vB2nM4wR8tY6uP3sD5"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = jobs.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(one)[1:] == (1, 0, 1, sha("assign:8:35,hex:15:35"), "assign:8:35,hex:15:35,random:36:60")
    assert tuple(two)[1:] == (0, 0, 0, sha(""), "")
