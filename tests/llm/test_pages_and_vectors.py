"""Page and vector operators on small made-up tables with odd rows."""

import hashlib
import uuid

import numpy as np
import pytest

from authtrail.llm.embedding_duplicates import near_duplicate_vectors
from authtrail.llm.url_reputation import host_reputation, judge_pages
from authtrail.llm.warc import archive_records, read_archives, write_archives

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"))


def test_archives_reject_records_inside_payloads(spark):
    """Payloads that hold whole archives, read in splits far smaller than a record."""
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = {1: None, 2: "", 3: "short", 4: "short", 5: "x" * 1500, 6: "x" * 1500, 7: inner * 40, 8: "\u00e9" * 600 + inner, 9: inner, 10: "WARC/1.0\r\n", 11: "x" * 1500, 12: "\r\n\r\n"}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", h) for i, h in html.items()], "page_id long, url string, html string")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/archives-{uuid.uuid4().hex}"
    write_archives(archive_records(pages.coalesce(2)), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = {r.page_id: r for r in read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert set(got) == set(html)
    for i, h in html.items():
        body, r = (h or "").encode(), got[i]
        revisit = i in (5, 6)
        assert (r.record_type, r.refers_to) == (("revisit", 11) if revisit else ("response", None))
        assert (r.length, r.digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert bytes(r.payload) == (b"" if revisit else body)
    assert read_archives(spark, path).columns == ["page_id", "record_type", "refers_to", "url", "digest", "length", "payload"]


def test_archives_of_odd_pages(spark):
    """No pages at all; null and repeated ids; other columns with names that the reader uses."""
    page = "x" * 1200
    rows = [(1, None, page, "a"), (1, "u", page, "b"), (None, "u", page, "c"), (None, "u", None, "d"), (2, "u", "short", "e")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    for some, want in ((pages, [(None, 0, "response", None), (None, 1200, "revisit", 1), (1, 1200, "response", None), (1, 1200, "response", None), (2, 5, "response", None)]), (pages.limit(0), [])):
        path = f"{spark.conf.get('spark.checkpoint.dir')}/archives-{uuid.uuid4().hex}"
        write_archives(archive_records(some), path)
        got = [(r.page_id, r.length, r.record_type, r.refers_to) for r in read_archives(spark, path).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_a_record_cut_short_ends_its_file(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    body = "abc" * 50
    (tmp_path / "cut.warc").write_bytes("".join(record.format(i, 150, body) for i in range(5)).encode()[:-20])
    (tmp_path / "wrong.warc").write_bytes("".join(record.format(i, 150 if i < 7 else 100, body) for i in range(6, 10)).encode())
    for size in ("100", "1000000"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = {r.page_id: bytes(r.payload) for r in read_archives(spark, str(tmp_path)).collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert got == {i: body.encode() for i in (0, 1, 2, 3, 6)} | {7: body.encode()[:100]}


def test_longest_rule_decides_and_reputation_fills_in(spark):
    urls = ["http://WWW.Example.com/en/x?y", "https://a.example.com/en/", "http://b.com", "http://b.com/", "http://notexample.com/en/", None, "no scheme", "x://h?q://z/p"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id int, url string, html string, host string")
    got = [(r.host, r.path, r.rule) for r in judge_pages(pages, RULES).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/x", "www.example.com/en/"), ("a.example.com", "/en/", "example.com/en/"), ("b.com", "", None), ("b.com", "/", "com/"),
        ("notexample.com", "/en/", "com/"), ("", "", None), ("", "", None), ("h", "", None),
    ]
    assert judge_pages(pages.limit(0), RULES).count() == 0


def test_reputation_shrinks_towards_the_domain(spark):
    rows = [("a.bad.org", 0)] * 40 + [("b.bad.org", 0)] * 40 + [("c.bad.org", None)] + [("a.good.org", 1)] * 80 + [("c.good.org", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["a.bad.org"].upper < 0.5 < got["a.good.org"].lower
    assert got["c.bad.org"].reputation < got["c.good.org"].reputation
    assert got["c.bad.org"].upper > got["a.bad.org"].upper


def reputation_by_hand(outcomes):
    """Posterior means from the outcomes of each host, by the definitions."""
    share = lambda rows: (sum(rows), len(rows))
    domain, suffix = lambda h: h.split(".", 1)[1], lambda h: h.rsplit(".", 1)[1]
    groups = lambda key: {g: [x for h, own in outcomes.items() if key(h) == g for x in own] for g in map(key, outcomes)}
    levels = {"suffix": groups(suffix), "domain": groups(domain), "host": groups(lambda h: h)}
    every = [x for own in outcomes.values() for x in own]
    good, total = share(every)
    overall, strength, above = (good + 1) / (total + 2), {}, (1, good**2 / total)
    for level, members in levels.items():
        known = [share(rows) for rows in members.values() if rows]
        squares, sizes = sum(k * k / n for k, n in known), sum(n * n for _, n in known)
        noise = (good - squares) / max(1, total - len(known))
        spread = (squares - above[1] - (len(known) - above[0]) * noise) / max(1, total - sizes / total)
        strength[level] = min(10, max(1, overall * (1 - overall) / max(spread, 1e-9) - 1))
        above = (len(known), squares)
    drawn = lambda level, k, n, towards: (k + strength[level] * towards) / (n + strength[level])
    means = {}
    for host, own in outcomes.items():
        (k, n), (dk, dn), (sk, sn) = share(own), share(levels["domain"][domain(host)]), share(levels["suffix"][suffix(host)])
        means[host] = drawn("host", k, n, drawn("domain", dk - k, dn - n, drawn("suffix", sk - dk, sn - dn, overall)))
    return means


def test_reputation_equals_a_plain_version(spark):
    rng = np.random.default_rng(7)
    outcomes = {f"{h}.d{d}.{s}": (rng.random(rng.integers(0, 30)) < rng.beta(2, 1)).astype(int).tolist() for s in ("org", "net") for d in range(4) for h in "abc"}
    rows = [(h, x) for h, own in outcomes.items() for x in own or [None]]
    got = {r.host: r.reputation for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got == {h: pytest.approx(p) for h, p in reputation_by_hand(outcomes).items()}


def test_hosts_of_one_suffix_are_judged_by_their_own_pages(spark):
    full, bare = f"<p>{'word ' * 200}</p>", f"<script>{'x' * 3000}</script><p>gone</p>"
    rows = [(f"http://good.{s}/{k}", full) for s in ("org", "net") for k in range(30)] + [(f"http://bad.{s}/{k}", (bare, None, "")[k % 3]) for s in ("org", "net") for k in range(30)]
    pages = spark.createDataFrame(rows, "url string, html string").selectExpr("monotonically_increasing_id() AS page_id", "*")
    assert {(r.host, r.verdict) for r in judge_pages(pages, RULES).collect()} == {(f"{h}.{s}", v) for h, v in (("good", "allow"), ("bad", "block")) for s in ("org", "net")}


def test_vectors_of_different_lengths_and_recall_at_the_bound(spark):
    """Pairs at cosine 0.951 in 20, 24 and 64 dimensions, all in one table, are found; only they are linked."""
    rng, rows = np.random.default_rng(11), []
    for size in (20, 24, 64):
        for _ in range(500):
            a, b = rng.normal(size=(2, size))
            a /= np.linalg.norm(a)
            b -= b @ a * a
            b = 0.951 * a + np.sqrt(1 - 0.951**2) * b / np.linalg.norm(b)
            rows += [(len(rows), a.tolist()), (len(rows) + 1, (3 * b).tolist())]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert np.mean([r.n_links == 1 and r.component_id == r.vec_id // 2 * 2 for r in found]) > 0.97


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 24))
    rows = [(i, [float(v) for v in centres[i % 20] + rng.normal(size=24) * (i % 3) * 0.12]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(5)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(400 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, chunk string")
    fine = [(i, v) for i, v in rows if i < 400]
    unit = np.array([v for _, v in fine])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    ids, label = np.array([i for i, _ in fine]), np.array([i for i, _ in fine])
    for _ in range(50):
        label = np.where(linked, label[None, :], 10**9).min(axis=1)
    expected = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)} | {400 + i: (0, 400 + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df).collect()} == expected
    assert near_duplicate_vectors(df.limit(0)).count() == 0
