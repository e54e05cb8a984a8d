"""Approximate aggregates within their bounds; clusters equal a brute-force union-find."""

import math

from pyspark.sql import functions as F

from authtrail.operators import activity as AC
from authtrail.operators import sketches as SK
from authtrail.operators.graph import shared_value_clusters
from authtrail.plans import analytics_jobs
from authtrail.plans.report_jobs import audit_rows


def test_distinct_accounts_within_bounds(spark, sf001):
    logs = audit_rows(spark, sf001)
    approx = SK.approx_distinct_accounts_daily(logs)
    exact = AC.with_account(AC.timed(logs)).groupBy(F.to_date("ts").alias("date"), "category").agg(
        F.count_distinct("account").alias("exact"), F.count(F.lit(1)).alias("rows_exact")
    )
    j = approx.join(exact, ["date", "category"], "full").collect()
    assert j
    for r in j:
        assert r.rows == r.rows_exact
        if r.exact < 40:
            assert abs(r.approx_accounts - r.exact) <= 2
        else:
            assert abs(r.approx_accounts - r.exact) <= 0.05 * r.exact


def test_latency_quantiles_rank_bounds(spark, sf001):
    logs = audit_rows(spark, sf001, where=F.col("category").isin("VERIFICATION", "PASSWORD_RESET"))
    q = AC.approx_verification_latency_quantiles(logs).collect()
    lat = AC.success_latencies(logs).groupBy("category", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.sort_array(F.collect_list("latency")).alias("v")
    )
    exact = {(r.category, r.month): r.v for r in lat.collect()}
    for r in q:
        values = exact[(r.category, r.month)]
        n = len(values)
        assert n == r.n
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= tol


def test_clusters_match_union_find(spark, sf001):
    got = {r.account: (r.cluster_id, r.cluster_size) for r in analytics_jobs.shared_ip_account_clusters(spark, sf001).collect()}
    cond = (F.col("category") == "REGISTRATION") & (F.col("action") == "ATTEMPT") & F.col("ip_address").isNotNull()
    pairs = AC.with_account(audit_rows(spark, sf001, where=cond)).select("account", "ip_address").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        a, b = find("a:" + p.account), find("i:" + p.ip_address)
        if a != b:
            parent[a] = b
    groups = {}
    for p in pairs:
        groups.setdefault(find("a:" + p.account), set()).add(p.account)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    assert got == want


def test_clusters_on_made_up_chain(spark):
    rows = [("a", "ip1"), ("b", "ip1"), ("b", "ip2"), ("c", "ip2"), ("d", "ip3"), ("e", "ip4"), ("e", "ip4")]
    pairs = spark.createDataFrame(rows, "account string, value string")
    got = {r.account: (r.cluster_id, r.cluster_size) for r in shared_value_clusters(pairs, 2).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


def test_clusters_long_chain_converge(spark):
    # Made-up chain: account i shares address i with account i+1.
    n = 25
    rows = [(f"acct{i:03d}", f"ip{i}") for i in range(n)] + [(f"acct{i + 1:03d}", f"ip{i}") for i in range(n)]
    pairs = spark.createDataFrame(rows, "account string, value string")
    got = {r.account: (r.cluster_id, r.cluster_size) for r in shared_value_clusters(pairs, 2).collect()}
    assert got == {f"acct{i:03d}": ("acct000", n + 1) for i in range(n + 1)}
