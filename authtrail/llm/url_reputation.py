"""URL filters: explicit rules, and host reputation by empirical Bayes.

Pages with a known outcome (good or bad) make counts per host.  A host's share
of good pages is drawn towards that of its registered domain, the domain's
towards its public suffix, and the suffix's towards all pages.  How strongly is
learned from the spread between groups at each level (beta-binomial priors).  A
host is blocked when even the upper bound of its posterior is low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.llm.stored import Stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Public suffixes of two labels; all others are taken to have one.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")
# A prior weighs at most this many pages: no host is condemned by its
# neighbours alone.
MOST_PRIOR = 10.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or when there is no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    A rule is ``host/path`` with the verdict ``allow`` or ``block``.  It fits its
    host and all subdomains where the path starts with its own.
    """
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        own = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        fits = F.when(own, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def has_text(html: Column, least: int = 500) -> Column:
    """1 for a page with at least ``least`` characters of text outside its tags, scripts and styles, else 0."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|\s+", "")
    return F.coalesce((F.length(shown) >= least).cast("int"), F.lit(0))


def _levels(host: Column, two_label: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host; an address is its own domain."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    two = F.substring_index(name, ".", -2)
    listed = two.isin(*two_label)
    domain = F.when(name.rlike(r"^[\d.]+$|^\["), name).when(listed, F.substring_index(name, ".", -3)).otherwise(two)
    return domain, F.when(listed, two).otherwise(F.substring_index(name, ".", -1))


def _strengths(hosts: DataFrame) -> tuple[float, dict[str, float]]:
    """Share of good pages overall, and each level's prior strength in pages.

    The sum of squares between groups splits over the levels like in an analysis
    of variance; what exceeds binomial noise is the spread that a prior describes.
    """
    seen = hosts.filter("pages > 0")
    rows = {}
    for level in ("host", "domain", "suffix"):
        groups = seen.groupBy(level).agg(F.sum("pages").alias("n"), F.sum("good").alias("k"))
        rows[level] = groups.agg(
            F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum(F.col("k") * F.col("k") / F.col("n")).alias("squares"), F.sum(F.col("n") * F.col("n").cast("double")).alias("sizes")
        ).first()
    total, good = rows["host"]["n"] or 0, rows["host"]["k"] or 0
    share = (good + 1) / (total + 2)
    strength, above = {}, (1, good * good / total if total else 0.0)
    for level in ("suffix", "domain", "host"):
        row = rows[level]
        squares, groups = row["squares"] or 0.0, row["groups"]
        noise = (good - squares) / max(1, total - groups)
        spread = (squares - above[1] - (groups - above[0]) * noise) / max(1.0, total - (row["sizes"] or 0) / max(1, total))
        strength[level] = min(MOST_PRIOR, max(1.0, share * (1 - share) / max(spread, 1e-9) - 1))
        above = (groups, squares)
    return share, strength


def host_reputation(outcomes: DataFrame, bound_width: float = 2.0, two_label: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Posterior share of good pages of every host.

    ``outcomes`` has host and good (1, 0, or null where unknown).  Returns host,
    pages, good, reputation (posterior mean), and lower and upper, which lie
    ``bound_width`` posterior standard deviations away.  A host without outcomes
    has what its domain and suffix suggest.  ``two_label`` lists the public
    suffixes of two labels.
    """
    domain, suffix = _levels(F.col("host"), two_label)
    counts = outcomes.filter("host IS NOT NULL").groupBy("host").agg(F.count("good").alias("pages"), F.coalesce(F.sum("good"), F.lit(0)).cast("long").alias("good"))
    hosts = Stored(outcomes.sparkSession, "host-reputation").put("hosts", counts.select("host", domain.alias("domain"), suffix.alias("suffix"), "pages", "good"))
    share, strength = _strengths(hosts)

    def drawn(level: str, good: Column, pages: Column, towards: Column) -> Column:
        return (good + strength[level] * towards) / (pages + strength[level])

    domains = hosts.groupBy("suffix", "domain").agg(F.sum("pages").alias("domain_pages"), F.sum("good").alias("domain_good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_pages").alias("suffix_pages"), F.sum("domain_good").alias("suffix_good"))
    # A group's prior comes from the other members of the group above it.
    domains = domains.join(suffixes, "suffix").select(
        "domain", "suffix", "domain_pages", "domain_good",
        drawn("suffix", F.col("suffix_good") - F.col("domain_good"), F.col("suffix_pages") - F.col("domain_pages"), F.lit(share)).alias("above"),
    )
    prior = drawn("domain", F.col("domain_good") - F.col("good"), F.col("domain_pages") - F.col("pages"), F.col("above"))
    rows = hosts.join(domains, ["domain", "suffix"]).withColumn("mean", drawn("host", F.col("good"), F.col("pages"), prior))
    spread = bound_width * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + strength["host"] + 1))
    return rows.select("host", "pages", "good", F.col("mean").alias("reputation"), (F.col("mean") - spread).alias("lower"), (F.col("mean") + spread).alias("upper"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], good: Column | None = None, least: float = 0.5) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    Pages that a rule fits take its verdict.  All others are judged by their host,
    and blocked where the upper bound of its share of good pages is below
    ``least``.  ``good`` is the outcome of a page: 1, 0, or null where unknown; by
    default, whether its ``html`` holds text.  Pages without a host are judged
    like a host of their own.  Repeated rows give repeated results.
    """
    host, path = url_parts(F.col("url"))
    good = has_text(F.col("html")) if good is None else good
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), good.alias("good"))
    reputation = host_reputation(rows.select("host", "good")).select("host", "reputation", "upper")
    rows = rows.drop("good").withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("upper") < least, "block").otherwise("allow")
    return rows.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"), "reputation"
    )
