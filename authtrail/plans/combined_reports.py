"""Whole reports computed in one pass over the log.

Each report's sections are produced by exploding every row into the section
keys it contributes to, followed by a single aggregation: the log is scanned
once and the shuffle carries only partial counts.  Sections derived from
others (rates, means, busy days) are generated from the aggregated rows in
the same plan, without a union that would rescan the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions import age_band
from authtrail.operators.reports import recent_predicate, reset_per_user, reset_summary, utc_date_text, verify_latency, verify_summary


def _key(section: str, group_key=None, action=None):
    gk = F.lit(None).cast("string") if group_key is None else group_key.cast("string")
    ac = F.lit(None).cast("string") if action is None else action.cast("string")
    return F.struct(F.lit(section).alias("section"), gk.alias("group_key"), ac.alias("action"))


def _section_counts(logs: DataFrame, keys: list, sums: dict, weight: Column, always: Column | None = None) -> DataFrame:
    """Explode rows into section keys and aggregate count and named sums per key; a row counts ``weight`` times.

    The key ``always`` has a row, of zeros, even when the log has none.
    """
    exploded = logs.select(F.explode(F.array(*keys)).alias("k"), weight.alias("rows"), *[(c * weight).alias(n) for n, c in sums.items()]).filter(
        F.col("k").isNotNull()
    )
    if always is not None:
        zeros = logs.sparkSession.range(1).select(always.alias("k"), *[F.lit(0).alias(n) for n in ("rows", *sums)])
        exploded = exploded.union(zeros)
    return exploded.groupBy(
        F.col("k.section").alias("section"), F.col("k.group_key").alias("group_key"), F.col("k.action").alias("action")
    ).agg(F.sum("rows").alias("n"), *[F.sum(n).alias(n) for n in sums])


def _out(section, group_key, action, n, value):
    return F.struct(
        F.lit(section).alias("section") if isinstance(section, str) else section.alias("section"),
        group_key.cast("string").alias("group_key"),
        action.cast("string").alias("action"),
        n.cast("long").alias("n"),
        value.cast("double").alias("value"),
    )


def registration_report(logs: DataFrame, as_of, days: int = 30, weight: Column | None = None) -> DataFrame:
    """All sections of the registration report as (section, group_key, action, n, value).

    Sections: attempts, registered, success_rate_pct, flow, daily,
    attempt_status, age_group, avg_age, weekday.  Reads every category.  A row
    that stands for several equal ones names their number in ``weight``.
    """
    weight = F.lit(1) if weight is None else weight
    is_attempt = F.col("action") == "ATTEMPT"
    is_reg = F.col("action") == "REGISTERED"
    with_age = is_reg & F.col("age").isNotNull()
    keys = [
        _key("summary"),
        _key("flow", None, F.col("action")),
        F.when(recent_predicate(as_of, days), _key("daily", utc_date_text("ts"), F.col("action"))),
        F.when(is_attempt, _key("attempt_status", F.col("status"))),
        F.when(with_age, _key("age_group", age_band("age"))),
        _key("weekday", F.dayofweek("ts"), F.col("action")),
    ]
    sums = {
        "attempts": is_attempt.cast("long"),
        "registered": is_reg.cast("long"),
        "age_sum": F.when(with_age, F.col("age")),
        "age_n": with_age.cast("long"),
    }
    counts = _section_counts(logs, keys, sums, weight, always=_key("summary"))
    null_s, null_d, null_n = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("long")
    rate = F.round(F.try_divide(F.col("registered").cast("double"), F.col("attempts")) * 100, 2)
    mean_age = F.round(F.try_divide(F.col("age_sum").cast("double"), F.col("age_n")), 2)
    summary = F.array(
        _out("attempts", null_s, null_s, F.col("attempts"), null_d),
        _out("registered", null_s, null_s, F.col("registered"), null_d),
        _out("success_rate_pct", null_s, null_s, null_n, rate),
        _out("avg_age", null_s, null_s, null_n, mean_age),
    )
    plain = F.array(_out(F.col("section"), F.col("group_key"), F.col("action"), F.col("n"), null_d))
    rows = counts.select(F.explode(F.when(F.col("section") == "summary", summary).otherwise(plain)).alias("r"))
    return rows.select("r.*")


def login_report(logins: DataFrame, threshold: int = 2, weight: Column | None = None) -> DataFrame:
    """All sections of the login report as (section, group_key, n).

    Sections: status, daily, weekly, monthly, high_days, reasons.  Totals of
    status, daily, weekly and monthly agree.
    """
    weight = F.lit(1) if weight is None else weight
    keys = [
        _key("status", F.col("status")),
        _key("daily", utc_date_text("ts")),
        _key("weekly", F.weekofyear("ts")),
        _key("monthly", F.month("ts")),
        F.when(F.col("reason").isNotNull(), _key("reasons", F.col("reason"))),
    ]
    counts = _section_counts(logins, keys, {}, weight)
    one = F.struct(F.col("section"), F.col("group_key"), F.col("n"))
    high = F.struct(F.lit("high_days").alias("section"), F.col("group_key"), F.col("n"))
    is_high = (F.col("section") == "daily") & F.col("group_key").isNotNull() & (F.col("n") > threshold)
    rows = counts.select(F.explode(F.when(is_high, F.array(one, high)).otherwise(F.array(one))).alias("r"))
    return rows.select("r.*")


def password_reset_report(resets: DataFrame) -> DataFrame:
    """Emails using resets, mean and largest rows per email, total rows."""
    return reset_summary(reset_per_user(resets))


def verification_report(verif: DataFrame, include_pending: bool = False) -> DataFrame:
    """Count, success share, attempts and mean time from first token to first success."""
    return verify_summary(verify_latency(verif, include_pending=include_pending))
