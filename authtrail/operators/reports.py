"""The four audit-log reports: registration, login, password reset, verification.

Every function takes the typed flat log (see ``authtrail.sources.tables``)
holding one row per log id, and returns a lazy DataFrame.  The caller owns the
session and the action; nothing here prints or collects.

Report semantics follow the account service's admin reports, including their
quirks, which are kept by default and can be corrected by arguments:

* the registration report reads every category, not only REGISTRATION;
* "last 30 days" has no upper bound;
* weeks and months of different years merge unless ``by_year`` is set;
* "failure reasons" include ``already_logged_in`` (whose status is true)
  unless ``failed_only`` is set;
* password-reset "resets" are log rows of any action unless
  ``successful_only`` is set;
* the verification summary uses an inner join, so its success share is
  always 100% unless ``include_pending`` keeps emails without a success.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions import age_band, is_success_status


def _ts_literal(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=_dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))
    raise TypeError(f"unsupported instant {as_of!r}")


def instant(text: str) -> Column:
    """A UTC instant literal from ISO text such as '2025-07-01T00:00:00Z'."""
    d = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return _ts_literal(d)


def utc_date_text(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp as yyyy-MM-dd text."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd")


# ---------------------------------------------------------------- filters


def log_filter(
    logs: DataFrame,
    category: str | None = None,
    action: str | None = None,
    not_null: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Rows of one category and action (exact, case-sensitive) carrying fields."""
    cond = F.lit(True)
    if category is not None:
        cond = cond & (F.col("category") == category)
    if action is not None:
        cond = cond & (F.col("action") == action)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return logs.filter(cond)


def recent_predicate(as_of, days: int = 30) -> Column:
    """``ts >= as_of - days``; no upper bound, null ``ts`` fails."""
    return F.col("ts") >= (_ts_literal(as_of) - F.make_dt_interval(F.lit(days)))


def log_recent(logs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows at or after ``days`` before ``as_of`` (later rows kept too)."""
    return logs.filter(recent_predicate(as_of, days))


# ---------------------------------------------------------------- ordering


def report_order(report: DataFrame, keys: list[str], by_count_desc: bool = False) -> DataFrame:
    """Display order: ascending keys, or count descending with keys breaking ties."""
    if by_count_desc:
        return report.orderBy(F.col("n").desc(), *[F.col(k).asc_nulls_first() for k in keys])
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def report_head(report: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in key order, for display (a top-k, not a cut of the report)."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


# ---------------------------------------------------------------- registration


def _narrow(logs: DataFrame, category: str | None) -> DataFrame:
    return logs if category is None else logs.filter(F.col("category") == category)


def reg_summary(logs: DataFrame, category: str | None = None) -> DataFrame:
    """Attempt rows, registered rows and registered / attempts as a percentage."""
    agg = _narrow(logs, category).agg(
        F.count_if(F.col("action") == "ATTEMPT").alias("total_attempts"),
        F.count_if(F.col("action") == "REGISTERED").alias("total_registered"),
    )
    return agg.select(
        "total_attempts",
        "total_registered",
        F.round(
            F.try_divide(F.col("total_registered").cast("double"), F.col("total_attempts")) * 100, 2
        ).alias("success_rate_pct"),
    )


def reg_flow(logs: DataFrame, category: str | None = None) -> DataFrame:
    """Rows per action, largest first."""
    out = _narrow(logs, category).groupBy("action").agg(F.count(F.lit(1)).alias("n"))
    return report_order(out, ["action"], by_count_desc=True)


def reg_daily_trend(logs: DataFrame, as_of, days: int = 30, category: str | None = None) -> DataFrame:
    """Rows per UTC day and action over the ``days`` before ``as_of``."""
    out = (
        log_recent(_narrow(logs, category), as_of, days)
        .groupBy(utc_date_text("ts").alias("date"), "action")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return report_order(out, ["date", "action"])


def reg_attempt_status(logs: DataFrame, category: str | None = None) -> DataFrame:
    """ATTEMPT rows per raw status text ('false' and 'failed' stay apart)."""
    return (
        _narrow(logs, category)
        .filter(F.col("action") == "ATTEMPT")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _registered_with_age(logs: DataFrame, category: str | None) -> DataFrame:
    return _narrow(logs, category).filter((F.col("action") == "REGISTERED") & F.col("age").isNotNull())


def reg_age_groups(logs: DataFrame, category: str | None = None) -> DataFrame:
    """REGISTERED rows with an age per age band; empty bands are absent."""
    out = (
        _registered_with_age(logs, category)
        .groupBy(age_band("age").alias("age_group"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return report_order(out, ["age_group"])


def reg_avg_age(logs: DataFrame, category: str | None = None) -> DataFrame:
    """Mean age of REGISTERED rows with an age, to 2 places; null when none."""
    return _registered_with_age(logs, category).agg(F.round(F.avg("age"), 2).alias("avg_age"))


def reg_weekday(logs: DataFrame, category: str | None = None) -> DataFrame:
    """Rows per weekday (Sunday 1) and action over all time."""
    out = (
        _narrow(logs, category)
        .groupBy(F.dayofweek("ts").alias("day_of_week"), "action")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return report_order(out, ["day_of_week", "action"])


# ---------------------------------------------------------------- login


def iso_year(ts: Column | str) -> Column:
    """ISO-8601 week-numbering year of a timestamp's UTC date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    d = F.to_date(c)
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d)))


def login_status(logins: DataFrame) -> DataFrame:
    """Login rows per raw status."""
    return logins.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def login_daily(logins: DataFrame) -> DataFrame:
    """Login rows per UTC date; days without logins are absent."""
    out = logins.groupBy(utc_date_text("ts").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    return report_order(out, ["date"])


def login_weekly(logins: DataFrame, by_year: bool = False) -> DataFrame:
    """Login rows per ISO week number; ``by_year`` keeps ISO years apart."""
    keys = [F.weekofyear("ts").alias("week")]
    if by_year:
        keys = [iso_year("ts").alias("year")] + keys
    out = logins.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return report_order(out, (["year"] if by_year else []) + ["week"])


def login_monthly(logins: DataFrame, by_year: bool = False) -> DataFrame:
    """Login rows per month number; ``by_year`` keeps years apart."""
    keys = [F.month("ts").alias("month")]
    if by_year:
        keys = [F.year("ts").alias("year")] + keys
    out = logins.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return report_order(out, (["year"] if by_year else []) + ["month"])


def login_high_days(logins: DataFrame, threshold: int = 2) -> DataFrame:
    """Dates with more than ``threshold`` login rows (null dates dropped)."""
    out = (
        logins.filter(F.col("ts").isNotNull())
        .groupBy(utc_date_text("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > threshold)
    )
    return report_order(out, ["date"])


def login_reasons(logins: DataFrame, failed_only: bool = False) -> DataFrame:
    """Login rows per non-null reason, largest first.

    By default this includes ``already_logged_in``, whose status is true;
    ``failed_only`` counts only rows whose status is not a success.
    """
    rows = logins.filter(F.col("reason").isNotNull())
    if failed_only:
        rows = rows.filter(~is_success_status("status"))
    out = rows.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return report_order(out, ["reason"], by_count_desc=True)


def login_success_by_attempt(logins: DataFrame) -> DataFrame:
    """Per attempt number: rows, genuine successes and their share."""
    ok = is_success_status("status") & ~F.coalesce(F.col("reason") == "already_logged_in", F.lit(False))
    return (
        logins.groupBy("attempt_number")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("successes"))
        .withColumn("success_pct", F.col("successes") * 100.0 / F.col("rows"))
    )


# ---------------------------------------------------------------- password reset


def reset_per_user(resets: DataFrame, successful_only: bool = False) -> DataFrame:
    """Reset-category rows per email as stored (null email is one group).

    ``successful_only`` counts only successful ATTEMPT rows.
    """
    rows = resets
    if successful_only:
        rows = rows.filter((F.col("action") == "ATTEMPT") & is_success_status("status"))
    return rows.groupBy("email_id").agg(F.count(F.lit(1)).alias("reset_count"))


def reset_summary(per_user: DataFrame) -> DataFrame:
    """Users, mean and largest count and total over ``reset_per_user``.

    Empty input gives ``0, null, null, 0``.
    """
    return per_user.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.avg("reset_count").alias("avg_resets"),
        F.max("reset_count").alias("max_resets"),
        F.coalesce(F.sum("reset_count"), F.lit(0)).cast("long").alias("total_resets"),
    )


# ---------------------------------------------------------------- verification


def _timed(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("ts").isNotNull() & F.col("email_id").isNotNull())


def verify_first_token(verif: DataFrame) -> DataFrame:
    """Earliest TOKEN_GENERATED time per email."""
    return (
        _timed(verif)
        .filter(F.col("action") == "TOKEN_GENERATED")
        .groupBy("email_id")
        .agg(F.min("ts").alias("token_time"))
    )


def _success_attempt() -> Column:
    return (F.col("action") == "ATTEMPT") & is_success_status("status")


def verify_first_success(verif: DataFrame) -> DataFrame:
    """Earliest successful attempt time and, independently, lowest attempt number."""
    return (
        _timed(verif)
        .filter(_success_attempt())
        .groupBy("email_id")
        .agg(F.min("ts").alias("success_time"), F.min("attempt_number").alias("attempts"))
    )


def verify_latency(verif: DataFrame, include_pending: bool = False) -> DataFrame:
    """Per email: first token, first success, lowest successful attempt, seconds between.

    This is the join of ``verify_first_token`` and ``verify_first_success``
    fused into one aggregation with conditional minima, so the log is read
    once and shuffled once (partial aggregation keeps a busy email cheap).
    The inner join drops emails without a success; ``include_pending`` keeps
    them with null success columns.
    """
    rows = _timed(verif).filter((F.col("action") == "TOKEN_GENERATED") | _success_attempt())
    return latency_of_firsts(rows.groupBy("email_id").agg(*first_events()), include_pending)


def first_events(where: Column | None = None) -> list[Column]:
    """Aggregates of an email's rows: first token, first success and lowest successful attempt, each a minimum."""
    where = F.lit(True) if where is None else where
    is_token, is_ok = where & (F.col("action") == "TOKEN_GENERATED"), where & _success_attempt()
    return [
        F.min(F.when(is_token, F.col("ts"))).alias("token_time"),
        F.min(F.when(is_ok, F.col("ts"))).alias("success_time"),
        F.min(F.when(is_ok, F.col("attempt_number"))).alias("attempts"),
    ]


def latency_of_firsts(per_email: DataFrame, include_pending: bool = False) -> DataFrame:
    """``verify_latency`` from one row of ``first_events`` per email."""
    per_email = per_email.filter(F.col("token_time").isNotNull())
    if not include_pending:
        per_email = per_email.filter(F.col("success_time").isNotNull())
    return per_email.select(
        "email_id",
        "token_time",
        "success_time",
        "attempts",
        (F.unix_seconds("success_time") - F.unix_seconds("token_time")).alias("time_taken_secs"),
    )


def verify_summary(latency: DataFrame) -> DataFrame:
    """Count, success share, attempts and mean seconds over ``verify_latency``."""
    has = F.col("success_time").isNotNull()
    return latency.agg(
        F.count(F.lit(1)).alias("total_verifications"),
        (F.try_divide(F.count_if(has).cast("double"), F.count(F.lit(1))) * 100).alias("success_pct"),
        F.avg(F.when(has, F.col("attempts"))).alias("avg_attempts"),
        F.max(F.when(has, F.col("attempts"))).alias("max_attempts"),
        F.avg(F.when(has, F.col("time_taken_secs"))).alias("avg_time_secs"),
    )
