"""Account-activity analytics over the flat log and the account snapshot.

All functions take the typed flat log with one row per log id (and, where
named, current accounts) and return lazy DataFrames.  ``account`` is the
email trimmed and lower-cased; rows without an email or time are dropped
where a query needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions import (
    account_key,
    age_band,
    email_domain,
    ingest_time_from_oid,
    is_failure_status,
    is_success_status,
    parse_event_time,
)
from authtrail.operators.temporal import latest_at_or_before, session_segments, sessions_from_segments
from authtrail.schemas import DETAIL_NAMES

LATE_SECONDS = 3600


def with_account(logs: DataFrame) -> DataFrame:
    """Add ``account`` and drop rows without one."""
    return logs.withColumn("account", account_key("email_id")).filter(F.col("account").isNotNull())


def timed(logs: DataFrame) -> DataFrame:
    return logs.filter(F.col("ts").isNotNull())


def genuine_login_success() -> Column:
    return is_success_status("status") & ~F.coalesce(F.col("reason") == "already_logged_in", F.lit(False))


# ------------------------------------------------------------------ activity counts


def daily_active_users(logs: DataFrame) -> DataFrame:
    """Distinct accounts with a successful login, and login rows, per UTC date."""
    rows = with_account(timed(logs)).filter((F.col("category") == "LOGIN") & is_success_status("status"))
    return rows.groupBy(F.to_date("ts").alias("date")).agg(
        F.count_distinct("account").alias("active"), F.count(F.lit(1)).alias("logins")
    )


def monthly_active_users(logs: DataFrame) -> DataFrame:
    """Distinct accounts with a successful login per yyyy-MM (years apart)."""
    rows = with_account(timed(logs)).filter((F.col("category") == "LOGIN") & is_success_status("status"))
    return rows.groupBy(F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.count_distinct("account").alias("active"), F.count(F.lit(1)).alias("logins")
    )


def hourly_weekday_heatmap(logs: DataFrame) -> DataFrame:
    """Rows and failed rows per category, weekday (Sunday 1) and UTC hour."""
    return (
        timed(logs)
        .groupBy("category", F.dayofweek("ts").alias("day_of_week"), F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_failure_status("status")).alias("failed"))
    )


def registration_failure_reasons(logs: DataFrame) -> DataFrame:
    """Failed registration attempts per reason across both writer dialects."""
    rows = logs.filter(
        (F.col("category") == "REGISTRATION") & (F.col("action") == "ATTEMPT") & is_failure_status("status")
    )
    return rows.groupBy(F.coalesce("reason", "failure_reason", F.lit("unknown")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(account_key("email_id")).alias("emails")
    )


def user_activity_profile(logs: DataFrame) -> DataFrame:
    """One row per account: rows per category, failures, first/last activity, email spellings.

    Two decomposable aggregations, per (account, raw email) and then per
    account, count the spellings without a distinct-count expansion of every
    row; both combine map-side, so a dominant account stays cheap.
    """
    rows = with_account(logs)
    cat = F.col("category")
    counts = {
        "registrations": cat == "REGISTRATION",
        "logins": cat == "LOGIN",
        "verifications": cat == "VERIFICATION",
        "resets": cat == "PASSWORD_RESET",
        "failures": is_failure_status("status"),
    }
    per_spelling = rows.groupBy("account", "email_id").agg(
        *[F.count_if(c).alias(n) for n, c in counts.items()],
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return per_spelling.groupBy("account").agg(
        *[F.sum(n).cast("long").alias(n) for n in counts],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("email_variants"),
    )


def brute_force_suspects(logs: DataFrame, min_failures: int = 5) -> DataFrame:
    """(account, UTC hour) with at least ``min_failures`` failed logins."""
    rows = with_account(timed(logs)).filter((F.col("category") == "LOGIN") & ~is_success_status("status"))
    return (
        rows.groupBy("account", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("reason").alias("distinct_reasons"))
        .filter(F.col("failures") >= min_failures)
    )


def ip_registration_burst(logs: DataFrame, min_emails: int = 10) -> DataFrame:
    """Network addresses from which many distinct emails attempted registration."""
    rows = logs.filter(
        (F.col("category") == "REGISTRATION") & (F.col("action") == "ATTEMPT") & F.col("ip_address").isNotNull()
    )
    return (
        rows.groupBy("ip_address")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct(account_key("email_id")).alias("emails"),
            F.count_if(is_failure_status("status")).alias("failed"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("emails") >= min_emails)
    )


def login_outcome_by_attempt(logs: DataFrame) -> DataFrame:
    ok = genuine_login_success()
    return (
        logs.filter(F.col("category") == "LOGIN")
        .groupBy("attempt_number")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("successes"))
        .withColumn("success_pct", F.col("successes") * 100.0 / F.col("rows"))
    )


# ------------------------------------------------------------------ funnels and cohorts


def _first_registration(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("action") == "REGISTERED").groupBy("account").agg(F.min("ts").alias("reg_time"))


def registration_funnel(logs: DataFrame) -> DataFrame:
    """Per registration month: accounts, verified within 7 days, logged in within 30 days.

    Two passes: the first registration per account (a map-side combined
    aggregate), then one join of the verification and login rows to it and
    one aggregate of per-account flags.  Each row joins to a single
    ``reg_time``, so no pairs are formed.
    """
    rows = with_account(timed(logs))
    reg = _first_registration(rows)
    is_verified = (F.col("category") == "VERIFICATION") & (F.col("action") == "ATTEMPT") & is_success_status("status")
    is_login = (F.col("category") == "LOGIN") & genuine_login_success()
    events = rows.filter(is_verified | is_login).select("account", "ts", is_verified.alias("v"), is_login.alias("l"))
    after = F.col("ts") >= F.col("reg_time")
    v7 = F.col("v") & after & (F.col("ts") <= F.col("reg_time") + F.expr("INTERVAL 7 DAYS"))
    l30 = F.col("l") & after & (F.col("ts") <= F.col("reg_time") + F.expr("INTERVAL 30 DAYS"))
    flags = events.join(reg, "account").groupBy("account").agg(F.max(v7).alias("v7"), F.max(l30).alias("l30"))
    per = reg.join(flags, "account", "left")
    return per.groupBy(F.date_format("reg_time", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.coalesce("v7", F.lit(False))).alias("verified_7d"),
        F.count_if(F.coalesce("l30", F.lit(False))).alias("login_30d"),
    )


def weekly_cohort_retention(logs: DataFrame, weeks: int = 12) -> DataFrame:
    """Weekly registration cohorts and their successful-login accounts per following week."""
    rows = with_account(timed(logs))
    reg = _first_registration(rows).withColumn("cohort_week", F.date_trunc("week", "reg_time").cast("date"))
    sizes = reg.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    logins = rows.filter((F.col("category") == "LOGIN") & is_success_status("status")).select("account", "ts")
    j = logins.join(reg.select("account", "cohort_week"), "account")
    offset = F.floor(
        (F.unix_micros("ts") - F.unix_micros(F.col("cohort_week").cast("timestamp"))) / F.lit(7 * 86400 * 1_000_000)
    ).cast("int")
    act = (
        j.withColumn("week_offset", offset)
        .filter(F.col("week_offset").between(0, weeks))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count_distinct("account").alias("active"))
    )
    return act.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active")


# ------------------------------------------------------------------ token flows


def token_failure_breakdown(logs: DataFrame) -> DataFrame:
    """Why failed token attempts failed, per category, against the latest token at or before them."""
    rows = timed(logs).filter(F.col("email_id").isNotNull() & F.col("category").isin("VERIFICATION", "PASSWORD_RESET"))
    tokens = rows.filter(F.col("action") == "TOKEN_GENERATED").select("category", "email_id", "ts", "log_id", "token")
    failed = rows.filter((F.col("action") == "ATTEMPT") & ~is_success_status("status")).select(
        "category", "email_id", "ts", "log_id", "input_token"
    )
    m = latest_at_or_before(failed, tokens, ["category", "email_id"], ["token"])
    t, i = F.col("m_token"), F.col("input_token")
    cls = (
        F.when(F.col("m_ts").isNull(), "no_token")
        .when(i == t, "expired")
        .when(i.isNull() | (i == ""), "empty")
        .when(F.lower(i) == F.lower(t), "case")
        .when(F.trim(i) == t, "space")
        .otherwise("wrong")
    )
    return m.groupBy("category", cls.alias("class")).agg(F.count(F.lit(1)).alias("n"))


def verification_latency_per_episode(logs: DataFrame) -> DataFrame:
    """For every verification token: attempts until the next token and the first success."""
    rows = timed(logs).filter((F.col("category") == "VERIFICATION") & F.col("email_id").isNotNull())
    tokens = rows.filter(F.col("action") == "TOKEN_GENERATED").select("email_id", "ts", "log_id")
    atts = rows.filter(F.col("action") == "ATTEMPT").select("email_id", "ts", "log_id", "status", "attempt_number")
    m = latest_at_or_before(atts, tokens, ["email_id"], [], prefix="t_").filter(F.col("t_log_id").isNotNull())
    ok = is_success_status("status")
    # Earliest success; among successes at that instant the smallest known attempt number.
    max_long = F.lit(9223372036854775807)
    first_ok = F.struct(F.col("ts").alias("t"), F.coalesce("attempt_number", max_long).alias("k"))
    per_token = m.groupBy(F.col("t_log_id").alias("token_log_id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(ok, first_ok)).alias("s0"),
    ).withColumn("s", F.struct(F.col("s0.t").alias("t"), F.when(F.col("s0.k") != max_long, F.col("s0.k")).alias("a")))
    return (
        tokens.select(F.col("log_id").alias("token_log_id"), "email_id", F.col("ts").alias("token_time"))
        .join(per_token, "token_log_id", "left")
        .select(
            "token_log_id",
            "email_id",
            "token_time",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            F.col("s.t").alias("success_time"),
            F.col("s.a").alias("success_attempt"),
            ((F.unix_micros("s.t") - F.unix_micros("token_time")) / 1e6).alias("latency_secs"),
        )
    )


def success_latencies(logs: DataFrame) -> DataFrame:
    """Seconds from the latest token (same category and email) to each successful attempt."""
    rows = timed(logs).filter(F.col("email_id").isNotNull() & F.col("category").isin("VERIFICATION", "PASSWORD_RESET"))
    tokens = rows.filter(F.col("action") == "TOKEN_GENERATED").select("category", "email_id", "ts", "log_id")
    ok = rows.filter((F.col("action") == "ATTEMPT") & is_success_status("status")).select("category", "email_id", "ts", "log_id")
    m = latest_at_or_before(ok, tokens, ["category", "email_id"], []).filter(F.col("m_ts").isNotNull())
    return m.select("category", "email_id", "ts", ((F.unix_micros("ts") - F.unix_micros("m_ts")) / 1e6).alias("latency"))


def approx_verification_latency_quantiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of token-to-success seconds per category and month.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    groups are aggregated map-side; rank error is about n / accuracy.
    """
    lat = success_latencies(logs)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (
        lat.groupBy("category", F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def reset_after_failed_login(logs: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Monthly share of reset tokens preceded by a failed login of the same account within the window."""
    rows = with_account(timed(logs))
    resets = rows.filter((F.col("category") == "PASSWORD_RESET") & (F.col("action") == "TOKEN_GENERATED")).select("account", "ts", "log_id")
    failed = rows.filter((F.col("category") == "LOGIN") & ~is_success_status("status")).select("account", "ts", "log_id")
    m = latest_at_or_before(resets, failed, ["account"], [])
    pre = F.col("m_ts").isNotNull() & (F.col("m_ts") >= F.col("ts") - F.make_dt_interval(mins=F.lit(window_minutes)))
    return (
        m.groupBy(F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("resets"), F.count_if(pre).alias("after_failed_login"))
        .withColumn("share_pct", F.col("after_failed_login") * 100.0 / F.col("resets"))
    )


def verification_match_within(logs: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Each successful verification attempt matched to the latest token of the email in the previous hour."""
    rows = timed(logs).filter((F.col("category") == "VERIFICATION") & F.col("email_id").isNotNull())
    tokens = rows.filter(F.col("action") == "TOKEN_GENERATED").select("email_id", "ts", "log_id")
    ok = rows.filter((F.col("action") == "ATTEMPT") & is_success_status("status")).select("email_id", "ts", "log_id")
    m = latest_at_or_before(ok, tokens, ["email_id"], [])
    m = m.filter(F.col("m_ts").isNotNull() & (F.col("m_ts") >= F.col("ts") - F.make_dt_interval(secs=F.lit(max_seconds))))
    return m.select(
        F.col("log_id").alias("attempt_log_id"),
        F.col("m_log_id").alias("token_log_id"),
        "email_id",
        F.col("m_ts").alias("token_time"),
        F.col("ts").alias("success_time"),
        ((F.unix_micros("ts") - F.unix_micros("m_ts")) / 1e6).alias("latency_secs"),
    )


# ------------------------------------------------------------------ sessions and alerts


SESSION_AGGS = ("events", "logins", "failures")


def _session_aggs() -> dict:
    return {
        "events": F.lit(1),
        "logins": (F.col("category") == "LOGIN").cast("int"),
        "failures": is_failure_status("status").cast("int"),
    }


def activity_segments(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per (account, UTC day): gap-separated activity segments (first level of sessions)."""
    return session_segments(with_account(timed(logs)), ["account"], gap_minutes * 60, _session_aggs())


def sessions_of_segments(segs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from stored activity segments, in the output form of ``activity_sessions``."""
    s = sessions_from_segments(segs, ["account"], gap_minutes * 60, list(SESSION_AGGS))
    return s.select(
        "account",
        "session_start",
        (F.col("session_last") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        "events",
        "logins",
        "failures",
    )


def activity_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per account, sessions separated by more than ``gap_minutes`` of silence."""
    return sessions_of_segments(activity_segments(logs, gap_minutes), gap_minutes)


def failed_login_alerts(logs: DataFrame, min_failures: int = 3) -> DataFrame:
    """Accounts with ``min_failures`` failed logins in a 10-minute window sliding by 5 minutes."""
    rows = with_account(timed(logs)).filter((F.col("category") == "LOGIN") & ~is_success_status("status"))
    return (
        rows.groupBy("account", F.window("ts", "10 minutes", "5 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .filter(F.col("failures") >= min_failures)
        .select("account", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures")
    )


def login_counts_hourly(logs: DataFrame) -> DataFrame:
    """Login rows and failed login rows per UTC hour window."""
    rows = timed(logs).filter(F.col("category") == "LOGIN")
    return rows.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("logins"), F.count_if(~is_success_status("status")).alias("failures")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "logins", "failures")


def late_arrivals(logs: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Documents stored more than ``late_seconds`` after their event time (store id time)."""
    rows = timed(logs).withColumn("ingest_ts", ingest_time_from_oid("log_id"))
    lag = F.unix_seconds("ingest_ts") - F.floor(F.unix_micros("ts") / 1_000_000)
    return rows.filter(F.col("ingest_ts").isNotNull() & (lag > late_seconds)).select(
        "log_id", "category", "ts", "ingest_ts", lag.cast("long").alias("lag_secs")
    )


# ------------------------------------------------------------------ quality


def log_quality_report(raw: DataFrame) -> DataFrame:
    """Defect counts over every stored row (copies included), one row per check."""
    ts = parse_event_time("timestamp")
    all_null = F.lit(True)
    for c in DETAIL_NAMES:
        all_null = all_null & F.col(c).isNull()
    ingest = ingest_time_from_oid("_id")
    late = ingest.isNotNull() & ts.isNotNull() & ((F.unix_seconds(ingest) - F.unix_micros(ts) / 1e6) > LATE_SECONDS)
    per_id = raw.groupBy("_id").agg(F.count(F.lit(1)).alias("c"))
    repeated = per_id.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("repeated_id"))
    counts = raw.agg(
        F.count_if(F.col("email_id").isNull()).alias("null_email"),
        F.count_if(all_null).alias("null_details"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("timestamp").isNotNull() & ts.isNull()).alias("bad_timestamp"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin("true", "false", "success", "failed", "initiated")).alias("unknown_status"),
        F.count_if(F.col("email_id") != F.trim("email_id")).alias("padded_email"),
        F.count_if(late).alias("late"),
    )
    both = repeated.crossJoin(counts)
    checks = ["repeated_id", "null_email", "null_details", "null_timestamp", "bad_timestamp", "unknown_status", "padded_email", "late"]
    return both.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n")) for c in checks])).alias("r")
    ).select("r.check", "r.n")


# ------------------------------------------------------------------ account joins


def email_domain_summary(accounts: DataFrame) -> DataFrame:
    """Current accounts per email domain with verified and logged-in shares."""
    return (
        accounts.groupBy(email_domain("email_id").alias("domain"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(F.coalesce("is_verified", F.lit(False))).alias("verified"),
            F.count_if(F.coalesce("is_logged_in", F.lit(False))).alias("logged_in"),
        )
        .withColumn("verified_pct", F.col("verified") * 100.0 / F.col("accounts"))
    )


def age_band_verification(accounts: DataFrame, user_details: DataFrame) -> DataFrame:
    """Profiles per age band with verified and logged-in counts (profiles without account dropped)."""
    j = user_details.join(accounts.select("user_id", "is_verified", "is_logged_in"), "user_id")
    return j.groupBy(age_band("age", unknown="unknown").alias("age_group")).agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(F.coalesce("is_verified", F.lit(False))).alias("verified"),
        F.count_if(F.coalesce("is_logged_in", F.lit(False))).alias("logged_in"),
    )


def log_account_reconcile(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Registrations in the log against the account snapshot, one row per user id."""
    reg = logs.filter((F.col("action") == "REGISTERED") & F.col("user_id").isNotNull())
    first = reg.groupBy("user_id").agg(
        F.min(F.struct(F.col("ts").isNull().alias("n"), F.col("ts").alias("t"), F.col("log_id").alias("i"), F.col("email_id").alias("e"))).alias("f")
    ).select("user_id", F.col("f.e").alias("log_email"), F.lit(True).alias("in_log"))
    acc = accounts.select("user_id", F.col("email_id").alias("users_email"), F.lit(True).alias("in_users"))
    j = first.join(acc, "user_id", "full")

    def norm(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    status = (
        F.when(F.col("in_users").isNull(), "missing_in_users")
        .when(F.col("in_log").isNull(), "missing_in_log")
        .when(~norm("log_email").eqNullSafe(norm("users_email")), "email_mismatch")
        .otherwise("ok")
    )
    return j.select("user_id", status.alias("status"), "log_email", "users_email")


def dormant_accounts(logs: DataFrame, accounts: DataFrame, as_of: Column, idle_days: int = 90) -> DataFrame:
    """Verified accounts without a successful login in the ``idle_days`` before ``as_of``."""
    logins = with_account(timed(logs)).filter(
        (F.col("category") == "LOGIN") & is_success_status("status") & (F.col("ts") <= as_of)
    )
    last = logins.groupBy("account").agg(F.max("ts").alias("last_login"))
    acc = accounts.filter(F.coalesce("is_verified", F.lit(False))).withColumn("account", account_key("email_id"))
    j = acc.join(last, "account", "left")
    idle = F.floor((F.unix_micros(as_of) - F.unix_micros("last_login")) / F.lit(86400 * 1_000_000)).cast("long")
    return j.filter(F.col("last_login").isNull() | (F.col("last_login") < as_of - F.make_dt_interval(F.lit(idle_days)))).select(
        "user_id", "email_id", "last_login", idle.alias("days_idle")
    )


def unverified_backlog(logs: DataFrame, accounts: DataFrame, as_of: Column) -> DataFrame:
    """Unverified accounts with their verification effort and waiting time."""
    v = with_account(logs).filter(F.col("category") == "VERIFICATION")
    effort = v.groupBy("account").agg(
        F.count_if(F.col("action") == "TOKEN_GENERATED").alias("tokens"),
        F.count_if(F.col("action") == "ATTEMPT").alias("attempts"),
    )
    acc = accounts.filter(~F.coalesce("is_verified", F.lit(False))).withColumn("account", account_key("email_id"))
    j = acc.join(effort, "account", "left")
    waited = F.floor((F.unix_micros(as_of) - F.unix_micros("last_modified")) / F.lit(86400 * 1_000_000)).cast("long")
    return j.select(
        "user_id",
        "email_id",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("token").isNotNull().alias("has_token"),
        waited.alias("waited_days"),
    )


def token_renewal_exposure(logs: DataFrame) -> DataFrame:
    """How often issued tokens are renewed by later account changes.

    One token slot serves verification and reset, and its five-minute expiry
    runs from the account's last change: a later successful login,
    verification or reset renews whatever token is stored, until a new token
    replaces it.  For each token this counts the renewing changes before the
    account's next token (an as-of match of each change to the latest token
    of the account at or before it).  Per month of issue: tokens, tokens
    renewed at least once, renewals and the renewed share.
    """
    rows = with_account(timed(logs))
    tokens = rows.filter((F.col("action") == "TOKEN_GENERATED") & F.col("category").isin("VERIFICATION", "PASSWORD_RESET")).select(
        "account", "ts", "log_id"
    )
    ok = is_success_status("status")
    renew = (
        ((F.col("category") == "LOGIN") & ok & ~F.coalesce(F.col("reason") == "already_logged_in", F.lit(False)))
        | (F.col("category").isin("VERIFICATION", "PASSWORD_RESET") & (F.col("action") == "ATTEMPT") & ok)
    )
    changes = rows.filter(renew).select("account", "ts", "log_id")
    m = latest_at_or_before(changes, tokens, ["account"], [], prefix="t_").filter(F.col("t_log_id").isNotNull())
    per_token = m.groupBy(F.col("t_log_id").alias("log_id")).agg(F.count(F.lit(1)).alias("renewals"))
    j = tokens.join(per_token, "log_id", "left")
    return (
        j.groupBy(F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.count("renewals").alias("renewed_tokens"),
            F.coalesce(F.sum("renewals"), F.lit(0)).cast("long").alias("renewals"),
        )
        .withColumn("renewed_pct", F.col("renewed_tokens") * 100.0 / F.col("tokens"))
    )


def token_abandonment(logs: DataFrame) -> DataFrame:
    """Issued tokens that were never tried, per category and month of issue.

    A token's episode runs until the email's next token of the same
    category; attempts are matched to the latest token at or before them
    (skew-safe as-of match).  Per (category, yyyy-MM): tokens, tokens with
    at least one attempt, tokens with a successful attempt, and the share of
    tokens never tried.
    """
    rows = timed(logs).filter(F.col("email_id").isNotNull() & F.col("category").isin("VERIFICATION", "PASSWORD_RESET"))
    tokens = rows.filter(F.col("action") == "TOKEN_GENERATED").select("category", "email_id", "ts", "log_id")
    atts = rows.filter(F.col("action") == "ATTEMPT").select("category", "email_id", "ts", "log_id", "status")
    m = latest_at_or_before(atts, tokens, ["category", "email_id"], [], prefix="t_").filter(F.col("t_log_id").isNotNull())
    per_token = m.groupBy(F.col("t_log_id").alias("log_id")).agg(
        F.count(F.lit(1)).alias("tries"), F.count_if(is_success_status("status")).alias("oks")
    )
    j = tokens.join(per_token, "log_id", "left")
    return (
        j.groupBy("category", F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.count_if(F.col("tries") > 0).alias("tried"),
            F.count_if(F.col("oks") > 0).alias("succeeded"),
        )
        .withColumn("abandoned_pct", (F.col("tokens") - F.col("tried")) * 100.0 / F.col("tokens"))
    )
