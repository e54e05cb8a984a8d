"""Report operators on small hand-built logs, including the kept quirks."""

import datetime as dt

from pyspark.sql import functions as F

from authtrail.operators import reports as R
from authtrail.plans import combined_reports as C
from authtrail.sources.tables import flatten_audit_log

COLS = "_id string, email_id string, category string, action string, status string, attempt_number long, reason string, error_message string, failure_reason string, token string, input_token string, user_id string, reg_id string, name string, age long, ip_address string, timestamp string"


def log(spark, rows):
    full = []
    for r in rows:
        d = dict(r)
        full.append(tuple(d.get(c.split()[0]) for c in COLS.split(", ")))
    return flatten_audit_log(spark.createDataFrame(full, COLS))


# The six documents of one made-up account's day.
SIX = [
    {"_id": "1", "email_id": "a@example.com", "category": "REGISTRATION", "action": "ATTEMPT", "status": "initiated", "attempt_number": 1, "timestamp": "2024-12-30T09:00:00Z"},
    {"_id": "2", "email_id": "a@example.com", "category": "REGISTRATION", "action": "REGISTERED", "status": "true", "user_id": "U001", "reg_id": "R001", "age": 34, "timestamp": "2024-12-30T09:01:00Z"},
    {"_id": "3", "email_id": "a@example.com", "category": "VERIFICATION", "action": "TOKEN_GENERATED", "token": "04K7QZ", "timestamp": "2024-12-30T09:01:00.900Z"},
    {"_id": "4", "email_id": "a@example.com", "category": "VERIFICATION", "action": "ATTEMPT", "attempt_number": 1, "input_token": "04K7QZ", "status": "true", "timestamp": "2024-12-30T09:01:21.100Z"},
    {"_id": "5", "email_id": "a@example.com", "category": "LOGIN", "action": "LOGIN", "attempt_number": 1, "status": "false", "reason": "wrong_password", "timestamp": "2024-12-30T09:05:00Z"},
    {"_id": "6", "email_id": "a@example.com", "category": "PASSWORD_RESET", "action": "TOKEN_GENERATED", "token": "009912", "timestamp": "2024-12-30T09:06:00Z"},
]


def test_reg_summary_reads_all_categories(spark):
    df = log(spark, SIX)
    r = R.reg_summary(df).collect()[0]
    assert (r.total_attempts, r.total_registered, r.success_rate_pct) == (2, 1, 50.0)
    r = R.reg_summary(df, category="REGISTRATION").collect()[0]
    assert r.success_rate_pct == 100.0
    r = R.reg_summary(df.filter(F.col("action") != "ATTEMPT")).collect()[0]
    assert r.success_rate_pct is None


def test_age_groups_and_avg(spark):
    rows = [{"_id": str(i), "action": "REGISTERED", "age": a} for i, a in enumerate([17, 24, 25, 64, 65, None])]
    df = log(spark, rows)
    got = {r.age_group: r.n for r in R.reg_age_groups(df).collect()}
    assert got == {"18-24": 2, "25-34": 1, "55-64": 1, "65+": 1}
    assert R.reg_avg_age(log(spark, [{"_id": "x", "action": "LOGIN"}])).collect()[0].avg_age is None


def test_recent_bounds(spark):
    as_of = R.instant("2025-07-01T00:00:00Z")
    rows = [
        {"_id": "a", "timestamp": "2025-06-01T00:00:00Z"},
        {"_id": "b", "timestamp": "2025-05-31T23:59:59.999999Z"},
        {"_id": "c", "timestamp": "2025-08-01T00:00:00Z"},
        {"_id": "d", "timestamp": None},
    ]
    got = sorted(r.log_id for r in R.log_recent(log(spark, rows), as_of, 30).collect())
    assert got == ["a", "c"]


def test_weekly_merges_years_and_high_days(spark):
    rows = [
        {"_id": "1", "category": "LOGIN", "timestamp": "2024-01-01T10:00:00Z"},
        {"_id": "2", "category": "LOGIN", "timestamp": "2024-12-30T10:00:00Z"},
    ]
    df = log(spark, rows)
    assert [(r.week, r.n) for r in R.login_weekly(df).collect()] == [(1, 2)]
    assert len(R.login_weekly(df, by_year=True).collect()) == 2
    days = [{"_id": f"d{i}", "category": "LOGIN", "timestamp": "2024-03-01T10:00:00Z"} for i in range(2)]
    days += [{"_id": f"e{i}", "category": "LOGIN", "timestamp": "2024-03-02T10:00:00Z"} for i in range(3)]
    assert [(r.date, r.n) for r in R.login_high_days(log(spark, days), 2).collect()] == [("2024-03-02", 3)]


def test_login_reasons_failed_only(spark):
    df = log(spark, [{"_id": "1", "category": "LOGIN", "status": "true", "reason": "already_logged_in"}])
    assert [r.n for r in R.login_reasons(df).collect()] == [1]
    assert R.login_reasons(df, failed_only=True).collect() == []


def test_reset_summary(spark):
    rows = [
        {"_id": "1", "email_id": "a@example.com", "category": "PASSWORD_RESET", "action": "TOKEN_GENERATED"},
        {"_id": "2", "email_id": "a@example.com", "category": "PASSWORD_RESET", "action": "ATTEMPT", "status": "false"},
        {"_id": "3", "email_id": "a@example.com", "category": "PASSWORD_RESET", "action": "ATTEMPT", "status": "true"},
    ]
    r = C.password_reset_report(log(spark, rows)).collect()[0]
    assert (r.total_users, r.avg_resets, r.max_resets, r.total_resets) == (1, 3.0, 3, 3)
    r = C.password_reset_report(log(spark, rows).limit(0)).collect()[0]
    assert (r.total_users, r.avg_resets, r.max_resets, r.total_resets) == (0, None, None, 0)


def test_verification_latency_and_summary(spark):
    df = log(spark, SIX)
    lat = R.verify_latency(df.filter(F.col("category") == "VERIFICATION")).collect()
    assert [(r.attempts, r.time_taken_secs) for r in lat] == [(1, 21)]
    rows = [
        {"_id": "t1", "email_id": "a@example.com", "category": "VERIFICATION", "action": "TOKEN_GENERATED", "timestamp": "2024-01-01T00:00:00Z"},
        {"_id": "s1", "email_id": "a@example.com", "category": "VERIFICATION", "action": "ATTEMPT", "status": "true", "attempt_number": 2, "timestamp": "2024-01-01T00:01:00Z"},
        {"_id": "s2", "email_id": "a@example.com", "category": "VERIFICATION", "action": "ATTEMPT", "status": "true", "attempt_number": 1, "timestamp": "2024-01-02T00:01:00Z"},
        {"_id": "t2", "email_id": "b@example.com", "category": "VERIFICATION", "action": "TOKEN_GENERATED", "timestamp": "2024-01-01T00:00:00Z"},
        {"_id": "n1", "email_id": None, "category": "VERIFICATION", "action": "TOKEN_GENERATED", "timestamp": "2024-01-01T00:00:00Z"},
    ]
    v = log(spark, rows)
    first = R.verify_first_success(v).collect()[0]
    assert first.success_time == dt.datetime(2024, 1, 1, 0, 1) and first.attempts == 1
    assert C.verification_report(v).collect()[0].success_pct == 100.0
    assert C.verification_report(v, include_pending=True).collect()[0].success_pct == 50.0
    early = log(spark, [
        {"_id": "s", "email_id": "c@example.com", "category": "VERIFICATION", "action": "ATTEMPT", "status": "true", "attempt_number": 1, "timestamp": "2024-01-01T00:00:00Z"},
        {"_id": "t", "email_id": "c@example.com", "category": "VERIFICATION", "action": "TOKEN_GENERATED", "timestamp": "2024-01-01T00:00:10Z"},
    ])
    assert R.verify_latency(early).collect()[0].time_taken_secs == -10


def test_registration_report_sections(spark):
    df = log(spark, SIX)
    rows = C.registration_report(df, R.instant("2025-01-10T00:00:00Z"), 30).collect()
    by = {(r.section, r.group_key, r.action): (r.n, r.value) for r in rows}
    assert by[("attempts", None, None)][0] == 2
    assert by[("success_rate_pct", None, None)][1] == 50.0
    assert by[("avg_age", None, None)][1] == 34.0
    assert by[("daily", "2024-12-30", "LOGIN")][0] == 1
    login = C.login_report(df.filter(F.col("category") == "LOGIN")).collect()
    totals = {}
    for r in login:
        totals[r.section] = totals.get(r.section, 0) + r.n
    assert totals["status"] == totals["daily"] == totals["weekly"] == totals["monthly"] == 1


def test_registration_report_of_an_empty_log_has_its_totals(spark):
    rows = C.registration_report(log(spark, SIX).limit(0), dt.datetime(2025, 1, 1)).collect()
    got = {r.section: (r.n, r.value) for r in rows}
    assert got == {"attempts": (0, None), "registered": (0, None), "success_rate_pct": (None, None), "avg_age": (None, None)}
