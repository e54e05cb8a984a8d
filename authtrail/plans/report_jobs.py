"""Report jobs over the project's audit-log table.

Each job filters the raw rows first (map-side), keeps one row per log id
(exact copies from overlapping exports), and then aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.functions import is_success_status
from authtrail.operators import reports as R
from authtrail.plans import combined_reports as C
from authtrail.sources.tables import flat_log, table_path

# Reference instant of the sample reports ("now" of the report run).
REPORT_AS_OF = "2025-07-01T00:00:00Z"


def audit_rows(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """The flat log of ``data_dir``'s audit_log, one row per log id (UTC session).

    ``where`` filters before de-duplication (see ``flat_log``).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return flat_log(spark, table_path(data_dir, "audit_log"), where=where)


def _cat(name: str):
    return F.col("category") == name


# --------------------------------------------------------------- log basics


def log_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored log row as a typed flat row; copies stay copies."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return flat_log(spark, table_path(data_dir, "audit_log"), dedupe=False)


def log_parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event time text and its parsed timestamp, one row per log id."""
    from authtrail.functions import parse_event_time
    from authtrail.sources.tables import read_audit_log

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    raw = read_audit_log(spark, table_path(data_dir, "audit_log")).select(
        F.col("_id").alias("log_id"), F.col("timestamp").alias("date_text")
    )
    return raw.dropDuplicates(["log_id"]).select("log_id", "date_text", parse_event_time("date_text").alias("ts"))


def log_success_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status and derived success flag, one row per log id."""
    return audit_rows(spark, data_dir).select("log_id", "status", "succeeded")


def log_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """VERIFICATION ATTEMPT rows that carry an input token; copies kept."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = flat_log(spark, table_path(data_dir, "audit_log"), dedupe=False)
    return R.log_filter(rows, "VERIFICATION", "ATTEMPT", ("input_token",)).select(
        "log_id", "email_id", "attempt_number", "input_token", "status"
    )


def log_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows from 30 days before the report instant onwards."""
    return audit_rows(spark, data_dir, where=R.recent_predicate(R.instant(REPORT_AS_OF), 30)).select(
        "log_id", "email_id", "category", "action", "ts"
    )


# --------------------------------------------------------------- registration


def reg_summary(spark, data_dir):
    return R.reg_summary(audit_rows(spark, data_dir))


def reg_flow(spark, data_dir):
    return R.reg_flow(audit_rows(spark, data_dir))


def reg_daily_trend(spark, data_dir):
    as_of = R.instant(REPORT_AS_OF)
    return R.reg_daily_trend(audit_rows(spark, data_dir, where=R.recent_predicate(as_of, 30)), as_of, 30)


def reg_attempt_status(spark, data_dir):
    return R.reg_attempt_status(audit_rows(spark, data_dir, where=F.col("action") == "ATTEMPT"))


def reg_age_groups(spark, data_dir):
    return R.reg_age_groups(audit_rows(spark, data_dir, where=(F.col("action") == "REGISTERED") & F.col("age").isNotNull()))


def reg_avg_age(spark, data_dir):
    return R.reg_avg_age(audit_rows(spark, data_dir, where=(F.col("action") == "REGISTERED") & F.col("age").isNotNull()))


def reg_weekday(spark, data_dir):
    return R.reg_weekday(audit_rows(spark, data_dir))


def registration_report(spark, data_dir):
    return C.registration_report(audit_rows(spark, data_dir), R.instant(REPORT_AS_OF), 30)


# --------------------------------------------------------------- login


def _logins(spark, data_dir, extra=None):
    cond = _cat("LOGIN") if extra is None else (_cat("LOGIN") & extra)
    return audit_rows(spark, data_dir, where=cond)


def login_status(spark, data_dir):
    return R.login_status(_logins(spark, data_dir))


def login_daily(spark, data_dir):
    return R.login_daily(_logins(spark, data_dir))


def login_weekly(spark, data_dir):
    return R.login_weekly(_logins(spark, data_dir))


def login_monthly(spark, data_dir):
    return R.login_monthly(_logins(spark, data_dir))


def login_high_days(spark, data_dir):
    return R.login_high_days(_logins(spark, data_dir), threshold=2)


def login_reasons(spark, data_dir):
    return R.login_reasons(_logins(spark, data_dir, F.col("reason").isNotNull()))


def login_failure_reasons(spark, data_dir):
    return R.login_reasons(_logins(spark, data_dir, F.col("reason").isNotNull()), failed_only=True)


def login_report(spark, data_dir):
    return C.login_report(_logins(spark, data_dir), threshold=2)


def report_head(spark, data_dir):
    daily = R.login_daily(_logins(spark, data_dir, F.col("ts").isNotNull()))
    return R.report_head(daily, ["date"], 10)


def login_success_by_attempt(spark, data_dir):
    return R.login_success_by_attempt(_logins(spark, data_dir))


# --------------------------------------------------------------- password reset


def reset_per_user(spark, data_dir):
    return R.reset_per_user(audit_rows(spark, data_dir, where=_cat("PASSWORD_RESET")))


def reset_successful_per_user(spark, data_dir):
    cond = _cat("PASSWORD_RESET") & (F.col("action") == "ATTEMPT") & is_success_status("status")
    return R.reset_per_user(audit_rows(spark, data_dir, where=cond), successful_only=True)


def password_reset_report(spark, data_dir):
    return C.password_reset_report(audit_rows(spark, data_dir, where=_cat("PASSWORD_RESET")))


# --------------------------------------------------------------- verification


def _verif(spark, data_dir):
    return audit_rows(spark, data_dir, where=_cat("VERIFICATION"))


def verify_first_token(spark, data_dir):
    return R.verify_first_token(_verif(spark, data_dir))


def verify_first_success(spark, data_dir):
    return R.verify_first_success(_verif(spark, data_dir))


def verify_latency(spark, data_dir):
    return R.verify_latency(_verif(spark, data_dir))


def verify_summary_pending(spark, data_dir):
    return C.verification_report(_verif(spark, data_dir), include_pending=True)


def verification_report(spark, data_dir):
    return C.verification_report(_verif(spark, data_dir))
