"""Analytics jobs over the audit log and the account snapshot."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.operators import activity as AC
from authtrail.operators import scoring as SC
from authtrail.operators import sketches as SK
from authtrail.operators.graph import shared_value_clusters
from authtrail.operators.reports import instant
from authtrail.plans.report_jobs import REPORT_AS_OF, audit_rows
from authtrail.session import run_folder, use_utc
from authtrail.sources.tables import current_accounts, load_users, read_audit_log, table_path

# Training/test split instant of the login-failure model.
MODEL_SPLIT = "2025-04-01T00:00:00Z"


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return current_accounts(load_users(spark, table_path(data_dir, "users")))


def daily_active_users(spark, data_dir):
    return AC.daily_active_users(audit_rows(spark, data_dir, where=F.col("category") == "LOGIN"))


def monthly_active_users(spark, data_dir):
    return AC.monthly_active_users(audit_rows(spark, data_dir, where=F.col("category") == "LOGIN"))


def hourly_weekday_heatmap(spark, data_dir):
    return AC.hourly_weekday_heatmap(audit_rows(spark, data_dir))


def registration_failure_reasons(spark, data_dir):
    return AC.registration_failure_reasons(audit_rows(spark, data_dir, where=F.col("category") == "REGISTRATION"))


def user_activity_profile(spark, data_dir):
    return AC.user_activity_profile(audit_rows(spark, data_dir))


def brute_force_suspects(spark, data_dir):
    return AC.brute_force_suspects(audit_rows(spark, data_dir, where=F.col("category") == "LOGIN"))


def ip_registration_burst(spark, data_dir):
    return AC.ip_registration_burst(audit_rows(spark, data_dir, where=F.col("ip_address").isNotNull()))


def registration_funnel(spark, data_dir):
    cond = (F.col("action") == "REGISTERED") | F.col("category").isin("VERIFICATION", "LOGIN")
    return AC.registration_funnel(audit_rows(spark, data_dir, where=cond))


def weekly_cohort_retention(spark, data_dir):
    cond = (F.col("action") == "REGISTERED") | (F.col("category") == "LOGIN")
    return AC.weekly_cohort_retention(audit_rows(spark, data_dir, where=cond))


def token_failure_breakdown(spark, data_dir):
    return AC.token_failure_breakdown(audit_rows(spark, data_dir, where=F.col("category").isin("VERIFICATION", "PASSWORD_RESET")))


def verification_latency_per_episode(spark, data_dir):
    return AC.verification_latency_per_episode(audit_rows(spark, data_dir, where=F.col("category") == "VERIFICATION"))


def approx_verification_latency_quantiles(spark, data_dir):
    return AC.approx_verification_latency_quantiles(
        audit_rows(spark, data_dir, where=F.col("category").isin("VERIFICATION", "PASSWORD_RESET"))
    )


def reset_after_failed_login(spark, data_dir):
    return AC.reset_after_failed_login(audit_rows(spark, data_dir, where=F.col("category").isin("LOGIN", "PASSWORD_RESET")))


def log_quality_report(spark, data_dir):
    use_utc(spark)
    return AC.log_quality_report(read_audit_log(spark, table_path(data_dir, "audit_log")))


def log_account_reconcile(spark, data_dir):
    logs = audit_rows(spark, data_dir, where=(F.col("action") == "REGISTERED") & F.col("user_id").isNotNull())
    return AC.log_account_reconcile(logs, _accounts(spark, data_dir))


def dormant_accounts(spark, data_dir):
    logs = audit_rows(spark, data_dir, where=F.col("category") == "LOGIN")
    return AC.dormant_accounts(logs, _accounts(spark, data_dir), instant(REPORT_AS_OF), 90)


def unverified_backlog(spark, data_dir):
    logs = audit_rows(spark, data_dir, where=F.col("category") == "VERIFICATION")
    return AC.unverified_backlog(logs, _accounts(spark, data_dir), instant(REPORT_AS_OF))


def approx_distinct_accounts_daily(spark, data_dir):
    return SK.approx_distinct_accounts_daily(audit_rows(spark, data_dir))


def approx_heavy_hitter_accounts(spark, data_dir):
    return SK.heavy_hitter_accounts(audit_rows(spark, data_dir), 0.01)


def shared_ip_account_clusters(spark, data_dir):
    cond = (F.col("category") == "REGISTRATION") & (F.col("action") == "ATTEMPT") & F.col("ip_address").isNotNull()
    rows = AC.with_account(audit_rows(spark, data_dir, where=cond, ))
    pairs = rows.select("account", F.col("ip_address").alias("value"))
    return shared_value_clusters(pairs, 2)


def account_anomaly_scores(spark, data_dir):
    return SC.account_anomaly_scores(audit_rows(spark, data_dir))


def login_failure_model(spark, data_dir):
    """Train, save the model with its feature list and metrics, return test scores."""
    root = run_folder(spark, "login_failure_model")
    # The feature pipeline (history windows, as-of join) feeds the priors,
    # the fit and the scoring; writing it once cuts that lineage.
    SC.login_failure_examples(audit_rows(spark, data_dir)).write.parquet(f"{root}/examples")
    examples = spark.read.parquet(f"{root}/examples")
    res = SC.train_login_failure_model(examples, instant(MODEL_SPLIT))
    res.model.write().save(f"{root}/model")
    spark.createDataFrame([(json.dumps(res.features),)], "features string").coalesce(1).write.json(f"{root}/features")
    scores = res.scores
    scores.write.parquet(f"{root}/scores")
    stored = spark.read.parquet(f"{root}/scores")
    SC.evaluate_scores(stored).write.json(f"{root}/metrics")
    return stored.select("log_id", "p_fail")


# ------------------------------------------------------------------ batch forms of the stream queries


def stream_late_arrivals(spark, data_dir):
    return AC.late_arrivals(audit_rows(spark, data_dir))


def token_renewal_exposure(spark, data_dir):
    """Tokens renewed by later account changes, per month of issue."""
    cond = F.col("category").isin("LOGIN", "VERIFICATION", "PASSWORD_RESET")
    return AC.token_renewal_exposure(audit_rows(spark, data_dir, where=cond))


def token_abandonment(spark, data_dir):
    """Tokens never tried, per category and month of issue."""
    return AC.token_abandonment(audit_rows(spark, data_dir, where=F.col("category").isin("VERIFICATION", "PASSWORD_RESET")))
