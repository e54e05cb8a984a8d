"""Jobs on what accounts do one step after another, and on rebuilding or releasing the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.operators import journeys as J
from authtrail.plans.report_jobs import audit_rows
from authtrail.session import run_folder, use_utc
from authtrail.sources.tables import read_named
from authtrail.sources.writers import publish_version, read_version

# Setting that holds the key of the pseudonyms; whoever knows it can tell whose rows are whose.
PSEUDONYM_SECRET_CONF = "spark.authtrail.pseudonymSecret"


def journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which step follows which in all accounts' activity."""
    return J.journey_transitions(audit_rows(spark, data_dir))


def account_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins right after five or more failed ones."""
    return J.account_takeover_suspects(audit_rows(spark, data_dir, where=F.col("category").isin("LOGIN", "PASSWORD_RESET")))


def login_attempt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between consecutive password attempts of each login request."""
    use_utc(spark)
    return J.login_attempt_gaps(read_named(spark, data_dir, "timed_logins"))


def account_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and profile tables rebuilt from the log, published as one version."""
    root = run_folder(spark, "account_restore")
    J.restore_accounts(audit_rows(spark, data_dir)).write.parquet(f"{root}/restored")
    restored = spark.read.parquet(f"{root}/restored")
    accounts = restored.select("account", "user_id", "email_id", "last_modified", "is_verified", "token")
    profiles = restored.select("account", "reg_id", "user_id", "name", "age")
    base = publish_version(root, {"users": accounts, "user_details": profiles})
    both = read_version(spark, base, "users").join(read_version(spark, base, "user_details").drop("user_id"), "account")
    return both.select(restored.columns)


def analyst_log_release(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The log without personal data, written as a table; ``secret`` keys the pseudonyms."""
    secret = secret or spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        raise RuntimeError(f"pass a secret or set {PSEUDONYM_SECRET_CONF} before releasing the log")
    path = f"{run_folder(spark, 'analyst_log_release')}/log"
    J.release_to_analysts(audit_rows(spark, data_dir), secret).write.parquet(path)
    return spark.read.parquet(path)
