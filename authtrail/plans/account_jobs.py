"""Account jobs over the project's account and request tables.

Batch jobs write the next snapshot, the outcomes and the events as one new
version under the work root and return the outcomes read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.operators import accounts as A
from authtrail.operators.near_misses import email_near_misses as near_misses
from authtrail.operators.reports import instant
from authtrail.plans.report_jobs import REPORT_AS_OF
from authtrail.session import run_folder, use_utc
from authtrail.sources.tables import (
    current_accounts,
    load_user_details,
    load_users,
    read_named,
    table_path,
)
from authtrail.sources.writers import log_append, publish_version, read_log_table, read_version

# Setting that holds the token secret.  There is no default: whoever knows the
# secret can compute every issued token.
TOKEN_SECRET_CONF = "spark.authtrail.tokenSecret"


def _token_secret(spark: SparkSession) -> str:
    secret = spark.conf.get(TOKEN_SECRET_CONF, None)
    if not secret:
        raise RuntimeError(f"set {TOKEN_SECRET_CONF} before issuing tokens")
    return secret


def _users(spark, data_dir) -> DataFrame:
    use_utc(spark)
    return load_users(spark, table_path(data_dir, "users"))


def _current(spark, data_dir) -> DataFrame:
    return current_accounts(_users(spark, data_dir))


def _publish(spark: SparkSession, job: str, result) -> str:
    tables = {k: v for k, v in result._asdict().items()}
    return publish_version(run_folder(spark, job), tables)


# ------------------------------------------------------------------ snapshots


def account_snapshot_load(spark, data_dir):
    """Users in canonical form; user_details is loaded and checked alongside."""
    load_user_details(spark, table_path(data_dir, "user_details"))
    return _users(spark, data_dir)


def users_snapshot_merge(spark, data_dir):
    """Current account per user id, written as a new snapshot version with a superseded count."""
    users = _users(spark, data_dir)
    merged = A.snapshot_merge(users)
    stats = users.agg(F.count(F.lit(1)).alias("rows")).crossJoin(merged.agg(F.count(F.lit(1)).alias("current"))).select(
        "rows", "current", (F.col("rows") - F.col("current")).alias("superseded")
    )
    base = publish_version(run_folder(spark, "users_snapshot_merge"), {"users": merged, "merge_stats": stats})
    return read_version(spark, base, "users")


def account_state_history(spark, data_dir):
    """Type-2 account history, merged into a history table (idempotent)."""
    users = _users(spark, data_dir)
    hist = A.account_state_history(users)
    root = run_folder(spark, "account_state_history")
    hist.write.parquet(f"{root}/history-1")
    again = A.merge_history(spark.read.parquet(f"{root}/history-1"), A.account_state_history(users))
    again.write.parquet(f"{root}/history-2")
    return spark.read.parquet(f"{root}/history-2")


def account_integrity(spark, data_dir):
    use_utc(spark)
    return A.account_integrity(_users(spark, data_dir), load_user_details(spark, table_path(data_dir, "user_details")))


def email_domain_summary(spark, data_dir):
    from authtrail.operators.activity import email_domain_summary as f

    return f(_current(spark, data_dir))


def age_band_verification(spark, data_dir):
    from authtrail.operators.activity import age_band_verification as f

    return f(_current(spark, data_dir), load_user_details(spark, table_path(data_dir, "user_details")))


# ------------------------------------------------------------------ lookups


def password_screen(spark, data_dir):
    use_utc(spark)
    return A.password_screen(read_named(spark, data_dir, "registration_requests"))


def email_exists(spark, data_dir):
    use_utc(spark)
    return A.email_exists(read_named(spark, data_dir, "registration_requests"), _users(spark, data_dir))


def email_near_misses(spark, data_dir):
    """Accounts that people may have meant by emails that no account has, at logins and token requests."""
    requests = [read_named(spark, data_dir, name) for name in ("login_attempts", "token_requests")]
    return near_misses(requests, read_named(spark, data_dir, "users"))


def account_lookup(spark, data_dir):
    use_utc(spark)
    return A.account_lookup(read_named(spark, data_dir, "login_attempts"), _current(spark, data_dir))


def token_check(spark, data_dir):
    use_utc(spark)
    return A.token_check(read_named(spark, data_dir, "token_attempts"), _current(spark, data_dir))


def token_check_as_of(spark, data_dir):
    use_utc(spark)
    return A.token_check_as_of(read_named(spark, data_dir, "token_attempts"), read_named(spark, data_dir, "issued_tokens"))


def account_assign_ids(spark, data_dir):
    use_utc(spark)
    reqs = read_named(spark, data_dir, "registration_requests").select("request_id", "ts")
    details = load_user_details(spark, table_path(data_dir, "user_details"))
    return A.assign_ids(reqs, _users(spark, data_dir), details).select("request_id", "user_id", "reg_id")


# ------------------------------------------------------------------ batches


def registration_batch(spark, data_dir):
    use_utc(spark)
    users = _users(spark, data_dir)
    details = load_user_details(spark, table_path(data_dir, "user_details"))
    reqs = read_named(spark, data_dir, "registration_requests")
    res = A.account_register(reqs, current_accounts(users), details, raw_users=users)
    base = _publish(spark, "registration_batch", res)
    return read_version(spark, base, "outcomes")


def token_issue(spark, data_dir):
    reqs = read_named(spark, data_dir, "token_requests")
    res = A.token_issue(reqs, _current(spark, data_dir), _token_secret(spark))
    base = _publish(spark, "token_issue", res)
    return read_version(spark, base, "outcomes")


def email_verification_batch(spark, data_dir):
    atts = read_named(spark, data_dir, "token_attempts").filter(F.col("purpose") == "verification")
    res = A.account_verify(atts, _current(spark, data_dir), max_attempts=2)
    base = _publish(spark, "email_verification_batch", res)
    return read_version(spark, base, "outcomes")


def password_reset_batch(spark, data_dir):
    atts = read_named(spark, data_dir, "token_attempts").filter(F.col("purpose") == "password_reset")
    res = A.password_reset(atts, _current(spark, data_dir), max_attempts=2)
    base = _publish(spark, "password_reset_batch", res)
    return read_version(spark, base, "outcomes")


def login_batch(spark, data_dir):
    atts = read_named(spark, data_dir, "login_attempts")
    res = A.login_apply(atts, _current(spark, data_dir), max_attempts=3)
    base = _publish(spark, "login_batch", res)
    return read_version(spark, base, "outcomes")


def login_requests_in_order(spark, data_dir):
    """Every login request served in turn, also where an account has several in the batch."""
    atts = read_named(spark, data_dir, "login_attempts")
    res = A.login_apply(atts, _current(spark, data_dir), max_attempts=3, serve_all=True)
    base = _publish(spark, "login_requests_in_order", res)
    return read_version(spark, base, "outcomes")


def token_requests_in_order(spark, data_dir):
    """Every token request served in turn, also where an account has several in the batch."""
    reqs = read_named(spark, data_dir, "token_requests")
    res = A.token_issue(reqs, _current(spark, data_dir), _token_secret(spark), serve_all=True)
    base = _publish(spark, "token_requests_in_order", res)
    return read_version(spark, base, "outcomes")


def verification_requests_in_order(spark, data_dir):
    """Every email verification served in turn, also where an account has several in the batch."""
    atts = read_named(spark, data_dir, "token_attempts").filter(F.col("purpose") == "verification")
    res = A.account_verify(atts, _current(spark, data_dir), max_attempts=2, serve_all=True)
    base = _publish(spark, "verification_requests_in_order", res)
    return read_version(spark, base, "outcomes")


def reset_requests_in_order(spark, data_dir):
    """Every password reset served in turn, each renewing the token for those after it."""
    atts = read_named(spark, data_dir, "token_attempts").filter(F.col("purpose") == "password_reset")
    res = A.password_reset(atts, _current(spark, data_dir), max_attempts=2, serve_all=True)
    base = _publish(spark, "reset_requests_in_order", res)
    return read_version(spark, base, "outcomes")


def account_event_log(spark, data_dir, log_path: str | None = None):
    """Append the events of all account batches to the stored log and return them.

    Each batch is applied to the given snapshot.  ``log_path`` is the flat log
    table (a new one by default).  Event ids repeat on a rerun, so appending
    the same requests again adds nothing.
    """
    users, accounts = _users(spark, data_dir), _current(spark, data_dir)
    table = lambda name: read_named(spark, data_dir, name)
    typed = table("token_attempts")
    batches = [
        A.account_register(table("registration_requests"), accounts, load_user_details(spark, table_path(data_dir, "user_details")), raw_users=users),
        A.token_issue(table("token_requests"), accounts, _token_secret(spark)),
        A.account_verify(typed.filter(F.col("purpose") == "verification"), accounts),
        A.password_reset(typed.filter(F.col("purpose") == "password_reset"), accounts),
        A.login_apply(table("login_attempts"), accounts),
    ]
    root = run_folder(spark, "account_event_log")
    for number, batch in enumerate(batches):
        batch.events.write.parquet(f"{root}/events/batch={number}")
    events = spark.read.parquet(f"{root}/events").drop("batch")
    log_path = log_path or f"{root}/log"
    log_append(spark, A.as_log_rows(events), log_path, root)
    return read_log_table(spark, log_path).join(events.select("log_id"), "log_id", "left_semi").select(*A.EVENT_COLUMNS)


def logout_batch(spark, data_dir):
    reqs = read_named(spark, data_dir, "logout_requests")
    nxt = A.logout_apply(reqs, _current(spark, data_dir))
    base = publish_version(run_folder(spark, "logout_batch"), {"users": nxt})
    return read_version(spark, base, "users")


def session_expire(spark, data_dir):
    as_of = instant(REPORT_AS_OF)
    pred = (
        F.coalesce(F.col("is_logged_in"), F.lit(False))
        & F.col("last_modified").isNotNull()
        & (F.col("last_modified") < as_of - F.expr("INTERVAL 24 HOURS"))
    )
    return A.session_expire(_current(spark, data_dir), pred, as_of)


def notification_outbox(spark, data_dir):
    from authtrail.plans.report_jobs import audit_rows

    cond = F.col("action").isin("TOKEN_GENERATED", "REGISTERED")
    out = A.notification_outbox(audit_rows(spark, data_dir, where=cond))
    base = publish_version(run_folder(spark, "notification_outbox"), {"outbox": out})
    return read_version(spark, base, "outbox")
