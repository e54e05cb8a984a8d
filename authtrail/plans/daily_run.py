"""One day's account work end to end.

Registrations, token issues, verification, password resets, logins, logouts
and session expiry are applied in that order, each to the snapshot the
previous step produced.  Every step's snapshot is written under the run
folder and read back, which cuts the lineage between steps (a lost executor
recomputes one step, not the whole day).  The final users and user_details
snapshots, all outcomes and all events are published together as one
version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.operators import accounts as A
from authtrail.plans.account_jobs import _token_secret
from authtrail.session import run_folder, use_utc
from authtrail.sources.tables import current_accounts, load_user_details, load_users, read_named, table_path
from authtrail.sources.writers import publish_version, read_version

SESSION_HOURS = 24


def _outcomes(step: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(step).alias("step"), "request_id", "outcome")


def account_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all of a day's request tables; return every request's outcome per step."""
    use_utc(spark)
    run = run_folder(spark, "account_daily_run")
    raw_users = load_users(spark, table_path(data_dir, "users"))
    details = load_user_details(spark, table_path(data_dir, "user_details"))
    accounts = current_accounts(raw_users)

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = f"{run}/steps/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    outcomes, events = [], []

    reg = A.account_register(read_named(spark, data_dir, "registration_requests"), accounts, details, raw_users=raw_users)
    accounts = stage("users_1_registered", reg.users)
    details = stage("user_details", reg.user_details)
    outcomes.append(_outcomes("registration", reg.outcomes))
    events.append(reg.events)

    res = A.token_issue(read_named(spark, data_dir, "token_requests"), accounts, _token_secret(spark))
    accounts = stage("users_2_tokens", res.users)
    outcomes.append(_outcomes("token_issue", res.outcomes))
    events.append(res.events)

    atts = read_named(spark, data_dir, "token_attempts")
    res = A.account_verify(atts.filter(F.col("purpose") == "verification"), accounts, 2)
    accounts = stage("users_3_verified", res.users)
    outcomes.append(_outcomes("verification", res.outcomes))
    events.append(res.events)

    res = A.password_reset(atts.filter(F.col("purpose") == "password_reset"), accounts, 2)
    accounts = stage("users_4_reset", res.users)
    outcomes.append(_outcomes("password_reset", res.outcomes))
    events.append(res.events)

    res = A.login_apply(read_named(spark, data_dir, "login_attempts"), accounts, 3)
    accounts = stage("users_5_login", res.users)
    outcomes.append(_outcomes("login", res.outcomes))
    events.append(res.events)

    logouts = read_named(spark, data_dir, "logout_requests")
    accounts = stage("users_6_logout", A.logout_apply(logouts, accounts))
    known = accounts.select("user_id")
    outcomes.append(
        logouts.join(known.withColumn("k", F.lit(True)), "user_id", "left").select(
            F.lit("logout").alias("step"),
            "request_id",
            F.when(F.col("k"), "logged_out").otherwise("unknown").alias("outcome"),
        )
    )

    # Expire sessions idle for a day at the end of the batch's time range.
    requests = ("registration_requests", "token_requests", "token_attempts", "login_attempts", "logout_requests")
    times = reduce(DataFrame.union, [read_named(spark, data_dir, name).select("ts") for name in requests])
    end = times.agg(F.max("ts").alias("end"))
    with_end = accounts.crossJoin(F.broadcast(end))
    pred = F.coalesce(F.col("is_logged_in"), F.lit(False)) & (F.col("last_modified") < F.col("end") - F.make_dt_interval(hours=F.lit(SESSION_HOURS)))
    final_users = A.session_expire(with_end, pred, F.col("end"))

    all_outcomes = outcomes[0]
    for o in outcomes[1:]:
        all_outcomes = all_outcomes.unionByName(o)
    all_events = events[0]
    for e in events[1:]:
        all_events = all_events.unionByName(e)
    base = publish_version(
        f"{run}/published",
        {"users": final_users, "user_details": details, "outcomes": all_outcomes, "events": all_events},
    )
    return read_version(spark, base, "outcomes")
