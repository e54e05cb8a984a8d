"""What accounts do one step after another: journeys, break-in suspects and the pace of attempts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions import account_key, is_success_status
from authtrail.operators.activity import timed, with_account
from authtrail.operators.temporal import first_after, time_bucket

JOURNEY_BREAK_SECONDS = 30 * 60


def journey_transitions(logs: DataFrame, break_seconds: int = JOURNEY_BREAK_SECONDS) -> DataFrame:
    """How often each step (category/action/result) leads to each other one, and how fast.

    A row leads to its account's next row, or to ``end`` when none comes within
    ``break_seconds``.  ``share_pct`` is the share of a step's rows that go there.
    """
    result = (
        F.when(F.col("status").isin("true", "success"), "ok").when(F.col("status").isin("false", "failed"), "failed").otherwise("none")
    )
    rows = with_account(timed(logs))
    rows = rows.select("account", "ts", "log_id", F.concat_ws("/", "category", "action", result).alias("from_step"))
    rows = first_after(rows, ["account"], F.lit(True), ["from_step"], "next", within_seconds=break_seconds)
    seconds = (F.unix_micros("next.ts") - F.unix_micros("ts")) / 1e6
    counted = rows.groupBy("from_step", F.coalesce("next.from_step", F.lit("end")).alias("to_step")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(seconds).alias("avg_secs")
    )
    # One row per pair of steps: a few hundred at most.
    of_step = F.sum("n").over(Window.partitionBy("from_step"))
    return counted.select("from_step", "to_step", "n", (100 * F.col("n") / of_step).alias("share_pct"), "avg_secs")


def account_takeover_suspects(logs: DataFrame, min_failures: int = 5, reset_hours: int = 24) -> DataFrame:
    """Successful logins that follow at least ``min_failures`` failed ones since the last success.

    ``reset_after`` tells whether a password reset token was issued within
    ``reset_hours`` after the login.
    """
    login, reset = F.col("category") == "LOGIN", (F.col("category") == "PASSWORD_RESET") & (F.col("action") == "TOKEN_GENERATED")
    rows = with_account(timed(logs)).filter(login | reset)
    # Resets have no ``ok``.
    rows = rows.select("account", "ts", F.when(login, F.col("log_id")).alias("log_id"), F.when(login, is_success_status("status")).alias("ok"))
    # Dealt out as first_after needs them, before it adds columns of its own.
    rows = rows.repartition("account", time_bucket("ts"))
    is_reset, failed = F.col("ok").isNull(), ~F.col("ok")
    rows = first_after(rows, ["account"], F.col("ok"), [], "login", needed=failed).filter(is_reset | (failed & F.col("login").isNotNull()))
    # Failed logins are grouped by the success that they lead to, resets by their own time.
    event = F.when(is_reset, F.struct("ts", "log_id")).otherwise(F.col("login"))
    both = (
        rows.groupBy("account", is_reset.alias("is_reset"), event.alias("event"))
        .agg(F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_failure"), F.max("ts").alias("last_failure"))
        .filter(F.col("is_reset") | (F.col("failures") >= min_failures))
        .select("event.log_id", "account", "event.ts", "failures", "first_failure", "last_failure", "is_reset")
    )
    # A reset at the very time of the login counts: it comes after it in this order.
    both = first_after(both, ["account"], F.col("is_reset"), [], "reset", order=("ts", "is_reset"), within_seconds=reset_hours * 3600)
    return both.filter(~F.col("is_reset")).drop("is_reset").withColumn("reset_after", F.col("reset").isNotNull()).drop("reset")


def login_attempt_gaps(attempts: DataFrame) -> DataFrame:
    """Seconds from each password attempt's predecessor in its login request, negative where a clock ran behind.

    Attempts of a request are ordered by their number; copies count once.
    """
    once = attempts.groupBy("request_id", "attempt_number").agg(F.min("ts").alias("ts"))
    before = F.lag(F.unix_micros("ts")).over(Window.partitionBy("request_id").orderBy("attempt_number"))
    gaps = once.withColumn("gap_secs", (F.unix_micros("ts") - before) / 1e6)
    return gaps.filter(F.col("gap_secs").isNotNull()).select("request_id", "attempt_number", "gap_secs")


def restore_accounts(logs: DataFrame) -> DataFrame:
    """Accounts with their profiles as the log tells them, one row per registered account.

    Identity comes from the earliest registration, the token from the latest
    issue; ``last_modified`` is the last event that changed the account.
    Logouts leave no trace in the log.
    """
    rows = with_account(logs)
    of, does = F.col("category"), F.col("action")
    success = is_success_status("status")
    registered, issued = does == "REGISTERED", does == "TOKEN_GENERATED"
    verified = (of == "VERIFICATION") & (does == "ATTEMPT") & success
    reset = (of == "PASSWORD_RESET") & (does == "ATTEMPT") & success
    logged_in = (of == "LOGIN") & success & ~F.col("reason").eqNullSafe("already_logged_in")
    identity = ["email_id", "user_id", "reg_id", "name", "age"]
    return (
        rows.groupBy("account")
        .agg(
            F.min(F.when(registered, F.struct(F.col("ts").isNull().alias("untimed"), "ts", "log_id", *identity))).alias("first"),
            F.max(verified).alias("is_verified"),
            F.max(F.when(issued, F.struct("ts", "log_id", "token"))).alias("slot"),
            F.max(F.when(registered | issued | verified | reset | logged_in, F.col("ts"))).alias("last_modified"),
        )
        .filter(F.col("first").isNotNull())
        .select("account", *[f"first.{c}" for c in identity], "is_verified", "slot.token", "last_modified")
    )


def release_to_analysts(logs: DataFrame, secret: str) -> DataFrame:
    """The log without personal data: each account appears under a keyed pseudonym.

    The key travels inside the function, not as a value of the query plan,
    which Spark prints and logs.
    """

    def pseudonyms(batches):
        import hmac

        key = secret.encode()
        for accounts in batches:
            yield accounts.map(lambda a: hmac.digest(key, a.encode(), "sha256").hex(), na_action="ignore")

    pseudonyms.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    keyed = F.pandas_udf(pseudonyms, "string")
    return logs.select(
        "log_id", keyed(account_key("email_id")).alias("account_key"), "category", "action", "ts", "status", "attempt_number", "reason", "failure_reason"
    )
