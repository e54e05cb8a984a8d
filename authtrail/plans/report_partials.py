"""The four reports from stored partial results, so that new documents cost only their own reading.

Each load of log rows adds two small tables of partial results: counts by day, and
figures by email.  Sums of counts and minima of times can be put together in any
order, so late events need no special care, and no load is ever rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.operators.accounts import pin
from authtrail.operators.reports import first_events, latency_of_firsts, reset_summary, verify_summary
from authtrail.plans.combined_reports import login_report, registration_report
from authtrail.streaming.log_streams import new_rows, read_batches, write_batch_once

DAYS = "category string, action string, status string, reason string, age long, ts timestamp, n long"
EMAILS = "email_id string, resets long, token_time timestamp, success_time timestamp, attempts long"


def add_load(log: DataFrame, path: str, load: int) -> None:
    """Add flat log rows to the partial results under ``path`` as load number ``load``.

    A log id counts once, in the load that brought it first; rows without one are
    left out.  Loads are numbered in order.  One that broke off is repeated with the
    same rows before the next; repeating a finished one changes nothing.
    """
    columns = ["log_id", "email_id", "category", "action", "status", "reason", "age", "attempt_number", "ts"]
    new = pin(new_rows(log.filter(F.col("log_id").isNotNull()), f"{path}/ids", load).select(*columns))
    # Only what a report reads of a row tells its counts apart.
    days = new.withColumns({
        "ts": F.date_trunc("day", "ts"),
        "reason": F.when(F.col("category") == "LOGIN", F.col("reason")),
        "age": F.when(F.col("action") == "REGISTERED", F.col("age")),
    })
    write_batch_once(days.groupBy("category", "action", "status", "reason", "age", "ts").agg(F.count(F.lit(1)).alias("n")), f"{path}/days", load)
    reset, verification = F.col("category") == "PASSWORD_RESET", (F.col("category") == "VERIFICATION") & F.col("email_id").isNotNull() & F.col("ts").isNotNull()
    emails = new.filter(reset | verification).groupBy("email_id").agg(F.count_if(reset).alias("resets"), *first_events(verification))
    write_batch_once(emails, f"{path}/emails", load)
    # The ids come last: a load that broke off before them is counted anew.
    write_batch_once(new.select("log_id"), f"{path}/ids", load)


def reports_from_partials(spark: SparkSession, path: str, as_of, days: int = 30) -> DataFrame:
    """All reports as (report, section, group_key, action, n, value), without reading the log.

    ``as_of``, from which the registration report's ``days`` count back, is the
    start of a UTC day.  The single rows of the password reset and verification
    reports become one row per figure, in ``value``.
    """
    by_day = read_batches(spark, f"{path}/days", T.StructType.fromDDL(DAYS))
    by_email = read_batches(spark, f"{path}/emails", T.StructType.fromDDL(EMAILS))
    by_email = by_email.groupBy("email_id").agg(F.sum("resets").alias("reset_count"), *[F.min(c).alias(c) for c in ("token_time", "success_time", "attempts")])
    figures = lambda row: row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("section"), F.col(c).cast("double").alias("value")) for c in row.columns])))
    reports = {
        "registration": registration_report(by_day, as_of, days, F.col("n")),
        "login": login_report(by_day.filter(F.col("category") == "LOGIN"), weight=F.col("n")),
        "password_reset": figures(reset_summary(by_email.filter("reset_count > 0"))),
        "verification": figures(verify_summary(latency_of_firsts(by_email))),
    }
    columns = ["report", "section", "group_key", "action", "n", "value"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [r.withColumn("report", F.lit(n)) for n, r in reports.items()]).select(*columns)
