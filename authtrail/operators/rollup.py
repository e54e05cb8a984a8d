"""A daily rollup of the log, kept as a table and refreshed when documents arrive.

The table's folder holds two tables: ``events``, the counted documents by month, and
``rollup``, the counts.  A refresh counts the days that got new documents again and
appends their rows under a higher load number; readers take each day's latest load.
Other days are not written, and months without new documents are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.functions import account_key
from authtrail.operators.accounts import pin
from authtrail.sources.writers import _table_exists, stored_ids_in_range

GROUPS = ["category", "action", "status", "reason"]
EVENTS_SCHEMA = "log_id string, category string, action string, status string, reason string, account string, day string, month string"
ROLLUP_SCHEMA = "day string, category string, action string, status string, reason string, n long, accounts long, load int"
# Day of documents without a readable time.
UNDATED = "undated"


def _count_days(events: DataFrame) -> DataFrame:
    counts = [F.count(F.lit(1)).alias("n"), F.count_distinct("account").alias("accounts")]
    return events.groupBy("day", *GROUPS).agg(*counts)


def refresh_rollup(spark: SparkSession, log: DataFrame, path: str) -> bool:
    """Bring the rollup at ``path`` up to date with flat log rows; return whether any were new.

    A log id counts once, as it came first; rows without one are left out.  The
    counts are written before the events: a refresh that broke off is repeated
    in full by the next one.
    """
    events, rollup = f"{path}/events", f"{path}/rollup"
    day = F.coalesce(F.date_format("ts", "yyyy-MM-dd"), F.lit(UNDATED))
    new = log.filter(F.col("log_id").isNotNull()).dropDuplicates(["log_id"])
    new = new.select("log_id", *GROUPS, account_key("email_id").alias("account"), day.alias("day"))
    new = new.withColumn("month", F.substring("day", 1, 7))
    stored = _table_exists(spark, events)
    if stored:
        new = new.join(stored_ids_in_range(spark, events, new), "log_id", "left_anti")
    new = pin(new)
    if new.isEmpty():
        return False
    touched = new
    if stored:
        before = spark.read.schema(EVENTS_SCHEMA).parquet(events)
        touched = new.unionByName(before.join(new.select("month", "day").distinct(), ["month", "day"], "left_semi"))
    load = 1
    if _table_exists(spark, rollup):
        load += spark.read.schema(ROLLUP_SCHEMA).parquet(rollup).agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]
    _count_days(touched).withColumn("load", F.lit(load)).write.mode("append").parquet(rollup)
    # Rebalancing gives each month few files and splits the largest months.
    new.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(events)
    return True


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Documents (``n``) and distinct accounts per UTC date, category, action, status and reason."""
    rows = spark.read.schema(ROLLUP_SCHEMA).parquet(f"{path}/rollup")
    latest = rows.groupBy("day").agg(F.max("load").alias("load"))
    return rows.join(latest, ["day", "load"]).select(F.nullif("day", F.lit(UNDATED)).alias("date"), *GROUPS, "n", "accounts")
