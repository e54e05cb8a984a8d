"""Login sessions kept up to date from the live command stream.

Every micro-batch is stored, and the sessions of the accounts that it touches are
worked out again from all their commands.  So a late command counts in its place,
also where it ends or splits a session that was reported before; other accounts
are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.functions import account_key
from authtrail.operators.replay import login_sessions, replay_commands
from authtrail.schemas import COMMAND_FEED_SCHEMA
from authtrail.streaming.log_streams import read_batches, stream_sink, write_batch_once

SESSIONS = "seq long, email_id string, started timestamp, ended timestamp, ended_by string, duration_secs double, refused long"


def start_sessions(spark: SparkSession, source: str, accounts: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Read command files as they arrive and keep the sessions of their accounts under ``out``.

    ``accounts`` is the snapshot before the stream began.  A micro-batch that is
    repeated after a failure replaces nothing and adds nothing.
    """
    reader = spark.readStream.schema(COMMAND_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = write_batch_once(batch.withColumn("account", account_key("email_id")), f"{out}/commands", batch_id)
        touched = new.filter("account IS NOT NULL").select("account").distinct()
        history = read_batches(batch.sparkSession, f"{out}/commands", new.schema).filter(F.col("batch") <= batch_id)
        history = history.join(touched, "account", "left_semi").drop("account", "batch")
        # An account that lost its only session still gets a row, which hides the old one.
        write_batch_once(touched.join(login_sessions(replay_commands(history, accounts)), "account", "left"), f"{out}/sessions", batch_id)

    return stream_sink(reader.parquet(source), sink, checkpoint)


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions as they stand: each account's from the last micro-batch that touched it."""
    rows = read_batches(spark, f"{out}/sessions", T.StructType([T.StructField("account", T.StringType())] + T.StructType.fromDDL(SESSIONS).fields))
    latest = rows.groupBy("account").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["account", "batch"]).filter("seq IS NOT NULL").drop("account", "batch")
