"""Stateful streaming over the account command stream.

Commands are grouped by account and applied in order with
``applyInPandasWithState``; the per-account state lives in the checkpoint.
Spark does not order a group's rows, so each micro-batch sorts them by
``(ts, request_id, attempt_number, arrival)`` first.  A command ordered
before the last one already applied is flagged ``late`` and leaves the state
alone.  Account state is permanent (no timeout, no watermark); token expiry
is a comparison, not an eviction.
"""

from __future__ import annotations

import math
from collections import namedtuple
from functools import reduce
from operator import and_
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from authtrail.functions import account_key
from authtrail.schemas import ACCOUNT_COMMANDS_SCHEMA
from authtrail.session import run_folder

# The state functions run in Python workers; ship this module with them by
# value so executors need no separate installation of the package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
except (ImportError, AttributeError, ValueError):
    pass

TOKEN_TTL_US = 300 * 1_000_000
COMMAND_COLUMNS = [f.name for f in ACCOUNT_COMMANDS_SCHEMA.fields]


def command_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Command files as a stream; ``arrival_seq`` (position in arrival order) is optional."""
    from pyspark.sql import types as T

    schema = T.StructType(ACCOUNT_COMMANDS_SCHEMA.fields + [T.StructField("arrival_seq", T.LongType(), True)])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


# ------------------------------------------------------------------ redelivery


# Arrivals that are compared with each other in one task.
ARRIVALS_PER_CHUNK = 1 << 14


def flag_late(arrived: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Distinct commands with ``late``: an earlier arrival of the same email has a later time.

    ``arrival`` orders the rows; all of ``stored`` arrived before them.  An email's
    arrivals are cut into chunks, and the latest time of its earlier chunks is
    carried in, so a busy email is spread over many tasks.
    """
    rows = arrived.groupBy(*COMMAND_COLUMNS).agg(F.min("arrival").alias("arrival"))
    rows = rows.withColumn("_chunk", F.floor(F.col("arrival") / ARRIVALS_PER_CHUNK))
    latest = rows.groupBy("email_id", "_chunk").agg(F.max("ts").alias("_latest"))
    if stored is not None:
        latest = latest.unionByName(stored.groupBy("email_id").agg(F.max("ts").alias("_latest")).withColumn("_chunk", F.lit(-1).cast("long")))
    earlier = Window.partitionBy("email_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(F.col("email_id").alias("_email"), F.col("_chunk").alias("_of"), F.max("_latest").over(earlier).alias("_carried"))
    inside = Window.partitionBy("email_id", "_chunk").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_inside", F.max("ts").over(inside)).join(carried, F.col("email_id").eqNullSafe(F.col("_email")) & (F.col("_chunk") == F.col("_of")))
    return found.select(*COMMAND_COLUMNS, F.coalesce(F.col("ts") < F.greatest("_inside", "_carried"), F.lit(False)).alias("late"))


def start_command_dedup(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Drop exact redeliveries and flag commands older than an earlier arrival of the email.

    Each micro-batch is compared with the stored output, of which it reads only
    the time from its own oldest command on: neither a copy nor a later command
    can be older.  So there is no state that holds every command or email.  A
    replayed batch finds its rows stored and adds nothing.
    """
    from authtrail.sources.writers import _table_exists

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_, stored = batch.sparkSession, None
        # Without a position of their own, rows count in the order in which they are read.
        arrived = batch.withColumn("arrival", F.coalesce("arrival_seq", F.monotonically_increasing_id()))
        if _table_exists(spark_, out):
            oldest = batch.agg(F.min("ts")).first()[0]
            if oldest is None:
                return
            stored = spark_.read.parquet(out).filter(F.col("ts") >= oldest)
        rows = flag_late(arrived, stored)
        if stored is not None:
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in COMMAND_COLUMNS]
            rows = rows.alias("n").join(stored.alias("s"), reduce(and_, same), "left_anti")
        rows.write.mode("append").parquet(out)

    cmds = command_stream(spark, source, files_per_batch)
    return cmds.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_command_dedup(spark: SparkSession, out: str) -> DataFrame:
    """The de-duplicated commands with their late flags."""
    return spark.read.parquet(out).select(*COMMAND_COLUMNS, "late")


# ------------------------------------------------------------------ account state machine


STATE_OUT = (
    "account string, request_id long, ts timestamp, email_id string, kind string, attempt_number long, "
    "outcome string, is_verified boolean, is_logged_in boolean, has_token boolean, last_modified timestamp"
)
STATE_SCHEMA = (
    "present boolean, email string, token string, lm_us long, verified boolean, logged_in boolean, "
    "last_ts long, last_req long, last_att long"
)


_Command = namedtuple("_Command", "request_id email_id kind token attempt_number password_ok ts_us")


def apply_command(st: dict, c) -> str:
    """Apply one command to an account state dict; return the outcome."""
    kind = c.kind
    ts = int(c.ts_us)
    att = None if pd.isna(c.attempt_number) else int(c.attempt_number)
    if kind == "register":
        if st["present"]:
            return "email_already_exists"
        st.update(present=True, email=c.email_id, token=None, lm_us=ts, verified=False, logged_in=False)
        return "registered"
    if not st["present"]:
        return "unregistered" if kind == "login" else "unknown"
    if kind in ("issue_verify", "issue_reset"):
        if kind == "issue_verify" and st["verified"]:
            return "already_verified"
        st.update(token=None if pd.isna(c.token) else c.token, lm_us=ts)
        return "issued"
    if kind in ("verify", "reset"):
        if kind == "verify" and st["verified"]:
            return "already_verified"
        if att is not None and att > 2:
            return "ignored"
        typed = None if pd.isna(c.token) else c.token
        lm = st["lm_us"]
        valid = st["token"] is not None and typed == st["token"] and lm is not None and ts - lm < TOKEN_TTL_US
        if not valid:
            return "invalid_token"
        if kind == "verify":
            st.update(verified=True, lm_us=ts)
            return "verified"
        st.update(lm_us=ts)
        return "reset"
    if kind == "login":
        if not st["verified"]:
            return "unverified"
        ok = bool(c.password_ok) if not pd.isna(c.password_ok) else False
        if ok:
            if st["logged_in"]:
                return "already_logged_in"
            st.update(logged_in=True, lm_us=ts)
            return "success"
        return "denied" if att is not None and att >= 3 else "wrong_password"
    if kind in ("logout", "expire"):
        was = st["logged_in"]
        st.update(logged_in=False, token=None, lm_us=ts)
        return ("logged_out" if kind == "logout" else "expired") if was else "not_logged_in"
    return "unknown_kind"


def _state_group(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # Most accounts have few commands at a time: plain lists cost far less than pandas operations on each group.
    parts = list(pdfs)
    pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    ts_us = (pdf["ts"].astype("int64") // 1000).tolist()
    columns = {c: pdf[c].tolist() for c in _Command._fields if c != "ts_us"}
    commands = list(map(_Command._make, zip(*columns.values(), ts_us)))
    arrival = pdf["arrival_seq"].tolist() if "arrival_seq" in pdf else [0] * len(commands)
    nulls_first = lambda value: -math.inf if pd.isna(value) else value
    order = sorted(
        range(len(commands)),
        key=lambda i: (ts_us[i], nulls_first(commands[i].request_id), nulls_first(commands[i].attempt_number), nulls_first(arrival[i])),
    )
    names = ["present", "email", "token", "lm_us", "verified", "logged_in", "last_ts", "last_req", "last_att"]
    if state.exists:
        st = dict(zip(names, state.get))
    else:
        given = lambda name: None if f"snap_{name}" not in pdf or pd.isna(value := pdf[f"snap_{name}"].iat[order[0]]) else value
        st = dict.fromkeys(names) | dict(present=bool(given("present")), verified=False, logged_in=False)
        if st["present"]:
            lm_us = given("lm_us")
            st.update(
                email=given("email"),
                token=given("token"),
                lm_us=None if lm_us is None else int(lm_us),
                verified=bool(given("verified")),
                logged_in=bool(given("logged_in")),
            )
    outcomes = []
    for i in order:
        c = commands[i]
        place = (c.ts_us, int(c.request_id), -1 if pd.isna(c.attempt_number) else int(c.attempt_number))
        last = None if st["last_ts"] is None else (st["last_ts"], st["last_req"], st["last_att"])
        if last is not None and place <= last:
            outcome = "late"
        else:
            outcome = apply_command(st, c)
            st.update(last_ts=place[0], last_req=place[1], last_att=place[2])
        known = (bool(st["verified"]), bool(st["logged_in"]), st["token"] is not None, st["lm_us"]) if st["present"] else (None,) * 4
        outcomes.append((outcome, *known))
    state.update(tuple(st[n] for n in names))
    outcome, verified, logged_in, has_token, modified = zip(*outcomes)
    yield pd.DataFrame({
        "account": [key[0]] * len(order),
        "request_id": [commands[i].request_id for i in order],
        "ts": pdf["ts"].to_numpy()[order],
        "email_id": [commands[i].email_id for i in order],
        "kind": [commands[i].kind for i in order],
        "attempt_number": [commands[i].attempt_number for i in order],
        "outcome": outcome,
        "is_verified": verified,
        "is_logged_in": logged_in,
        "has_token": has_token,
        "last_modified": np.array(modified, "datetime64[us]").astype("datetime64[ns]"),
    })


def start_account_state(spark: SparkSession, source: str, accounts: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Apply commands per account (lower-cased, trimmed email), starting from the snapshot.

    Each command is joined (stream-static) to its account's snapshot row, so
    a key seen for the first time starts from the stored state.  The snapshot
    is reduced to one row per account once, before the stream starts.
    """
    cmds = command_stream(spark, source, files_per_batch).withColumn("account", account_key("email_id"))
    snap = accounts.select(
        account_key("email_id").alias("account"),
        F.lit(True).alias("snap_present"),
        F.col("email_id").alias("snap_email"),
        F.col("token").alias("snap_token"),
        F.unix_micros("last_modified").alias("snap_lm_us"),
        F.col("is_verified").alias("snap_verified"),
        F.col("is_logged_in").alias("snap_logged_in"),
    )
    # Newest account per key when several share it (max of a struct led by the time).
    others = [c for c in snap.columns if c not in ("account", "snap_lm_us")]
    snap = snap.groupBy("account").agg(F.max(F.struct("snap_lm_us", *others)).alias("s")).select("account", "s.*")
    stored = run_folder(spark, "account-snapshot")
    snap.write.parquet(stored)
    snap = spark.read.schema(snap.schema).parquet(stored)
    joined = cmds.join(snap, "account", "left")
    res = joined.groupBy("account").applyInPandasWithState(
        _state_group, STATE_OUT, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return (
        res.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
