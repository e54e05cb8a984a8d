"""Streaming jobs on small made-up inputs written by the test."""

import datetime as dt
import os
import sys
import tempfile
from types import SimpleNamespace

import pandas as pd

from authtrail.schemas import ACCOUNT_COMMANDS_SCHEMA, AUDIT_LOG_SCHEMA
from authtrail.streaming import commands as SC

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def secs(n):
    return T0 + dt.timedelta(seconds=n)


def write_chunk(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def cmd_schema():
    from pyspark.sql import types as T

    return T.StructType(ACCOUNT_COMMANDS_SCHEMA.fields + [T.StructField("arrival_seq", T.LongType(), True)])


def test_an_account_with_few_commands_costs_little():
    """Calls are counted, not seconds, so that the machine's speed doesn't matter."""
    commands = pd.DataFrame({
        "request_id": [2, 1, 3], "ts": pd.to_datetime([20, 10, 30], unit="s").astype("datetime64[ns]"), "email_id": ["a@example.com"] * 3,
        "kind": ["issue_verify", "register", "verify"], "token": ["TOK123", None, "TOK123"], "attempt_number": [None, None, 1.0], "password_ok": [None] * 3,
    })
    calls = []
    state = SimpleNamespace(exists=False, update=lambda kept: None)
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event == "call" else None)
    try:
        rows = next(SC._state_group(("a@example.com",), iter([commands]), state))
    finally:
        sys.setprofile(None)
    assert rows["outcome"].tolist() == ["registered", "issued", "verified"]
    assert len(calls) < 2000


def audit_row(oid, category, status, ts):
    d = {f.name: None for f in AUDIT_LOG_SCHEMA.fields}
    d.update(_id=oid, email_id="a@example.com", category=category, action="LOGIN", status=status, timestamp=ts)
    return tuple(d[f.name] for f in AUDIT_LOG_SCHEMA.fields)


def test_late_flags_equal_a_running_maximum(spark):
    """Made-up commands, most of them of one account, over many chunks of arrivals."""
    import random

    rng = random.Random(5)
    rows = [(k % 70, secs(k + rng.choice([0, 0, 0, -3, -40])), rng.choice(["a@x", "a@x", "b@x", None]), "login", None, 1, True, k * 3000) for k in range(300)]
    rows += [(*r[:-1], 900_000 + k) for k, r in enumerate(rows[::7])]
    stored = [(1, secs(30), "b@x", "login", None, 1, True, 0)]
    latest, want = {"b@x": secs(30)}, {}
    for *command, _ in rows:
        at, email = command[1], command[2]
        want.setdefault(tuple(command), email in latest and at < latest[email])
        latest[email] = max(at, latest.get(email, at))
    frame = lambda r: spark.createDataFrame(r, cmd_schema()).withColumnRenamed("arrival_seq", "arrival")
    got = SC.flag_late(frame(rows), frame(stored)).collect()
    assert len(got) == len(want) and {tuple(r)[:-1]: r.late for r in got} == want
    assert True in want.values()
