"""Account commands applied in order of time, whenever they arrived and however busy an account is.

What a command does depends on its account's state: whether the account exists,
is verified and is logged in, and which token it holds.  A token counts for five
minutes after the account's last change, so after a pause of that length, and at
commands that replace or clear the token, the past matters only through the three
flags.  There an account's commands are cut into stretches.  Each is replayed
once for every state of the flags, all in parallel; then the stretches' results
are chained, which takes one small row for each quarter of an hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions import account_key
from authtrail.operators.temporal import BUCKET_SECONDS, first_after
from authtrail.schemas import ACCOUNT_COMMANDS_SCHEMA
from authtrail.session import run_folder
from authtrail.streaming.commands import COMMAND_COLUMNS, TOKEN_TTL_US, apply_command

# Commands after which it doesn't matter which token the account held before.
TOKEN_SETTERS = ("snapshot", "issue_reset", "logout", "expire")
# Present, verified and logged in.
FLAG_STATES = [(False, False, False), *[(True, v, i) for v in (False, True) for i in (False, True)]]
FIELDS = ["account", "block", "seq", "kind", "ts_us", "email_id", "token", "attempt_number", "password_ok", "verified", "logged_in"]


class _Command:
    """One row, with the fields as attributes."""

    __slots__ = tuple(FIELDS)

    def __init__(self, values: tuple) -> None:
        for name, value in zip(FIELDS, values, strict=True):
            setattr(self, name, value)


def _apply(state: dict, c: _Command) -> str:
    if c.kind != "snapshot":
        return apply_command(state, c)
    state.update(present=True, email=c.email_id, token=c.token, lm_us=c.ts_us, verified=bool(c.verified), logged_in=bool(c.logged_in))
    return "snapshot"


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of each command by the flags before its block, and one row per block with the flags after it."""
    schema = pa.schema([("account", pa.string()), ("block", pa.int64()), ("seq", pa.int64()), ("outcomes", pa.list_(pa.string())), ("ends", pa.list_(pa.int32()))])
    key, states = None, []
    closed = lambda: (*key, None, None, [FLAG_STATES.index((s["present"], s["verified"], s["logged_in"])) for s in states])
    for batch in batches:
        for first in range(0, batch.num_rows, 4096):
            out = []
            for values in zip(*(batch.column(k)[first : first + 4096].to_pylist() for k in range(len(FIELDS))), strict=True):
                c = _Command(values)
                if (c.account, c.block) != key:
                    if key:
                        out.append(closed())
                    key = c.account, c.block
                    states = [dict(present=p, email=None, token=None, lm_us=None, verified=v, logged_in=i) for p, v, i in FLAG_STATES]
                out.append((*key, c.seq, [_apply(s, c) for s in states], None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema, strict=True)], schema=schema)
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(closed(), schema, strict=True)], schema=schema)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The flags before each block, from the blocks of each account in order."""
    account, state = None, 0
    for batch in batches:
        before = []
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            account, state = name, state if name == account else 0
            before.append(state)
            state = ends[state]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(before, pa.int32())], names=["account", "block", "before"])


def _blocks(events: DataFrame) -> DataFrame:
    """Add ``block``: the quarter of an hour in which a row's stretch began."""
    rows = events.withColumn("_b", F.floor(F.col("at") / (BUCKET_SECONDS * 1_000_000)))
    inside = Window.partitionBy("account", "_b").orderBy("at", "seq")
    earlier = Window.partitionBy("account").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # The last change that may keep a token alive, in this bucket and in earlier ones.
    last = rows.groupBy("account", "_b").agg(F.max("ts_us").alias("_last")).select("account", "_b", F.max("_last").over(earlier).alias("_carried"))
    rows = rows.withColumn("_near", F.max("ts_us").over(inside.rowsBetween(Window.unboundedPreceding, -1))).join(last, ["account", "_b"])
    changed = F.greatest("_near", "_carried")
    cut = F.col("kind").isin(*TOKEN_SETTERS) | changed.isNull() | (F.col("ts_us") - changed >= TOKEN_TTL_US)
    rows = rows.withColumn("_cut", F.when(cut, F.col("_b")))
    cuts = rows.groupBy("account", "_b").agg(F.max("_cut").alias("_own")).select("account", "_b", F.max("_own").over(earlier).alias("_before"))
    began = F.max("_cut").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_began", began).join(cuts, ["account", "_b"]).withColumn("block", F.coalesce("_began", "_before"))


def replay_commands(commands: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply commands to a snapshot of accounts in order of (ts, seq); return one row per command.

    Adds ``account`` (the email without case and surrounding white space),
    ``account_email`` (as the account has it; null for an unknown account) and
    ``outcome``.  A command delivered again, equal in all but ``seq``, counts
    once, as it first came.  Commands without an email are left out.  The snapshot
    comes before all commands.
    """
    spark, work = commands.sparkSession, run_folder(commands.sparkSession, "command-replay")
    unique = commands.filter(F.col("email_id").isNotNull()).groupBy(*COMMAND_COLUMNS).agg(F.min("seq").alias("seq"))
    unique.withColumn("account", account_key("email_id")).write.parquet(f"{work}/commands")
    unique = spark.read.schema("account string, seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACCOUNT_COMMANDS_SCHEMA)).parquet(f"{work}/commands")
    start = F.lit(unique.agg(F.min(F.unix_micros("ts"))).first()[0]).cast("long")
    flag = lambda c: F.coalesce(F.col(c), F.lit(False))
    newest = F.max(F.struct("last_modified", "email_id", "token", flag("is_verified").alias("verified"), flag("is_logged_in").alias("logged_in")))
    known = accounts.select(account_key("email_id").alias("account"), "*").join(unique.select("account").distinct(), "account", "left_semi")
    known = known.groupBy("account").agg(newest.alias("s")).select("account", "s.*")
    events = unique.select(
        "account", "seq", "kind", F.unix_micros("ts").alias("ts_us"), "email_id", "token", "attempt_number", "password_ok",
        F.lit(False).alias("verified"), F.lit(False).alias("logged_in"), F.unix_micros("ts").alias("at"),
    ).union(
        known.select(
            "account", F.lit(-1), F.lit("snapshot"), F.unix_micros("last_modified"), "email_id", "token", F.lit(None), F.lit(None), "verified", "logged_in", start
        )
    )
    together = _blocks(events).select(*FIELDS, "at").repartition("account", "block").sortWithinPartitions("account", "block", "at", "seq")
    schema = "account string, block long, seq long, outcomes array<string>, ends array<int>"
    together.select(*FIELDS).mapInArrow(_replayed, schema).write.parquet(f"{work}/replayed")
    replayed = spark.read.schema(schema).parquet(f"{work}/replayed")
    blocks = replayed.filter("ends IS NOT NULL").select("account", "block", "ends").repartition("account").sortWithinPartitions("account", "block")
    before = blocks.mapInArrow(_chained, "account string, block long, before int")
    outcomes = replayed.filter("seq >= 0").join(before, ["account", "block"]).select("seq", F.col("outcomes")[F.col("before")].alias("outcome"))
    applied = unique.join(outcomes, "seq")
    made = applied.filter(F.col("outcome") == "registered").select("account", "email_id")
    stored = known.select("account", "email_id").union(made).select("account", F.col("email_id").alias("account_email"))
    return applied.join(stored, "account", "left")


def login_sessions(applied: DataFrame) -> DataFrame:
    """One row per session that a login began, from commands with their outcomes.

    A session lasts until the account's next logout or expiry; ``ended``,
    ``ended_by`` and ``duration_secs`` are null while it is open.  ``refused``
    counts logins turned away because the session was open.
    """
    ends = F.col("outcome").isin("logged_out", "expired")
    rows = applied.filter(ends | F.col("outcome").isin("success", "already_logged_in")).select("account", "account_email", "ts", "seq", "outcome")
    rows = first_after(rows, ["account"], ends, ["outcome"], "end", order=("ts", "seq"))
    # All logins before one end belong to one session.
    login = F.when(F.col("outcome") == "success", F.struct("seq", "ts", "account_email"))
    found = rows.filter(~ends).groupBy("account", "end").agg(F.max(login).alias("login"), F.count_if(F.col("outcome") == "already_logged_in").alias("refused"))
    return found.filter("login IS NOT NULL").select(
        "account",
        "login.seq",
        F.col("login.account_email").alias("email_id"),
        F.col("login.ts").alias("started"),
        F.col("end.ts").alias("ended"),
        F.when(F.col("end.outcome") == "logged_out", "logout").when(F.col("end.outcome") == "expired", "expire").alias("ended_by"),
        ((F.unix_micros("end.ts") - F.unix_micros("login.ts")) / 1e6).alias("duration_secs"),
        "refused",
    )
