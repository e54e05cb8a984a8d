"""Commands replayed in parallel equal one-by-one application; sessions survive late commands and restarts."""

import datetime as dt
from types import SimpleNamespace

import numpy as np

from authtrail.operators.replay import login_sessions, replay_commands
from authtrail.schemas import COMMAND_FEED_SCHEMA
from authtrail.streaming.commands import apply_command

START = dt.datetime(2025, 7, 1)
ACCOUNTS = "email_id string, token string, last_modified timestamp, is_verified boolean, is_logged_in boolean"


def made_up(seed, n=900):
    """Made-up commands: one busy account, few others, tokens typed in and after their time, repeats and late rows."""
    rng = np.random.default_rng(seed)
    snapshot = [("A@x", "AAA", START + dt.timedelta(seconds=100), False, False), ("b@x", None, None, True, True), ("b@X ", "BBB", START - dt.timedelta(days=3), True, False)]
    kinds = ["register", "issue_verify", "verify", "issue_reset", "reset", "login", "login", "login", "logout", "expire", "verify"]
    rows, at = [], START
    for seq in range(n):
        at += dt.timedelta(seconds=float(rng.exponential(90)))
        if rng.random() < 0.03:
            at += dt.timedelta(hours=2)
        email = rng.choice(["a@x", "A@x ", "a@x", "b@X", "c@x", "d@x"])
        late = at - dt.timedelta(seconds=float(rng.exponential(20_000))) if rng.random() < 0.1 else at
        kind = rng.choice(kinds)
        token = rng.choice(["AAA", "BBB"]) if kind not in ("register", "login", "logout", "expire") else None
        rows.append((seq, max(late, START), str(email), str(kind), token and str(token), int(rng.integers(1, 4)), bool(rng.random() < 0.8)))
        if rng.random() < 0.05:
            rows.append((n + seq, *rows[-1][1:]))
    rows.append((5 * n, START, None, "login", None, 1, True))
    names = ["seq", "ts", "email_id", "kind", "token", "attempt_number", "password_ok"]
    return snapshot, [dict(zip(names, r), request_id=r[0] % n) for r in rows]


def one_by_one(snapshot, rows):
    micros = lambda t: None if t is None else int((t - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    states = {}
    for email, token, changed, verified, inside in sorted(snapshot, key=lambda r: (r[2] is not None, r[2])):
        states[email.strip().lower()] = dict(present=True, email=email, token=token, lm_us=micros(changed), verified=verified, logged_in=inside)
    seen, outcomes, sessions, open_ = set(), {}, {}, {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["seq"])):
        content = tuple(v for k, v in sorted(r.items(), key=lambda i: i[0]) if k != "seq")
        if r["email_id"] is None or content in seen:
            continue
        seen.add(content)
        key = r["email_id"].strip().lower()
        state = states.setdefault(key, dict(present=False, email=None, token=None, lm_us=None, verified=False, logged_in=False))
        outcome = outcomes[r["seq"]] = apply_command(state, SimpleNamespace(**r, ts_us=micros(r["ts"])))
        if outcome == "success":
            open_[key] = r["seq"]
            sessions[r["seq"]] = [state["email"], r["ts"], None, None, 0]
        elif outcome == "already_logged_in" and key in open_:
            sessions[open_[key]][4] += 1
        elif outcome in ("logged_out", "expired") and key in open_:
            sessions[open_.pop(key)][2:4] = r["ts"], r["kind"]
    return outcomes, {k: tuple(v) for k, v in sessions.items()}


def as_rows(df):
    return {r.seq: (r.email_id, r.started, r.ended, r.ended_by, r.refused) for r in df.collect()}


def feed(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in COMMAND_FEED_SCHEMA) for r in rows], COMMAND_FEED_SCHEMA)


def test_replay_equals_one_by_one(spark):
    for seed in (1, 2):
        snapshot, rows = made_up(seed)
        outcomes, sessions = one_by_one(snapshot, rows)
        assert len(set(outcomes.values())) > 12 and len(sessions) > 20
        accounts = spark.createDataFrame(snapshot, ACCOUNTS)
        applied = replay_commands(feed(spark, rows).repartition(3), accounts).checkpoint()
        assert {r.seq: r.outcome for r in applied.collect()} == outcomes
        assert as_rows(login_sessions(applied)) == sessions
    assert replay_commands(feed(spark, rows).limit(0), accounts).count() == 0
