"""Journeys and the analysts' release on made-up log rows."""

import random
from datetime import datetime, timedelta

from authtrail.operators.journeys import account_takeover_suspects, journey_transitions, release_to_analysts
from authtrail.operators.temporal import first_after

START = datetime(2025, 1, 1)
LOGS = "log_id string, email_id string, category string, action string, status string, ts timestamp"


def shuffles(df) -> list[str]:
    """The shuffles and joins in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" +-:") for line in plan.splitlines() if "Exchange " in line or "Join " in line]


def test_journeys_pair_rows_up_to_half_an_hour_apart(spark):
    half_hour, tick = timedelta(minutes=30), timedelta(microseconds=1)
    late = datetime(9999, 12, 31, 23, 29, 59, 999999)
    rows = [  # made up for the test
        ("1", " Ann@example.com", "LOGIN", "LOGIN", "failed", START + 3 * half_hour),
        ("2", "ann@example.com", "LOGIN", "LOGIN", "true", START + 4 * half_hour),
        ("3", "ann@example.com", "LOGIN", "LOGOUT", None, START + 5 * half_hour + tick),
        ("5", "bob@example.com", "LOGIN", "LOGOUT", "other", START),
        ("4", "bob@example.com", "LOGIN", "LOGIN", "success", START),
        ("6", "eve@example.com", "LOGIN", "LOGIN", "false", late),
        ("7", "eve@example.com", "LOGIN", "LOGOUT", None, late + half_hour),
        ("8", None, "LOGIN", "LOGIN", "true", START),
        ("9", "bob@example.com", "LOGIN", "LOGIN", "true", None),
    ]
    found = journey_transitions(spark.createDataFrame(rows, LOGS))
    failed, ok, out = "LOGIN/LOGIN/failed", "LOGIN/LOGIN/ok", "LOGIN/LOGOUT/none"
    assert {tuple(r) for r in found.collect()} == {
        (failed, ok, 1, 50.0, 1800.0), (failed, out, 1, 50.0, 1800.0), (ok, "end", 1, 50.0, None), (ok, out, 1, 50.0, 0.0), (out, "end", 3, 100.0, None),
    }
    assert journey_transitions(spark.createDataFrame([], LOGS)).count() == 0


def test_rows_of_a_journey_are_shuffled_once(spark):
    found = shuffles(journey_transitions(spark.createDataFrame([], LOGS)))
    assert not [x for x in found if "Join " in x]
    assert len([x for x in found if "hashpartitioning(account" in x]) == 1


def test_first_after_within_a_time_is_the_nearest_marked_row(spark):
    chance = random.Random(5)
    rows = [(chance.choice(["a", "b", None]), START + timedelta(seconds=chance.randrange(-9000, 9000)), i, chance.choice([True, False, None])) for i in range(300)]
    logs = spark.createDataFrame(rows, "account string, ts timestamp, log_id long, ok boolean")
    for within in (0, 60, 7000):
        found = first_after(logs, ["account"], logs.ok, ["ok"], "next", within_seconds=within).collect()
        assert len(found) == sum(r[0] is not None for r in rows)
        for r in found:
            later = [(t, i, True) for a, t, i, ok in rows if ok and a == r.account and (t, i) > (r.ts, r.log_id) and t - r.ts <= timedelta(seconds=within)]
            assert (tuple(r.next) if r.next else None) == min(later, default=None)


def test_release_keeps_accounts_apart_without_naming_them(spark):
    rows = [("1", " Ann@example.com", "T0K3N1"), ("2", "ann@example.com", None), ("3", "bob@example.com", None), ("4", None, None)]
    logs = spark.createDataFrame(rows, "log_id string, email_id string, token string").selectExpr(
        "*", "'LOGIN' AS category", "'LOGIN' AS action", "timestamp'2025-01-01' AS ts", "'true' AS status",
        "1L AS attempt_number", "string(null) AS reason", "string(null) AS failure_reason",
    )
    keys = lambda secret: {r.log_id: r.account_key for r in release_to_analysts(logs, secret).collect()}
    one = keys("first secret")
    assert one["1"] == one["2"] != one["3"] and one["4"] is None
    assert keys("first secret") == one and keys("other secret")["1"] != one["1"]
    released = release_to_analysts(logs, "first secret")
    assert not {"email_id", "token"} & set(released.columns)
    assert "first secret" not in released._jdf.queryExecution().toString()


def test_takeovers_count_failures_since_the_last_success(spark):
    day, tick = timedelta(days=1), timedelta(microseconds=1)
    chance = random.Random(3)

    def tries(account, end, n, step=timedelta(hours=5), status="false"):
        return [(account, "LOGIN", "LOGIN", status, end - k * step) for k in range(n, 0, -1)]

    rows = [  # made up for the test
        *tries(" Ann@example.com", START, 5, status=None), ("ann@example.com", "LOGIN", "LOGIN", "true", START),
        ("ann@example.com", "PASSWORD_RESET", "TOKEN_GENERATED", None, START), ("ann@example.com", "PASSWORD_RESET", "TOKEN_GENERATED", None, START),
        *tries("bob@example.com", START, 6, timedelta(seconds=1)), ("bob@example.com", "LOGIN", "LOGIN", "success", START),
        ("bob@example.com", "PASSWORD_RESET", "TOKEN_GENERATED", "true", START - tick), ("bob@example.com", "PASSWORD_RESET", "TOKEN_GENERATED", "true", START + day),
        *tries("eve@example.com", START, 5), ("eve@example.com", "LOGIN", "LOGIN", "success", START),
        ("eve@example.com", "PASSWORD_RESET", "ATTEMPT", "true", START), ("eve@example.com", "PASSWORD_RESET", "TOKEN_GENERATED", None, START + day + tick),
        *tries("kim@example.com", START, 4), ("kim@example.com", "LOGIN", "LOGIN", "true", START), *tries("kim@example.com", START + 9 * day, 9),
        *tries(None, START, 5), (None, "LOGIN", "LOGIN", "true", START), ("eve@example.com", "LOGIN", "LOGIN", "true", None),
    ]
    logs = [(f"{i:03}", *r) for i, r in enumerate(rows)]
    chance.shuffle(logs)
    found = account_takeover_suspects(spark.createDataFrame(logs, LOGS))
    hour, second = timedelta(hours=1), timedelta(seconds=1)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("ann@example.com", START, 5, START - 25 * hour, START - 5 * hour, True),
        ("bob@example.com", START, 6, START - 6 * second, START - second, True),
        ("eve@example.com", START, 5, START - 25 * hour, START - 5 * hour, False),
    ]
    times = {r[0]: r[-1] for r in logs}
    assert all(times[r.log_id] == r.ts for r in found.collect())
    # Once to find the next success in its stretch of time, once for later stretches.
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
