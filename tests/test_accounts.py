"""Account operators on small made-up snapshots and request batches."""

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from authtrail.operators import accounts as A
from authtrail.schemas import CANONICAL_USERS_SCHEMA
from authtrail.sources.tables import current_accounts
from authtrail.sources.writers import publish_version

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def users(spark, rows):
    return spark.createDataFrame(rows, CANONICAL_USERS_SCHEMA)


def acct(uid, email, lm=T0, verified=True, logged_in=False, token="ABC123", pw="h"):
    return (uid, email, pw, lm, verified, logged_in, token)


def test_email_exists_ignores_case_lookup_does_not(spark):
    u = users(spark, [acct("U001", "a@example.com"), acct("U001", "a@example.com")])
    reqs = spark.createDataFrame([(1, "A@example.com"), (2, None), (3, " a@example.com")], "request_id long, email_id string")
    got = {r.request_id: r.match_count for r in A.email_exists(reqs, u).collect()}
    assert got == {1: 1, 2: 0, 3: 0}
    look = A.account_lookup(reqs.filter("request_id = 1"), current_accounts(u)).collect()[0]
    assert look.found is False and look.user_id is None


def test_token_check_timing(spark):
    u = users(spark, [acct("U001", "a@example.com"), acct("U002", "b@example.com", token=None)])
    s = dt.timedelta(seconds=1)
    rows = [
        (1, 1, T0 + 299.999 * s, "a@example.com", "ABC123"),
        (1, 2, T0 + 300 * s, "a@example.com", "ABC123"),
        (2, 1, T0, "a@example.com", "abc123"),
        (3, 1, T0, "b@example.com", None),
        (4, 1, T0 - 10 * s, "a@example.com", "ABC123"),
        (5, 1, T0, "ghost@example.com", "ABC123"),
    ]
    att = spark.createDataFrame(rows, "request_id long, attempt_number long, ts timestamp, email_id string, input_token string")
    got = {(r.request_id, r.attempt_number): r.valid for r in A.token_check(att, u).collect()}
    assert got == {(1, 1): True, (1, 2): False, (2, 1): False, (3, 1): False, (4, 1): True, (5, 1): False}


def test_integrity_rules(spark):
    u = users(spark, [
        acct("U001", "a@example.com"), acct("U001", "a@example.com"),
        acct("U002", "dup@example.com"), acct("U003", "dup@example.com"),
        acct("U004", "x" * 101), acct("U005", None),
    ])
    d = spark.createDataFrame([("R1", "U001", "A", 30), ("R2", "U999", None, 30)], "reg_id string, user_id string, name string, age long")
    got = {(r.table_name, r.rule, r.row_key) for r in A.account_integrity(u, d).collect()}
    assert ("users", "primary_key", "U001") in got
    assert ("users", "unique", "dup@example.com") in got
    assert ("users", "length", "U004") in got
    assert ("users", "not_null", "U005") in got
    assert ("user_details", "not_null", "R2") in got
    assert ("user_details", "foreign_key", "R2") in got


def test_assign_ids_continue_counters(spark):
    u = users(spark, [acct("U998", "a@example.com")])
    d = spark.createDataFrame([("R005", "U998", "A", 30)], "reg_id string, user_id string, name string, age long")
    rows = spark.createDataFrame([(10, T0), (11, T0 + dt.timedelta(seconds=1))], "request_id long, ts timestamp")
    got = sorted((r.request_id, r.user_id, r.reg_id) for r in A.assign_ids(rows, u, d).collect())
    assert got == [(10, "U999", "R006"), (11, "U1000", "R007")]


def test_token_issue_defers_later_requests(spark):
    u = users(spark, [acct("U001", "a@example.com", verified=False), acct("U002", "b@example.com", verified=True)])
    reqs = spark.createDataFrame([
        (1, T0, "a@example.com", "verification"),
        (2, T0 + dt.timedelta(minutes=1), "a@example.com", "verification"),
        (3, T0, "b@example.com", "verification"),
        (4, T0, "b@example.com ", "password_reset"),
    ], "request_id long, ts timestamp, email_id string, purpose string")
    res = A.token_issue(reqs, u, "s")
    got = {r.request_id: r.outcome for r in res.outcomes.collect()}
    assert got == {1: "issued", 2: "deferred", 3: "already_verified", 4: "unknown"}
    assert res.events.count() == 1
    again = {r.request_id: r.token for r in A.token_issue(reqs, u, "s").outcomes.collect()}
    assert again[1] == {r.request_id: r.token for r in res.outcomes.collect()}[1]


def test_verify_right_token_on_third_attempt_is_ignored(spark):
    u = users(spark, [acct("U001", "a@example.com", verified=False)])
    s = dt.timedelta(seconds=10)
    att = spark.createDataFrame([
        (1, 1, T0 + s, "a@example.com", "WRONG1"),
        (1, 2, T0 + 2 * s, "a@example.com", "WRONG2"),
        (1, 3, T0 + 3 * s, "a@example.com", "ABC123"),
    ], "request_id long, attempt_number long, ts timestamp, email_id string, input_token string")
    res = A.account_verify(att, u, 2)
    r = res.outcomes.collect()[0]
    assert r.outcome == "failed" and r.is_verified is False
    assert res.events.count() == 2


def test_login_order_and_limits(spark):
    u = users(spark, [
        acct("U001", "a@example.com"),
        acct("U002", "b@example.com", logged_in=True),
        acct("U003", "c@example.com", verified=False),
    ])
    def t(k):
        return T0 + dt.timedelta(seconds=k)

    rows = [
        (1, 1, t(1), "a@example.com", False), (1, 2, t(2), "a@example.com", False), (1, 3, t(3), "a@example.com", False),
        (2, 1, t(1), " b@example.com ", True),
        (3, 1, t(1), "c@example.com", True),
        (4, 1, t(1), "ghost@example.com", True),
        (5, 1, t(9), "a@example.com", True),
    ]
    att = spark.createDataFrame(rows, "request_id long, attempt_number long, ts timestamp, email_id string, password_ok boolean")
    res = A.login_apply(att, u, 3)
    got = {r.request_id: (r.outcome, r.success_attempt) for r in res.outcomes.collect()}
    assert got == {1: ("denied", None), 2: ("already_logged_in", 1), 3: ("unverified", None), 4: ("unregistered", None), 5: ("deferred", None)}
    ev = res.events.filter(F.col("email_id") == "a@example.com").count()
    assert ev == 2
    nxt = {r.user_id: r.is_logged_in for r in res.users.collect()}
    assert nxt == {"U001": False, "U002": True, "U003": False}


def test_logout_then_token_invalid(spark):
    u = users(spark, [acct("U001", "a@example.com", logged_in=True)])
    reqs = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=5), "U001"), (2, T0, "u001")], "request_id long, ts timestamp, user_id string")
    nxt = A.logout_apply(reqs, u)
    r = nxt.collect()[0]
    assert r.is_logged_in is False and r.token is None and r.last_modified == T0 + dt.timedelta(seconds=5)
    att = spark.createDataFrame([(1, 1, T0 + dt.timedelta(seconds=6), "a@example.com", "ABC123")],
                                "request_id long, attempt_number long, ts timestamp, email_id string, input_token string")
    assert A.token_check(att, nxt).collect()[0].valid is False


def test_registration_batch_rules(spark):
    u = users(spark, [acct("U001", "a@example.com")])
    d = spark.createDataFrame([("R001", "U001", "A", 30)], "reg_id string, user_id string, name string, age long")
    # Made-up sign-up requests with plain-text passwords for the test.
    reqs = spark.createDataFrame([
        (1, T0, "New", "A@EXAMPLE.COM", "Str0ng!pw", "Str0ng!pw", "h1", 30),
        (2, T0, "New", "n@example.com", "weak", "weak", "h2", 30),
        (3, T0, "New", "n@example.com", "Str0ng!pw", "Str0ng!px", "h3", 30),
        (4, T0, None, "m@example.com", "Str0ng!pw", "Str0ng!pw", "h4", 30),
        (5, T0, "New", "n@example.com", "Str0ng!pw", "Str0ng!pw", "h5", 30),
        (6, T0 + dt.timedelta(seconds=1), "New", "N@example.com", "Str0ng!pw", "Str0ng!pw", "h6", 30),
    ], "request_id long, ts timestamp, name string, email_id string, password string, confirm_password string, password_hash string, age long")
    res = A.account_register(reqs, u, d)
    got = {r.request_id: (r.outcome, r.user_id) for r in res.outcomes.collect()}
    assert got == {
        1: ("email_already_exists", None), 2: ("weak_password", None), 3: ("password_mismatch", None),
        4: ("database_error", None), 5: ("registered", "U002"), 6: ("duplicate_in_batch", None),
    }
    assert "password" not in res.users.columns
    assert res.users.count() == 2 and res.user_details.count() == 2


def test_typed_passwords_never_reach_the_work_folder(spark):
    secret = "Kn0wn!" + uuid.uuid4().hex  # a made-up password to search for
    u = users(spark, [acct("U001", "a@example.com")])
    d = spark.createDataFrame([("R001", "U001", "A", 30)], "reg_id string, user_id string, name string, age long")
    reqs = spark.createDataFrame(
        [(1, T0, "New", "n@example.com", secret, secret, "h1", 30)],
        "request_id long, ts timestamp, name string, email_id string, password string, confirm_password string, password_hash string, age long",
    )
    res = A.account_register(reqs, u, d)
    work = spark.conf.get("spark.checkpoint.dir")
    publish_version(f"{work}/typed-passwords", res._asdict())
    files = [p for p in Path(work.removeprefix("file:")).rglob("*") if p.is_file()]
    assert files and not [p for p in files if secret.encode() in p.read_bytes()]


def test_wrong_attempt_on_a_logged_in_account_is_an_event(spark):
    u = users(spark, [acct("U001", "a@example.com", logged_in=True)])
    rows = [(1, 1, T0, "a@example.com", False), (1, 2, T0 + dt.timedelta(seconds=5), "a@example.com", True)]
    att = spark.createDataFrame(rows, "request_id long, attempt_number long, ts timestamp, email_id string, password_ok boolean")
    got = [(r.status, r.reason, r.attempt_number) for r in A.login_apply(att, u, 3).events.orderBy("ts").collect()]
    assert got == [("false", "wrong_password", 1), ("true", "already_logged_in", 1)]


def test_failed_registration_events_carry_their_details(spark):
    u = users(spark, [acct("U001", "a@example.com")])
    d = spark.createDataFrame([("R001", "U001", "A", 30)], "reg_id string, user_id string, name string, age long")
    rows = [(1, "a@example.com", "New", "Str0ng!pw"), (2, "b@example.com", None, "Str0ng!pw"), (3, "c@example.com", "New", "weak"),
            (4, "d@example.com", "New", "Str0ng!pw"), (5, "D@example.com", "New", "Str0ng!pw")]
    reqs = spark.createDataFrame(
        [(i, T0, name, mail, pw, pw, "h", 30) for i, mail, name, pw in rows],
        "request_id long, ts timestamp, name string, email_id string, password string, confirm_password string, password_hash string, age long",
    )
    got = {(r.email_id, r.reason): (r.attempt_number, r.error_message is not None) for r in A.account_register(reqs, u, d).events.collect()}
    assert got == {
        ("b@example.com", "database_error"): (None, True),
        ("c@example.com", "weak_password"): (1, False),
        ("d@example.com", None): (None, False),
        ("D@example.com", "email_already_exists"): (None, False),
    }


def test_appending_the_same_events_again_adds_nothing(spark, sf0001, tmp_path):
    from authtrail.plans.account_jobs import account_event_log
    from authtrail.sources.writers import read_log_table

    log = str(tmp_path / "log")
    first = sorted(r.log_id for r in account_event_log(spark, sf0001, log).select("log_id").collect())
    account_event_log(spark, sf0001, log)
    assert first and len(set(first)) == len(first)
    assert sorted(r.log_id for r in read_log_table(spark, log).select("log_id").collect()) == first


def test_login_requests_served_in_turn_equal_one_by_one(spark):
    """Made-up login requests, several for each account."""
    import random

    rng = random.Random(4)
    t0 = dt.datetime(2025, 7, 1)
    users = [(f"U{k:03d}", f"u{k}@x", "h", None, t0, k % 4 != 0, k % 5 == 0) for k in range(12)]
    accounts = spark.createDataFrame(users, "user_id string, email_id string, password_hash string, token string, last_modified timestamp, is_verified boolean, is_logged_in boolean")
    attempts = []
    for request in range(90):
        email, at = f"u{rng.randrange(13)}@x", t0 + dt.timedelta(hours=rng.randrange(30))
        for number in range(1, rng.randrange(1, 5)):
            attempts.append((request, at + dt.timedelta(seconds=number), email, number, rng.choice([True, False, None])))
    state, want = {u[1]: [u[5], u[6]] for u in users}, {}
    by_request = {}
    for a in attempts:
        by_request.setdefault(a[0], []).append(a)
    for request, own in sorted(by_request.items(), key=lambda i: (i[1][0][1], i[0])):
        verified, inside = state.get(own[0][2], [None, None])
        right = any(a[4] for a in own)
        if verified is None or not verified:
            want[request] = "unregistered" if verified is None else "unverified"
        elif right:
            want[request] = "already_logged_in" if inside else "success"
            state[own[0][2]][1] = True
        else:
            want[request] = "denied" if len(own) == 3 else "wrong_password"
    df = spark.createDataFrame(attempts, "request_id long, ts timestamp, email_id string, attempt_number long, password_ok boolean")
    res = A.login_apply(df, accounts, serve_all=True)
    assert {r.request_id: r.outcome for r in res.outcomes.collect()} == want
    assert {r.email_id: r.is_logged_in for r in res.users.collect()} == {e: s[1] for e, s in state.items()}


def typed_tokens(seed):
    """Made-up accounts, and token attempts of several requests for each that don't overlap in time."""
    import random

    rng = random.Random(seed)
    accounts = [(f"U{k:03d}", f"u{k}@x", "old", None if k == 3 else f"T{k}", None if k == 4 else T0, k == 5, False) for k in range(12)]
    attempts = []
    for k in range(13):
        at = T0
        for n in range(rng.randrange(1, 14)):
            at += dt.timedelta(seconds=rng.choice([20, 100, 250, 290, 310]))
            for number in range(1, rng.randrange(2, 5)):
                good = rng.random() < 0.7
                token = f"T{k}" if rng.random() < 0.6 else rng.choice(["wrong", None])
                attempts.append((100 * k + n, at + dt.timedelta(seconds=number), f"u{k}@x", number, token, "Secret@123" if good else "weak", "Secret@123" if good else "weak", f"h{k}-{n}-{number}"))
    schema = "request_id long, ts timestamp, email_id string, attempt_number long, input_token string, password string, confirm_password string, password_hash string"
    return accounts, attempts, schema


def one_by_one(accounts, attempts, apply):
    """Outcome of each request and the accounts afterwards, served one after another in order of time."""
    state = {a[1]: dict(token=a[3], lm=a[4], verified=a[5], hash=a[2]) for a in accounts}
    requests = {}
    for a in attempts:
        requests.setdefault(a[0], []).append(a)
    want = {}
    for request, own in sorted(requests.items(), key=lambda i: (i[1][0][1], i[0])):
        account = state.get(own[0][2])
        if account is None:
            want[request] = "unknown"
            continue
        fresh = lambda a: account["lm"] and account["token"] and a[4] == account["token"] and a[1] < account["lm"] + dt.timedelta(seconds=300)
        want[request] = apply(account, next((a for a in own if a[3] <= 2 and fresh(a)), None))
    return want, state


ACCOUNTS = "user_id string, email_id string, password_hash string, token string, last_modified timestamp, is_verified boolean, is_logged_in boolean"


def test_resets_served_in_turn_equal_one_by_one(spark):
    def reset(account, valid):
        if valid is None:
            return "failed"
        if valid[5] == "weak":
            return "password_rejected"
        account.update(lm=valid[1], hash=valid[7])
        return "reset"

    accounts, attempts, schema = typed_tokens(3)
    want, state = one_by_one(accounts, attempts, reset)
    res = A.password_reset(spark.createDataFrame(attempts, schema), spark.createDataFrame(accounts, ACCOUNTS), serve_all=True)
    assert {r.request_id: r.outcome for r in res.outcomes.collect()} == want
    assert set(want.values()) == {"unknown", "failed", "password_rejected", "reset"}
    assert {r.email_id: (r.password_hash, r.last_modified) for r in res.users.collect()} == {e: (s["hash"], s["lm"]) for e, s in state.items()}
    right = sum(o in ("reset", "password_rejected") for o in want.values())
    assert res.events.filter("status = 'true'").count() == right


def test_verifications_served_in_turn_equal_one_by_one(spark):
    def verify(account, valid):
        if account["verified"]:
            return "already_verified"
        if valid is None:
            return "failed"
        account.update(lm=valid[1], verified=True)
        return "verified"

    accounts, attempts, schema = typed_tokens(8)
    want, state = one_by_one(accounts, attempts, verify)
    res = A.account_verify(spark.createDataFrame(attempts, schema), spark.createDataFrame(accounts, ACCOUNTS), serve_all=True)
    assert {r.request_id: r.outcome for r in res.outcomes.collect()} == want
    assert set(want.values()) == {"unknown", "failed", "already_verified", "verified"}
    assert {r.email_id: (r.is_verified, r.last_modified) for r in res.users.collect()} == {e: (s["verified"], s["lm"]) for e, s in state.items()}


def test_tokens_issued_in_turn_leave_the_last_one(spark):
    s = dt.timedelta(seconds=1)
    accounts = spark.createDataFrame([("U001", "a@x", "h", None, T0, False, False), ("U002", "b@x", "h", "B", T0, True, False)], ACCOUNTS)
    rows = [(1, T0 + 9 * s, "a@x", "verification"), (2, T0 + 5 * s, "a@x", "password_reset"), (3, T0 + 9 * s, "a@x", "verification"), (4, T0, "b@x", "verification"), (5, T0, "c@x", "verification")]
    res = A.token_issue(spark.createDataFrame(rows, "request_id long, ts timestamp, email_id string, purpose string"), accounts, "made-up secret", serve_all=True)
    got = {r.request_id: r for r in res.outcomes.collect()}
    assert {k: r.outcome for k, r in got.items()} == {1: "issued", 2: "issued", 3: "issued", 4: "already_verified", 5: "unknown"}
    assert len({got[k].token for k in (1, 2, 3)}) == 3 and res.events.count() == 3
    after = {r.email_id: (r.token, r.last_modified) for r in res.users.collect()}
    assert after == {"a@x": (got[3].token, T0 + 9 * s), "b@x": ("B", T0)}
