"""Account-table operators: constraint checks, lookups and set-based updates.

The account service changes one account per console request.  Here a whole
batch of requests is applied to a snapshot at once: each operator returns the
next snapshot, one outcome per request and the audit events the service
would have written.  Time always comes from the requests, never the clock.

Batch rules shared by the token, verification, reset and login jobs:

* requests are matched to *current* accounts (newest version per user id);
* within one batch an account takes only its first request, by
  (earliest ts, request_id); later ones get the outcome ``deferred``, unless
  the job is told to serve all requests in turn (``serve_all``);
* one token slot serves verification and reset, expiry runs from
  ``last_modified`` (strictly under 300 s), so any later change to the
  account renews an issued token.

"First per group" steps are aggregations (``min`` of a struct) joined back,
not windows, so a busy account never gathers all its rows in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions import format_id, id_number, password_problem, strip_ws, success_flag, token_from_hash
from authtrail.operators.ranking import global_rank
from authtrail.operators.temporal import latest_at_or_before
from authtrail.session import work_root
from authtrail.schemas import ACCOUNT_COLUMNS, FLAT_LOG_COLUMNS

TOKEN_TTL_SECONDS = 300


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint per-request decisions to the shared checkpoint folder.

    The decisions feed the next snapshot, the outcomes and the events, which
    are written separately; a reliable checkpoint computes them once and cuts
    the lineage, so a lost executor does not replay the whole batch.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def null_of(type_name: str) -> Column:
    """A typed null literal."""
    return F.lit(None).cast(type_name)



class BatchResult(NamedTuple):
    """Next account snapshot, per-request outcomes and emitted audit events."""

    users: DataFrame
    outcomes: DataFrame
    events: DataFrame


class RegistrationResult(NamedTuple):
    users: DataFrame
    user_details: DataFrame
    outcomes: DataFrame
    events: DataFrame


EVENT_COLUMNS = [
    "log_id",
    "email_id",
    "category",
    "action",
    "ts",
    "status",
    "attempt_number",
    "reason",
    "error_message",
    "token",
    "input_token",
    "user_id",
    "reg_id",
    "name",
    "age",
]


def event_frame(df: DataFrame, **cols: Column) -> DataFrame:
    """Audit events in the canonical envelope; unnamed fields are null.

    The id is built like a stored document's: eight hex digits of the time in
    seconds, then a hash of what the event is about, so a rerun gives the same id.
    """
    attempt = F.col("attempt_number") if "attempt_number" in df.columns else F.lit(0)
    about = F.concat_ws("|", cols["category"], cols["action"], F.col("request_id").cast("string"), attempt.cast("string"))
    second = F.lower(F.lpad(F.hex(F.unix_seconds(cols["ts"])), 8, "0"))
    defaults = {
        "log_id": F.concat(second, F.substring(F.sha2(about, 256), 1, 16)),
        "email_id": null_of("string"),
        "category": null_of("string"),
        "action": null_of("string"),
        "ts": null_of("timestamp"),
        "status": null_of("string"),
        "attempt_number": null_of("long"),
        "reason": null_of("string"),
        "error_message": null_of("string"),
        "token": null_of("string"),
        "input_token": null_of("string"),
        "user_id": null_of("string"),
        "reg_id": null_of("string"),
        "name": null_of("string"),
        "age": null_of("long"),
    }
    defaults.update(cols)
    return df.select(*[defaults[c].alias(c) for c in EVENT_COLUMNS])


def as_log_rows(events: DataFrame) -> DataFrame:
    """Events with the columns of the flat log table."""
    rows = events.withColumns({"succeeded": success_flag("status"), "failure_reason": null_of("string"), "ip_address": null_of("string")})
    return rows.select(*FLAT_LOG_COLUMNS)


# ------------------------------------------------------------------ lookups


def accounts_by_email(accounts: DataFrame, key: Column | None = None) -> DataFrame:
    """Current accounts keyed by email (``key`` defaults to the exact email).

    Emails are unique within one export; if two current accounts still share
    a key, the newest is used so that every request matches at most one.
    """
    k = F.col("email_id") if key is None else key
    others = [c for c in ACCOUNT_COLUMNS if c != "last_modified"]
    return (
        accounts.filter(k.isNotNull())
        .groupBy(k.alias("match_key"))
        .agg(F.max(F.struct("last_modified", *others)).alias("a"))
        .select("match_key", *[F.col("a." + c).alias(c) for c in ACCOUNT_COLUMNS])
    )


def email_exists(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per request, distinct accounts whose email matches ignoring case (no trim)."""
    counts = (
        users.filter(F.col("email_id").isNotNull())
        .select(F.lower("email_id").alias("k"), "user_id")
        .distinct()
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("match_count"))
    )
    return (
        requests.select("request_id", F.lower("email_id").alias("k"))
        .join(counts, "k", "left")
        .select("request_id", F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count"))
    )


def account_lookup(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account state per request by exact email; unmatched requests get found=false."""
    reqs = requests.select("request_id", "email_id").distinct()
    acc = accounts.filter(F.col("email_id").isNotNull()).select(
        F.col("email_id").alias("acc_email"), "user_id", "is_verified", "is_logged_in"
    )
    return reqs.join(acc, reqs.email_id == acc.acc_email, "left").select(
        "request_id",
        F.col("user_id").isNotNull().alias("found"),
        "user_id",
        "is_verified",
        "is_logged_in",
    )


def token_valid(input_token: Column, stored_token: Column, ts: Column, last_modified: Column) -> Column:
    """Typed token matches exactly and is younger than the token lifetime; never null."""
    ok = (
        stored_token.isNotNull()
        & (stored_token == input_token)
        & last_modified.isNotNull()
        & (ts < last_modified + F.make_dt_interval(secs=F.lit(TOKEN_TTL_SECONDS)))
    )
    return F.coalesce(ok, F.lit(False))


def token_check(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validity of every typed token against the snapshot (exact email match)."""
    acc = accounts_by_email(accounts).select(
        "match_key", F.col("token").alias("stored_token"), F.col("last_modified").alias("acc_lm")
    )
    j = attempts.join(acc, attempts.email_id == acc.match_key, "left")
    return j.select(
        "request_id",
        "attempt_number",
        token_valid(F.col("input_token"), F.col("stored_token"), F.col("ts"), F.col("acc_lm")).alias("valid"),
    )


def token_check_as_of(attempts: DataFrame, issued: DataFrame) -> DataFrame:
    """Judge each typed token by the token that its account held at that moment.

    An account (told apart by the exact email) holds the token issued to it last,
    whatever for.  ``verdict``: ``no_token``, ``valid``, ``expired`` (right, but
    300 seconds old or more), ``replaced`` (an earlier token of the account) or
    ``wrong``.  ``held_request_id`` is the request that the held token was issued for.
    """
    issued = issued.filter(F.col("email_id").isNotNull()).select("email_id", "ts", "request_id", "token")
    typed = attempts.select("request_id", "attempt_number", "email_id", "ts", "input_token")
    held = latest_at_or_before(typed, issued, ["email_id"], ["token"], tie_col="request_id", prefix="held_")
    first = issued.groupBy("email_id", F.col("token").alias("input_token")).agg(F.min(F.struct("ts", "request_id")).alias("first_issue"))
    before = F.col("first_issue") < F.struct(F.col("held_ts").alias("ts"), F.col("held_request_id").alias("request_id"))
    right = F.col("input_token") == F.col("held_token")
    fresh = F.unix_micros("ts") - F.unix_micros("held_ts") < TOKEN_TTL_SECONDS * 1_000_000
    verdict = (
        F.when(F.col("held_request_id").isNull(), "no_token")
        .when(right & fresh, "valid")
        .when(right, "expired")
        .when(before, "replaced")
        .otherwise("wrong")
    )
    return held.join(first, ["email_id", "input_token"], "left").select("request_id", "attempt_number", "held_request_id", verdict.alias("verdict"))


def password_screen(requests: DataFrame) -> DataFrame:
    """Refusal reason per request (mismatch, weak) or null; no plaintext is output."""
    return requests.select("request_id", password_problem("password", "confirm_password").alias("reason"))


# ------------------------------------------------------------------ integrity


def account_integrity(users: DataFrame, user_details: DataFrame) -> DataFrame:
    """Rows breaking the account store's key, unique, not-null, length or foreign-key rules.

    ``users`` is the canonical snapshot (with ``password_hash``).  Output is
    one row per distinct (table_name, rule, row_key).  Rules reported under the
    same key share one aggregation.
    """

    def broken(df: DataFrame, table: str, key: str, **rules: Column) -> DataFrame:
        """One row for each rule, an aggregate over the rows of a key, that the key breaks."""
        found = df.groupBy(F.col(key).cast("string").alias("row_key")).agg(*[c.alias(rule) for rule, c in rules.items()])
        names = F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in rules]))
        return found.select(F.lit(table).alias("table_name"), F.explode(names).alias("rule"), "row_key")

    repeated = F.count(F.lit(1)) > 1
    missing = lambda *names: F.bool_or(F.greatest(*[F.col(c).isNull() for c in names]))
    longer = lambda **most: F.bool_or(F.greatest(*[F.coalesce(F.length(c) > n, F.lit(False)) for c, n in most.items()]))

    by_user = broken(
        users, "users", "user_id",
        primary_key=repeated,
        not_null=missing("user_id", "email_id", "password_hash"),
        length=longer(email_id=100, user_id=255, password_hash=255, token=255),
    )
    with_email = users.filter(F.col("email_id").isNotNull())
    by_email = broken(with_email, "users", "email_id", unique=F.min("user_id") != F.max("user_id"))

    known = users.filter(F.col("user_id").isNotNull()).select("user_id", F.lit(True).alias("known")).distinct()
    by_profile = broken(
        user_details.join(known, "user_id", "left"), "user_details", "reg_id",
        primary_key=repeated,
        not_null=missing("user_id", "name"),
        length=longer(name=100, reg_id=255, user_id=255),
        foreign_key=F.bool_or(F.col("user_id").isNotNull() & F.col("known").isNull()),
    )
    by_owner = broken(user_details.filter(F.col("user_id").isNotNull()), "user_details", "user_id", unique=repeated)
    return by_user.unionByName(by_email).unionByName(by_profile).unionByName(by_owner)


# ------------------------------------------------------------------ snapshots


def snapshot_merge(users: DataFrame) -> DataFrame:
    """One current row per user id from overlapping exports (newest wins)."""
    from authtrail.sources.tables import current_accounts

    return current_accounts(users)


def account_state_history(users: DataFrame) -> DataFrame:
    """Type-2 history: distinct versions per user id with validity intervals.

    The ordering window is partitioned by user id; a user id holds only its
    export versions (a handful), so no partition grows with the data.
    """
    from pyspark.sql import Window

    versions = users.distinct()
    w = Window.partitionBy("user_id").orderBy(F.col("last_modified").asc_nulls_first(), "email_id", "token", "is_verified", "is_logged_in", "password_hash")
    return versions.select(
        "user_id",
        F.col("last_modified").alias("valid_from"),
        F.lead("last_modified").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
        "email_id",
        "is_verified",
        "is_logged_in",
        "token",
    )


def merge_history(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two version sets into one history without duplicating versions."""
    cols = ["user_id", "valid_from", "email_id", "is_verified", "is_logged_in", "token"]
    both = existing.select(*cols).unionByName(incoming.select(*cols)).distinct()
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy(F.col("valid_from").asc_nulls_first(), "email_id", "token")
    return both.select(
        "user_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
        "email_id",
        "is_verified",
        "is_logged_in",
        "token",
    )


def _apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Overlay per-account changes (columns prefixed ``new_``) on the snapshot."""
    change_cols = [c for c in changes.columns if c.startswith("new_")]
    j = accounts.join(changes, "user_id", "left")
    out = []
    for c in ACCOUNT_COLUMNS:
        nc = "new_" + c
        if nc in change_cols:
            out.append(F.when(F.col("_changed"), F.col(nc)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.withColumn("_changed", F.coalesce(F.col("_changed"), F.lit(False))).select(*out)


def logout_apply(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Log out accounts named by exact user id, at their latest request's time."""
    latest = requests.groupBy("user_id").agg(F.max(F.struct("ts", "request_id")).alias("r"))
    changes = latest.select(
        "user_id",
        F.lit(True).alias("_changed"),
        F.lit(False).alias("new_is_logged_in"),
        null_of("string").alias("new_token"),
        F.col("r.ts").alias("new_last_modified"),
    )
    return _apply_changes(accounts, changes)


def session_expire(accounts: DataFrame, predicate: Column, as_of: Column) -> DataFrame:
    """Log out and clear the token of the accounts the predicate selects."""
    sel = F.coalesce(predicate, F.lit(False))
    return accounts.select(
        "user_id",
        "email_id",
        "password_hash",
        F.when(sel, as_of).otherwise(F.col("last_modified")).alias("last_modified"),
        "is_verified",
        F.when(sel, F.lit(False)).otherwise(F.col("is_logged_in")).alias("is_logged_in"),
        F.when(sel, null_of("string")).otherwise(F.col("token")).alias("token"),
    )


# ------------------------------------------------------------------ batch skeleton


def _first_per_account(reqs: DataFrame, among: Column | None = None) -> DataFrame:
    """Flag each matched request as its account's first by (req_ts, request_id), or the first of those that fulfil ``among``."""
    firsts = (
        reqs.filter(F.col("user_id").isNotNull() if among is None else F.col("user_id").isNotNull() & among)
        .groupBy("user_id")
        .agg(F.min(F.struct("req_ts", "request_id")).alias("_first"))
    )
    return reqs.join(firsts, "user_id", "left").withColumn(
        "is_first", F.coalesce(F.col("_first.request_id") == F.col("request_id"), F.lit(False))
    ).drop("_first")


def _match_requests(reqs: DataFrame, accounts: DataFrame, key: Column) -> DataFrame:
    acc = accounts_by_email(accounts).withColumnRenamed("email_id", "acc_email")
    j = reqs.join(acc, key == acc.match_key, "left").drop("match_key")
    return _first_per_account(j)


# ------------------------------------------------------------------ token issue


def token_issue(requests: DataFrame, accounts: DataFrame, secret: str, serve_all: bool = False) -> BatchResult:
    """Issue tokens to a batch of requests.

    Outcomes: ``unknown`` (no account), ``deferred``, ``already_verified``
    (verification for a verified account), ``issued``.  The token is a
    hash of the secret, the email and the request id, so a rerun of the same
    batch issues the same tokens.

    With ``serve_all`` no request is deferred: each gets its token, and the account
    keeps the one issued last by (time, request_id).
    """
    reqs = requests.select("request_id", F.col("ts").alias("req_ts"), F.col("email_id").alias("req_email"), "purpose")
    j = _match_requests(reqs, accounts, F.col("req_email"))
    outcome = (
        F.when(F.col("user_id").isNull(), "unknown")
        .when(F.lit(False) if serve_all else ~F.col("is_first"), "deferred")
        .when((F.col("purpose") == "verification") & F.coalesce(F.col("is_verified"), F.lit(False)), "already_verified")
        .otherwise("issued")
    )
    j = j.withColumn("outcome", outcome)
    issued = F.col("outcome") == "issued"
    j = pin(j.withColumn("new_token", F.when(issued, token_from_hash(F.lit(secret), F.col("req_email"), F.col("request_id")))))
    outcomes = j.select(
        "request_id",
        "outcome",
        F.col("new_token").alias("token"),
        F.when(issued, F.col("req_ts")).alias("last_modified"),
    )
    changed = j.filter(issued)
    last = changed.groupBy("user_id").agg(F.max(F.struct("req_ts", "request_id", "new_token")).alias("r"))
    changes = last.select(
        "user_id", F.lit(True).alias("_changed"), F.col("r.new_token").alias("new_token"), F.col("r.req_ts").alias("new_last_modified")
    )
    events = event_frame(
        changed,
        email_id=F.col("req_email"),
        category=F.when(F.col("purpose") == "verification", "VERIFICATION").otherwise("PASSWORD_RESET"),
        action=F.lit("TOKEN_GENERATED"),
        ts=F.col("req_ts"),
        token=F.col("new_token"),
    )
    return BatchResult(_apply_changes(accounts, changes), outcomes, events)


# ------------------------------------------------------------------ token attempts


def _attempt_requests(attempts: DataFrame, accounts: DataFrame, max_attempts: int, extra_aggs=(), any_age: bool = False) -> DataFrame:
    """Per request: match the account and find the first valid attempt ``<= max_attempts``.

    With ``any_age`` the right token counts as valid however old it is.
    """
    acc = accounts_by_email(accounts).select(
        "match_key", F.col("token").alias("stored_token"), F.col("last_modified").alias("acc_lm")
    )
    right = F.coalesce(F.col("input_token") == F.col("stored_token"), F.lit(False))
    checked = (
        attempts.join(acc, attempts.email_id == acc.match_key, "left")
        .withColumn("valid", right if any_age else token_valid(F.col("input_token"), F.col("stored_token"), F.col("ts"), F.col("acc_lm")))
        .withColumn("in_range", F.col("attempt_number").between(1, max_attempts))
    )
    ok = F.col("valid") & F.col("in_range")
    per_req = checked.groupBy("request_id").agg(
        F.min("ts").alias("req_ts"),
        F.min_by("email_id", F.struct("attempt_number", "ts")).alias("req_email"),
        F.min(F.when(ok, F.col("attempt_number"))).alias("first_valid"),
        F.min_by("ts", F.when(ok, F.col("attempt_number"))).alias("valid_ts"),
        *extra_aggs,
    )
    j = _match_requests(per_req, accounts, F.col("req_email"))
    return j, checked


def _attempt_events(checked: DataFrame, decided: DataFrame, category: str, max_attempts: int, input_col: str = "input_token") -> DataFrame:
    """One event per checked attempt up to the first valid one (processed requests only)."""
    dec = decided.filter(F.col("processed")).select("request_id", "first_valid")
    ev = checked.join(dec, "request_id").filter(
        F.col("in_range") & (F.col("first_valid").isNull() | (F.col("attempt_number") <= F.col("first_valid")))
    )
    return event_frame(
        ev,
        email_id=F.col("email_id"),
        category=F.lit(category),
        action=F.lit("ATTEMPT"),
        ts=F.col("ts"),
        attempt_number=F.col("attempt_number"),
        input_token=F.col(input_col),
        status=F.when(F.col("valid") & (F.col("attempt_number") == F.col("first_valid")), "true").otherwise("false"),
    )


def _post_state(j: DataFrame, changes: DataFrame, accounts_cols: list[str]) -> DataFrame:
    """Join each request to its account's state after the batch."""
    post = changes.select("user_id", *[F.col("new_" + c).alias("post_" + c) for c in accounts_cols], "_changed")
    j2 = j.join(post, "user_id", "left")
    for c in accounts_cols:
        j2 = j2.withColumn(
            "post_" + c,
            F.when(F.col("user_id").isNull(), F.lit(None).cast(j.schema[c].dataType))
            .when(F.coalesce(F.col("_changed"), F.lit(False)), F.col("post_" + c))
            .otherwise(F.col(c)),
        )
    return j2


def account_verify(attempts: DataFrame, accounts: DataFrame, max_attempts: int = 2, serve_all: bool = False) -> BatchResult:
    """Apply typed verification tokens; the first valid attempt verifies the account.

    With ``serve_all`` no request is deferred: an account's requests are served in
    order of (time, request_id), each after the one before it has ended.  Those
    after the one that verifies the account find it verified.
    """
    j, checked = _attempt_requests(attempts, accounts, max_attempts)
    verified, put_off = F.coalesce(F.col("is_verified"), F.lit(False)), ~F.col("is_first")
    if serve_all:
        turn = F.struct("req_ts", "request_id")
        verifying = j.filter(F.col("first_valid").isNotNull()).groupBy("user_id").agg(F.min(turn).alias("_verifying"))
        j = j.join(verifying, "user_id", "left").withColumn("_after", F.coalesce(turn > F.col("_verifying"), F.lit(False))).drop("_verifying")
        verified, put_off = verified | F.col("_after"), F.lit(False)
    outcome = (
        F.when(F.col("user_id").isNull(), "unknown")
        .when(put_off, "deferred")
        .when(verified, "already_verified")
        .when(F.col("first_valid").isNotNull(), "verified")
        .otherwise("failed")
    )
    j = pin(j.withColumn("outcome", outcome).withColumn("processed", F.col("outcome").isin("verified", "failed")))
    changes = j.filter(F.col("outcome") == "verified").select(
        "user_id",
        F.lit(True).alias("_changed"),
        F.lit(True).alias("new_is_verified"),
        F.col("valid_ts").alias("new_last_modified"),
    )
    j2 = _post_state(j, changes, ["is_verified", "last_modified"])
    outcomes = j2.select(
        "request_id",
        "outcome",
        F.when(F.col("outcome") == "verified", F.col("first_valid")).alias("verified_on"),
        F.col("post_is_verified").alias("is_verified"),
        F.col("post_last_modified").alias("last_modified"),
    )
    events = _attempt_events(checked, j, "VERIFICATION", max_attempts)
    return BatchResult(_apply_changes(accounts, changes), outcomes, events)


def _keep_fresh(requests: DataFrame) -> DataFrame:
    """Take back ``first_valid`` where the token had expired when it was typed, given the resets before.

    ``requests`` have the right token's first attempt in ``first_valid`` and its time
    in ``valid_ts``.  Every reset renews the token, so it lives until the first pause
    between resets that is too long; nothing typed later counts.
    """
    typed = pin(requests.filter(F.col("user_id").isNotNull() & F.col("first_valid").isNotNull()).select("request_id", "user_id", "valid_ts", "last_modified", "problem"))
    renewing = typed.filter(F.col("problem").isNull()).select("user_id", "request_id", F.col("valid_ts").alias("at"))
    # Resets at the very same time don't count as earlier: they share one verdict.
    just_before = typed.withColumn("at", F.col("valid_ts") - F.expr("INTERVAL 0.000001 SECOND"))
    judged = latest_at_or_before(just_before, renewing, ["user_id"], [], ts_col="at", tie_col="request_id")
    expiry = F.coalesce("m_at", "last_modified") + F.make_dt_interval(secs=F.lit(TOKEN_TTL_SECONDS))
    judged = pin(judged.select("request_id", "user_id", "valid_ts", "problem", F.coalesce(F.col("valid_ts") < expiry, F.lit(False)).alias("in_time")))
    ended = judged.filter(F.col("problem").isNull() & ~F.col("in_time")).groupBy("user_id").agg(F.min("valid_ts").alias("ended"))
    fresh = judged.join(ended, "user_id", "left").filter(F.col("in_time") & (F.col("ended").isNull() | (F.col("valid_ts") < F.col("ended"))))
    kept = requests.join(fresh.select("request_id", F.lit(True).alias("_fresh")), "request_id", "left")
    return kept.withColumn("first_valid", F.when(F.col("_fresh"), F.col("first_valid"))).drop("_fresh")


def password_reset(attempts: DataFrame, accounts: DataFrame, max_attempts: int = 2, serve_all: bool = False) -> BatchResult:
    """Apply reset attempts: a valid token plus an accepted password replaces the hash.

    Verification is not required; the token and both flags never change.
    Events log the token the user typed.

    With ``serve_all`` no request is deferred: resets take effect in the order in
    which their right tokens were typed, and each renews the account's token for
    those after it.  The first attempt with the right token decides a request.
    """
    ok = F.col("valid") & F.col("in_range")
    extra = [
        F.min_by(password_problem("password", "confirm_password"), F.when(ok, F.col("attempt_number"))).alias("problem"),
        F.min_by("password_hash", F.when(ok, F.col("attempt_number"))).alias("new_hash"),
    ]
    j, checked = _attempt_requests(attempts, accounts, max_attempts, extra_aggs=extra, any_age=serve_all)
    if serve_all:
        j = _keep_fresh(j)
    outcome = (
        F.when(F.col("user_id").isNull(), "unknown")
        .when(F.lit(False) if serve_all else ~F.col("is_first"), "deferred")
        .when(F.col("first_valid").isNull(), "failed")
        .when(F.col("problem").isNotNull(), "password_rejected")
        .otherwise("reset")
    )
    j = pin(j.withColumn("outcome", outcome).withColumn("processed", F.col("outcome").isin("reset", "password_rejected", "failed")))
    last = j.filter(F.col("outcome") == "reset").groupBy("user_id").agg(F.max(F.struct("valid_ts", "request_id", "new_hash")).alias("r"))
    changes = last.select(
        "user_id",
        F.lit(True).alias("_changed"),
        F.col("r.new_hash").alias("new_password_hash"),
        F.col("r.valid_ts").alias("new_last_modified"),
    )
    j2 = _post_state(j, changes, ["password_hash", "last_modified"])
    outcomes = j2.select(
        "request_id",
        "outcome",
        F.col("post_password_hash").alias("password_hash"),
        F.col("post_last_modified").alias("last_modified"),
    )
    events = _attempt_events(checked, j, "PASSWORD_RESET", max_attempts)
    return BatchResult(_apply_changes(accounts, changes), outcomes, events)


# ------------------------------------------------------------------ login


def login_apply(attempts: DataFrame, accounts: DataFrame, max_attempts: int = 3, serve_all: bool = False) -> BatchResult:
    """Apply password attempts in the service's decision order.

    unregistered, deferred, unverified, then attempts 1..3 until the first
    correct password: ``already_logged_in`` (no change) or ``success``; all
    three present and wrong is ``denied``; otherwise ``wrong_password``.
    Denial does not lock the account.  ``password_ok`` is an input column
    (hashes are checked upstream); null counts as wrong.

    With ``serve_all`` no request is deferred: an account's requests take effect in
    order of (time, request_id), each after the one before it has ended.  As only
    the first right password changes the account, that takes no more passes.
    """
    a = attempts.withColumn("email_key", strip_ws("email_id"))
    in_range = F.col("attempt_number").between(1, max_attempts)
    ok = in_range & F.coalesce(F.col("password_ok"), F.lit(False))
    all_mask = sum(1 << i for i in range(1, max_attempts + 1))
    per_req = a.groupBy("request_id").agg(
        F.min("ts").alias("req_ts"),
        F.min_by("email_key", F.struct("attempt_number", "ts")).alias("req_email"),
        F.min(F.when(ok, F.col("attempt_number"))).alias("first_ok"),
        F.min_by("ts", F.when(ok, F.col("attempt_number"))).alias("ok_ts"),
        F.bit_or(F.when(in_range, F.pow(F.lit(2), F.col("attempt_number")).cast("long"))).alias("mask"),
    )
    j = _match_requests(per_req, accounts, F.col("req_email"))
    logged_in = F.coalesce(F.col("is_logged_in"), F.lit(False))
    put_off = ~F.col("is_first")
    if serve_all:
        j = _first_per_account(j.drop("is_first"), among=F.col("first_ok").isNotNull())
        logged_in, put_off = logged_in | ~F.col("is_first"), F.lit(False)
    outcome = (
        F.when(F.col("user_id").isNull(), "unregistered")
        .when(put_off, "deferred")
        .when(~F.coalesce(F.col("is_verified"), F.lit(False)), "unverified")
        .when(F.col("first_ok").isNotNull() & logged_in, "already_logged_in")
        .when(F.col("first_ok").isNotNull(), "success")
        .when(F.coalesce(F.col("mask"), F.lit(0)).bitwiseAND(all_mask) == all_mask, "denied")
        .otherwise("wrong_password")
    )
    j = pin(j.withColumn("outcome", outcome))
    changes = j.filter(F.col("outcome") == "success").select(
        "user_id",
        F.lit(True).alias("_changed"),
        F.lit(True).alias("new_is_logged_in"),
        F.col("ok_ts").alias("new_last_modified"),
    )
    j2 = _post_state(j, changes, ["is_logged_in", "last_modified"])
    outcomes = j2.select(
        "request_id",
        "outcome",
        F.when(F.col("outcome").isin("success", "already_logged_in"), F.col("first_ok")).alias("success_attempt"),
        F.col("post_is_logged_in").alias("is_logged_in"),
        F.col("post_last_modified").alias("last_modified"),
    )
    # Events: wrong attempts before the decision (the last allowed wrong one
    # is not logged), then the success or one already_logged_in row as attempt 1.
    dec = j.filter(F.col("outcome").isin("success", "already_logged_in", "denied", "wrong_password")).select(
        "request_id", "outcome", "first_ok", "req_email"
    )
    ev = a.filter(in_range).join(dec, "request_id")
    wrong = ev.filter(
        (F.col("outcome").isin("success", "already_logged_in", "denied", "wrong_password"))
        & (F.col("first_ok").isNull() | (F.col("attempt_number") < F.col("first_ok")))
        & (F.col("attempt_number") < max_attempts)
    )
    good = ev.filter((F.col("outcome") == "success") & (F.col("attempt_number") == F.col("first_ok")))
    already = ev.filter((F.col("outcome") == "already_logged_in") & (F.col("attempt_number") == F.col("first_ok")))
    events = (
        event_frame(wrong, email_id=F.col("req_email"), category=F.lit("LOGIN"), action=F.lit("LOGIN"), ts=F.col("ts"),
                    attempt_number=F.col("attempt_number"), status=F.lit("false"), reason=F.lit("wrong_password"))
        .unionByName(event_frame(good, email_id=F.col("req_email"), category=F.lit("LOGIN"), action=F.lit("LOGIN"),
                                 ts=F.col("ts"), attempt_number=F.col("attempt_number"), status=F.lit("true")))
        .unionByName(event_frame(already, email_id=F.col("req_email"), category=F.lit("LOGIN"), action=F.lit("LOGIN"),
                                 ts=F.col("ts"), attempt_number=F.lit(1).cast("long"), status=F.lit("true"),
                                 reason=F.lit("already_logged_in")))
    )
    return BatchResult(_apply_changes(accounts, changes), outcomes, events)


# ------------------------------------------------------------------ registration


def account_assign_ids(rows: DataFrame, last_user: Column, last_reg: Column, order_cols=("ts", "request_id")) -> DataFrame:
    """Number rows in ``order_cols`` order, continuing the two id counters.

    ``last_user`` and ``last_reg`` are scalar columns (e.g. from a one-row
    aggregate cross-joined in); ids have at least three digits and are never
    truncated (U999 is followed by U1000).
    """
    ranked = global_rank(rows, list(order_cols), "_rank")
    return ranked.withColumn("user_id", format_id("U", last_user + F.col("_rank"))).withColumn(
        "reg_id", format_id("R", last_reg + F.col("_rank"))
    ).drop("_rank")


def id_counters(users: DataFrame, user_details: DataFrame) -> DataFrame:
    """One row: largest user and profile id numbers in use (0 when none)."""
    u = users.agg(F.coalesce(F.max(id_number("user_id", "U")), F.lit(0)).alias("last_user"))
    d = user_details.agg(F.coalesce(F.max(id_number("reg_id", "R")), F.lit(0)).alias("last_reg"))
    return u.crossJoin(d)


def assign_ids(rows: DataFrame, users: DataFrame, user_details: DataFrame) -> DataFrame:
    """``account_assign_ids`` with counters read from the current tables.

    The counters are a one-row aggregate, so joining them in is a broadcast
    of a single row.
    """
    counters = id_counters(users, user_details)
    with_c = rows.crossJoin(F.broadcast(counters))
    return account_assign_ids(with_c, F.col("last_user"), F.col("last_reg")).drop("last_user", "last_reg")


def account_register(requests: DataFrame, users: DataFrame, user_details: DataFrame, raw_users: DataFrame | None = None) -> RegistrationResult:
    """Apply sign-up requests.

    Decided in order: ``email_already_exists`` (any stored account with the
    same email ignoring case), the password screen, ``database_error``
    (missing or over-long email or name), ``duplicate_in_batch`` (an earlier
    surviving request by (ts, request_id) with the same lower-cased email),
    else ``registered`` with the next ids.  New accounts are unverified,
    logged out, without token, ``last_modified`` = request time.
    """
    stored = (raw_users if raw_users is not None else users).filter(F.col("email_id").isNotNull()).select(
        F.lower("email_id").alias("k")
    ).distinct().withColumn("exists", F.lit(True))
    r = requests.withColumn("k", F.lower("email_id")).join(stored, "k", "left")
    problem = password_problem("password", "confirm_password")
    pre = (
        F.when(F.coalesce(F.col("exists"), F.lit(False)), "email_already_exists")
        .when(problem.isNotNull(), problem)
        .when(
            F.col("email_id").isNull() | F.col("name").isNull() | (F.length("email_id") > 100) | (F.length("name") > 100),
            "database_error",
        )
    )
    # Typed passwords end here: nothing below is written with them.
    r = r.withColumn("pre", pre).drop("password", "confirm_password")
    firsts = r.filter(F.col("pre").isNull()).groupBy("k").agg(F.min(F.struct("ts", "request_id")).alias("_f"))
    r = r.join(firsts, "k", "left").withColumn(
        "outcome",
        F.when(F.col("pre").isNotNull(), F.col("pre"))
        .when(F.col("_f.request_id") != F.col("request_id"), "duplicate_in_batch")
        .otherwise("registered"),
    )
    registered = assign_ids(r.filter(F.col("outcome") == "registered"), users, user_details)
    ids = registered.select("request_id", "user_id", "reg_id")
    outcomes = r.join(ids, "request_id", "left").select("request_id", "outcome", "user_id", "reg_id")
    new_users = registered.select(
        "user_id",
        "email_id",
        "password_hash",
        F.col("ts").alias("last_modified"),
        F.lit(False).alias("is_verified"),
        F.lit(False).alias("is_logged_in"),
        null_of("string").alias("token"),
    )
    new_details = registered.select("reg_id", "user_id", "name", "age")
    events = event_frame(
        registered,
        email_id=F.col("email_id"),
        category=F.lit("REGISTRATION"),
        action=F.lit("REGISTERED"),
        ts=F.col("ts"),
        status=F.lit("true"),
        user_id=F.col("user_id"),
        reg_id=F.col("reg_id"),
        name=F.col("name"),
        age=F.col("age"),
    ).unionByName(
        event_frame(
            # Who signs up with a known email is sent to the login, and nothing is logged.
            r.filter(~F.col("outcome").isin("registered", "email_already_exists")),
            email_id=F.col("email_id"),
            category=F.lit("REGISTRATION"),
            action=F.lit("ATTEMPT"),
            ts=F.col("ts"),
            status=F.lit("false"),
            attempt_number=F.when(F.col("outcome").isin("password_mismatch", "weak_password"), F.lit(1).cast("long")),
            # The store refuses the second of two sign-ups with one email.
            reason=F.when(F.col("outcome") == "duplicate_in_batch", "email_already_exists").otherwise(F.col("outcome")),
            error_message=F.when(F.col("outcome") == "database_error", "email or name is missing or longer than 100 characters"),
        )
    )
    return RegistrationResult(
        users.select(*ACCOUNT_COLUMNS).unionByName(new_users),
        user_details.select("reg_id", "user_id", "name", "age").unionByName(new_details),
        outcomes,
        events,
    )


# ------------------------------------------------------------------ notifications


def notification_outbox(logs: DataFrame) -> DataFrame:
    """One outgoing message per issued token and per complete registration."""
    is_code = (F.col("action") == "TOKEN_GENERATED") & F.col("category").isin("VERIFICATION", "PASSWORD_RESET") & F.col("token").isNotNull()
    is_welcome = (F.col("action") == "REGISTERED") & F.col("user_id").isNotNull() & F.col("reg_id").isNotNull()
    rows = logs.filter((is_code | is_welcome) & F.col("email_id").isNotNull())
    kind = (
        F.when(is_code & (F.col("category") == "VERIFICATION"), "verification_code")
        .when(is_code, "reset_code")
        .otherwise("welcome")
    )
    rows = rows.withColumn("kind", kind)
    subject = (
        F.when(F.col("kind") == "verification_code", "Your email verification code")
        .when(F.col("kind") == "reset_code", "Your password reset code")
        .otherwise("Welcome - your account is ready")
    )
    body = (
        F.when(F.col("kind") == "verification_code", F.format_string("Your verification code is %s. It expires in 5 minutes.", F.col("token")))
        .when(F.col("kind") == "reset_code", F.format_string("Your password reset code is %s. It expires in 5 minutes.", F.col("token")))
        .otherwise(F.format_string("Registration complete. User ID: %s, Registration ID: %s.", F.col("user_id"), F.col("reg_id")))
    )
    return rows.select("log_id", strip_ws("email_id").alias("email_id"), "kind", subject.alias("subject"), body.alias("body"))
