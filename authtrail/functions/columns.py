"""Column expressions: time parsing, status flags, account keys, password rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  They take and return ``Column`` objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as the exports write it: seconds required, fraction (cut to
# microseconds) and a trailing 'Z' optional.
_ISO_RE_MARK = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,6})?\d*Z?$"
# Epoch milliseconds written as a (possibly signed) digit string.
_DIGITS_RE = r"^[+-]?\d+$"
# Extended-JSON 64-bit integer: {"$numberLong":"<millis>"}.
_NUMBER_LONG_RE = r'^\{\s*"\$numberLong"\s*:\s*"([+-]?\d+)"\s*\}$'
# Largest epoch-millisecond magnitude that a timestamp (64-bit microseconds) holds.
_MAX_MILLIS = (2**63 - 1) // 1000

# Status texts meaning success and failure, across both writer dialects.
SUCCESS_STATUSES = ("true", "success")
FAILURE_STATUSES = ("false", "failed")
KNOWN_STATUSES = ("true", "false", "success", "failed", "initiated")

# Characters that count as "special" for the password strength rule.
PASSWORD_SPECIALS = '!@#$%^&*(),.?":{}|<>'


def _millis_to_ts(millis: Column) -> Column:
    return F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))


def parse_event_time(raw: Column | str) -> Column:
    """Parse a raw event time into a timestamp, never raising.

    Accepts ISO-8601 ``yyyy-MM-ddTHH:mm:ss[.fraction][Z]`` read as UTC, a
    digit string as epoch milliseconds and ``{"$numberLong":"n"}`` as ``n``
    epoch milliseconds.  Anything else, including impossible dates, is null.
    The result does not depend on the session time zone.

    The ISO branch is one regex rewrite plus one strict parse: a matching
    text is rewritten to ``<date-time>[.<up to 6 digits>]#+00:00``; text that
    does not match is left as it is, and text with a '#' of its own never is a time.  The other branches run
    only when the ISO branch gave null.
    """
    s = F.col(raw) if isinstance(raw, str) else raw
    marked = F.regexp_replace(s, _ISO_RE_MARK, "$1$2#+00:00")
    # Only marked text reaches the parser: a failed parse is costly.
    iso = F.when(
        (F.instr(marked, "#") > 0) & (F.instr(s, "#") == 0),
        F.try_to_timestamp(marked, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'#'XXX")),
    )
    digits = F.when(s.rlike(_DIGITS_RE), _millis_to_ts(s.try_cast("long")))
    number_long = F.when(
        F.ltrim(s).startswith("{") & s.rlike(_NUMBER_LONG_RE),
        _millis_to_ts(F.regexp_extract(s, _NUMBER_LONG_RE, 1).try_cast("long")),
    )
    return F.coalesce(iso, digits, number_long)


def success_flag(status: Column | str) -> Column:
    """True for 'true'/'success', false for 'false'/'failed', else null (exact text)."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isin(*SUCCESS_STATUSES), F.lit(True))
        .when(s.isin(*FAILURE_STATUSES), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def is_success_status(status: Column | str) -> Column:
    """Status is exactly 'true' or 'success' (null is not a success)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.isin(*SUCCESS_STATUSES), F.lit(False))


def is_failure_status(status: Column | str) -> Column:
    """Status is exactly 'false' or 'failed'."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.isin(*FAILURE_STATUSES), F.lit(False))


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs and newlines too)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def account_key(email: Column | str) -> Column:
    """Account identity used by the analytics: email trimmed and lower-cased."""
    return F.lower(strip_ws(email))


def email_domain(email: Column | str) -> Column:
    """Text after the last '@', trimmed and lower-cased; null without an '@'."""
    e = F.col(email) if isinstance(email, str) else email
    return F.when(
        F.instr(e, "@") > 0,
        F.lower(strip_ws(F.substring_index(e, "@", -1))),
    )


def age_band(age: Column | str, unknown: str | None = None) -> Column:
    """Age bands of the registration report; ages under 18 fall in '18-24'."""
    a = F.col(age) if isinstance(age, str) else age
    band = (
        F.when(a < 25, "18-24")
        .when(a.between(25, 34), "25-34")
        .when(a.between(35, 44), "35-44")
        .when(a.between(45, 54), "45-54")
        .when(a.between(55, 64), "55-64")
        .otherwise("65+")
    )
    if unknown is None:
        return F.when(a.isNotNull(), band)
    return F.when(a.isNull(), F.lit(unknown)).otherwise(band)


def flag_to_bool(flag: Column | str) -> Column:
    """0/1 number flag to boolean; null (and any other value) stays null."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.when(f == 1, F.lit(True)).when(f == 0, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def password_problem(password: Column | str, confirm: Column | str) -> Column:
    """Why a new password is refused, or null when it is accepted.

    'password_mismatch' when the confirmation differs; otherwise
    'weak_password' unless it has at least 8 characters, an ASCII upper-case
    letter, a lower-case letter, a digit and one of ``PASSWORD_SPECIALS``.
    """
    p = F.col(password) if isinstance(password, str) else password
    c = F.col(confirm) if isinstance(confirm, str) else confirm
    special_class = "[" + "".join("\\" + ch for ch in PASSWORD_SPECIALS) + "]"
    strong = (
        (F.length(p) >= 8)
        & p.rlike("[A-Z]")
        & p.rlike("[a-z]")
        & p.rlike("[0-9]")
        & p.rlike(special_class)
    )
    return (
        F.when(~c.eqNullSafe(p), F.lit("password_mismatch"))
        .when(~F.coalesce(strong, F.lit(False)), F.lit("weak_password"))
        .otherwise(F.lit(None).cast("string"))
    )


def id_number(id_col: Column | str, prefix: str) -> Column:
    """Number after the one-letter prefix of an id such as 'U042'; null otherwise."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.regexp_extract(c, "^" + prefix + r"(\d+)$", 1).try_cast("long")


def format_id(prefix: str, number: Column) -> Column:
    """Id text: prefix plus the number with at least three digits (never truncated)."""
    return F.format_string(prefix + "%03d", number)


def ingest_time_from_oid(oid: Column | str) -> Column:
    """Store time embedded in a 24-hex object id: its first 8 hex digits as epoch seconds."""
    c = F.col(oid) if isinstance(oid, str) else oid
    secs = F.conv(F.substring(c, 1, 8), 16, 10).try_cast("long")
    return F.when(c.rlike("^[0-9a-fA-F]{8}"), F.timestamp_seconds(secs))


def token_from_hash(*parts: Column) -> Column:
    """Deterministic 6-character token of A-Z and 0-9 from a hash of the parts.

    The same inputs give the same token on every run and every task retry.
    """
    digest = F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256)
    base36 = F.conv(F.substring(digest, 1, 15), 16, 36)
    return F.upper(F.lpad(F.substring(base36, -6, 6), 6, "0"))
