"""Explicit schemas; nothing in the library infers a schema from data."""

from pyspark.sql import types as T

# Detail fields of a log document, in the order the flat table uses them.
DETAIL_FIELDS = [
    ("status", T.StringType()),
    ("attempt_number", T.LongType()),
    ("reason", T.StringType()),
    ("error_message", T.StringType()),
    ("failure_reason", T.StringType()),
    ("token", T.StringType()),
    ("input_token", T.StringType()),
    ("user_id", T.StringType()),
    ("reg_id", T.StringType()),
    ("name", T.StringType()),
    ("age", T.LongType()),
    ("ip_address", T.StringType()),
]
DETAIL_NAMES = [n for n, _ in DETAIL_FIELDS]

DETAILS_TYPE = T.StructType([T.StructField(n, t, True) for n, t in DETAIL_FIELDS])

# One raw log document as the exports write it (Extended JSON).  Values that
# arrive as JSON booleans, numbers or objects in a string field are kept as
# their JSON text.
RAW_DOC_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType(), True)]), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("details", DETAILS_TYPE, True),
        T.StructField("timestamp", T.StructType([T.StructField("$date", T.StringType(), True)]), True),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"
RAW_DOC_SCHEMA_WITH_CORRUPT = T.StructType(
    RAW_DOC_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# The audit log table as stored: the document with details lifted to columns
# and the time kept as raw text.
AUDIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType(), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in DETAIL_FIELDS]
    + [T.StructField("timestamp", T.StringType(), True)]
)

# The typed flat log every report reads.
FLAT_LOG_COLUMNS = [
    "log_id",
    "email_id",
    "category",
    "action",
    "ts",
    "attempt_number",
    "age",
    "succeeded",
    "status",
    "reason",
    "failure_reason",
    "error_message",
    "token",
    "input_token",
    "user_id",
    "reg_id",
    "name",
    "ip_address",
]

# Account snapshot as exported by the account store (0/1 number flags).
USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("password", T.StringType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
        T.StructField("is_verified", T.IntegerType(), True),
        T.StructField("is_loggedin", T.IntegerType(), True),
        T.StructField("token", T.StringType(), True),
    ]
)

USER_DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("reg_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.LongType(), True),
    ]
)

# Canonical account columns used by every account operator.
ACCOUNT_COLUMNS = [
    "user_id",
    "email_id",
    "password_hash",
    "last_modified",
    "is_verified",
    "is_logged_in",
    "token",
]

CANONICAL_USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("password_hash", T.StringType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
        T.StructField("is_verified", T.BooleanType(), True),
        T.StructField("is_logged_in", T.BooleanType(), True),
        T.StructField("token", T.StringType(), True),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

REGISTRATION_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("password", T.StringType(), True),
        T.StructField("confirm_password", T.StringType(), True),
        T.StructField("password_hash", T.StringType(), True),
        T.StructField("age", T.LongType(), True),
    ]
)

TOKEN_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("purpose", T.StringType(), True),
    ]
)

TOKEN_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("purpose", T.StringType(), True),
        T.StructField("attempt_number", T.LongType(), True),
        T.StructField("input_token", T.StringType(), True),
        T.StructField("password", T.StringType(), True),
        T.StructField("confirm_password", T.StringType(), True),
        T.StructField("password_hash", T.StringType(), True),
    ]
)

LOGIN_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("attempt_number", T.LongType(), True),
        T.StructField("password_ok", T.BooleanType(), True),
    ]
)

LOGOUT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("user_id", T.StringType(), True),
    ]
)

ACCOUNT_COMMANDS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("email_id", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("token", T.StringType(), True),
        T.StructField("attempt_number", T.LongType(), True),
        T.StructField("password_ok", T.BooleanType(), True),
    ]
)

# Live commands with their arrival number.
COMMAND_FEED_SCHEMA = T.StructType([*ACCOUNT_COMMANDS_SCHEMA.fields, T.StructField("seq", T.LongType())])

# The token that each request was issued.
ISSUED_TOKENS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("email_id", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("token", T.StringType()),
    ]
)

# Password attempts stamped as they arrived.
TIMED_LOGINS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt_number", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("email_id", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "timed_logins": TIMED_LOGINS_SCHEMA,
    "audit_log": AUDIT_LOG_SCHEMA,
    "users": USERS_SCHEMA,
    "user_details": USER_DETAILS_SCHEMA,
    "log_export_lines": EXPORT_LINES_SCHEMA,
    "registration_requests": REGISTRATION_REQUESTS_SCHEMA,
    "token_requests": TOKEN_REQUESTS_SCHEMA,
    "token_attempts": TOKEN_ATTEMPTS_SCHEMA,
    "login_attempts": LOGIN_ATTEMPTS_SCHEMA,
    "logout_requests": LOGOUT_REQUESTS_SCHEMA,
    "account_commands": ACCOUNT_COMMANDS_SCHEMA,
    "command_feed": COMMAND_FEED_SCHEMA,
    "issued_tokens": ISSUED_TOKENS_SCHEMA,
}
