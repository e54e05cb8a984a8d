"""Column expressions shared by the operators."""

from authtrail.functions.columns import (
    account_key,
    age_band,
    email_domain,
    format_id,
    id_number,
    is_failure_status,
    is_success_status,
    parse_event_time,
    password_problem,
    strip_ws,
    success_flag,
    flag_to_bool,
    ingest_time_from_oid,
    token_from_hash,
)

__all__ = [
    "account_key",
    "age_band",
    "email_domain",
    "format_id",
    "id_number",
    "is_failure_status",
    "is_success_status",
    "parse_event_time",
    "password_problem",
    "strip_ws",
    "success_flag",
    "flag_to_bool",
    "ingest_time_from_oid",
    "token_from_hash",
]
