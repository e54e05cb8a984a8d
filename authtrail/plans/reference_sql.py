"""Reference SQL (DuckDB dialect) stating what the report and analytics jobs return.

The tests run each statement with DuckDB over the same Parquet tables
(registered as views named after the tables) and compare the result with the
Spark job's.  The statements share one definition of the typed log: the
event-time parsing and one row per log id.
"""

# Parsed event time: ISO-8601 text (fraction optional, 'Z' optional, UTC),
# signed digit strings as epoch milliseconds, {"$numberLong":"n"} as n ms.
PARSED_TIME = r"""
CASE
  WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$')
    THEN try_cast(regexp_replace(regexp_replace(timestamp, 'Z$', ''), '(\.\d{6})\d+$', '\1') AS TIMESTAMP)
  WHEN regexp_matches(timestamp, '^[+-]?\d+$') AND abs(try_cast(timestamp AS BIGINT)) <= 9223372036854775
    THEN make_timestamp(try_cast(timestamp AS BIGINT) * 1000)
  WHEN regexp_matches(timestamp, '^\{\s*"\$numberLong"\s*:\s*"[+-]?\d+"\s*\}$')
    THEN make_timestamp(try_cast(regexp_extract(timestamp, '"([+-]?\d+)"\s*\}$', 1) AS BIGINT) * 1000)
END
"""

# One row per log id with the parsed time and the account key.
LOG = f"""
WITH log AS (
  SELECT _id AS log_id, email_id, category, action, status, attempt_number, reason, failure_reason,
         error_message, token, input_token, user_id, reg_id, name, age, ip_address, timestamp,
         {PARSED_TIME} AS ts,
         lower(regexp_replace(email_id, '^\\s+|\\s+$', '', 'g')) AS account
  FROM audit_log
  QUALIFY row_number() OVER (PARTITION BY _id) = 1
)
"""

SUCCESS = "(status IN ('true', 'success'))"
FAILURE = "(status IN ('false', 'failed'))"
NOT_SUCCESS = "(status IS NULL OR status NOT IN ('true', 'success'))"
AS_OF = "TIMESTAMP '2025-07-01 00:00:00'"

# Current accounts: newest version per user id, flags as booleans.
CURRENT = """
WITH cur AS (
  SELECT user_id, email_id, password AS password_hash, last_modified::TIMESTAMP AS last_modified,
         CASE is_verified WHEN 1 THEN true WHEN 0 THEN false END AS is_verified,
         CASE is_loggedin WHEN 1 THEN true WHEN 0 THEN false END AS is_logged_in, token
  FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_modified DESC NULLS LAST, email_id, token, password) = 1
)
"""

AGE_BAND = """CASE WHEN age < 25 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
  WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
  WHEN age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END"""

LOG_PARSE_TIME_SQL = LOG + "SELECT log_id, timestamp AS date_text, ts FROM log"
LOG_SUCCESS_FLAG_SQL = LOG + f"SELECT log_id, status, CASE WHEN {SUCCESS} THEN true WHEN {FAILURE} THEN false END AS succeeded FROM log"
LOG_FILTER_SQL = """SELECT _id AS log_id, email_id, attempt_number, input_token, status FROM audit_log
WHERE category = 'VERIFICATION' AND action = 'ATTEMPT' AND input_token IS NOT NULL"""
LOG_RECENT_SQL = LOG + f"SELECT log_id, email_id, category, action, ts FROM log WHERE ts >= {AS_OF} - INTERVAL 30 DAY"

REG_SUMMARY_SQL = LOG + """SELECT count(*) FILTER (WHERE action = 'ATTEMPT') AS total_attempts,
  count(*) FILTER (WHERE action = 'REGISTERED') AS total_registered,
  round(100.0 * count(*) FILTER (WHERE action = 'REGISTERED') / nullif(count(*) FILTER (WHERE action = 'ATTEMPT'), 0), 2) AS success_rate_pct
FROM log"""
REG_FLOW_SQL = LOG + "SELECT action, count(*) AS n FROM log GROUP BY action"
REG_DAILY_TREND_SQL = LOG + f"""SELECT strftime(ts, '%Y-%m-%d') AS date, action, count(*) AS n FROM log
WHERE ts >= {AS_OF} - INTERVAL 30 DAY GROUP BY 1, 2"""
REG_ATTEMPT_STATUS_SQL = LOG + "SELECT status, count(*) AS n FROM log WHERE action = 'ATTEMPT' GROUP BY status"
REG_AGE_GROUPS_SQL = LOG + f"SELECT {AGE_BAND} AS age_group, count(*) AS n FROM log WHERE action = 'REGISTERED' AND age IS NOT NULL GROUP BY 1"
REG_AVG_AGE_SQL = LOG + "SELECT round(avg(age), 2)::DOUBLE AS avg_age FROM log WHERE action = 'REGISTERED' AND age IS NOT NULL"
REG_WEEKDAY_SQL = LOG + "SELECT (dayofweek(ts) + 1)::INTEGER AS day_of_week, action, count(*) AS n FROM log GROUP BY 1, 2"

LOGIN_STATUS_SQL = LOG + "SELECT status, count(*) AS n FROM log WHERE category = 'LOGIN' GROUP BY status"
LOGIN_DAILY_SQL = LOG + "SELECT strftime(ts, '%Y-%m-%d') AS date, count(*) AS n FROM log WHERE category = 'LOGIN' GROUP BY 1"
LOGIN_WEEKLY_SQL = LOG + "SELECT weekofyear(ts)::INTEGER AS week, count(*) AS n FROM log WHERE category = 'LOGIN' GROUP BY 1"
LOGIN_MONTHLY_SQL = LOG + "SELECT month(ts)::INTEGER AS month, count(*) AS n FROM log WHERE category = 'LOGIN' GROUP BY 1"
LOGIN_HIGH_DAYS_SQL = LOG + """SELECT strftime(ts, '%Y-%m-%d') AS date, count(*) AS n FROM log
WHERE category = 'LOGIN' AND ts IS NOT NULL GROUP BY 1 HAVING count(*) > 2"""
LOGIN_REASONS_SQL = LOG + "SELECT reason, count(*) AS n FROM log WHERE category = 'LOGIN' AND reason IS NOT NULL GROUP BY reason"
LOGIN_FAILURE_REASONS_SQL = LOG + f"""SELECT reason, count(*) AS n FROM log
WHERE category = 'LOGIN' AND reason IS NOT NULL AND {NOT_SUCCESS} GROUP BY reason"""
REPORT_HEAD_SQL = LOG + """SELECT strftime(ts, '%Y-%m-%d') AS date, count(*) AS n FROM log
WHERE category = 'LOGIN' AND ts IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 10"""
LOGIN_SUCCESS_BY_ATTEMPT_SQL = LOG + f"""SELECT attempt_number, count(*) AS rows,
  count(*) FILTER (WHERE {SUCCESS} AND reason IS DISTINCT FROM 'already_logged_in') AS successes,
  100.0 * count(*) FILTER (WHERE {SUCCESS} AND reason IS DISTINCT FROM 'already_logged_in') / count(*) AS success_pct
FROM log WHERE category = 'LOGIN' GROUP BY attempt_number"""

RESET_PER_USER_SQL = LOG + "SELECT email_id, count(*) AS reset_count FROM log WHERE category = 'PASSWORD_RESET' GROUP BY email_id"
RESET_SUCCESSFUL_PER_USER_SQL = LOG + f"""SELECT email_id, count(*) AS reset_count FROM log
WHERE category = 'PASSWORD_RESET' AND action = 'ATTEMPT' AND {SUCCESS} GROUP BY email_id"""
PASSWORD_RESET_REPORT_SQL = LOG + """, per AS (SELECT email_id, count(*) AS c FROM log WHERE category = 'PASSWORD_RESET' GROUP BY email_id)
SELECT count(*) AS total_users, avg(c)::DOUBLE AS avg_resets, max(c) AS max_resets, coalesce(sum(c), 0)::BIGINT AS total_resets FROM per"""

_VERIF = LOG + f""", v AS (SELECT * FROM log WHERE category = 'VERIFICATION' AND ts IS NOT NULL AND email_id IS NOT NULL),
per AS (
  SELECT email_id,
         min(ts) FILTER (WHERE action = 'TOKEN_GENERATED') AS token_time,
         min(ts) FILTER (WHERE action = 'ATTEMPT' AND {SUCCESS}) AS success_time,
         min(attempt_number) FILTER (WHERE action = 'ATTEMPT' AND {SUCCESS}) AS attempts
  FROM v GROUP BY email_id
)
"""
VERIFY_FIRST_TOKEN_SQL = _VERIF + "SELECT email_id, token_time FROM per WHERE token_time IS NOT NULL"
VERIFY_FIRST_SUCCESS_SQL = _VERIF + "SELECT email_id, success_time, attempts FROM per WHERE success_time IS NOT NULL"
VERIFY_LATENCY_SQL = _VERIF + """SELECT email_id, token_time, success_time, attempts,
  (epoch(date_trunc('second', success_time)) - epoch(date_trunc('second', token_time)))::BIGINT AS time_taken_secs
FROM per WHERE token_time IS NOT NULL AND success_time IS NOT NULL"""
_SUMMARY = """SELECT count(*) AS total_verifications,
  100.0 * count(success_time) / nullif(count(*), 0) AS success_pct,
  avg(attempts) FILTER (WHERE success_time IS NOT NULL)::DOUBLE AS avg_attempts,
  max(attempts) FILTER (WHERE success_time IS NOT NULL) AS max_attempts,
  avg(epoch(date_trunc('second', success_time)) - epoch(date_trunc('second', token_time)))::DOUBLE AS avg_time_secs
FROM per WHERE token_time IS NOT NULL"""
VERIFY_SUMMARY_PENDING_SQL = _VERIF + _SUMMARY
VERIFICATION_REPORT_SQL = _VERIF + _SUMMARY + " AND success_time IS NOT NULL"

DAILY_ACTIVE_USERS_SQL = LOG + f"""SELECT ts::DATE AS date, count(DISTINCT account) AS active, count(*) AS logins FROM log
WHERE category = 'LOGIN' AND {SUCCESS} AND ts IS NOT NULL AND account IS NOT NULL GROUP BY 1"""
MONTHLY_ACTIVE_USERS_SQL = LOG + f"""SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT account) AS active, count(*) AS logins FROM log
WHERE category = 'LOGIN' AND {SUCCESS} AND ts IS NOT NULL AND account IS NOT NULL GROUP BY 1"""
HOURLY_WEEKDAY_HEATMAP_SQL = LOG + f"""SELECT category, (dayofweek(ts) + 1)::INTEGER AS day_of_week, hour(ts)::INTEGER AS hour,
  count(*) AS n, count(*) FILTER (WHERE {FAILURE}) AS failed FROM log WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""
REGISTRATION_FAILURE_REASONS_SQL = LOG + f"""SELECT coalesce(reason, failure_reason, 'unknown') AS reason, count(*) AS n,
  count(DISTINCT account) AS emails FROM log
WHERE category = 'REGISTRATION' AND action = 'ATTEMPT' AND {FAILURE} GROUP BY 1"""
BRUTE_FORCE_SUSPECTS_SQL = LOG + f"""SELECT account, date_trunc('hour', ts) AS hour, count(*) AS failures,
  count(DISTINCT reason) AS distinct_reasons FROM log
WHERE category = 'LOGIN' AND {NOT_SUCCESS} AND ts IS NOT NULL AND account IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 5"""
IP_REGISTRATION_BURST_SQL = LOG + f"""SELECT ip_address, count(*) AS attempts, count(DISTINCT account) AS emails,
  count(*) FILTER (WHERE {FAILURE}) AS failed, min(ts) AS first_ts, max(ts) AS last_ts FROM log
WHERE category = 'REGISTRATION' AND action = 'ATTEMPT' AND ip_address IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT account) >= 10"""
USER_ACTIVITY_PROFILE_SQL = LOG + f"""SELECT account,
  count(*) FILTER (WHERE category = 'REGISTRATION') AS registrations,
  count(*) FILTER (WHERE category = 'LOGIN') AS logins,
  count(*) FILTER (WHERE category = 'VERIFICATION') AS verifications,
  count(*) FILTER (WHERE category = 'PASSWORD_RESET') AS resets,
  count(*) FILTER (WHERE {FAILURE}) AS failures,
  min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT email_id) AS email_variants
FROM log WHERE account IS NOT NULL GROUP BY account"""
STREAM_LATE_ARRIVALS_SQL = LOG + """, t AS (
  SELECT log_id, category, ts, to_timestamp(('0x' || substr(log_id, 1, 8))::BIGINT)::TIMESTAMP AS ingest_ts FROM log
  WHERE ts IS NOT NULL AND regexp_matches(log_id, '^[0-9a-fA-F]{8}'))
SELECT log_id, category, ts, ingest_ts,
  (epoch(ingest_ts) - floor(epoch(ts)))::BIGINT AS lag_secs FROM t
WHERE epoch(ingest_ts) - floor(epoch(ts)) > 3600"""
STREAM_LOGIN_COUNTS_HOURLY_SQL = LOG + f"""SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  count(*) AS logins, count(*) FILTER (WHERE {NOT_SUCCESS}) AS failures FROM log
WHERE category = 'LOGIN' AND ts IS NOT NULL GROUP BY 1, 2"""
STREAM_FAILED_LOGIN_ALERTS_SQL = LOG + f""", f AS (SELECT account, ts FROM log
  WHERE category = 'LOGIN' AND {NOT_SUCCESS} AND ts IS NOT NULL AND account IS NOT NULL),
w AS (SELECT account, time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL 5 MINUTE * k AS window_start
  FROM f, (VALUES (0), (1)) AS o(k))
SELECT account, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS failures
FROM w GROUP BY 1, 2 HAVING count(*) >= 3"""

EMAIL_EXISTS_SQL = """WITH u AS (SELECT DISTINCT lower(email_id) AS k, user_id FROM users WHERE email_id IS NOT NULL),
c AS (SELECT k, count(*) AS n FROM u GROUP BY k)
SELECT r.request_id, coalesce(c.n, 0)::BIGINT AS match_count FROM registration_requests r LEFT JOIN c ON lower(r.email_id) = c.k"""
PASSWORD_SCREEN_SQL = """SELECT request_id, CASE
  WHEN confirm_password IS DISTINCT FROM password THEN 'password_mismatch'
  WHEN length(password) >= 8 AND regexp_matches(password, '[A-Z]') AND regexp_matches(password, '[a-z]')
       AND regexp_matches(password, '[0-9]') AND regexp_matches(password, '[!@#$%^&*(),.?":{}|<>]') THEN NULL
  ELSE 'weak_password' END AS reason FROM registration_requests"""
ACCOUNT_LOOKUP_SQL = CURRENT + """, r AS (SELECT DISTINCT request_id, email_id FROM login_attempts)
SELECT r.request_id, cur.user_id IS NOT NULL AS found, cur.user_id, cur.is_verified, cur.is_logged_in
FROM r LEFT JOIN cur ON r.email_id = cur.email_id"""
TOKEN_CHECK_SQL = CURRENT + """, by_email AS (SELECT * FROM cur WHERE email_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY last_modified DESC NULLS LAST, user_id DESC) = 1)
SELECT a.request_id, a.attempt_number,
  coalesce(e.token IS NOT NULL AND e.token = a.input_token AND e.last_modified IS NOT NULL
           AND a.ts::TIMESTAMP < e.last_modified + INTERVAL 300 SECOND, false) AS valid
FROM token_attempts a LEFT JOIN by_email e ON a.email_id = e.email_id"""
USERS_SNAPSHOT_MERGE_SQL = CURRENT + "SELECT * FROM cur"
EMAIL_DOMAIN_SUMMARY_SQL = CURRENT + """, d AS (SELECT CASE WHEN strpos(email_id, '@') > 0
    THEN lower(trim(split_part(email_id, '@', -1))) END AS domain, is_verified, is_logged_in FROM cur)
SELECT domain, count(*) AS accounts, count(*) FILTER (WHERE is_verified) AS verified,
  count(*) FILTER (WHERE is_logged_in) AS logged_in, 100.0 * count(*) FILTER (WHERE is_verified) / count(*) AS verified_pct
FROM d GROUP BY domain"""
AGE_BAND_VERIFICATION_SQL = CURRENT + f"""SELECT CASE WHEN d.age IS NULL THEN 'unknown' ELSE {AGE_BAND.replace('age', 'd.age')} END AS age_group,
  count(*) AS profiles, count(*) FILTER (WHERE cur.is_verified) AS verified, count(*) FILTER (WHERE cur.is_logged_in) AS logged_in
FROM user_details d JOIN cur ON d.user_id = cur.user_id GROUP BY 1"""
SESSION_EXPIRE_SQL = CURRENT + f"""SELECT user_id, email_id, password_hash,
  CASE WHEN sel THEN {AS_OF} ELSE last_modified END AS last_modified, is_verified,
  CASE WHEN sel THEN false ELSE is_logged_in END AS is_logged_in,
  CASE WHEN sel THEN NULL ELSE token END AS token
FROM (SELECT *, coalesce(is_logged_in AND last_modified IS NOT NULL AND last_modified < {AS_OF} - INTERVAL 24 HOUR, false) AS sel FROM cur)"""
LOGOUT_BATCH_SQL = CURRENT + """, r AS (SELECT user_id, ts::TIMESTAMP AS ts FROM logout_requests
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, request_id DESC) = 1)
SELECT cur.user_id, cur.email_id, cur.password_hash, coalesce(r.ts, cur.last_modified) AS last_modified, cur.is_verified,
  CASE WHEN r.ts IS NOT NULL THEN false ELSE cur.is_logged_in END AS is_logged_in,
  CASE WHEN r.ts IS NOT NULL THEN NULL ELSE cur.token END AS token
FROM cur LEFT JOIN r ON cur.user_id = r.user_id"""
DORMANT_ACCOUNTS_SQL = CURRENT + "," + LOG.strip()[4:] + f""", last AS (SELECT account, max(ts) AS last_login FROM log
  WHERE category = 'LOGIN' AND {SUCCESS} AND ts <= {AS_OF} AND account IS NOT NULL GROUP BY account)
SELECT cur.user_id, cur.email_id, last.last_login,
  floor((epoch_us({AS_OF}) - epoch_us(last.last_login)) / 86400000000.0)::BIGINT AS days_idle
FROM cur LEFT JOIN last ON lower(regexp_replace(cur.email_id, '^\\s+|\\s+$', '', 'g')) = last.account
WHERE cur.is_verified AND (last.last_login IS NULL OR last.last_login < {AS_OF} - INTERVAL 90 DAY)"""
UNVERIFIED_BACKLOG_SQL = CURRENT + "," + LOG.strip()[4:] + f""", e AS (SELECT account,
  count(*) FILTER (WHERE action = 'TOKEN_GENERATED') AS tokens, count(*) FILTER (WHERE action = 'ATTEMPT') AS attempts
  FROM log WHERE category = 'VERIFICATION' AND account IS NOT NULL GROUP BY account)
SELECT cur.user_id, cur.email_id, coalesce(e.tokens, 0)::BIGINT AS tokens, coalesce(e.attempts, 0)::BIGINT AS attempts,
  cur.token IS NOT NULL AS has_token,
  floor((epoch_us({AS_OF}) - epoch_us(cur.last_modified)) / 86400000000.0)::BIGINT AS waited_days
FROM cur LEFT JOIN e ON lower(regexp_replace(cur.email_id, '^\\s+|\\s+$', '', 'g')) = e.account
WHERE NOT coalesce(cur.is_verified, false)"""
LOG_ACCOUNT_RECONCILE_SQL = CURRENT + "," + LOG.strip()[4:] + """, l AS (SELECT user_id, email_id AS log_email FROM log
  WHERE action = 'REGISTERED' AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, log_id) = 1)
SELECT coalesce(l.user_id, cur.user_id) AS user_id,
  CASE WHEN cur.user_id IS NULL THEN 'missing_in_users' WHEN l.user_id IS NULL THEN 'missing_in_log'
       WHEN lower(trim(l.log_email)) IS DISTINCT FROM lower(trim(cur.email_id)) THEN 'email_mismatch' ELSE 'ok' END AS status,
  l.log_email, cur.email_id AS users_email
FROM l FULL OUTER JOIN cur ON l.user_id = cur.user_id"""
LOG_QUALITY_REPORT_SQL = """WITH t AS (SELECT *, """ + PARSED_TIME + """ AS ts,
  CASE WHEN regexp_matches(_id, '^[0-9a-fA-F]{8}') THEN ('0x' || substr(_id, 1, 8))::BIGINT END AS ingest_s FROM audit_log),
c AS (SELECT
  (SELECT count(*) - count(DISTINCT _id) FROM audit_log) AS repeated_id,
  count(*) FILTER (WHERE email_id IS NULL) AS null_email,
  count(*) FILTER (WHERE status IS NULL AND attempt_number IS NULL AND reason IS NULL AND error_message IS NULL
    AND failure_reason IS NULL AND token IS NULL AND input_token IS NULL AND user_id IS NULL AND reg_id IS NULL
    AND name IS NULL AND age IS NULL AND ip_address IS NULL) AS null_details,
  count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
  count(*) FILTER (WHERE timestamp IS NOT NULL AND ts IS NULL) AS bad_timestamp,
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('true', 'false', 'success', 'failed', 'initiated')) AS unknown_status,
  count(*) FILTER (WHERE email_id <> trim(email_id)) AS padded_email,
  count(*) FILTER (WHERE ingest_s IS NOT NULL AND ts IS NOT NULL AND ingest_s - epoch(ts) > 3600) AS late
  FROM t)
SELECT 'repeated_id' AS "check", repeated_id::BIGINT AS n FROM c UNION ALL SELECT 'null_email', null_email FROM c
UNION ALL SELECT 'null_details', null_details FROM c UNION ALL SELECT 'null_timestamp', null_timestamp FROM c
UNION ALL SELECT 'bad_timestamp', bad_timestamp FROM c UNION ALL SELECT 'unknown_status', unknown_status FROM c
UNION ALL SELECT 'padded_email', padded_email FROM c UNION ALL SELECT 'late', late FROM c"""
ACCOUNT_ASSIGN_IDS_SQL = """WITH c AS (SELECT
  coalesce((SELECT max(try_cast(regexp_extract(user_id, '^U(\\d+)$', 1) AS BIGINT)) FROM users), 0) AS lu,
  coalesce((SELECT max(try_cast(regexp_extract(reg_id, '^R(\\d+)$', 1) AS BIGINT)) FROM user_details), 0) AS lr),
r AS (SELECT request_id, row_number() OVER (ORDER BY ts, request_id) AS rk FROM registration_requests)
SELECT request_id, 'U' || lpad((lu + rk)::VARCHAR, greatest(3, length((lu + rk)::VARCHAR))::INTEGER, '0') AS user_id,
  'R' || lpad((lr + rk)::VARCHAR, greatest(3, length((lr + rk)::VARCHAR))::INTEGER, '0') AS reg_id FROM r, c"""

# Query name -> statement, for the queries stated here.
BY_QUERY = {
    "log_parse_time": LOG_PARSE_TIME_SQL,
    "log_success_flag": LOG_SUCCESS_FLAG_SQL,
    "log_filter": LOG_FILTER_SQL,
    "log_recent": LOG_RECENT_SQL,
    "reg_summary": REG_SUMMARY_SQL,
    "reg_flow": REG_FLOW_SQL,
    "reg_daily_trend": REG_DAILY_TREND_SQL,
    "reg_attempt_status": REG_ATTEMPT_STATUS_SQL,
    "reg_age_groups": REG_AGE_GROUPS_SQL,
    "reg_avg_age": REG_AVG_AGE_SQL,
    "reg_weekday": REG_WEEKDAY_SQL,
    "login_status": LOGIN_STATUS_SQL,
    "login_daily": LOGIN_DAILY_SQL,
    "login_weekly": LOGIN_WEEKLY_SQL,
    "login_monthly": LOGIN_MONTHLY_SQL,
    "login_high_days": LOGIN_HIGH_DAYS_SQL,
    "login_reasons": LOGIN_REASONS_SQL,
    "login_failure_reasons": LOGIN_FAILURE_REASONS_SQL,
    "report_head": REPORT_HEAD_SQL,
    "login_success_by_attempt": LOGIN_SUCCESS_BY_ATTEMPT_SQL,
    "reset_per_user": RESET_PER_USER_SQL,
    "reset_successful_per_user": RESET_SUCCESSFUL_PER_USER_SQL,
    "password_reset_report": PASSWORD_RESET_REPORT_SQL,
    "verify_first_token": VERIFY_FIRST_TOKEN_SQL,
    "verify_first_success": VERIFY_FIRST_SUCCESS_SQL,
    "verify_latency": VERIFY_LATENCY_SQL,
    "verify_summary_pending": VERIFY_SUMMARY_PENDING_SQL,
    "verification_report": VERIFICATION_REPORT_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "monthly_active_users": MONTHLY_ACTIVE_USERS_SQL,
    "hourly_weekday_heatmap": HOURLY_WEEKDAY_HEATMAP_SQL,
    "registration_failure_reasons": REGISTRATION_FAILURE_REASONS_SQL,
    "brute_force_suspects": BRUTE_FORCE_SUSPECTS_SQL,
    "ip_registration_burst": IP_REGISTRATION_BURST_SQL,
    "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
    "stream_late_arrivals": STREAM_LATE_ARRIVALS_SQL,
    "email_exists": EMAIL_EXISTS_SQL,
    "password_screen": PASSWORD_SCREEN_SQL,
    "account_lookup": ACCOUNT_LOOKUP_SQL,
    "token_check": TOKEN_CHECK_SQL,
    "users_snapshot_merge": USERS_SNAPSHOT_MERGE_SQL,
    "email_domain_summary": EMAIL_DOMAIN_SUMMARY_SQL,
    "age_band_verification": AGE_BAND_VERIFICATION_SQL,
    "session_expire": SESSION_EXPIRE_SQL,
    "logout_batch": LOGOUT_BATCH_SQL,
    "dormant_accounts": DORMANT_ACCOUNTS_SQL,
    "unverified_backlog": UNVERIFIED_BACKLOG_SQL,
    "log_account_reconcile": LOG_ACCOUNT_RECONCILE_SQL,
    "log_quality_report": LOG_QUALITY_REPORT_SQL,
    "account_assign_ids": ACCOUNT_ASSIGN_IDS_SQL,
}

LOG_FLATTEN_SQL = f"""SELECT _id AS log_id, email_id, category, action, {PARSED_TIME} AS ts, attempt_number, age,
  CASE WHEN {SUCCESS} THEN true WHEN {FAILURE} THEN false END AS succeeded, status, reason, failure_reason,
  error_message, token, input_token, user_id, reg_id, name, ip_address FROM audit_log"""

APPROX_HEAVY_HITTER_ACCOUNTS_SQL = LOG + """, c AS (SELECT account, count(*) AS approx_rows FROM log WHERE account IS NOT NULL GROUP BY account)
SELECT account, approx_rows FROM c WHERE approx_rows >= 0.01 * (SELECT sum(approx_rows) FROM c)"""

ACCOUNT_INTEGRITY_SQL = """WITH u AS (SELECT * FROM users), d AS (SELECT * FROM user_details), v AS (
  SELECT 'users' AS table_name, 'primary_key' AS rule, user_id AS row_key FROM u GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT 'users', 'unique', email_id FROM (SELECT DISTINCT email_id, user_id FROM u WHERE email_id IS NOT NULL)
    GROUP BY email_id HAVING count(*) > 1
  UNION ALL SELECT 'users', 'not_null', user_id FROM u WHERE user_id IS NULL OR email_id IS NULL OR password IS NULL
  UNION ALL SELECT 'users', 'length', user_id FROM u
    WHERE length(email_id) > 100 OR length(user_id) > 255 OR length(password) > 255 OR length(token) > 255
  UNION ALL SELECT 'user_details', 'primary_key', reg_id FROM d GROUP BY reg_id HAVING count(*) > 1
  UNION ALL SELECT 'user_details', 'unique', user_id FROM d WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT 'user_details', 'not_null', reg_id FROM d WHERE user_id IS NULL OR name IS NULL
  UNION ALL SELECT 'user_details', 'length', reg_id FROM d WHERE length(name) > 100 OR length(reg_id) > 255 OR length(user_id) > 255
  UNION ALL SELECT 'user_details', 'foreign_key', reg_id FROM d
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL))
SELECT DISTINCT table_name, rule, row_key FROM v"""

# Events and probes ordered per key: events first at equal time, then by log id.
_LATEST_TOKEN = """, ev AS (
  SELECT category, email_id, ts, log_id, token, NULL AS input_token, NULL AS status, 0 AS kind FROM log
  WHERE action = 'TOKEN_GENERATED' AND category IN ('VERIFICATION', 'PASSWORD_RESET') AND ts IS NOT NULL AND email_id IS NOT NULL
  UNION ALL
  SELECT category, email_id, ts, log_id, NULL, input_token, status, 1 FROM log
  WHERE action = 'ATTEMPT' AND category IN ('VERIFICATION', 'PASSWORD_RESET') AND ts IS NOT NULL AND email_id IS NOT NULL),
m AS (SELECT *,
  last_value(CASE WHEN kind = 0 THEN ts END IGNORE NULLS) OVER w AS t_ts,
  last_value(CASE WHEN kind = 0 THEN token END IGNORE NULLS) OVER w AS t_token,
  last_value(CASE WHEN kind = 0 THEN log_id END IGNORE NULLS) OVER w AS t_log_id
  FROM ev WINDOW w AS (PARTITION BY category, email_id ORDER BY ts, kind, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

TOKEN_FAILURE_BREAKDOWN_SQL = LOG + _LATEST_TOKEN + f"""SELECT category, CASE
  WHEN t_ts IS NULL THEN 'no_token' WHEN input_token = t_token THEN 'expired'
  WHEN input_token IS NULL OR input_token = '' THEN 'empty' WHEN lower(input_token) = lower(t_token) THEN 'case'
  WHEN trim(input_token) = t_token THEN 'space' ELSE 'wrong' END AS class, count(*) AS n
FROM m WHERE kind = 1 AND {NOT_SUCCESS} GROUP BY 1, 2"""

APPROX_VERIFICATION_LATENCY_COUNTS_SQL = LOG + _LATEST_TOKEN + f"""SELECT category, strftime(ts, '%Y-%m') AS month, count(*) AS n
FROM m WHERE kind = 1 AND {SUCCESS} AND t_ts IS NOT NULL GROUP BY 1, 2"""

VERIFICATION_LATENCY_PER_EPISODE_SQL = LOG + f""", v AS (SELECT * FROM log WHERE category = 'VERIFICATION' AND ts IS NOT NULL AND email_id IS NOT NULL),
ev AS (SELECT email_id, ts, log_id, status, attempt_number, CASE WHEN action = 'TOKEN_GENERATED' THEN 0 ELSE 1 END AS kind
  FROM v WHERE action IN ('TOKEN_GENERATED', 'ATTEMPT')),
m AS (SELECT *, last_value(CASE WHEN kind = 0 THEN log_id END IGNORE NULLS) OVER (PARTITION BY email_id
  ORDER BY ts, kind, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tok FROM ev),
per0 AS (SELECT tok, count(*) AS attempts,
  min({{'t': ts, 'k': coalesce(attempt_number, 9223372036854775807)}}) FILTER (WHERE {SUCCESS}) AS s
  FROM m WHERE kind = 1 AND tok IS NOT NULL GROUP BY tok),
per AS (SELECT tok, attempts, s.t AS success_time,
  CASE WHEN s.k <> 9223372036854775807 THEN s.k END AS success_attempt FROM per0)
SELECT t.log_id AS token_log_id, t.email_id, t.ts AS token_time, coalesce(per.attempts, 0)::BIGINT AS attempts,
  per.success_time, per.success_attempt, (epoch_us(per.success_time) - epoch_us(t.ts)) / 1e6 AS latency_secs
FROM ev t LEFT JOIN per ON per.tok = t.log_id WHERE t.kind = 0"""

STREAM_VERIFICATION_LATENCY_SQL = LOG + f""", v AS (SELECT * FROM log WHERE category = 'VERIFICATION' AND ts IS NOT NULL AND email_id IS NOT NULL),
ev AS (SELECT email_id, ts, log_id, status, CASE WHEN action = 'TOKEN_GENERATED' THEN 0 ELSE 1 END AS kind
  FROM v WHERE action = 'TOKEN_GENERATED' OR (action = 'ATTEMPT' AND {SUCCESS})),
m AS (SELECT *,
  last_value(CASE WHEN kind = 0 THEN log_id END IGNORE NULLS) OVER w AS tok,
  last_value(CASE WHEN kind = 0 THEN ts END IGNORE NULLS) OVER w AS tok_ts
  FROM ev WINDOW w AS (PARTITION BY email_id ORDER BY ts, kind, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT log_id AS attempt_log_id, tok AS token_log_id, email_id, tok_ts AS token_time, ts AS success_time,
  (epoch_us(ts) - epoch_us(tok_ts)) / 1e6 AS latency_secs
FROM m WHERE kind = 1 AND tok IS NOT NULL AND tok_ts >= ts - INTERVAL 1 HOUR"""

RESET_AFTER_FAILED_LOGIN_SQL = LOG + f""", r AS (SELECT * FROM log WHERE category = 'PASSWORD_RESET' AND action = 'TOKEN_GENERATED'
  AND ts IS NOT NULL AND account IS NOT NULL),
f AS (SELECT account, ts FROM log WHERE category = 'LOGIN' AND {NOT_SUCCESS} AND ts IS NOT NULL AND account IS NOT NULL)
SELECT strftime(r.ts, '%Y-%m') AS month, count(*) AS resets,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.account = r.account AND f.ts BETWEEN r.ts - INTERVAL 15 MINUTE AND r.ts)) AS after_failed_login,
  100.0 * count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.account = r.account AND f.ts BETWEEN r.ts - INTERVAL 15 MINUTE AND r.ts)) / count(*) AS share_pct
FROM r GROUP BY 1"""

REGISTRATION_FUNNEL_SQL = LOG + f""", t AS (SELECT * FROM log WHERE ts IS NOT NULL AND account IS NOT NULL),
reg AS (SELECT account, min(ts) AS reg_time FROM t WHERE action = 'REGISTERED' GROUP BY account)
SELECT strftime(reg_time, '%Y-%m') AS month, count(*) AS registered,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.account = reg.account AND t.category = 'VERIFICATION'
    AND t.action = 'ATTEMPT' AND {SUCCESS} AND t.ts BETWEEN reg_time AND reg_time + INTERVAL 7 DAY)) AS verified_7d,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.account = reg.account AND t.category = 'LOGIN'
    AND {SUCCESS} AND t.reason IS DISTINCT FROM 'already_logged_in' AND t.ts BETWEEN reg_time AND reg_time + INTERVAL 30 DAY)) AS login_30d
FROM reg GROUP BY 1"""

WEEKLY_COHORT_RETENTION_SQL = LOG + f""", t AS (SELECT * FROM log WHERE ts IS NOT NULL AND account IS NOT NULL),
reg AS (SELECT account, date_trunc('week', min(ts))::DATE AS cohort_week FROM t WHERE action = 'REGISTERED' GROUP BY account),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM reg GROUP BY 1),
act AS (SELECT reg.cohort_week, floor((epoch_us(t.ts) - epoch_us(reg.cohort_week::TIMESTAMP)) / (7 * 86400 * 1e6))::INTEGER AS week_offset,
  count(DISTINCT t.account) AS active
  FROM t JOIN reg ON t.account = reg.account WHERE t.category = 'LOGIN' AND {SUCCESS} GROUP BY 1, 2)
SELECT act.cohort_week, act.week_offset, sz.cohort_size, act.active FROM act JOIN sz USING (cohort_week)
WHERE act.week_offset BETWEEN 0 AND 12"""

STREAM_ACTIVITY_SESSIONS_SQL = LOG + f""", t AS (SELECT account, ts, category, status FROM log WHERE ts IS NOT NULL AND account IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY account ORDER BY ts) IS NULL
  OR ts - lag(ts) OVER (PARTITION BY account ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY account ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT account, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events,
  count(*) FILTER (WHERE category = 'LOGIN') AS logins, count(*) FILTER (WHERE {FAILURE}) AS failures
FROM s GROUP BY account, sid"""

BY_QUERY.update(
    {
        "log_flatten": LOG_FLATTEN_SQL,
        "approx_heavy_hitter_accounts": APPROX_HEAVY_HITTER_ACCOUNTS_SQL,
        "account_integrity": ACCOUNT_INTEGRITY_SQL,
        "token_failure_breakdown": TOKEN_FAILURE_BREAKDOWN_SQL,
        "verification_latency_per_episode": VERIFICATION_LATENCY_PER_EPISODE_SQL,
        "reset_after_failed_login": RESET_AFTER_FAILED_LOGIN_SQL,
        "registration_funnel": REGISTRATION_FUNNEL_SQL,
        "weekly_cohort_retention": WEEKLY_COHORT_RETENTION_SQL,
    }
)

TOKEN_RENEWAL_EXPOSURE_SQL = LOG + f""", t AS (SELECT * FROM log WHERE ts IS NOT NULL AND account IS NOT NULL),
ev AS (
  SELECT account, ts, log_id, 0 AS kind FROM t
  WHERE action = 'TOKEN_GENERATED' AND category IN ('VERIFICATION', 'PASSWORD_RESET')
  UNION ALL
  SELECT account, ts, log_id, 1 FROM t
  WHERE {SUCCESS} AND ((category = 'LOGIN' AND reason IS DISTINCT FROM 'already_logged_in')
    OR (category IN ('VERIFICATION', 'PASSWORD_RESET') AND action = 'ATTEMPT'))),
m AS (SELECT *, last_value(CASE WHEN kind = 0 THEN log_id END IGNORE NULLS) OVER (PARTITION BY account
  ORDER BY ts, kind, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tok FROM ev),
per AS (SELECT tok, count(*) AS renewals FROM m WHERE kind = 1 AND tok IS NOT NULL GROUP BY tok)
SELECT strftime(ev.ts, '%Y-%m') AS month, count(*) AS tokens, count(per.renewals) AS renewed_tokens,
  coalesce(sum(per.renewals), 0)::BIGINT AS renewals, 100.0 * count(per.renewals) / count(*) AS renewed_pct
FROM ev LEFT JOIN per ON per.tok = ev.log_id WHERE ev.kind = 0 GROUP BY 1"""

BY_QUERY["token_renewal_exposure"] = TOKEN_RENEWAL_EXPOSURE_SQL

# Commands in stored (arrival) order; late when an earlier row of the email has a greater ts.
COMMAND_STREAM_DEDUP_SQL = """WITH c AS (SELECT *, row_number() OVER () AS pos FROM account_commands),
f AS (SELECT *, max(ts) OVER (PARTITION BY email_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM c),
d AS (SELECT * FROM f QUALIFY row_number() OVER (
  PARTITION BY request_id, ts, email_id, kind, token, attempt_number, password_ok ORDER BY pos) = 1)
SELECT request_id, ts::TIMESTAMP AS ts, email_id, kind, token, attempt_number, password_ok,
  coalesce(ts < prev_max, false) AS late FROM d"""

REGISTRATION_REPORT_SQL = LOG + f""", s AS (SELECT
  count(*) FILTER (WHERE action = 'ATTEMPT') AS a, count(*) FILTER (WHERE action = 'REGISTERED') AS r,
  round(avg(age) FILTER (WHERE action = 'REGISTERED' AND age IS NOT NULL), 2)::DOUBLE AS avg_age FROM log)
SELECT 'attempts' AS section, NULL::VARCHAR AS group_key, NULL::VARCHAR AS action, a AS n, NULL::DOUBLE AS value FROM s
UNION ALL SELECT 'registered', NULL, NULL, r, NULL FROM s
UNION ALL SELECT 'success_rate_pct', NULL, NULL, NULL, round(100.0 * r / nullif(a, 0), 2)::DOUBLE FROM s
UNION ALL SELECT 'avg_age', NULL, NULL, NULL, avg_age FROM s
UNION ALL SELECT 'flow', NULL, action, count(*), NULL FROM log GROUP BY action
UNION ALL SELECT 'daily', strftime(ts, '%Y-%m-%d'), action, count(*), NULL FROM log
  WHERE ts >= {AS_OF} - INTERVAL 30 DAY GROUP BY 2, 3
UNION ALL SELECT 'attempt_status', status, NULL, count(*), NULL FROM log WHERE action = 'ATTEMPT' GROUP BY status
UNION ALL SELECT 'age_group', {AGE_BAND}, NULL, count(*), NULL FROM log
  WHERE action = 'REGISTERED' AND age IS NOT NULL GROUP BY 2
UNION ALL SELECT 'weekday', (dayofweek(ts) + 1)::VARCHAR, action, count(*), NULL FROM log GROUP BY 2, 3"""

LOGIN_REPORT_SQL = LOG + """, l AS (SELECT * FROM log WHERE category = 'LOGIN'),
d AS (SELECT strftime(ts, '%Y-%m-%d') AS k, count(*) AS n FROM l GROUP BY 1)
SELECT 'status' AS section, status AS group_key, count(*) AS n FROM l GROUP BY status
UNION ALL SELECT 'daily', k, n FROM d
UNION ALL SELECT 'weekly', weekofyear(ts)::VARCHAR, count(*) FROM l GROUP BY 2
UNION ALL SELECT 'monthly', month(ts)::VARCHAR, count(*) FROM l GROUP BY 2
UNION ALL SELECT 'high_days', k, n FROM d WHERE k IS NOT NULL AND n > 2
UNION ALL SELECT 'reasons', reason, count(*) FROM l WHERE reason IS NOT NULL GROUP BY reason"""

BY_QUERY["registration_report"] = REGISTRATION_REPORT_SQL
BY_QUERY["login_report"] = LOGIN_REPORT_SQL

# Newest current account per exact email (requests match at most one account).
BY_EMAIL = """, by_email AS (SELECT * FROM cur WHERE email_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY last_modified DESC NULLS LAST, user_id DESC) = 1)
"""

WEAK = """NOT (length({p}) >= 8 AND regexp_matches({p}, '[A-Z]') AND regexp_matches({p}, '[a-z]')
  AND regexp_matches({p}, '[0-9]') AND regexp_matches({p}, '[!@#$%^&*(),.?":{{}}|<>]'))"""


def _token_attempt_batch(purpose: str) -> str:
    return CURRENT + BY_EMAIL + f""", a AS (SELECT * FROM token_attempts WHERE purpose = '{purpose}'),
chk AS (SELECT a.*, coalesce(e.token IS NOT NULL AND e.token = a.input_token AND e.last_modified IS NOT NULL
    AND a.ts::TIMESTAMP < e.last_modified + INTERVAL 300 SECOND, false) AND a.attempt_number BETWEEN 1 AND 2 AS ok
  FROM a LEFT JOIN by_email e ON a.email_id = e.email_id),
req AS (SELECT request_id, min(ts::TIMESTAMP) AS req_ts, arg_min(email_id, (attempt_number, ts)) AS req_email,
  min(attempt_number) FILTER (WHERE ok) AS first_valid,
  arg_min(ts::TIMESTAMP, attempt_number) FILTER (WHERE ok) AS valid_ts,
  arg_min(password, attempt_number) FILTER (WHERE ok) AS pw,
  arg_min(confirm_password, attempt_number) FILTER (WHERE ok) AS cpw,
  arg_min(password_hash, attempt_number) FILTER (WHERE ok) AS new_hash
  FROM chk GROUP BY request_id),
m AS (SELECT req.*, e.user_id, e.is_verified, e.last_modified, e.password_hash FROM req LEFT JOIN by_email e ON req.req_email = e.email_id),
f AS (SELECT *, user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id ORDER BY req_ts, request_id) = 1 AS is_first FROM m)
"""


EMAIL_VERIFICATION_BATCH_SQL = _token_attempt_batch("verification") + """,
o AS (SELECT *, CASE WHEN user_id IS NULL THEN 'unknown' WHEN NOT is_first THEN 'deferred'
  WHEN coalesce(is_verified, false) THEN 'already_verified' WHEN first_valid IS NOT NULL THEN 'verified' ELSE 'failed' END AS outcome FROM f),
ch AS (SELECT user_id, valid_ts FROM o WHERE outcome = 'verified')
SELECT o.request_id, o.outcome, CASE WHEN o.outcome = 'verified' THEN o.first_valid END AS verified_on,
  CASE WHEN o.user_id IS NULL THEN NULL WHEN ch.user_id IS NOT NULL THEN true ELSE o.is_verified END AS is_verified,
  CASE WHEN o.user_id IS NULL THEN NULL WHEN ch.user_id IS NOT NULL THEN ch.valid_ts ELSE o.last_modified END AS last_modified
FROM o LEFT JOIN ch ON o.user_id = ch.user_id"""

PASSWORD_RESET_BATCH_SQL = _token_attempt_batch("password_reset") + f""",
o AS (SELECT *, CASE WHEN user_id IS NULL THEN 'unknown' WHEN NOT is_first THEN 'deferred'
  WHEN first_valid IS NULL THEN 'failed'
  WHEN cpw IS DISTINCT FROM pw OR coalesce({WEAK.format(p='pw')}, true) THEN 'password_rejected' ELSE 'reset' END AS outcome FROM f),
ch AS (SELECT user_id, valid_ts, new_hash FROM o WHERE outcome = 'reset')
SELECT o.request_id, o.outcome,
  CASE WHEN o.user_id IS NULL THEN NULL WHEN ch.user_id IS NOT NULL THEN ch.new_hash ELSE o.password_hash END AS password_hash,
  CASE WHEN o.user_id IS NULL THEN NULL WHEN ch.user_id IS NOT NULL THEN ch.valid_ts ELSE o.last_modified END AS last_modified
FROM o LEFT JOIN ch ON o.user_id = ch.user_id"""

LOGIN_BATCH_SQL = CURRENT + BY_EMAIL + """, a AS (SELECT *, regexp_replace(email_id, '^\\s+|\\s+$', '', 'g') AS k,
  attempt_number BETWEEN 1 AND 3 AS in_range FROM login_attempts),
req AS (SELECT request_id, min(ts::TIMESTAMP) AS req_ts, arg_min(k, (attempt_number, ts)) AS req_email,
  min(attempt_number) FILTER (WHERE in_range AND coalesce(password_ok, false)) AS first_ok,
  arg_min(ts::TIMESTAMP, attempt_number) FILTER (WHERE in_range AND coalesce(password_ok, false)) AS ok_ts,
  count(DISTINCT attempt_number) FILTER (WHERE in_range) AS present
  FROM a GROUP BY request_id),
m AS (SELECT req.*, e.user_id, e.is_verified, e.is_logged_in, e.last_modified FROM req LEFT JOIN by_email e ON req.req_email = e.email_id),
f AS (SELECT *, user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id ORDER BY req_ts, request_id) = 1 AS is_first FROM m),
o AS (SELECT *, CASE WHEN user_id IS NULL THEN 'unregistered' WHEN NOT is_first THEN 'deferred'
  WHEN NOT coalesce(is_verified, false) THEN 'unverified'
  WHEN first_ok IS NOT NULL AND coalesce(is_logged_in, false) THEN 'already_logged_in'
  WHEN first_ok IS NOT NULL THEN 'success' WHEN present = 3 THEN 'denied' ELSE 'wrong_password' END AS outcome FROM f),
ch AS (SELECT user_id, ok_ts FROM o WHERE outcome = 'success')
SELECT o.request_id, o.outcome,
  CASE WHEN o.outcome IN ('success', 'already_logged_in') THEN o.first_ok END AS success_attempt,
  CASE WHEN o.user_id IS NULL THEN NULL WHEN ch.user_id IS NOT NULL THEN true ELSE o.is_logged_in END AS is_logged_in,
  CASE WHEN o.user_id IS NULL THEN NULL WHEN ch.user_id IS NOT NULL THEN ch.ok_ts ELSE o.last_modified END AS last_modified
FROM o LEFT JOIN ch ON o.user_id = ch.user_id"""

# Token: base-36 digits of the first 60 bits of sha-256(secret, email, request id), last six.
TOKEN_ISSUE_SQL = CURRENT + BY_EMAIL + """, r AS (SELECT request_id, ts::TIMESTAMP AS req_ts, email_id, purpose FROM token_requests),
m AS (SELECT r.*, e.user_id, e.is_verified FROM r LEFT JOIN by_email e ON r.email_id = e.email_id),
f AS (SELECT *, user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id ORDER BY req_ts, request_id) = 1 AS is_first FROM m),
o AS (SELECT *, CASE WHEN user_id IS NULL THEN 'unknown' WHEN NOT is_first THEN 'deferred'
  WHEN purpose = 'verification' AND coalesce(is_verified, false) THEN 'already_verified' ELSE 'issued' END AS outcome,
  ('0x' || substr(sha256(concat_ws(chr(1), 'sample-secret', email_id, request_id::VARCHAR)), 1, 15))::BIGINT % 2176782336 AS v FROM f)
SELECT request_id, outcome,
  CASE WHEN outcome = 'issued' THEN array_to_string(list_transform([5, 4, 3, 2, 1, 0],
    lambda i: substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', ((v // (36::BIGINT ** i)::BIGINT) % 36)::INTEGER + 1, 1)), '') END AS token,
  CASE WHEN outcome = 'issued' THEN req_ts END AS last_modified
FROM o"""

REGISTRATION_BATCH_SQL = f"""WITH stored AS (SELECT DISTINCT lower(email_id) AS k FROM users WHERE email_id IS NOT NULL),
r AS (SELECT q.*, q.ts::TIMESTAMP AS t, lower(q.email_id) AS k, s.k IS NOT NULL AS ex FROM registration_requests q
  LEFT JOIN stored s ON lower(q.email_id) = s.k),
p AS (SELECT *, CASE WHEN ex THEN 'email_already_exists'
  WHEN confirm_password IS DISTINCT FROM password THEN 'password_mismatch'
  WHEN coalesce({WEAK.format(p='password')}, true) THEN 'weak_password'
  WHEN email_id IS NULL OR name IS NULL OR length(email_id) > 100 OR length(name) > 100 THEN 'database_error' END AS pre FROM r),
d AS (SELECT *, CASE WHEN pre IS NOT NULL THEN pre
  WHEN row_number() OVER (PARTITION BY k, pre IS NULL ORDER BY t, request_id) > 1 THEN 'duplicate_in_batch' ELSE 'registered' END AS outcome FROM p),
c AS (SELECT coalesce((SELECT max(try_cast(regexp_extract(user_id, '^U(\\d+)$', 1) AS BIGINT)) FROM users), 0) AS lu,
  coalesce((SELECT max(try_cast(regexp_extract(reg_id, '^R(\\d+)$', 1) AS BIGINT)) FROM user_details), 0) AS lr),
g AS (SELECT request_id, row_number() OVER (ORDER BY t, request_id) AS rk FROM d WHERE outcome = 'registered')
SELECT d.request_id, d.outcome,
  CASE WHEN g.rk IS NOT NULL THEN 'U' || lpad((lu + rk)::VARCHAR, greatest(3, length((lu + rk)::VARCHAR))::INTEGER, '0') END AS user_id,
  CASE WHEN g.rk IS NOT NULL THEN 'R' || lpad((lr + rk)::VARCHAR, greatest(3, length((lr + rk)::VARCHAR))::INTEGER, '0') END AS reg_id
FROM d LEFT JOIN g ON d.request_id = g.request_id, c"""

BY_QUERY.update(
    {
        "email_verification_batch": EMAIL_VERIFICATION_BATCH_SQL,
        "password_reset_batch": PASSWORD_RESET_BATCH_SQL,
        "login_batch": LOGIN_BATCH_SQL,
        "token_issue": TOKEN_ISSUE_SQL,
        "registration_batch": REGISTRATION_BATCH_SQL,
    }
)

ACCOUNT_SNAPSHOT_LOAD_SQL = """SELECT user_id, email_id, password AS password_hash, last_modified::TIMESTAMP AS last_modified,
  CASE is_verified WHEN 1 THEN true WHEN 0 THEN false END AS is_verified,
  CASE is_loggedin WHEN 1 THEN true WHEN 0 THEN false END AS is_logged_in, token FROM users"""

LOG_INGEST_STREAM_SQL = LOG_FLATTEN_SQL + " QUALIFY row_number() OVER (PARTITION BY _id) = 1"

_MILLIS_TEXT = "strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ')"

LOG_EXPORT_JSON_SQL = LOG + f"""SELECT log_id AS oid, email_id, category, action,
  NOT (status IS NULL AND attempt_number IS NULL AND reason IS NULL AND error_message IS NULL AND failure_reason IS NULL
    AND token IS NULL AND input_token IS NULL AND user_id IS NULL AND reg_id IS NULL AND name IS NULL AND age IS NULL
    AND ip_address IS NULL) AS has_details,
  status, attempt_number, reason, error_message, failure_reason, token, input_token, user_id, reg_id, name, age, ip_address,
  {_MILLIS_TEXT} AS date FROM log"""

BI_EXPORT_CSV_SQL = LOG + f"""SELECT nullif(email_id, '') AS email_id, nullif(category, '') AS category, nullif(action, '') AS action,
  attempt_number::INTEGER AS attempt_number, nullif(status, '') AS status, {_MILLIS_TEXT} AS timestamp FROM log"""

NOTIFICATION_OUTBOX_SQL = LOG + """, n AS (SELECT log_id, regexp_replace(email_id, '^\\s+|\\s+$', '', 'g') AS email_id, token, user_id, reg_id,
  CASE WHEN action = 'TOKEN_GENERATED' AND category = 'VERIFICATION' AND token IS NOT NULL THEN 'verification_code'
       WHEN action = 'TOKEN_GENERATED' AND category = 'PASSWORD_RESET' AND token IS NOT NULL THEN 'reset_code'
       WHEN action = 'REGISTERED' AND user_id IS NOT NULL AND reg_id IS NOT NULL THEN 'welcome' END AS kind
  FROM log WHERE email_id IS NOT NULL)
SELECT log_id, email_id, kind,
  CASE kind WHEN 'verification_code' THEN 'Your email verification code' WHEN 'reset_code' THEN 'Your password reset code'
    ELSE 'Welcome - your account is ready' END AS subject,
  CASE kind WHEN 'verification_code' THEN 'Your verification code is ' || token || '. It expires in 5 minutes.'
    WHEN 'reset_code' THEN 'Your password reset code is ' || token || '. It expires in 5 minutes.'
    ELSE 'Registration complete. User ID: ' || user_id || ', Registration ID: ' || reg_id || '.' END AS body
FROM n WHERE kind IS NOT NULL"""

ACCOUNT_STATE_HISTORY_SQL = """WITH v AS (SELECT DISTINCT user_id, email_id, password, last_modified::TIMESTAMP AS last_modified,
  CASE is_verified WHEN 1 THEN true WHEN 0 THEN false END AS is_verified,
  CASE is_loggedin WHEN 1 THEN true WHEN 0 THEN false END AS is_logged_in, token FROM users),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_modified ASC NULLS FIRST) AS i,
  count(*) OVER (PARTITION BY user_id) AS c,
  lead(last_modified) OVER (PARTITION BY user_id ORDER BY last_modified ASC NULLS FIRST) AS nxt FROM v)
SELECT user_id, last_modified AS valid_from, nxt AS valid_to, i = c AS is_current, email_id, is_verified, is_logged_in, token FROM o"""

BY_QUERY.update(
    {
        "account_snapshot_load": ACCOUNT_SNAPSHOT_LOAD_SQL,
        "log_export_json": LOG_EXPORT_JSON_SQL,
        "bi_export_csv": BI_EXPORT_CSV_SQL,
        "notification_outbox": NOTIFICATION_OUTBOX_SQL,
        "account_state_history": ACCOUNT_STATE_HISTORY_SQL,
    }
)

# Transitive closure over accounts sharing an address (fine for checking small data).
SHARED_IP_ACCOUNT_CLUSTERS_SQL = LOG + """, e AS (SELECT DISTINCT account, ip_address FROM log
  WHERE category = 'REGISTRATION' AND action = 'ATTEMPT' AND ip_address IS NOT NULL AND account IS NOT NULL),
edges AS (SELECT DISTINCT a.account AS x, b.account AS y FROM e a JOIN e b ON a.ip_address = b.ip_address)
SELECT x AS account, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM (
  WITH RECURSIVE cc(x, y) AS (SELECT x, y FROM edges UNION SELECT cc.x, edges.y FROM cc JOIN edges ON cc.y = edges.x)
  SELECT * FROM cc) GROUP BY x HAVING count(DISTINCT y) >= 2"""

BY_QUERY["shared_ip_account_clusters"] = SHARED_IP_ACCOUNT_CLUSTERS_SQL

TOKEN_ABANDONMENT_SQL = LOG + _LATEST_TOKEN + f""", per AS (SELECT t_log_id, count(*) AS tries,
  count(*) FILTER (WHERE {SUCCESS}) AS oks FROM m WHERE kind = 1 AND t_log_id IS NOT NULL GROUP BY t_log_id)
SELECT ev.category, strftime(ev.ts, '%Y-%m') AS month, count(*) AS tokens,
  count(*) FILTER (WHERE per.tries > 0) AS tried, count(*) FILTER (WHERE per.oks > 0) AS succeeded,
  100.0 * (count(*) - count(*) FILTER (WHERE per.tries > 0)) / count(*) AS abandoned_pct
FROM ev LEFT JOIN per ON per.t_log_id = ev.log_id WHERE ev.kind = 0 GROUP BY 1, 2"""

BY_QUERY["token_abandonment"] = TOKEN_ABANDONMENT_SQL

JOURNEY_TRANSITIONS_SQL = LOG + f""", r AS (SELECT account, ts, log_id, category || '/' || action || '/' ||
  CASE WHEN {SUCCESS} THEN 'ok' WHEN {FAILURE} THEN 'failed' ELSE 'none' END AS from_step
  FROM log WHERE ts IS NOT NULL AND account IS NOT NULL),
n AS (SELECT from_step, lead(from_step) OVER w AS following, date_diff('microsecond', ts, lead(ts) OVER w) AS us
  FROM r WINDOW w AS (PARTITION BY account ORDER BY ts, log_id)),
t AS (SELECT from_step, CASE WHEN us <= 1800000000 THEN following ELSE 'end' END AS to_step,
  CASE WHEN us <= 1800000000 THEN us / 1e6 END AS secs FROM n)
SELECT from_step, to_step, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share_pct,
  avg(secs) AS avg_secs FROM t GROUP BY 1, 2"""

ACCOUNT_TAKEOVER_SUSPECTS_SQL = LOG + f""", l AS (SELECT log_id, account, ts, coalesce({SUCCESS}, false) AS ok FROM log
  WHERE category = 'LOGIN' AND ts IS NOT NULL AND account IS NOT NULL),
g AS (SELECT *, count(*) FILTER (WHERE ok) OVER
  (PARTITION BY account ORDER BY ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM l),
s AS (SELECT account, max(log_id) FILTER (WHERE ok) AS log_id, max(ts) FILTER (WHERE ok) AS ts,
  count(*) FILTER (WHERE NOT ok) AS failures, min(ts) FILTER (WHERE NOT ok) AS first_failure, max(ts) FILTER (WHERE NOT ok) AS last_failure
  FROM g GROUP BY account, run HAVING count(*) FILTER (WHERE ok) = 1 AND count(*) FILTER (WHERE NOT ok) >= 5)
SELECT log_id, account, ts, failures, first_failure, last_failure,
  EXISTS (SELECT 1 FROM log r WHERE r.account = s.account AND r.category = 'PASSWORD_RESET' AND r.action = 'TOKEN_GENERATED'
          AND r.ts BETWEEN s.ts AND s.ts + INTERVAL 24 HOUR) AS reset_after FROM s"""

LOGIN_ATTEMPT_GAPS_SQL = """SELECT * FROM (
  SELECT request_id, attempt_number, date_diff('microsecond', lag(ts) OVER w, ts) / 1e6 AS gap_secs
  FROM (SELECT request_id, attempt_number, min(ts) AS ts FROM timed_logins GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY request_id ORDER BY attempt_number)) WHERE gap_secs IS NOT NULL"""

ACCOUNT_RESTORE_SQL = LOG + f""", reg AS (SELECT account, email_id, user_id, reg_id, name, age FROM log
  WHERE action = 'REGISTERED' AND account IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY ts NULLS LAST, log_id) = 1),
slot AS (SELECT account, token FROM log WHERE action = 'TOKEN_GENERATED'
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY ts DESC NULLS LAST, log_id DESC) = 1),
state AS (SELECT account, coalesce(bool_or(category = 'VERIFICATION' AND action = 'ATTEMPT' AND {SUCCESS}), false) AS is_verified,
  max(ts) FILTER (WHERE action IN ('REGISTERED', 'TOKEN_GENERATED')
    OR ({SUCCESS} AND action = 'ATTEMPT' AND category IN ('VERIFICATION', 'PASSWORD_RESET'))
    OR ({SUCCESS} AND category = 'LOGIN' AND reason IS DISTINCT FROM 'already_logged_in')) AS last_modified
  FROM log GROUP BY account)
SELECT account, email_id, user_id, reg_id, name, age, is_verified, token, last_modified
FROM reg LEFT JOIN slot USING (account) LEFT JOIN state USING (account)"""

BY_QUERY.update(
    {
        "journey_transitions": JOURNEY_TRANSITIONS_SQL,
        "account_takeover_suspects": ACCOUNT_TAKEOVER_SUSPECTS_SQL,
        "login_attempt_gaps": LOGIN_ATTEMPT_GAPS_SQL,
        "account_restore": ACCOUNT_RESTORE_SQL,
    }
)

TOKEN_CHECK_AS_OF_SQL = """
WITH h AS (SELECT a.request_id, a.attempt_number, a.email_id, a.input_token, a.ts,
  max({'ts': i.ts, 'request_id': i.request_id, 'token': i.token}) AS held
  FROM token_attempts a LEFT JOIN issued_tokens i ON i.email_id = a.email_id AND i.ts <= a.ts GROUP BY ALL)
SELECT request_id, attempt_number, held.request_id AS held_request_id,
  CASE WHEN held.request_id IS NULL THEN 'no_token'
       WHEN input_token = held.token AND ts - held.ts < INTERVAL 300 SECOND THEN 'valid'
       WHEN input_token = held.token THEN 'expired'
       WHEN EXISTS (SELECT 1 FROM issued_tokens i WHERE i.email_id = h.email_id AND i.token = h.input_token
         AND (i.ts < held.ts OR i.ts = held.ts AND i.request_id < held.request_id)) THEN 'replaced'
       ELSE 'wrong' END AS verdict
FROM h"""

BY_QUERY["token_check_as_of"] = TOKEN_CHECK_AS_OF_SQL

# levenshtein() counts bytes here, so every other character stands as one byte first.
EMAIL_NEAR_MISSES_SQL = r"""
WITH t AS (SELECT regexp_replace(email_id, '^\s+|\s+$', '', 'g') AS typed_email, request_id, 1 AS source FROM login_attempts
  UNION SELECT regexp_replace(email_id, '^\s+|\s+$', '', 'g'), request_id, 2 FROM token_requests),
c AS (SELECT typed_email, count(*) AS requests FROM t
  WHERE typed_email IS NOT NULL AND typed_email NOT IN (SELECT email_id FROM users) GROUP BY 1),
p AS (SELECT typed_email, account_email, levenshtein(regexp_replace(lower(typed_email), '[^\x00-\x7F]', '?', 'g'),
    regexp_replace(lower(account_email), '[^\x00-\x7F]', '?', 'g')) AS distance, requests
  FROM c, (SELECT DISTINCT email_id AS account_email FROM users))
SELECT * FROM p WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY typed_email)"""

BY_QUERY["email_near_misses"] = EMAIL_NEAR_MISSES_SQL
