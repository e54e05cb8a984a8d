"""Parquet table readers with checked schemas, and the typed flat log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.functions import flag_to_bool, parse_event_time, success_flag
from authtrail.schemas import (
    DETAIL_NAMES,
    FLAT_LOG_COLUMNS,
    TABLE_SCHEMAS,
    USER_DETAILS_SCHEMA,
    USERS_SCHEMA,
)


class MissingColumnError(ValueError):
    """A table lacks a column its schema requires."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and project it onto ``schema``.

    Only the footer schema is consulted (no data is scanned to infer types).
    A missing column raises ``MissingColumnError``; types are cast to the
    schema so later operators see stable types.
    """
    df = spark.read.parquet(path)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{path}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's tables by name with its registered schema."""
    return read_table(spark, table_path(root, name), TABLE_SCHEMAS[name])


def flatten_audit_log(raw: DataFrame) -> DataFrame:
    """Typed flat log from audit-log rows (details already lifted to columns).

    ``log_id`` is the store id, ``ts`` the parsed event time and ``succeeded``
    the success flag.  Strings are kept exactly; repeated rows stay repeated.
    """
    return raw.select(
        F.col("_id").alias("log_id"),
        "email_id",
        "category",
        "action",
        parse_event_time("timestamp").alias("ts"),
        "attempt_number",
        "age",
        success_flag("status").alias("succeeded"),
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
    )


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored audit log (one row per document, copies included)."""
    return read_table(spark, path, TABLE_SCHEMAS["audit_log"])


def once_per_id(df: DataFrame, id_col: str = "log_id") -> DataFrame:
    """Keep one row per log id.

    Rows sharing an id are exact copies from overlapping exports, so any copy
    will do.  De-duplicating on the id (not on the whole row) lets Catalyst
    drop every column the query does not use, down to the Parquet scan.
    Apply filters before this step: they then run before the shuffle, and
    the shuffle only carries the rows and columns still needed.
    """
    return df.dropDuplicates([id_col])


def flat_log(
    spark: SparkSession,
    path: str,
    where=None,
    dedupe: bool = True,
) -> DataFrame:
    """The typed flat log read from an audit-log table.

    ``where`` is an optional predicate on flat-log columns.  It runs on the
    raw rows, before de-duplication, so it filters map-side and stored-column
    predicates reach the Parquet scan; the derived ``ts`` and ``succeeded``
    are computed there only when the predicate uses them (Catalyst prunes
    them otherwise).  Copies are removed on the raw rows, and the flattening
    (event-time parsing) runs after that shuffle, spread over its tasks.
    """
    raw = read_audit_log(spark, path)
    if where is not None:
        probe = raw.withColumnRenamed("_id", "log_id").withColumns(
            {"ts": parse_event_time("timestamp"), "succeeded": success_flag("status")}
        )
        raw = probe.filter(where).drop("ts", "succeeded").withColumnRenamed("log_id", "_id")
    if dedupe:
        raw = once_per_id(raw, "_id")
    return flatten_audit_log(raw)


def canonical_users(users: DataFrame) -> DataFrame:
    """Account rows in canonical form: ``password_hash`` and boolean flags."""
    return users.select(
        "user_id",
        "email_id",
        F.col("password").alias("password_hash"),
        "last_modified",
        flag_to_bool("is_verified").alias("is_verified"),
        flag_to_bool("is_loggedin").alias("is_logged_in"),
        "token",
    )


def load_users(spark: SparkSession, path: str) -> DataFrame:
    """Account snapshot in canonical form, one row per stored row."""
    return canonical_users(read_table(spark, path, USERS_SCHEMA))


def load_user_details(spark: SparkSession, path: str) -> DataFrame:
    """Profiles with ``age`` as long."""
    return read_table(spark, path, USER_DETAILS_SCHEMA)


def current_accounts(users: DataFrame) -> DataFrame:
    """One row per ``user_id``: the version with the latest ``last_modified``.

    Overlapping exports repeat accounts with older states.  The newest version
    is chosen with a ``max`` over a struct led by ``last_modified`` (a null
    time sorts first), which aggregates map-side, so a user id with many
    versions does not pile up in one task.  Exact repeats collapse.
    """
    cols = [c for c in users.columns if c not in ("user_id", "last_modified")]
    return (
        users.groupBy("user_id")
        .agg(F.max(F.struct("last_modified", *cols)).alias("v"))
        .select("user_id", *[F.col("v." + c).alias(c) for c in ["last_modified", *cols]])
        .select(*users.columns)
    )


__all__ = [
    "DETAIL_NAMES",
    "FLAT_LOG_COLUMNS",
    "MissingColumnError",
    "canonical_users",
    "current_accounts",
    "flat_log",
    "flatten_audit_log",
    "load_user_details",
    "load_users",
    "once_per_id",
    "read_audit_log",
    "read_named",
    "read_table",
    "table_path",
]


def load_users_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Account snapshot read straight from the account database over JDBC.

    With ``partition_column`` (a numeric or date column) and bounds, Spark
    issues ``num_partitions`` range queries in parallel instead of one.  The
    result is projected onto the stored schema and put in canonical form.
    """
    reader = spark.read
    if partition_column is not None:
        df = reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    else:
        df = reader.jdbc(url, table, properties=properties)
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in USERS_SCHEMA.fields if f.name not in lower]
    if missing:
        raise MissingColumnError(f"{table}: missing columns {missing}")
    typed = df.select([F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in USERS_SCHEMA.fields])
    return canonical_users(typed)
