"""Ingest and export jobs: JSON export files in, typed tables and exports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.schemas import DETAILS_TYPE, FLAT_LOG_COLUMNS
from authtrail.session import run_folder, use_utc, work_root
from authtrail.sources import json_logs as J
from authtrail.sources import writers as W
from authtrail.sources.tables import flat_log, table_path

BI_DATABASE = "bi_exports"
BI_TABLE = "auth_log_flat"


def ingest_export_files(spark: SparkSession, paths: list[str] | str, table: str, quarantine: str) -> DataFrame:
    """Batch ingest of raw export files into the flat log table.

    Reads every layout with the explicit schema, quarantines malformed lines
    with file and line number, keeps one row per log id and appends only log
    ids the table does not hold yet (and only lines the quarantine does not
    hold yet), so a rerun over the same files leaves both unchanged.
    Returns the table.
    """
    use_utc(spark)
    docs, bad = J.read_export_documents(spark, paths)
    flat = J.flatten_documents(docs).dropDuplicates(["log_id"]).filter(F.col("log_id").isNotNull())
    if W._table_exists(spark, quarantine):
        seen = spark.read.parquet(quarantine).select("file_path", "line_no")
        bad = bad.join(seen, [bad.file_path == seen.file_path, bad.line_no.eqNullSafe(seen.line_no)], "left_anti")
    bad.write.mode("append").parquet(quarantine)
    new = flat
    if W._table_exists(spark, table):
        new = flat.join(W.stored_ids_in_range(spark, table, flat), "log_id", "left_anti")
    W.write_log_table(new, table, "append")
    return W.read_log_table(spark, table)


def log_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as Extended-JSON lines and read the documents back."""
    use_utc(spark)
    flat = flat_log(spark, table_path(data_dir, "audit_log"))
    out = run_folder(spark, "log_export_json")
    W.export_json(flat, out)
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
            T.StructField("email_id", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("action", T.StringType()),
            T.StructField("details", DETAILS_TYPE),
            T.StructField("timestamp", T.StructType([T.StructField("$date", T.StringType())])),
        ]
    )
    back = spark.read.schema(schema).json(out)
    from authtrail.schemas import DETAIL_NAMES

    return back.select(
        F.col("_id.$oid").alias("oid"),
        "email_id",
        "category",
        "action",
        F.col("details").isNotNull().alias("has_details"),
        *[F.col("details." + n).alias(n) for n in DETAIL_NAMES],
        F.col("timestamp.$date").alias("date"),
    )


def bi_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six-column CSV and return the rows read through the external table."""
    use_utc(spark)
    flat = flat_log(spark, table_path(data_dir, "audit_log"))
    data = run_folder(spark, "bi_export_csv")
    return W.publish_csv_table(flat, data, BI_DATABASE, BI_TABLE, f"{work_root(spark)}/warehouse")


__all__ = ["FLAT_LOG_COLUMNS", "bi_export_csv", "ingest_export_files", "log_export_json"]
