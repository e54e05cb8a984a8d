"""Round trips: JSON export back through the batch ingest, CSV export through its table."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from authtrail.plans.io_jobs import ingest_export_files
from authtrail.plans.report_jobs import audit_rows
from authtrail.sources import writers as W


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_json_export_reloads_with_equal_rows(spark, sf0001):
    flat = audit_rows(spark, sf0001)
    work = tempfile.mkdtemp(prefix="json-rt-")
    W.export_json(flat, f"{work}/export")
    back = ingest_export_files(spark, f"{work}/export", f"{work}/log", f"{work}/quarantine")
    # The export writes times to the millisecond, as the source documents do.
    assert bag(back.select(*flat.columns)) == bag(flat)
    assert spark.read.parquet(f"{work}/quarantine").count() == 0


def test_csv_export_keeps_values(spark):
    # Made-up rows with padding, quotes, commas and a missing time.
    rows = [
        ("1", " a@example.com ", "LOGIN", "LOGIN", "true", 1, "2024-01-01T00:00:00.5Z"),
        ("2", 'q"uote,@example.com', "LOGIN", "LOGIN", "false", None, None),
    ]
    raw = spark.createDataFrame(rows, "_id string, email_id string, category string, action string, status string, attempt_number long, timestamp string")
    from authtrail.sources.tables import flatten_audit_log
    from authtrail.schemas import AUDIT_LOG_SCHEMA

    full = raw.select(*[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in AUDIT_LOG_SCHEMA.fields])
    flat = flatten_audit_log(full)
    work = tempfile.mkdtemp(prefix="csv-rt-")
    table = W.publish_csv_table(flat, f"{work}/data", "rt_db", "rt_table", f"{work}/warehouse")
    got = sorted(tuple(r) for r in table.collect())
    assert got == sorted([
        (" a@example.com ", "LOGIN", "LOGIN", 1, "true", "2024-01-01T00:00:00.500Z"),
        ('q"uote,@example.com', "LOGIN", "LOGIN", None, "false", None),
    ])
