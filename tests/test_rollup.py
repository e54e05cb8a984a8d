"""The daily rollup after several refreshes, on made-up log rows."""

import uuid

from pyspark.sql import functions as F

from authtrail.operators.rollup import read_rollup, refresh_rollup
from authtrail.session import run_folder

COLUMNS = "log_id string, email_id string, category string, action string, ts string, status string, reason string"


def log(spark, *rows):
    return spark.createDataFrame(list(rows), COLUMNS).withColumn("ts", F.to_timestamp("ts"))


def test_refreshes_count_each_document_once_and_rewrite_only_touched_days(spark):
    path = run_folder(spark, f"rollup-test-{uuid.uuid4().hex}")
    login = ("LOGIN", "LOGIN")
    first = log(
        spark,
        ("a1", " Ann@example.com", *login, "2024-01-01 10:00:00", "true", None),
        ("a1", " Ann@example.com", *login, "2024-01-01 10:00:00", "true", None),
        ("a2", "ann@example.com", *login, "2024-01-01 23:59:59", "true", None),
        ("a3", None, *login, "2024-01-02 00:00:00", "false", "wrong_password"),
        ("a4", "bob@example.com", *login, None, None, None),
        (None, "bob@example.com", *login, None, None, None),
    )
    assert refresh_rollup(spark, first, path)
    late = log(
        spark,
        ("b1", "bob@example.com", *login, "2024-01-01 00:00:00", "true", None),
        ("a3", "bob@example.com", *login, "2024-01-05 00:00:00", "true", None),
    )
    assert refresh_rollup(spark, late, path)
    assert not refresh_rollup(spark, late, path)
    assert not refresh_rollup(spark, first, path)
    assert {tuple(r) for r in read_rollup(spark, path).collect()} == {
        ("2024-01-01", *login, "true", None, 3, 2),
        ("2024-01-02", *login, "false", "wrong_password", 1, 0),
        (None, *login, None, None, 1, 1),
    }
    loads = spark.read.parquet(f"{path}/rollup").groupBy(F.col("day").cast("string")).agg(F.collect_set("load"))
    assert {r[0]: sorted(r[1]) for r in loads.collect()} == {"2024-01-01": [1, 2], "2024-01-02": [1], "undated": [1]}
