"""Column expressions: time parsing, status flags, password rule, ids, tokens."""

import datetime as dt

from pyspark.sql import functions as F

from authtrail.functions import (
    account_key,
    age_band,
    email_domain,
    format_id,
    id_number,
    ingest_time_from_oid,
    parse_event_time,
    password_problem,
    success_flag,
    token_from_hash,
)


def test_parse_event_time_forms(spark):
    rows = [
        ("2024-12-30T09:00:00Z", dt.datetime(2024, 12, 30, 9, 0, 0)),
        ("2024-12-30T09:00:00.900Z", dt.datetime(2024, 12, 30, 9, 0, 0, 900000)),
        ("2024-12-30T09:00:00", dt.datetime(2024, 12, 30, 9, 0, 0)),
        ("2024-12-30T09:00:00.1234567Z", dt.datetime(2024, 12, 30, 9, 0, 0, 123456)),
        ('{"$numberLong":"-1000"}', dt.datetime(1969, 12, 31, 23, 59, 59)),
        ('{"$numberLong": "1735986686716"}', dt.datetime(2025, 1, 4, 10, 31, 26, 716000)),
        ("1704080496662", dt.datetime(2024, 1, 1, 3, 41, 36, 662000)),
        ("2024-02-30T09:00:00Z", None),
        ("junk", None),
        ("", None),
        ("99999999999999999999", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r["t"] for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [r[1] for r in rows]


def test_success_flag(spark):
    df = spark.createDataFrame([("true",), ("success",), ("false",), ("failed",), ("initiated",), (None,), ("TRUE",)], "s string")
    got = [r[0] for r in df.select(success_flag("s")).collect()]
    assert got == [True, True, False, False, None, None, None]


def test_password_rule(spark):
    # Made-up passwords for the test.
    rows = [("Abcdef1!", "Abcdef1!"), ("Abcde1!", "Abcde1!"), ("Abcdef1_", "Abcdef1_"), ("Abcdef1!", "Abcdef1?"), ("abcdefg1!", "abcdefg1!")]
    df = spark.createDataFrame(rows, "p string, c string")
    got = [r[0] for r in df.select(password_problem("p", "c")).collect()]
    assert got == [None, "weak_password", "weak_password", "password_mismatch", "weak_password"]


def test_age_band_and_keys(spark):
    df = spark.createDataFrame([(17,), (24,), (25,), (64,), (65,), (None,)], "age long")
    assert [r[0] for r in df.select(age_band("age")).collect()] == ["18-24", "18-24", "25-34", "55-64", "65+", None]
    assert [r[0] for r in df.select(age_band("age", "unknown")).collect()][-1] == "unknown"
    e = spark.createDataFrame([(" A@Example.COM\t",), ("noat",), (None,)], "e string")
    assert [r[0] for r in e.select(account_key("e")).collect()] == ["a@example.com", "noat", None]
    assert [r[0] for r in e.select(email_domain("e")).collect()] == ["example.com", None, None]


def test_ids_and_tokens(spark):
    df = spark.createDataFrame([("U998",), ("U1000",), ("X1",)], "u string")
    assert [r[0] for r in df.select(id_number("u", "U")).collect()] == [998, 1000, None]
    n = spark.createDataFrame([(999,), (1000,), (7,)], "n long")
    assert [r[0] for r in n.select(format_id("U", F.col("n"))).collect()] == ["U999", "U1000", "U007"]
    t = spark.createDataFrame([("a@example.com", 1), ("a@example.com", 1), ("b@example.com", 2)], "e string, r long")
    toks = [r[0] for r in t.select(token_from_hash(F.lit("s"), F.col("e"), F.col("r"))).collect()]
    assert toks[0] == toks[1] and toks[0] != toks[2]
    assert all(len(x) == 6 and x.isalnum() and x.upper() == x for x in toks)


def test_ingest_time(spark):
    df = spark.createDataFrame([("6592345a0000000000000000",), ("zz",)], "o string")
    got = [r[0] for r in df.select(ingest_time_from_oid("o")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 3, 41, 14), None]


def test_event_time_has_no_bound_but_the_timestamp_range(spark):
    texts = ["253402300800000", "9223372036854775", "9223372036854776", "-9223372036854775808", "2024-01-01T00:00:00#+05:00", "#2024-01-01T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["us"] for r in df.select(F.unix_micros(parse_event_time("s")).alias("us")).collect()]
    assert got == [253402300800000000, 9223372036854775000, None, None, None, None]
