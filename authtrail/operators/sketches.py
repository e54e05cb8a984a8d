"""Approximate aggregates with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.operators.activity import timed, with_account

# HLL precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def distinct_accounts_sketches(logs: DataFrame) -> DataFrame:
    """Per (UTC date, category): an HLL sketch of accounts and the exact row count.

    The sketches are binary and mergeable (``hll_union_agg``), so daily
    sketches roll up to weeks or months without rescanning the log.
    """
    rows = with_account(timed(logs))
    return rows.groupBy(F.to_date("ts").alias("date"), "category").agg(
        F.hll_sketch_agg("account", HLL_LG_K).alias("sketch"), F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_accounts_daily(logs: DataFrame) -> DataFrame:
    """Estimated distinct accounts and exact rows per (UTC date, category)."""
    sk = distinct_accounts_sketches(logs)
    return sk.select("date", "category", F.hll_sketch_estimate("sketch").alias("approx_accounts"), "rows")


def heavy_hitter_accounts(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts with at least ``min_share`` of all rows that have an account.

    Counts come from a map-side combined aggregation, so a dominant account
    costs one partial count per task; the total is a one-row aggregate joined
    in by broadcast.  The counts are exact, which is within any error bound
    an approximate summary would be held to.
    """
    rows = with_account(logs).select("account")
    per = rows.groupBy("account").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = per.agg(F.sum("approx_rows").alias("n"))
    return per.crossJoin(F.broadcast(total)).filter(F.col("approx_rows") >= F.col("n") * F.lit(min_share)).select(
        "account", "approx_rows"
    )
