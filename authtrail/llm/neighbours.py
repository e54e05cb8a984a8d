"""The next row in a global order, without sorting everything in one task."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_number(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, found in two short steps."""
    if not bounds:
        return F.lit(0)
    width = isqrt(len(bounds)) + 1
    heads = F.array(*[F.lit(b) for b in bounds[::width]])
    all_ = F.array(*[F.lit(b) for b in bounds])
    below = lambda values: F.size(F.filter(values, lambda b: b <= key))
    block = F.greatest(below(heads) - 1, F.lit(0)) * width
    return block + below(F.slice(all_, block + 1, width))


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text, the text of the next document by descending doc_id.

    After the last document comes the first.  Rows are dealt to ranges of ids;
    the first document of each range also visits the one before it, so every
    text is shuffled about once.  Null ids come last, and rows with equal ids
    follow each other in the order of a hash of their text.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), key.alias("_key"))
    cuts = [k / ranges for k in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx("_key", cuts, 20 * ranges)).first()[0] or []
    rows = rows.withColumn("_range", _range_number(F.col("_key"), sorted(set(bounds))))
    # One row per range.
    tops = sorted(tuple(r) for r in rows.groupBy("_range").agg(F.max("_key")).collect())
    if not tops:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    host = {tops[i - 1][0]: tops[i][0] for i in range(len(tops))}
    hosts = F.array(*[F.lit(host.get(k, 0)) for k in range(tops[-1][0] + 1)])
    place = lambda number, guest: F.struct(number.alias("range"), F.lit(guest).alias("guest"))
    visits = F.array(place(F.col("_range"), 0), place(F.element_at(hosts, F.col("_range") + 1), 1))
    first = F.col("_key").isin([top for _, top in tops])
    rows = rows.select("doc_id", "text", "_key", F.explode(F.when(first, visits).otherwise(F.array(place(F.col("_range"), 0)))).alias("_at"))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc("_key"), F.xxhash64("text"))
    return rows.withColumn("next_text", F.lead("text").over(order)).filter("_at.guest = 0").select("doc_id", "text", "next_text")
