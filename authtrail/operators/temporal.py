"""Per-key time-ordered operators that stay balanced under key skew.

A window partitioned by account alone sends all of a busy account's rows
(a monitoring account can write a large share of the log) to one task.
These helpers partition by (key, time bucket) instead, and carry state
across buckets through a small per-(key, bucket) summary, whose size per key
is bounded by the time span divided by the bucket length, not by the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One account may write a third of the log: a bucket holds what it writes in a quarter of an hour.
BUCKET_SECONDS = 900


def time_bucket(ts: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def latest_at_or_before(
    probes: DataFrame,
    events: DataFrame,
    keys: list[str],
    payload: list[str],
    ts_col: str = "ts",
    tie_col: str = "log_id",
    bucket_seconds: int = BUCKET_SECONDS,
    prefix: str = "m_",
) -> DataFrame:
    """As-of join: for each probe row, the latest event with the same keys at or before it.

    "Latest" orders events by (ts, tie); an event at exactly the probe's time
    counts.  Adds columns ``prefix + c`` for ``c`` in ``[ts_col, tie_col] +
    payload`` (null when there is no such event).  No pairs are formed:
    probes and events are unioned and scanned in time order within each
    (key, bucket), each probe row travelling as a struct; the last event of
    earlier buckets is carried in from a per-(key, bucket) summary.
    """
    ev_fields = [ts_col, tie_col] + [c for c in payload if c not in (ts_col, tie_col)]
    ev = events.select(*keys, *[F.col(c).alias("_e_" + c) for c in ev_fields]).withColumn(
        "_b", time_bucket("_e_" + ts_col, bucket_seconds)
    )
    ev_struct = F.struct(*[F.col("_e_" + c).alias(c) for c in ev_fields])
    ev_type = ev_struct_type(ev, ev_fields)
    probe_struct = F.struct(*[F.col(c) for c in probes.columns])
    pr = probes.select(*keys, F.col(ts_col).alias("_t"), probe_struct.alias("_p")).withColumn("_b", time_bucket("_t", bucket_seconds))

    # Last event per (key, bucket), then the latest of strictly earlier buckets.
    per_bucket = ev.groupBy(*keys, "_b").agg(F.max(ev_struct).alias("_last"))
    probe_buckets = pr.select(*keys, "_b").distinct()
    summary = per_bucket.join(probe_buckets, keys + ["_b"], "full")
    w_prev = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_b", F.max("_last").over(w_prev).alias("_carry"))

    # Within the bucket: events sort before probes at equal time.
    p_type = pr.schema["_p"].dataType
    both = ev.select(
        *keys, "_b", F.col("_e_" + ts_col).alias("_t"), F.lit(0).alias("_kind"), ev_struct.alias("_ev"), F.lit(None).cast(p_type).alias("_p")
    ).unionByName(pr.select(*keys, "_b", "_t", F.lit(1).alias("_kind"), F.lit(None).cast(ev_type).alias("_ev"), "_p"))
    w_in = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind", F.col("_ev." + tie_col)).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_in", F.max("_ev").over(w_in)).filter(F.col("_kind") == 1)
    matched = inside.join(carry, keys + ["_b"], "left").select("_p", F.coalesce("_in", "_carry").alias("_m"))
    return matched.select(
        *[F.col("_p." + c).alias(c) for c in probes.columns],
        *[F.col("_m." + c).alias(prefix + c) for c in ev_fields],
    )


def ev_struct_type(ev: DataFrame, fields: list[str]):
    """Struct type of the event fields carried by ``latest_at_or_before``."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField(c, ev.schema["_e_" + c].dataType, True) for c in fields])


def first_after(
    rows: DataFrame,
    keys: list[str],
    marked: Column,
    payload: list[str],
    name: str,
    order: tuple[str, str] = ("ts", "log_id"),
    bucket_seconds: int = BUCKET_SECONDS,
    within_seconds: int | None = None,
    needed: Column | None = None,
) -> DataFrame:
    """Add the first ``marked`` row after each row of the same keys, in ``order`` (a time and a tie-breaker).

    The column ``name`` is a struct of the order columns and ``payload``, null
    when no such row follows.  Each (key, bucket) is scanned backwards; what
    later buckets hold comes from a summary with one row per (key, bucket).
    With ``within_seconds``, only marked rows at most that much later count, and
    no summary is needed.  Rows without a key or time are left out.  Where only
    some rows are looked at afterwards, ``needed`` tells which; others may get null.
    """
    if within_seconds is not None:
        return _first_within(rows, keys, marked, payload, name, order, within_seconds)
    base = _with_values(rows, [*keys, order[0]]).withColumn("_b", time_bucket(order[0], bucket_seconds))
    base = base.withColumn("_mark", F.when(marked, F.struct(*order, *payload)))
    inside = Window.partitionBy(*keys, "_b").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    first = base.groupBy(*keys, "_b").agg(F.min("_mark").alias("_first"), F.max(F.lit(True) if needed is None else needed).alias("_needed"))
    # Only buckets that tell or ask something go to their key's task, and only answers come back.
    first = first.filter(F.col("_first").isNotNull() | F.col("_needed")).withColumn("_later", F.min("_first").over(later))
    first = first.filter(F.col("_needed") & F.col("_later").isNotNull()).select(*keys, "_b", "_later")
    found = base.withColumn("_inside", F.min("_mark").over(inside)).join(first, [*keys, "_b"], "left")
    return found.select(*rows.columns, F.coalesce("_inside", "_later").alias(name))


def _with_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a value in each of ``columns``."""
    for c in columns:
        rows = rows.filter(F.col(c).isNotNull())
    return rows


def _first_within(
    rows: DataFrame, keys: list[str], marked: Column, payload: list[str], name: str, order: tuple[str, str], within_seconds: int
) -> DataFrame:
    """``first_after`` where only the next ``within_seconds`` count.

    Time is cut into slots of at least four times that length.  A marked row early in its
    slot is copied to the slot before, so each (key, slot) is scanned on its own.
    """
    at, reach = order[0], within_seconds * 1_000_000
    slot = lambda seconds: F.floor(seconds / F.lit(max(4 * within_seconds, BUCKET_SECONDS)))
    own = slot(F.unix_seconds(at))
    first = F.when(marked, slot(F.unix_seconds(at) - within_seconds)).otherwise(own)
    # Marks repeat columns of their rows, so they are made after the shuffle.
    dealt = _with_values(rows, [*keys, at]).select("*", F.explode(F.sequence(first, own)).alias("_slot")).repartition(*keys, "_slot")
    following = Window.partitionBy(*keys, "_slot").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("_mark", F.when(marked, F.struct(*order, *payload))).withColumn("_next", F.min("_mark").over(following))
    near = F.unix_micros(f"_next.{at}") - F.unix_micros(at) <= reach
    return dealt.filter(F.col("_slot") == own).select(*rows.columns, F.when(near, F.col("_next")).alias(name))


def earlier_totals(
    rows: DataFrame,
    keys: list[str],
    values: dict[str, Column],
    ts_col: str = "ts",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add, per row, sums of ``values`` over the same keys' rows strictly earlier in time.

    Same-time rows do not count as earlier.  Uses (key, bucket) windows plus
    a per-bucket prefix sum, so a busy key is spread over its buckets.
    """
    names = list(values)
    base = rows.withColumn("_b", time_bucket(ts_col, bucket_seconds)).withColumn("_us", F.unix_micros(ts_col))
    for n, c in values.items():
        base = base.withColumn("_v_" + n, c.cast("long"))
    w_in = Window.partitionBy(*keys, "_b").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    for n in names:
        base = base.withColumn("_in_" + n, F.coalesce(F.sum("_v_" + n).over(w_in), F.lit(0)))
    per_bucket = base.groupBy(*keys, "_b").agg(*[F.sum("_v_" + n).alias("_s_" + n) for n in names])
    w_prev = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prev = per_bucket.select(*keys, "_b", *[F.coalesce(F.sum("_s_" + n).over(w_prev), F.lit(0)).alias("_p_" + n) for n in names])
    out = base.join(prev, keys + ["_b"], "left")
    for n in names:
        out = out.withColumn(n, F.col("_in_" + n) + F.coalesce(F.col("_p_" + n), F.lit(0)))
    drop = ["_b", "_us"] + [p + n for n in names for p in ("_v_", "_in_", "_p_")]
    return out.drop(*drop)


def session_segments(
    rows: DataFrame,
    keys: list[str],
    gap_seconds: int,
    aggs: dict[str, Column],
    ts_col: str = "ts",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """First level of ``sessionize``: gap-separated segments inside each (key, bucket).

    One row per segment with its bucket ``_b``, first and last time in
    microseconds, whether it touches the bucket's edges (``_edge``) and the
    summed ``aggs``.  A bucket's segments depend only on that bucket's rows,
    so they can be recomputed bucket by bucket.
    """
    gap = gap_seconds * 1_000_000
    base = rows.withColumn("_b", time_bucket(ts_col, bucket_seconds)).withColumn("_us", F.unix_micros(ts_col))
    w = Window.partitionBy(*keys, "_b").orderBy("_us")
    base = base.withColumn("_new", F.coalesce((F.col("_us") - F.lag("_us").over(w)) > gap, F.lit(True)).cast("int"))
    base = base.withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segs = base.groupBy(*keys, "_b", "_seg").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), *[F.sum(c.cast("long")).alias(n) for n, c in aggs.items()]
    )
    w_b = Window.partitionBy(*keys, "_b")
    return segs.withColumn("_edge", (F.col("_seg") == 1) | (F.col("_seg") == F.max("_seg").over(w_b)))


def sessions_from_segments(segs: DataFrame, keys: list[str], gap_seconds: int, agg_names: list[str]) -> DataFrame:
    """Second level of ``sessionize``: chain the buckets' edge segments into sessions.

    Only a bucket's first and last segments can join a neighbouring bucket's
    segments; inner segments are whole sessions already.  Chaining the edge
    segments keeps the per-key window at two rows per bucket.
    """
    gap = gap_seconds * 1_000_000
    edges = segs.filter("_edge")
    w2 = Window.partitionBy(*keys).orderBy("_first")
    edges = edges.withColumn(
        "_start",
        F.coalesce((F.col("_first") - F.max("_last").over(w2.rowsBetween(Window.unboundedPreceding, -1))) > gap, F.lit(True)),
    ).withColumn(
        "_sess", F.max(F.when(F.col("_start"), F.col("_first"))).over(w2.rowsBetween(Window.unboundedPreceding, 0))
    )
    inner = segs.filter(~F.col("_edge")).withColumn("_start", F.lit(True)).withColumn("_sess", F.col("_first"))
    allsegs = edges.unionByName(inner)
    return allsegs.groupBy(*keys, "_sess").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"),
        F.timestamp_micros(F.max("_last")).alias("session_last"),
        *[F.sum(n).alias(n) for n in agg_names],
    ).drop("_sess")


def sessionize(
    rows: DataFrame,
    keys: list[str],
    gap_seconds: int,
    aggs: dict[str, Column],
    ts_col: str = "ts",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Gap-based sessions per key: a new session starts after more than ``gap_seconds`` of silence.

    Two levels: rows are cut into segments inside each (key, bucket), each
    segment is summarized (first/last time and the ``aggs`` sums), and then
    the segments at bucket edges are chained across buckets.  A key has at
    most two edge segments per bucket, so the second window stays small
    under skew.  Returns keys, ``session_start``, ``session_last`` and the
    summed ``aggs``.
    """
    segs = session_segments(rows, keys, gap_seconds, aggs, ts_col, bucket_seconds)
    return sessions_from_segments(segs, keys, gap_seconds, list(aggs))
