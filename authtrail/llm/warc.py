"""Web archives: writing WARC files from pages and reading them back in splits.

A reader that starts in the middle of an archive cannot trust a record's magic
line, because a payload may hold a whole archive itself.  Every magic line is
therefore only a candidate, whose header names the offset of its successor.
Tasks follow these links inside their split; pointer jumping over the few links
that leave a split finds where the chain from the start of the file enters each
one.  Candidates off the chain are payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.llm.stored import Stored, lean_jobs

MAGIC, BREAK = "WARC/1.0\r\n", "\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE)
REVISIT_FROM = 1000


def archive_records(pages: DataFrame, revisit_from: int = REVISIT_FROM) -> DataFrame:
    """One ``record`` (text without its closing line breaks) for each page.

    Among pages with equal html of at least ``revisit_from`` bytes, the one with
    the largest page_id is stored; the others become revisit records that refer
    to it.  Null html is an empty payload; a null page_id leaves the id empty.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", body.alias("html"), F.sha1(body.cast("binary")).alias("digest"))
    # Short payloads never refer to others: their key is their own id.
    long_ = F.octet_length("html") >= revisit_from
    originals = rows.filter(long_).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    # Stored first, so that Spark knows their size: while they are few, no page is shuffled.
    originals = Stored(pages.sparkSession, "originals").put("originals", originals.filter("copies > 1").drop("copies"))
    rows = rows.join(originals, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    return rows.select(
        F.concat(
            F.lit(MAGIC),
            line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            line("WARC-Record-ID", name("page_id")),
            F.when(revisit, line("WARC-Refers-To", name("original"))).otherwise(""),
            line("WARC-Target-URI", url),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            line("Payload-Length", F.octet_length("html").cast("string")),
            line("Content-Length", F.when(revisit, "0").otherwise(F.octet_length("html").cast("string"))),
            F.lit("\r\n"),
            F.when(revisit, "").otherwise(F.col("html")),
        ).alias("record")
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC files, one for each partition."""
    with lean_jobs(records.sparkSession):
        records.write.mode("errorifexists").option("lineSep", BREAK).text(path)


@contextmanager
def _same_splits(spark: SparkSession):
    """Files read inside are cut at the same places each time, also when executors come or go."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    if before is None:
        spark.conf.set(name, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The stretches between magic lines, in order within each split of a file."""
    raw = spark.read.option("lineSep", MAGIC).text(path)
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary"))


def _header(value: bytes) -> tuple[int | None, int | None]:
    """Where a record's body starts and how long it is; null for what is no record."""
    end = value.find(BREAK.encode())
    found = CONTENT_LENGTH.search(value, 0, end + 2) if end >= 0 else None
    return (end + len(BREAK), int(found.group(1))) if found else (None, None)


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """File, split, place in it, size, start of the body and its length for all stretches between magic lines."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, place = None, 0
        for batch in batches:
            files, splits = (batch.column(k).to_pylist() for k in (0, 1))
            for first in range(0, batch.num_rows, 256):
                rows = []
                for row, value in enumerate(batch.column(2)[first : first + 256].to_pylist(), first):
                    if at != (files[row], splits[row]):
                        at, place = (files[row], splits[row]), 0
                    rows.append((place, len(value), *_header(value)))
                    place += len(value) + len(MAGIC)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(k)[first : first + 256] for k in (0, 1)] + columns, names=names)

    names = ["file", "split", "place", "size", "body_at", "content"]
    return _lines(spark, path).mapInArrow(placed, "file string, split long, place long, size long, body_at long, content long")


def _field(name: str):
    return F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def _exits(table: pa.Table) -> pa.Table:
    """For each candidate of a split, the first offset on its chain outside the split."""
    table = table.sort_by("offset")
    offset, after = table["offset"].to_numpy(), table["after"].to_numpy().copy()
    at = np.searchsorted(offset, after)
    for i in range(offset.size - 1, -1, -1):
        if at[i] < offset.size and offset[at[i]] == after[i]:
            after[i] = after[at[i]]
    return pa.table({"file": table["file"], "offset": table["offset"], "exit": pa.array(after)})


def _chain_entries(spark: SparkSession, run: Stored, exits: DataFrame, starts: DataFrame) -> DataFrame:
    """(file, offset) at which the chain from each file's start enters a split, by pointer jumping."""
    doors = exits.select("file", F.col("exit").alias("offset")).distinct().union(starts)
    jumps = run.put("jumps-0", exits.join(doors, ["file", "offset"], "left_semi").select("file", "offset", F.col("exit").alias("to")))
    reached, known, turn = starts, None, 0
    while True:
        turn += 1
        # Only offsets that are candidates count; the end of a file is none.
        further = reached.join(jumps, ["file", "offset"]).select("file", F.col("to").alias("offset"))
        reached = run.put(f"reached-{turn}", reached.union(further).distinct().join(jumps.select("file", "offset"), ["file", "offset"], "left_semi"))
        now = reached.count()
        if now == known:
            return reached
        known = now
        onward = jumps.select("file", F.col("offset").alias("to"), F.col("to").alias("end"))
        jumps = run.put(f"jumps-{turn}", jumps.join(onward, ["file", "to"], "left").select("file", "offset", F.coalesce("end", "to").alias("to")))


def _split_plan(splits: DataFrame, points: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each split, by ascending key: its key, where it begins, and the first record start on the chain from there.

    That is 24 bytes for each split, some 20 MB for 100 TB in splits of 128 MB.
    """
    onward = Window.partitionBy("file").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    both = splits.select("file", F.col("base").alias("at"), "split", F.lit(None).cast("long").alias("point")).union(
        points.select("file", F.col("offset").alias("at"), F.lit(None).cast("long"), "offset")
    )
    rows = both.withColumn("next", F.min("point").over(onward)).filter("split IS NOT NULL")
    table = rows.select(F.xxhash64("file", "split").alias("key"), "at", F.coalesce("next", F.lit(-1)).alias("next")).toArrow().sort_by("key")
    return tuple(table[k].to_numpy() for k in ("key", "at", "next"))


def _follow(plan):
    """Arrow function: follow the chain through each split and put its records together.

    A record inside a split comes out whole (``until`` null).  What continues in
    another split comes out in parts, which share the start of the record after it.
    """
    schema = pa.schema([("file", pa.string()), ("until", pa.int64()), ("offset", pa.int64()), ("record", pa.binary())])

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, begins, nexts = plan.value
        # The next record starts at ``target``; the one held began at ``start``, or before the split.
        split = file = start = None
        at, target, held_at, held, out = 0, -1, 0, [], []

        def close(whole: bool) -> None:
            if held:
                out.append((file, None if whole and start is not None else target, held_at, MAGIC.encode().join(held)))
                held.clear()

        def written() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema, strict=True)], schema=schema)
            out.clear()
            return rows

        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                for name, key, value in zip(*(batch.column(k)[first : first + 256].to_pylist() for k in range(3)), strict=True):
                    if key != split:
                        close(at == target)
                        row = int(np.searchsorted(keys, key))
                        if row == keys.size or keys[row] != key:
                            raise ValueError(f"{name} was cut at other places than before")
                        split, file, start, at, target = key, name, None, int(begins[row]), int(nexts[row])
                    if at >= target:
                        close(True)
                        body, length = _header(value) if at == target else (None, None)
                        # Where no record follows, the chain and its file end.
                        target = -1 if body is None else at + body + length + len(BREAK) + len(MAGIC)
                        start = at
                    if at < target:
                        held_at = held_at if held else at
                        held.append(value)
                    at += len(value) + len(MAGIC)
                if out:
                    yield written()
        close(at == target)
        if out:
            yield written()

    return followed


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of uncompressed WARC files: page_id, record_type, refers_to, url, digest, length and payload.

    ``length`` and ``digest`` are the header's, of the full payload; a revisit's
    payload is empty.  Files are read in splits of any size, also through the
    middle of records.  A record that its file cuts short is left out.
    """
    run = Stored(spark, "archives")
    with _same_splits(spark):
        return _read(spark, path, run)


def _read(spark: SparkSession, path: str, run: Stored) -> DataFrame:
    size = F.col("size") + len(MAGIC)
    found = run.put("stretches", _stretches(spark, path))
    # Stretches and magic lines add up to the file: sums over splits give offsets.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = found.groupBy("file", "split").agg(F.sum(size).alias("bytes"))
    splits = run.put("splits", splits.select("file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base")))
    offset = F.col("base") + F.col("place")
    after = offset + F.col("body_at") + F.col("content") + len(BREAK) + len(MAGIC)
    candidates = found.filter("content IS NOT NULL").join(splits, ["file", "split"]).select("file", "split", offset.alias("offset"), after.alias("after"))
    exits = run.put("exits", candidates.filter("offset > 0").groupBy("file", "split").applyInArrow(_exits, "file string, offset long, exit long"))
    starts = splits.select("file").distinct().select("file", F.lit(len(MAGIC)).cast("long").alias("offset"))
    entries = _chain_entries(spark, run, exits, starts)
    points = starts.union(entries.join(exits, ["file", "offset"]).select("file", "exit"))

    plan = spark.sparkContext.broadcast(_split_plan(splits, points))
    raw = _lines(spark, path).select("file", F.xxhash64("file", "split").alias("key"), "value")
    records = run.put("records", raw.mapInArrow(_follow(plan), "file string, until long, offset long, record binary"), compression="zstd")
    # Only records that cross the border of a split are shuffled.
    parts = records.filter("until IS NOT NULL").groupBy("file", "until").agg(F.sort_array(F.collect_list(F.struct("offset", "record"))).alias("parts"))
    magic = F.lit(MAGIC).cast("binary")
    joined = F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["record"], lambda all_, next_: F.concat(all_, magic, next_["record"]))
    whole = records.filter("until IS NULL").select("record").union(parts.select(joined))
    head = F.substring_index(F.col("record").cast("string"), BREAK, 1)
    whole = whole.withColumn("head", head).withColumn("content", _field("Content-Length").try_cast("int"))
    body = F.octet_length("head") + len(BREAK)
    payload = F.when(F.col("content") == 0, F.lit("").cast("binary")).otherwise(F.substring("record", body + 1, F.col("content")))
    page = lambda name: F.regexp_extract(_field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return whole.filter(F.octet_length("record") >= body + F.col("content")).select(
        page("WARC-Record-ID").alias("page_id"),
        _field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        _field("Payload-Length").try_cast("long").alias("length"),
        payload.alias("payload"),
    )
