"""Near-duplicate documents by HyperMinHash sketches of word-shingle sets.

Each document's distinct shingles fall into 128 buckets; a register keeps the
smallest hash of its bucket as a leading-zero count and ten mantissa bits.  Four
registers of 16 bits make one 64-bit band key, and documents that share a key
are candidates.  At similarity 0.8 the 32 bands miss a pair with a probability
below 1e-7.

Candidates are not expanded into pairs.  All documents that share a key follow the
one with the smallest id, so a text's copies mostly gather around one leader
whatever keys they share.  Each such group is compared in blocks of bounded size: a
search spreads from document to document over verified links, looks only at what
it has not reached yet, and returns one edge per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.llm.blocks import block_tables, gathered
from authtrail.llm.lookups import key_bits, may_hold
from authtrail.llm.stored import Stored
from authtrail.llm.text import combine, mix, text_chunks, tokens
from authtrail.operators.graph import connected_components

REGISTERS, BAND = 128, 4
BUCKET_BITS, MANTISSA = 7, 10
# Most documents and shingles of a chunk; a block holds two chunks.
CHUNK_ROWS, CHUNK_SHINGLES = 1024, 1 << 19
# Estimates spread by at most 0.045 around the true similarity; a pair is only
# dismissed unverified when it lies more than five such steps below the bound.
MARGIN = 0.23

# For an empty bucket, the order in which it looks for a filled one to copy.
_BORROW = np.argsort(np.random.default_rng(128).random((REGISTERS, REGISTERS)), axis=1)


def shingle_sets(buf: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; a shorter text is one shingle."""
    words, first = tokens(buf, starts)
    hashed = words
    for k in range(1, width):
        hashed = combine(hashed[: max(0, words.size - k)], words[k:])
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(hashed[a : b - width + 1])
        elif b > a:
            yield np.atleast_1d(reduce(combine, words[a:b, None]))
        else:
            yield np.empty(0, np.uint64)


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """Compressed registers, one row per non-empty set."""
    least = np.zeros((len(sets), REGISTERS), np.uint64)
    filled = np.zeros((len(sets), REGISTERS), bool)
    for row, own in enumerate(sets):
        bucket = (own >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        new = np.flatnonzero(np.diff(bucket, prepend=-1))  # sorted: the first of a bucket is its least
        least[row, bucket[new]] = own[new] << np.uint64(BUCKET_BITS)
        filled[row, bucket[new]] = True
    for row in np.flatnonzero(~filled.all(axis=1)):
        empty = np.flatnonzero(~filled[row])
        source = _BORROW[empty]
        least[row, empty] = least[row, source[np.arange(empty.size), filled[row][source].argmax(axis=1)]]
    fraction, power = np.frexp(least.astype(np.float64))
    zeros = np.where(least == 0, 63, np.clip(64 - power, 0, 63))
    return (zeros.astype(np.uint16) << np.uint16(MANTISSA)) | np.clip((2 * fraction - 1) * 2**MANTISSA, 0, 2**MANTISSA - 1).astype(np.uint16)


def sketch_documents(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id, n_shingles, set_hash and the 128 registers (null without words) of each whole text."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, buf, starts in text_chunks(batch.column(1)):
                sets = list(shingle_sets(buf, starts, width))
                some = [s for s in sets if s.size]
                registers = iter(_registers(some))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:last],
                        pa.array([s.size for s in sets], pa.int64()),
                        # Two sums over the set: 128 bits that tell sets apart.
                        pa.array([np.array([s.sum(), mix(s ^ np.uint64(0x5BD1E995)).sum()]).tobytes() for s in sets], pa.binary()),
                        pa.array([next(registers).tobytes() if s.size else None for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_hash", "registers"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        sketched, "doc_id long, n_shingles long, set_hash binary, registers binary"
    )


def _bands(sketches: DataFrame) -> DataFrame:
    """One row per document and band: the group is the band's number and its four registers."""
    size = BAND * 2
    keys = F.array(*[F.substring("registers", 1 + i * size, size) for i in range(REGISTERS // BAND)])
    return sketches.select("doc_id", "n_shingles", F.posexplode(keys).alias("band", "key")).select(
        F.xxhash64("band", "key").alias("group"), "doc_id", "n_shingles"
    )


def _reached(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set from which verified links lead to it."""
    registers, sizes = _registers(sets), np.array([s.size for s in sets])
    every, unit = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.cumsum(sizes) - sizes
    root, open_, marked = np.full(len(sets), -1), np.arange(len(sets)), np.zeros(every.size, bool)
    queue: list[int] = []
    while open_.size:
        if not queue:
            root[open_[0]] = open_[0]
            queue, open_ = [open_[0]], open_[1:]
        own = queue.pop()
        near = open_[100 * np.minimum(sizes[open_], sizes[own]) >= percent * np.maximum(sizes[open_], sizes[own])]
        if not near.size:
            continue
        # Chance that different smallest hashes share a register's value.
        chance = 0.72 * sizes[own] * sizes[near] / (sizes[own] + sizes[near]) ** 2 / 2**MANTISSA
        estimate = ((registers[near] == registers[own]).mean(axis=1) - chance) / (1 - chance)
        near = near[estimate >= percent / 100 - MARGIN]
        if not near.size:
            continue
        marked[unit[begin[own] : begin[own] + sizes[own]]] = True
        first = np.cumsum(sizes[near]) - sizes[near]
        places = np.repeat(begin[near] - first, sizes[near]) + np.arange(sizes[near].sum())
        both = np.add.reduceat(marked[unit[places]].astype(np.int64), first)
        marked[unit[begin[own] : begin[own] + sizes[own]]] = False
        linked = near[100 * both >= percent * (sizes[own] + sizes[near] - both)]
        root[linked] = root[own]
        queue += linked.tolist()
        open_ = open_[root[open_] < 0]
    return root


def _linked(width: int, percent: int):
    """Arrow function: edges that connect each block's near-duplicates."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in block_tables(batches):
            table = table.sort_by("doc_id")  # The group's leader has the smallest id and is asked first.
            texts = table["text"].combine_chunks()
            sets = [s for *_, buf, starts in text_chunks(texts) for s in shingle_sets(buf, starts, width)]
            root, ids = _reached(sets, percent), table["doc_id"].to_numpy()
            some = np.flatnonzero(root != np.arange(root.size))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[root[some]])], names=["node", "star"])

    return edges


def _chunks(size: Column, shingles: Column) -> Column:
    """In how many chunks so many documents are compared."""
    return F.greatest(F.ceil(F.greatest(size / CHUNK_ROWS, shingles / CHUNK_SHINGLES)), F.lit(1)).cast("int")


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _meetings(apart: DataFrame, members: DataFrame) -> DataFrame:
    """Blocks in which the documents ``apart`` meet all members of their groups."""
    shares = apart.groupBy("group").agg(_chunks(F.count(F.lit(1)), F.sum("n_shingles")).alias("shares"))
    share = F.pmod(F.xxhash64("doc_id", F.lit(1)), "shares").cast("int")
    asking = apart.join(shares, "group").select("group", share.alias("low"), F.explode(_numbers("chunks")).alias("high"), "doc_id")
    asked = members.join(shares, "group").select("group", F.explode(_numbers("shares")).alias("low"), F.col("chunk").alias("high"), "doc_id")
    return asking.union(asked).distinct()


def _texts_of(docs: DataFrame, compared: DataFrame) -> DataFrame:
    """doc_id and text of the documents to compare; most others are left out before texts are shuffled."""
    wanted = compared.select("doc_id").distinct()
    bits = docs.sparkSession.sparkContext.broadcast(key_bits(wanted.select(F.xxhash64("doc_id").alias("key"))))

    @F.pandas_udf("boolean")
    def may_be(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits.value, keys.to_numpy()))

    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("text IS NOT NULL").filter(may_be(F.xxhash64("doc_id")))
    return texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Class of near-duplicates of every document.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``/100 are linked; a class is a connected component.
    Returns doc_id, n_shingles, component_id (smallest doc_id of the class) and
    kept (doc_id is that smallest one).  Texts without words, null ones too, are
    alone in their class.  Repeated rows give repeated, equal results; rows
    without a doc_id are kept and have no component.  A doc_id names one text:
    where its rows differ, one of them is compared for all.
    """
    spark = docs.sparkSession
    run = Stored(spark, "near-duplicates")
    sketches = run.put("sketches", sketch_documents(docs, width))
    worded = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = worded.groupBy("set_hash").agg(F.min("doc_id").alias("same_as"))
    members = run.put("members", worded.select("doc_id", "set_hash").distinct().join(classes, "set_hash").select("doc_id", "same_as"))
    first = members.filter("doc_id = same_as").select("doc_id").distinct()
    bands = _bands(worded.join(first, "doc_id", "left_semi"))
    leaders = bands.groupBy("group").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    followers = bands.join(leaders, "group").select(F.col("leader").alias("group"), "doc_id", "n_shingles").distinct()
    followers = run.put("followers", followers)

    sizes = followers.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"))
    placed = followers.join(sizes, "group").withColumn("chunks", _chunks(F.col("size"), F.col("shingles")))
    placed = run.put("placed", placed.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int")).select("group", "doc_id", "n_shingles", "chunk", "chunks"))
    texts = run.put("texts", _texts_of(docs, placed))

    def compared(name: str, blocks: DataFrame) -> DataFrame:
        return run.put(name, gathered(blocks.join(texts, "doc_id")).mapInArrow(_linked(width, percent), "node long, star long"))

    # First every chunk of a group with the group's leader: most copies are linked to it.
    leading = placed.filter("doc_id = group").select("group", F.explode(_numbers("chunks")).alias("low"), "doc_id")
    blocks = placed.select("group", F.col("chunk").alias("low"), "doc_id").union(leading).distinct()
    edges = compared("edges", blocks.select("group", "low", F.col("low").alias("high"), "doc_id"))
    # What is not linked to the leader has yet to meet the other chunks.
    large = placed.filter("chunks > 1")
    linked = edges.select(F.col("star").alias("group"), F.col("node").alias("doc_id")).distinct()
    apart = run.put("apart", large.filter("doc_id != group").join(linked, ["group", "doc_id"], "left_anti"))
    if not apart.isEmpty():
        edges = edges.union(compared("edges-apart", _meetings(apart, large)))
    stars = edges.union(edges.select("star", "star")).distinct()
    labels = connected_components(stars, "node", "star").select(F.col("node").alias("same_as"), "component")
    members = members.join(labels, "same_as", "left").withColumn("same_as", F.coalesce("component", "same_as"))
    found = members.groupBy("doc_id").agg(F.min("same_as").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
