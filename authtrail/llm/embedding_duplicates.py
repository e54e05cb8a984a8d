"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A rotated vector falls to the nearest of the 2d signed axes; two such hashes name
a bucket.  Each vector also visits the buckets of its runner-up axes, so few
tables find nearly all pairs.  Vectors that meet are compared exactly, in blocks
of bounded size: a block returns numbers of links and one edge per vector, never
its pairs.  A pair that meets more than once counts where it meets first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.llm.blocks import block_tables, gathered, into_blocks
from authtrail.llm.stored import Stored
from authtrail.operators.graph import connected_components

TABLES, PROBES = 8, 3
BLOCK = 1024


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, by halves."""
    step = 1
    while step < x.shape[1]:
        x = x.reshape(x.shape[0], -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(x.shape[0], -1)
        step *= 2
    return x / np.sqrt(x.shape[1])


def bucket_codes(unit: np.ndarray) -> np.ndarray:
    """Buckets of unit vectors: one row per vector, ``PROBES`` columns per table, likeliest first."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), size))
    padded[:, : unit.shape[1]] = unit
    signs = np.random.default_rng(64).choice([-1.0, 1.0], (TABLES, 2, 3, size))
    codes = []
    for table in range(TABLES):
        axes, short = [], []
        for part in (0, 1):
            turned = padded
            for sign in signs[table, part]:
                turned = _hadamard(turned * sign)
            top = np.argsort(-np.abs(turned), axis=1)[:, :2]
            value = np.take_along_axis(turned, top, axis=1)
            axes.append(2 * top + (value < 0))
            short.append(np.abs(value[:, 0]) - np.abs(value[:, 1]))
        # First both nearest axes, then the runner-up of the closer race, then of the other.
        code = lambda a, b: (table * 2 * size + a) * 2 * size + b
        nearest = code(axes[0][:, 0], axes[1][:, 0])
        swapped = [code(axes[0][:, 1], axes[1][:, 0]), code(axes[0][:, 0], axes[1][:, 1])]
        close = short[0] <= short[1]
        codes += [nearest, np.where(close, *swapped), np.where(close, swapped[1], swapped[0])][:PROBES]
    return np.stack(codes, axis=1)


def _unit(rows: pa.Array) -> np.ndarray:
    x = np.array(rows.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in set(batch.column(1).value_lengths().to_pylist()):
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                part = part.filter(pa.array([n == width for n in part.column(1).value_lengths().to_pylist()]))
                if part.num_rows:
                    # Vectors of different lengths never share a bucket.
                    codes = pa.array(list(bucket_codes(_unit(part.column(1))) + (width << 40)), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([part.column(0), codes], names=["vec_id", "buckets"])


def _components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable from each row of a block."""
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == label).all():
            return label
        label = new


def _compare(least: float):
    """Arrow function: number of links and one edge for each linked row of a block."""

    def links(table: pa.Table) -> pa.RecordBatch:
        ids, weight = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        unit, codes = _unit(table["embedding"].combine_chunks()), np.array(table["buckets"].to_pylist())
        chunk, bucket = table["chunk"].to_numpy(), table["group"][0].as_py()
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if chunk.min() != chunk.max():  # rows of one chunk meet in a block of their own
            linked &= chunk[:, None] != chunk[None, :]
        label = _components(linked, ids)
        a, b = np.nonzero(linked)
        for first in range(0, a.size, 1 << 17):
            x, y = a[first : first + (1 << 17)], b[first : first + (1 << 17)]
            # Both visit this bucket; an earlier table or probe may have met, too.
            earlier = np.zeros(x.size, bool)
            for start in range(0, codes.shape[1], PROBES):
                if codes[0, start : start + PROBES].min() > bucket:  # codes rise with their table
                    break
                for k in range(start, start + PROBES):
                    for m in range(start, start + PROBES):
                        earlier |= (codes[x, k] == codes[y, m]) & (codes[x, k] < bucket)
            linked[x[earlier], y[earlier]] = False
        count = linked @ weight
        some = (count > 0) | (label != ids)
        return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (ids, count, label)], names=["vec_id", "links", "linked_to"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(links, block_tables(batches))

    return compared


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``least``.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable by links) and kept (vec_id is that smallest one).
    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, and only vectors of equal length are compared.  Rows without a
    vec_id are returned unlinked; a repeated row links with its copies.  A vec_id
    names one vector: where its rows differ, one of them counts for all.
    """
    spark = vectors.sparkSession
    run = Stored(spark, "embedding-duplicates")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = rows.filter(F.col("vec_id").isNotNull() & usable)
    # Equal vectors are compared once; the hash is of 128 bits.
    same = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    keyed = rows.withColumn("same", same)
    classes = keyed.groupBy("same").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = run.put("members", keyed.select("vec_id", "same").join(classes, "same").select("vec_id", "first", "copies"))
    firsts = members.filter("vec_id = first").select("vec_id", "copies").distinct()
    single = run.put("single", rows.join(firsts, "vec_id").dropDuplicates(["vec_id"]))

    buckets = run.put("buckets", single.select("vec_id", "embedding").mapInArrow(_hashed, "vec_id long, buckets array<long>"))
    visits = buckets.select("vec_id", F.explode("buckets").alias("group"))
    sizes = visits.groupBy("group").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = into_blocks(visits.join(sizes, "group"), "vec_id", F.ceil(F.col("size") / BLOCK)).drop("size")
    blocks = gathered(blocks.join(single.join(buckets, "vec_id"), "vec_id"))
    found = run.put("links", blocks.mapInArrow(_compare(least), "vec_id long, links long, linked_to long"))

    edges = found.filter("vec_id != linked_to").select("vec_id", "linked_to").distinct()
    stars = edges.select(F.col("vec_id").alias("node"), F.col("linked_to").alias("star")).union(edges.select("linked_to", "linked_to")).distinct()
    labels = connected_components(stars, "node", "star").withColumnRenamed("node", "first")
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    judged = members.distinct().join(links, "first", "left").join(labels, "first", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(judged.dropDuplicates(["vec_id"]), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
