"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length: at most ``capacity`` counts, whatever the size
of the corpus.  Pieces above a third of the capacity go first, at most two to a
sequence, each paired with the largest that still fits; smaller ones then fill
the tightest gap that holds them.  The plan assigns runs of ranks, and every
piece finds its place from its rank by length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.llm.byte_bpe import codec
from authtrail.llm.stored import Stored, lean_jobs
from authtrail.llm.text import text_chunks
from authtrail.operators.ranking import global_rank

END_OF_TEXT = (("<|endoftext|>", 50256),)


class _Plan:
    """Sequences in groups that are filled alike: by free room, (first sequence, number of them)."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.gaps: list[int] = []
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def open(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def leave(self, gap: int, group: tuple[int, int]) -> None:
        if gap and group[1]:
            if not self.groups[gap]:
                insort(self.gaps, gap)
            self.groups[gap].append(group)

    def take(self, length: int, most: int) -> tuple[int, tuple[int, int]] | None:
        """Up to ``most`` sequences from a group with the smallest gap of at least ``length``."""
        at = bisect_left(self.gaps, length)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        first, count = self.groups[gap].pop()
        if count > most:
            self.groups[gap].append((first + most, count - most))
        if not self.groups[gap]:
            del self.gaps[at]
        return gap, (first, min(count, most))

    def place(self, length: int, group: tuple[int, int], offset: int) -> None:
        """The next pieces of this length go to the group's sequences, one each."""
        self.runs[length].append((group[1], group[0], offset))


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[dict[int, list[tuple[int, int, int]]], int]:
    """Where pieces go, by length: runs of (pieces, first sequence, offset); and the number of sequences."""
    plan, left = _Plan(capacity), {n: c for n, c in counts.items() if c and n > 0}
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        at = bisect_left(large, capacity - n + 1) - 1
        mate = large[at] if at >= 0 else None
        if mate is None:
            count = left[n]
        else:
            count = left[n] // 2 if mate == n else min(left[n], left[mate])
            if count == 0:  # a last one of its length: its mate is the next smaller
                mate = large[at - 1] if at else None
                count = 1
        group = plan.open(count)
        plan.place(n, group, 0)
        left[n] -= count
        if mate is not None:
            plan.place(mate, group, n)
            left[mate] -= count
        plan.leave(capacity - n - (mate or 0), group)
        large = [x for x in large if left[x]]
    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            # A sequence once chosen is the tightest for the next piece too.
            found = plan.take(n, max(1, left[n]))
            gap, (first, count) = found or (capacity, plan.open(-(-left[n] // (capacity // n))))
            each = min(gap // n, left[n])
            full = min(count, left[n] // each)
            for k in range(each):
                plan.place(n, (first, full), capacity - gap + k * n)
            left[n] -= each * full
            plan.leave(gap - each * n, (first, full))
            if count > full:
                plan.leave(gap, (first + full, count - full)) if found else None
                if not found:  # the newest sequence takes what is left
                    for k in range(left[n]):
                        plan.place(n, (first + full, 1), k * n)
                    plan.leave(capacity - left[n] * n, (first + full, 1))
                    left[n] = 0
    return plan.runs, plan.sequences


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` has doc_id and piece; its other columns are kept.  Sequences are
    filled without gaps from offset 0.  Equal rows are placed one by one.
    """
    spark = pieces.sparkSession
    run = Stored(spark, "packing")
    # Ranking reads its input twice; stored pieces need not be tokenized again.
    stored = run.put("pieces", pieces)
    with lean_jobs(spark):
        ranked = run.put("ranked", global_rank(stored, ["length", "doc_id", "piece"], "_rank"))
        counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs, _ = plan_packing(counts, capacity)
    # Ranks count from 1 over all lengths in ascending order.
    flat = [run for length in sorted(runs) for run in runs[length]]
    number, first, offset = (np.array([run[k] for run in flat], np.int64) for k in range(3))
    begin = np.concatenate([[1], 1 + np.cumsum(number)])[:-1]
    shared = spark.sparkContext.broadcast((begin, first, offset))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def placed(rank: pa.Array) -> pa.Array:
        begin, first, offset = shared.value
        own = rank.to_numpy()
        run = np.searchsorted(begin, own, "right") - 1
        return pa.StructArray.from_arrays([pa.array(first[run] + own - begin[run]), pa.array(offset[run])], names=["sequence_id", "offset"])

    return ranked.withColumn("_place", placed("_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def tokenized_pieces(docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every row's text and an end id, cut only where longer than ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit numbers).  The first piece takes what is over
    after cutting full ones.  Null texts count as empty: only the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value, END_OF_TEXT)
        for batch in batches:
            for first, last, *_ in text_chunks(batch.column(1)):
                rows = []
                for doc, text in zip(batch.column(0)[first:last].to_pylist(), batch.column(1)[first:last].to_pylist(), strict=True):
                    ids = np.append(own.encode(text), np.uint32(end_id)).astype("<u4")
                    bounds = [0, *range(ids.size % capacity or capacity, ids.size + 1, capacity)]
                    rows += [(doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
