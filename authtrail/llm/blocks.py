"""Comparing the rows of groups of any size in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["group", "low", "high"]


def into_blocks(rows: DataFrame, item: str, chunks: Column) -> DataFrame:
    """Deal the rows (group, ``item``, ...) of each group to ``chunks`` chunks and pair the chunks.

    Every two rows of a group share at least one block (group, low, high); rows
    of one chunk meet in the block where low equals high.  Adds chunk.
    """
    dealt = rows.withColumn("_chunks", F.greatest(chunks.cast("int"), F.lit(1))).withColumn("chunk", F.pmod(F.xxhash64(item), "_chunks").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    return dealt.withColumns({"low": F.least("chunk", "_other"), "high": F.greatest("chunk", "_other")}).drop("_chunks", "_other")


def gathered(blocks: DataFrame) -> DataFrame:
    """Bring each block's rows together, one after the other."""
    return blocks.repartition(*KEYS).sortWithinPartitions(*KEYS)


def block_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table per block; a block may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy() for k in KEYS])
        ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for first, last in zip([0, *ends], [*ends, batch.num_rows], strict=True):
            part = batch.slice(first, last - first)
            if held and any(held[0].column(k)[0] != part.column(k)[0] for k in KEYS):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)
