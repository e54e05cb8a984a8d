"""Tables by key: a bounded part or a bounded filter for all tasks, and a rest to join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def split_by_use(table: DataFrame, most: int) -> tuple[pa.Table, DataFrame]:
    """The most used rows by the columns key and uses, at most ``most``, sorted by key; and all others."""
    # Seen least often, rows of one count are too many to send: start above them.
    steps = [2**k for k in range(1, 48)]
    row = table.agg(*[F.coalesce(F.sum((F.col("uses") >= n).cast("long")), F.lit(0)).alias(str(n)) for n in [1, *steps]]).first()
    least = next(n for n in [1, *steps, 2**62] if n == 2**62 or row[str(n)] <= most)
    return table.filter(F.col("uses") >= least).toArrow().sort_by("key"), table.filter(F.col("uses") < least)


def key_bits(rows: DataFrame) -> np.ndarray:
    """A table of 2 ** FILTER_BITS bits for the hashes in the column key, see ``may_hold``."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    set_ = rows.select(F.shiftright(bit, 6).alias("at"), (bit % 64).cast("int").alias("bit"))
    rows = set_.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not among those of ``bits``."""
    bit = keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
