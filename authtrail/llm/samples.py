"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MOST_BYTES = 64 << 20


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column | None, max_rows: int, max_bytes: int = MOST_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and 0/1 labels of at most ``max_rows`` documents, chosen by a hash of their id.

    Texts are taken in the hash's order for as long as all together have at most
    ``max_bytes`` bytes, for they are held on the driver.
    ``usable`` is a condition on ``labels`` naming the rows that may be
    learned from.  Rows with a null label or id are left out, null texts count
    as empty.  Rows come in id order, so the same tables always give the same
    sample.
    """
    marks = labels.select("doc_id", F.col(label).cast("int").alias("mark")).filter("doc_id IS NOT NULL AND mark IN (0, 1)")
    if usable is not None:
        marks = marks.filter(usable)
    chosen = marks.select(F.xxhash64("doc_id").alias("turn"), "doc_id", "mark").orderBy("turn", "doc_id", "mark").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most max_rows rows of three numbers: safe to broadcast, and so are their texts' sizes to collect.
    sizes = texts.select("doc_id", F.octet_length("text").alias("bytes")).join(F.broadcast(chosen), "doc_id")
    sizes = sizes.groupBy("turn").agg(F.sum("bytes").alias("bytes")).toArrow().sort_by("turn")
    fitting = int(np.searchsorted(np.cumsum(sizes["bytes"].to_numpy()), max_bytes, "right"))
    if fitting < len(sizes):
        chosen = chosen.filter(F.col("turn") < sizes["turn"][fitting].as_py())
    rows = texts.join(F.broadcast(chosen.drop("turn")), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("mark", "ascending")])
    texts = rows["text"].cast(pa.large_string()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    return texts, rows["mark"].to_numpy().astype(np.float64)
