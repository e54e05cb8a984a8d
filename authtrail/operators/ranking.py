"""Gap-free global numbering without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.session import work_root


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order_cols`` order (the order must be total).

    A plain ``row_number()`` over an unpartitioned window moves every row
    into one task.  Instead the rows are range-partitioned and sorted, each
    row gets its position inside its partition, and partition offsets come
    from a table with one row per partition (bounded by the partition count,
    so broadcasting it is safe).  The tagged rows are checkpointed to the
    shared checkpoint folder so that the partition assignment is fixed and
    survives the loss of an executor.
    """
    work_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return out.withColumn(rank_col, F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).drop(
        "_part", "_pos", "_offset", "_first"
    )
