"""Scores computed from whole texts inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_text_score(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], score_col: str) -> DataFrame:
    """Add ``score(texts)`` as a double column; a column of that name is replaced.

    Only the text travels to Python; the other columns stay in the JVM.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score(texts), pa.float64())

    return docs.withColumn(score_col, scored(F.coalesce(F.col("text"), F.lit(""))))
