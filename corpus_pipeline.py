"""From raw documents to packed training sequences.

Stages run in order; each works on all documents that the one before it kept,
and its result is written as Parquet and read again:

1. quality: documents that the quality classifier rejects go;
2. toxicity: documents that the toxicity classifier rejects go;
3. near-duplicates: one document of each group stays;
4. packing: what is left is tokenized and packed into sequences.

Null texts count as empty in every stage, no documents give no documents, and
all columns of the documents are kept, whatever their names, up to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.jobs import pack_documents
from authtrail.llm.near_duplicates import near_duplicates
from authtrail.llm.quality import fit_quality, score_quality
from authtrail.llm.stored import Stored
from authtrail.llm.toxicity import fit_toxicity, score_toxicity

LEAST_QUALITY, MOST_TOXICITY = 0.5, 0.3


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.5."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _unused(docs, "_score")
    return score_quality(docs, model, score).filter(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.3."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _unused(docs, "_score")
    return score_toxicity(docs, model, score).filter(F.col(score) < MOST_TOXICITY).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Rows are told apart by a key of their own, so ids may be repeated or null; a
    row without an id stays only if its whole group has none.
    """
    # Stored, for the numbers would differ if the rows were read in another order.
    key = _unused(docs, "_row_key")
    rows = Stored(spark, "distinct-documents").put("rows", docs.withColumn(key, F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), F.col("component_id").alias("_group"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(key).alias("row"))
    first = rows.select(key, "doc_id").join(groups, key).groupBy("_group").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(key)), key, "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 2048."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    stored, docs = Stored(spark, "corpus-pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored.put(name, stage(spark, docs, sf_dir))
    return docs
