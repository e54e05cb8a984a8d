"""Writers: versioned snapshots, the partitioned log table and exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED_MARKER = "_published"


def publish_version(root: str, tables: dict[str, DataFrame], version: str | None = None) -> str:
    """Write several tables as one new version folder and publish it last.

    Every table goes to ``<root>/<version>/<name>``; a marker table is written
    only after all of them succeeded, so readers that look for the marker
    never see half a version.  An existing version is never overwritten.
    """
    version = version or f"v-{uuid.uuid4().hex}"
    base = f"{root.rstrip('/')}/{version}"
    spark = None
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
        spark = df.sparkSession
    marker = spark.range(1).select(F.lit(version).alias("version"), F.array(*[F.lit(n) for n in tables]).alias("tables"))
    marker.coalesce(1).write.mode("errorifexists").json(f"{base}/{PUBLISHED_MARKER}")
    return base


def read_version(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a published version."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}")


# ---------------------------------------------------------------- flat log table

BATCHES_DIR = "_batches"
# Partition folders cannot tell an empty category from a null one, so the files
# keep the category and the folders are named by a copy of it.
FOLDER_COLUMN = "category_folder"


def write_log_table(flat: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write flat log rows as Parquet partitioned by category: a new table, or with ``append`` more files."""
    flat.withColumn(FOLDER_COLUMN, F.col("category")).write.mode(mode).partitionBy(FOLDER_COLUMN).parquet(path)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_log_table(spark: SparkSession, path: str, category: str | None = None) -> DataFrame:
    """Read the category-partitioned flat log table, or only one (non-empty) ``category``'s partition."""
    from authtrail.schemas import AUDIT_LOG_SCHEMA, FLAT_LOG_COLUMNS
    from authtrail.sources.tables import flatten_audit_log

    schema = flatten_audit_log(spark.createDataFrame([], AUDIT_LOG_SCHEMA)).schema
    rows = spark.read.schema(schema.add(FOLDER_COLUMN, "string")).parquet(path)
    if category:
        rows = rows.filter(F.col(FOLDER_COLUMN) == category)
    return rows.select(*FLAT_LOG_COLUMNS)


def stored_ids_in_range(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Stored log ids that could repeat a batch's ids.

    A repeated document keeps its id, and ids are fixed-width hex beginning
    with the ingest second, so they sort by ingest time.  Only stored ids
    between the batch's smallest and largest id can match; that range filter
    is pushed to the Parquet scan, where row groups of older appends are
    skipped by their min/max statistics instead of read.
    """
    bounds = batch.agg(F.min("log_id").alias("lo"), F.max("log_id").alias("hi")).collect()[0]
    # A table whose first batch was empty has no file to take a schema from.
    ids = spark.read.schema("log_id string").parquet(path)
    if bounds.lo is None:
        return ids.limit(0)
    return ids.filter(F.col("log_id").between(bounds.lo, bounds.hi))


def log_append(spark: SparkSession, batch: DataFrame, path: str, batch_id: str) -> bool:
    """Append a batch of flat log rows to the table, idempotently per batch id.

    A batch id already recorded is skipped (a retry adds nothing).  Rows whose
    log id is already stored are left out (an anti-join on log ids), so a
    document present in both sources is stored once.  Existing
    partitions only gain new files; nothing is rewritten.  Returns whether
    rows were appended.
    """
    marker = f"{path.rstrip('/')}/{BATCHES_DIR}"
    if _table_exists(spark, marker):
        seen = spark.read.json(marker).filter(F.col("batch_id") == batch_id).limit(1).count()
        if seen:
            return False
    new = batch.dropDuplicates(["log_id"])
    if _table_exists(spark, path):
        new = new.join(stored_ids_in_range(spark, path, new), "log_id", "left_anti")
    write_log_table(new, path, "append")
    spark.createDataFrame([(batch_id,)], "batch_id string").coalesce(1).write.mode("append").json(marker)
    return True


# ---------------------------------------------------------------- exports


def extended_json_documents(flat: DataFrame) -> DataFrame:
    """Flat log rows re-nested as Extended-JSON documents.

    ``details`` is null when all detail fields are null; the time is written
    as ``{"$date": "yyyy-MM-ddTHH:mm:ss.SSSZ"}`` in UTC.
    """
    from authtrail.schemas import DETAIL_NAMES

    all_null = F.lit(True)
    for n in DETAIL_NAMES:
        all_null = all_null & F.col(n).isNull()
    details = F.when(~all_null, F.struct(*[F.col(n) for n in DETAIL_NAMES]))
    date = F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return flat.select(
        F.struct(F.col("log_id").alias("$oid")).alias("_id"),
        "email_id",
        "category",
        "action",
        details.alias("details"),
        F.struct(date.alias("$date")).alias("timestamp"),
    )


def export_json(flat: DataFrame, path: str) -> None:
    """Snapshot the log as JSON-lines part files (Extended JSON), overwrite mode.

    Overwrite replaces whatever ``path`` holds; the export job always passes
    a fresh run folder.
    """
    extended_json_documents(flat).write.mode("overwrite").json(path)


# Values are exported exactly: Spark's CSV writer and reader would otherwise
# trim surrounding white space (padded emails occur in the log).
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
CSV_COLUMNS = "email_id STRING, category STRING, action STRING, attempt_number INT, status STRING, timestamp STRING"


def bi_rows(flat: DataFrame) -> DataFrame:
    """The six BI columns; tokens are not exported."""
    date = F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return flat.select(
        "email_id", "category", "action", F.col("attempt_number").cast("int").alias("attempt_number"), "status", date.alias("timestamp")
    )


def publish_csv_table(flat: DataFrame, data_path: str, database: str, table: str, warehouse: str) -> DataFrame:
    """Write the BI CSV to ``data_path`` and point an external table at it.

    The database and table are created when missing.  A rerun writes a new
    data folder and moves the table's location to it: the data is replaced,
    the table definition stays.  Returns the table.
    """
    spark = flat.sparkSession
    bi_rows(flat).write.mode("errorifexists").options(**CSV_OPTIONS).csv(data_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse}/{database}.db'")
    opts = ", ".join(f"{k} '{v}'" if v != '"' else f"{k} '\"'" for k, v in CSV_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{table} ({CSV_COLUMNS}) USING csv OPTIONS ({opts}) LOCATION '{data_path}'"
    )
    spark.sql(f"ALTER TABLE {database}.{table} SET LOCATION '{data_path}'")
    spark.sql(f"REFRESH TABLE {database}.{table}")
    return spark.table(f"{database}.{table}")
