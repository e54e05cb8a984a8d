"""Intermediate tables of multi-step operators, kept in the shared work folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from authtrail.session import run_folder

# Free shuffle files when a job ends; pass texts to Python in batches of some megabytes.
LEAN = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


@contextmanager
def lean_jobs(spark: SparkSession):
    """Jobs started inside use little memory for Python and little disk after they end."""
    before = {name: spark.conf.get(name, None) for name in LEAN}
    for name, value in LEAN.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class Stored:
    """One run's tables under ``spark.checkpoint.dir``.

    Every step is written once and read back, so lineage is short and a lost
    executor costs only its own tasks.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.root, self._made = spark, run_folder(spark, job), set()

    def put(self, name: str, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write ``df`` as a table of this run and return the stored rows."""
        with lean_jobs(self.spark):
            df.write.mode("errorifexists").option("compression", compression).parquet(f"{self.root}/{name}")
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer needs."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            self._made.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
