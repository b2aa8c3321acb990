"""Folders that every executor sees, for files and tables that operators write.

A run writes below ``spark.checkpoint.dir``. Where that is unset, a folder is
made up only for a local session; a cluster must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows are handed to Python in batches of at most so many bytes and rows, since texts can be very long.
BATCH_BYTES, BATCH_ROWS = 8 * 1024 * 1024, 1000


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder below the session's checkpoint folder; nothing is created yet."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches that Python workers get small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


class Tables:
    """Intermediate tables of one run: written once, read many times, dropped when no longer needed.

    A written table outlives the executor that made it, and cuts the lineage.
    Shuffle files behind a written table are of no more use, so Spark is told
    to remove them as soon as the write is over.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self.made = spark, shared_folder(spark, purpose), 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.made}"
        self.made += 1
        before = self.spark.conf.get(self.CLEANUP, "false")
        self.spark.conf.set(self.CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(self.CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Remove a table that save() wrote in this run; others are left alone."""
        for file in table.inputFiles()[:1]:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file).getParent()
            if path.getParent().getName() == self.folder.rsplit("/", 1)[-1]:
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
