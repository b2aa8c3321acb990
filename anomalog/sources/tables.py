"""Named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables this library reads, one Parquet file or folder each.
LOG_TABLES = (
    "log_lines",
    "label_lines",
    "log_messages",
    "alert_messages",
    "detectors",
    "detector_centers",
)

#: Bytes of landed Parquet for each task of a live job; the text in it is several times as large.
TASK_BYTES = 8 * 1024 * 1024

#: Tables small enough by design never to be spread out.
SMALL_TABLES = ("detectors", "detector_centers")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system it lies."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found)
    return status.isDirectory()


def tasks_for(spark: SparkSession, path: str) -> int:
    """Tasks that share a landed file or folder: one for each core, and more where their parts would grow large."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(found).getLength()
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an under-split input over the cluster's cores.

    Log parsing is CPU-bound, so a landed file of one row group would be
    parsed by a single task. A large input already has at least as many scan
    splits as cores and is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table; Parquet gives column pruning and filter pushdown."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df if name in SMALL_TABLES else spread(df)
