"""Dense global ordinals without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned on the ordering columns (Spark samples
the key distribution, so a hot key range is still split), sorted within each
partition, and numbered in two passes:

1. the row count of every range partition - one row per partition, a table
   bounded by the partition count and therefore safe to broadcast;
2. each row's position inside its partition plus the counts of all earlier
   partitions.

The sorted rows are checkpointed once and both passes read that copy, so a
row's partition and position are the same in the two however Spark plans them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anomalog.config import checkpoint_root


def dense_ordinal(
    df: DataFrame,
    order: list[Column],
    ordinal_col: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows from 1 in ``order`` (ties numbered consecutively)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = [num_partitions] if num_partitions else []
    ranged = (
        df.repartitionByRange(*parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(
        F.min("_row_id").alias("_first_id"), F.count("*").alias("_n")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ranged.join(F.broadcast(offsets.drop("_n")), "_part")
    return numbered.withColumn(
        ordinal_col,
        F.col("_row_id") - F.col("_first_id") + F.col("_rows_before") + 1,
    ).drop("_part", "_row_id", "_first_id", "_rows_before")
