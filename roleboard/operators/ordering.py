"""Global positions without funnelling all rows through one task.

``row_number()`` over an un-partitioned window moves every row into a single
partition. Instead the frame is range-partitioned and sorted by Spark, each
partition numbers its own rows, and a table with one row per partition
(bounded by the partition count, so safe to broadcast) supplies the offsets.
The sorted frame is checkpointed to the shared folder first so both passes
see exactly the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roleboard.session import shared_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_pos") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order)."""
    shared_dir(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
        .drop("_pid", "_mid", "_off")
    )
