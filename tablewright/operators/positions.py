"""Consecutive 1-based positions in a global order, without a one-task window.

A window with no partition key would pull every row into a single task.
Instead the rows are range-partitioned by the sort, each row takes its index
inside its partition from ``monotonically_increasing_id`` (whose low 33 bits
count rows within the partition), and a table with one row per partition
gives each partition's offset.  That table is bounded by the number of
partitions, so broadcasting it is safe at any data size.  The sorted rows are
checkpointed so that partitioning and indexes are fixed before they are used.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    cols = df.columns
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranked = reliable_checkpoint(ranked)
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranked.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + local + 1).alias(name)
    )
