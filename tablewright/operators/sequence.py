"""Ordered per-key work (previous row, running counts) that survives hot keys.

A window partitioned by vehicle alone sends all of a vehicle's rows to one
task; one vehicle can send a third of all rows.  These helpers partition the
window by ``(key, bucket)`` instead, where ``bucket`` is a coarse function of
the first order column (an hour of event time by default), and stitch the
buckets together through a summary table with one row per ``(key, bucket)``:

* the last row of each bucket supplies the "previous row" of the next
  bucket's first row;
* per-bucket totals, summed over earlier buckets, offset running counts.

The summary is tiny next to the rows (one row per key and hour), and the
windows over it are the only ones partitioned by key alone.  Results are
exact: the same as an unbucketed window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str | Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Wall-clock bucket number of a ``timestamp_ntz`` (no time-zone shifts)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = (
        F.unix_date(F.to_date(c)).cast("long") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    )
    return F.floor(secs / F.lit(seconds)).cast("long")


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value in the row before,
    in ``order`` within ``key`` (NULL for a key's first row).

    ``values`` must be among ``order`` so that rows tied on the order have the
    same previous values whichever way the tie is broken.  ``bucket`` must be
    non-decreasing in the order (a function of the first order column).
    """
    assert set(values) <= set(order), "previous values must be order columns"
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = b.withColumn("_rn", F.row_number().over(w))
    for v in values:
        local = local.withColumn(f"_lag_{v}", F.lag(v).over(w))
    # From the windowed rows, already partitioned by (key, bucket): no new shuffle.
    last = local.groupBy(key, "_bucket").agg(F.max(F.struct(*order)).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(key, "_bucket", F.lag("_last").over(per_key).alias("_carry"))
    joined = local.join(carry, [key, "_bucket"])
    for v in values:
        joined = joined.withColumn(
            prefix + v,
            F.when(F.col("_rn") == 1, F.col(f"_carry.{v}")).otherwise(F.col(f"_lag_{v}")),
        )
    return joined.drop("_rn", "_carry", *[f"_lag_{v}" for v in values])


def running_count(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    flag: str,
    bucket_col: str = "_bucket",
    name: str = "running",
) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true at or before this
    row within ``key`` (rows tied on the order count together).

    ``df`` must carry ``bucket_col`` (as left by :func:`with_previous`)."""
    w = (
        Window.partitionBy(key, bucket_col)
        .orderBy(*order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_local", F.sum(F.col(flag).cast("long")).over(w))
    totals = df.groupBy(key, bucket_col).agg(F.sum(F.col(flag).cast("long")).alias("_tot"))
    earlier = Window.partitionBy(key).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, bucket_col, F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, [key, bucket_col])
        .withColumn(name, F.col("_local") + F.col("_off"))
        .drop("_local", "_off")
    )
