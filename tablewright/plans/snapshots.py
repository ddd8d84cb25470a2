"""Keeping a snapshot up to date by the partitions that changed.

Rows of a partition are compared through a fingerprint that doesn't depend on
their order: their number and two sums of 64-bit hashes, over all columns.  Only
partitions with another fingerprint are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

OVERWRITE_KEY = "spark.sql.sources.partitionOverwriteMode"


def fingerprints(df: DataFrame, partition: str) -> DataFrame:
    """A row per partition: ``rows`` and the order-independent ``hashes``."""
    columns = [F.col(c) for c in sorted(df.columns) if c != partition]
    # Hashes pass over NULLs, so where they stand is hashed too.
    parts = [*columns, F.array(*[c.isNull() for c in columns])]

    def total(seed: int):
        return F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)"))

    return df.groupBy(partition).agg(F.count(F.lit(1)).alias("rows"), F.struct(total(1), total(2)).alias("hashes"))


def refresh_snapshot(source: DataFrame, snapshot: str, partition: str) -> DataFrame:
    """Makes the partitioned catalog table ``snapshot`` equal to ``source``.

    Partitions that the source lacks are dropped, new and changed ones are
    written, and the files of all others stay as they are.  A row per partition
    found in either: its ``action`` (``added``, ``removed``, ``replaced`` or
    ``unchanged``), ``rows_before`` and ``rows_after``.  Repeated rows count, and
    a refresh that was cut short is completed by the next one."""
    spark = source.sparkSession
    table = spark.table(snapshot)
    old = fingerprints(table.select(*source.columns), partition)
    new = fingerprints(source, partition)
    pairs = old.select(F.col(partition), F.struct("rows", "hashes").alias("old")).join(
        new.select(F.col(partition), F.struct("rows", "hashes").alias("new")), partition, "full"
    )
    action = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.col("old") == F.col("new"), "unchanged").otherwise("replaced")
    )
    changes = reliable_checkpoint(pairs.select(  # fixed before the snapshot changes
        partition, action.alias("action"),
        F.coalesce("old.rows", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("new.rows", F.lit(0)).cast("bigint").alias("rows_after"),
    ))
    found = [tuple(r) for r in changes.select(partition, "action").filter("action != 'unchanged'").collect()]
    if any(value is None for value, _ in found):
        raise ValueError(f"{partition} is NULL in some rows, which a partition cannot be")

    written = [value for value, action in found if action != "removed"]
    if written:
        before = spark.conf.get(OVERWRITE_KEY)
        spark.conf.set(OVERWRITE_KEY, "dynamic")
        try:
            rows = source.filter(F.col(partition).isin(written)).select(*table.columns)
            rows.repartition(partition, F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.insertInto(snapshot, overwrite=True)
        finally:
            spark.conf.set(OVERWRITE_KEY, before)
    removed = [value for value, action in found if action == "removed"]
    if removed:
        values = (str(value).replace("\\", "\\\\").replace("'", "\\'") for value in removed)
        spark.sql(f"ALTER TABLE {snapshot} DROP IF EXISTS " + ", ".join(f"PARTITION (`{partition}` = '{v}')" for v in values))
    spark.catalog.refreshTable(snapshot)
    return changes
