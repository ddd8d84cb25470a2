"""Copying a whole database: tables of a recorded size up to 2 GiB, the larger
ones of them in parallel key ranges."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.key_ranges import SortedTables, key_ranges
from .ingest import JDBC_PARTITIONS, MAX_JDBC_BYTES

SINGLE_RANGE_BYTES = 50 * 1024**2  # up to this size a table is read in one piece


def copy_database(spark: SparkSession, path: str, sizes: DataFrame, out: str, key: str = "int_key") -> DataFrame:
    """Copies every table of the :class:`SortedTables` at ``path``.

    A table without a recorded size, or over 2 GiB, is refused and listed with
    the reason in ``<out>/refused``.  Every other table gets a snapshot of its
    own under ``<out>/tables``.  Returns the copied rows with their
    ``range_no``."""
    source = spark.read.parquet(path)
    names = ["table_schema", "table_name"]
    recorded = sizes.groupBy(*names).agg(F.max("data_length").alias("bytes"))
    reason = F.when(F.col("bytes").isNull(), "unknown_size").when(F.col("bytes") > MAX_JDBC_BYTES, "too_large")
    tables = (
        source.groupBy(*names).agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .join(recorded, names, "left").withColumn("reason", reason)
        .orderBy(*names).collect()  # a row per table
    )
    refused = [(t["table_schema"], t["table_name"], t["bytes"], t["reason"]) for t in tables if t["reason"]]
    spark.createDataFrame(refused, "table_schema string, table_name string, bytes bigint, reason string").write.parquet(f"{out}/refused")

    ranges = [
        [t["table_schema"], t["table_name"], r.number, r.low, r.high]
        for t in tables if not t["reason"]
        for r in key_ranges(t["low"], t["high"], 1 if t["bytes"] <= SINGLE_RANGE_BYTES else JDBC_PARTITIONS)
    ]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    spark.dataSource.register(SortedTables)
    rows = spark.read.format("sorted_tables").options(path=path, key=key, columns=columns, ranges=json.dumps(ranges)).load()
    snapshot = F.concat_ws(".", *names).alias("snapshot")
    rows.select("*", snapshot).write.partitionBy("snapshot").parquet(f"{out}/tables")
    return spark.read.schema(rows.schema).parquet(f"{out}/tables").select(*rows.columns)
