"""Structured Streaming versions of the cleaning and bookkeeping jobs.

All four read a landing folder of Parquet files as a file stream (oldest file
first) and keep their progress in a checkpoint folder, so a stopped job picks
up where it left off.  Output is made idempotent rather than trusted to run
once: a replayed micro-batch after a crash writes nothing twice.

* ``clean_gps_stream``: each batch goes through the position cleaning chain;
  rows already in the cleaned table (looked up only in the load days of the
  batch, through partition pruning) are not appended again, so duplicates are
  removed across the whole stream, not only within a batch.
* ``latest_position_stream``: each batch's winners are merged with the current
  table into a new version named by the batch id; a replayed batch finds its
  version complete and skips it.
* ``hourly_vehicle_counts_stream``: rows later than the lateness limit are
  dropped (and counted per load day); repeats are removed by a watermarked
  streaming de-duplication keyed on the load day; hours are emitted once the
  stream has moved past their lateness limit.
* ``request_log_stream``: first deliveries per key are appended to a log,
  skipping keys already logged.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans import gps
from ..plans.sql_service import REQUEST_FIELDS, dedup_requests
from ..session import exists

# Reports count only when they arrive at most this many days after their day.
MAX_LATE_DAYS = 2

PARTIALS_SCHEMA = "hour timestamp_ntz, plate string, n bigint, epoch bigint, day date"
HOURS_SCHEMA = "hour timestamp_ntz, reports bigint, vehicles bigint, day date"


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _append_new(df: DataFrame, target: str, cols: list[str], partition: str | None) -> None:
    """Append the rows of ``df`` that ``target`` does not hold yet."""
    spark = df.sparkSession
    if exists(spark, target):
        existing = spark.read.schema(df.schema).parquet(target)
        if partition is not None:
            values = [r[0] for r in df.select(partition).distinct().collect()]
            existing = existing.filter(F.col(partition).isin(values))
        df = df.join(existing, _null_safe_keys(df, existing, cols), "left_anti")
    w = df.write.mode("append")
    if partition is not None:
        w = w.partitionBy(partition)
    w.parquet(target)


def _run(stream: DataFrame, batch: Callable, checkpoint: str, name: str) -> None:
    q = (
        stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _source(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


# Position cleaning ---------------------------------------------------------------------


def clean_gps_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    target: str,
    rejects: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Clean arriving position files into ``target`` (partitioned by dt) with
    speed rejects beside it; returns when the landing folder is drained."""

    def batch(df: DataFrame, epoch: int) -> None:
        frames = gps.clean_frames(df)
        _append_new(frames["cleaned"], target, gps.GPS_COLUMNS, "dt")
        _append_new(frames["rejects"], rejects, gps.GPS_COLUMNS, "dt")

    _run(_source(spark, landing, schema, files_per_batch), batch, checkpoint, "clean_gps")


# Latest position -------------------------------------------------------------------------

LATEST_COLUMNS = ["plate", "event_time", "lon_deg", "lat_deg", "speed", "mile", "dt"]


def _versions(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = []
    for st in fs.listStatus(path):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            done.append(p.toString())
    return sorted(done)


def current_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of the latest-position table."""
    v = _versions(spark, root)
    return spark.read.parquet(v[-1]).select(*LATEST_COLUMNS) if v else None


def merge_latest(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Keep, per plate, the row that wins under the latest-position order."""
    rows = arriving if current is None else current.unionByName(arriving)
    best = F.max(F.struct("event_time", "dt", "speed", "mile", "lon_deg", "lat_deg"))
    return rows.groupBy("plate").agg(best.alias("b")).select(
        "plate", "b.event_time", "b.lon_deg", "b.lat_deg", "b.speed", "b.mile", "b.dt"
    )


def latest_position_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    def batch(df: DataFrame, epoch: int) -> None:
        tag = f"v{epoch:012d}"
        if any(v.rstrip("/").rsplit("/", 1)[-1].startswith(tag) for v in _versions(spark, root)):
            return
        merged = merge_latest(current_latest(spark, root), gps.latest_position(df))
        merged.write.mode("errorifexists").parquet(f"{root}/{tag}-{uuid.uuid4().hex[:8]}")

    _run(_source(spark, landing, schema, files_per_batch), batch, checkpoint, "latest_position")


# Hourly counts ------------------------------------------------------------------------------


def hourly_vehicle_counts_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    out_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    dedup_slack: str = "3 days",
) -> None:
    """Append per-(hour, plate) partial counts, dropped-late counts per dt, and
    the final rows of every hour whose lateness limit has passed."""
    partials, late, hours = f"{out_root}/partials", f"{out_root}/late_rows", f"{out_root}/hours"
    n = gps.normalized(_source(spark, landing, schema, files_per_batch))
    valid = n.filter((F.col("plate") != "") & F.col("event_time").isNotNull()).select(
        "plate", *gps.OTHER_COLUMNS, "event_time", "late_days",
        F.to_timestamp("load_day").alias("load_ts"),
    )
    deduped = valid.withWatermark("load_ts", dedup_slack).dropDuplicates(["plate", *gps.OTHER_COLUMNS, "load_ts"])

    def batch(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        counted = df.filter(F.col("late_days") <= MAX_LATE_DAYS)
        dropped = df.filter(F.col("late_days") > MAX_LATE_DAYS).groupBy("dt").agg(
            F.count(F.lit(1)).alias("dropped")
        ).withColumn("epoch", F.lit(epoch))
        part = (
            counted.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour"), "plate")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("epoch", F.lit(epoch).cast("bigint"))
            .withColumn("day", F.to_date("hour"))
        )
        _append_new(part, partials, ["hour", "plate", "epoch", "day"], "day")
        _append_new(dropped, late, ["dt", "epoch"], None)
        loaded = df.agg(F.max("load_ts")).first()[0]
        df.unpersist()
        if loaded is not None:
            emit_closed_hours(spark, out_root, F.lit(loaded).cast("date"))

    _run(deduped, batch, checkpoint, "hourly_counts")


def emit_closed_hours(spark: SparkSession, out_root: str, loaded_day=None) -> None:
    """Append the final counts of the days not emitted yet whose date plus the
    lateness limit is before ``loaded_day`` (all of them when it is None).

    A day closes as a whole, and no row can reach a closed day while files
    arrive in load-day order, so the emitted days are those up to the last one
    in the output.  Partials and output are partitioned by day: each call reads
    only the days it closes."""
    partials, hours = f"{out_root}/partials", f"{out_root}/hours"
    if not exists(spark, partials):
        return
    p = spark.read.schema(PARTIALS_SCHEMA).parquet(partials)
    if loaded_day is not None:
        p = p.filter(F.date_add(F.col("day"), MAX_LATE_DAYS) < loaded_day)
    if exists(spark, hours):
        last = spark.read.schema(HOURS_SCHEMA).parquet(hours).agg(F.max("day")).first()[0]
        if last is not None:
            p = p.filter(F.col("day") > F.lit(last))
    final = p.groupBy("day", "hour").agg(F.sum("n").alias("reports"), F.count_distinct("plate").alias("vehicles"))
    final.write.mode("append").partitionBy("day").parquet(hours)


def read_hours(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(HOURS_SCHEMA).parquet(f"{out_root}/hours").select("hour", "reports", "vehicles")


# Request log ---------------------------------------------------------------------------------

LOG_COLUMNS = REQUEST_FIELDS + ["first_at"]


def request_log_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    log: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    def batch(df: DataFrame, epoch: int) -> None:
        first = dedup_requests(df).select(*LOG_COLUMNS)
        if exists(spark, log):
            first = first.join(spark.read.schema(first.schema).parquet(log).select("msg_key"), "msg_key", "left_anti")
        first.write.mode("append").parquet(log)

    _run(_source(spark, landing, schema, files_per_batch), batch, checkpoint, "request_log")
