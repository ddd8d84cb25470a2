"""Streams over small landing folders, stopped and restarted in the middle.

The position rows are invented for the test.
"""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.plans import gps
from tablewright.streaming import jobs

SCHEMA = (
    "vehicleno string, vehiclecolor decimal(12,2), lon string, lat string, speed decimal(12,2), "
    "recordspeed decimal(12,2), mile decimal(12,2), recevicetime string, heigh decimal(12,2), "
    "direction decimal(12,2), state decimal(12,2), alarm decimal(12,2), mmlon decimal(12,2), dt string"
)


def _row(plate, t, dt_, speed=50, lon="120.100000", mile=100):
    d = Decimal
    return (plate, d(1), lon, "30.000000", d(speed), d(speed), d(mile), t, d(0), d(0), d(0), d(0), None, dt_)


DAY1 = [
    _row("A1", "2016-08-01 10:00:00", "20160801"),
    _row("A1", "2016-08-01 10:00:00", "20160801"),
    _row("A1 ", "2016-08-01 11:00:00", "20160801", speed=999),
    _row("B2", "20160801120000", "20160801", lon=""),
]
DAY2 = [
    _row("A1", "2016-08-01 10:00:00", "20160801"),
    _row("A1", "2016-08-02 09:00:00", "20160802", mile=150),
    _row("B2", "2016/8/2 7:00:00", "20160802"),
    _row("A1", "2016-07-20 09:00:00", "20160802"),
]


def _land(spark, landing, rows, name, mtime):
    out = os.path.join(landing, name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(out)
    for f in os.listdir(out):
        os.utime(os.path.join(out, f), (mtime, mtime))


def _two_runs(spark, tmp_path, run):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    _land(spark, landing, DAY1, "d1", 1_600_000_000)
    run(landing, ckpt)
    _land(spark, landing, DAY2, "d2", 1_600_000_100)
    run(landing, ckpt)
    run(landing, ckpt)


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_clean_stream_equals_batch_cleaning(spark, tmp_path):
    target, rejects = str(tmp_path / "cleaned"), str(tmp_path / "rejects")
    _two_runs(spark, tmp_path, lambda l, c: jobs.clean_gps_stream(spark, l, _schema(spark), target, rejects, c))
    got = gps.read_partitioned(spark, target, _schema(spark)).collect()
    batch = gps.clean_frames(spark.createDataFrame(DAY1 + DAY2, SCHEMA))["cleaned"].collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, batch), key=str)
    assert spark.read.parquet(rejects).select("reason").collect()[0]["reason"] == "above"


def test_latest_position_upsert(spark, tmp_path):
    root = str(tmp_path / "latest")
    _two_runs(spark, tmp_path, lambda l, c: jobs.latest_position_stream(spark, l, _schema(spark), root, c))
    got = {r["plate"]: r["event_time"] for r in jobs.current_latest(spark, root).collect()}
    assert got == {"A1": dt.datetime(2016, 8, 2, 9), "B2": dt.datetime(2016, 8, 2, 7)}


def test_hourly_counts_drop_late_rows(spark, tmp_path):
    out = str(tmp_path / "counts")
    _two_runs(spark, tmp_path, lambda l, c: jobs.hourly_vehicle_counts_stream(spark, l, _schema(spark), out, c))
    jobs.emit_closed_hours(spark, out)
    got = {r["hour"]: (r["reports"], r["vehicles"]) for r in jobs.read_hours(spark, out).collect()}
    assert got[dt.datetime(2016, 8, 1, 10)] == (1, 1)
    assert dt.datetime(2016, 7, 20, 9) not in got
    late = spark.read.parquet(os.path.join(out, "late_rows")).agg(F.sum("dropped")).first()[0]
    assert late == 1
