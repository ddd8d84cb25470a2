"""The position cleaning job: reruns of a day and equal rows after retiming."""

from decimal import Decimal

from tablewright.functions.geo import position_status, usable_position
from tablewright.plans import gps

SCHEMA = (
    "vehicleno string, vehiclecolor decimal(12,2), lon string, lat string, speed decimal(12,2), "
    "recordspeed decimal(12,2), mile decimal(12,2), recevicetime string, heigh decimal(12,2), "
    "direction decimal(12,2), state decimal(12,2), alarm decimal(12,2), mmlon decimal(12,2), dt string"
)


def _report(plate, speed, time, day):
    number = Decimal(1)
    return (plate, number, "120.100000", "30.200000", Decimal(speed), number, number, time, number, number, number, number, None, day)


def _run(spark, rows, out):
    raw = spark.createDataFrame(rows, SCHEMA)
    paths = gps.clean_gps_job(raw, out)
    cleaned = gps.read_partitioned(spark, paths["cleaned"], raw.schema).select("vehicleno", "recevicetime", "dt")
    schema = gps.clean_frames(raw)["rejects"].schema
    rejects = gps.read_partitioned(spark, paths["rejects"], schema).select("vehicleno", "reason", "dt")
    return sorted(map(tuple, cleaned.collect())), sorted((a, b, str(c)) for a, b, c in rejects.collect())


def test_rerun_replaces_every_day_of_its_input(spark, tmp_path):
    out = str(tmp_path / "gps")
    first = [
        _report("A1", 50, "2016-08-01 10:00:00", "20160801"),
        _report("A1", 300, "2016-08-01 11:00:00", "20160801"),
        _report("B2", 60, "2016-08-02 10:00:00", "20160802"),
        _report("C3", 70, "2016-08-03 10:00:00", "20160803"),
        _report("C3", -5, "2016-08-03 11:00:00", "20160803"),
    ]
    cleaned, rejects = _run(spark, first, out)
    assert [c[0] for c in cleaned] == ["A1", "B2", "C3"]
    assert rejects == [("A1", "above", "20160801"), ("C3", "below", "20160803")]

    # Day 1 now has no rejects and day 2 nothing but rejects; day 3 is not run.
    again = [_report("A1", 55, "2016-08-01 10:00:00", "20160801"), _report("B2", 500, "2016-08-02 10:00:00", "20160802")]
    cleaned, rejects = _run(spark, again, out)
    assert [c[0] for c in cleaned] == ["A1", "C3"]
    assert rejects == [("B2", "above", "20160802"), ("C3", "below", "20160803")]


def test_rows_that_retiming_makes_equal_are_kept_once(spark, tmp_path):
    rows = [_report("A1", 50, t, "20160801") for t in ("2016-08-01 10:00:00", "20160801100000", "2016/8/1 10:00:00")]
    cleaned, _ = _run(spark, rows, str(tmp_path / "gps"))
    assert cleaned == [("A1", "2016-08-01 10:00:00", "20160801")]
    report = gps.clean_report(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(r["rows_in"], r["rows_out"], r["touched"]) for r in report] == [(3, 3, 0)] * 4 + [(3, 1, 3)]


def test_both_deduplications_share_one_shuffle(spark):
    rows = [_report("A1", 50, t, "20160801") for t in ("2016-08-01 10:00:00", "20160801100000")]
    for name in ("cleaned", "rejects"):
        frame = gps.clean_frames(spark.createDataFrame(rows, SCHEMA))[name]
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1, name


def test_lost_vehicles_and_repeats(spark):
    rows = [_report("A1", 50, f"2016-08-0{d} 10:00:00", "20160809") for d in (1, 2, 4, 4)]
    got = gps.vehicles_lost_next_day(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [str(r["day"]) for r in got] == ["2016-08-02"]
    exchanged = gps.vehicles_lost_next_day(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().toString()
    assert "heigh" not in exchanged


def test_usable_positions_are_those_with_status_ok(spark):
    texts = [None, "", " ", "x", "0", "-80", "2.99", "3", " 54.0 ", "54.0001", "73", "136", "136.0001", "NaN", "1e2"]
    rows = spark.createDataFrame([(a, b) for a in texts for b in texts], "lon string, lat string")
    found = rows.select("lon", "lat", usable_position("lon", "lat").alias("usable"), position_status("lon", "lat").alias("status")).collect()
    assert all(r["usable"] == (r["status"] == "ok") for r in found)
    assert {(r["lon"], r["lat"]) for r in found if r["usable"]} == {(a, b) for a in ("73", "136") for b in ("3", " 54.0 ")}
