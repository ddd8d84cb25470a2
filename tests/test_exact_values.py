"""Values that earlier limits on digits or ranges would have changed."""

import datetime as dt

import pytest

from tablewright.functions.geo import grid_cell
from tablewright.functions.times import device_time, lenient_date
from tablewright.operators import rules as R
from tablewright.plans import gps
from tablewright.plans.person import birth_consistency, clean_records, register_records


@pytest.mark.parametrize(
    ("pattern", "text", "expected"),
    [
        ("yyyy-MM-dd", "2016-02-30 junk", dt.date(2016, 3, 1)),
        ("yyyy-MM-dd", "2016-13-00", dt.date(2016, 12, 31)),
        ("yyyy-MM-dd", "2016-08-12345", dt.date(2016, 8, 1) + dt.timedelta(12344)),
        ("yyyy-MM-dd", "2016/08/09", None),
        ("yyyy/MM/dd", "2016/8/9", dt.date(2016, 8, 9)),
        ("yyyyMMdd", "20160230", dt.date(2016, 3, 1)),
        ("dd/MM/yyyy", "31/02/2016", dt.date(2016, 3, 2)),
        ("ddMMyyyy", "09082016", dt.date(2016, 8, 9)),
    ],
)
def test_lenient_dates(spark, pattern, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(lenient_date("t", pattern).alias("d")).first()
    assert row["d"] == expected


def test_seconds_must_exist(spark):
    df = spark.createDataFrame([("2016-08-09 10:00:60",), ("2016-08-09 10:00:59",)], "t string")
    assert [r[0] for r in df.select(device_time("t")).collect()] == [None, dt.datetime(2016, 8, 9, 10, 0, 59)]


def test_grid_cell_of_many_decimals(spark):
    df = spark.createDataFrame([("120.0099999999999",), ("120.01",), ("7",)], "t string")
    assert [r[0] for r in df.select(grid_cell("t")).collect()] == [12000, 12001, 700]


def test_extreme_age_is_compared(spark):
    line = "1,a,-2147483648,M,,11010119800101123X,,"
    records = register_records(spark.createDataFrame([(line,)], "line string"))
    assert birth_consistency(records).count() == 1


@pytest.mark.parametrize("inside", ["", "/cleaned", "/.."])
def test_cleaning_never_writes_over_its_source(spark, tmp_path, inside):
    source = f"{tmp_path}/area/register"
    spark.createDataFrame([("1,a,30",), ("2,b,99",)], "value string").write.text(source)
    records = register_records(spark.read.text(source).withColumnRenamed("value", "line"))
    with pytest.raises(ValueError, match="overlaps"):
        clean_records(records, [R.filter_range("age", 18, 60)], source + inside)
    assert spark.read.text(source).count() == 2


def test_impossible_moves_take_the_closest_positions(spark):
    # Made-up reports: one degree of latitude is 111.19 km.
    rows = [
        ("A", "120.0", "30.0", "2016-08-01 10:00:00"),
        ("A", "120.0", "31.0", "20160801100000"),
        ("A", "120.0", "32.0", "2016-08-01 10:20:00"),  # 111 km from the closer one
        ("A", "0", "0", "2016-08-01 10:25:00"),  # no position, so no step
        ("A", "120.0", "32.1", "2016-08-01 10:30:00"),
        ("B", "120.0", "40.0", "2016-08-01 10:00:00"),
    ]
    raw = spark.createDataFrame(rows * 2, "vehicleno string, lon string, lat string, recevicetime string")
    (got,) = gps.impossible_moves(raw).collect()
    assert (got["plate"], got["from_time"].minute, got["to_time"].minute) == ("A", 0, 20)
    assert abs(got["distance_km"] - 111.19) < 0.01
    assert abs(got["speed_kmh"] - 333.58) < 0.01
