"""Snapshots refreshed by partition, and tables copied in key ranges, on small
rows made up for the test."""

import os
import random

import pytest

from tablewright.plans.database_copy import copy_database
from tablewright.plans.snapshots import refresh_snapshot
from tablewright.session import run_folder
from tablewright.sources.key_ranges import key_ranges

REPORTS = "plate string, speed int, note string, day string"


def test_only_changed_partitions_are_written(spark, tmp_path):
    rows = [("a", 1, "x", "1"), ("a", 1, "x", "1"), ("b", None, "1", "2"), ("c", 3, None, "3"), ("d", 4, "x", "4'5")]
    spark.sql(f"CREATE DATABASE refreshed LOCATION 'file://{tmp_path}/db'")
    spark.createDataFrame(rows, REPORTS).coalesce(1).write.partitionBy("day").saveAsTable("refreshed.reports")

    def files():
        return {
            os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(tmp_path / "db" / "reports") for name in names if name.endswith(".parquet")
        }

    before = files()
    # Day 1 lists its equal rows once more, in day 2 a value changed its column.
    now = [*rows[:2], rows[0], ("b", 1, None, "2"), rows[3], ("e", 5, "new", "5")]
    source = spark.createDataFrame(now[::-1], REPORTS)
    changes = refresh_snapshot(source, "refreshed.reports", "day")
    assert {tuple(r) for r in changes.collect()} == {
        ("1", "replaced", 2, 3), ("2", "replaced", 1, 1), ("3", "unchanged", 1, 1), ("4'5", "removed", 1, 0), ("5", "added", 0, 1),
    }
    assert sorted(map(tuple, spark.table("refreshed.reports").collect()), key=str) == sorted(now, key=str)
    after = files()
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "day=3" in f}
    again = refresh_snapshot(source, "refreshed.reports", "day")
    assert {r["action"] for r in again.collect()} == {"unchanged"} and files() == after


def test_a_partition_is_never_null(spark, tmp_path):
    spark.sql(f"CREATE DATABASE unnamed LOCATION 'file://{tmp_path}/db'")
    spark.createDataFrame([("a", 1, "x", "1")], REPORTS).write.partitionBy("day").saveAsTable("unnamed.reports")
    with pytest.raises(ValueError):
        refresh_snapshot(spark.createDataFrame([("a", 1, "x", None)], REPORTS), "unnamed.reports", "day")


LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize(("low", "high"), [(LOWEST, HIGHEST), (-3, 4), (7, 7), (0, 1000), (HIGHEST - 150, HIGHEST)])
def test_ranges_cover_all_keys_once(low, high):
    ranges = key_ranges(low, high, 100)
    assert ranges[0].low == low and ranges[-1].high == high and len(ranges) <= 100
    assert all(a.high + 1 == b.low for a, b in zip(ranges, ranges[1:]))
    width = -(-(high - low + 1) // 100)
    assert all(r.number == 1 + (r.low - low) // width for r in ranges)


def test_whole_database(spark):
    rng = random.Random(1)
    keys = {"big": [LOWEST, HIGHEST, None, None, 0, 0, -1] + [rng.randint(LOWEST, HIGHEST) for _ in range(200)],
            "small": [1, None, 5], "keyless": [None, None], "huge": [1], "unlisted": [2], "": [3, 900]}
    rows = [(k, "s", name, key) for k, (name, key) in enumerate((n, v) for n, values in keys.items() for v in values)]
    root = run_folder(spark, "database")
    df = spark.createDataFrame(rows, "row_id long, table_schema string, table_name string, int_key long")
    df.sort("table_schema", "table_name", "int_key").write.parquet(f"{root}/source")
    sizes = [("s", "big", 10**9), ("s", "small", 5), ("s", "keyless", 10**9), ("s", "huge", 2**31 + 1), ("t", "unlisted", 5), ("s", "", 10**8)]
    sizes = spark.createDataFrame(sizes, "table_schema string, table_name string, data_length long")
    copied = copy_database(spark, f"{root}/source", sizes, f"{root}/copy")
    width = 2**64 // 100 + 1
    ranges = {r["row_id"]: r["range_no"] for r in copied.collect()}
    assert ranges == {
        k: 1 if key is None or name == "small" else 1 + (key - LOWEST) // width if name == "big" else 1 + (key - 3) // 9
        for k, _, name, key in rows if name not in ("huge", "unlisted")
    }
    assert copied.count() == len(ranges)
    refused = spark.read.parquet(f"{root}/copy/refused").collect()
    assert {(r["table_name"], r["reason"]) for r in refused} == {("huge", "too_large"), ("unlisted", "unknown_size")}


def test_empty_database(spark):
    root = run_folder(spark, "database")
    spark.createDataFrame([], "row_id long, table_schema string, table_name string, int_key long").write.parquet(f"{root}/source")
    sizes = spark.createDataFrame([], "table_schema string, table_name string, data_length long")
    assert copy_database(spark, f"{root}/source", sizes, f"{root}/copy").count() == 0
