"""Delimited text: literal splitting, padding, round trips and write guards."""

import os

import pytest

from tablewright.sources.delimited import field_counts, read_delimited, split_records, write_delimited

NAMES = ["a", "b", "c"]


@pytest.mark.parametrize("delim", [",", "|", "\t", "\u0001", ";", "||"])
def test_round_trip_keeps_ragged_rows(spark, tmp_path, delim):
    lines = [
        f"x{delim}y{delim}z",
        f"x{delim}{delim}",
        "only",
        "",
        f"1{delim}2{delim}3{delim}4{delim}5",
        f"\\N{delim} pad {delim}",
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    recs = split_records(df, delim, NAMES)
    out = str(tmp_path / f"out{ord(delim[0])}")
    write_delimited(recs, out, delim, NAMES, "extra")
    back = read_delimited(spark, out, delim, NAMES)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, recs.collect()), key=str)


def test_split_is_literal_and_pads(spark):
    df = spark.createDataFrame([("a|b",), ("",), ("a,b,c,d,e",)], "line string")
    rows = split_records(df, ",", NAMES, with_width=True).collect()
    assert rows[0]["a"] == "a|b" and rows[0]["b"] is None and rows[0]["n_fields"] == 1
    assert rows[1]["a"] == "" and rows[1]["n_fields"] == 1
    assert rows[2]["extra"] == "d,e" and rows[2]["n_fields"] == 5


def test_field_counts(spark):
    df = spark.createDataFrame([("a,b",), ("",), ("a,,,",)], "line string")
    r = field_counts(df, ",").first()
    assert (r["max_fields"], r["min_fields"], r["lines"]) == (4, 1, 3)


def test_write_refuses_delimiter_in_values(spark, tmp_path):
    df = spark.createDataFrame([("a,b", "c", None)], "a string, b string, c string")
    out = str(tmp_path / "bad")
    with pytest.raises(ValueError):
        write_delimited(df, out, ",", NAMES, extra=None)
    assert not os.path.exists(out)


def test_write_refuses_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([("a", "line\nbreak", "c")], "a string, b string, c string")
    with pytest.raises(ValueError):
        write_delimited(df, str(tmp_path / "bad2"), ",", NAMES, extra=None)


def test_write_refuses_overlapping_target(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.createDataFrame([("a,b,c",)], "value string").write.text(src)
    recs = read_delimited(spark, src, ",", NAMES)
    with pytest.raises(ValueError):
        write_delimited(recs, src, ",", NAMES)
    assert read_delimited(spark, src, ",", NAMES).count() == 1


def test_sorted_single_file(spark, tmp_path):
    df = spark.createDataFrame([(v,) for v in ["b", "10", "2", "a"]], "a string").repartition(3)
    out = str(tmp_path / "sorted")
    write_delimited(df, out, ",", ["a"], extra=None, sort=True, single_file=True)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["10", "2", "a", "b"]
