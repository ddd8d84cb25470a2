"""Column profiles and master records on hand-made rows."""

from decimal import Decimal

import pytest

from tablewright.plans.column_quality import PROFILE_COLUMN_QUALITY, column_quality, profile_column_quality_job
from tablewright.plans.person import register_records
from tablewright.plans.person_master import merge_registers, person_master_table_job
from tablewright.session import run_folder

from .helpers import assert_same_rows, data_dir, duck_rows


def test_profile_by_hand(spark):
    # Made-up values; "b" and "a" tie, and the smaller one wins.
    values = ["b", "a", "b", "a", " 7", "+8", "99999999999", "", "null", "NULL", "Null", None, "é\t"]
    t = spark.createDataFrame([(v, Decimal("5.00") if v else None) for v in values], "`my.text` string, price decimal(12,2)")
    empty = spark.createDataFrame([], "x int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in column_quality({"t": t, "empty": empty}).collect()}
    assert got == {
        ("t", "my.text"): (13, 4, 7, "a", 2, 1, 11, 2, 2),
        ("t", "price"): (13, 2, 1, "5.00", 11, 4, 4, 0, 0),
        ("empty", "x"): (0, 0, 0, None, 0, None, None, 0, 0),
    }


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profile_matches_reference(spark, sf):
    d = data_dir(sf)
    assert_same_rows(profile_column_quality_job(spark, d).collect(), duck_rows(PROFILE_COLUMN_QUALITY, d), sf)


# Made-up registers: two people, one of them with a placeholder phone, and
# records without a valid ID number.
LINES = [
    "1,Ann,30,F,13800000001,11010119860101123x,2016-02-30,",
    "2,Ann,31,F,13800000002,11010119860101123X,2016/03/01,new",
    "3,Anne,31,null,13800000002,11010119860101123X,\\N,old",
    "3,Anne,31,null,13800000002,11010119860101123X,\\N,old ",
    "4,Bo,,M,12345,110101198601011234,31/01/2016,",
    "5,Bo,,M,,110101198613011234,2016-01-01,",
    "6,Cy", "",
]


def test_each_field_is_chosen_alone(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    merged = merge_registers(register_records(lines), run_folder(spark, "master"))
    assert {tuple(r) for r in merged.persons.collect()} == {
        ("11010119860101123X", "Ann", "F", "13800000002", "2016/03/01", "new", 3, 2),
        ("110101198601011234", "Bo", "M", None, "31/01/2016", None, 1, 0),
    }
    assert sorted(r["id"] for r in merged.unidentified.collect()) == ["", "5", "6"]


def test_master_covers_every_valid_id(spark):
    d = data_dir("odd")
    master = person_master_table_job(spark, d)
    ids = duck_rows(
        "SELECT DISTINCT upper(string_split(line, ',')[6]) FROM merged_lines WHERE regexp_full_match("
        "string_split(line, ',')[6], '[1-9][0-9]{5}(1[89]|[23][0-9])[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])[0-9]{3}[0-9Xx]')", d,
    )
    assert sorted(r["id_card"] for r in master.collect()) == sorted(i for i, in ids)
