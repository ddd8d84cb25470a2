"""Cleaning rules and chains on small hand-made tables.

The ``people`` rows are invented for the test: seven string columns, and r2
is r1 plus a trailing space.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators import rules as R
from tablewright.operators.chain import run_chain

COLS = ["id", "name", "age", "phone", "id_card", "joined", "note"]
PEOPLE = [
    "1,ann,30,13812345678,110101199003071234,2016-08-09,ok",
    "1,ann,30,13812345678,110101199003071234,2016-08-09,ok ",
    "2,,18,12812345678,11010119900307123X,2016-8-9,spam",
    "3,NULL,60,19912345678,110101199013071234,2016-02-30,spammer",
    "4,null,61,15000000000,110101199002311234,09/08/2016,call 15000000000",
    "5,spam,abc,1381234567,110101900307123,2016-08-09 junk,no spam here",
    "6,bob,17,,010101199003071234,2016/08/09,",
]


@pytest.fixture(scope="module")
def people(spark):
    rows = [tuple(line.split(",")) for line in PEOPLE]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS))


def _one(df, rule):
    res = run_chain(df, [rule], COLS)
    rows = sorted(res.output.collect(), key=lambda r: (r["id"], r["note"] or ""))
    counter = res.report().collect()[0]["counter"]
    return rows, counter, res


def test_dedup_rows_merges_trailing_blank(people):
    rows, counter, _ = _one(people, R.dedup_rows())
    assert len(rows) == 6 and counter == 1
    assert [r["id"] for r in rows].count("1") == 1


def test_drop_missing_keeps_lower_case_null(people):
    rows, counter, _ = _one(people, R.drop_missing("name"))
    assert counter == 2
    assert {r["id"] for r in rows} == {"1", "4", "5", "6"}
    assert sum(r["id"] == "1" for r in rows) == 2  # repeats kept


def test_fill_missing_fills_all_tokens(people):
    rows, counter, _ = _one(people, R.fill_missing("name", "unknown"))
    assert counter == 3
    assert {r["id"] for r in rows if r["name"] == "unknown"} == {"2", "3", "4"}


def test_filter_range_counts_non_integers(people):
    rows, counter, res = _one(people, R.filter_range("age", 18, 60))
    assert counter == 5
    assert sorted(r["id"] for r in rows) == ["1", "2", "3"]
    rejects = {r["id"]: r["reason"] for r in res.rejects[1].collect()}
    assert rejects == {"4": "above", "5": "not_numeric", "6": "below"}


def test_drop_sensitive_whole_field_only(people):
    rows, counter, _ = _one(people, R.drop_sensitive("spam"))
    assert counter == 2
    assert {r["id"] for r in rows} == {"1", "3", "4", "6"}


def test_replace_sensitive_rewrites_hit_rows_only(people):
    rows, counter, _ = _one(people, R.replace_sensitive("spam", "#"))
    by_id = {r["id"]: r for r in rows}
    assert counter == 2
    assert by_id["2"]["note"] == "#"
    assert by_id["5"]["name"] == "#" and by_id["5"]["note"] == "no # here"
    assert by_id["3"]["note"] == "spammer"


def test_mask_id_card_row_wide(people):
    rows, counter, _ = _one(people, R.mask_id_card("id_card"))
    assert counter == 4
    assert {r["id"] for r in rows if r["id_card"] == "*"} == {"1", "2", "4"}


def test_mask_phone_masks_quotes(people):
    rows, counter, _ = _one(people, R.mask_phone("phone"))
    by_id = {r["id"]: r for r in rows if r["id"] == "4"}
    assert counter == 3
    assert by_id["4"]["phone"] == "*" and by_id["4"]["note"] == "call *"


def test_reformat_date_is_lenient(people):
    rows, counter, _ = _one(people, R.reformat_date("joined", "yyyy-MM-dd", "yyyy/MM/dd"))
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], r["joined"])
    assert counter == 5
    assert by_id["2"] == "2016/08/09" and by_id["5"] == "2016/08/09"
    assert by_id["3"] == "2016/03/01"
    assert by_id["4"] == "09/08/2016" and by_id["6"] == "2016/08/09"


@pytest.mark.parametrize("persist", [False, True])
def test_chain_report_matches_steps(people, persist):
    chain = [
        R.dedup_rows(),
        R.drop_sensitive("spam"),
        R.fill_missing("name", "unknown"),
        R.filter_range("age", 18, 60),
        R.mask_phone("phone"),
    ]
    res = run_chain(people, chain, COLS, persist=persist)
    report = [(r["rows_in"], r["rows_out"], r["counter"]) for r in res.report().orderBy("step").collect()]
    assert report == [(7, 6, 1), (6, 4, 2), (4, 4, 2), (4, 2, 2), (2, 2, 1)]
    rejects = {r["id"]: r["reason"] for r in res.rejects[4].collect()}
    assert rejects == {"4": "above", "6": "below"}
    out = {r["id"]: r for r in res.output.collect()}
    assert set(out) == {"1", "3"}
    assert out["1"]["phone"] == "*" and out["3"]["name"] == "unknown"


@pytest.mark.parametrize("persist", [False, True])
def test_chain_equals_steps_one_by_one(people, persist):
    chain = [R.fill_missing("name", "x"), R.dedup_rows(), R.mask_phone("phone"), R.filter_range("age", 0, 100)]
    whole = run_chain(people, chain, COLS, persist=persist).output
    step = people
    for rule in chain:
        step = run_chain(step, [rule], COLS).output
    assert sorted(whole.collect()) == sorted(step.collect())


def test_idempotent_rules(people):
    for rule in (R.dedup_rows(), R.fill_missing("name", "unknown"), R.drop_sensitive("spam")):
        once = run_chain(people, [rule], COLS).output
        twice = run_chain(once, [rule], COLS)
        assert sorted(once.collect()) == sorted(twice.output.collect())
        assert twice.report().collect()[0]["counter"] == 0


def test_range_split_is_exact(people):
    res = run_chain(people, [R.filter_range("age", 18, 60)], COLS)
    kept = {tuple(r) for r in res.output.collect()}
    rejected = {tuple(r)[:-1] for r in res.rejects[1].collect()}
    everything = {tuple(r) for r in run_chain(people, [R.dedup_rows()], COLS).output.collect()}
    assert kept.isdisjoint(rejected) and kept | rejected == everything


@pytest.mark.parametrize("persist", [False, True])
def test_empty_input_reports_zeros(spark, persist):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in COLS))
    res = run_chain(empty, [R.dedup_rows(), R.mask_phone("phone")], COLS, persist=persist)
    assert [(r["rows_in"], r["rows_out"], r["counter"]) for r in res.report().collect()] == [(0, 0, 0), (0, 0, 0)]


def test_unknown_column_is_an_error(people):
    with pytest.raises(ValueError):
        run_chain(people, [R.drop_missing("nope")], COLS)


def test_counter_is_not_a_python_udf(people):
    res = run_chain(people, [R.mask_phone("phone"), R.reformat_date("joined", "yyyy-MM-dd", "yyyy/MM/dd")], COLS)
    plan = res.output.withColumn("n", res.counter(1))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_masked_row_keeps_null_fields(spark):
    df = spark.createDataFrame([("13812345678", None, "x 13812345678")], "phone string, a string, b string")
    out = run_chain(df, [R.mask_phone("phone")]).output.collect()[0]
    assert out["phone"] == "*" and out["a"] is None and out["b"] == "x *"
    assert df.select(F.lit(1)).count() == 1


@pytest.mark.parametrize(
    "spec",
    [
        {"all_rule": ["5"]},
        {"all_rule": ["31"]},
        {"all_rule": ["32"], "sensitive_content": "x"},
        {"fields_rule": [{"rule": "11", "index": 99}]},
        {"fields_rule": [{"rule": "42", "index": 1, "start_reasonable": "9", "end_reasonable": "1"}]},
        {"fields_rule": [{"rule": "42", "index": 1, "start_reasonable": "a", "end_reasonable": "1"}]},
        {"fields_rule": [{"rule": "2", "index": 1, "old_format": "YYYY-mm-dd", "new_format": "yyyy"}]},
        {"fields_rule": [{"rule": "12", "index": 1}]},
        {"fields_rule": [{"rule": "41", "index": 1}]},
        {},
    ],
)
def test_invalid_specs_fail_before_reading(spec):
    from tablewright.plans.person import rules_from_spec

    with pytest.raises(ValueError):
        rules_from_spec(spec, COLS)


def test_repeated_field_rules_apply_in_order(people):
    from tablewright.plans.person import rules_from_spec

    spec = {"fields_rule": [
        {"rule": "12", "index": 1, "fill_content": "x"},
        {"rule": "11", "index": 1},
        {"rule": "12", "index": 1, "fill_content": "y"},
    ]}
    res = run_chain(people, rules_from_spec(spec, COLS), COLS)
    report = [(r["rule"], r["counter"]) for r in res.report().orderBy("step").collect()]
    assert report == [("12", 3), ("11", 0), ("12", 0)]
    assert {r["name"] for r in res.output.collect()} == {"ann", "x", "spam", "bob"}


def test_chain_without_dedup_in_job_mode(people):
    chain = [R.fill_missing("name", "x"), R.drop_missing("age"), R.mask_phone("phone")]
    a = run_chain(people, chain, COLS)
    b = run_chain(people, chain, COLS, persist=True)
    assert sorted(a.output.collect()) == sorted(b.output.collect())
    assert a.report().orderBy("step").collect() == b.report().orderBy("step").collect()


def test_typed_table_keeps_numeric_columns(spark):
    from decimal import Decimal

    rows = [
        (1, "13812345678", "call 13812345678", Decimal("2.00"), "2016-1-5 "),
        (1, "13812345678", "call 13812345678", Decimal("2.00"), "2016-1-5"),
        (2, "123", None, None, "bad"),
    ]
    df = spark.createDataFrame(rows, "k bigint, phone string, note string, c decimal(12,2), d string")
    chain = [R.dedup_rows(), R.mask_phone("phone"), R.reformat_date("d", "yyyy-MM-dd", "yyyy/MM/dd")]
    res = run_chain(df, chain, persist=True)
    out = sorted(res.output.collect())
    assert res.output.schema["k"].dataType.simpleString() == "bigint"
    assert res.output.schema["c"].dataType.simpleString() == "decimal(12,2)"
    assert [tuple(r) for r in out] == [(1, "*", "call *", Decimal("2.00"), "2016/01/05"), (2, "123", None, None, "bad")]
    assert [r["counter"] for r in res.report().orderBy("step").collect()] == [1, 1, 1]


def test_reformat_with_day_first_pattern(spark):
    df = spark.createDataFrame([("09/08/2016",), ("2016-08-09",), ("31/02/2016",), ("",), (None,)], "d string")
    res = run_chain(df, [R.reformat_date("d", "dd/MM/yyyy", "yyyy-MM-dd")])
    assert [r["d"] for r in res.output.collect()] == ["2016-08-09", "2016-08-09", "2016-03-02", "", None]
    assert res.report().first()["counter"] == 2


# Typed tables -------------------------------------------------------------------------

TYPED = "phone bigint, id_card decimal(18,0), n int, price decimal(12,2), day date, note string"


@pytest.fixture(scope="module")
def typed(spark):
    """Made-up rows with numbers and dates in columns of their own types."""
    return spark.createDataFrame(
        [
            (13800000001, Decimal("110101198601011234"), 5, Decimal("30.00"), dt.date(2016, 8, 9), "call 13800000001"),
            (12, None, None, Decimal("30.50"), None, ""),
            (None, Decimal(7), 70, None, dt.date(2016, 12, 31), None),
        ],
        TYPED,
    )


def run_typed(df, rule):
    res = run_chain(df, [rule])
    return res.output.withColumn("_c", res.counter(1))


def test_masks_hide_number_columns(typed):
    out = run_typed(typed, R.mask_phone("phone"))
    assert {(r["phone"], r["note"], r["_c"]) for r in out.collect()} == {
        ("*", "call *", 1), ("12", "", 1), (None, None, 1),
    }
    assert {r["id_card"] for r in run_typed(typed, R.mask_id_card("id_card")).collect()} == {"*", None, "7"}
    priced = typed.select(F.col("phone").cast("decimal(20,2)"), F.col("phone").cast("double").alias("d"))
    assert {r["phone"] for r in run_typed(priced, R.mask_phone("phone")).collect()} == {"*", "12", None}
    assert {r["d"] for r in run_typed(priced, R.mask_phone("d")).collect()} == {"*", "12", None}


def test_missing_values_of_number_and_date_columns(typed):
    for column, left in [("n", 2), ("price", 2), ("day", 2), ("note", 1)]:
        out = run_typed(typed, R.drop_missing(column)).collect()
        assert len(out) == left and {r["_c"] for r in out} == {3 - left}
    filled = run_typed(typed, R.fill_missing("n", "0"))
    assert dict(filled.dtypes)["n"] == "int" and {r["n"] for r in filled.collect()} == {5, 0, 70}
    assert {r["n"] for r in run_typed(typed, R.fill_missing("n", "none")).collect()} == {"5", "none", "70"}
    assert {r["day"] for r in run_typed(typed, R.fill_missing("day", "never")).collect()} == {
        "2016-08-09", "never", "2016-12-31",
    }


def test_ranges_compare_number_columns_as_numbers(typed):
    res = run_chain(typed, [R.filter_range("price", 18, 30)])
    assert [r["price"] for r in res.output.collect()] == [Decimal("30.00")]
    assert {r["reason"] for r in res.rejects[1].collect()} == {"above", "not_numeric"}


def test_date_columns_are_reformatted(typed):
    out = run_typed(typed, R.reformat_date("day", "yyyy-MM-dd", "dd.MM.yyyy"))
    assert {r["day"] for r in out.collect()} == {"09.08.2016", None, "31.12.2016"}
