"""Date patterns against hand-made values and a small reader of its own."""

import datetime as dt
import re

import pytest

from tablewright.functions.date_patterns import rewritten_date


@pytest.mark.parametrize(
    ("old", "text", "expected"),
    [
        ("yyyyMMdd", "2016-08-09", "2015-12-08 00:00:00"),  # month -0
        ("yyyyMMdd", "20160809", "2016-08-09 00:00:00"),
        ("yyyyMMdd", "201608", None),
        ("dd/MM/yyyy", "31/02/2016", "2016-03-02 00:00:00"),
        ("dd/MM/yyyy", "2016/02/31", None),
        ("ddMMyyyy", "31022016", "2016-03-02 00:00:00"),
        ("yyyy-MM-dd HH:mm:ss", "2016-12-31 23:59:61", "2017-01-01 00:00:01"),
        ("yyyy-MM-dd HH:mm:ss", "2016-12-31", None),
        ("yyyy-MM-dd HH", "2016-01-01 49h", "2016-01-03 01:00:00"),
        ("yyyy", "2016x", "2016-01-01 00:00:00"),
        ("yyyyMM", "2016-1", "2015-11-01 00:00:00"),
        ("yyyy-MM-dd", "2016-00-00", "2015-11-30 00:00:00"),
        ("yyyy-MM-dd", "９016-01-01", None),
        ("yyyy-MM-dd", "", None),
        ("yyyy-MM-dd", None, None),
        ("yyyy.MM", "2016-01", None),
        ("yyyy-MM-dd", "2016-08-" + "9" * 30, None),
    ],
)
def test_lenient_reading(spark, old, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(rewritten_date("t", old, "yyyy-MM-dd HH:mm:ss")).first()[0] == expected


def test_unknown_letters_are_refused():
    with pytest.raises(ValueError):
        rewritten_date("t", "YYYY-mm-dd", "yyyy")


def read_slowly(text, pattern):
    """One character at a time, with plain calendar arithmetic."""
    found, at, runs = {"y": 1970, "M": 1, "d": 1, "H": 0, "m": 0, "s": 0}, 0, re.findall(r"y+|M+|d+|H+|m+|s+|.", pattern)
    for k, run in enumerate(runs):
        if run[0] not in found:
            if text[at : at + 1] != run:
                return None
            at += 1
            continue
        end = at + len(run) if k + 1 < len(runs) and runs[k + 1][0] in found else len(text)
        sign = "-?" if k and runs[k - 1][0] in found else ""
        number = re.match(f"{sign}[0-9]+", text[at:end])
        if not number:
            return None
        found[run[0]], at = int(number[0]), at + number.end()
    months = found["y"] * 12 + found["M"] - 1
    return dt.datetime(months // 12, months % 12 + 1, 1) + dt.timedelta(
        days=found["d"] - 1, hours=found["H"], minutes=found["m"], seconds=found["s"]
    )


PRINTED = {"yyyyMMdd": "%Y%m%d", "dd/MM/yyyy HH:mm:ss": "%d/%m/%Y %H:%M:%S", "yyyy/MM/dd": "%Y/%m/%d"}
