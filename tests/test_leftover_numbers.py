"""Numbers that masking has left; all values are made up for the test."""

import re

from tablewright.plans import person

from .helpers import data_dir


def _expected(rows):
    out = []
    for r in rows:
        for field in person.RECORD_COLUMNS[1:]:
            value = "".join(str(ord(c) - 0xFF10) if 0xFF10 <= ord(c) <= 0xFF19 else c for c in r[field] or "")
            value = re.sub("(?<=[0-9])-(?=[0-9])", "", value)
            runs = [m.group() for m in re.finditer("[0-9]+", value)]
            ends = [value[m.end() : m.end() + 1] for m in re.finditer("[0-9]+", value)]
            phones = sum(
                not (len(n) == 17 and e in ("x", "X")) and n[-11:-9] in {f"1{k}" for k in range(3, 10)} and n[:-11] in ("", "86")
                for n, e in zip(runs, ends)
            )
            cards = sum(len(n) in (15, 18) or (len(n) == 17 and e in ("x", "X")) for n, e in zip(runs, ends))
            out += [(r["id"], field, k, n) for k, n in (("phone", phones), ("id_card", cards)) if n]
    return sorted(out, key=str)


def test_numbers_inside_values(spark):
    notes = {
        "1": "call 138-0000-0001 or ８６13900000002",
        "2": "11010119900307123x and 110101900307123",
        "3": "1380000000 23800000001 1101011990030712345",
        "4": "--13800000001--",
        "5": None,
        "6": "",
    }
    rows = [tuple({"id": k, "note": note}.get(c) for c in person.RECORD_COLUMNS) for k, note in notes.items()]
    records = spark.createDataFrame(rows + rows[:1], ", ".join(f"{c} string" for c in person.RECORD_COLUMNS))
    got = sorted((tuple(r) for r in person.leftover_numbers(records).collect()), key=str)
    assert got == [("1", "note", "phone", 2)] * 2 + [("2", "note", "id_card", 2), ("4", "note", "phone", 1)]
    assert got == _expected([r.asDict() for r in records.collect()])


def test_whole_register(spark):
    d = data_dir("sf0.001")
    rows = [r.asDict() for r in person.clean_person_register_job(spark, d).collect()]
    got = sorted((tuple(r) for r in person.leftover_personal_data_job(spark, d).collect()), key=str)
    assert got and got == _expected(rows)
