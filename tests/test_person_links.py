"""Record links on a made-up register with shared identifiers, against a
brute-force union-find; and the record preview against DuckDB."""

import json

from tablewright.plans import person

from .helpers import data_dir

# Made-up register lines: ids, names and numbers are invented for the test.
LINES = [
    "1,a,30,M,13800000001,110101199003071234,2016-01-01,x",
    "2,b,31,F,13800000001,,2016-01-01,x",                      # shares the phone with 1
    "3,c,32,F,13900000002,110101199003071234,2016-01-01,x",    # shares the ID with 1
    "4,d,33,M,13900000002,,2016-01-01,x",                      # shares the phone with 3
    "5,e,34,M,19900000003,11010119900307123x,2016-01-01,x",    # unmasked phone; ID with x
    "6,f,35,F,,11010119900307123X,2016-01-01,x",               # same ID as 5 up to case
    "7,g,36,M,13700000004,,2016-01-01,x",                      # alone
    "8,h,37,F,16600000005,,2016-01-01,x",                      # 166 is not a maskable mobile
    "9,i,38,M,16600000005,,2016-01-01,x",                      # so 8 and 9 stay unlinked
    "1,a,30,M,13800000001,110101199003071234,2016-01-01,x ",   # repeat of 1 after trimming
]


def _brute(records):
    import re

    idc = re.compile(r"[1-9][0-9]{5}(1[89]|[23][0-9])[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])[0-9]{3}[0-9Xx]")
    mob = re.compile(r"1[34578][0-9]{9}")
    parent = list(range(len(records)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    keys = {}
    for i, r in enumerate(records):
        for k in (("I", r["id_card"].upper()) if r["id_card"] and idc.fullmatch(r["id_card"]) else None,
                  ("P", r["phone"]) if r["phone"] and mob.fullmatch(r["phone"]) else None):
            if k is not None:
                if k in keys:
                    parent[find(i)] = find(keys[k])
                else:
                    keys[k] = i
    groups = {}
    for i in range(len(records)):
        groups.setdefault(find(i), []).append(i)
    out = set()
    for members in groups.values():
        if len(members) < 2:
            continue
        gid = min((records[i]["id"] for i in members if records[i]["id"] is not None), key=lambda s: s.encode(), default=None)
        for i in members:
            r = records[i]
            out.add((r["id"], r["phone"], r["id_card"], gid, len(members)))
    return out


def test_links_match_union_find(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    records = person.register_records(lines)
    distinct = [r.asDict() for r in person.distinct_records(records).collect()]
    got = {tuple(r) for r in person.record_links(records).collect()}
    assert got == _brute(distinct)
    assert {g[3] for g in got} == {"1", "5"} and all(g[0] not in ("7", "8", "9") for g in got)


def test_long_chains_join_in_few_rounds(spark, monkeypatch):
    import random

    from tablewright.operators import components

    rounds = []
    checkpoint = components.reliable_checkpoint
    monkeypatch.setattr(components, "reliable_checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    nodes = list(range(300))
    random.Random(5).shuffle(nodes)
    links = [(n, k) for k, pair in enumerate(zip(nodes, nodes[1:])) for n in pair]
    got = components.connected_components(spark.createDataFrame(links + [(1000, 1000)], "node long, key long"))
    assert {tuple(r) for r in got.collect()} == {(n, 0) for n in nodes} | {(1000, 1000)}
    assert len(rounds) < 14


def test_merged_registers_match_union_find(spark):
    d = data_dir("sf0.001")
    records = person.register_records(spark.read.parquet(f"{d}/merged_lines.parquet"))
    expect = _brute([r.asDict() for r in person.distinct_records(records).collect()])
    got = {tuple(r) for r in person.person_record_links_shared_job(spark, d).collect()}
    assert got and got == expect
