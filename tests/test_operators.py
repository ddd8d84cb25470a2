"""Skew-safe ordered operators, top-k, positions and components against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tablewright.operators.components import connected_components
from tablewright.operators.positions import with_positions
from tablewright.operators.sequence import running_count, time_bucket, with_previous
from tablewright.operators.topk import top_with_ties


def _events(seed=7, n=600):
    """A hot key with most rows, a few small keys, tied times and day gaps."""
    rnd = random.Random(seed)
    base = dt.datetime(2016, 8, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 5)}"
        t = base + dt.timedelta(seconds=rnd.choice([0, 30, 90, 900, 3600, 7200, 86400 * 2]) * rnd.randint(0, 40))
        rows.append((key, t, rnd.choice([0, 0, 0, 5, 40])))
    return rows


def _prev_brute(rows):
    out = []
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort()
        prev = None
        for t, v in items:
            out.append((k, t, v, prev))
            prev = (t, v)
    return out


def test_with_previous_matches_a_plain_window(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = with_previous(df, "k", ["t", "v"], ["t", "v"], time_bucket("t", 600)).collect()
    got = [(r["k"], r["t"], r["v"], (r["prev_t"], r["prev_v"]) if r["prev_t"] else None) for r in got]
    assert sorted(got, key=repr) == sorted(_prev_brute(rows), key=repr)


def test_running_count_counts_ties_together(spark):
    rows = _events(11)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    p = with_previous(df, "k", ["t"], ["t"], time_bucket("t", 600))
    p = p.withColumn("start", F.col("prev_t").isNull() | (F.timestamp_diff("SECOND", "prev_t", "t") > 1800))
    got = {(r["k"], r["t"]): r["trip"] for r in running_count(p, "k", ["t"], "start", name="trip").collect()}
    expect = {}
    by_key = {}
    for k, t, _ in rows:
        by_key.setdefault(k, set()).add(t)
    for k, times in by_key.items():
        trip, prev = 0, None
        for t in sorted(times):
            if prev is None or (t - prev).total_seconds() > 1800:
                trip += 1
            expect[(k, t)] = trip
            prev = t
    assert got == expect


def test_top_with_ties_keeps_the_tenth_place_ties(spark):
    vals = [("a", 9), ("b", 9), ("c", 8), ("d", 7), ("e", 7), ("f", 1), ("g", None)]
    df = spark.createDataFrame(vals, "p string, v int")
    got = {(r["p"], r["rank"]) for r in top_with_ties(df, "v", 4).collect()}
    assert got == {("a", 1), ("b", 1), ("c", 3), ("d", 4), ("e", 4)}


def test_positions_are_consecutive_in_byte_order(spark):
    words = ["10", "2", "b", "a", "a", "中", "Z", ""] * 5
    df = spark.createDataFrame([(w,) for w in words], "line string").repartition(3)
    got = sorted((r["rank"], r["line"]) for r in with_positions(df, ["line"]).collect())
    expect = sorted(words, key=lambda s: s.encode("utf-8"))
    assert [r for r, _ in got] == list(range(1, len(words) + 1))
    assert [w for _, w in got] == expect


def _components_brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in pairs:
        find(n)
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_follow_long_chains(spark):
    pairs = [(i, f"c{i // 2}") for i in range(40)] + [(i, f"d{(i + 1) // 2}") for i in range(40)]
    pairs += [(100, "solo"), (101, None), (102, "x"), (103, "x"), (104, "x")]
    df = spark.createDataFrame(pairs, "node long, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expect = {n: c for n, c in _components_brute(pairs).items() if any(p[0] == n and p[1] for p in pairs)}
    assert got == expect
    assert got[39] == 0 and got[104] == 102


def test_ranked_lines_are_written_in_order(spark, tmp_path, monkeypatch):
    from tablewright.plans import person

    monkeypatch.setattr(person, "LINES_PER_BLOCK", 7)
    lines = ["" if k % 10 == 0 else f"line {k}" for k in range(100)]
    ranked = spark.createDataFrame(list(enumerate(lines, 1)), "rank bigint, line string").repartition(5)
    person.write_in_order(ranked, str(tmp_path / "sorted"))
    files = list((tmp_path / "sorted").glob("part-*"))
    assert len(files) == 1 and files[0].read_text() == "".join(f"{x}\n" for x in lines)
