"""Property tests: random ragged delimited lines round-trip, and the edge trim
agrees with a plain-Python statement of it."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators.rules import edge_trim_record
from tablewright.sources.delimited import split_records, write_delimited

NAMES = ["a", "b", "c", "d"]
FIELD = st.one_of(
    st.text(alphabet=st.sampled_from(list("ab1 \t\x01　中")), max_size=6),
    st.sampled_from(["\\N", "NULL", ""]),
)
LINE = st.lists(FIELD, min_size=1, max_size=7)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=40), st.sampled_from([",", "|", ";"]))
def test_ragged_lines_round_trip(spark, tmp_path_factory, lines, delim):
    text = [delim.join(f) for f in lines]
    df = spark.createDataFrame([(t,) for t in text], "line string")
    recs = split_records(df, delim, NAMES)
    out = str(tmp_path_factory.mktemp("rt") / "out")
    write_delimited(recs, out, delim, NAMES, "extra")
    back = split_records(spark.read.text(out).withColumnRenamed("value", "line"), delim, NAMES)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, recs.collect()), key=repr)


def _py_edge_trim(rec):
    edge = "".join(chr(i) for i in range(0x21))
    out = list(rec)
    if out[0] is not None:
        out[0] = out[0].lstrip(edge)
    last = max((i for i, v in enumerate(out) if v is not None), default=None)
    if last is not None:
        out[last] = out[last].rstrip(edge)
    return tuple(out)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[st.one_of(st.none(), FIELD)] * 4), min_size=1, max_size=40))
def test_edge_trim_matches_python(spark, recs):
    df = spark.createDataFrame(recs, ", ".join(f"{n} string" for n in NAMES))
    trimmed = edge_trim_record(NAMES, {n: "string" for n in NAMES})
    got = df.select(*[trimmed[n].alias(n) for n in NAMES]).collect()
    assert [tuple(r) for r in got] == [_py_edge_trim(r) for r in recs]
    again = df.select(*[trimmed[n].alias(n) for n in NAMES]).select(*[trimmed[n].alias(n) for n in NAMES])
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in got]
