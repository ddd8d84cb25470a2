"""Every job with reference SQL, compared with DuckDB over the same tables."""

import pytest

from tablewright.plans import gps, reference_sql

from .helpers import data_dir, duck_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_impossible_moves_match_reference(spark, sf):
    """Distances come from trigonometric functions, whose last digits differ
    between engines, so they are compared to a relative precision."""
    d = data_dir(sf)
    got = {(r[0], r[1]): tuple(r)[2:] for r in gps.impossible_moves_job(spark, d).collect()}
    expected = {r[:2]: r[2:] for r in duck_rows(reference_sql.IMPOSSIBLE_MOVES, d)}
    assert got.keys() == expected.keys()
    for key, (to_time, km, speed) in expected.items():
        assert got[key][0] == to_time
        assert got[key][1:] == pytest.approx((km, speed), rel=1e-9)
