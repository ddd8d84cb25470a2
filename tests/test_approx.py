"""Approximate queries stay within their stated error against exact answers."""

import math

from tablewright.plans import gps, reference_sql

from .helpers import data_dir, duck_rows

EXACT_HOURLY = (
    f"{reference_sql._VALID} SELECT date_trunc('hour', event_time) AS hour, count(DISTINCT plate) AS v, "
    "count(*) AS n FROM valid GROUP BY 1"
)
SPEEDS = f"{reference_sql._VALID} SELECT vehiclecolor, speed FROM valid WHERE speed > 0 AND speed <= 220"


def test_hourly_vehicle_estimates(spark):
    d = data_dir("sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(EXACT_HOURLY, d)}
    got = {r["hour"]: (r["vehicles_est"], r["reports"]) for r in gps.hourly_active_vehicles_approx_job(spark, d).collect()}
    assert set(got) == set(exact)
    for h, (est, n) in got.items():
        v, reports = exact[h]
        assert n == reports
        if v < 50:
            assert est == v
        else:
            assert abs(est - v) <= 0.08 * v


def test_speed_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    groups = {}
    for color, speed in duck_rows(SPEEDS, d):
        groups.setdefault(color, []).append(float(speed))
    got = gps.speed_quantiles_approx_job(spark, d).collect()
    assert {r["vehiclecolor"] for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[r["vehiclecolor"]])
        n = len(vals)
        assert r["reports"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == float(v)]
            assert ranks, "the estimate is a value of the group"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
