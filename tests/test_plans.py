"""Plan shape: built-in expressions only, no needless shuffles, pruned scans."""

import pytest

from tablewright.operators import rules as R
from tablewright.operators.chain import run_chain
from tablewright.plans import gps, person

from .helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [gps.vehicle_trips_job, gps.stop_events_job, gps.latest_position_job, gps.speeding_reports_job,
     person.mask_phone_job, person.reformat_date_job, person.filter_range_job],
)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_chain_without_dedup_does_not_shuffle(spark):
    records = person.register_records(person.register_lines(spark, data_dir("sf0.01")))
    chain = [R.drop_sensitive("spam"), R.fill_missing("name", "unknown"), R.mask_phone("phone"),
             R.mask_id_card("id_card"), R.reformat_date("joined", "yyyy-MM-dd", "yyyy/MM/dd")]
    assert "Exchange" not in _plan(run_chain(records, chain, person.RECORD_COLUMNS).output)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(gps.parse_coordinates_job(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<vehicleno:string,lon:string,lat:string>" in plan


def test_ordered_work_is_not_partitioned_by_vehicle_alone(spark):
    plan = _plan(gps.signal_gaps_job(spark, data_dir("sf0.01")))
    for line in plan.splitlines():
        if "Window [" in line and "lag(" in line:
            assert "_bucket" in line
