"""Physical plans: no nested-loop or Cartesian joins, no row-at-a-time Python, pruned scans."""

import contextlib
import io

import pytest

from tests.conftest import data_dir
from tidystar import jobs
from tidystar.operators.cleaning import clean_tickets

ANALYTIC_JOBS = ("total_flights", "flights_by_airline", "top_destinations", "tickets_by_gender",
                 "cancelled_flights", "delayed_flights", "average_delay", "sales_summary",
                 "measures_by_role", "route_measures", "monthly_airline_measures",
                 "scd2_history", "current_passengers", "check_references", "load_warehouse",
                 "point_in_time_join")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ANALYTIC_JOBS)
def test_no_pairwise_joins_or_python_rows(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in text, (name, bad)


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.total_flights(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("occurrence_id" in s and "record_id" not in s for s in schemas)


def test_cleaning_plan_has_no_python(spark):
    text = plan_text(clean_tickets(jobs.raw_tickets(spark, data_dir("sf0.001"))))
    assert "Python" not in text
