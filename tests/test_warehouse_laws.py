"""Laws every correct load satisfies, checked on the warehouse built from the test tables."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidystar import jobs
from tidystar.functions.keys import OPEN_END

SF = "sf0.001"


def test_keys_unique_references_exist_and_unknown_members(spark):
    folder = data_dir(SF)
    assert {r.duplicates for r in jobs.check_unique(spark, folder).collect()} == {0}
    assert {r.orphans for r in jobs.check_references(spark, folder).collect()} == {0}
    members = {r.table_name: r.key0_rows for r in jobs.unknown_members(spark, folder).collect()}
    assert set(members) == {"dim_date", "dim_airline", "dim_airport", "dim_passenger",
                            "dim_flight", "dim_status", "dim_sale"}
    assert set(members.values()) == {1}
    assert all(r.stable for r in jobs.surrogate_keys(spark, folder).collect())


def test_reconciliation_and_rerun(spark):
    runs = {r.run: tuple(r[1:]) for r in jobs.load_reconciliation(spark, data_dir(SF)).collect()}
    n = runs[1][0]
    assert runs == {1: (n, n, 0, n), 2: (n, 0, n, n)}


def test_histories_are_gap_free_with_one_current_version(spark):
    history = jobs.scd2_history(spark, data_dir(SF)).collect()
    by_passenger = {}
    for r in history:
        by_passenger.setdefault(r.passenger_id, []).append(r)
    for versions in by_passenger.values():
        versions.sort(key=lambda r: r.version_number)
        assert [r.version_number for r in versions] == list(range(1, len(versions) + 1))
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from and not a.is_current
        assert versions[-1].valid_to == OPEN_END and versions[-1].is_current


def test_approximate_counts_within_bound(spark):
    folder = data_dir(SF)
    exact = jobs.total_flights(spark, folder).first()[0]
    approx = jobs.approx_total_flights(spark, folder).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    exact_by = {r.airline_code: r.total_flights
                for r in jobs.flights_by_airline(spark, folder).collect()}
    approx_by = {r.airline_code: r.approx_flights
                 for r in jobs.approx_flights_by_airline(spark, folder).collect()}
    assert set(exact_by) == set(approx_by)
    assert all(abs(approx_by[k] - v) <= 0.05 * v for k, v in exact_by.items())


def test_fact_and_ticket_totals_agree(spark):
    folder = data_dir(SF)
    facts = jobs.load_warehouse(spark, folder)
    assert facts.count() == facts.select("record_id").distinct().count()
    assert jobs.total_tickets(spark, folder).first()[0] == facts.count()
    assert facts.filter(F.col("ticket_count") != 1).count() == 0
