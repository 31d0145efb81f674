"""Flight table, booking curve, spending, change feed and re-linking, on rows made up for the tests."""

import datetime as dt
import random
import statistics
from decimal import Decimal as D

import pytest

from tests.conftest import data_dir
from tidystar import jobs
from tidystar.functions.keys import OPEN_END
from tidystar.operators import analytics
from tidystar.operators.facts import FACT_VALUES, fact_changes, outdated_links
from tidystar.operators.spending import spend_report


def day(n, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n, hours=hour)


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    dates = [(0, None)] + [(20240101 + n, day(n).date()) for n in range(9)]
    facts = [
        # occurrence, airline, flight, origin, destination, status, booked, departs, delay, price
        ("o1", 1, 1, 1, 2, 1, 1, 5, None, "10.00"), ("o1", 1, 1, 0, 3, 2, 1, 5, 0, "0.50"),
        ("o1", 1, 1, 0, 3, 1, 4, 5, 7, None), ("o1", 1, 1, 0, 2, 1, 6, 5, 7, None),
        ("o2", 2, 2, 0, 0, 1, None, 5, None, None), ("o3", 1, 2, 3, 1, 1, 5, 5, -1, "2.00")]
    rows = [(i, o, a, f, og, de, st, 1, 0, 20240101 + b if b is not None else 0, 20240101 + d,
             day(d), delay, D(price) if price else None, 1)
            for i, (o, a, f, og, de, st, b, d, delay, price) in enumerate(facts)]
    return {
        "dim_date": make(dates, "date_key int, date date"),
        "dim_airline": make([(1, "AA", "x"), (2, "BB", "y")],
                            "airline_key int, airline_code string, airline_name string"),
        "dim_airport": make([(0, "UNKNOWN"), (1, "GUA"), (2, "MEX"), (3, "SAL")],
                            "airport_key int, airport_code string"),
        "dim_flight": make([(1, "F1", "A"), (2, "F2", "A")],
                           "flight_key int, flight_number string, aircraft_type string"),
        "dim_status": make([(1, "A TIEMPO"), (2, "CANCELADO")], "status_key int, status string"),
        "dim_sale": make([(1, "W")], "sale_key int, sales_channel string"),
        "dim_passenger": make([(0, "UNKNOWN")], "passenger_key int, passenger_id string"),
        "fact_ticket": make(rows, (
            "record_id long, occurrence_id string, airline_key int, flight_key int, origin_key int, "
            "destination_key int, status_key int, sale_key int, passenger_key int, "
            "booking_date_key int, departure_date_key int, departure_ts timestamp_ntz, "
            "delay_min short, price_usd decimal(12,2), ticket_count short")),
    }


def test_flight_mart(tables):
    assert sorted(map(tuple, analytics.flight_mart(tables).collect())) == [
        ("o1", "AA", "F1", day(5), "GUA", "MEX", 4, True, True, 7, D("10.50")),
        ("o2", "BB", "F2", day(5), "UNKNOWN", "UNKNOWN", 1, False, False, None, None),
        ("o3", "AA", "F2", day(5), "SAL", "GUA", 1, False, False, -1, D("2.00"))]


def test_booking_curve(tables):
    assert sorted(map(tuple, analytics.booking_curve(tables).collect())) == [
        ("AA", 0, 1, D("2.00"), 4, 1.0), ("AA", 1, 1, None, 3, 0.75),
        ("AA", 4, 2, D("10.50"), 2, 0.5)]


def test_spend_report(spark):
    draw = random.Random(1)
    rows = [(str(draw.randint(1, 50)), draw.choice(["Roma", "", "Oslo"]), draw.choice(["a", ""]),
             draw.choice([0.0, -1.5, 7.25, 7.5, draw.randint(0, 900) / 4])) for _ in range(301)]
    table = spark.createDataFrame(rows, "customer_id string, city string, category string, spend double")
    found = {(r.city, r.category): tuple(r)[2:] for r in spend_report(table).collect()}
    keys = {k for _, a, b, _ in rows for k in ((a, b), (a, None), (None, b), (None, None))}
    assert set(found) == keys
    for city, category in keys:
        part = [r for r in rows if city in (None, r[1]) and category in (None, r[2])]
        spend = [r[3] for r in part]
        assert found[city, category] == pytest.approx(
            (len({r[0] for r in part}), spend.count(0.0), sum(spend), sum(spend) / len(spend),
             statistics.median(spend)))


def test_fact_changes(spark):
    def row(batch, record, **changed):
        return (batch, record, *[changed.get(c) for c in FACT_VALUES if c != "ticket_count"])

    table = spark.createDataFrame(
        [row("f1", 1, status="A", seat="1A"), row("f2", 1, status="A", seat="1A"),
         row("f3", 1, status="B"), row("f2", 2), row("f3", 2, seat="")],
        "batch string, record_id long, " + ", ".join(
            f"{c} string" for c in FACT_VALUES if c != "ticket_count"))
    found = sorted((r.extract_file, r.record_id, r.change, r.changed_columns, r.status, r.seat)
                   for r in fact_changes(table).collect())
    assert found == [("f1", 1, "insert", None, "A", "1A"), ("f2", 2, "insert", None, None, None),
                     ("f3", 1, "update", "seat,status", "B", None),
                     ("f3", 2, "update", "seat", None, "")]


def test_outdated_links(spark):
    starts = {"P": [0, 1, 1.5, 40], "Q": [3]}
    versions, key = [(0, "UNKNOWN", dt.datetime(1900, 1, 1), OPEN_END)], {}
    for pid, days in starts.items():
        for n in days:
            key[pid, n] = len(versions)
            versions.append((len(versions), pid, day(n), OPEN_END))
    # record, linked version, effective time in days, right version
    facts = [(1, ("P", 0), 0, 0), (2, ("P", 0), 1, 1), (3, ("P", 0), 1.75, 1.5), (4, ("P", 0), 39, 1.5),
             (5, ("P", 40), 41, 40), (6, ("Q", 3), 9, 3), (7, None, 5, None)]
    table = spark.createDataFrame(
        [(r, key.get(v, 0), day(at) if r % 2 else None, day(at)) for r, v, at, _ in facts],
        "record_id long, passenger_key int, booking_ts timestamp_ntz, departure_ts timestamp_ntz")
    dim = spark.createDataFrame(versions, "passenger_key int, passenger_id string, "
                                          "valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = sorted((r.record_id, r.passenger_id, r.old_valid_from, r.new_valid_from, r.new_key)
                   for r in outdated_links(table, dim).collect())
    assert found == [(r, "P", day(0), day(right), key["P", right])
                     for r, _, _, right in facts if r in (2, 3, 4)]


def test_laws_on_the_loaded_warehouse(spark):
    folder = data_dir("sf0.001")
    loaded = {r.record_id: r for r in jobs.load_warehouse(spark, folder).collect()}
    replayed = {}
    for r in sorted(jobs.fact_change_feed(spark, folder).collect(), key=lambda r: r.extract_file):
        assert (r.change == "insert") == (r.record_id not in replayed)
        replayed[r.record_id] = {c: r[c] for c in FACT_VALUES}
    assert replayed == {i: {c: r[c] for c in FACT_VALUES} for i, r in loaded.items()}

    mart = jobs.flight_mart(spark, folder).collect()
    assert len(mart) == jobs.total_flights(spark, folder).first()[0]
    assert sum(r.tickets for r in mart) == len(loaded)
    assert sum(r.cancelled for r in mart) == jobs.cancelled_flights(spark, folder).first()[0]
    assert sum(r.delayed for r in mart) == jobs.delayed_flights(spark, folder).first()[0]

    from tidystar.plans.warehouse_load import relink_passengers
    store = jobs.ticket_warehouse(spark, folder).fork(jobs.scratch_path(spark, "relinked"))
    moved = relink_passengers(store).collect()
    assert moved and all(r.old_valid_from < r.new_valid_from <= r.effective_time for r in moved)
    assert relink_passengers(store).count() == 0
    assert store.tables()["fact_ticket"].count() == len(loaded)
