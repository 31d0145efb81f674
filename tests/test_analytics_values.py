"""Analytical queries over a small warehouse made up for these tests, with expected rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tidystar.operators import analytics as q

END = dt.datetime(9999, 12, 31)
JANUARY, FEBRUARY = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    return {
        "dim_airline": make([(1, "AA", "Alfa"), (2, "BB", "Beta")],
                            "airline_key long, airline_code string, airline_name string"),
        "dim_airport": make([(1, "GUA"), (2, "MEX"), (3, "SAL")],
                            "airport_key long, airport_code string"),
        "dim_status": make([(1, "A TIEMPO"), (2, "Cancelado"), (3, "RETRASADO")],
                           "status_key long, status string"),
        "dim_passenger": make(
            [(0, "UNKNOWN", "X", None, None, dt.datetime(1900, 1, 1), END, True),
             (1, "P1", "F", 30, "GT", JANUARY, FEBRUARY, False),
             (2, "P1", "X", 31, "GT", FEBRUARY, END, True),
             (3, "P2", "M", 40, "MX", JANUARY, END, True)],
            "passenger_key long, passenger_id string, gender string, age short, "
            "nationality string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
            "is_current boolean"),
        "fact_ticket": make(
            [(1, "o1", 1, 2, 20240105, 20240105, 20231201, 1, 1, 1, D("100.00"), 0),
             (1, "o1", 1, 2, 20240105, 20240105, 20231202, 3, 2, 1, D("50.50"), 20),
             (1, "o2", 1, 3, 20240106, 0, 20231201, 2, 3, 1, None, None),
             (2, "o3", 3, 2, 20240201, 20240201, 20240101, 3, 1, 1, D("10.00"), 5),
             (2, "o3", 3, 2, 20240201, 20240201, 20240101, 3, 3, 1, D("0.01"), 6)],
            "airline_key long, occurrence_id string, origin_key long, destination_key long, "
            "departure_date_key int, arrival_date_key int, booking_date_key int, "
            "status_key long, passenger_key long, ticket_count int, price_usd decimal(12,2), "
            "delay_min int"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("query, expected", [
    (q.total_flights, [(3,)]),
    (q.flights_by_airline, [("AA", "Alfa", 2), ("BB", "Beta", 1)]),
    (q.top_destinations, [("MEX", 2), ("SAL", 1)]),
    (lambda t: q.top_destinations(t, 1), [("MEX", 2)]),
    (q.tickets_by_gender, [("F", 2), ("M", 2), ("X", 1)]),
    (q.cancelled_flights, [(1,)]),
    (q.delayed_flights, [(2,)]),
    (q.average_delay, [(D("7.75"),)]),
    (q.sales_summary, [(4, D("160.51"), D("40.1275"))]),
    (q.total_tickets, [(5,)]),
    (q.route_measures, [("GUA", "MEX", 2, 1, D("150.50")), ("GUA", "SAL", 1, 1, None),
                        ("SAL", "MEX", 2, 1, D("10.01"))]),
])
def test_measures(tables, query, expected):
    assert rows(query(tables)) == expected


def test_monthly_measures_count_each_flight_once(tables):
    assert sorted(rows(q.monthly_airline_measures(tables))) == [
        (202401, "AA", 3, 2, 1, 1, D("150.50"), D("10")),
        (202402, "BB", 2, 1, 0, 1, D("10.01"), D("5.5"))]


def test_measures_of_every_role(tables):
    assert set(rows(q.measures_by_role(tables))) == {
        ("departure_date", "20240105", 2, 1, D("150.50")),
        ("departure_date", "20240106", 1, 1, None),
        ("departure_date", "20240201", 2, 1, D("10.01")),
        ("arrival_date", "20240105", 2, 1, D("150.50")),
        ("arrival_date", "0", 1, 1, None),
        ("arrival_date", "20240201", 2, 1, D("10.01")),
        ("booking_date", "20231201", 2, 2, D("100.00")),
        ("booking_date", "20231202", 1, 1, D("50.50")),
        ("booking_date", "20240101", 2, 1, D("10.01")),
        ("origin", "GUA", 3, 2, D("150.50")), ("origin", "SAL", 2, 1, D("10.01")),
        ("destination", "MEX", 4, 2, D("160.51")), ("destination", "SAL", 1, 1, None)}


def test_passengers_now_and_at_an_instant(tables):
    second = ("P2", "M", 40, "MX", JANUARY)
    assert sorted(rows(q.current_passengers(tables))) == [
        ("P1", "X", 31, "GT", FEBRUARY, 2), (*second, 1)]
    before = q.passenger_as_of(tables, FEBRUARY - dt.timedelta(seconds=1))
    assert sorted(rows(before)) == [("P1", "F", 30, "GT", JANUARY, FEBRUARY), (*second, END)]
    assert sorted(rows(q.passenger_as_of(tables, FEBRUARY))) == [
        ("P1", "X", 31, "GT", FEBRUARY, END), (*second, END)]
    assert [r[:3] for r in sorted(rows(q.passenger_history(tables)))] == [
        ("P1", 1, JANUARY), ("P1", 2, FEBRUARY)]
