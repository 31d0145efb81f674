"""Values of the warehouse jobs on a few tickets made up for these tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.test_load import ticket, typed_batch
from tidystar import jobs
from tidystar.functions.keys import EARLY_TIME, OPEN_END
from tidystar.operators import validation
from tidystar.operators.dimensions import seed_tables
from tidystar.schemas import (
    FACT_TICKET, PRICE_MEASURES, SMALLINT_MEASURES, TEXT_LIMITS, TICKET_COLUMNS,
)

BARE = {c: None for c in ("airline_code", "airline_name", "origin_airport", "aircraft_type", "seat",
                          "sales_channel", "booking_datetime", "arrival_datetime", "delay_min",
                          "ticket_price", "ticket_price_usd_est")}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Landed tickets: two sound files and a rejected one, and a cleaned export of two rows."""
    path = str(tmp_path_factory.mktemp("landed"))
    tickets = [
        ticket("1", "f1", delay="12.9"),
        ticket("2", "f1", passenger=None, status="cancelado", bags=(None, None)) | BARE,
        ticket("3", "f2", airline="bb", passenger="P2") | {
            "departure_datetime": "2024-12-29 23:30:00", "flight_number": "F2", "currency": "GTQ"},
        ticket("4", "f3", airline="cc", age="131")]
    names = TICKET_COLUMNS + ("extract_file",)
    table = spark.createDataFrame([tuple(r[c] for c in names) for r in tickets],
                                  ", ".join(f"{c} string" for c in names))
    table.withColumn("extracted_at", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")) \
        .write.parquet(f"{path}/raw_tickets.parquet")
    table.filter("record_id < '3'").withColumn("airline_code", F.upper("airline_code")) \
        .drop("extract_file").write.parquet(f"{path}/clean_ticket_export.parquet")
    return path


def test_measures(spark, folder):
    assert rows(jobs.conform_measures(spark, folder)) == [
        ("1", "f1", 115, 12, 30, 1, 1, D("100.50"), D("100.50"), "04A"),
        ("2", "f1", 115, None, 30, None, None, None, None, None),
        ("3", "f2", 115, 0, 30, 1, 1, D("100.50"), D("100.50"), "04A"),
        ("4", "f3", 115, 0, 131, 1, 1, D("100.50"), D("100.50"), "04A")]
    assert rows(jobs.fill_zero(spark, folder))[1] == ("2", "f1", 0.0, 0.0)


def test_dimensions(spark, folder):
    march = ("MARZO", 1, 2024)
    assert rows(jobs.dim_date(spark, folder).filter("date_key > 0")) == [
        (20240301, dt.date(2024, 3, 1), 1, 3, *march, 5, "VIERNES", False),
        (20240305, dt.date(2024, 3, 5), 5, 3, *march, 2, "MARTES", False),
        (20241229, dt.date(2024, 12, 29), 29, 12, "DICIEMBRE", 4, 2024, 7, "DOMINGO", True)]
    assert rows(jobs.dim_date(spark, folder).filter("date_key = 0")) == [
        (0, None, None, None, "DESCONOCIDO", None, None, None, "DESCONOCIDO", False)]
    assert rows(jobs.dim_insert_only(spark, folder)) == [
        (0, "UNKNOWN"), (1, "A TIEMPO"), (2, "CANCELADO")]
    assert rows(jobs.dim_role_playing(spark, folder)) == [(0, "UNKNOWN"), (1, "GUA"), (2, "MEX")]
    assert rows(jobs.dim_composite(spark, folder)) == [
        (0, "UNKNOWN", "UNKNOWN"), (1, "F1", "A320"), (2, "F1", "UNKNOWN"), (3, "F2", "A320")]
    assert rows(jobs.dim_junk(spark, folder)) == [
        (0, *["UNKNOWN"] * 4), (1, "UNKNOWN", "EFECTIVO", "USD", "ECONOMICA"),
        (2, "WEB", "EFECTIVO", "USD", "ECONOMICA"), (3, "WEB", "EFECTIVO", "GTQ", "ECONOMICA")]
    assert rows(jobs.scd1_airline(spark, folder)) == [
        (0, "UNKNOWN", "DESCONOCIDA"), (1, "AA", "Air Aa"), (2, "BB", "Air Bb")]


def test_unknown_members_and_stable_keys(spark, folder):
    start = EARLY_TIME.strftime("%Y-%m-%d %H:%M:%S")
    assert rows(jobs.unknown_members(spark, folder)) == sorted([
        ("dim_airline", 1, "UNKNOWN"), ("dim_airport", 1, "UNKNOWN"), ("dim_date", 1, None),
        ("dim_flight", 1, "UNKNOWN|UNKNOWN"), ("dim_passenger", 1, f"UNKNOWN|{start}"),
        ("dim_sale", 1, "UNKNOWN|UNKNOWN|UNKNOWN|UNKNOWN"), ("dim_status", 1, "UNKNOWN")], key=repr)
    # BB arrives with the second of two loads.
    assert rows(jobs.surrogate_keys(spark, folder)) == [("AA", 1, True), ("BB", 2, True)]


def test_facts(spark, folder):
    assert rows(jobs.lookup_keys(spark, folder)) == [
        ("airline_key", 1), ("destination_key", 0), ("flight_key", 0), ("origin_key", 1),
        ("sale_key", 0), ("status_key", 0)]
    facts = {r.record_id: r.asDict() for r in jobs.build_fact(spark, folder).collect()}
    departure = dt.datetime(2024, 3, 5, 7, 5)
    assert facts[1] == {
        "record_id": 1, "occurrence_id": "AA|F1|20240305T070500", "airline_key": 1, "flight_key": 1,
        "origin_key": 1, "destination_key": 2, "passenger_key": 1, "departure_date_key": 20240305,
        "arrival_date_key": 20240305, "booking_date_key": 20240301, "status_key": 1, "sale_key": 2,
        "departure_ts": departure, "arrival_ts": dt.datetime(2024, 3, 5, 9),
        "booking_ts": dt.datetime(2024, 3, 1, 10), "seat": "04A", "duration_min": 115,
        "delay_min": 12, "price": D("100.50"), "price_usd": D("100.50"), "bags_total": 1,
        "bags_checked": 1, "ticket_count": 1}
    assert facts[2] | {"airline_key": 0, "origin_key": 0, "passenger_key": 0, "arrival_ts": None,
                       "booking_date_key": 0, "arrival_date_key": 0, "seat": None, "price": None,
                       "bags_total": 0, "bags_checked": 0, "delay_min": None} == facts[2]


def test_stored_and_exported_tables(spark, folder):
    counts = {"dim_date": 3, "dim_airline": 2, "dim_airport": 3, "dim_passenger": 2, "dim_flight": 3,
              "dim_status": 3, "dim_sale": 3, "fact_ticket": 2}
    assert dict(jobs.warehouse_scan(spark, folder).collect()) == counts
    assert rows(jobs.jdbc_export(spark, folder)) == sorted((t, n, n) for t, n in counts.items())


def test_every_rule_and_domain(spark):
    numbers = {"passenger_age": "131", "duration_min": "-1", "delay_min": "-1", "ticket_price": "-1",
               "ticket_price_usd_est": "-1", "bags_checked": "2"}
    names = ["age", "duration", "delay", "price", "price_usd", "bags"]
    broken = [ticket(str(i), f"f{i}") | {c: v} for i, (c, v) in enumerate(numbers.items())]
    found = rows(validation.check_rules(typed_batch(spark, broken)))
    assert found == [(f"f{i}", name, 1) for i, name in enumerate(names)]

    wide = {c: "x" * (limit + 1) for c, limit in TEXT_LIMITS.items()}
    wide |= {c: "40000" for c in SMALLINT_MEASURES} | {c: "99999999999" for c, _ in PRICE_MEASURES}
    batch = typed_batch(spark, [ticket(str(i), c) | {c: v} for i, (c, v) in enumerate(wide.items())])
    assert rows(validation.check_domains(batch)) == sorted(((c, c, 1) for c in wide), key=repr)
    fits = typed_batch(spark, [ticket("1", "f") | {c: "x" * n for c, n in TEXT_LIMITS.items()}])
    assert rows(validation.check_domains(fits)) == []


def test_duplicates_and_orphans_are_found(spark):
    tables = seed_tables(spark)
    zero = {t: df.filter(F.col(df.columns[0]) == 0) for t, df in tables.items() if t != "fact_ticket"}
    doubled = tables | {t: tables[t].unionByName(df) for t, df in zero.items()}
    found = dict(validation.check_unique(doubled).collect())
    assert {name for name, n in found.items() if n == 0} == {
        "dim_date.date", "fact_ticket.ticket_key", "fact_ticket.record_id"}

    keys = [fk for fk, _, _ in validation.FOREIGN_KEYS]
    values = {f.name: 0 if f.dataType.typeName() in ("integer", "long", "short") else
              "o" if f.name == "occurrence_id" else OPEN_END if f.name == "loaded_at" else None
              for f in FACT_TICKET}
    facts = [values] + [values | {key: 5} for key in keys] + [values | {keys[0]: 6}]
    checked = tables | {"fact_ticket": spark.createDataFrame(
        [tuple(f.values()) for f in facts], FACT_TICKET)}
    assert dict(validation.check_references(checked).collect()) == {
        key: 2 if key == keys[0] else 1 for key in keys}
    assert dict(validation.check_unique(checked).collect())["fact_ticket.record_id"] == 1
