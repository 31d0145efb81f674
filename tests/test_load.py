"""Warehouse load scenarios on small hand-made batches (all rows are made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidystar import jobs
from tidystar.operators import facts
from tidystar.operators.conform import prepare_load_rows
from tidystar.operators.validation import ValidationError, check_business_key, failed_load_report
from tidystar.plans.flights import run_flight_etl
from tidystar.plans.warehouse_load import load_batches
from tidystar.schemas import TICKET_COLUMNS
from tidystar.session import materialize
from tidystar.sources import warehouse_store
from tidystar.sources.warehouse_store import VersionWriter, WarehouseStore

LOAD_TIME = dt.datetime(2025, 1, 1, 12, 0, 0)


def ticket(rid, file, passenger="P1", age="30", airline="aa", status="A TIEMPO",
           booking="2024-03-01 10:00:00", delay="0", bags=("1", "1"), origin="gua"):
    row = {c: None for c in TICKET_COLUMNS}
    row.update({
        "record_id": rid, "airline_code": airline, "airline_name": f"Air {airline}",
        "flight_number": "F1", "origin_airport": origin, "destination_airport": "MEX",
        "departure_datetime": "2024-03-05 07:05:00", "arrival_datetime": "2024-03-05 09:00:00",
        "duration_min": "115", "status": status, "delay_min": delay, "aircraft_type": "A320",
        "cabin_class": "ECONOMICA", "seat": "04A", "passenger_id": passenger,
        "passenger_gender": "M", "passenger_age": age, "passenger_nationality": "GT",
        "booking_datetime": booking, "sales_channel": "WEB", "payment_method": "EFECTIVO",
        "ticket_price": "100.50", "currency": "USD", "ticket_price_usd_est": "100.50",
        "bags_total": bags[0], "bags_checked": bags[1], "extract_file": file,
    })
    return row


def typed_batch(spark, rows):
    from tidystar.operators.cleaning import clean_tickets
    schema = ", ".join(f"{c} string" for c in TICKET_COLUMNS + ("extract_file",))
    df = spark.createDataFrame([tuple(r[c] for c in TICKET_COLUMNS + ("extract_file",))
                                for r in rows], schema)
    return materialize(clean_tickets(df.withColumn("extracted_at",
                                                   F.lit(None).cast("timestamp_ntz"))), "batch")


def counters(result):
    return {r.extract_file: (r.processed, r.inserted, r.updated, r.verified, r.loaded)
            for r in result.counters.collect()}


def test_first_load_rerun_and_overlap(spark, tmp_folder):
    store = WarehouseStore(spark, tmp_folder + "/wh")
    first = [ticket(str(i), "f1", passenger=f"P{i}") for i in (1, 2, 3)]
    r1 = load_batches(store, typed_batch(spark, first), loaded_at=LOAD_TIME)
    assert counters(r1) == {"f1": (3, 3, 0, 3, True)}
    keys1 = {r.record_id: r.ticket_key for r in store.tables()["fact_ticket"].collect()}
    # The same batch again: committed files are skipped unless a rerun is asked for.
    r2 = load_batches(store, typed_batch(spark, first), rerun=True, loaded_at=LOAD_TIME)
    assert counters(r2) == {"f1": (3, 0, 3, 3, True)}
    assert store.tables()["fact_ticket"].count() == 3
    # An overlapping batch: id 3 is updated and keeps its key, id 4 is inserted.
    second = [ticket("3", "f2", passenger="P3", status="RETRASADO"), ticket("4", "f2")]
    r3 = load_batches(store, typed_batch(spark, second), loaded_at=LOAD_TIME)
    assert counters(r3) == {"f2": (2, 1, 1, 2, True)}
    fact = {r.record_id: r for r in store.tables()["fact_ticket"].collect()}
    assert len(fact) == 4 and fact[3].ticket_key == keys1[3]
    assert len({r.ticket_key for r in fact.values()}) == 4


def test_failed_batch_changes_nothing(spark, tmp_folder):
    store = WarehouseStore(spark, tmp_folder + "/wh")
    load_batches(store, typed_batch(spark, [ticket("1", "f1")]), loaded_at=LOAD_TIME)
    before = {t: df.collect() for t, df in store.tables().items()}
    bad = [ticket("2", "f2", age="131"), ticket("3", "f3", delay="-1"),
           ticket("4", "f4", bags=("1", "2")), ticket("5", "f5", origin="ABCDEFGHIJK"),
           ticket(None, "f6"), ticket("7", "f7"), ticket("7", "f7", passenger="P9")]
    result = load_batches(store, typed_batch(spark, bad), loaded_at=LOAD_TIME)
    got = counters(result)
    assert all(not v[4] and v[1:4] == (0, 0, 0) for v in got.values())
    assert set(got) == {"f2", "f3", "f4", "f5", "f6", "f7"}
    checks = {(r.extract_file, r.check_name) for r in result.failures.collect()}
    assert {("f2", "rule:age"), ("f3", "rule:delay"), ("f4", "rule:bags"),
            ("f5", "domain:origin_airport"), ("f6", "business_key"),
            ("f7", "business_key")} <= checks
    after = {t: df.collect() for t, df in store.tables().items()}
    assert after == before


def test_missing_column_stops_before_writing(spark, tmp_folder):
    store = WarehouseStore(spark, tmp_folder + "/wh")
    batch = typed_batch(spark, [ticket("1", "f1")]).drop("seat")
    with pytest.raises(ValidationError, match="seat"):
        load_batches(store, batch, loaded_at=LOAD_TIME)
    assert not store.exists()


def test_business_key_spellings(spark):
    rows = [ticket("123", "f1"), ticket(" 123 ", "f1", passenger="P2"),
            ticket("123.0", "f1", passenger="P3"), ticket("1.5", "f1"), ticket("R-1", "f1"),
            ticket("123", "f2")]
    got = {(r.extract_file, r.reason, r.record_id): r.row_count
           for r in check_business_key(typed_batch(spark, rows)).collect()}
    assert got == {("f1", "duplicate", "123"): 1, ("f1", "duplicate", " 123 "): 1,
                   ("f1", "duplicate", "123.0"): 1, ("f1", "fractional", "1.5"): 1,
                   ("f1", "not_numeric", "R-1"): 1}


def test_ids_beyond_64_bits_are_whole_but_rejected(spark):
    big = "99999999999999999999"
    rows = [ticket(big, "f1"), ticket(big + ".0", "f1", passenger="P2"), ticket("1e30", "f2"),
            ticket("9007199254740993.5", "f3")]
    batch = typed_batch(spark, rows)
    got = {(r.extract_file, r.reason, r.record_id) for r in check_business_key(batch).collect()}
    assert got == {("f1", "duplicate", big), ("f1", "duplicate", big + ".0"),
                   ("f3", "fractional", "9007199254740993.5")}
    report = {(r.extract_file, r.check_name) for r in failed_load_report(batch).collect()}
    assert {("f1", "domain:record_id"), ("f2", "domain:record_id")} <= report


def test_clean_file_counters_of_empty_and_later_input(spark, tmp_path):
    """An empty export has zero counters, and rows that land later are seen in the session."""
    columns = TICKET_COLUMNS + ("extract_file",)
    schema = ", ".join(f"{c} string" for c in columns)

    def land(rows):
        spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema).drop(
            "extract_file").write.mode("append").parquet(f"{tmp_path}/clean_ticket_export.parquet")
        return sorted(map(tuple, jobs.load_reconciliation(spark, str(tmp_path)).collect()))
    assert land([]) == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    assert tuple(jobs.load_clean_file(spark, str(tmp_path)).first()) == (0, 0, 0, 0, True)
    assert land([ticket("7", "f1")]) == [(1, 1, 1, 0, 1), (2, 1, 0, 1, 1)]


def test_all_at_once_equals_one_by_one(spark, tmp_folder):
    """Loading three files together gives the tables of loading them one by one."""
    files = {
        "f1": [ticket("1", "f1", age="30", booking="2024-03-01 10:00:00"),
               ticket("2", "f1", passenger="P2", airline="ib")],
        "f2": [ticket("1", "f2", age="31", booking="2024-03-01 10:00:00", status="X"),
               ticket("3", "f2", age="32", booking="2024-04-01 10:00:00", airline="av")],
        "f3": [ticket("4", "f3", age="29", booking="2024-02-01 10:00:00", origin="bog"),
               ticket("5", "f3", passenger="GRP0000000", booking=None)],
    }
    together = WarehouseStore(spark, tmp_folder + "/together")
    load_batches(together, typed_batch(spark, [r for rows in files.values() for r in rows]),
                 loaded_at=LOAD_TIME)
    single = WarehouseStore(spark, tmp_folder + "/single")
    for name in sorted(files):
        load_batches(single, typed_batch(spark, files[name]), loaded_at=LOAD_TIME)
    for table, df in together.tables().items():
        a = sorted(map(tuple, df.collect()), key=repr)
        b = sorted(map(tuple, single.tables()[table].collect()), key=repr)
        assert a == b, table
    history = together.tables()["dim_passenger"].filter("passenger_id = 'P1'") \
        .orderBy("valid_from").collect()
    # P1: age 29 arrives late (f3) before the 30/31 version at 2024-03-01; 32 from 2024-04-01.
    assert [(r.age, r.valid_from.month) for r in history] == [(29, 2), (31, 3), (32, 4)]


def stored_rows(store):
    """Every table as sorted rows, without the load time."""
    return {t: sorted(map(repr, df.drop("loaded_at").collect())) for t, df in store.tables().items()}


def test_stopped_run_resumes_at_the_first_file_not_committed(spark, tmp_folder, monkeypatch):
    rows = [ticket("1", "f1"), ticket("2", "f2", passenger="P2"), ticket("1", "f2", age="31"),
            ticket("3", "f3", age="131"), ticket("4", "f4", booking="2024-02-01 10:00:00"),
            ticket("2", "f5", passenger="P2", status="RETRASADO")]
    schema = ", ".join(f"{c} string" for c in TICKET_COLUMNS + ("extract_file",))
    raw = spark.createDataFrame([tuple(r[c] for c in TICKET_COLUMNS + ("extract_file",))
                                 for r in rows], schema).withColumn(
        "extracted_at", F.lit(None).cast("timestamp_ntz"))

    def counted(root):
        return sorted(map(tuple, WarehouseStore(spark, root).counters().collect()))

    whole, stopped = tmp_folder + "/whole", tmp_folder + "/stopped"
    run_flight_etl(raw, whole, loaded_at=LOAD_TIME, files_per_commit=5)
    assert counted(whole) == [("f1", 1, 1, 0, 1, True), ("f2", 2, 1, 1, 2, True),
                              ("f3", 1, 0, 0, 0, False), ("f4", 1, 1, 0, 1, True),
                              ("f5", 1, 0, 1, 1, True)]

    # Stop while the facts of the second file are written, then before the third is committed.
    for method in ("write_facts", "commit"):
        real, calls = getattr(VersionWriter, method), []

        def failing(self, given, real=real, calls=calls):
            calls.append(given)
            if len(calls) == 2:
                raise InterruptedError
            return real(self, given)

        monkeypatch.setattr(VersionWriter, method, failing)
        with pytest.raises(InterruptedError):
            run_flight_etl(raw, stopped, loaded_at=LOAD_TIME)
        monkeypatch.setattr(VersionWriter, method, real)
    committed = len(counted(stopped))
    assert 0 < committed < 5
    run_flight_etl(raw, stopped, tmp_folder + "/export", LOAD_TIME)
    exported = {name for name in os.listdir(tmp_folder + "/export") if "=" in name}
    assert len(exported) == 5 - committed       # files committed before are not exported again
    assert counted(stopped) == counted(whole)
    assert stored_rows(WarehouseStore(spark, stopped)) == stored_rows(WarehouseStore(spark, whole))


def test_loads_write_only_changed_facts(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(warehouse_store, "MAX_PARTS", 2)
    store = WarehouseStore(spark, tmp_folder)
    sizes = []
    for n in range(4):
        load_batches(store, typed_batch(spark, [ticket(str(n), f"f{n}"), ticket("0", f"f{n}")][:n + 1]),
                     loaded_at=LOAD_TIME)
        sizes.append([spark.read.parquet(f).count() for f in store.latest().tables["fact_ticket"]])
        assert store.tables()["fact_ticket"].count() == n + 1
    assert sizes == [[1], [1, 2], [3], [3, 2]]


def test_facts_are_keyed_on_narrow_rows(spark, tmp_folder, monkeypatch):
    """Only ids and keys are stored and sorted to number new facts, never the whole rows."""
    seen = []
    for name in ("materialize", "number_rows"):
        step = getattr(facts, name)
        monkeypatch.setattr(facts, name, lambda df, *args, step=step: (
            seen.append(df.columns) or step(df, *args)))
    store = WarehouseStore(spark, tmp_folder + "/wh")
    load_batches(store, typed_batch(spark, [ticket("1", "f1"), ticket("1", "f2", delay="5"),
                                            ticket("2", "f2")]), loaded_at=LOAD_TIME)
    assert seen and all(len(columns) <= 4 for columns in seen)
    assert {(r.record_id, r.ticket_key, r.delay_min)
            for r in store.tables()["fact_ticket"].collect()} == {(1, 1, 5), (2, 2, 0)}


def test_facts_are_shuffled_without_natural_keys(spark, tmp_folder):
    store = WarehouseStore(spark, tmp_folder + "/wh")
    rows = prepare_load_rows(typed_batch(spark, [ticket("1", "f1"), ticket("2", "f1")]))
    dims = store.tables()
    links = spark.createDataFrame(
        [], "batch string, passenger_id string, t_s bigint, passenger_key bigint")
    plan = facts.upsert_facts(dims["fact_ticket"], rows, dims, links, LOAD_TIME) \
        ._jdf.queryExecution().optimizedPlan()
    windows = [line for line in plan.toString().splitlines() if "Window [lead(batch" in line]
    assert len(windows) == 1
    below = plan.toString().split(windows[0])[1].splitlines()[1]
    assert "airline_key" in below and "airline_code" not in below and "cabin_class" not in below
