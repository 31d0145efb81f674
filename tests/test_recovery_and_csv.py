"""Recovery of rejected files and loads of CSV texts, on tickets made up for the tests."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_load import LOAD_TIME, ticket, typed_batch
from tidystar import jobs
from tidystar.plans.csv_landing import load_clean_csv, load_csv_texts
from tidystar.plans.flights import run_clean_file_load
from tidystar.schemas import TICKET_COLUMNS
from tidystar.sources.csv_texts import UnreadableFile, read_csv_texts, read_records
from tidystar.sources.warehouse_store import WarehouseStore


def test_records():
    text = '﻿a,b,c\r\n\r\n1,"x, ""y""\r\nz",3\r\n4\n\n"5",,"6"'
    assert list(read_records(text)) == [["a", "b", "c"], ["1", 'x, "y"\r\nz', "3"], ["4"],
                                        ["5", "", "6"]]
    assert list(read_records("a,b")) == [["a", "b"]]
    for broken in ["", "\n\r\n", "a,b\n1,2,3\n", 'a,b\n1,"2\n3,4\n', 'a,b\n1,"']:
        with pytest.raises(UnreadableFile):
            list(read_records(broken))


def csv_text(rows, columns=TICKET_COLUMNS, extra=(), line_end="\n"):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow([*extra, *columns])
    writer.writerows([[*("x," for _ in extra), *(row.get(c) for c in columns)] for row in rows])
    return out.getvalue()


def test_every_status_of_csv_files(spark, tmp_folder):
    one, two = ticket("1", None), ticket("2", None, passenger="P2")
    texts = {
        "a.csv": "﻿" + csv_text([one, two, two], TICKET_COLUMNS[::-1], ["gate"], "\r\n"),
        "b.csv": csv_text([one | {"status": "RETRASADO"}]).rstrip("\n"),
        "c.csv": "", "d.csv": csv_text([]), "e.csv": csv_text([one]) + ",".join("x" * 27),
        "f.csv": csv_text([one]) + '"open', "g.csv": csv_text([one], TICKET_COLUMNS[2:]),
        "h.csv": csv_text([ticket("9", None, age="131")]), "i.csv": None}
    files = spark.createDataFrame(list(texts.items()), "file_name string, content string")
    found = load_csv_texts(files, tmp_folder + "/wh", tmp_folder + "/out", LOAD_TIME, 100)
    assert sorted(map(tuple, found.collect())) == [
        ("a.csv", "loaded", None, 2, 2, 0, 2), ("b.csv", "loaded", None, 1, 0, 1, 1),
        ("c.csv", "unreadable", None, 0, 0, 0, 0), ("d.csv", "loaded", None, 0, 0, 0, 0),
        ("e.csv", "unreadable", None, 0, 0, 0, 0), ("f.csv", "unreadable", None, 0, 0, 0, 0),
        ("g.csv", "missing_columns", "airline_code, record_id", 0, 0, 0, 0),
        ("h.csv", "rejected", None, 1, 0, 0, 0), ("i.csv", "unreadable", None, 0, 0, 0, 0)]
    facts = WarehouseStore(spark, tmp_folder + "/wh").tables()["fact_ticket"]
    assert sorted(r.record_id for r in facts.collect()) == [1, 2]
    exported = tmp_folder + "/out/extract_file=a.csv"
    assert sum(len(list(read_records(r.content))) - 1
               for r in read_csv_texts(spark, exported).collect()) == 2
    result = load_clean_csv(spark, exported, tmp_folder + "/clean", "a", LOAD_TIME)
    assert tuple(result.counters.first()) == ("a", 2, 2, 0, 2, True)


def test_clean_file_without_a_column_is_reported_and_loads_later(spark, tmp_folder):
    whole = typed_batch(spark, [ticket("1", "a"), ticket("2", "a")]).select(
        *[F.col(c).cast("string") for c in TICKET_COLUMNS])
    result = run_clean_file_load(whole.drop("seat"), tmp_folder, "a", LOAD_TIME)
    assert [tuple(r) for r in result.counters.collect()] == [("a", 2, 0, 0, 0, False)]
    assert [tuple(r) for r in result.failures.collect()] == [("a", "column:seat", 1)]
    assert result.version is None and not WarehouseStore(spark, tmp_folder).exists()
    result = run_clean_file_load(whole, tmp_folder, "a", LOAD_TIME)
    assert [tuple(r) for r in result.counters.collect()] == [("a", 2, 2, 0, 2, True)]


def test_recovered_rows_add_up(spark):
    folder = data_dir("sf0.001")
    found = jobs.recover_rejected_files(spark, folder).collect()
    rejected = {r.extract_file for r in jobs.failed_load_report(spark, folder).collect()}
    assert {r.extract_file for r in found} == rejected
    assert all(r.cleaned_rows == r.quarantined + r.stale + r.updated + r.inserted for r in found)
    assert all(r.quarantined > 0 for r in found)
