"""Surrogate-key numbering and per-key numbering without whole-key windows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidystar.operators.analytics import number_within
from tidystar.operators.surrogate import number_rows


def test_number_rows_is_dense_ordered_and_offset(spark):
    rng = random.Random(3)
    rows = [(f"f{rng.randint(1, 9)}", rng.randint(0, 10**9)) for _ in range(3000)]
    rows = list({r[1]: r for r in rows}.values())       # unique natural keys
    df = spark.createDataFrame(rows, "first string, nk bigint").repartition(13)
    keyed = number_rows(df, ["first", "nk"], "key", start=100).collect()
    got = sorted(keyed, key=lambda r: (r["first"], r["nk"]))
    assert [r.key for r in got] == list(range(101, 101 + len(rows)))


def test_number_rows_bounded_matches_distributed(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "z"), ("a", "y")], "first string, nk string")
    bounded = {tuple(r) for r in number_rows(df, ["first", "nk"], "k", 5, "int", True)
               .collect()}
    spread = {tuple(r) for r in number_rows(df, ["first", "nk"], "k", 5, "int").collect()}
    assert bounded == spread == {("a", "y", 6), ("a", "z", 7), ("b", "x", 8)}


def test_number_within_equals_row_number(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = [(f"P{rng.randint(1, 4)}", base + dt.timedelta(hours=rng.randint(0, 2000)))
            for _ in range(500)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "pid string, ts timestamp_ntz")
    got = {(r.pid, r.ts): r.n for r in
           number_within(df, "pid", "ts", F.to_date("ts"), "n").collect()}
    expected = {}
    for pid in {p for p, _ in rows}:
        for i, ts in enumerate(sorted(t for p, t in rows if p == pid), start=1):
            expected[(pid, ts)] = i
    assert got == expected
