"""Customer and ticket cleaning, profiles and CSV round trips on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidystar import jobs
from tidystar.operators import cleaning, profiling
from tidystar.operators.cleaning import (
    clean_customers, clean_tickets, drop_stored_duplicates,
)
from tidystar.schemas import CUSTOMER_COLUMNS
from tidystar.sources.csv_files import read_csv_strings, write_csv
from tidystar.sources.landing import apply_null_tokens

# Made-up customers: odd spacing, case, synonyms, layouts, junk amounts and a repeated row.
CUSTOMERS = [
    ("1", " ana-maría  lópez ", " f ", "2024-03-05", "Q 12,50", "  ciudad  nueva ", "REGULAR"),
    ("2", "O'BRIEN", "masculino", "5/3/2024", "(5)", None, "premium"),
    ("3", None, None, "03/25/2024", "abc", "villa", None),
    ("4", "  ", "M", "2024/03/05", None, "NA", "frecuente"),
    ("4", "  ", "M", "2024/03/05", None, "NA", "frecuente"),
    ("5", "jorge", "x", "NULL", "$1,234.56", "x", "y"),
]


def customers(spark):
    df = spark.createDataFrame(CUSTOMERS, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    return apply_null_tokens(df)


def test_clean_customers_recipe(spark):
    got = {r.customer_id: r for r in clean_customers(customers(spark)).collect()}
    assert len(got) == 5
    assert tuple(got["1"]) == ("1", "Ana-María López", "Femenino", dt.date(2024, 3, 5), 12.5,
                               "Ciudad Nueva", "Regular")
    assert tuple(got["2"]) == ("2", "O'Brien", "MASCULINO", dt.date(2024, 3, 5), 5.0,
                               "Desconocida", "Premium")
    assert tuple(got["3"]) == ("3", "Desconocido", "Desconocido", None, 0.0, "Villa",
                               "Desconocida")
    # Blank text becomes '' and is not filled; 'NA' is a missing token, so city is filled.
    assert tuple(got["4"]) == ("4", "", "Masculino", dt.date(2024, 3, 5), 0.0, "Desconocida",
                               "Frecuente")
    assert got["5"].spend == 0.0 and got["5"].signup_date is None and got["5"].gender == "X"


def test_profiles(spark):
    raw = customers(spark)
    missing = {r.column_name: r.missing for r in profiling.profile_missing(raw).collect()}
    assert missing == {"customer_id": 0, "name": 3, "gender": 1, "signup_date": 1, "spend": 2,
                       "city": 3, "category": 1}
    audit = {r.stage: (r.row_count, r.duplicate_rows)
             for r in profiling.row_audit({"before": raw,
                                           "after": clean_customers(raw)}).collect()}
    assert audit == {"before": (6, 1), "after": (5, 0)}
    report = {r.column_name: r for r in profiling.quality_report(raw, clean_customers(raw))
              .collect()}
    assert report["name"].missing_before == 3 and report["name"].missing_after == 0
    assert report["signup_date"].type_after == "date"
    assert report["spend"].type_after == "double"
    schema = profiling.profile_schema(raw).collect()
    assert [r.position for r in schema] == list(range(1, 8))
    assert {r.total_rows for r in schema} == {6}


def test_csv_round_trip(spark, tmp_folder):
    cleaned = clean_customers(customers(spark))
    write_csv(cleaned, tmp_folder + "/out")
    back = read_csv_strings(spark, tmp_folder + "/out", tokens=("",))
    retyped = back.select(
        "customer_id", F.coalesce("name", F.lit("")).alias("name"), "gender",
        F.col("signup_date").cast("date").alias("signup_date"),
        F.col("spend").cast("double").alias("spend"), "city", "category")
    assert sorted(map(tuple, retyped.collect()), key=repr) == \
        sorted(map(tuple, cleaned.collect()), key=repr)


def test_ticket_cleaning_keeps_resent_rows(spark):
    raw = jobs.raw_tickets(spark, data_dir("sf0.001"))
    cleaned = clean_tickets(raw)
    assert cleaned.count() == cleaned.distinct().count()
    assert cleaned.count() <= raw.count()
    resent = cleaned.groupBy("record_id").agg(F.countDistinct("extract_file").alias("n"))
    assert resent.filter("n > 1").count() > 0
    assert dict(cleaned.dtypes)["departure_datetime"] == "timestamp_ntz"
    assert dict(cleaned.dtypes)["passenger_age"] == "double"


def test_stored_duplicates_are_dropped_without_shuffling_all_rows(spark, monkeypatch):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, None, None), (1, None, None), (None, "1", 2.0),
            (2, "b", 1.0), (None, None, None)]
    df = spark.createDataFrame(rows, "id int, name string, amount double")
    expected = sorted(map(str, [(1, "a", 0.0), (1, None, None), *rows[4:]]))

    def values(result):
        return sorted(str((r.id, r.name, r.amount and r.amount + 0.0)).replace("-0.0", "0.0")
                      for r in result.collect())

    kept = drop_stored_duplicates(df)
    assert values(kept) == expected
    once = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in once and once.count("Aggregate") == 1
    monkeypatch.setattr(cleaning, "MAX_REPEATED_DIGESTS", 0)
    assert values(drop_stored_duplicates(df)) == expected
