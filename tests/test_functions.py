import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidystar.functions import keys, parse, text


def _apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_whitespace(spark):
    got = _apply(spark, text.normalize_whitespace,
                 ["\ta \n b ", "a  b", "  ", None, "x  y", "p\x1cq", "Ñandú  Air"])
    assert got == ["a b", "a b", "", None, "x y", "p q", "Ñandú Air"]


def test_standardize_and_recode(spark):
    assert _apply(spark, text.standardize_code, [" On  Time ", "a tiempo", "Cancelled"]) == [
        "ON TIME", "A TIEMPO", "CANCELLED"]
    assert _apply(spark, text.recode_synonyms,
                  [" male ", "Femenino", "x", None, "No binario", "MASCULINO", "  "]) == [
        "M", "F", "X", None, "NO BINARIO", "M", ""]
    assert _apply(spark, text.expand_labels, [" m ", "masculino", "Femenino", None, "f"]) == [
        "Masculino", "MASCULINO", "FEMENINO", None, "Femenino"]


def test_title_case(spark):
    got = _apply(spark, text.title_case,
                 ["o'brien", "ANA-MARÍA", "jetBLUE", "a320neo", None, "  ", "josé  quídarez"])
    assert got == ["O'Brien", "Ana-María", "Jetblue", "A320Neo", None, "", "José Quídarez"]


def test_canonical_key(spark):
    got = _apply(spark, text.canonical_key, [" p1 ", "grp0000000", "", None, " a  b ", "\t"])
    assert got == ["P1", "GRP0000000", "UNKNOWN", "UNKNOWN", "A  B", "UNKNOWN"]


def test_parse_date(spark):
    got = _apply(spark, parse.parse_date,
                 ["2024-03-05", "5/3/2024", "2024/03/05", "03/25/2024", "2021-02-30",
                  " 2024-03-05", "05-03-2024", "05/01/2023", "abc", None])
    d = dt.date
    assert got == [d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5), None, None, None, None,
                   d(2023, 1, 5), None, None]


def test_parse_timestamp(spark):
    got = _apply(spark, parse.parse_timestamp,
                 ["05/03/2024 07:05", "5/3/2024 7:5", "2024-03-05 07:05", "2024-03-05  07:05",
                  "03-05-2024 12:30 AM", "03-05-2024 12:30 PM", "03-05-2024 01:30 pm",
                  "2024-03-05", "31/02/2024 10:00", "TBD", "2024-03-05T07:05:00",
                  "2024-03-05 07:05:09", None, "03-05-2024 00:30 AM"])
    t = dt.datetime
    assert got == [t(2024, 3, 5, 7, 5), t(2024, 3, 5, 7, 5), t(2024, 3, 5, 7, 5),
                   t(2024, 3, 5, 7, 5), t(2024, 3, 5, 0, 30), t(2024, 3, 5, 12, 30),
                   t(2024, 3, 5, 13, 30), None, None, None, None, t(2024, 3, 5, 7, 5, 9),
                   None, None]


def test_parse_money(spark):
    got = _apply(spark, parse.parse_money,
                 ["Q 12,50", "1,234", "Q.50", "-5", "(5)", "1e3", "$1,234.56", "Q. 12.50",
                  "abc", "5-", "-12.00", "1,234.50", "gratis", None, "USD 1234.50"])
    assert got == [12.5, 1.234, 0.5, -5.0, 5.0, 13.0, None, None, None, None, -12.0, None,
                   None, None, 1234.5]


def test_coerce_numeric(spark):
    got = _apply(spark, parse.coerce_numeric,
                 ["34", "34.0", "1e1", "-0.5", "45,5", "12d", "abc", "inf", "NaN", "0x1p3",
                  "", " 12 ", ".5", None, "1e400"])
    assert got == [34.0, 34.0, 10.0, -0.5, None, None, None, None, None, None, None, 12.0,
                   0.5, None, None]


def test_whole_number_and_kind(spark):
    vals = ["123", " 123 ", "123.0", "1e3", "1.5", "R-12", None, "12345678901234567"]
    assert _apply(spark, parse.whole_number, vals) == [
        123, 123, 123, 1000, None, None, None, 12345678901234567]
    assert _apply(spark, parse.number_kind, vals) == [
        "whole", "whole", "whole", "whole", "fractional", "not_numeric", "null", "whole"]


def test_keys(spark):
    df = spark.createDataFrame(
        [("aa", "f1", dt.datetime(2024, 3, 5, 7, 5, 9)), ("aa", "f1", None),
         (None, " df 764 ", dt.datetime(2023, 12, 31, 23, 59, 59))],
        "a string, f string, d timestamp_ntz")
    rows = df.select(keys.occurrence_id("a", "f", "d").alias("o"),
                     keys.date_key("d").alias("k")).collect()
    assert [tuple(r) for r in rows] == [
        ("AA|F1|20240305T070509", 20240305), ("AA|F1|UNKNOWN", 0),
        ("UNKNOWN|DF 764|20231231T235959", 20231231)]


def test_effective_time(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2024, 1, 1), t(2024, 2, 1)), (None, t(2024, 2, 1)),
                                (None, None)], "b timestamp_ntz, d timestamp_ntz")
    got = [r[0] for r in df.select(keys.effective_time("b", "d")).collect()]
    assert got == [t(2024, 1, 1), t(2024, 2, 1), t(1900, 1, 1)]


@pytest.mark.parametrize("value,expected", [("2024-03-05 07:05:09", dt.datetime(2024, 3, 5, 7, 5, 9)),
                                            ("2024-03-05 07:05", dt.datetime(2024, 3, 5, 7, 5)),
                                            ("2024-03-05", dt.datetime(2024, 3, 5)),
                                            ("5/3/2024 7:05", None)])
def test_parse_export_timestamp(spark, value, expected):
    assert _apply(spark, parse.parse_export_timestamp, [value]) == [expected]
