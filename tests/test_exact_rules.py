"""Edge cases of parsing, averages and CSV headers, with expected values written out."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidystar.functions import parse
from tidystar.operators import analytics
from tidystar.sources.csv_files import read_csv_strings


def test_average_delay_is_rounded_once(spark):
    # 3389 / 282 = 12.0177304964...
    fact = spark.range(282).select(
        F.when(F.col("id") == 0, 3389 - 281 * 12).otherwise(12).alias("delay_min"))
    assert analytics.average_delay({"fact_ticket": fact}).first()[0] == Decimal("12.017730")
    halves = spark.createDataFrame([(1,), (0,), (None,)], "delay_min int")
    assert analytics.average_delay({"fact_ticket": halves}).first()[0] == Decimal("0.500000")
    assert analytics.average_delay({"fact_ticket": halves.limit(0)}).first()[0] is None


def test_dates_match_the_whole_text(spark):
    rows = spark.createDataFrame([("2024-03-05",), ("2024-03-05\n",)], "x string")
    got = [r[0] for r in rows.select(parse.parse_date("x")).collect()]
    assert got == [dt.date(2024, 3, 5), None]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\r\n2,1\r\n")
    (tmp_path / "c.csv").write_text('x,y,note\n1,2,"a\nb"\n')
    (tmp_path / "d.csv").write_text("")
    got = read_csv_strings(spark, str(tmp_path)).select("x", "y", "note").collect()
    assert sorted(map(tuple, got), key=repr) == [("1", "2", "a\nb"), ("1", "2", None), ("1", "2", None)]
