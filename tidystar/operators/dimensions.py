"""Dimension maintenance: unknown members, the date dimension, insert-only dimensions
(role-playing airports, composite flights, the sale junk dimension, statuses) and the
Type 1 airline dimension.

Members are found with ``distinct``-style aggregations (partial aggregation before the
shuffle) and compared with the stored dimension by anti-join; only new members get keys.
A new member's key follows the first batch that brought it, then its natural key, so loading
batches one by one or many at once gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystar.functions.keys import EARLY_TIME, OPEN_END, date_key
from tidystar.operators.surrogate import max_key, number_rows
from tidystar.schemas import (
    DAY_NAMES, MONTH_NAMES, UNKNOWN, UNKNOWN_AIRLINE_NAME, UNKNOWN_DATE_NAME,
    WAREHOUSE_SCHEMAS,
)

# Insert-only dimensions whose members come from small fixed vocabularies at every data size.
BOUNDED = ("dim_airport", "dim_status", "dim_sale", "dim_airline")

# Natural key columns and surrogate key column of each insert-only dimension.
INSERT_ONLY = {
    "dim_airport": (("airport_code",), "airport_key"),
    "dim_flight": (("flight_number", "aircraft_type"), "flight_key"),
    "dim_status": (("status",), "status_key"),
    "dim_sale": (("sales_channel", "payment_method", "currency", "cabin_class"), "sale_key"),
}


def unknown_member_rows(table: str) -> list[tuple]:
    """The key-0 'unknown' member of each dimension (facts have none)."""
    return {
        "dim_date": [(0, None, None, None, UNKNOWN_DATE_NAME, None, None, None,
                      UNKNOWN_DATE_NAME, False)],
        "dim_airline": [(0, UNKNOWN, UNKNOWN_AIRLINE_NAME)],
        "dim_airport": [(0, UNKNOWN)],
        "dim_passenger": [(0, UNKNOWN, UNKNOWN, None, UNKNOWN, EARLY_TIME, OPEN_END, True)],
        "dim_flight": [(0, UNKNOWN, UNKNOWN)],
        "dim_status": [(0, UNKNOWN)],
        "dim_sale": [(0, UNKNOWN, UNKNOWN, UNKNOWN, UNKNOWN)],
        "fact_ticket": [],
    }[table]


def seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Empty warehouse tables holding only their unknown members."""
    return {t: spark.createDataFrame(unknown_member_rows(t), schema)
            for t, schema in WAREHOUSE_SCHEMAS.items()}


def date_rows(dates: DataFrame, column: str = "date") -> DataFrame:
    """Date dimension rows for a column of dates (Monday is ISO weekday 1)."""
    d = F.col(column)
    month = F.month(d)
    iso = F.weekday(d) + 1
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).cast("tinyint").alias("day"),
        month.cast("tinyint").alias("month"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month).alias("month_name"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        iso.cast("tinyint").alias("iso_weekday"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), iso).alias("day_name"),
        (iso >= 6).alias("is_weekend"),
    )


def observed_dates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct calendar dates of the non-null timestamps in ``columns``."""
    return (rows.select(F.explode(F.array(*[F.col(c).cast("date") for c in columns]))
                        .alias("date"))
            .filter(F.col("date").isNotNull()).distinct())


def load_dim_date(stored: DataFrame, rows: DataFrame,
                  columns: Sequence[str] = ("departure_ts", "arrival_ts", "booking_ts")
                  ) -> DataFrame:
    """Insert each observed date not yet stored; stored dates never change."""
    new = observed_dates(rows, columns).join(
        stored.filter(F.col("date").isNotNull()).select("date"), "date", "left_anti")
    return stored.unionByName(date_rows(new))


def _members(rows: DataFrame, table: str) -> DataFrame:
    """(natural key..., batch) pairs a batch brings to an insert-only dimension."""
    if table == "dim_airport":
        return rows.select(F.explode(F.array("origin_airport", "destination_airport"))
                           .alias("airport_code"), "batch")
    nk, _ = INSERT_ONLY[table]
    return rows.select(*nk, "batch")


def load_insert_only(stored: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """Add members not yet stored, keyed after the stored maximum; existing rows unchanged."""
    nk, key = INSERT_ONLY[table]
    # Repeated pairs go first: a hash aggregation drops them, the minimum of a text needs a sort.
    firsts = _members(rows, table).distinct().groupBy(*nk).agg(F.min("batch").alias("_first"))
    new = firsts.join(stored.select(*nk), list(nk), "left_anti")
    keyed = number_rows(new, ["_first", *nk], key, max_key(stored, key), "int",
                        bounded=table in BOUNDED)
    return stored.unionByName(keyed.select(*stored.columns))


def load_dim_airline(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Type 1 airline dimension: the last loaded name per code overwrites the stored one.

    Within a batch the row with the greatest record id wins; across batches the later batch.
    Member 0 ('UNKNOWN') is never renamed.
    """
    latest = (rows.filter(F.col("airline_code") != UNKNOWN)
              .groupBy("airline_code")
              .agg(F.max_by("airline_name", F.struct("batch", "record_id")).alias("_name"),
                   F.min("batch").alias("_first")))
    known = stored.filter(F.col("airline_key") != 0)
    updated = (known.join(latest, "airline_code", "left")
               .select("airline_key", "airline_code",
                       F.coalesce("_name", "airline_name").alias("airline_name")))
    new = latest.join(stored.select("airline_code"), "airline_code", "left_anti")
    keyed = number_rows(new, ["_first", "airline_code"], "airline_key",
                        max_key(stored, "airline_key"), "int", bounded=True)
    return (stored.filter(F.col("airline_key") == 0).unionByName(updated)
            .unionByName(keyed.select("airline_key", "airline_code",
                                      F.col("_name").alias("airline_name"))))

