"""Prepare typed ticket rows for the warehouse: re-typing, canonical keys and conformed measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystar.functions.keys import date_key, effective_time, occurrence_id
from tidystar.functions.parse import (
    coerce_numeric, parse_export_timestamp, whole_number,
)
from tidystar.functions.text import canonical_key, trimmed_or
from tidystar.schemas import (
    PRICE_MEASURES, RESTORED_NUMERIC_COLUMNS, SMALLINT_MEASURES,
    TIMESTAMP_COLUMNS, UNKNOWN_AIRLINE_NAME,
)

# Natural-key columns canonicalised at load (trimmed, upper-cased, null or empty to UNKNOWN).
KEY_COLUMNS = ("airline_code", "flight_number", "aircraft_type", "origin_airport",
               "destination_airport", "status", "sales_channel", "payment_method", "currency",
               "cabin_class", "passenger_id")


def restore_types(df: DataFrame) -> DataFrame:
    """Re-type an exported (already cleaned) ticket file read as text.

    record_id becomes a 64-bit whole number, the three timestamps are parsed from the export
    layout, the seven numeric columns go through coerce_numeric; other columns pass unchanged.
    """
    exprs = {"record_id": whole_number("record_id")}
    exprs.update({c: parse_export_timestamp(c) for c in TIMESTAMP_COLUMNS})
    exprs.update({c: coerce_numeric(c) for c in RESTORED_NUMERIC_COLUMNS})
    return df.withColumns(exprs)


def smallint_measure(c):
    """Truncate toward zero into a 16-bit integer; out of range gives null."""
    return F.col(c).try_cast("smallint") if isinstance(c, str) else c.try_cast("smallint")


def money(c):
    """Two decimals, halves away from zero, in decimal(12,2); too large gives null."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("decimal(12,2)")


def conform_measures(df: DataFrame) -> DataFrame:
    """Warehouse-typed measures next to the cleaned row's ``record_id`` and batch column."""
    out = {c: smallint_measure(c) for c in SMALLINT_MEASURES}
    out.update({target: money(source) for source, target in PRICE_MEASURES})
    return df.withColumns(out)


def prepare_load_rows(typed: DataFrame, batch_col: str = "extract_file") -> DataFrame:
    """One load-ready row per typed ticket row of a batch.

    ``typed`` holds the 26 ticket columns with timestamps and numbers already typed and
    ``record_id`` either as text or as a whole number.  The result carries the batch name,
    the integer record id, canonical natural keys, passenger attributes, the effective time,
    the occurrence id, date keys and conformed measures (null bag counts as 0).
    """
    rid = typed["record_id"]
    rid_long = rid.cast("bigint") if typed.schema["record_id"].dataType.typeName() != "string" \
        else whole_number(rid)
    bags = {c: F.coalesce(smallint_measure(c), F.lit(0).cast("smallint"))
            for c in ("bags_total", "bags_checked")}
    return typed.select(
        F.col(batch_col).alias("batch"),
        rid_long.alias("record_id"),
        occurrence_id("airline_code", "flight_number", "departure_datetime")
        .alias("occurrence_id"),
        *[canonical_key(c).alias(c) for c in KEY_COLUMNS],
        trimmed_or("airline_name", UNKNOWN_AIRLINE_NAME).alias("airline_name"),
        canonical_key("passenger_gender").alias("gender"),
        smallint_measure("passenger_age").alias("age"),
        canonical_key("passenger_nationality").alias("nationality"),
        effective_time("booking_datetime", "departure_datetime").alias("effective_time"),
        F.col("departure_datetime").alias("departure_ts"),
        F.col("arrival_datetime").alias("arrival_ts"),
        F.col("booking_datetime").alias("booking_ts"),
        date_key("departure_datetime").alias("departure_date_key"),
        date_key("arrival_datetime").alias("arrival_date_key"),
        date_key("booking_datetime").alias("booking_date_key"),
        F.col("seat"),
        smallint_measure("duration_min").alias("duration_min"),
        smallint_measure("delay_min").alias("delay_min"),
        money("ticket_price").alias("price"),
        money("ticket_price_usd_est").alias("price_usd"),
        bags["bags_total"].alias("bags_total"),
        bags["bags_checked"].alias("bags_checked"),
    )

