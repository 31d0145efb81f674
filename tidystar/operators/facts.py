"""Fact assembly and the record-id upsert.

A ticket re-sent in several batches keeps one fact row: its values come from the last batch
that carried it and its ``ticket_key`` from the first.  Facts absent from the loaded batches are
neither read whole nor written; nothing is deleted.  Dimension keys come from equi-joins on the
canonical natural keys (small dimensions are broadcast by adaptive execution once their size
is known); the passenger key comes from the point-in-time links of the history merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystar.functions.keys import effective_time, epoch_seconds, ts_literal
from tidystar.operators.surrogate import max_key, number_rows
from tidystar.schemas import FACT_TICKET, UNKNOWN
from tidystar.session import materialize

#: Fact columns that do not come from a batch's row and its dimensions.
_ADDED_COLUMNS = ("ticket_key", "passenger_key", "loaded_at", "ticket_count")


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per record id: the values of its last batch."""
    loads = Window.partitionBy("record_id").orderBy("batch")
    return (rows.withColumn("_later", F.lead("batch").over(loads))
            .filter(F.col("_later").isNull()).drop("_later"))


def _lookup(df: DataFrame, dim: DataFrame, on: dict[str, str], key: str, alias: str
            ) -> DataFrame:
    """Left join ``dim`` on natural keys (fact column -> dim column); a miss gives key 0."""
    right = dim.select(*[F.col(d).alias(f) for f, d in on.items()], F.col(key).alias(alias))
    return (df.join(right, list(on), "left")
            .withColumn(alias, F.coalesce(F.col(alias), F.lit(0).cast(right.schema[alias]
                                                                       .dataType))))


def attach_keys(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Surrogate keys for each ticket row from the dimensions."""
    df = _lookup(rows, dims["dim_airline"], {"airline_code": "airline_code"},
                 "airline_key", "airline_key")
    df = _lookup(df, dims["dim_flight"], {"flight_number": "flight_number",
                                          "aircraft_type": "aircraft_type"},
                 "flight_key", "flight_key")
    df = _lookup(df, dims["dim_airport"], {"origin_airport": "airport_code"},
                 "airport_key", "origin_key")
    df = _lookup(df, dims["dim_airport"], {"destination_airport": "airport_code"},
                 "airport_key", "destination_key")
    df = _lookup(df, dims["dim_status"], {"status": "status"}, "status_key", "status_key")
    return _lookup(df, dims["dim_sale"], {c: c for c in ("sales_channel", "payment_method",
                                                         "currency", "cabin_class")},
                   "sale_key", "sale_key")


def ticket_keys(stored: DataFrame, rows: DataFrame, links: DataFrame) -> DataFrame:
    """(record_id, ticket_key, passenger_key) of every record id in ``rows``.

    The passenger key is the one linked when the last batch was applied.
    """
    linked = (rows.select("record_id", "batch", "passenger_id",
                          epoch_seconds("effective_time").alias("t_s"))
              .join(links, ["batch", "passenger_id", "t_s"], "left")
              .withColumn("passenger_key",
                          F.when(F.col("passenger_id") == UNKNOWN, F.lit(0).cast("bigint"))
                          .otherwise(F.col("passenger_key")))
              .groupBy("record_id").agg(F.max_by("passenger_key", "batch").alias("passenger_key"),
                                        F.min("batch").alias("_first")))
    # Written once: both the matched ids and the ids needing new keys are read from it.
    known = materialize(linked.join(stored.select("record_id", "ticket_key"), "record_id", "left"),
                        "ticket-keys")
    new = number_rows(known.filter(F.col("ticket_key").isNull()).drop("ticket_key"),
                      ["_first", "record_id"], "ticket_key", max_key(stored, "ticket_key"))
    columns = ("record_id", "ticket_key", "passenger_key")
    return known.filter(F.col("ticket_key").isNotNull()).select(*columns).unionByName(
        new.select(*columns))


def upsert_facts(stored: DataFrame, rows: DataFrame, dims: dict[str, DataFrame],
                 links: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The facts that the batches in ``rows`` add or replace.

    Matched record ids keep their ``ticket_key``; new ones are keyed after the stored maximum
    in order of their first batch and record id.  Every inserted or updated row is stamped
    with ``loaded_at`` (UTC).  Dimension keys replace the natural keys first, so the rows that are
    shuffled by record id, once, are short.
    """
    columns = [c for c in FACT_TICKET.fieldNames() if c not in _ADDED_COLUMNS]
    keyed = latest_rows(attach_keys(rows, dims).select("batch", *columns)).join(
        ticket_keys(stored, rows, links), "record_id")
    made = {"loaded_at": ts_literal(loaded_at.replace(microsecond=0)),
            "ticket_count": F.lit(1).cast("smallint")}
    return keyed.select(*[made.get(f.name, F.col(f.name).cast(f.dataType)).alias(f.name)
                          for f in FACT_TICKET.fields])


def outdated_links(facts: DataFrame, passengers: DataFrame) -> DataFrame:
    """Facts whose passenger version is not the one valid at their effective time.

    Returns the facts with ``new_key``, ``passenger_id``, ``effective_time``, ``old_valid_from``
    and ``new_valid_from``.  Facts and versions are merged by time within a passenger and day;
    days that begin without a version take the last one before them.  So a passenger with very
    many tickets is spread over many tasks.
    """
    versions = passengers.filter("passenger_key <> 0").select(
        "passenger_id", F.col("valid_from").alias("at"),
        F.struct(F.col("valid_from").alias("start"), F.col("passenger_key").alias("key"))
        .alias("version"))
    known = versions.select("passenger_id", F.col("version.key").alias("passenger_key"),
                            F.col("at").alias("old_valid_from"))
    tickets = (facts.select("record_id", "passenger_key",
                            effective_time("booking_ts", "departure_ts").alias("at"))
               .join(known, "passenger_key"))
    rows = (tickets.unionByName(versions, allowMissingColumns=True)
            .withColumn("day", F.col("at").cast("date")))
    # A version comes before a ticket of the same time.
    in_order = Window.partitionBy("passenger_id", "day").orderBy("at", F.col("record_id").isNotNull())
    merged = rows.withColumn("found", F.last("version", ignorenulls=True).over(in_order))
    days = rows.groupBy("passenger_id", "day").agg(F.max("version").alias("last"))
    earlier = Window.partitionBy("passenger_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    borders = days.select("passenger_id", "day",
                          F.last("last", ignorenulls=True).over(earlier).alias("border"))
    linked = (merged.filter("record_id is not null").join(borders, ["passenger_id", "day"])
              .withColumn("found", F.coalesce("found", "border"))
              .filter(F.col("found.start") != F.col("old_valid_from"))
              .select("record_id", "passenger_id", F.col("at").alias("effective_time"),
                      "old_valid_from", F.col("found.start").alias("new_valid_from"),
                      F.col("found.key").alias("new_key")))
    return facts.join(linked, "record_id")


#: The columns of a fact with its natural keys, as reports and change feeds show it.
FACT_VALUES = (
    "occurrence_id", "airline_code", "flight_number", "aircraft_type", "origin_airport",
    "destination_airport", "status", "sales_channel", "payment_method", "currency", "cabin_class",
    "passenger_id", "departure_ts", "arrival_ts", "booking_ts", "seat", "duration_min", "delay_min",
    "price", "price_usd", "bags_total", "bags_checked", "ticket_count")


def fact_changes(rows: DataFrame) -> DataFrame:
    """What each batch of load-ready ``rows`` changed in the fact table.

    One row per batch and record id that was new ('insert') or whose values differ from those
    loaded before it ('update'), with the names of the columns that differ and the new values.
    """
    values = rows.withColumn("ticket_count", F.lit(1).cast("smallint")).select(
        "batch", "record_id", *FACT_VALUES)
    loads = Window.partitionBy("record_id").orderBy("batch")
    before = values.withColumn("old", F.lag(F.struct(*FACT_VALUES)).over(loads))
    differing = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(FACT_VALUES)]),
        lambda name: name.isNotNull())
    return (before.withColumn("differing", differing)
            .filter("old is null or size(differing) > 0")
            .select(F.col("batch").alias("extract_file"), "record_id",
                    F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
                    F.when(F.col("old").isNotNull(), F.concat_ws(",", "differing"))
                    .alias("changed_columns"), *FACT_VALUES))
