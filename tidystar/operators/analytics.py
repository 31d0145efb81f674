"""Analytical queries over the star schema.

Each takes the warehouse tables (a mapping of name to DataFrame) and returns a small result.
Fact-to-dimension joins are equi-joins on surrogate keys; distinct flight counts are exact
``count(distinct occurrence_id)`` aggregations (Spark plans them as a two-level aggregation
that first de-duplicates per group and key, so a busy flight or airline never funnels all its
rows into one task), and the ``approx_*`` variants use HyperLogLog++ sketches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystar.functions.keys import ts_literal
from tidystar.schemas import UNKNOWN

Tables = Mapping[str, DataFrame]

# Status label that marks a cancelled flight (statuses are not translated between languages).
CANCELLED_LABELS = ("CANCELADO",)


def _half_up(c: Column, scale: int, precision: int) -> Column:
    """Round an exact decimal to ``scale`` digits, halves away from zero."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def _exact_mean(total: Column, count: Column) -> Column:
    """A mean of whole numbers rounded once to 6 digits, halves away from zero.

    Decimal division rounds before the result can be rounded, so the digits are found by
    whole-number division: twice the millionfold sum plus the count, by twice the count.
    """
    million = F.abs(total).cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    digits = F.call_function("div", million + count.cast("decimal(19,0)"),
                             count.cast("decimal(19,0)") * F.lit(2).cast("decimal(1,0)"))
    mean = digits.cast("decimal(14,0)") * F.lit("0.000001").cast("decimal(7,6)")
    return F.when(count > 0, F.when(total < 0, -mean).otherwise(mean).cast("decimal(14,6)"))


def total_flights(t: Tables) -> DataFrame:
    """Distinct flight occurrences over all facts."""
    return t["fact_ticket"].agg(F.count_distinct("occurrence_id").alias("total_flights"))


def flights_by_airline(t: Tables) -> DataFrame:
    """Distinct flight occurrences per airline code and current name, most first."""
    fact = t["fact_ticket"].select("airline_key", "occurrence_id")
    return (fact.join(t["dim_airline"], "airline_key")
            .groupBy("airline_code", "airline_name")
            .agg(F.count_distinct("occurrence_id").alias("total_flights"))
            .orderBy(F.desc("total_flights"), F.asc("airline_code")))


def top_destinations(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` destination airports with the most distinct flight occurrences."""
    fact = t["fact_ticket"].select(F.col("destination_key").alias("airport_key"),
                                   "occurrence_id")
    return (fact.join(t["dim_airport"], "airport_key")
            .groupBy(F.col("airport_code").alias("destination_airport"))
            .agg(F.count_distinct("occurrence_id").alias("total_flights"))
            .orderBy(F.desc("total_flights"), F.asc("destination_airport")).limit(n))


def tickets_by_gender(t: Tables) -> DataFrame:
    """Tickets per gender of the passenger version each ticket is linked to."""
    fact = t["fact_ticket"].select("passenger_key")
    return (fact.join(t["dim_passenger"].select("passenger_key", "gender"), "passenger_key")
            .groupBy("gender").agg(F.count("*").alias("total_tickets"))
            .orderBy(F.desc("total_tickets"), F.asc("gender")))


def _cancelled(status: Column, labels: Sequence[str] = CANCELLED_LABELS) -> Column:
    return F.upper(status).isin(list(labels))


def cancelled_flights(t: Tables, labels: Sequence[str] = CANCELLED_LABELS) -> DataFrame:
    """Distinct flight occurrences with a ticket whose status is a cancelled label."""
    fact = t["fact_ticket"].select("status_key", "occurrence_id")
    return (fact.join(t["dim_status"], "status_key")
            .filter(_cancelled(F.col("status"), labels))
            .agg(F.count_distinct("occurrence_id").alias("cancelled_flights")))


def delayed_flights(t: Tables) -> DataFrame:
    """Distinct flight occurrences with a ticket delayed by more than zero minutes."""
    return (t["fact_ticket"].filter(F.col("delay_min") > 0)
            .agg(F.count_distinct("occurrence_id").alias("delayed_flights")))


def average_delay(t: Tables) -> DataFrame:
    """Mean of known delays per ticket, exact, rounded to 6 decimals (halves away from 0)."""
    d = F.col("delay_min").cast("decimal(20,0)")
    return t["fact_ticket"].agg(
        _exact_mean(F.sum(d), F.count(d)).alias("average_delay"))


def sales_summary(t: Tables) -> DataFrame:
    """Ticket count, exact USD total and mean USD price over tickets with a USD price."""
    priced = t["fact_ticket"].filter(F.col("price_usd").isNotNull())
    total = F.sum("price_usd").cast("decimal(22,2)")
    n = F.count("*")
    return priced.agg(
        n.alias("total_tickets"), total.alias("total_sales_usd"),
        F.when(n > 0, _half_up(total / n, 6, 16)).alias("average_price_usd"))


def total_tickets(t: Tables) -> DataFrame:
    """Sum of ticket counts over all facts."""
    return t["fact_ticket"].agg(F.coalesce(F.sum("ticket_count"), F.lit(0))
                                .cast("bigint").alias("total_tickets"))


def _measures() -> list[Column]:
    return [F.sum("ticket_count").cast("bigint").alias("tickets"),
            F.count_distinct("occurrence_id").alias("flights"),
            F.sum("price_usd").cast("decimal(22,2)").alias("sales_usd")]


def measures_by_role(t: Tables) -> DataFrame:
    """Tickets, flights and USD sales per member of each date role and airport role.

    The five roles are stacked into one (role, member) column pair with an explode, so one
    aggregation serves all of them; date members are the keys themselves (no join needed),
    airport members are joined once from the small airport dimension.
    """
    fact = t["fact_ticket"].select("ticket_count", "occurrence_id", "price_usd",
                                   "departure_date_key", "arrival_date_key",
                                   "booking_date_key", "origin_key", "destination_key")
    roles = F.array(
        F.struct(F.lit("departure_date").alias("role_name"),
                 F.col("departure_date_key").cast("bigint").alias("member")),
        F.struct(F.lit("arrival_date").alias("role_name"),
                 F.col("arrival_date_key").cast("bigint").alias("member")),
        F.struct(F.lit("booking_date").alias("role_name"),
                 F.col("booking_date_key").cast("bigint").alias("member")),
        F.struct(F.lit("origin").alias("role_name"), F.col("origin_key").cast("bigint")
                 .alias("member")),
        F.struct(F.lit("destination").alias("role_name"),
                 F.col("destination_key").cast("bigint").alias("member")))
    stacked = fact.select("ticket_count", "occurrence_id", "price_usd",
                          F.inline(roles))
    agg = stacked.groupBy("role_name", "member").agg(*_measures())
    is_airport = F.col("role_name").isin("origin", "destination")
    dates = agg.filter(~is_airport).select(
        "role_name", F.col("member").cast("string").alias("member_value"),
        "tickets", "flights", "sales_usd")
    airports = t["dim_airport"].select(F.col("airport_key").cast("bigint").alias("member"),
                                       "airport_code")
    places = (agg.filter(is_airport).join(airports, "member", "left")
              .select("role_name",
                      F.coalesce("airport_code", F.lit(UNKNOWN)).alias("member_value"),
                      "tickets", "flights", "sales_usd"))
    return dates.unionByName(places)


def route_measures(t: Tables) -> DataFrame:
    """Tickets, distinct flights and USD sales per origin and destination pair."""
    airports = t["dim_airport"]
    fact = t["fact_ticket"].select("origin_key", "destination_key", "ticket_count",
                                   "occurrence_id", "price_usd")
    return (fact
            .join(airports.select(F.col("airport_key").alias("origin_key"),
                                  F.col("airport_code").alias("origin_airport")), "origin_key")
            .join(airports.select(F.col("airport_key").alias("destination_key"),
                                  F.col("airport_code").alias("destination_airport")),
                  "destination_key")
            .groupBy("origin_airport", "destination_airport").agg(*_measures())
            .orderBy(F.desc("flights"), "origin_airport", "destination_airport"))


def monthly_airline_measures(t: Tables, labels: Sequence[str] = CANCELLED_LABELS
                             ) -> DataFrame:
    """Per departure month and airline: tickets, flights, cancelled and delayed flights, USD sales and average delay."""
    fact = t["fact_ticket"].select("departure_date_key", "airline_key", "status_key",
                                   "ticket_count", "occurrence_id", "price_usd", "delay_min")
    month = (F.col("departure_date_key") / 100).cast("int")
    delay = F.col("delay_min").cast("decimal(20,0)")
    # One row per flight occurrence first, so that no fact row is copied for each distinct count.
    flights = (fact.join(t["dim_airline"].select("airline_key", "airline_code"), "airline_key")
               .join(t["dim_status"], "status_key")
               .groupBy(month.alias("departure_month"), "airline_code", "occurrence_id")
               .agg(F.sum("ticket_count").alias("tickets"), F.sum("price_usd").alias("sales"),
                    F.max(_cancelled(F.col("status"), labels)).alias("cancelled"),
                    F.max(F.col("delay_min") > 0).alias("delayed"),
                    F.sum(delay).alias("delay"), F.count(delay).alias("known_delays")))
    occurrence = F.col("occurrence_id")
    return (flights.groupBy("departure_month", "airline_code")
            .agg(F.sum("tickets").cast("bigint").alias("tickets"),
                 F.count(occurrence).alias("flights"),
                 F.count(F.when(F.col("cancelled"), occurrence)).alias("cancelled_flights"),
                 F.count(F.when(F.col("delayed"), occurrence)).alias("delayed_flights"),
                 F.sum("sales").cast("decimal(22,2)").alias("sales_usd"),
                 _exact_mean(F.sum("delay"), F.sum("known_delays")).alias("average_delay")))


def approx_total_flights(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Distinct flight occurrences estimated with a HyperLogLog++ sketch."""
    return t["fact_ticket"].agg(
        F.approx_count_distinct("occurrence_id", rsd).cast("bigint").alias("approx_flights"))


def approx_flights_by_airline(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Distinct flight occurrences per airline, estimated with sketches."""
    fact = t["fact_ticket"].select("airline_key", "occurrence_id")
    return (fact.join(t["dim_airline"], "airline_key")
            .groupBy("airline_code", "airline_name")
            .agg(F.approx_count_distinct("occurrence_id", rsd).cast("bigint")
                 .alias("approx_flights")))


def current_passengers(t: Tables) -> DataFrame:
    """Current version of each passenger and its number of versions."""
    dim = t["dim_passenger"].filter(F.col("passenger_id") != UNKNOWN)
    counts = dim.groupBy("passenger_id").agg(F.count("*").cast("int").alias("versions"))
    return (dim.filter(F.col("is_current")).join(counts, "passenger_id")
            .select("passenger_id", "gender", "age", "nationality", "valid_from", "versions"))


def passenger_as_of(t: Tables, instant: dt.datetime) -> DataFrame:
    """Passenger attributes as they stood at ``instant`` (valid_from <= instant < valid_to)."""
    at = ts_literal(instant)
    return (t["dim_passenger"].filter((F.col("passenger_id") != UNKNOWN)
                                      & (F.col("valid_from") <= at) & (at < F.col("valid_to")))
            .select("passenger_id", "gender", "age", "nationality", "valid_from", "valid_to"))


def number_within(df: DataFrame, key: str, order: str, bucket: Column, name: str) -> DataFrame:
    """``name`` = 1, 2, ... over the rows of each ``key`` in ``order``, without putting a
    whole key into one task: rows are numbered inside (key, bucket) groups, and each group
    is offset by the row counts of the key's earlier buckets (one small row per group).
    ``bucket`` must not decrease as ``order`` grows."""
    grouped = df.withColumn("_bucket", bucket)
    counts = grouped.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(key, "_bucket").orderBy(order)
    return (grouped.join(offsets, [key, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast("int"))
            .drop("_bucket", "_offset"))


def passenger_history(t: Tables, min_versions: int = 2) -> DataFrame:
    """Versions of passengers with at least ``min_versions`` versions, numbered in time order.

    Passengers are first narrowed by a count (partial aggregation); version numbers are
    counted per passenger and day of ``valid_from``, so a passenger with a very long history
    is spread over many tasks.
    """
    dim = t["dim_passenger"].filter(F.col("passenger_id") != UNKNOWN)
    many = (dim.groupBy("passenger_id").count().filter(F.col("count") >= min_versions)
            .select("passenger_id"))
    versions = dim.join(many, "passenger_id", "left_semi")
    numbered = number_within(versions, "passenger_id", "valid_from",
                             F.to_date("valid_from"), "version_number")
    return numbered.select("passenger_id", "version_number", "valid_from", "valid_to",
                           "is_current", "gender", "age", "nationality")


def fact_with_natural_keys(t: Tables) -> DataFrame:
    """The fact table with every dimension key replaced by its natural key."""
    f = t["fact_ticket"]
    air = t["dim_airport"]
    return (f.join(t["dim_airline"].select("airline_key", "airline_code"), "airline_key", "left")
            .join(t["dim_flight"], "flight_key", "left")
            .join(air.select(F.col("airport_key").alias("origin_key"),
                             F.col("airport_code").alias("origin_airport")), "origin_key", "left")
            .join(air.select(F.col("airport_key").alias("destination_key"),
                             F.col("airport_code").alias("destination_airport")),
                  "destination_key", "left")
            .join(t["dim_status"], "status_key", "left")
            .join(t["dim_sale"], "sale_key", "left")
            .join(t["dim_passenger"].select("passenger_key", "passenger_id"), "passenger_key",
                  "left"))


def flight_mart(t: Tables) -> DataFrame:
    """One row per flight occurrence: route, tickets, cancellation, delay and sales.

    An airport is the one that most tickets of the flight carry, a known one before ``UNKNOWN``
    and the lesser code if two are equally frequent.  Tickets are counted per flight and airport
    first, so a flight with very many tickets does not end up in one task.
    """
    tickets = fact_with_natural_keys(t)
    airports = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("airport"))
                         for role in ("origin_airport", "destination_airport")])
    per_airport = tickets.select("*", F.inline(airports)).groupBy(
        "occurrence_id", "role", "airport").agg(
        F.sum("ticket_count").alias("n"), F.min("airline_code").alias("airline_code"),
        F.min("flight_number").alias("flight_number"), F.min("departure_ts").alias("departure_ts"),
        F.coalesce(F.bool_or(F.col("status").isin(*CANCELLED_LABELS)), F.lit(False))
        .alias("cancelled"), F.max("delay_min").alias("delay"), F.sum("price_usd").alias("sales"))
    origin = F.col("role") == "origin_airport"
    rank = F.struct(F.col("airport") == UNKNOWN, -F.col("n"), F.col("airport"))
    return per_airport.groupBy("occurrence_id").agg(
        F.min("airline_code").alias("airline_code"), F.min("flight_number").alias("flight_number"),
        F.min("departure_ts").alias("departure_ts"),
        F.min_by(F.when(origin, F.col("airport")), F.when(origin, rank)).alias("origin_airport"),
        F.min_by(F.when(~origin, F.col("airport")), F.when(~origin, rank))
        .alias("destination_airport"),
        F.sum(F.when(origin, F.col("n"))).cast("bigint").alias("tickets"),
        F.bool_or("cancelled").alias("cancelled"),
        F.coalesce(F.max("delay") > 0, F.lit(False)).alias("delayed"),
        F.max("delay").cast("smallint").alias("max_delay_min"),
        F.sum(F.when(origin, F.col("sales"))).cast("decimal(22,2)").alias("sales_usd"))


def booking_curve(t: Tables) -> DataFrame:
    """Tickets and sales per airline and number of days between booking and departure.

    ``tickets_to_date`` counts what was booked that early or earlier.  Facts without one of the
    dates, or booked after departure, are left out.
    """
    def dates(role: str) -> DataFrame:
        return (t["dim_date"].filter("date is not null")
                .select(F.col("date_key").alias(f"{role}_date_key"), F.col("date").alias(role)))

    days = F.date_diff("departure", "booking")
    counted = (t["fact_ticket"].join(t["dim_airline"], "airline_key")
               .join(dates("booking"), "booking_date_key")
               .join(dates("departure"), "departure_date_key").filter(days >= 0)
               .groupBy("airline_code", days.alias("days_before"))
               .agg(F.sum("ticket_count").cast("bigint").alias("tickets"),
                    F.sum("price_usd").cast("decimal(22,2)").alias("sales_usd")))
    airline = Window.partitionBy("airline_code")       # at most one row a day
    return counted.withColumn(
        "tickets_to_date", F.sum("tickets").over(airline.orderBy(F.desc("days_before")))).withColumn(
        "share_to_date", F.col("tickets_to_date") / F.sum("tickets").over(airline))
