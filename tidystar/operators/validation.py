"""Load validation: required columns, business key, business rules, column domains, and the
warehouse's own integrity checks (unique keys, references).

Batch checks are grouped by the batch column, so they run for every extract file in one pass
and a file's verdict never depends on other files or on the stored warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystar.functions.parse import number_kind, whole_number, whole_text
from tidystar.functions.text import canonical_key, trimmed_or
from tidystar.operators.conform import money, smallint_measure
from tidystar.schemas import (
    PRICE_MEASURES, SMALLINT_MEASURES, TEXT_LIMITS, TICKET_COLUMNS, UNKNOWN_AIRLINE_NAME,
)


class ValidationError(RuntimeError):
    """A batch broke a load rule; nothing was written."""


def check_columns(columns: Iterable[str], required: Iterable[str] = TICKET_COLUMNS
                  ) -> list[tuple[str, bool]]:
    """(required name, present) for every required column; names compare exactly."""
    have = set(columns)
    return [(c, c in have) for c in required]


def missing_columns(columns: Iterable[str], required: Iterable[str] = TICKET_COLUMNS
                    ) -> list[str]:
    return sorted(c for c, ok in check_columns(columns, required) if not ok)


def require_columns(df: DataFrame, required: Iterable[str] = TICKET_COLUMNS) -> None:
    """Stop before any job runs if a required column is absent."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValidationError(f"missing required columns: {', '.join(missing)}")


def check_business_key(rows: DataFrame, batch_col: str = "extract_file",
                       key: str = "record_id") -> DataFrame:
    """(batch, reason, record_id text, row_count) for ids that are null, not numeric,
    fractional, or one whole number carried by two or more rows of the same batch."""
    kinds = rows.select(F.col(batch_col).alias("extract_file"), F.col(key).alias("record_id"),
                        number_kind(key).alias("reason"), whole_text(key).alias("_id"))
    simple = (kinds.filter(F.col("reason") != "whole")
              .groupBy("extract_file", "reason", "record_id").agg(F.count("*").alias("row_count")))
    whole = kinds.filter(F.col("reason") == "whole")
    shared = (whole.groupBy("extract_file", "_id").agg(F.count("*").alias("n"))
              .filter(F.col("n") > 1).select("extract_file", "_id"))
    dup = (whole.join(shared, ["extract_file", "_id"], "left_semi")
           .groupBy("extract_file", "record_id").agg(F.count("*").alias("row_count"))
           .select("extract_file", F.lit("duplicate").alias("reason"), "record_id", "row_count"))
    return simple.select("extract_file", "reason", "record_id", "row_count").unionByName(dup)


def _conformed(rows: DataFrame) -> dict[str, Column]:
    m = {c: smallint_measure(c) for c in SMALLINT_MEASURES}
    m.update({t: money(s) for s, t in PRICE_MEASURES})
    zero = F.lit(0).cast("smallint")
    m["bags_total_filled"] = F.coalesce(m["bags_total"], zero)
    m["bags_checked_filled"] = F.coalesce(m["bags_checked"], zero)
    return m


def rule_breaks(rows: DataFrame) -> dict[str, Column]:
    """Business rules on conformed measures; a null value passes."""
    m = _conformed(rows)
    return {
        "age": ~m["passenger_age"].between(0, 130),
        "duration": m["duration_min"] < 0,
        "delay": m["delay_min"] < 0,
        "price": m["price"] < 0,
        "price_usd": m["price_usd"] < 0,
        "bags": ~((m["bags_checked_filled"] >= 0)
                  & (m["bags_checked_filled"] <= m["bags_total_filled"])),
    }


def domain_breaks(rows: DataFrame) -> dict[str, Column]:
    """Values too long or out of range for the warehouse column they are stored in."""
    out: dict[str, Column] = {
        "record_id": (number_kind("record_id") == "whole") & whole_number("record_id").isNull()}
    for c, limit in TEXT_LIMITS.items():
        if c == "seat":
            text = F.col(c)
        elif c == "airline_name":
            text = trimmed_or(c, UNKNOWN_AIRLINE_NAME)
        else:
            text = canonical_key(c)
        # Upper-casing gives at most two characters per byte, so short text needs no closer look.
        out[c] = (2 * F.octet_length(c) > limit) & (F.length(text) > limit)
    for c in SMALLINT_MEASURES:
        out[c] = F.col(c).isNotNull() & smallint_measure(c).isNull()
    for source, _ in PRICE_MEASURES:
        out[source] = F.col(source).isNotNull() & money(source).isNull()
    return out


def _count_breaks(rows: DataFrame, breaks: Mapping[str, Column], batch_col: str,
                  name_col: str) -> DataFrame:
    """(batch, name, violations) for each named check broken by at least one row."""
    counts = rows.groupBy(F.col(batch_col).alias("extract_file")).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"b{i}")
          for i, cond in enumerate(breaks.values())])
    entries = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"b{i}").alias("violations"))
                        for i, n in enumerate(breaks)])
    return (counts.select("extract_file", F.inline(entries))
            .filter(F.col("violations") > 0))


def check_rules(rows: DataFrame, batch_col: str = "extract_file") -> DataFrame:
    """(extract_file, rule, violations) over cleaned rows conformed to warehouse types."""
    return _count_breaks(rows, rule_breaks(rows), batch_col, "rule")


def check_domains(rows: DataFrame, batch_col: str = "extract_file") -> DataFrame:
    """(extract_file, column_name, violations) for text lengths and numeric ranges."""
    return _count_breaks(rows, domain_breaks(rows), batch_col, "column_name")


def failed_load_report(rows: DataFrame, batch_col: str = "extract_file") -> DataFrame:
    """(extract_file, check_name, violations): every validation that rejects each batch.

    Rows are read twice: once for the record ids, once for all rules and column domains.
    """
    ids = rows.groupBy(F.col(batch_col).alias("extract_file"), number_kind("record_id").alias("kind"),
                       whole_text("record_id").alias("id")).agg(F.count("*").alias("n"))
    keys = (ids.filter((F.col("kind") != "whole") | (F.col("n") > 1)).groupBy("extract_file")
            .agg(F.sum("n").alias("violations"))
            .select("extract_file", F.lit("business_key").alias("check_name"), "violations"))
    breaks = {f"rule:{name}": broken for name, broken in rule_breaks(rows).items()}
    breaks |= {f"domain:{name}": broken for name, broken in domain_breaks(rows).items()}
    return keys.unionByName(_count_breaks(rows, breaks, batch_col, "check_name"))


def failed_batches(rows: DataFrame, batch_col: str = "extract_file") -> DataFrame:
    """Distinct batch names that fail any row-level validation."""
    return failed_load_report(rows, batch_col).select("extract_file").distinct()


# Unique keys of the warehouse: (table, check name, key columns, optional row filter).
UNIQUE_CHECKS = (
    ("dim_date", "dim_date.date_key", ("date_key",), None),
    ("dim_date", "dim_date.date", ("date",), None),
    ("dim_airline", "dim_airline.airline_key", ("airline_key",), None),
    ("dim_airline", "dim_airline.airline_code", ("airline_code",), None),
    ("dim_airport", "dim_airport.airport_key", ("airport_key",), None),
    ("dim_airport", "dim_airport.airport_code", ("airport_code",), None),
    ("dim_passenger", "dim_passenger.passenger_key", ("passenger_key",), None),
    ("dim_passenger", "dim_passenger.passenger_id+valid_from", ("passenger_id", "valid_from"),
     None),
    ("dim_passenger", "dim_passenger.current", ("passenger_id",), "is_current"),
    ("dim_flight", "dim_flight.flight_key", ("flight_key",), None),
    ("dim_flight", "dim_flight.flight_number+aircraft_type", ("flight_number", "aircraft_type"),
     None),
    ("dim_status", "dim_status.status_key", ("status_key",), None),
    ("dim_status", "dim_status.status", ("status",), None),
    ("dim_sale", "dim_sale.sale_key", ("sale_key",), None),
    ("dim_sale", "dim_sale.sales_channel+payment_method+currency+cabin_class",
     ("sales_channel", "payment_method", "currency", "cabin_class"), None),
    ("fact_ticket", "fact_ticket.ticket_key", ("ticket_key",), None),
    ("fact_ticket", "fact_ticket.record_id", ("record_id",), None),
)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(check_name, duplicates): key values held by more than one row (null keys skipped)."""
    parts = []
    for table, name, cols, row_filter in UNIQUE_CHECKS:
        df = tables[table]
        if row_filter:
            df = df.filter(F.col(row_filter))
        not_null = F.lit(True)
        for c in cols:
            not_null = not_null & F.col(c).isNotNull()
        dup = (df.filter(not_null).groupBy(*cols).count().filter(F.col("count") > 1)
               .agg(F.count("*").cast("bigint").alias("duplicates")))
        parts.append(dup.select(F.lit(name).alias("check_name"), "duplicates"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Fact foreign keys and the dimension (and its key column) each must exist in.
FOREIGN_KEYS = (
    ("airline_key", "dim_airline", "airline_key"),
    ("flight_key", "dim_flight", "flight_key"),
    ("origin_key", "dim_airport", "airport_key"),
    ("destination_key", "dim_airport", "airport_key"),
    ("passenger_key", "dim_passenger", "passenger_key"),
    ("departure_date_key", "dim_date", "date_key"),
    ("arrival_date_key", "dim_date", "date_key"),
    ("booking_date_key", "dim_date", "date_key"),
    ("status_key", "dim_status", "status_key"),
    ("sale_key", "dim_sale", "sale_key"),
)


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(foreign_key, orphans): fact rows whose key has no row in its dimension."""
    fact = tables["fact_ticket"]
    parts = []
    for fk, dim, pk in FOREIGN_KEYS:
        keys = tables[dim].select(F.col(pk).alias(fk))
        orphans = fact.select(fk).join(keys, fk, "left_anti").agg(
            F.count("*").cast("bigint").alias("orphans"))
        parts.append(orphans.select(F.lit(fk).alias("foreign_key"), "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

