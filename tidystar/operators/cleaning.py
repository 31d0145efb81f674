"""Column-by-column cleaning of customer and ticket extracts, gap filling and de-duplication.

Each cleaner is one projection (it fuses with the scan into a single code-generated stage);
de-duplication is one hash aggregation whose map-side partial step collapses repeated rows
before the shuffle, so a row copied many times never lands in one task as many rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystar.functions.parse import (
    coerce_stripped_numeric, parse_date, parse_money, parse_normalized_timestamp,
)
from tidystar.functions.text import (
    expand_labels, normalize_whitespace, recode_synonyms, standardize_code, strip_whitespace,
    title_case,
)
from tidystar.schemas import (
    CODE_COLUMNS, CUSTOMER_COLUMNS, FILLED_CODE_COLUMNS, LANDING_COLUMNS, NUMERIC_COLUMNS,
    TICKET_COLUMNS, TIMESTAMP_COLUMNS, UNKNOWN,
)
from tidystar.session import materialize

# Labels that replace missing customer text (Spanish: "unknown", masculine and feminine).
CUSTOMER_FILL_LABELS = {
    "name": "Desconocido", "gender": "Desconocido",
    "city": "Desconocida", "category": "Desconocida",
}

#: Digests of repeated rows sent to every executor (8 bytes each); with more, all rows are shuffled.
MAX_REPEATED_DIGESTS = 4_000_000


def drop_duplicates(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct row; null equals null and text compares exactly."""
    cols = list(columns) if columns is not None else None
    return df.dropDuplicates(cols) if cols else df.dropDuplicates()


def drop_stored_duplicates(df: DataFrame) -> DataFrame:
    """:func:`drop_duplicates` for a stored table of long rows, most of which occur once.

    Only row digests are shuffled, to find those that occur again, and then the rows that have
    them.  These are compared whole, so different rows with the same digest all stay.
    """
    marked = df.withColumn("_digest", F.xxhash64(*df.columns))
    repeated = materialize(marked.groupBy("_digest").count().filter("count > 1").select("_digest"),
                           "repeated-digests")
    if repeated.count() > MAX_REPEATED_DIGESTS:
        return drop_duplicates(df)
    repeated = F.broadcast(repeated)
    again = drop_duplicates(marked.join(repeated, "_digest", "left_semi"))
    return marked.join(repeated, "_digest", "left_anti").unionByName(again).select(*df.columns)


def fill_labels(df: DataFrame, labels: Mapping[str, str] = CUSTOMER_FILL_LABELS) -> DataFrame:
    """Null text becomes its column's label; blank or white-space text is left alone."""
    return df.fillna(dict(labels))


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Null becomes 0 in each of ``columns``, each column on its own."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in columns})


def standardize_customers(raw: DataFrame) -> DataFrame:
    """Typed, standardised customer rows before gap filling (identifier untouched)."""
    return raw.select(
        F.col("customer_id"),
        title_case("name").alias("name"),
        expand_labels("gender").alias("gender"),
        parse_date("signup_date").alias("signup_date"),
        parse_money("spend").alias("spend"),
        title_case("city").alias("city"),
        title_case("category").alias("category"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Standardise, fill missing labels and spend, then keep one row per distinct row."""
    std = standardize_customers(raw)
    filled = fill_zero(fill_labels(std), ["spend"])
    return drop_duplicates(filled.select(*CUSTOMER_COLUMNS))


def standardize_tickets(raw: DataFrame) -> DataFrame:
    """Typed ticket rows: codes upper-cased, names title-cased, gender recoded, timestamps,
    money and numbers parsed; identifiers, seat and landing columns pass unchanged.

    Timestamp text is normalised and numeric text stripped in a first projection, because
    each parser refers to its input many times; Spark keeps the two projections apart
    (it does not inline an expensive expression used more than once) and so computes the
    normalised text once per value.
    """
    landing = [c for c in LANDING_COLUMNS if c in raw.columns]
    pre = raw.select(*[
        (normalize_whitespace(c) if c in TIMESTAMP_COLUMNS
         else strip_whitespace(c) if c in NUMERIC_COLUMNS else F.col(c)).alias(c)
        for c in TICKET_COLUMNS + tuple(landing)])
    exprs = {}
    for c in TICKET_COLUMNS + LANDING_COLUMNS:
        if c in CODE_COLUMNS:
            exprs[c] = standardize_code(c)
        elif c in FILLED_CODE_COLUMNS:
            exprs[c] = standardize_code(F.coalesce(F.col(c), F.lit(UNKNOWN)))
        elif c == "airline_name":
            exprs[c] = title_case(c)
        elif c == "passenger_gender":
            exprs[c] = recode_synonyms(c)
        elif c in TIMESTAMP_COLUMNS:
            exprs[c] = parse_normalized_timestamp(c)
        elif c == "ticket_price":
            exprs[c] = parse_money(c)
        elif c in NUMERIC_COLUMNS:
            exprs[c] = coerce_stripped_numeric(c)
        else:
            exprs[c] = F.col(c)
    return pre.select(*[exprs[c].alias(c) for c in TICKET_COLUMNS + tuple(landing)])


def clean_tickets(raw: DataFrame) -> DataFrame:
    """The daily ticket cleaning: standardise every column, then drop exact repeats."""
    return drop_duplicates(standardize_tickets(raw))
