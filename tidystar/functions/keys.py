"""Key expressions used when tickets are loaded into the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidystar.functions.text import UNKNOWN, canonical_key

# Start of time for passengers whose ticket has no booking or departure time, and the open end
# of the current version of a slowly changing dimension.
EARLY_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)

OCCURRENCE_MAX_CHARS = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal built from its fields."""
    return F.make_timestamp_ntz(
        F.lit(value.year), F.lit(value.month), F.lit(value.day),
        F.lit(value.hour), F.lit(value.minute), F.lit(value.second))


def date_key(c: Column | str) -> Column:
    """yyyymmdd as an integer; 0 when the timestamp or date is null (zone-free)."""
    c = _col(c)
    return F.coalesce(F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c),
                      F.lit(0)).cast("int")


def effective_time(booking: Column | str, departure: Column | str) -> Column:
    """When a ticket's passenger attributes take effect: booking, else departure, else 1900."""
    return F.coalesce(_col(booking), _col(departure), ts_literal(EARLY_TIME))


def compact_timestamp(c: Column | str) -> Column:
    """yyyyMMdd'T'HHmmss built from the fields, so no session time zone is involved."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(
        "%04d%02d%02dT%02d%02d%02d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
        F.minute(c), F.second(c).cast("int")))


def occurrence_id(airline_code: Column | str, flight_number: Column | str,
                  departure: Column | str) -> Column:
    """AIRLINE|FLIGHT|yyyyMMddTHHmmss identifying one flight occurrence; cut to 100 chars."""
    dep = _col(departure)
    when = F.coalesce(compact_timestamp(dep), F.lit(UNKNOWN))
    text = F.concat_ws("|", canonical_key(airline_code), canonical_key(flight_number), when)
    return F.substring(text, 1, OCCURRENCE_MAX_CHARS)


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, from its fields only."""
    c = _col(c)
    days = F.unix_date(c.cast("date")).cast("bigint")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c).cast("bigint")


def from_epoch_seconds(c: Column | str) -> Column:
    """The zone-less timestamp ``c`` whole seconds after 1970-01-01 (inverse of the above)."""
    c = _col(c)
    day = F.date_from_unix_date(F.floor(c / 86400).cast("int"))
    rest = c - F.floor(c / 86400) * 86400
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(rest / 3600).cast("int"),
                                F.floor((rest % 3600) / 60).cast("int"),
                                (rest % 60).cast("int"))
