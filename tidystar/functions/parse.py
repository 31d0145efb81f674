"""Lenient parsing of dates, timestamps, money and numbers written as text.

All parsers return null instead of failing, so they are safe under ANSI mode.  Timestamps are
assembled from their digits with ``try_make_timestamp_ntz``: the result never depends on the
session time zone, and impossible calendar values (31 February, hour 25) give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidystar.functions.text import normalize_whitespace, strip_whitespace


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, pattern: str, idx: int) -> Column:
    """Digits captured by group ``idx`` as an int.  Only evaluate it under a match of
    ``pattern`` (the group is then digits): casting an empty string would take Spark's
    slow error path."""
    return F.regexp_extract(c, pattern, idx).cast("int")


def _date_from(c: Column, pattern: str, y: int, m: int, d: int) -> Column:
    """Date from the capture groups of ``pattern`` when the whole text matches, else null."""
    built = F.try_make_timestamp_ntz(
        _group(c, pattern, y), _group(c, pattern, m), _group(c, pattern, d),
        F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(pattern), built.cast("date"))


# Signup-date layouts, tried in this order: year-month-day with '-', day/month/year with '/',
# year/month/day with '/'.  Four-digit year; month and day take one or two digits.
_YMD_DASH = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
_DMY_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_YMD_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"


def parse_date(c: Column | str) -> Column:
    """First matching layout wins; the text is not trimmed; impossible dates give null."""
    c = _col(c)
    return F.coalesce(
        _date_from(c, _YMD_DASH, 1, 2, 3),
        _date_from(c, _DMY_SLASH, 3, 2, 1),
        _date_from(c, _YMD_SLASH, 1, 2, 3),
    )


# Ticket timestamp layouts, tried in this order after white space is normalised:
# d/m/Y H:M (24 h), m-d-Y I:M AM|PM (12 h), Y-m-d H:M:S, Y-m-d H:M.
_TS_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"
_TS_MDY_12H = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}) ([AaPp][Mm])\z"
_TS_YMD_HMS = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
_TS_YMD_HM = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})\z"


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from the four known layouts; anything else gives null."""
    return parse_normalized_timestamp(normalize_whitespace(c))


def parse_normalized_timestamp(c: Column | str) -> Column:
    """:func:`parse_timestamp` for text whose white space is already normalised.

    Each layout is recognised by one pattern test and rewritten by one replacement into
    ``yyyy-M-d H:m[:s]`` text, which casts to a zone-less timestamp (impossible dates give
    null).  The 12-hour layout is read at midnight and its hour added as an interval.
    """
    c = _col(c)
    iso = "timestamp_ntz"
    day_first = F.regexp_replace(c, _TS_DMY, "$3-$2-$1 $4:$5").try_cast(iso)
    hour12 = F.regexp_extract(c, _TS_MDY_12H, 4).cast("int")
    is_pm = F.upper(F.regexp_extract(c, _TS_MDY_12H, 6)) == F.lit("PM")
    # 12-hour clock: hours 1..12 only; 12 AM is midnight and 12 PM is noon.
    hour24 = F.when((hour12 >= 1) & (hour12 <= 12),
                    F.when(is_pm, hour12 % 12 + 12).otherwise(hour12 % 12))
    midnight = F.regexp_replace(c, _TS_MDY_12H, "$3-$1-$2 0:$5").try_cast(iso)
    month_first = midnight + F.make_dt_interval(F.lit(0), hour24)
    return (F.when(c.rlike(_TS_DMY), day_first)
            .when(c.rlike(_TS_MDY_12H), month_first)
            .when(c.rlike(_TS_YMD_HMS) | c.rlike(_TS_YMD_HM), c.try_cast(iso)))


# Exported cleaned files write timestamps as 'yyyy-MM-dd HH:mm:ss'; minutes-only and bare
# dates (midnight) are accepted too.
_EXPORT_TS = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?\z"


def parse_export_timestamp(c: Column | str) -> Column:
    c = _col(c)

    def part(i: int) -> Column:
        text = F.regexp_extract(c, _EXPORT_TS, i)
        return F.when(text != "", text.cast("int")).otherwise(F.lit(0))

    built = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(c.rlike(_EXPORT_TS), built)


_MONEY_LITERAL = r"^-?(\d+\.?\d*|\.\d+)$"


def parse_money(c: Column | str) -> Column:
    """Commas become points, everything but digits, points and minus signs is dropped, and
    what is left must be one decimal literal (no thousands separators)."""
    kept = F.regexp_replace(F.translate(_col(c), ",", "."), r"[^0-9.\-]", "")
    return F.when(kept.rlike(_MONEY_LITERAL), kept.cast("double"))


# Most numbers look like this; they fit a 64-bit integer and a double, so one test is enough.
_DIGITS = r"^\d{1,18}\z"
_SHORT_DECIMAL = r"^-?\d{1,18}(\.\d{0,18})?\z"
_DECIMAL_LITERAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def coerce_numeric(c: Column | str) -> Column:
    """Plain decimal literal (ignoring surrounding white space) to double; no repair.

    Spark's own cast would also accept ``12d``, ``NaN``, ``Infinity`` and hexadecimal text, so
    the literal is checked first; a literal too large for a double gives null too.
    """
    return coerce_stripped_numeric(strip_whitespace(c))


def coerce_stripped_numeric(c: Column | str) -> Column:
    """:func:`coerce_numeric` for text already stripped of surrounding white space."""
    stripped = _col(c)
    # The literal check guards the cast, so junk text never reaches Spark's error path; an
    # overflowing literal such as 1e400 casts to infinity and is dropped.
    value = F.when(stripped.rlike(_DECIMAL_LITERAL), stripped.cast("double"))
    finite = F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
    return F.when(stripped.rlike(_SHORT_DECIMAL), stripped.cast("double")).otherwise(finite)


#: A decimal fraction other than zero; a double may be too coarse to hold it.
_FRACTION = r"\.\d*[1-9]\d*$"
_WHOLE_TEXT = r"^[+-]?\d+(\.0*)?$"


def whole_number(c: Column | str) -> Column:
    """64-bit integer for text that coerce_numeric reads as a whole number, else null.

    Plain digit strings are converted exactly (a double would round ids above 2^53); other
    literals such as ``1e3`` go through the double value.
    """
    stripped = strip_whitespace(c)
    # Up to 18 digits always fit a 64-bit integer; longer digit strings go through try_cast.
    exact = F.regexp_replace(stripped, r"\.0*$", "").try_cast("bigint")
    as_double = coerce_numeric(c)
    via_double = F.when((as_double == F.floor(as_double))
                        & (F.abs(as_double) < F.lit(9.2e18)), as_double.cast("bigint"))
    return (F.when(_col(c).rlike(_DIGITS), _col(c).cast("bigint"))
            .when(stripped.rlike(_WHOLE_TEXT), exact).otherwise(via_double))


def number_kind(c: Column | str) -> Column:
    """'null', 'not_numeric', 'fractional' or 'whole' for an identifier written as text.

    Whether a number is whole does not depend on its size.
    """
    c = _col(c)
    value = coerce_numeric(c)
    whole = (value == F.rint(value)) & ~strip_whitespace(c).rlike(_FRACTION)
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(_DIGITS), F.lit("whole"))
            .when(value.isNull(), F.lit("not_numeric"))
            .when(whole, F.lit("whole"))
            .otherwise(F.lit("fractional")))


def whole_text(c: Column | str) -> Column:
    """One spelling per whole number, also for those beyond 64 bits; for comparing ids.

    Numbers of more than 38 digits keep their own leading zeros.
    """
    c = _col(c)
    stripped = strip_whitespace(c)
    return F.when(c.rlike(_DIGITS), c.cast("bigint").cast("string")).otherwise(
        F.coalesce(whole_number(c).cast("string"),
                   stripped.try_cast("decimal(38,0)").cast("string"),
                   F.regexp_replace(stripped, r"^\+|\.0*$", "")))
