"""Text standardisation expressions.

Every function takes and returns a ``Column`` so the whole cleaning step fuses into one
projection inside whole-stage code generation (``title_case`` uses a higher-order function, which
is interpreted but still runs in the JVM).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.isspace`` sees it: Java's Unicode ``\s`` plus the
# information separators U+001C..U+001F.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = r"(?U)" + WHITESPACE_CLASS + "+"
# The same characters listed one by one (Unicode White_Space plus U+001C..U+001F), for
# ``trim`` with a character set, which strips the ends without a regular expression.
WHITESPACE_CHARS = "".join(chr(c) for c in (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

UNKNOWN = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse every run of white space to one space and trim; null stays null."""
    return F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner white space as it is."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or made only of white space (the empty string included)."""
    c = _col(c)
    return c.isNull() | (strip_whitespace(c) == F.lit(""))


def standardize_code(c: Column | str) -> Column:
    """Normalise white space, then upper-case (no translation between languages)."""
    return F.upper(normalize_whitespace(c))


def title_case(c: Column | str) -> Column:
    """Normalise white space, then capitalise each run of letters and lower-case the rest.

    The text is split after every non-letter, so each piece is a run of letters followed by at
    most one other character; ``initcap`` then capitalises the piece.  This gives ``O'Brien``,
    ``Ana-María`` and ``A320Neo`` where a plain ``initcap`` would not.
    """
    pieces = F.split(normalize_whitespace(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")


def recode(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values (and nulls) pass unchanged."""
    out = None
    for source, target in mapping.items():
        out = (F.when(c == F.lit(source), F.lit(target)) if out is None
               else out.when(c == F.lit(source), F.lit(target)))
    return c if out is None else out.otherwise(c)


# Passenger gender spellings folded onto the one-letter codes (Spanish and English words).
GENDER_SYNONYMS = {"MASCULINO": "M", "MALE": "M", "FEMENINO": "F", "FEMALE": "F"}

# Customer gender codes expanded to Spanish words; other values stay upper-case.
GENDER_LABELS = {"M": "Masculino", "F": "Femenino"}


def recode_synonyms(c: Column | str, mapping: Mapping[str, str] = GENDER_SYNONYMS) -> Column:
    return recode(standardize_code(c), mapping)


def expand_labels(c: Column | str, mapping: Mapping[str, str] = GENDER_LABELS) -> Column:
    return recode(standardize_code(c), mapping)


def canonical_key(c: Column | str, unknown: str = UNKNOWN) -> Column:
    """Natural-key text: strip the ends, null or empty becomes ``UNKNOWN``, upper-case."""
    stripped = strip_whitespace(c)
    return F.upper(F.coalesce(F.nullif(stripped, F.lit("")), F.lit(unknown)))


def trimmed_or(c: Column | str, default: str) -> Column:
    """Strip the ends; null or empty becomes ``default``; case is kept."""
    stripped = strip_whitespace(c)
    return F.coalesce(F.nullif(stripped, F.lit("")), F.lit(default))
