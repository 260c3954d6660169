"""Cleaning rules for raw claim, member and provider text.

The rules are deliberately strict and never raise: a value that does not
match its documented form becomes NULL (or the documented default), so a bad
row can never fail a job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII letters, anchored at the very end of the text (\z, not $, so a
# trailing newline does not sneak through).
LETTERS_ONLY = r"^[A-Za-z]+\z"
# Exactly yyyy-MM-dd with two-digit month and day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# ISO date-time with a space or 'T', optional fraction, optional trailing 'Z'.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"
# A plain decimal number, optionally signed, with optional exponent and
# surrounding spaces. Currency signs, thousands separators and words fail.
PLAIN_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(_col(c))


def letters_or_na(c: Column | str, pattern: str = LETTERS_ONLY, default: str = "N/A") -> Column:
    """Keep a value made only of ASCII letters; anything else, NULL too, becomes ``default``."""
    c = _col(c)
    return F.when(c.rlike(pattern), c).otherwise(F.lit(default))


def strict_date(c: Column | str) -> Column:
    """A date only if the text is exactly a real ``yyyy-MM-dd`` date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def iso_utc_timestamp(c: Column | str) -> Column:
    """Parse an ISO date-time (space or 'T', optional 'Z') as UTC, else NULL.

    The text is given an explicit +0000 offset, so the result does not depend
    on the session time zone.
    """
    c = _col(c)
    wall = F.regexp_replace(F.regexp_replace(c, "T", " "), "Z$", "")
    parsed = F.try_to_timestamp(
        F.concat(wall, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z")
    )
    return F.when(c.rlike(ISO_DATE_TIME), parsed)


def parse_amount(c: Column | str) -> Column:
    """The text as a double if it is a plain number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.trim(c).try_cast("double"))


def amount_or_zero(c: Column | str) -> Column:
    """Amount text as a double; NULL or unparsable gives 0.0, negatives stay."""
    return F.coalesce(parse_amount(c), F.lit(0.0))


def blank_or_null(c: Column | str, extra_chars: str = "") -> Column:
    """True when the value is NULL, empty, or made only of spaces (and ``extra_chars``)."""
    c = _col(c)
    chars = " " + extra_chars
    pattern = "^[" + "".join("\\" + ch if ch in "]\\^-" else ch for ch in chars) + "]*\\z"
    return c.isNull() | c.rlike(pattern)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def claim_month(d: Column | str) -> Column:
    """A date as its ``yyyy-MM`` month label; NULL stays NULL."""
    return F.date_format(_col(d), "yyyy-MM")
