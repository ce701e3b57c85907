"""Lenient typing of text fields.

Every helper returns a JVM-side Column expression, so parsing stays inside
whole-stage codegen. The ``*_or_null`` helpers turn text that is not a valid
value into NULL; the ``is_valid_*`` helpers report whether non-NULL text is a
valid value, which the loaders use to reject records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean NULL in delimited input files.
NULL_TOKENS = ("", "\\N", "NULL")

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
SCIENTIFIC_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Date patterns tried in order, each guarded by the shape it must have.
DEFAULT_DATE_FORMATS = (("yyyy-MM-dd", ISO_DATE), ("M/d/yyyy", US_DATE))


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing blanks (spaces only; tabs are kept)."""
    return F.trim(c)


# White space as XML and delimited files use it: space, tab, newlines, form feeds.
WHITESPACE = " \t\n\r\x0b\x0c"


def trim_whitespace(c: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.trim(c, F.lit(WHITESPACE))


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """NULL when the value is one of the null tokens, else the value."""
    return F.when(~c.isin(*tokens), c)


def clean_field(c: Column, tokens=NULL_TOKENS) -> Column:
    """Trimmed field with null tokens mapped to NULL."""
    return null_if_token(trim_spaces(c), tokens)


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def number_or_null(c: Column, precision: int = 38, scale: int = 0) -> Column:
    """Decimal value of numeric text rounded half away from zero, else NULL."""
    return F.when(c.rlike(SCIENTIFIC_NUMBER), c.try_cast(f"decimal({precision},{scale})"))


def id_or_null(c: Column) -> Column:
    """Whole number (rounded half away from zero) fitting 64 bits, else NULL."""
    return number_or_null(c, 38, 0).try_cast("bigint")


def money_or_null(c: Column, scale: int = 4, precision: int = 18, store_scale: int = 4) -> Column:
    """Decimal rounded to ``scale`` places, stored as decimal(precision, store_scale)."""
    return number_or_null(c, 38, scale).try_cast(f"decimal({precision},{store_scale})")


def flag_or_null(c: Column) -> Column:
    """True for a number equal to 1, false for any other number, else NULL."""
    return F.when(c.rlike(SCIENTIFIC_NUMBER), c.try_cast("double") == F.lit(1.0))


def date_or_null(c: Column, formats=DEFAULT_DATE_FORMATS) -> Column:
    """First pattern whose shape matches and which forms a real date, else NULL."""
    parsed = [F.when(c.rlike(shape), F.try_to_date(c, fmt)) for fmt, shape in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def timestamp_ntz_or_null(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f…]`` truncated to microseconds, else NULL."""
    return F.when(c.rlike(ISO_TIMESTAMP), F.substring(c, 1, 26).try_cast("timestamp_ntz"))


def is_valid_whole(c: Column, sql_type: str = "bigint") -> Column:
    return c.rlike(WHOLE_NUMBER) & c.try_cast(sql_type).isNotNull()


def is_valid_iso_date(c: Column) -> Column:
    return c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def is_valid_timestamp(c: Column) -> Column:
    return timestamp_ntz_or_null(c).isNotNull()


def is_number(c: Column) -> Column:
    return c.rlike(SCIENTIFIC_NUMBER) & c.try_cast("double").isNotNull()
