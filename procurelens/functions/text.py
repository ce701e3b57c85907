"""Text helpers: delimited-record splitting, ZIP codes, contact keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A code point that Unicode keeps out of texts.
_FIELD_END = "\uffff"


def split_csv_record(record: Column) -> Column:
    """Raw fields of one CSV record, split on commas outside double quotes.

    Records without a quote take a plain split. In others every second part
    between quotes lies outside of quoted fields; only there commas become
    field ends. A record whose quotes don't pair up stays one field.
    """
    parts = F.split(record, '"', -1)
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_FIELD_END))).otherwise(part))
    quoted = F.when(F.size(parts) % 2 == 0, F.array(record)).otherwise(F.split(F.array_join(marked, '"'), _FIELD_END, -1))
    return F.when(F.instr(record, '"') == 0, F.split(record, ",", -1)).otherwise(quoted)


def unquote_field(field: Column) -> Column:
    """Trim, strip one pair of enclosing quotes (``""`` inside → ``"``), trim again.

    Plain string functions only: this runs for every field of every record.
    """
    t = F.trim(field)
    n = F.length(t)
    quoted = (n >= 2) & t.startswith('"') & t.endswith('"')
    body = F.replace(F.substring(t, F.lit(2), n - 2), F.lit('""'), F.lit('"'))
    return F.trim(F.when(quoted, body).otherwise(t))


def ascii_digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def zip5(postal_code: Column) -> Column:
    """Five-digit ZIP: keep ASCII digits, take the first five, left-pad with zeros."""
    return F.lpad(F.substring(ascii_digits(F.trim(postal_code)), 1, 5), 5, "0")


def phone_key(phone: Column) -> Column:
    """Digits of a phone number when there are at least seven, else NULL."""
    d = ascii_digits(phone)
    return F.when(F.length(d) >= 7, d)


def host_key(url: Column) -> Column:
    """Lower-cased host of a URL without a leading ``www.``; NULL when empty."""
    at = F.instr(url, "://")
    after_scheme = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(url)
    host = F.lower(F.substring_index(after_scheme, "/", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != "", host)
