"""Splitting landed CSV lines into fields and validating them.

A line splits at every comma that is followed by an even number of double
quotes up to the end of the line.  For a line with an even number of quotes
that is the same as "every comma outside a quoted section", which a single
linear regular expression extracts without look-ahead.  Lines with an odd
number of quotes are rejected before their fields are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: runs of characters other than comma and quote, or complete quoted
# sections, followed by the comma that ends it.  A comma is appended to the
# line so the last field is terminated too.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str = "value") -> Column:
    """Array of the line's fields; a blank line gives one empty field."""
    return F.regexp_extract_all(F.concat(_col(line), F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def quote_count(line: Column | str = "value") -> Column:
    """Number of double-quote characters in the line."""
    return F.length(_col(line)) - F.length(F.regexp_replace(_col(line), '"', ""))


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(_col(fields), F.lit(index))


def is_integer_text(text: Column) -> Column:
    """True when the text, surrounding spaces removed, is a signed 64-bit integer."""
    t = F.trim(text)
    return F.coalesce(t.rlike(_INTEGER_PATTERN) & t.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(text: Column) -> Column:
    """True when the text, spaces removed, is a sign, digits and an optional point and digits."""
    return F.coalesce(F.trim(text).rlike(_DECIMAL_PATTERN), F.lit(False))


def to_long(text: Column) -> Column:
    """Integer value of a field already checked with :func:`is_integer_text`."""
    return F.trim(text).try_cast("bigint")


def to_decimal(text: Column | str) -> Column:
    """Numeric value (double) of a field checked with :func:`is_decimal_text`."""
    return F.trim(_col(text)).try_cast("double")


def unquote_text(text: Column) -> Column:
    """Text field value: a field wrapped in double quotes loses them and each
    doubled quote inside becomes one; any other field is kept exactly."""
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(text)


def to_iso_date(text: Column) -> Column:
    """Date for text written exactly YYYY-MM-DD that names a real day, else null."""
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
