"""Column expressions shared by the operators."""

from kudos.functions.columns import (
    NEW_YORK,
    impact,
    local_wall_clock,
    local_hour,
    local_date,
    local_weekday,
    normalize_board,
)
from kudos.functions.fields import (
    split_fields,
    quote_count,
    field,
    is_integer_text,
    is_decimal_text,
    to_long,
    to_decimal,
    unquote_text,
    to_iso_date,
)

__all__ = [
    "NEW_YORK",
    "impact",
    "local_wall_clock",
    "local_hour",
    "local_date",
    "local_weekday",
    "normalize_board",
    "split_fields",
    "quote_count",
    "field",
    "is_integer_text",
    "is_decimal_text",
    "to_long",
    "to_decimal",
    "unquote_text",
    "to_iso_date",
]
