"""Turn landed CSV lines into typed rows and a quarantine of bad lines.

Each line is classified once: ``reason`` is null for a well-formed line and
otherwise names the first failing check, in this order:

* ``odd_quotes`` - the line has an odd number of double quotes;
* ``too_few_fields`` - fewer fields than the record needs;
* ``bad_number`` - a numeric field is not a valid number.

Typed rows and the quarantine are two filters over the same classification,
so together they account for every line exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudos.functions.fields import (
    field,
    is_decimal_text,
    is_integer_text,
    quote_count,
    split_fields,
    to_decimal,
    to_iso_date,
    to_long,
    unquote_text,
)

QUARANTINE_COLUMNS = ("file_name", "line_no", "value", "reason")

# Post record: photo id, epoch seconds, title, board, upvotes, downvotes, comments.
POST_FIELDS = 7
POST_INTEGER_FIELDS = (0, 1, 4, 5, 6)
# Rating record: movie id, customer id, rating and an optional YYYY-MM-DD date.
RATING_FIELDS = 3
RATING_INTEGER_FIELDS = (0, 1)
RATING_DECIMAL_FIELDS = (2,)


def classify_lines(
    lines: DataFrame,
    min_fields: int,
    integer_fields: Sequence[int] = (),
    decimal_fields: Sequence[int] = (),
) -> DataFrame:
    """Add ``fields`` (array of field texts) and ``reason`` (null when well-formed).

    The split runs once per line: it is produced by a one-row generator, which
    the optimizer never inlines into the checks or the filters that use it.
    """
    fields = F.explode(F.array(split_fields(F.col("value"))))
    checks = [is_integer_text(field(F.col("fields"), i)) for i in integer_fields]
    checks += [is_decimal_text(field(F.col("fields"), i)) for i in decimal_fields]
    numbers_ok = reduce(lambda a, b: a & b, checks, F.lit(True))
    reason = (
        F.when(quote_count(F.col("value")) % 2 == 1, F.lit("odd_quotes"))
        .when(F.size("fields") < min_fields, F.lit("too_few_fields"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return lines.select("*", fields.alias("fields")).withColumn("reason", reason)


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that failed a check, with the first failing reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def well_formed(classified: DataFrame, strict: bool = False) -> DataFrame:
    """Lines that passed every check.

    With ``strict`` the query fails on the first malformed line instead, naming
    its file, line number and reason, and produces no output.
    """
    if strict:
        message = F.concat(
            F.lit("malformed line "),
            F.col("file_name"),
            F.lit(":"),
            F.col("line_no").cast("string"),
            F.lit(" ("),
            F.col("reason"),
            F.lit(")"),
        )
        # No row is filtered out: every line's fields are evaluated by the
        # consumer, and a malformed line raises there instead of being skipped.
        failing = F.when(F.col("reason").isNotNull(), F.raise_error(message))
        return classified.withColumn("fields", F.coalesce(failing, F.col("fields")))
    return classified.where(F.col("reason").isNull())


def _f(i: int) -> Column:
    return field(F.col("fields"), i)


def classify_post_lines(
    lines: DataFrame, integer_fields: Sequence[int] = POST_INTEGER_FIELDS
) -> DataFrame:
    """Classify post lines; jobs that read fewer fields validate fewer."""
    return classify_lines(lines, POST_FIELDS, integer_fields)


def classify_rating_lines(
    lines: DataFrame,
    integer_fields: Sequence[int] = RATING_INTEGER_FIELDS,
    decimal_fields: Sequence[int] = RATING_DECIMAL_FIELDS,
) -> DataFrame:
    return classify_lines(lines, RATING_FIELDS, integer_fields, decimal_fields)


def typed_posts(ok_lines: DataFrame) -> DataFrame:
    """Typed post rows from well-formed post lines."""
    return ok_lines.select(
        "file_name",
        "line_no",
        to_long(_f(0)).alias("photo_id"),
        to_long(_f(1)).alias("unix_time"),
        unquote_text(_f(2)).alias("title"),
        unquote_text(_f(3)).alias("board"),
        to_long(_f(4)).alias("upvotes"),
        to_long(_f(5)).alias("downvotes"),
        to_long(_f(6)).alias("comments"),
    )


def typed_ratings(ok_lines: DataFrame) -> DataFrame:
    """Typed rating rows from well-formed rating lines (bad dates become null)."""
    return ok_lines.select(
        "file_name",
        "line_no",
        to_long(_f(0)).alias("movie_id"),
        to_long(_f(1)).alias("customer_id"),
        to_decimal(_f(2)).alias("rating"),
        to_iso_date(_f(3)).alias("rated_on"),
    )


def ingest_post_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One typed post row per well-formed line, repeats included."""
    return typed_posts(well_formed(classify_post_lines(lines), strict))


def quarantine_post_lines(lines: DataFrame) -> DataFrame:
    """Post lines that cannot be parsed, with the first reason."""
    return quarantine(classify_post_lines(lines))


def ingest_rating_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One typed rating row per well-formed line, repeats included."""
    return typed_ratings(well_formed(classify_rating_lines(lines), strict))


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines that cannot be parsed, with the first reason."""
    return quarantine(classify_rating_lines(lines))
