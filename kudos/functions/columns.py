"""Scalar column expressions for posts and ratings.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone whose wall clock defines "hour of day" for posts.
NEW_YORK = "America/New_York"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_EPOCH_SECONDS = 9_000_000_000_000
# The calendar repeats every 400 years, to the weekday.
_CYCLE_SECONDS = 146_097 * 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def impact(
    upvotes: Column | str = "upvotes",
    downvotes: Column | str = "downvotes",
    comments: Column | str = "comments",
) -> Column:
    """Engagement impact of one submission: upvotes + downvotes + comments.

    Downvotes are added as stored, even when negative. The result is null when
    any counter is null, and 64-bit arithmetic never wraps silently (ANSI mode
    raises on overflow instead).
    """
    return _col(upvotes) + _col(downvotes) + _col(comments)


def _has_timestamp(epoch_seconds: Column) -> Column:
    return epoch_seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def local_seconds(epoch_seconds: Column | str, zone: str = NEW_YORK) -> Column:
    """Seconds since 1970-01-01 00:00 on the ``zone`` wall clock at the given instant.

    ``from_utc_timestamp`` shifts the instant by the zone's offset in force
    at that instant (so daylight saving is followed), and ``unix_seconds``
    reads the shifted value back as a number.  Neither step looks at the
    session time zone, and both are cheap arithmetic on the zone rules.
    """
    t = _col(epoch_seconds)
    shifted = F.from_utc_timestamp(F.timestamp_seconds(F.when(_has_timestamp(t), t)), zone)
    # Instants beyond about 285,000 years from 1970 have no timestamp; they
    # get no local time instead of failing the whole job.
    return F.when(_has_timestamp(t), F.unix_seconds(shifted))


def local_wall_clock(epoch_seconds: Column | str, zone: str = NEW_YORK) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) in ``zone`` at the given epoch second."""
    return F.timestamp_add("SECOND", local_seconds(epoch_seconds, zone), F.expr(_EPOCH_NTZ))


def _near(epoch_seconds: Column | str) -> Column:
    """The instant itself if it has a timestamp, else one with the same weekday and clock rules.

    Instants too far away are moved by whole calendar cycles, to where the last
    known rules hold or those before any.
    """
    t = _col(epoch_seconds)
    moved = F.pmod(t, F.lit(_CYCLE_SECONDS)) + F.when(t > 0, _CYCLE_SECONDS).otherwise(-2 * _CYCLE_SECONDS)
    return F.when(_has_timestamp(t), t).otherwise(moved)


def local_hour(epoch_seconds: Column | str, zone: str = NEW_YORK) -> Column:
    """Hour of day 0-23 on the ``zone`` wall clock (null for a null time)."""
    return (F.pmod(local_seconds(_near(epoch_seconds), zone), F.lit(86400)) / 3600).cast("int")


def local_date(epoch_seconds: Column | str, zone: str = NEW_YORK) -> Column:
    """Calendar date on the ``zone`` wall clock; null beyond about 285,000 years from 1970."""
    days = F.floor(local_seconds(epoch_seconds, zone) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def local_weekday(epoch_seconds: Column | str, zone: str = NEW_YORK) -> Column:
    """ISO weekday on the ``zone`` wall clock: 1 = Monday ... 7 = Sunday."""
    return F.weekday(local_date(_near(epoch_seconds), zone)) + F.lit(1)


def normalize_board(board: Column | str = "board") -> Column:
    """Board name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(_col(board), r"^\s+|\s+$", ""))
