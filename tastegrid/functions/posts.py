"""Parsing of collected posts: event time, location and UTC calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# created_at looks like 'Mon Mar 03 18:04:04 +0000 2025' (English names, UTC).
_CREATED_AT = r"^(?:Sun|Mon|Tue|Wed|Thu|Fri|Sat) ([A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4})$"


def utc_day_number(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0..23) of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def parse_created_at(text: str | Column) -> Column:
    """Event time of a post, or null unless the text is a real UTC instant.

    The weekday must agree with the date, as a strict parser requires.
    """
    text = F.col(text) if isinstance(text, str) else text
    rest = F.regexp_extract(text, _CREATED_AT, 1)
    ts = F.try_to_timestamp(F.nullif(rest, F.lit("")), F.lit("MMM dd HH:mm:ss xx yyyy"))
    given = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.substring(text, 1, 3))
    # A filter over one element names the parsed instant twice but parses it once.
    return F.get(F.filter(F.array(ts), lambda t: F.dayofweek(utc_date(t)) == given), 0)


def point_valid(coordinates: str | Column) -> Column:
    """coordinates holds at least two non-null elements ([longitude, latitude])."""
    c = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    return F.coalesce(c.isNotNull() & (F.size(c) >= 2)
                      & F.get(c, 0).isNotNull() & F.get(c, 1).isNotNull(), F.lit(False))


def latitude(coordinates: str | Column) -> Column:
    c = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    return F.get(c, 1)


def longitude(coordinates: str | Column) -> Column:
    c = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    return F.get(c, 0)
