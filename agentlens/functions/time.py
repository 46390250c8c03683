"""Time helpers that do not depend on the session time zone.

Buckets and bounds are computed from epoch microseconds, so an hour or a day
is the UTC hour or day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

# Default "now" of the time-relative queries: 2027-01-01 00:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def to_datetime(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware datetime; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value


def epoch_micros(value: dt.datetime | str) -> int:
    return (to_datetime(value) - EPOCH) // dt.timedelta(microseconds=1)


def instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def shifted(value: dt.datetime | str, seconds: float) -> Column:
    """The instant ``value`` moved by ``seconds`` (negative moves back)."""
    return F.timestamp_micros(F.lit(epoch_micros(value) + int(round(seconds * 1_000_000))))


def floor_to(ts: Column, unit: str | int) -> Column:
    """Start of the UTC bucket holding ``ts``; unit is a name or a number of seconds."""
    size = MICROS[unit] if isinstance(unit, str) else int(unit) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(float(MICROS["day"]))).cast("int"))


def month_of(ts: Column) -> Column:
    """UTC month as ``yyyy-MM``, the partition value of stored tables."""
    return F.date_format(_utc_day(ts), "yyyy-MM")


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of ``ts`` in UTC."""
    secs = F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS["day"])) / F.lit(1_000_000.0)).cast("int")
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(_utc_day(ts), "yyyy-MM-dd"),
        F.floor(secs / 3600).cast("int"),
        F.pmod(F.floor(secs / 60), F.lit(60)).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (double) as a timestamp rounded to the microsecond."""
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000.0)).try_cast("long"))


def millis_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000.0)
