"""Epoch and calendar arithmetic on timestamps, independent of the session zone.

Buckets, hours and days are computed from microseconds since the epoch with
integer arithmetic, so results are exact for any stored value (including
off-grid times and broken clocks) and do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
BUCKET_SECONDS = 900
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
# Largest epoch second accepted as a window bound: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799


def epoch_literal(seconds: int) -> Column:
    """A timestamp literal for epoch seconds; constant-folded, so it reaches Parquet filters."""
    return F.lit(_dt.datetime.fromtimestamp(int(seconds), tz=_dt.timezone.utc))


def epoch_to_ts(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def floor_to(ts: Column, seconds: int) -> Column:
    """Round a timestamp down to a whole multiple of ``seconds`` after the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def bucket_start(ts: Column) -> Column:
    """Start of the 15-minute bucket holding ``ts``."""
    return floor_to(ts, BUCKET_SECONDS)


def hour_start(ts: Column) -> Column:
    return floor_to(ts, HOUR_SECONDS)


def on_grid(ts: Column) -> Column:
    """True when ``ts`` is a whole multiple of 900 seconds after the epoch."""
    return F.pmod(F.unix_micros(ts), F.lit(BUCKET_SECONDS * MICROS)) == 0


def unix_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts`` (floor division)."""
    micros = F.unix_micros(ts)
    step = F.lit(DAY_SECONDS * MICROS)
    return ((micros - F.pmod(micros, step)) / step).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(unix_day(ts))


def iso_weekday(ts: Column) -> Column:
    """ISO weekday of the UTC date, 1 = Monday .. 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(unix_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_hour_of_day(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(DAY_SECONDS * MICROS))
    return ((of_day - F.pmod(of_day, F.lit(HOUR_SECONDS * MICROS))) / F.lit(HOUR_SECONDS * MICROS)).cast("int")


def week_start(ts: Column) -> Column:
    """Monday of the ISO week holding the UTC date of ``ts``."""
    day = unix_day(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def date_to_epoch(day: Column) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    return F.unix_date(day).cast("long") * F.lit(DAY_SECONDS)


def local_text(epoch_seconds: Column, tz: Column) -> Column:
    """Epoch seconds rendered as ``yyyy-MM-dd HH:mm:ss`` wall-clock time in zone ``tz``."""
    days = F.floor(epoch_seconds / F.lit(DAY_SECONDS)).cast("int")
    rest = F.pmod(epoch_seconds, F.lit(DAY_SECONDS)).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)
    # The one known zone name that Java reads differently.
    zone = F.when(tz == "ROC", F.lit("Asia/Taipei")).otherwise(tz)
    return F.date_format(F.convert_timezone(F.lit("UTC"), zone, utc), "yyyy-MM-dd HH:mm:ss")


def lateness_seconds(bucket_ts: Column, ingest_ts: Column) -> Column:
    """Seconds between the end of a row's bucket and its arrival, as a double."""
    return (F.unix_micros(ingest_ts) - F.unix_micros(bucket_ts) - F.lit(BUCKET_SECONDS * MICROS)) / F.lit(MICROS)
