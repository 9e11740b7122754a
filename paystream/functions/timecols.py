"""Event-time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-dd HH:mm:ss, year 0001 or later.
FORMATTED_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Exactly yyyy-MM-ddTHH:mm:ssZ, year 0001 or later.
ISO_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DIGITS = r"^[0-9]+\z"
# 9999-12-31 23:59:59.999 UTC in epoch milliseconds.
MAX_EPOCH_MILLIS = 253402300799999

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_timestamp(text: Column | str) -> Column:
    """Parse transaction time text to a UTC TIMESTAMP.

    Accepts ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time (read as UTC)
    or a string of digits read as epoch milliseconds within years 1-9999.
    Anything else gives null.
    """
    t = _col(text)
    formatted = F.when(
        t.rlike(FORMATTED_TIME),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
    millis = F.when(t.rlike(DIGITS), t.try_cast("bigint"))
    from_millis = F.when(millis <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(millis))
    return F.coalesce(formatted, from_millis)


def iso_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` naming a real calendar time to a TIMESTAMP; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(ISO_TIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def from_epoch_millis(millis: Column | str) -> Column:
    m = _col(millis)
    return F.when(m.between(-62135596800000, MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
