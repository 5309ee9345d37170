"""Event times carried inside records, read as UTC instants.

Accepted forms of the ``ts`` text (anything else gives NULL, for example
day-first dates such as ``30/12/2026 16:17``):

* ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and a final ``Z``
* ``YYYY-MM-DD HH:MM:SS``, taken as UTC
* ``YYYY-MM-DDTHH:MM:SS+HH:MM`` or ``-HH:MM``, offset applied
* an integer of epoch milliseconds
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text forms of an event time.
ISO_ZULU = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
SPACE_NO_ZONE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
EPOCH_MILLIS = r"^-?\d{1,18}$"


def event_time(ts: Column) -> Column:
    """Parse the record's ``ts`` text into a TIMESTAMP instant, or NULL.

    The session time zone plays no part: zone-less text gets an explicit ``Z``.
    """
    zoned = F.when(ts.rlike(ISO_ZULU) | ts.rlike(ISO_OFFSET), ts).when(
        ts.rlike(SPACE_NO_ZONE), F.concat(ts, F.lit("Z"))
    )
    millis = F.when(ts.rlike(EPOCH_MILLIS), ts.try_cast("bigint"))
    return F.coalesce(zoned.try_cast("timestamp"), F.timestamp_millis(millis))


def timestamp_literal(instant: dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = instant - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def minutes_between(later: Column, earlier: Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)
