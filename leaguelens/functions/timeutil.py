"""Time helpers for zone-less (``timestamp_ntz``) columns.

Stored times are UTC wall-clock values without a zone.  Models show them in a
fixed local offset (UTC+1 by default, no summer time).  All helpers here work on
``timestamp_ntz`` directly, so results never depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The local zone of the models: a fixed offset, never a region with summer time.
LOCAL_ZONE = "+01:00"

def epoch() -> Column:
    """1970-01-01 00:00:00 as a timestamp_ntz literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

_OFFSET = re.compile(r"^(?:UTC)?([+-])(\d{1,2})(?::?(\d{2}))?$")


def zone_offset_minutes(zone: str) -> int:
    """Minutes east of UTC for a fixed offset such as ``+01:00`` or ``-0530``."""
    if zone in ("UTC", "Z", "+00:00"):
        return 0
    m = _OFFSET.match(zone.strip())
    if not m:
        raise ValueError(f"zone must be a fixed offset like '+01:00', got {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 60 + int(m.group(3) or 0))


def shift_zone(c: Column, minutes: int) -> Column:
    """Add a fixed number of minutes to a timestamp_ntz column."""
    if minutes == 0:
        return c
    return c + F.expr(f"INTERVAL '{minutes}' MINUTE")


def to_local(c: Column, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall-clock time to local wall-clock time at a fixed offset."""
    return shift_zone(c, zone_offset_minutes(zone))


def to_utc(c: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local wall-clock time at a fixed offset back to UTC."""
    return shift_zone(c, -zone_offset_minutes(zone))


def floor_to_minute(c: Column) -> Column:
    """Drop seconds and fractions of a timestamp_ntz (times from 1970 on)."""
    return F.timestamp_add("MINUTE", F.timestamp_diff("MINUTE", epoch(), c), epoch())


def minutes_since_epoch(c: Column) -> Column:
    """Whole minutes from 1970-01-01 to ``c``; a numeric key for range frames."""
    return F.timestamp_diff("MINUTE", epoch(), c)


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def epoch_seconds_to_ts(n: Column) -> Column:
    """Epoch seconds to a UTC timestamp_ntz."""
    return F.timestamp_add("SECOND", n, epoch())


def iso_text(c: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text, no fraction and no zone, built from fields."""
    return F.when(
        c.isNotNull(),
        F.format_string(
            "%04d-%02d-%02dT%02d:%02d:%02d",
            F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c),
        ),
    )
