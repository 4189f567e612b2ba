"""Column expressions shared by the operators: time, text and JSON helpers."""

from leaguelens.functions.timeutil import (
    LOCAL_ZONE,
    epoch,
    epoch_seconds_to_ts,
    floor_to_minute,
    iso_text,
    minutes_since_epoch,
    seconds_between,
    shift_zone,
    to_local,
    to_utc,
    zone_offset_minutes,
)
from leaguelens.functions.text import casefold, first_capture, html_unescape, int_valued, let

__all__ = [
    "LOCAL_ZONE",
    "casefold",
    "epoch",
    "epoch_seconds_to_ts",
    "first_capture",
    "floor_to_minute",
    "html_unescape",
    "int_valued",
    "iso_text",
    "let",
    "minutes_since_epoch",
    "seconds_between",
    "shift_zone",
    "to_local",
    "to_utc",
    "zone_offset_minutes",
]
