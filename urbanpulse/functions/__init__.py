"""Scalar column expressions shared by the operators (all JVM-side)."""

from urbanpulse.functions.calendar import (
    first_monday_week_start,
    iso_week,
    iso_week_monday,
    iso_year,
    monday_of,
)
from urbanpulse.functions.text import MISSING_TOKENS, UNKNOWN, fill_unknown, is_missing
from urbanpulse.functions.timeparse import parse_timestamp_text

__all__ = [
    "MISSING_TOKENS",
    "UNKNOWN",
    "fill_unknown",
    "first_monday_week_start",
    "is_missing",
    "iso_week",
    "iso_week_monday",
    "iso_year",
    "monday_of",
    "parse_timestamp_text",
]
