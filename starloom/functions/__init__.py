"""Scalar column functions: parsing raw text and zone-free date arithmetic."""

from starloom.functions.cleaning import (
    MISSING_MARKERS,
    hour_start,
    is_missing,
    month_label,
    month_start,
    parse_int,
    parse_money,
    parse_number,
    parse_timestamp,
    parses_as_int,
    present,
    round_half_even,
    seconds_between,
)

__all__ = [
    "MISSING_MARKERS",
    "hour_start",
    "is_missing",
    "month_label",
    "month_start",
    "parse_int",
    "parse_money",
    "parse_number",
    "parse_timestamp",
    "parses_as_int",
    "present",
    "round_half_even",
    "seconds_between",
]
