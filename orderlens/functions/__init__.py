"""Column expressions shared by the jobs: missing-text rules, timestamp parsing,
day arithmetic and rounding. Every helper returns a JVM-side Column, so the jobs
stay inside whole-stage code generation."""

from orderlens.functions.text import MISSING_TOKENS, is_missing_text, nan_to_null, null_if_missing
from orderlens.functions.time import (
    floor_div,
    fractional_days,
    parse_timestamp,
    round_half_away,
    weekday_name,
    whole_days,
)

__all__ = [
    "floor_div",
    "MISSING_TOKENS",
    "fractional_days",
    "is_missing_text",
    "nan_to_null",
    "null_if_missing",
    "parse_timestamp",
    "round_half_away",
    "weekday_name",
    "whole_days",
]
