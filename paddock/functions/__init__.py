"""Column expressions shared by the transforms."""

from paddock.functions.columns import (
    PLACEHOLDER,
    decimal_value,
    digits_value,
    full_name,
    is_text,
    iso_date,
    lap_time_ms,
    start_timestamp,
    whole_number,
)

__all__ = [
    "PLACEHOLDER",
    "decimal_value",
    "digits_value",
    "full_name",
    "is_text",
    "iso_date",
    "lap_time_ms",
    "start_timestamp",
    "whole_number",
]
