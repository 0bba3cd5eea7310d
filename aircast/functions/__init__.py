"""Scalar column expressions: validation, typing and index arithmetic."""

from aircast.functions.aqi import aqi_subindex, aqi_subindex_by_code, defining_code, overall_aqi
from aircast.functions.validate import (
    clean_double,
    code_value,
    date_range_text,
    is_all_digits,
    is_valid_date,
    parsed_date,
)

__all__ = [
    "aqi_subindex",
    "aqi_subindex_by_code",
    "clean_double",
    "code_value",
    "date_range_text",
    "defining_code",
    "is_all_digits",
    "is_valid_date",
    "overall_aqi",
    "parsed_date",
]
