"""Scalar column functions and named SQL functions."""

from reviewlens.functions.columns import (
    counted_review,
    field,
    format_list,
    format_number,
    literal_pattern,
    local_datetime,
    present,
    quantize,
    rounded_average,
    strict_int,
    truncated_average,
    utc_day,
    year_month,
)
from reviewlens.functions.sql import MONTH_FUNCTION, register_functions

__all__ = [
    "MONTH_FUNCTION",
    "counted_review",
    "field",
    "format_list",
    "format_number",
    "literal_pattern",
    "local_datetime",
    "present",
    "quantize",
    "register_functions",
    "rounded_average",
    "strict_int",
    "truncated_average",
    "utc_day",
    "year_month",
]
