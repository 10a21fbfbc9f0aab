"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from panelkit.functions.text import (
    DECIMAL_LITERAL,
    decimal_number,
    first_line_label,
    is_decimal,
    last_token,
    relabel_containing,
    safe_ratio,
    trim_ws,
    written_number,
    zero_pad,
)
from panelkit.functions.dates import (
    MONTH_ABBREVIATIONS,
    month_floor,
    month_from_abbreviation,
    month_text,
    months_since,
    parse_date_strict,
)
from panelkit.functions.csvline import csv_fields

__all__ = [
    "DECIMAL_LITERAL", "decimal_number", "first_line_label", "is_decimal", "last_token",
    "relabel_containing", "safe_ratio", "trim_ws", "written_number", "zero_pad", "MONTH_ABBREVIATIONS",
    "month_floor", "month_from_abbreviation", "month_text", "months_since",
    "parse_date_strict", "csv_fields",
]
