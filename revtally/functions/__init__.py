"""Column expressions shared by the operators."""

from revtally.functions.dates import month_start, review_day
from revtally.functions.formatting import py_float_text, report_field, tsv_line
from revtally.functions.text import (
    LINE_BREAK,
    clean_text,
    join_lines,
    normalize_label,
    strip_ascii_space,
    token_array,
    token_count,
    token_key,
)

__all__ = [
    "LINE_BREAK",
    "clean_text",
    "join_lines",
    "month_start",
    "normalize_label",
    "py_float_text",
    "report_field",
    "review_day",
    "strip_ascii_space",
    "token_array",
    "token_count",
    "token_key",
    "tsv_line",
]
