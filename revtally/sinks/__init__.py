"""Report writers and readers."""

from revtally.sinks.reports import (
    audit_output,
    read_grouped,
    read_ranked,
    word_count_line,
    write_grouped,
    write_ranked,
)

__all__ = [
    "audit_output",
    "read_grouped",
    "read_ranked",
    "word_count_line",
    "write_grouped",
    "write_ranked",
]
