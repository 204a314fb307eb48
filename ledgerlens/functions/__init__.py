"""Column expressions shared by every job; all of them run inside the JVM."""

from ledgerlens.functions.calendar import (
    calendar_parts,
    combine_timestamp,
    format_timestamp,
    parse_date,
    parse_time,
)
from ledgerlens.functions.hashing import key_uniform
from ledgerlens.functions.text import WHITE_SPACE, clean_text, strip_text

__all__ = [
    "WHITE_SPACE",
    "clean_text",
    "format_timestamp",
    "key_uniform",
    "parse_date",
    "parse_time",
    "strip_text",
]
