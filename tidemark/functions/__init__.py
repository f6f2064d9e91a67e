"""Column expressions shared by the jobs: parsing, normalising and flagging raw values."""

from tidemark.functions.columns import (
    clean_discount,
    clean_price,
    event_time_format,
    normalize_status,
    parse_event_time,
    resolved_status,
)

__all__ = [
    "clean_discount",
    "clean_price",
    "event_time_format",
    "normalize_status",
    "parse_event_time",
    "resolved_status",
]
