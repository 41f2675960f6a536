"""Column-level rules: parsing, defaults and derived measures."""

from salesmart.functions.cleaning import (
    customer_segment,
    is_missing,
    parse_date,
    parse_iso_date,
    parse_plain_decimal,
    parse_whole_number,
    revenue,
)

__all__ = [
    "customer_segment",
    "is_missing",
    "parse_date",
    "parse_iso_date",
    "parse_plain_decimal",
    "parse_whole_number",
    "revenue",
]
