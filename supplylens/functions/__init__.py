"""Column-level cleaning expressions used by the table jobs."""

from supplylens.functions.dates import parse_date, parse_timestamp, parse_timestamp_date
from supplylens.functions.numbers import (
    clean_amount,
    guarded_number,
    leading_number,
    leading_number_or_zero,
    starts_with_digit,
)
from supplylens.functions.text import (
    canonical_label,
    present,
    remove_spaces,
    repair_key_prefix,
    replace_text,
)

__all__ = [
    "canonical_label",
    "clean_amount",
    "guarded_number",
    "leading_number",
    "leading_number_or_zero",
    "parse_date",
    "parse_timestamp",
    "parse_timestamp_date",
    "present",
    "remove_spaces",
    "repair_key_prefix",
    "replace_text",
    "starts_with_digit",
]
