"""Column expressions: parsing of source text, derived values and validity rules."""

from tallyhouse.functions.parsing import parse_decimal, parse_timestamp, truncate_whole, json_fields
from tallyhouse.functions.rules import REJECTION_REASONS, validity_rules, first_broken_rule
from tallyhouse.functions.scalars import (
    amount_gap,
    discount_type,
    exact_double,
    utc_day,
    utc_wall_clock,
    weekday_name,
    whole_units,
)

__all__ = [
    "parse_decimal",
    "parse_timestamp",
    "truncate_whole",
    "json_fields",
    "validity_rules",
    "REJECTION_REASONS",
    "first_broken_rule",
    "amount_gap",
    "discount_type",
    "exact_double",
    "utc_day",
    "utc_wall_clock",
    "weekday_name",
    "whole_units",
]
