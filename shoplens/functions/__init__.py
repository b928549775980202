"""Column expressions shared by the operators."""

from shoplens.functions.expressions import (
    CUSTOMER_DATE_RULES,
    TRANSACTION_DATE_RULES,
    capitalize_first,
    int_mean,
    month_boundaries,
    number_or_zero,
    parse_date_rules,
    percent_text,
    strip_unicode_space,
)

__all__ = [
    "CUSTOMER_DATE_RULES",
    "TRANSACTION_DATE_RULES",
    "capitalize_first",
    "int_mean",
    "month_boundaries",
    "number_or_zero",
    "parse_date_rules",
    "percent_text",
    "strip_unicode_space",
]
