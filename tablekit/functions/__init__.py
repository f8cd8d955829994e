"""Column expressions."""

from tablekit.functions.scalar import (
    INVOICE_DATE_PATTERN,
    MONEY_SCALE,
    case_when,
    count_below,
    days_before,
    days_between,
    growth_rate,
    line_amount,
    literal_array,
    money,
    money_units,
    parse_date,
    parse_invoice_day,
    parse_invoice_time,
    parse_thresholds,
    ratio,
    year_of,
)

__all__ = [
    "INVOICE_DATE_PATTERN", "MONEY_SCALE", "case_when", "count_below", "days_before",
    "days_between", "growth_rate", "line_amount", "literal_array", "money", "money_units",
    "parse_date", "parse_invoice_day", "parse_invoice_time", "parse_thresholds",
    "ratio", "year_of",
]
