"""Date arithmetic and formatting expressions."""

from datetime import date, timedelta

from dealwright.functions.sql import literal


def days_between(start: str, end: str) -> str:
    """Return the number of days from `start` to `end` as a bigint, negative if `end` is earlier."""
    return f"bigint(datediff({end}, {start}))"


def days_before(reference_date: date, days: int) -> str:
    """Return a date literal for `reference_date` minus `days` days."""
    return literal(reference_date - timedelta(days))


def month_start(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({date_expr}), 'MONTH')"


def format_month(date_expr: str) -> str:
    """Format a date as a year-month string, e.g. '2025-03'."""
    return f"date_format({date_expr}, 'yyyy-MM')"
