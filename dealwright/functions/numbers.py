"""Numeric expressions shared by features, scores and reports."""

from dealwright.functions.sql import literal


def log_scale(value: str) -> str:
    """Return ln(1 + value), treating negative and null values as 0."""
    return f"log1p(greatest({value}, 0))"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a non-null `value` to the range [low, high]."""
    return f"least(greatest({value}, {literal(low)}), {literal(high)})"


def to_percent(fraction: str) -> str:
    """Convert a 0-1 fraction to a percentage with one decimal. Unlike `bround`, `rint` avoids a string conversion."""
    return f"rint(100 * {fraction} * 10) / 10"


def round_half_even(value: str) -> str:
    """Round to the nearest integer, with ties rounded to even."""
    return f"bigint(rint({value}))"


def weighted_mean(value: str, weight: str = "weight") -> str:
    """Aggregate to a weighted mean, or null if the weights sum to zero."""
    return f"try_divide(sum({weight} * {value}), sum({weight}))"


def total(value: str) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    return f"coalesce(sum({value}), 0)"


def sum_rounded_dollars(amount: str) -> str:
    """Sum amounts and round to whole dollars, with ties rounded away from zero.

    The inner rounding removes floating-point summation error, which would otherwise determine whether
    a sum ending in exactly 50 cents rounds up or down.
    """
    return f"round(round(sum({amount}), 5))"


def truncate_to_dollars(amount: str) -> str:
    """Truncate an amount to whole dollars. The result remains a double to avoid integer overflow."""
    return f"({amount} - {amount} % 1)"
