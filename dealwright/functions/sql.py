"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | date | None


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, allowing `selectExpr`-style expressions in `agg` and `orderBy`."""
    return [F.expr(expression) for expression in expressions]


def literal(value: Constant) -> str:
    """Render a constant as a SQL literal. Use `F.lit` instead for strings that come from the data."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def is_in(value: str, constants: Iterable[Constant]) -> str:
    """Build an IN predicate for `value`. It evaluates to false if `constants` is empty."""
    in_list = ", ".join(map(literal, constants))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"


def case_by_value(
    value: str, results: Mapping[Constant, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps `value` to the matching SQL expression in `results`."""
    return case_when(
        ((f"{value} = {literal(key)}", result) for key, result in results.items()),
        otherwise,
    )


def map_constants(
    value: str, mapping: Mapping[Constant, Constant], default: Constant = None
) -> str:
    """Build a CASE expression that maps `value` to the matching constant in `mapping`."""
    return case_by_value(
        value,
        {key: literal(constant) for key, constant in mapping.items()},
        literal(default),
    )


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose conditions are true, preserving input order."""
    candidates = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({candidates}))"
