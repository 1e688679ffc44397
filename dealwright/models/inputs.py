"""Model feature definitions shared by training, scoring and explanation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FeatureSpec:
    """Categorical columns, and SQL expressions for numeric features keyed by name. All must be non-null."""

    categories: Sequence[str]
    numbers: Mapping[str, str]

    def select(self, df: DataFrame, *passthrough_exprs: str) -> DataFrame:
        """Select `passthrough_exprs`, followed by all features."""
        return df.selectExpr(
            *passthrough_exprs,
            *self.categories,
            *(f"{sql} AS {name}" for name, sql in self.numbers.items()),
        )


@dataclass(frozen=True)
class ScoreFactor:
    """A group of features reported as one reason for a score, with a SQL expression describing a row's values."""

    name: str
    inputs: Sequence[str]
    detail: str
