"""Training targets, the design matrix layout and fitted coefficients for linear models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import numpy as np

from dealwright.models.inputs import FeatureSpec

# Log-odds beyond which the probability is exactly 0 or 1 in floating point.
SATURATED_LOG_ODDS = 1000.0

# Number of category levels stored as dense columns; the rest are stored sparsely, as the indices of their ones.
DENSE_LEVELS = 64


@dataclass(frozen=True)
class Target:
    """A training target: a SQL expression for a binary label, over the rows with `snapshot_date <= through`."""

    label: str = "label"
    through: date = date.max


@dataclass(frozen=True)
class DesignMatrixSpec:
    """Column layout: the intercept, the numeric features, then a one-hot column per (category, value) in `levels`."""

    inputs: FeatureSpec
    levels: Sequence[tuple[str, str]]

    @property
    def sources(self) -> list[str | None]:
        """The source feature of each encoded column, or None for the intercept."""
        return [None, *self.inputs.numbers, *(category for category, _ in self.levels)]

    @property
    def width(self) -> int:
        """The number of encoded columns."""
        return 1 + len(self.inputs.numbers) + len(self.levels)

    @property
    def dense_width(self) -> int:
        """The number of leading encoded columns stored as a dense matrix."""
        return min(self.width, self.number_columns.stop + DENSE_LEVELS)

    @property
    def number_columns(self) -> slice:
        """The slice of encoded columns that holds the numeric features."""
        return slice(1, 1 + len(self.inputs.numbers))

    @cached_property
    def level_columns(self) -> dict[tuple[str, str], int]:
        """The one-hot column index of each (category, value)."""
        return {
            level: column
            for column, level in enumerate(self.levels, start=self.number_columns.stop)
        }


@dataclass(frozen=True)
class Solution:
    """The coefficient (in original units), standardisation scale and training means of each encoded column."""

    coefficients: np.ndarray
    scales: np.ndarray
    means: np.ndarray
    weighted_means: np.ndarray
    is_constant: bool

    @classmethod
    def initial(cls, design: DesignMatrixSpec, moments: np.ndarray) -> "Solution":
        """Return the intercept-only initial solution. If either class is missing, it is final and `is_constant` is set.

        `moments` holds each encoded column's sum, sum of squares, weighted sum and sum over positive rows.
        """
        sums, sums_of_squares, weighted_sums, positive_sums = moments
        num_rows = sums[0]
        num_positives = positive_sums[0]
        means = sums / (num_rows or 1)
        numeric_cols = design.number_columns
        variances = (sums_of_squares / (num_rows or 1) - means**2)[numeric_cols]
        scales = np.ones(design.width)
        scales[numeric_cols] = np.sqrt(
            np.where(variances > 1e-12 * means[numeric_cols] ** 2, variances, 1)
        )

        coefficients = np.zeros(design.width)
        is_constant = num_positives in (0, num_rows)
        if is_constant:
            coefficients[0] = (
                SATURATED_LOG_ODDS if num_positives else -SATURATED_LOG_ODDS
            )
        else:
            coefficients[0] = np.log(num_positives / (num_rows - num_positives))
        return cls(
            coefficients,
            scales,
            means,
            weighted_sums / (weighted_sums[0] or 1),
            is_constant,
        )
