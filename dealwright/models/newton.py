"""Newton's method for logistic regression, with each task summing the gradient and Hessian over its partition.

It converges in under ten passes, whereas L-BFGS needs many times more on these nearly collinear features.
Each pass updates any number of models, so a walk-forward backtest needs no more passes than a single fit.

A full Hessian would grow quadratically with the number of categorical levels, so it is stored as an arrowhead matrix:
full rows for the dense columns (numeric features and the most frequent levels), and only a diagonal among the
remaining sparse levels. This is exact as long as no row has two sparse levels, since the levels of one feature are
mutually exclusive. A row with m sparse levels adds m times its curvature to the diagonal, which gives an upper bound
on the Hessian and so only shortens the steps.

Computing the Hessian dominates the cost, and backtest models share most of their rows. A model whose log-odds are
close to those of earlier models therefore reuses their Hessian for the shared rows. Its loss and gradient are always
computed from its own coefficients over all its rows, so reuse changes the optimisation path but not the optimum.

Most encoded columns are categorical levels, which rarely change between daily snapshots of a lead or deal. They are
run-length encoded and multiplied once per run. The sums do not depend on row order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dealwright.models.batches import PackedBatches
from dealwright.models.design import DesignMatrixSpec, Solution, Target

# Convergence tolerances in standardised log-odds, for the last step size and for the estimated remaining error
# (the sum of all further steps if they keep shrinking at the same rate).
STEP_TOLERANCE = 5e-3
ERROR_TOLERANCE = 3e-4
MAX_PASSES = 200

# A model's Hessian is reused only if it has at least this many rows, and only by a model whose log-odds on those
# rows are within these limits, both in root mean square and for any single categorical level.
MIN_LENDER_ROWS = 100_000
MAX_MEAN_DISTANCE = 0.3
MAX_VALUE_DISTANCE = 0.5

# A batch is split by which models use its rows, so it must be large for each slice to amortise NumPy call overhead.
BATCH_ROWS = 50_000
# Sized so that a block of encoded rows stays in the CPU cache while all models process it.
BLOCK_ROWS = 2048
# A run's loss is computed with a single log of a product of factors up to 2. This limit prevents overflow.
MAX_RUN_ROWS = 512


def solve(
    batches: PackedBatches, design: DesignMatrixSpec, targets: Sequence[Target]
) -> list[Solution]:
    """Return one solution per target. Batches must have feature, `snapshot_date`, `weight` and label columns.

    Each model is fitted only on its own rows, so labels never leak between models.
    """
    moments = batches.add_up(
        partial(_compute_moments, design, targets), (len(targets), 4, design.width)
    )
    searches = [_Search(design, *pair) for pair in zip(targets, moments, strict=True)]
    sorted_searches = sorted(
        searches, key=lambda search: (search.target.label, search.target.through)
    )
    for _ in range(MAX_PASSES):
        active_searches = [
            search for search in sorted_searches if not search.has_converged
        ]
        if not active_searches:
            return [
                replace(search.start, coefficients=search.coefficients)
                for search in searches
            ]
        points = list(_points(active_searches))
        shape = (len(active_searches), 3 + design.dense_width, design.width)
        totals = batches.add_up(partial(_compute_derivatives, design, points), shape)
        for index, (search, total) in enumerate(
            zip(active_searches, totals, strict=True)
        ):
            if points[index].borrows:
                total[2:] += totals[index - 1, 2:]
            search.advance(total[0, 0], total[1], total[2], total[3:])
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )


class _Search:
    """Newton optimiser for a single model.

    The data is never standardised. Scaling each coefficient's penalty by its column's variance is equivalent,
    and lets models with different training rows share one design matrix.
    """

    def __init__(self, design: DesignMatrixSpec, target: Target, moments: np.ndarray):
        self.target = target
        self.start = Solution.initial(design, moments)
        self.coefficients = self.start.coefficients
        self.objective = self.step_size = np.inf
        self.step = np.zeros(design.width)
        self.has_converged = self.start.is_constant
        self.rows, self.may_borrow = moments[0, 0], True
        self.hessian = np.eye(design.dense_width)
        sources = np.array(design.sources)
        self.seen_values = [
            (sources == category) & (self.start.means > 0)
            for category in design.inputs.categories
        ]

    def can_lend_to(self, other: "_Search") -> bool:
        """Return whether the later model `other` can reuse this model's Hessian for their shared rows."""
        if (
            other.target.label != self.target.label
            or self.rows < MIN_LENDER_ROWS
            or not other.may_borrow
        ):
            return False
        delta = other.coefficients - self.coefficients
        dense_delta = delta[: len(self.hessian)]
        is_close = (
            dense_delta @ self.hessian @ dense_delta
            <= MAX_MEAN_DISTANCE**2 * self.hessian[0, 0]
        )
        return is_close and all(
            np.ptp(delta[mask]) <= 2 * MAX_VALUE_DISTANCE for mask in self.seen_values
        )

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        diagonal: np.ndarray,
        dense_rows: np.ndarray,
    ) -> None:
        """Take a Newton step, or backtrack by half if the last step increased the objective."""
        penalty = np.r_[0, self.start.scales[1:] ** 2]
        objective = loss + penalty @ self.coefficients**2
        if objective > self.objective * (1 + 1e-12):
            self.step = self.step / 2
            self.coefficients = self.coefficients - self.step
            self.may_borrow = self.may_borrow and self.step_size > MAX_VALUE_DISTANCE
            return
        self.objective, self.hessian = objective, dense_rows[:, : len(dense_rows)]
        self.step = -_solve_arrowhead(
            dense_rows,
            diagonal + 2 * penalty,
            gradient + 2 * penalty * self.coefficients,
        )
        # Moving a category's mean coefficient into the intercept lowers the penalty without changing predictions.
        for mask in self.seen_values:
            mean = (self.coefficients + self.step)[mask].mean()
            self.step[mask] -= mean
            self.step[0] += mean
        self.coefficients = self.coefficients + self.step

        size = np.abs(
            np.r_[self.step @ self.start.means, (self.step * self.start.scales)[1:]]
        ).max()
        self.has_converged = size <= STEP_TOLERANCE and size**2 <= ERROR_TOLERANCE * (
            self.step_size - size
        )
        # Switch to the model's own Hessian if convergence slows near the optimum.
        self.may_borrow = (
            self.may_borrow and not self.step_size / 2 < size < MAX_MEAN_DISTANCE
        )
        self.step_size = size


class _SolverState(NamedTuple):
    """A model's current coefficients, and whether it reuses the previous model's Hessian for their shared rows."""

    target: Target
    coefficients: np.ndarray
    borrows: bool


def _points(searches: Sequence[_Search]) -> Iterator[_SolverState]:
    """Yield the solver state of each model, given `searches` sorted by label and date.

    Each model reuses the previous one's Hessian as long as it is close to the first model in that reuse chain.
    """
    reference = None
    for search in searches:
        reuses_hessian = reference is not None and reference.can_lend_to(search)
        reference = reference if reuses_hessian else search
        yield _SolverState(search.target, search.coefficients, reuses_hessian)


def _solve_arrowhead(
    dense_rows: np.ndarray, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric arrowhead system (a diagonal plus dense leading rows and columns) via the Schur complement."""
    n_dense = len(dense_rows)
    multipliers = dense_rows[:, n_dense:] / diagonal[n_dense:]
    schur = (
        dense_rows[:, :n_dense]
        + np.diag(diagonal[:n_dense])
        - multipliers @ dense_rows[:, n_dense:].T
    )
    dense_solution = np.linalg.solve(schur, rhs[:n_dense] - multipliers @ rhs[n_dense:])
    return np.r_[
        dense_solution,
        rhs[n_dense:] / diagonal[n_dense:] - dense_solution @ multipliers,
    ]


class _Block(NamedTuple):
    """Rows shared by the same `targets`, grouped into runs with identical categorical levels and weight.

    Per row: the intercept and numeric features (`numbers`), the weight, and a sign per target (-1 for label 1, else 1).
    Per run: its start, length and dense one-hot `levels`. `runs` and `columns` index the sparse one-hot entries.
    """

    targets: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    signs: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    levels: np.ndarray
    runs: np.ndarray
    columns: np.ndarray

    @property
    def level_columns(self) -> slice:
        """The slice of design matrix columns that holds the dense `levels`."""
        return slice(len(self.numbers), len(self.numbers) + self.levels.shape[1])

    def log_odds(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the log-odds of every row for each of the `targets`, using that target's coefficients."""
        target_coefs = coefficients[self.targets]
        run_log_odds = target_coefs[:, self.level_columns] @ self.levels.T
        if len(self.runs):
            np.add.at(run_log_odds.T, self.runs, target_coefs[:, self.columns].T)
        return target_coefs[
            :, : len(self.numbers)
        ] @ self.numbers + run_log_odds.repeat(self.lengths, axis=1)

    def add_column_sums(self, totals: np.ndarray, per_row: np.ndarray) -> None:
        """Add the encoded column sums to each target's `totals`, weighted by `per_row` (per target or shared)."""
        per_run = np.add.reduceat(per_row, self.starts, axis=1)
        totals[self.targets, : self.level_columns.stop] += np.hstack(
            [per_row @ self.numbers.T, per_run @ self.levels]
        )
        if len(self.runs):
            per_target = np.broadcast_to(per_run, (len(self.targets), len(self.starts)))
            np.add.at(
                totals, (self.targets[:, None], self.columns), per_target[:, self.runs]
            )

    def add_arrowhead(self, arrowhead: np.ndarray, curvature: np.ndarray) -> None:
        """Add this block's Hessian contribution to `arrowhead`, stored as the diagonal followed by the dense rows."""
        numeric_cols = slice(len(self.numbers))
        level_cols = self.level_columns
        hessian = arrowhead[1:]
        weighted_features = self.numbers * curvature
        hessian[numeric_cols, numeric_cols] += weighted_features @ self.numbers.T
        numeric_sums = np.add.reduceat(weighted_features, self.starts, axis=1)
        run_sums = np.vstack([numeric_sums, self.levels.T * numeric_sums[0]])
        level_products = run_sums @ self.levels
        hessian[:, level_cols] += level_products
        hessian[level_cols, numeric_cols] += level_products[numeric_cols].T
        if len(self.runs):
            np.add.at(
                arrowhead[0],
                self.columns,
                run_sums[0, self.runs] * np.bincount(self.runs)[self.runs],
            )
            np.add.at(hessian.T, self.columns, run_sums.T[self.runs])


def _iter_blocks(
    design: DesignMatrixSpec, targets: Sequence[Target], batch: pa.RecordBatch
) -> Iterator[_Block]:
    """Yield the targets' training rows from a batch as encoded blocks.

    Rows are bucketed into periods by the targets' cutoff dates. A stable sort preserves the runs within each period.
    """
    cutoffs, last_period = np.unique(
        [np.datetime64(target.through) for target in targets], return_inverse=True
    )
    days = batch.column("snapshot_date").view(pa.int32()).to_numpy()
    periods = (
        cutoffs.astype(np.int32)
        .searchsorted(days)
        .astype(np.min_scalar_type(len(cutoffs)))
    )
    order = periods.argsort(kind="stable")
    if periods.any():
        batch = batch.take(order)

    label_names, label_indices = np.unique(
        [target.label for target in targets], return_inverse=True
    )
    signs = np.array(
        [1.0 - 2 * batch.column(name).to_numpy() for name in label_names.tolist()]
    )
    numeric = [
        np.ones(batch.num_rows),
        *(batch.column(name).to_numpy() for name in design.inputs.numbers),
    ]
    weights = batch.column("weight").to_numpy()
    block_ranges = [
        (period, start, min(start + BLOCK_ROWS, end))
        for period, (first, end) in enumerate(
            pairwise(periods[order].searchsorted(range(len(cutoffs) + 1)))
        )
        for start in range(first, end, BLOCK_ROWS)
    ]
    run_bounds, run_columns = _encode_runs(
        design, batch, [end for *_, end in block_ranges]
    )
    for period, start, end in block_ranges:
        first, last = run_bounds.searchsorted([start, end])
        target_indices = (last_period >= period).nonzero()[0]
        block_columns = run_columns[first:last]
        is_sparse = block_columns >= design.dense_width
        # All sparse levels map to an extra last column, which is dropped below.
        levels = np.zeros((last - first, design.dense_width - len(numeric) + 1))
        levels[
            np.arange(len(levels))[:, None],
            np.minimum(block_columns, design.dense_width) - len(numeric),
        ] = 1
        yield _Block(
            targets=target_indices,
            numbers=np.array([column[start:end] for column in numeric], float),
            weights=weights[start:end],
            signs=signs[label_indices[target_indices], start:end],
            starts=run_bounds[first:last] - start,
            lengths=np.diff(run_bounds[first : last + 1]),
            levels=levels[:, :-1],
            runs=is_sparse.nonzero()[0],
            columns=block_columns[is_sparse],
        )


def _encode_runs(
    design: DesignMatrixSpec, batch: pa.RecordBatch, ends: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's run boundaries, including `ends`, and the one-hot column index for each run and category."""
    categories = {name: batch.column(name) for name in design.inputs.categories}
    is_boundary = np.zeros(batch.num_rows + 1, bool)
    is_boundary[[0, *ends, -1]] = True
    for column in (
        batch.column("weight"),
        *(values.indices for values in categories.values()),
    ):
        values = column.to_numpy()
        is_boundary[1:-1] |= values[1:] != values[:-1]
    initial_bounds = is_boundary.nonzero()[0]
    for run in (np.diff(initial_bounds) > MAX_RUN_ROWS).nonzero()[0]:
        is_boundary[initial_bounds[run] : initial_bounds[run + 1] : MAX_RUN_ROWS] = True
    run_bounds = is_boundary.nonzero()[0]
    run_columns = np.zeros((len(run_bounds) - 1, len(categories)), np.intp)
    for index, (name, values) in enumerate(categories.items()):
        columns = np.array(
            [
                design.level_columns[name, level]
                for level in values.dictionary.to_pylist()
            ]
        )
        run_columns[:, index] = columns[values.indices.to_numpy()[run_bounds[:-1]]]
    return run_bounds, run_columns


def _compute_moments(
    design: DesignMatrixSpec, targets: Sequence[Target], batch: pa.RecordBatch
) -> np.ndarray:
    """Return the sum, sum of squares, weighted sum and positive-class sum per target and encoded column."""
    results = np.zeros((len(targets), 4, design.width))
    sums, squares, weighted_sums, positive_sums = results.swapaxes(0, 1)
    for block in _iter_blocks(design, targets, batch):
        ones = block.numbers[:1]
        block.add_column_sums(sums, ones)
        block._replace(numbers=block.numbers**2).add_column_sums(squares, ones)
        block.add_column_sums(weighted_sums, ones * block.weights)
        block.add_column_sums(positive_sums, (1 - block.signs) / 2)
    return results


def _compute_derivatives(
    design: DesignMatrixSpec, points: Sequence[_SolverState], batch: pa.RecordBatch
) -> np.ndarray:
    """Return each model's log loss, gradient, Hessian diagonal and dense Hessian rows, stacked in that order.

    The Hessian excludes any contribution that is reused from the previous model.
    """
    coefficients = np.array([point.coefficients for point in points])
    results = np.zeros((len(points), 3 + design.dense_width, design.width))
    for block in _iter_blocks(design, [point.target for point in points], batch):
        neg_margins = block.log_odds(coefficients)
        neg_margins *= block.signs
        min_odds = np.exp(-np.abs(neg_margins))
        factors = 1 + min_odds
        run_logs = np.log(np.multiply.reduceat(factors, block.starts, axis=1))
        is_misclassified = neg_margins > 0
        losses = (
            np.maximum(neg_margins, 0, out=neg_margins) @ block.weights
            + run_logs @ block.weights[block.starts]
        )
        results[block.targets, 0, 0] += losses

        errors = np.maximum(min_odds, is_misclassified, out=neg_margins)
        errors /= factors
        errors *= block.signs
        errors *= block.weights
        block.add_column_sums(results[:, 1], errors)

        target_indices = block.targets.tolist()
        for position, index in enumerate(target_indices):
            if not (points[index].borrows and index - 1 in target_indices):
                block.add_arrowhead(
                    results[index, 2:],
                    block.weights * min_odds[position] / factors[position] ** 2,
                )
    return results
