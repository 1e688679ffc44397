"""Execution context for a single export, with a cache of derived results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial, wraps
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from dealwright.session import run_concurrently, tune_partition_sizes
from dealwright.sources.export import Export
from dealwright.sources.scratch import scratch_scope
from dealwright.sources.warehouse import Warehouse

T = TypeVar("T")
Plan = Callable[["Analysis"], T]


class Analysis:
    """Shared state for the plans that run against one export.

    A plan is a function that takes an `Analysis` and is decorated with `derived`. It is memoized, so it runs once
    regardless of how many plans depend on it. If its table is in `stored`, the plan is skipped and the table is
    read from the warehouse. The same plans can therefore serve ad hoc queries directly from the export and form
    the steps of the daily run, which exchange data through persisted tables.

    If `export` is an ingested copy, `delivery` is its source directory, which may also contain briefings.
    """

    def __init__(
        self,
        export: Export,
        warehouse: Warehouse | None = None,
        delivery: Export | None = None,
    ):
        self.spark = export.spark
        self.export = export
        self.delivery = delivery or export
        self.stored: set[str] = set()
        self._warehouse = warehouse
        self._results: dict[Any, Any] = {}
        self._locks: dict[Any, Lock] = {}
        tune_partition_sizes(self.spark, self.delivery.size() or export.size())

    @classmethod
    def of(
        cls, spark: SparkSession, export_dir: str, output_dir: str | None = None
    ) -> "Analysis":
        """Create an analysis from an export. Tables are published to `output_dir`, or a temporary directory if unset."""
        return cls(
            Export(spark, export_dir),
            Warehouse(spark, output_dir) if output_dir else None,
        )

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that tables are published to."""
        return self._warehouse or self.once(
            "warehouse", partial(Warehouse.temporary, self.spark)
        )

    @property
    def as_of(self) -> date:
        """The export date."""
        return self.export.day

    def raw(self, table: str) -> DataFrame:
        """Read a raw table from the export."""
        return self.once(("raw", table), partial(self.export.table, table))

    def read(self, table: str) -> DataFrame:
        """Read a table from the warehouse."""
        return self.once(("stored", table), partial(self.warehouse.read, table))

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a warehouse table and return the persisted copy, which subsequent plans will read."""
        self.warehouse.table(table).replace(df)
        self._results.pop(("stored", table), None)
        self.stored.add(table)
        return self.read(table)

    def publish_all(self, plans: Mapping[str, Plan[DataFrame]]) -> None:
        """Run and publish `plans`, keyed by table name, concurrently."""
        results = zip(plans, self.together(*plans.values()), strict=True)
        run_concurrently(
            self.spark, [partial(self.publish, table, df) for table, df in results]
        )

    def together(self, *plans: Plan) -> list:
        """Run plans concurrently and return their results."""
        return run_concurrently(self.spark, (partial(plan, self) for plan in plans))

    @contextmanager
    def step(self) -> Iterator[None]:
        """Scope a pipeline step. Its cached results and scratch tables are released on exit; published tables remain."""
        self._warehouse = self.warehouse
        previous_results = dict(self._results)
        try:
            with scratch_scope(self.spark):
                yield
        finally:
            self._results = {
                key: result
                for key, result in self._results.items()
                if previous_results.get(key) is result
            }

    def once(self, key: Any, compute: Callable[[], T]) -> T:
        """Return the cached result for `key`. Only the first thread to request it calls `compute`."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def derived(stored_in: str | None = None) -> Callable[[Plan[T]], Plan[T]]:
    """Mark a function as a memoized plan. `stored_in` names a warehouse table with at least its rows and columns."""

    def decorator(plan: Plan[T]) -> Plan[T]:
        @wraps(plan)
        def wrapper(analysis: Analysis) -> T:
            if stored_in in analysis.stored:
                return analysis.read(stored_in)
            return analysis.once(plan, partial(plan, analysis))

        return wrapper

    return decorator
