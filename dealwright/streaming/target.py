"""A streaming table sink with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealwright.operators.joins import lookup_join
from dealwright.sources import files
from dealwright.sources.documents import read_document, write_document
from dealwright.sources.tables import Table

# Use RocksDB: exact deduplication keeps every id in state, which outgrows the default on-heap state store.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add an extra lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Partition that holds the initial rows of an upserted table. Regular run ids stay well below this value.
INITIAL_RUN = 99

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Target:
    """A directory on shared storage with a stream's output table, checkpoint and latest staged micro-batch.

    With `until_drained`, the stream stops after processing all available data. Otherwise it runs indefinitely.
    """

    spark: SparkSession
    folder: str
    until_drained: bool = False

    @property
    def table(self) -> Table:
        """The underlying output table, stored in numbered partitions."""
        return Table(self.spark, f"{self.folder}/table")

    def read(self) -> DataFrame:
        """Read the current snapshot: all appended rows, or the latest upserted rows for each key."""
        if not (progress := self._progress()):
            return self.table.read()
        runs_df = self.table.read(
            [str(INITIAL_RUN), *map(str, _active_run_ids(progress["batches"]))]
        )
        return (
            _get_latest_records(runs_df, progress["key"])
            .filter("_is_row")
            .drop("_batch", "_is_row")
        )

    def has_started(self) -> bool:
        """Return whether a stream has already created a checkpoint for this target."""
        return files.exists(self.spark, f"{self.folder}/checkpoint")

    def pin(self, name: str, value: str) -> None:
        """Persist a value that the stream's state depends on. Raise `ValueError` if it differs on restart."""
        path = f"{self.folder}/{name}"
        if not files.exists(self.spark, path):
            files.write_file(self.spark, path, value.encode())
        elif (pinned := files.read_text(self.spark, path)) != value:
            raise ValueError(
                f"{self.folder} was built for the {name} {pinned}; use a new target for {value}"
            )

    def append(self, stream_df: DataFrame, transform: Transform) -> StreamingQuery:
        """Transform and append each micro-batch. Each batch overwrites its own partition, so replays are idempotent."""
        return self._start(
            stream_df,
            "append",
            lambda df, batch_id: self.table.put_partition(transform(df), batch_id),
        )

    def upsert(
        self,
        stream_df: DataFrame,
        key_columns: Sequence[str],
        transform: Transform = lambda df: df,
        initial: DataFrame | None = None,
    ) -> StreamingQuery:
        """Replace the rows of each changed key with the output of `transform`. Keys with no output are deleted.

        The table is seeded with `initial`. A batch writes only its own keys, as a run that supersedes earlier runs.
        Runs are compacted LSM-style, following a binary counter: run r holds 2 ** r batches. After n batches a row has
        been rewritten at most log2(n) times, and a reader merges as many runs. A batch writes to an inactive run
        and then commits its progress, so an interrupted batch has no visible effect and is safe to retry.
        """
        key_columns = list(key_columns)
        if initial is not None and not self.has_started():
            self.table.put_partition(
                _build_run_with_tombstones(initial, initial, key_columns, batch_id=-1),
                INITIAL_RUN,
            )
            self._record(key_columns, batches=0)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < self._progress().get("batches", 0):
                return
            run_df = _build_run_with_tombstones(
                batch_df, transform(batch_df), key_columns, batch_id
            )
            run_id = _active_run_ids(batch_id + 1)[0]
            if run_id:
                run_df = _get_latest_records(
                    run_df.unionByName(
                        self.table.read([str(i) for i in range(run_id)])
                    ),
                    key_columns,
                )
            self.table.put_partition(run_df, run_id)
            self._record(key_columns, batches=batch_id + 1)

        return self._start(stream_df, "update", upsert_batch)

    def _progress(self) -> dict:
        path = f"{self.folder}/progress.json"
        return read_document(self.spark, path) if files.exists(self.spark, path) else {}

    def _record(self, key_columns: list[str], batches: int) -> None:
        write_document(
            self.spark,
            f"{self.folder}/progress.json",
            {"key": key_columns, "batches": batches},
        )

    def _start(
        self,
        stream_df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stage the batch so that its stateful plan runs exactly once. Read it back outside the stream's own
            # session, because that session disables adaptive query execution and therefore skew handling.
            batch_df.write.parquet(f"{self.folder}/batch", mode="overwrite")
            write_batch(
                self.spark.read.schema(batch_df.schema).parquet(f"{self.folder}/batch"),
                batch_id,
            )

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.until_drained:
            writer = writer.trigger(availableNow=True)
        unset_settings = [
            name
            for name in STATE_STORE_SETTINGS
            if self.spark.conf.get(name, None) is None
        ]
        for name in unset_settings:
            self.spark.conf.set(name, STATE_STORE_SETTINGS[name])
        try:
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        finally:
            for name in unset_settings:
                self.spark.conf.unset(name)


def _active_run_ids(batches: int) -> list[int]:
    """Return the ids of the active runs after the given number of batches, newest first."""
    return [run_id for run_id in range(batches.bit_length()) if batches >> run_id & 1]


def _build_run_with_tombstones(
    changes_df: DataFrame, output_df: DataFrame, key_columns: list[str], batch_id: int
) -> DataFrame:
    """Tag the output rows with the batch id, adding a tombstone for each changed key that has no output rows."""
    run_df = output_df.withColumn("_is_row", F.lit(True))
    if output_df is not changes_df:
        run_df = lookup_join(
            changes_df.select(*key_columns).distinct(), run_df, key_columns
        ).select(*run_df.columns)
    return run_df.withColumn("_batch", F.lit(batch_id).cast("long"))


def _get_latest_records(runs_df: DataFrame, key_columns: list[str]) -> DataFrame:
    recency_rank = F.rank().over(
        Window.partitionBy(*key_columns).orderBy(F.desc("_batch"))
    )
    return (
        runs_df.withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .drop("_recency")
    )
