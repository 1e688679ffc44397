"""Tests for feature binning, which determines the candidate splits for boosted trees."""

import numpy as np
import pyarrow as pa

from dealwright.models import boosting


def test_counts_values_per_batch_excluding_null_and_nan():
    features = [[1.0, 1.0], [1.0, None], [1.0, 5.0], [2.0, float("nan")]]
    batch = pa.record_batch(
        {"period": pa.array([0, 0, 3, 3] * 500, pa.int32()), "features": features * 500}
    )
    [value_counts] = boosting._count_values([batch])
    assert [tuple(row.values()) for row in value_counts.to_pylist()] == [
        (0, 0, 1.0, 1000),
        (0, 1, 1.0, 500),
        (3, 0, 1.0, 500),
        (3, 0, 2.0, 500),
        (3, 1, 5.0, 500),
    ]


def test_binned_rows_are_run_length_encoded_per_task():
    edges = [[1.5]]
    tasks = [2] * 600 + [0] * 400
    values = [1.0] * 500 + [2.0] * 400 + [3.0] * 100
    constants = {"period": [0] * 1000, "labels": [[1]] * 1000, "weight": [0.5] * 1000}
    batch = pa.record_batch(
        {
            "task": pa.array(tasks, pa.int32()),
            "features": [[value] for value in values],
            **constants,
        }
    )
    record_dtype = boosting._build_record_dtype(edges, 1)
    [binned_batch] = boosting._bin_batches(record_dtype, edges, [batch])
    records_by_task = {
        row["task"]: np.frombuffer(row["payload"], record_dtype)
        for row in binned_batch.to_pylist()
    }
    runs = {
        task: [(run["bins"][0], run["length"]) for run in records]
        for task, records in records_by_task.items()
    }
    assert runs == {0: [(1, 400)], 2: [(0, 500), (1, 100)]}
