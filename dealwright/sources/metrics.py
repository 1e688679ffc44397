"""A long-format metrics table shared by all models: one row per model and metric, with a JSON-encoded value."""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from dealwright.sources.documents import to_json
from dealwright.sources.scratch import create_local_df
from dealwright.sources.warehouse import Warehouse

Metric = str | int | float | None

TABLE = "model_metrics"
SCHEMA = "as_of_date date, model string, metric string, value string"


def save_metrics(
    warehouse: Warehouse, model: str, as_of: date, metrics: Mapping[str, Metric]
) -> None:
    """Overwrite one model's metrics. The table is partitioned by model, so other models' files are untouched."""
    rows = [(as_of, model, metric, to_json(value)) for metric, value in metrics.items()]
    warehouse.table(TABLE).replace(
        create_local_df(warehouse.spark, rows, SCHEMA).coalesce(1), partitions=[model]
    )


def load_metrics(warehouse: Warehouse) -> dict[str, dict[str, Metric]]:
    """Collect the stored values (a few dozen) into a dict keyed by model and metric; empty if none have been saved."""
    table = warehouse.table(TABLE)
    rows = (
        table.read().select("model", "metric", "value").collect()
        if table.exists()
        else []
    )
    metrics_by_model: dict[str, dict[str, Metric]] = {}
    for model, metric, value in sorted(rows):
        metrics_by_model.setdefault(model, {})[metric] = json.loads(value)
    return metrics_by_model


def read_decoded_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the metrics table, decoding each value into `value_text` or `value_number`."""
    is_text = """startswith(value, '"')"""
    return warehouse.read(TABLE).selectExpr(
        "as_of_date",
        "model",
        "metric",
        f"if({is_text}, string(parse_json(value)), NULL) AS value_text",
        f"if({is_text}, NULL, try_cast(value AS DOUBLE)) AS value_number",
    )
