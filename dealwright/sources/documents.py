"""Read and write JSON documents built from small query results."""

import json
import math
from collections.abc import Mapping
from datetime import date
from fractions import Fraction
from typing import Any

from pyspark.sql import Row, SparkSession

from dealwright.sources import files

DECIMALS = 4


def to_json(value: Any) -> str:
    """Serialise to JSON with rows as objects, dates as ISO strings, floats rounded half-even and NaN as null."""
    return json.dumps(
        _to_serialisable(value), ensure_ascii=False, separators=(",", ":")
    )


def _to_serialisable(value: Any) -> Any:
    match value:
        case Row():
            return _to_serialisable(value.asDict())
        case Mapping():
            return {str(key): _to_serialisable(item) for key, item in value.items()}
        case list() | tuple():
            return [_to_serialisable(item) for item in value]
        case date():
            return value.isoformat()
        case float():
            # Round the decimal representation rather than the binary value so ties match Spark's bround.
            return (
                float(round(Fraction(str(value)), DECIMALS))
                if math.isfinite(value)
                else None
            )
    return value


def write_document(spark: SparkSession, path: str, content: Any) -> None:
    """Write `content` as a single UTF-8 JSON file, overwriting any existing file."""
    files.write_file(spark, path, to_json(content).encode("utf-8"))


def read_document(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(files.read_text(spark, path))
