"""Writers generate drafts from briefing requests. The briefing job accepts any `Writer` implementation."""

from typing import Protocol

from pyspark.sql import DataFrame

DRAFT_SCHEMA = (
    "deal_id bigint, model string, situation string, why string, action string, "
    "input_tokens bigint, output_tokens bigint, failure string"
)


class Writer(Protocol):
    """Interface for generating briefing text. Changing `version` marks every briefing for regeneration."""

    version: str

    def write(self, requests: DataFrame) -> DataFrame:
        """Return at most one `DRAFT_SCHEMA` row per request. `failure` holds the error reason, or null on success."""
