"""Data sources: a landing folder, JSON Lines files and the live ERP."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from yardledger.models import Model


class ExtractSource(Protocol):
    """Interface for sources that provide extracts to a sync job."""

    @property
    def spark(self) -> SparkSession: ...

    def extract(self, model: Model) -> DataFrame:
        """Return all rows of a model as ``seq`` (unique ingestion order) and ``raw`` (JSON string)."""
