"""The merged 40-column claim table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from claimcast.incremental.ledger import ClaimLedger
from claimcast.operators.changes import join_master_tables
from claimcast.sources.schemas import CLAIMS, CLAIM_FACT_COLUMNS
from claimcast.sources.workspace import scratch


class ClaimTable:
    """Current claims, each with its ``origin``: 'kept', 'updated' or 'inserted'."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = ClaimLedger(
            spark, path, StructType(list(CLAIMS)).add("origin", "string")
        )

    def start(self, claims: DataFrame) -> None:
        """Load the deduplicated claims, unless the table is already initialized."""
        if not self._ledger.is_started:
            self._ledger.start(claims.distinct().withColumn("origin", lit("kept")))

    @scratch()
    def apply(self, feed: DataFrame, masters: Mapping[str, DataFrame]) -> None:
        """Upsert changes in one write. Each replaces the whole claim row, including master data."""
        changes = self._ledger.pending(feed, CLAIM_FACT_COLUMNS, remember=["origin"])
        origin = expr("IF(stored.origin IN ('kept', 'updated'), 'updated', 'inserted')")
        self._ledger.upsert(
            join_master_tables(changes.withColumn("origin", origin), masters)
        )

    def read(self) -> DataFrame:
        """Return the current claims, excluding withdrawn ones."""
        return self._ledger.live().select(*CLAIMS.names, "origin")
