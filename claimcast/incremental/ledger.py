"""The per-claim state table used by every incremental job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from claimcast.operators.changes import get_latest_changes
from claimcast.sources.keyed_table import KeyedTable
from claimcast.sources.workspace import materialize


class ClaimLedger(KeyedTable):
    """One row per claim with its ``change_id``; ``withdrawn`` claims are kept as tombstones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fact_schema: StructType,
        cluster_by: Sequence[str] = (),
    ) -> None:
        schema = (
            StructType(list(fact_schema))
            .add("change_id", "long")
            .add("withdrawn", "boolean")
        )
        super().__init__(spark, path, ["claim_id"], schema, cluster_by)

    @property
    def is_started(self) -> bool:
        """Whether the initial snapshot has been written."""
        return self.version >= 0

    def start(self, facts: DataFrame) -> None:
        """Write the initial snapshot, whose rows are treated as older than any change."""
        self.replace(
            facts.selectExpr("*", "bigint(NULL) AS change_id", "false AS withdrawn")
        )

    def live(self) -> DataFrame:
        """Return the claims that are not withdrawn."""
        return self.read().filter("NOT withdrawn")

    def pending(
        self, feed: DataFrame, columns: Sequence[str], remember: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``columns`` from each claim's latest change, if it is newer than the stored row.

        The ``stored`` struct holds that row's ``remember`` columns and is null for a new claim.
        Files that cannot contain a changed claim are skipped.
        """
        changes = materialize(get_latest_changes(feed, columns))
        stored = self.read(among=changes).select(
            "claim_id", struct("change_id", *remember).alias("stored")
        )
        is_newer = "stored.change_id IS NULL OR change_id > stored.change_id"
        return changes.join(stored, "claim_id", "left").filter(is_newer)
