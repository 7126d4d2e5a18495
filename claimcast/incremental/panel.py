"""Incrementally maintained monthly cost panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimcast.forecasting.panel import (
    PANEL_KEYS,
    panel_columns,
    fill_missing_months,
    aggregate_monthly_costs,
)
from claimcast.incremental.ledger import ClaimLedger
from claimcast.operators.changes import join_master_tables
from claimcast.operators.lookups import join_lookup
from claimcast.sources.keyed_table import KeyedTable
from claimcast.sources.schemas import COST
from claimcast.sources.workspace import materialize, scratch

_PANEL_KEY_SCHEMA = "model_variant string, month date"


class PanelTable:
    """The gap-filled panel, backed by a narrow ledger of each claim's contribution."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ledger_schema = StructType.fromDDL(
            f"claim_id bigint, {_PANEL_KEY_SCHEMA}, cost double"
        )
        panel_schema = StructType.fromDDL(
            f"{_PANEL_KEY_SCHEMA}, claim_rows bigint, cost double"
        )
        self._ledger = ClaimLedger(spark, f"{path}/ledger", ledger_schema, ["month"])
        self._panel = KeyedTable(spark, f"{path}/panel", PANEL_KEYS, panel_schema)

    def start(self, claims: DataFrame) -> None:
        """Build the ledger and panel from deduplicated claims, unless already initialized."""
        if not self._ledger.is_started:
            self._ledger.start(claims.select("claim_id", *panel_columns()).distinct())
        if self._panel.version < 0:
            self._panel.replace(
                fill_missing_months(aggregate_monthly_costs(self._ledger.live()))
            )

    @scratch()
    def apply(self, feed: DataFrame, vehicles: DataFrame) -> None:
        """Recompute only the panel rows for the old and new keys of changed claims.

        The panel is written before the ledger. If the job fails between the two writes, the changes
        remain pending and a retry recomputes the same values.
        """
        pending = self._ledger.pending(
            feed, ["vehicle_id", "claim_date", COST], remember=PANEL_KEYS
        )
        changes = materialize(
            join_master_tables(pending, {"vehicles": vehicles}).select(
                "claim_id", "change_id", "withdrawn", "stored", *panel_columns()
            )
        )
        if changes.isEmpty():
            return
        old_keys = changes.select(*(f"stored.{name}" for name in PANEL_KEYS))
        affected_keys = materialize(
            changes.select(*PANEL_KEYS).union(old_keys).distinct()
        )
        # Distinct months are few enough to collect. Filtering on literals enables file skipping.
        months = [
            row.month
            for row in affected_keys.select("month").dropna().distinct().collect()
        ]
        candidates = self._ledger.live().filter(col("month").isin(months))
        matched_claims = join_lookup(
            candidates, affected_keys, PANEL_KEYS, "left_semi", "claim_id"
        )
        unchanged_claims = matched_claims.join(changes, "claim_id", "left_anti")
        recomputed = aggregate_monthly_costs(
            unchanged_claims.unionByName(changes.filter("NOT withdrawn").drop("stored"))
        )
        unaffected = (
            self.read()
            .filter("claim_rows > 0")
            .join(affected_keys, list(PANEL_KEYS), "left_anti")
        )
        self._panel.replace(fill_missing_months(unaffected.unionByName(recomputed)))
        self._ledger.upsert(changes)

    def read(self) -> DataFrame:
        """Return the current panel."""
        return self._panel.read()
