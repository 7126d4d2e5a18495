"""Incrementally maintained three-month repeat-claim labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from claimcast.functions.dates import HORIZON_DAYS, within_horizon
from claimcast.incremental.ledger import ClaimLedger
from claimcast.operators.history import HISTORY_COLUMNS, label_claims
from claimcast.operators.lookups import join_lookup
from claimcast.sources.workspace import materialize, scratch

_LABELS_SCHEMA = (
    "claim_id bigint, vehicle_id bigint, claim_date timestamp_ntz, label int"
)


class LabelTable:
    """One ``label`` per claim. A change can also flip labels of the vehicle's adjacent claims."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = ClaimLedger(
            spark, path, StructType.fromDDL(_LABELS_SCHEMA), ["claim_date"]
        )

    def start(self, claims: DataFrame) -> None:
        """Write one label per claim, unless the table is already initialized."""
        if not self._ledger.is_started:
            self._ledger.start(label_claims(claims))

    @scratch()
    def apply(self, feed: DataFrame) -> None:
        """Relabel the old and new vehicle histories of changed claims and upsert the differences.

        Each history is recomputed from one horizon before its earliest change; older labels are
        unaffected.
        """
        keys = ["vehicle_id", "claim_date"]
        changes = materialize(
            self._ledger.pending(feed, HISTORY_COLUMNS, remember=keys)
        )
        if changes.isEmpty():
            return
        changed_keys = changes.select(*keys).union(
            changes.select(*(f"stored.{name}" for name in keys))
        )
        affected_vehicles = (
            changed_keys.dropna()
            .groupBy("vehicle_id")
            .agg(F.min("claim_date").alias("since"))
        )
        affected_vehicles = materialize(affected_vehicles)
        # Pass the lower bound as a literal so the scan can skip files of older claims.
        (earliest_str,) = affected_vehicles.agg(F.min("since").cast("string")).first()
        earliest = lit(earliest_str).cast("timestamp_ntz")
        lookback = expr(f"INTERVAL {HORIZON_DAYS + 1} DAYS")
        recent_claims = self._ledger.live().filter(
            col("claim_date") > earliest - lookback
        )
        existing_claims = (
            join_lookup(
                recent_claims, affected_vehicles, ["vehicle_id"], "inner", "claim_id"
            )
            .filter(within_horizon("claim_date", "since"))
            .join(changes, "claim_id", "left_anti")
            .withColumnRenamed("label", "stored_label")
        )
        # Exclude withdrawn claims from vehicle histories, even if the change has a vehicle_id.
        incoming_claims = changes.drop("stored").withColumn(
            "vehicle_id", expr("IF(withdrawn, NULL, vehicle_id)")
        )
        histories = existing_claims.unionByName(
            incoming_claims, allowMissingColumns=True
        )
        relabelled = label_claims(
            histories, keep=["change_id", "withdrawn", "stored_label"]
        )
        self._ledger.upsert(relabelled.filter("label IS DISTINCT FROM stored_label"))

    def read(self) -> DataFrame:
        """Return the current labels; ``change_id`` is null for claims that have never changed."""
        return self._ledger.live().drop("withdrawn")
