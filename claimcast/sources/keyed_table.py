"""A Parquet table with one current row per key, for jobs that upsert changes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from claimcast.operators.lookups import join_lookup
from claimcast.operators.ordering import with_rank_in_array
from claimcast.sources import files
from claimcast.sources.sinks import write_table
from claimcast.sources.tables import create_local_dataframe

# Limits on the upserts and upserted rows merged on read. Exceeding either triggers compaction.
UPSERTS_PER_SNAPSHOT = 32
UPSERTED_ROWS_PER_SNAPSHOT = 1_000_000


class KeyedTable:
    """A merge-on-read table made of a range-partitioned snapshot and subsequent upserts.

    Data files are partitioned and sorted by ``cluster_by``, if given, and then by the key. A
    snapshot is a manifest of these files with each file's min and max of the first key column. Key
    lookups prune files by that range, filters on ``cluster_by`` skip data using Parquet statistics,
    and compaction rewrites only the affected files. The upserts stay small enough to broadcast, so
    reads never shuffle the snapshot.

    A write is committed once Spark adds its ``_SUCCESS`` marker: a partial write is invisible and
    is redone by the next attempt. Committed folders are immutable, so a DataFrame from :meth:`read`
    is unaffected by later writes. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self._order = [*cluster_by, *key]
        key_type = schema[key[0]].dataType.simpleString()
        self._listing_schema = f"file string, low {key_type}, high {key_type}"

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been committed."""
        return max(chain(*self._live_versions()), default=-1)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row per key, optionally limited to first-key values in ``among``."""
        manifest = self._listing()
        upserts_df = self._upserts()
        if among is None:
            return self._merged(manifest, upserts_df)
        df = self._merged(self._touched(manifest, among), upserts_df)
        return join_lookup(
            df, among.select(self.key[0]), self.key[:1], "left_semi", self.key[-1]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write_snapshot(df, [], self.version + 1)

    def upsert(
        self, df: DataFrame, version: int | None = None, more_follow: bool = False
    ) -> None:
        """Upsert the rows of ``df``, which must have unique keys.

        Streams pass their batch id as ``version``, so that replayed batches are skipped. A writer
        that does not read between upserts can set ``more_follow`` to defer compaction and call
        :meth:`compact` when done, so that many large upserts share one rewrite.
        """
        current_version = self.version
        if version is None:
            version = current_version + 1
        if version <= current_version:
            return
        write_table(df.select(*self.schema.names), self._folder("upserts", version))
        if not more_follow or self._has_many_upserts():
            self.compact()

    def compact(self) -> None:
        """Merge the upserts into a new snapshot if they exceed the upsert or row count limit."""
        upserts_df = self._upserts()
        if self._has_many_upserts() or upserts_df.count() > UPSERTED_ROWS_PER_SNAPSHOT:
            manifest = self._listing()
            affected = self._touched(manifest, upserts_df)
            self._write_snapshot(
                self._merged(affected, upserts_df),
                {*manifest} - {*affected},
                self.version,
            )

    def live_paths(self) -> list[str]:
        """Return the current version's paths. Others may be deleted once they have no readers."""
        snapshot_versions, upsert_versions = self._live_versions()
        return [
            *(self._folder("snapshots", version) for version in snapshot_versions),
            *(self._folder("upserts", version) for version in upsert_versions),
            *(f"{self.path}/{entry.file}" for entry in self._listing()),
        ]

    def _has_many_upserts(self) -> bool:
        return len(self._live_versions()[1]) > UPSERTS_PER_SNAPSHOT

    def _merged(self, manifest: Sequence[Row], upserts_df: DataFrame) -> DataFrame:
        snapshot_df = self._scan(
            [f"{self.path}/{entry.file}" for entry in manifest], "rows"
        )
        upsert_keys_df = upserts_df.select(*self.key)
        if manifest and upserts_df.count() <= UPSERTED_ROWS_PER_SNAPSHOT:
            upsert_keys_df = broadcast(upsert_keys_df)
        if len(self._live_versions()[1]) > 1:
            values = struct(
                *(name for name in self.schema.names if name not in self.key)
            )
            latest_df = upserts_df.groupBy(*self.key).agg(
                max_by(values, "version").alias("row")
            )
            upserts_df = latest_df.select(*self.key, "row.*")
        unchanged_df = snapshot_df.join(upsert_keys_df, self.key, "left_anti")
        return unchanged_df.select(*self.schema.names).union(
            upserts_df.select(*self.schema.names)
        )

    def _touched(self, manifest: Sequence[Row], keys_df: DataFrame) -> list[Row]:
        """Return the manifest entries whose key range contains at least one of the keys.

        Keys are bucketed by the range boundaries, with one bucket for each boundary and each gap.
        Only the ids of non-empty buckets are collected to the driver: at most four per file.
        """
        bounds = sorted(
            {bound for entry in manifest for bound in (entry.low, entry.high)}
        )
        if not bounds:
            return []
        key_field = self.schema[self.key[0]]
        bounds_df = create_local_dataframe(
            self.spark, [(bounds,)], f"ends array<{key_field.dataType.simpleString()}>"
        )
        lookup_df = keys_df.select(
            col(key_field.name).alias("key"), bounds_df.scalar().alias("ends")
        )
        ranked_df = with_rank_in_array(lookup_df, "key", "ends", len(bounds), "passed")
        bucket_id = expr("2 * passed - IF(get(ends, passed - 1) = key, 1, 0)")
        buckets = sorted(
            row[0] for row in ranked_df.select(bucket_id).distinct().collect()
        )
        bucket_of = {bound: 2 * index + 1 for index, bound in enumerate(bounds)}
        return [
            e
            for e in manifest
            if bisect_left(buckets, bucket_of[e.low])
            < bisect_right(buckets, bucket_of[e.high])
        ]

    def _write_snapshot(
        self, df: DataFrame, retained_entries: Iterable[Row], version: int
    ) -> None:
        partitioned_df = df.select(*self.schema.names).repartitionByRange(*self._order)
        written_df = write_table(
            partitioned_df.sortWithinPartitions(*self._order),
            self._folder("rows", version),
        )
        file_path = concat(lit(f"rows/version={version}/"), "_metadata.file_name")
        file_stats_df = written_df.groupBy(file_path).agg(
            F.min(self.key[0]), F.max(self.key[0])
        )
        manifest_df = create_local_dataframe(
            self.spark, retained_entries, self._listing_schema
        ).union(file_stats_df)
        write_table(manifest_df, self._folder("snapshots", version))

    def _listing(self) -> list[Row]:
        folders = [
            self._folder("snapshots", version) for version in self._live_versions()[0]
        ]
        reader = self.spark.read.schema(self._listing_schema)
        return reader.parquet(*folders).collect() if folders else []

    def _upserts(self) -> DataFrame:
        return self._scan(
            [self._folder("upserts", v) for v in self._live_versions()[1]], "upserts"
        )

    def _scan(self, paths: Sequence[str], kind: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(*paths)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _finished(self, kind: str, after: int = -1) -> Iterator[int]:
        """Yield committed versions of ``kind``, newest first, checking commit markers lazily."""
        names = files.list_child_names(self.spark, f"{self.path}/{kind}")
        for version in sorted(
            (int(name.removeprefix("version=")) for name in names), reverse=True
        ):
            marker = f"{self._folder(kind, version)}/_SUCCESS"
            if version > after and files.exists(self.spark, marker):
                yield version

    def _live_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the upsert versions after it."""
        snapshot_versions = list(islice(self._finished("snapshots"), 1))
        return snapshot_versions, list(
            self._finished("upserts", after=max(snapshot_versions, default=-1))
        )
