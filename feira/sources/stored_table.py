"""Parquet tables with atomic replace and upsert operations.

A plain overwrite deletes the old files before the new ones exist, and cannot read the table it
writes. A stored table therefore writes each snapshot to a folder that no reader is using::

    orders/a/part-*.parquet, _version_4          the previous snapshot
    orders/b/part-*.parquet, _version_5          the current snapshot (highest version)
    orders/b/_published_shop.orders              a catalog table points at this snapshot
    orders/b/_changes/change=1/, _done_1         rows upserted since this snapshot

A write is committed once its empty marker file exists, so a job that fails midway leaves the table
unchanged. Concurrent writers are not supported. To adopt a table format that supports ``MERGE``,
only this class needs to be replaced.
"""

from collections.abc import Sequence
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.operators.dedupe import first_in_place, first_per_key
from feira.operators.sizes import fits_broadcast
from feira.sources import files, layout

DELETED_COLUMN = "_deleted"
PUBLISHED_MARKER_PREFIX = "_published_"
MAX_PENDING_CHANGES = 100


class Snapshot(NamedTuple):
    version: int
    folder: str


class StoredTable:
    """A versioned, merge-on-read Parquet table. Upserts require non-null ``key`` columns.

    Duplicate keys are resolved by last-write-wins, unless ``precedence`` gives a SQL sort order, in
    which case the first row is kept. This lets a stream upsert without reading the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        precedence: str | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.key = list(key)
        self.precedence = precedence
        self._opened: dict[Snapshot, DataFrame] = {}
        self._bucketed: dict[Snapshot, DataFrame] = {}

    def exists(self) -> bool:
        return bool(self._snapshots())

    def snapshot_path(self) -> str:
        """Return the path of the current snapshot, which excludes pending changes."""
        return self._current().folder

    def snapshot(self, prepared: Snapshot | None = None) -> DataFrame:
        """Read the current snapshot, or the uncommitted ``prepared`` snapshot if given."""
        snapshot = prepared or self._current()
        if snapshot not in self._opened:
            self._opened = {snapshot: self.spark.read.parquet(snapshot.folder)}
        return self._opened[snapshot]

    def read(self) -> DataFrame:
        """Read the current rows. The result stays valid until the table is replaced twice more.

        Filters are pushed down to the snapshot's files, and only the changes are shuffled. Their
        keys are broadcast if small enough, and otherwise shuffled to match the snapshot's buckets.
        """
        return self._with_changes(self.snapshot())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for any number of keys, without shuffling the snapshot."""
        keys_df = keys_df.select(*self.key)
        snapshot_df = (
            self.snapshot() if fits_broadcast(keys_df) else self._bucketed_snapshot()
        )
        return self._with_changes(snapshot_df).join(keys_df, self.key, "left_semi")

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which may be derived from :meth:`read`."""
        self.commit(self.prepare(rows))

    def prepare(self, rows: DataFrame, buckets: int | None = None) -> Snapshot:
        """Write the next snapshot, which is invisible to readers until committed.

        If ``buckets`` is given, ``rows`` is assumed to be bucketed accordingly and is not shuffled.
        """
        version, current_folder = max(self._snapshots(), default=(-1, None))
        active_folders = {current_folder, *self._publications().values()}
        folders = (files.join(self.path, letter) for letter in ascii_lowercase)
        prepared = Snapshot(
            version + 1,
            next(folder for folder in folders if folder not in active_folders),
        )
        snapshot_df = layout.write_table(
            rows, prepared.folder, self.key, buckets=buckets
        )
        self._opened = {prepared: snapshot_df}
        return prepared

    def commit(self, prepared: Snapshot) -> None:
        """Make a prepared snapshot current and point the published catalog tables at it."""
        files.create_marker(
            self.spark, files.join(prepared.folder, f"_version_{prepared.version}")
        )
        for sql_name, folder in self._publications().items():
            if layout.get_table_location(self.spark, sql_name) == folder:
                self.show_as(sql_name)

    def show_as(self, sql_name: str, persistent: bool = True) -> None:
        """Point a catalog table at the current snapshot.

        A ``persistent`` table is then updated on every commit. A writer without access to its
        catalog leaves it pointing at the old snapshot, and never overwrites that snapshot.
        """
        folder = self.snapshot_path()
        is_published = self._publications().get(sql_name) == folder
        if (
            not is_published
            or layout.get_table_location(self.spark, sql_name) != folder
        ):
            layout.register_external_table(
                self.spark, sql_name, folder, self.snapshot().schema
            )
        if persistent and not is_published:
            files.create_marker(
                self.spark, files.join(folder, PUBLISHED_MARKER_PREFIX + sql_name)
            )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows, one per key. A row with ``_deleted`` set to true deletes its key.

        Only the given rows are written. The table is compacted once its pending changes exceed the
        snapshot's size or become too numerous to list quickly.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} was opened without a key.")
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, F.lit(False))
        if not self.exists():
            self.replace(rows.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN))
            return
        batch_id = max(self._pending_changes(), default=0) + 1
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.snapshot().dtypes
        ]
        rows.selectExpr(*cast_exprs, DELETED_COLUMN).write.parquet(
            self._changes_path(f"change={batch_id}"),
            mode="overwrite",
            compression="snappy",
        )
        files.create_marker(self.spark, self._changes_path(f"_done_{batch_id}"))
        snapshot_size = files.size_in_bytes(self.spark, self.snapshot_path())
        if batch_id >= MAX_PENDING_CHANGES or self._changes_size() > snapshot_size:
            self.compact()

    def compact(self) -> None:
        """Merge the pending changes into a new snapshot.

        If the existing bucket count can be reused, only the changes are shuffled.
        """
        if not self._pending_changes():
            return
        merged_df = self.read()
        if buckets := layout.get_reusable_bucket_count(merged_df, self.snapshot_path()):
            merged_df = self._with_changes(self.snapshot(), buckets)
        self.commit(self.prepare(merged_df, buckets))

    def size_in_bytes(self) -> int:
        return (
            files.size_in_bytes(self.spark, self.snapshot_path()) + self._changes_size()
        )

    def _with_changes(
        self, snapshot_df: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        batch_ids = self._pending_changes()
        if not batch_ids:
            return snapshot_df
        changes_df = (
            self.spark.read.schema(
                StructType(list(snapshot_df.schema)).add(DELETED_COLUMN, "boolean")
            )
            .option("basePath", self._changes_path())
            .parquet(
                *(self._changes_path(f"change={batch_id}") for batch_id in batch_ids)
            )
        )
        changed_keys_df = changes_df.select(*self.key)
        if not fits_broadcast(changed_keys_df):
            snapshot_df = self._bucketed_snapshot()
        if self.precedence:
            matched_df = snapshot_df.join(changed_keys_df, self.key, "left_semi")
            changes_df = changes_df.unionByName(matched_df, allowMissingColumns=True)
        unchanged_df = snapshot_df.join(changed_keys_df, self.key, "left_anti")
        deduplicated_df = self._winners(changes_df)
        if buckets:
            deduplicated_df = layout.repartition_by_bucket(
                deduplicated_df, self.key, buckets
            )
        return deduplicated_df.unionByName(unchanged_df)

    def _bucketed_snapshot(self) -> DataFrame:
        current = self._current()
        if current not in self._bucketed:
            bucketed_df = layout.read_with_buckets(
                self.snapshot(), current.folder, self.key
            )
            self._bucketed = {current: bucketed_df}
        return self._bucketed[current]

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        expects_duplicates = self.precedence or len(self._pending_changes()) > 1
        deduplicate = first_per_key if expects_duplicates else first_in_place
        deduplicated_df = deduplicate(
            candidates_df, self.key, self.precedence or "change DESC NULLS LAST"
        )
        return deduplicated_df.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(
            DELETED_COLUMN, "change"
        )

    def _snapshots(self) -> list[Snapshot]:
        markers = self._markers(files.join(self.path, "[a-z]"), "_version_")
        return sorted(Snapshot(int(version), folder) for folder, version in markers)

    def _current(self) -> Snapshot:
        snapshots = self._snapshots()
        if not snapshots:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        return snapshots[-1]

    def _publications(self) -> dict[str, str]:
        """Map each persistent catalog table to its most recently published snapshot folder."""
        marker_lists = (
            self._markers(snapshot.folder, PUBLISHED_MARKER_PREFIX)
            for snapshot in self._snapshots()
        )
        return {
            sql_name: folder for markers in marker_lists for folder, sql_name in markers
        }

    def _changes_path(self, *parts: str) -> str:
        return files.join(self.snapshot_path(), "_changes", *parts)

    def _pending_changes(self) -> list[int]:
        return sorted(
            int(batch_id)
            for _, batch_id in self._markers(self._changes_path(), "_done_")
        )

    def _changes_size(self) -> int:
        if not self._pending_changes():
            return 0
        return files.size_in_bytes(self.spark, self._changes_path())

    def _markers(self, folder_glob: str, prefix: str) -> list[list[str]]:
        """Return a ``[folder, suffix]`` pair for each marker file with the given prefix."""
        marker_paths = files.glob_paths(
            self.spark, files.join(folder_glob, f"{prefix}*")
        )
        return [path.rsplit(f"/{prefix}", 1) for path in marker_paths]
