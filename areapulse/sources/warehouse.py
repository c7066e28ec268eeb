"""A directory of Parquet tables with atomic multi-table commits.

Spark's overwrite modes delete before they write, so a failure in between loses data. Here every
write goes to a new directory, and a transaction commits by publishing a small manifest,
``<root>/versions/<n>.json``, that lists the current directories of each table.

Data committed by earlier runs is never deleted here, so concurrent readers are unaffected.
``Warehouse.unused_paths`` lists what a retention job may delete. Only one job may write at a time.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from areapulse.sources.catalog import publish_views
from areapulse.sources.folders import Folder, OwnedFolder
from areapulse.sources.scratch import new_scratch_folder
from areapulse.sources.tables import Transaction, Snapshot, Table

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This transaction was not committed; rerun the job."""


class Warehouse:
    """Versioned tables under ``root``. If ``database`` is set, its catalog views are updated on every commit."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark, self.database = spark, database
        self.root = Folder(spark, root).uri
        self._versions = Folder(spark, f"{self.root}/versions")
        self._own_writes: list[OwnedFolder] | None = None

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, database: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_folder(spark).uri, database)

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. DataFrames read from it are isolated from later commits."""
        manifest_name = self._versions.last_name("[0-9]*.json")
        return (
            self._load(manifest_name)
            if manifest_name
            else Snapshot(self.spark, self.root, 0, {})
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        with self.change() as txn:
            txn.replace(name, df)
        return txn.read(name)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query that writes to this warehouse."""
        return f"{self.root}/checkpoints/{stream_name}"

    def register_views(self) -> None:
        """Register each table in the current snapshot as a temporary view of the same name."""
        snapshot = self.snapshot()
        for name in snapshot.tables:
            snapshot.read(name).createOrReplaceTempView(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits its writes as one new version, or rolls back if the block fails."""
        base = self.snapshot()
        txn = Transaction(base)
        try:
            yield txn
        except Exception:
            for folder in txn.written:
                folder.remove()
            raise
        if txn.tables != base.tables:
            manifest = json.dumps(
                {name: asdict(table) for name, table in sorted(txn.tables.items())}
            )
            try:
                self._versions.publish(f"{txn.version:010d}.json", manifest.encode())
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"version {txn.version} of {self.root} exists already"
                ) from error
            changed_tables = sorted(
                name
                for name, table in txn.tables.items()
                if table != base.tables.get(name)
            )
            _log.info(
                "version %d of %s changes %s",
                txn.version,
                self.root,
                ", ".join(changed_tables),
            )
        if self.database:
            publish_views(txn, self.database)
        if self._own_writes is not None:
            self._own_writes += txn.written

    @contextmanager
    def without_leftovers(self) -> Iterator[None]:
        """On successful exit, delete directories that were both written and superseded within the block."""
        self._own_writes = written_folders = []
        try:
            yield
        finally:
            self._own_writes = None
        referenced_writes = {
            write_id
            for table in self.snapshot().tables.values()
            for write_id in table.writes
        }
        for folder in written_folders:
            if folder.name not in referenced_writes:
                folder.remove()

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """List paths not referenced by the latest ``keep_versions`` versions. Call only while no job is writing."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        manifest_names = self._versions.names()
        unused = [
            f"{self._versions.uri}/{name}" for name in manifest_names[:-keep_versions]
        ]
        retained_snapshots = list(map(self._load, manifest_names[-keep_versions:]))
        for name in sorted(
            {name for snapshot in retained_snapshots for name in snapshot.tables}
        ):
            tables = [
                snapshot.tables[name]
                for snapshot in retained_snapshots
                if name in snapshot.tables
            ]
            unused += [
                f"{self.root}/{name}/{location}"
                for location in self._unused_places(name, tables)
            ]
        return unused

    def _unused_places(self, name: str, tables: list[Table]) -> Iterator[str]:
        referenced_locations = {
            location for table in tables for location in table.places
        }
        referenced_writes = {write_id for table in tables for write_id in table.writes}
        for write_id in Folder(self.spark, f"{self.root}/{name}").names():
            if write_id not in referenced_writes:
                yield write_id
            elif write_id not in referenced_locations:
                partitions = (
                    f"{write_id}/{partition}"
                    for partition in Folder(
                        self.spark, f"{self.root}/{name}/{write_id}"
                    ).names()
                )
                yield from (
                    partition
                    for partition in partitions
                    if partition not in referenced_locations
                )

    def _load(self, file_name: str) -> Snapshot:
        entries = json.loads(self._versions.read_text(file_name))
        tables = {name: Table.from_json(entry) for name, entry in entries.items()}
        return Snapshot(
            self.spark, self.root, int(file_name.removesuffix(".json")), tables
        )
