"""Table metadata, snapshots of a warehouse version, and transactions that write the next version.

Every write goes to a new directory under its table. A write may be partitioned with Spark's
``partitionBy``, and each partition can then be replaced independently::

    <root>/<table>/<write id>/*.parquet
    <root>/<table>/<write id>/snap.hour=482150/*.parquet
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from areapulse.functions.clock import HOUR
from areapulse.functions.values import quoted
from areapulse.operators.layout import union_by_name
from areapulse.sources.folders import Folder, OwnedFolder
from areapulse.sources.parquet import write_parquet

# Map column where ingestion stores undeclared fields, keyed by column name. Those names never contain a dot.
EXTRA_FIELDS = "further.members"


@dataclass(frozen=True)
class Table:
    """Metadata for one table, as recorded in a version manifest.

    The table's data consists of its own ``folders``, the external paths in ``adopted``, and the
    deduplicated partitions in ``hours``. ``lacking`` maps a write ID or external path to the
    columns that read as null there, even if the files still contain dropped values for them.
    """

    columns: dict
    description: str = ""
    folders: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    hours: dict[int, str] = field(default_factory=dict)
    lacking: dict[str, list[str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def unmerged(self) -> list[str]:
        """Data locations outside the hourly partitions. In a bronze table, these are pending deduplication."""
        return [*self.adopted, *self.folders]

    @property
    def places(self) -> list[str]:
        return [*self.hours.values(), *self.unmerged]

    @property
    def writes(self) -> set[str]:
        return set(map(self.write_of, self.places))

    def write_of(self, location: str) -> str:
        return location if location in self.adopted else location.partition("/")[0]

    def by_columns(self, locations: Iterable[str]) -> dict[tuple[str, ...], list[str]]:
        """Group ``locations`` by the columns they provide."""
        names = self.schema.names
        groups = defaultdict(list)
        for location in locations:
            groups[frozenset(self.lacking.get(self.write_of(location), ()))].append(
                location
            )
        return {
            tuple(name for name in names if name not in missing): group
            for missing, group in groups.items()
        }

    def with_write(
        self,
        write_id: str,
        write_schema: StructType,
        retained_fields: Iterable[StructField],
    ) -> "Table":
        """Return a copy whose schema merges ``retained_fields`` and ``write_schema``, preserving column comments."""
        existing = {column.name: column for column in self.schema}
        columns = {column.name: column for column in (*retained_fields, *write_schema)}
        missing = {
            write_id: [name for name in columns if name not in write_schema.names]
        }
        for old_id in self.writes - {write_id}:
            missing[old_id] = [
                name
                for name in columns
                if name not in existing or name in self.lacking.get(old_id, ())
            ]
        schema = [
            StructField(
                name, column.dataType, True, existing.get(name, column).metadata
            )
            for name, column in columns.items()
        ]
        missing = {name: names for name, names in missing.items() if names}
        return replace(
            self, columns=_serialize_schema(StructType(schema)), lacking=missing
        )

    @classmethod
    def from_json(cls, entry: dict) -> "Table":
        return cls(
            **{
                **entry,
                "hours": {int(hour): folder for hour, folder in entry["hours"].items()},
            }
        )


class Snapshot:
    """The tables of a warehouse as of one version."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: Mapping[str, Table]
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = dict(tables)

    def table(self, name: str) -> Table:
        if name not in self.tables:
            raise LookupError(
                f"version {self.version} of {self.root} has no table {name}"
            )
        return self.tables[name]

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the given stored ``columns`` or, by default, all columns plus one for each extra field."""
        return self._read(name, self.table(name).places, columns)

    def read_unmerged(
        self, name: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        return self._read(name, self.table(name).unmerged, columns)

    def read_hours(
        self, name: str, hours: Iterable[int], columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the partitions for the given epoch hours. Other partitions are neither listed nor opened."""
        partitions = self.table(name).hours
        return self._read(
            name,
            [partitions[hour] for hour in set(hours) if hour in partitions],
            columns,
        )

    def read_stored(self, name: str, locations: Iterable[str]) -> DataFrame:
        """Read the given ``locations`` with the stored schema, leaving extra fields in their map column."""
        table = self.table(name)
        schema, scans = table.schema, []
        for present_columns, group in table.by_columns(locations).items():
            df = self.spark.read.schema(schema).parquet(
                *(self.path_of(name, location) for location in group)
            )
            null_columns = {
                column.name: F.lit(None).cast(column.dataType)
                for column in schema
                if column.name not in present_columns
            }
            scans.append(df.withColumns(null_columns) if null_columns else df)
        return (
            union_by_name(scans)
            if scans
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def path_of(self, name: str, location: str) -> str:
        return (
            location
            if location in self.tables[name].adopted
            else f"{self.root}/{name}/{location}"
        )

    def appended_since(self, previous: "Snapshot") -> "Snapshot":
        """Return a snapshot with only the rows that were appended after ``previous`` and are still unmerged."""
        seen_folders = {
            folder for table in previous.tables.values() for folder in table.folders
        }
        tables = {
            name: replace(
                table,
                adopted=[],
                hours={},
                folders=[
                    folder for folder in table.folders if folder not in seen_folders
                ],
            )
            for name, table in self.tables.items()
        }
        return Snapshot(self.spark, self.root, self.version, tables)

    def _read(
        self, name: str, locations: list[str], columns: Sequence[str] | None
    ) -> DataFrame:
        """Read ``locations``. Extra fields are discovered only here, so their count never affects jobs that skip them."""
        df = self.read_stored(name, locations)
        if columns is not None:
            return df.select(*map(quoted, columns))
        if EXTRA_FIELDS not in df.columns:
            return df
        extra_fields = F.col(quoted(EXTRA_FIELDS))
        field_names = sorted(
            key
            for (key,) in df.select(F.explode(F.map_keys(extra_fields)))
            .distinct()
            .collect()
        )
        extra_columns = {key: extra_fields[key] for key in field_names}
        extra_columns |= {
            key: F.coalesce(quoted(key), extra_columns[key])
            for key in df.columns
            if key in extra_columns
        }
        return (df.withColumns(extra_columns) if extra_columns else df).drop(
            EXTRA_FIELDS
        )


class Transaction(Snapshot):
    """The next, uncommitted warehouse version. Threads may write to different tables concurrently."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.version + 1, base.tables)
        self.written: list[OwnedFolder] = []

    def create(self, name: str, schema: StructType) -> Table:
        """Return the named table, creating an empty one if it does not exist."""
        return self.tables.setdefault(name, Table(_serialize_schema(schema)))

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet files with a table. They are read in place and never modified."""
        table = self.create(name, schema)
        uri = Folder(self.spark, path).uri
        self.tables[name] = replace(table, adopted=[*table.adopted, uri]).with_write(
            uri, schema, table.schema
        )

    def describe(
        self, name: str, description: str, comments: Mapping[str, str]
    ) -> None:
        """Set the table description and column comments. Later writes preserve them."""
        schema = self.table(name).schema
        for column in schema:
            column.metadata = (
                {"comment": comments[column.name]}
                if column.name in comments
                else column.metadata
            )
        self.tables[name] = replace(
            self.table(name), columns=_serialize_schema(schema), description=description
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        table = self.create(name, df.schema)
        write_id = self._write(name, df)
        self.tables[name] = replace(
            table, folders=[write_id], adopted=[], hours={}
        ).with_write(write_id, df.schema, [])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table or evolving its schema. Columns missing on either side read as null."""
        table = self.create(name, df.schema)
        write_id = self._write(name, df)
        self.tables[name] = replace(
            table, folders=[*table.folders, write_id]
        ).with_write(write_id, df.schema, table.schema)

    def append_parts(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        replaced_locations: Collection[str] = (),
    ) -> None:
        """Like ``append``, but partition by ``partition_column`` and drop the unmerged ``replaced_locations``."""
        schema = df.drop(partition_column).schema
        table, (write_id, partitions) = self.create(name, schema), self._write_parts(
            name, df, partition_column
        )
        folders, external_paths = (
            [path for path in paths if path not in replaced_locations]
            for paths in (table.folders, table.adopted)
        )
        table = replace(table, folders=folders + partitions, adopted=external_paths)
        self.tables[name] = table.with_write(write_id, schema, table.schema)

    def replace_hours(self, name: str, df: DataFrame) -> None:
        """Overwrite all unmerged data and the hourly partitions present in ``df``. The table takes its schema.

        ``df`` should already be clustered by the partition column ``HOUR``, as each task writes one file per hour.
        """
        schema = df.drop(HOUR).schema
        table, (write_id, partitions) = self.create(name, schema), self._write_parts(
            name, df, HOUR
        )
        hours = table.hours | {
            partition_value(partition): partition for partition in partitions
        }
        self.tables[name] = replace(
            table, folders=[], adopted=[], hours=hours
        ).with_write(write_id, schema, [])

    def drop_parts(self, name: str, locations: Collection[str]) -> None:
        """Drop hourly partitions or directories from a table. Their files remain for readers of older versions."""
        table = self.table(name)
        hours = {
            hour: location
            for hour, location in table.hours.items()
            if location not in locations
        }
        self.tables[name] = replace(
            table,
            folders=[folder for folder in table.folders if folder not in locations],
            hours=hours,
        )

    def _write(self, name: str, df: DataFrame, *partition_columns: str) -> str:
        folder = OwnedFolder(self.spark, f"{self.root}/{name}")
        self.written.append(folder)
        write_parquet(df, folder.uri, *partition_columns)
        return folder.name

    def _write_parts(
        self, name: str, df: DataFrame, partition_column: str
    ) -> tuple[str, list[str]]:
        write_id = self._write(name, df, partition_column)
        return write_id, [
            f"{write_id}/{partition}"
            for partition in Folder(
                self.spark, f"{self.root}/{name}/{write_id}"
            ).names()
        ]


def partition_value(location: str) -> int:
    """Parse the integer value from a partition directory name."""
    return int(location.rpartition("=")[2])


def _serialize_schema(schema: StructType) -> dict:
    return schema.toNullable().jsonValue()
