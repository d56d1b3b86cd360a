"""Publish multiple Parquet tables atomically.

A job writes its tables to new folders through a ``Draft`` and then publishes one small manifest
that references them::

    <root>/<table>/<version>-<write id>/part-*.parquet
    <root>/_versions/0000000007.json

Readers use the latest manifest, so they never see partial writes, and an interrupted job can
simply be rerun. The manifest also stores the job's ``state``, such as the last assigned keys, so
it is always consistent with the tables. Nothing is overwritten or deleted. A store supports one
writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when
from pyspark.sql.types import StructType

from starloom.functions.columns import any_of
from starloom.operators.changes import DELETED, latest_per_key, apply_row_changes
from starloom.operators.frames import Tables, literal_rows, union_all
from starloom.runtime.files import FileSystem
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import new_output_path

# When appends take a table above this many folders, the smallest half are compacted into one.
MAX_FOLDERS = 32

# Patches are compacted into the base table once they exceed this fraction of its row count.
MAX_PATCH_RATIO = 0.5

_WRITE_FOLDER_PATTERN = re.compile(r"(?P<version>\d+)-[0-9a-f]{32}")
_PATCH_NO = "_patch_no"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a manifest. Folders are relative to the store and map to row counts."""

    schema: dict[str, Any]
    folders: dict[str, int] = field(default_factory=dict)
    partition_column: str | None = None
    patch_key: list[str] | None = None


class Store:
    """A versioned table store on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._newest = 0

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store under the session's output root."""
        return cls(spark, new_output_path(spark, label))

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been published."""
        if not self._newest:
            names = self.files.names(f"{self.root}/_versions")
            numbers = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._newest = max(numbers, default=0)
        while self.files.exists(self.manifest_path(self._newest + 1)):
            self._newest += 1
        return self.version(self._newest) if self._newest else Version(self, 0, {}, {})

    def version(self, number: int) -> Version:
        manifest = json.loads(self.files.read_text(self.manifest_path(number)))
        entries = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Version(self, number, entries, manifest["state"])

    def draft(self) -> Draft:
        """Start the next version as a copy of the current one."""
        current = self.current()
        return Draft(self, current.number + 1, current.entries, current.state)

    def blank_draft(self) -> Draft:
        """Start the next version with no tables or state."""
        return Draft(self, self.current().number + 1, {}, {})

    def save(self, **tables: DataFrame) -> Version:
        """Replace the given tables and publish them atomically."""
        draft = self.draft()
        draft.replace_all(tables)
        return draft.publish()

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List folders unreferenced by the latest ``keep`` versions, for a retention job to delete.

        Excludes folders of a run that may still be writing, and any that the store did not create.
        """
        latest_version = self.current().number
        referenced = {
            "/".join(folder.split("/")[:2])
            for number in range(max(1, latest_version - keep + 1), latest_version + 1)
            for entry in self.version(number).entries.values()
            for folder in entry.folders
        }
        return [
            f"{self.root}/{table}/{write_folder}"
            for table in self.files.names(self.root)
            if not table.startswith("_")
            for write_folder in self.files.names(f"{self.root}/{table}")
            if (match := _WRITE_FOLDER_PATTERN.fullmatch(write_folder))
            if int(match["version"]) <= latest_version
            and f"{table}/{write_folder}" not in referenced
        ]

    def manifest_path(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"


@dataclass(eq=False)
class Version(Tables):
    """The tables of one version, keyed by name."""

    store: Store
    number: int
    entries: dict[str, StoredTable]
    state: dict[str, Any]

    def __getitem__(self, name: str) -> DataFrame:
        entry = self.entries[name]
        rows = self._read(entry)
        if not entry.patch_key:
            return rows
        value_columns = [
            column for column in rows.columns if column not in entry.patch_key
        ]
        patches = self[_patch_table_name(name)]
        latest = latest_per_key(
            patches, entry.patch_key, _PATCH_NO, [*value_columns, DELETED]
        )
        return apply_row_changes(rows, latest, entry.patch_key)

    def __contains__(self, name: object) -> bool:
        return name in self.entries

    def __iter__(self) -> Iterator[str]:
        return iter(self.entries)

    def __len__(self) -> int:
        return len(self.entries)

    def row_count(self, name: str) -> int:
        """Return the table's row count. Only a patched table requires a scan."""
        entry = self.entries[name]
        return self[name].count() if entry.patch_key else sum(entry.folders.values())

    def is_patched(self, name: str) -> bool:
        return bool(self.entries[name].patch_key)

    def _read(self, entry: StoredTable) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromJson(entry.schema)
        paths = [f"{self.store.root}/{folder}" for folder in entry.folders]
        if not paths:
            return literal_rows(spark, [], schema)
        if not entry.partition_column:
            return spark.read.schema(schema).parquet(*paths)
        partitions_by_base_path = defaultdict(list)
        for path in paths:
            partitions_by_base_path[path.rpartition("/")[0]].append(path)
        return union_all(
            spark.read.schema(schema).option("basePath", base_path).parquet(*partitions)
            for base_path, partitions in partitions_by_base_path.items()
        ).select(*schema.names)


class Draft(Version):
    """An unpublished version. Its writes are visible only to itself until ``publish``.

    Different tables may be written from different threads.
    """

    def publish(self) -> Version:
        """Make this the current version. Raises ``FileExistsError`` if another run published first."""
        tables = {
            name: dataclasses.asdict(entry)
            for name, entry in sorted(self.entries.items())
        }
        manifest = json.dumps({"tables": tables, "state": self.state})
        self.store.files.create_text(self.store.manifest_path(self.number), manifest)
        return Version(self.store, self.number, dict(self.entries), dict(self.state))

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        self.replace(name, literal_rows(self.store.spark, [], schema))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which may be derived from the table itself."""
        folder, metrics = self._write(name, rows)
        self.entries[name] = StoredTable(
            rows.schema.jsonValue(), {folder: metrics["rows"]}
        )
        self.entries.pop(_patch_table_name(name), None)

    def replace_all(self, tables: Tables) -> None:
        """Replace several independent tables concurrently."""
        map_concurrently(
            self.store.spark, tables, lambda name: self.replace(name, tables[name])
        )

    def append(
        self, name: str, rows: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return them read back from storage.

        With ``sort_by``, every file is kept sorted, so filters on those columns skip most of the data.
        """
        folder, metrics = self._write(
            name, rows.sortWithinPartitions(*sort_by) if sort_by else rows
        )
        self._attach(name, rows.schema, folder, metrics["rows"], sort_by)
        return self._read(
            StoredTable(rows.schema.jsonValue(), {folder: metrics["rows"]})
        )

    def append_screened(
        self,
        name: str,
        rows: DataFrame,
        columns: Sequence[str],
        quarantine_columns: Sequence[str],
    ) -> None:
        """Append rows with a null ``reason`` to the table and the rest to its quarantine table.

        The table gets ``columns`` and the quarantine gets ``quarantine_columns``. Both are written in
        one pass, so the table's files also contain the quarantine-only columns, filled with nulls.
        """
        is_rejected = isnotnull("reason")
        masked_columns = {
            c: when(is_rejected, col(c)) for c in quarantine_columns if c not in columns
        }
        flagged = rows.withColumns({**masked_columns, "rejected": is_rejected})
        folder, metrics = self._write(
            name, flagged, "rejected", bad=count_if("rejected")
        )
        for table, column_names, partition_value, row_count in (
            (name, columns, "false", metrics["rows"] - metrics["bad"]),
            (quarantine_of(name), quarantine_columns, "true", metrics["bad"]),
        ):
            schema = StructType([rows.schema[column] for column in column_names])
            self._attach(
                table, schema, f"{folder}/rejected={partition_value}", row_count
            )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        values: Sequence[int | None] | None = None,
    ) -> None:
        """Write the table partitioned by an integer ``column``.

        If ``values`` is given, only those partitions are replaced, using the matching rows.
        """
        retained = {}
        if values is not None:
            rows = rows.filter(
                any_of(col(column).eqNullSafe(value) for value in values)
            )
            stale_suffixes = tuple(_partition_path(column, value) for value in values)
            existing = self.entries[name].folders if name in self else {}
            retained = {
                path: count
                for path, count in existing.items()
                if not path.endswith(stale_suffixes)
            }
        # Rebalancing avoids small files and splits a large partition across many tasks.
        folder, _ = self._write(name, rows.hint("rebalance", column), column)
        written = self.store.spark.read.schema(rows.schema).parquet(
            f"{self.store.root}/{folder}"
        )
        row_counts = written.groupBy(column).count().collect()
        folders = {
            folder + _partition_path(column, value): count
            for value, count in row_counts
        }
        self.entries[name] = StoredTable(
            rows.schema.jsonValue(), retained | folders, column
        )

    def patch(self, name: str, changes: DataFrame, key: Sequence[str]) -> None:
        """Upsert and delete by key, at a cost proportional to the changes rather than the table.

        ``changes`` has the table's columns plus ``DELETED``, and at most one row per key. Changes are
        stored in a patch table and merged on read until they exceed the compaction threshold.
        """
        if name not in self:
            self.replace(name, changes.filter(~col(DELETED)).drop(DELETED))
            return
        patch_table = _patch_table_name(name)
        previous_count = self.row_count(patch_table) if patch_table in self else 0
        self.append(
            patch_table,
            changes.withColumn(_PATCH_NO, lit(previous_count).cast("long")),
            key,
        )
        if self.row_count(patch_table) == previous_count:
            return
        entry = self.entries[name] = dataclasses.replace(
            self.entries[name], patch_key=list(key)
        )
        if self.row_count(patch_table) > MAX_PATCH_RATIO * sum(entry.folders.values()):
            self.replace(name, self[name].sort(*key))

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **metrics: Column,
    ) -> tuple[str, dict[str, int]]:
        """Write to a new folder and return it with the ``rows`` count and any other metrics."""
        folder = f"{name}/{self.number}-{uuid4().hex}"
        observation = Observation()
        metric_columns = [metric.alias(label) for label, metric in metrics.items()]
        observed = rows.observe(
            observation, F.count("*").alias("rows"), *metric_columns
        )
        observed.write.parquet(f"{self.store.root}/{folder}", partitionBy=partition_by)
        return folder, observation.get

    def _attach(
        self,
        name: str,
        schema: StructType,
        folder: str,
        row_count: int,
        sort_by: Sequence[str] = (),
    ) -> None:
        entry = self.entries.get(name, StoredTable(schema.jsonValue()))
        if entry.patch_key or entry.partition_column:
            raise ValueError(
                f"cannot append to {name}, which is patched or partitioned"
            )
        if _column_types(schema) != _column_types(StructType.fromJson(entry.schema)):
            raise ValueError(f"cannot append {schema.simpleString()} to {name}")
        folders = entry.folders | ({folder: row_count} if row_count else {})
        if len(folders) > MAX_FOLDERS:
            smallest_folders = sorted(folders, key=folders.get)[: len(folders) // 2]
            to_compact = StoredTable(
                entry.schema, {path: folders.pop(path) for path in smallest_folders}
            )
            rows = self._read(to_compact)
            rows = rows.sort(*sort_by) if sort_by else rows.hint("rebalance")
            compacted_folder, metrics = self._write(name, rows)
            folders[compacted_folder] = metrics["rows"]
        self.entries[name] = StoredTable(entry.schema, folders)


def get_version_id(tables: Tables) -> list | None:
    """Return a published version's ``[store root, number]``, storable in job state, or else None."""
    return [tables.store.root, tables.number] if type(tables) is Version else None


def quarantine_of(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``name``."""
    return f"{name}_rejected"


def _patch_table_name(name: str) -> str:
    return f"{name}_patches"


def _partition_path(column: str, value: int | None) -> str:
    return f"/{column}={_NULL_PARTITION if value is None else value}"


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
