"""Versioned Parquet tables using the write-audit-publish pattern.

Each load is written to its own folder, `<table>/load_id=...`. A manifest in `<table>/_versions` then lists
the folders that make up the table. Readers use the latest manifest, so they never see a partial or
rejected load, and nothing is ever overwritten or deleted. Each table supports one writer at a time: if a
concurrent load commits first, the later commit fails instead of overwriting it.
"""

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import run_in_parallel
from tallyhouse.storage.files import Folder

# Upsert tables are merged on read to get the latest row per key, so compact them after this many loads.
UPSERTS_PER_COMPACTION = 32

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

type Verifier = Callable[[DataFrame], None]


class TableNotFoundError(LookupError):
    """Raised when the requested table has not been published."""


class StoredLoad(NamedTuple):
    """A load's folder relative to its table, its size, and whether any current table references it."""

    table_name: str
    folder: str
    size_bytes: int
    in_use: bool


@dataclass(frozen=True)
class TableVersion:
    """Manifest for a published table version. After a rewrite, existing load labels map to None instead of folders."""

    columns: Mapping[str, str]
    number: int = 0
    folders: Sequence[str] = ()
    partition_by: str | None = None
    upsert_key: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    labelled_folders: Mapping[str, Sequence[str] | None] = field(default_factory=dict)
    built_against: Mapping[str, int] = field(default_factory=dict)
    only_appended: bool = True

    @property
    def age_of_row(self) -> str:
        """SQL window expression that ranks rows per upsert key, with 1 for the latest."""
        return f"row_number() OVER (PARTITION BY {', '.join(self.upsert_key)} ORDER BY load_id DESC)"


def _version_file_path(table: str, number: int) -> str:
    return f"{table}/_versions/{number:09d}.json"


def _parse_load_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_folder(folder: str) -> str:
    return folder.partition("/")[2]


class Warehouse:
    """A collection of versioned tables under one root location.

    The write methods share three options. `label` is an idempotency key that lets a restarted job check whether
    a load was already committed. `verify` validates the written rows before they are published and may raise to
    reject them. `built_against` lists the dependency tables whose current versions this load pins.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.uri

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return [name for name in self._root.names() if self.exists(name)]

    def exists(self, table: str) -> bool:
        """Return whether the table has been published."""
        return self._root.holds(_version_file_path(table, 1))

    def has_load(self, table: str, label: str) -> bool:
        """Return whether the current table version contains a load with this label."""
        return self.exists(table) and label in self.version(table).labelled_folders

    def version(self, table: str, number: int | None = None) -> TableVersion:
        """Return the manifest for the given table version, defaulting to the latest."""
        number = number or self._latest_number(table)
        if not number:
            raise TableNotFoundError(f"There is no table {table} in {self.location}")
        return TableVersion(
            **json.loads(self._root.read_text(_version_file_path(table, number)))
        )

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        version = self.version(table, number)
        rows = self._scan(table, version, version.folders)
        if version.upsert_key and len(version.folders) > 1:
            rows = (
                rows.withColumn("_age", F.expr(version.age_of_row))
                .filter("_age = 1")
                .drop("_age")
            )
        return rows.drop("load_id")

    def read_loads(self, table: str, *labels: str) -> DataFrame:
        """Read the rows written by the loads with the given labels."""
        version = self.version(table)
        if rewritten_labels := [
            label for label in labels if version.labelled_folders[label] is None
        ]:
            raise LookupError(
                f"{table} has been rewritten since the loads {', '.join(rewritten_labels)}"
            )
        folders = [
            folder for label in labels for folder in version.labelled_folders[label]
        ]
        return self._scan(table, version, folders).drop("load_id")

    def next_row_id(self, table: str, id_column: str) -> int:
        """Return the next available row id. Ids increase with each append, so a full scan is usually unnecessary."""
        if self.exists(table):
            version = self.version(table)
            loads_newest_first = [[load] for load in reversed(version.folders)]
            for folders in (
                loads_newest_first if version.only_appended else [version.folders]
            ):
                ids = self._scan(table, version, folders).select(id_column).dropna()
                if max_id_row := ids.orderBy(F.desc(id_column)).first():
                    return max_id_row[0] + 1
        return 1

    def create(
        self, table: str, schema_df: DataFrame, upsert_key: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist. With an `upsert_key`, appends act as upserts on that key."""
        if not self.exists(table):
            self._publish(
                table, TableVersion(dict(schema_df.dtypes), upsert_key=upsert_key), []
            )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        label: str | None = None,
        verify: Verifier | None = None,
        built_against: Sequence[str] = (),
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored result."""
        number = self._latest_number(table)
        empty_version = TableVersion(
            dict(rows.dtypes),
            number,
            partition_by=partition_by,
            write_options=options or {},
        )
        self._publish(
            table,
            empty_version,
            self._write(table, empty_version, rows, verify),
            label,
            built_against,
        )
        return self.read(table)

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        label: str | None = None,
        verify: Verifier | None = None,
        built_against: Sequence[str] = (),
    ) -> None:
        """Append `rows`, creating the table if needed. Do nothing if `label` is already committed."""
        current = (
            self.version(table)
            if self.exists(table)
            else TableVersion(dict(rows.dtypes))
        )
        if label in current.labelled_folders:
            return
        self._publish(
            table,
            current,
            self._write(table, current, rows, verify),
            label,
            built_against,
        )
        if current.upsert_key and len(current.folders) >= UPSERTS_PER_COMPACTION:
            self.rewrite(table, self.read(table))

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        *,
        cleared: Sequence[int | None] = (),
        label: str | None = None,
        verify: Verifier | None = None,
    ) -> None:
        """Replace the partitions present in `rows` or listed in `cleared`, leaving all others untouched."""
        current = self.version(table)
        if not current.partition_by:
            raise ValueError(f"{table} is not partitioned")
        if label in current.labelled_folders:
            return
        folders = self._partition_folders(
            table, self._write(table, current, rows, verify)
        )
        replaced = {_parse_partition_folder(folder) for folder in folders}
        replaced |= {
            f"{current.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in cleared
        }
        retained = [
            path
            for path in self._partition_folders(table, current.folders)
            if _parse_partition_folder(path) not in replaced
        ]
        self._publish(
            table,
            dataclasses.replace(current, folders=retained, only_appended=False),
            folders,
            label,
        )

    def rewrite(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
        verify: Verifier | None = None,
    ) -> None:
        """Rewrite the table's existing `rows` with a new file layout, preserving its load labels."""
        current = self.version(table)
        empty_version = dataclasses.replace(
            current,
            columns=dict(rows.dtypes),
            folders=(),
            partition_by=partition_by,
            write_options=options or {},
            labelled_folders=dict.fromkeys(current.labelled_folders),
        )
        self._publish(
            table, empty_version, self._write(table, empty_version, rows, verify)
        )

    def stored_loads(self) -> list[StoredLoad]:
        """List all loads in storage. Unreferenced loads can be expired while no job is running."""
        current = {table: self.version(table) for table in self.tables()}
        pinned = [
            (name, self.version(name, n))
            for version in current.values()
            for name, n in version.built_against.items()
        ]
        referenced = {
            (table, _parse_load_folder(folder))
            for table, version in [*current.items(), *pinned]
            for folder in version.folders
        }
        return [
            StoredLoad(
                table,
                load,
                self._root.size(f"{table}/{load}"),
                (table, load) in referenced,
            )
            for table in self._root.names()
            for load in self._root.names(table)
            if load.startswith("load_id=")
        ]

    def register(self, namespace: str) -> None:
        """Create the SQL namespace if needed and register a view over each table's current version."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.location}/_namespace'"
        )
        run_in_parallel(
            self.spark,
            lambda table: self._register_view(namespace, table),
            self.tables(),
        )

    def _register_view(self, namespace: str, table: str) -> None:
        version = self.version(table)
        base_path = f"{self.location}/{table}"
        if version.folders:
            folder_glob = (
                f"{{{','.join(version.folders)}}}"
                if len(version.folders) > 1
                else version.folders[0]
            )
            source = (
                f"parquet.`{base_path}/{folder_glob}` WITH ('basePath' = '{base_path}')"
            )
        else:
            source = f"(SELECT {', '.join(f'NULL AS {name}' for name in version.columns)} WHERE false)"
        if version.upsert_key:
            source = (
                f"(SELECT *, {version.age_of_row} AS _age FROM {source}) WHERE _age = 1"
            )
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in version.columns.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{namespace}`.`{table}` AS SELECT {columns} FROM {source}"
        )

    def _latest_number(self, table: str) -> int:
        """Find the latest version number by exponential search. Versions are contiguous and start at 1."""

        def is_missing(number: int) -> bool:
            return not self._root.holds(_version_file_path(table, number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _partition_folders(self, table: str, folders: Sequence[str]) -> list[str]:
        """Return `folders` with each load folder expanded into its partition folders."""
        load_folders = [
            folder for folder in folders if not _parse_partition_folder(folder)
        ]
        partition_folders = [
            f"{load}/{partition}"
            for load in load_folders
            for partition in self._root.names(f"{table}/{load}")
        ]
        return sorted({*folders, *partition_folders} - {*load_folders})

    def _scan(
        self, table: str, version: TableVersion, folders: Sequence[str]
    ) -> DataFrame:
        base_path = f"{self.location}/{table}"
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in version.columns.items()
        )
        reader = self.spark.read.schema(f"{schema}, load_id string").option(
            "basePath", base_path
        )
        rows = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return (
            rows.select(*version.columns, "load_id") if version.partition_by else rows
        )

    def _write(
        self,
        table: str,
        version: TableVersion,
        rows: DataFrame,
        verify: Verifier | None = None,
    ) -> list[str]:
        if dict(rows.dtypes) != version.columns:
            raise ValueError(
                f"{table} has the columns {version.columns}, not {dict(rows.dtypes)}"
            )
        load = f"load_id={version.number + 1:09d}-{uuid.uuid4().hex[:8]}"
        writer = rows.write.options(**version.write_options)
        writer.parquet(
            f"{self.location}/{table}/{load}", partitionBy=version.partition_by
        )
        folders = (
            [load]
            if not version.partition_by or self._root.names(f"{table}/{load}")
            else []
        )
        if verify:
            verify(self._scan(table, version, folders).drop("load_id"))
        return folders

    def _publish(
        self,
        table: str,
        base_version: TableVersion,
        new_folders: Sequence[str],
        label: str | None = None,
        built_against: Sequence[str] = (),
    ) -> None:
        version = dataclasses.replace(
            base_version,
            number=base_version.number + 1,
            folders=[*base_version.folders, *new_folders],
            labelled_folders={
                **base_version.labelled_folders,
                **({label: new_folders} if label else {}),
            },
            built_against={
                **base_version.built_against,
                **{name: self._latest_number(name) for name in built_against},
            },
        )
        self._root.write_text(
            _version_file_path(table, version.number),
            json.dumps(dataclasses.asdict(version), indent=1),
        )
