"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a job writes each result to a new folder, a *part*, and
then commits a small manifest that lists the parts of every table:

    root/_versions/00000002.json
    root/persons/part=<id>/
    root/payments/part=<id>/reference_year=2024/payroll=2024-01/

Readers use the manifest. A failed job leaves nothing visible, an append never copies existing
rows, and files are never modified or deleted. When some files of a part are rewritten, the manifest
lists its remaining folders and files instead. A warehouse supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import reduce
from math import log
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stipend import schema
from stipend.sources.folder import Folder
from stipend.sources.tables import empty_table, table_path

# Partition columns, whose values are stored in folder names rather than in data files.
_PARTITION_COLUMN_TYPES = {
    "part": StringType(),
    "reference_year": IntegerType(),
    "payroll": StringType(),
}

# A stream's parts are compacted once this many have a similar size. Large parts are excluded.
COMPACTION_MIN_PARTS = 8
LARGE_PART_ROWS = 100_000_000

# Sorting enables data skipping via Parquet statistics for month, municipality and person filters.
SORT_ORDER = {
    "payments": ("reference_month", "municipality_id", "person_id"),
    "persons": ("person_id",),
}


def _partition_columns(table: str) -> dict[str, Column]:
    if table != "payments":
        return {}
    payroll = F.substring_index(F.col("payroll_month").cast("string"), "-", 2)
    return {"reference_year": F.year("reference_month"), "payroll": payroll}


def _build_writer(table: str, df: DataFrame, *partition_by: str) -> DataFrameWriter:
    partitions = _partition_columns(table)
    df = df.withColumns(partitions)
    if table in SORT_ORDER:
        df = df.sortWithinPartitions(*partition_by, *partitions, *SORT_ORDER[table])
    return df.write.partitionBy(*partition_by, *partitions)


def _is_attached(part: str) -> bool:
    return ":/" in part


def _parent_paths(part: str) -> list[str]:
    return [part[: slash.start()] for slash in re.finditer("/", part)]


class Snapshot:
    """A point-in-time view of a warehouse's tables.

    `marks` holds small JSON metadata values that must be committed atomically with the tables,
    such as a stream's last batch.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root.rstrip("/")
        self._contents = manifest

    @property
    def marks(self) -> dict[str, Any]:
        return self._contents["marks"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._contents["tables"])

    def parts(self, table: str) -> list[str]:
        """Return a table's paths: managed ones start at the part id, attached ones are absolute."""
        return list(self._entry(table)["parts"])

    def columns(self, table: str) -> list[str]:
        """Return the names of a table's stored columns."""
        return self._schema(table).names

    def read(self, table: str) -> DataFrame:
        """Read a table as of this snapshot. Later commits do not affect the returned DataFrame."""
        return self.read_parts(table, self.parts(table)).drop("part")

    def read_or_empty(self, table: str, table_schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with `table_schema` if it does not exist."""
        return (
            self.read(table)
            if table in self.tables
            else empty_table(self.spark, table_schema)
        )

    def pinned(self) -> "Snapshot":
        """Return a copy of this snapshot that is unaffected by later changes."""
        return Snapshot(self.spark, self.root, deepcopy(self._contents))

    def since(self, baseline: "Snapshot") -> "Snapshot":
        """Return only the parts written after `baseline`: the new rows, if none were rewritten."""
        delta = self.pinned()
        for table in set(self.tables) & set(baseline.tables):
            old_parts = set(baseline.parts(table))
            delta._entry(table)["parts"] = [
                part
                for part in self.parts(table)
                if old_parts.isdisjoint([part, *_parent_paths(part)])
            ]
        return delta

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self._contents["tables"]:
            raise LookupError(f"{self.root} has no table {table!r}")
        return self._contents["tables"][table]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def _location(self, table: str, part: str) -> str:
        return part if _is_attached(part) else f"{self.root}/{table}/part={part}"

    def read_parts(
        self, table: str, parts: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        """Read `parts`, in the manifest or not, adding their id as `part` and `extra_columns`."""
        table_schema = self._schema(table)
        partitions = _partition_columns(table)
        partition_fields = [
            StructField(name, _PARTITION_COLUMN_TYPES[name])
            for name in ("part", *partitions)
        ]
        full_schema, dfs = StructType([*table_schema, *partition_fields]), []
        if attached_paths := list(filter(_is_attached, parts)):
            reader = self.spark.read.schema(table_schema).options(
                **self._entry(table).get("options", {})
            )
            dfs.append(
                reader.parquet(*attached_paths).withColumns(
                    {"part": F.lit(""), **partitions}
                )
            )
        if managed_paths := [
            self._location(table, part) for part in parts if not _is_attached(part)
        ]:
            reader = self.spark.read.schema(full_schema).option(
                "basePath", f"{self.root}/{table}"
            )
            dfs.append(reader.parquet(*managed_paths))
        output_columns = [
            *table_schema.names,
            "part",
            *partitions.keys() - {"payroll"},
            *extra_columns,
        ]
        dfs = dfs or [empty_table(self.spark, full_schema)]
        return reduce(DataFrame.union, (df.select(output_columns) for df in dfs))


class Transaction(Snapshot):
    """The next, uncommitted version of a warehouse. Its writes are visible only to itself.

    Different tables may be written concurrently from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        super().__init__(spark, root, manifest)
        self._appended: dict[str, int] = {}

    def create(
        self, table: str, table_schema: StructType, external_path: str | None = None
    ) -> None:
        """Create or replace a table, either empty or backed by external Parquet read in place."""
        partitions = _partition_columns(table)
        stored_schema = StructType(
            [field for field in table_schema if field.name not in partitions]
        )
        parts = [Folder(self.spark, external_path).path] if external_path else []
        self._contents["tables"][table] = {
            "schema": stored_schema.toNullable().jsonValue(),
            "parts": parts,
        }

    def drop(self, table: str) -> None:
        """Drop a table from this version if it exists."""
        self._contents["tables"].pop(table, None)

    def add_column(self, table: str, column: StructField) -> None:
        """Add a column to a table if it is missing. The column is null for existing rows."""
        if column.name not in self._schema(table).names:
            self._entry(table)["schema"] = self._schema(table).add(column).jsonValue()

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and return the rows as written.

        Columns not in the table schema are dropped, and missing columns are filled with nulls.
        If `df` is empty, no part is added to the manifest.
        """
        if table not in self.tables:
            self.create(table, df.schema)
        part, observation = uuid4().hex, Observation()
        observed_df = df.to(self._schema(table)).observe(
            observation, F.count("*").alias("rows")
        )
        _build_writer(table, observed_df).parquet(self._location(table, part))
        parts = [part] if observation.get["rows"] else []
        self._entry(table)["parts"] += parts
        self._appended[part] = observation.get["rows"]
        return self.read_parts(table, parts).drop("part")

    def write_ahead(self, table: str, df: DataFrame) -> dict[int, str]:
        """Stage one part per value of the integer column `period` in one pass, to `adopt` later.

        Each part id ends in `_<period>`.
        """
        prefix = f"{uuid4().hex}_"
        folder = f"{self.root}/{table}"
        staged_df = df.withColumn(
            "part", F.concat(F.lit(prefix), F.col("period").cast("string"))
        )
        staged_df = staged_df.to(self._schema(table).add("part", StringType()))
        _build_writer(table, staged_df, "part").mode("append").parquet(folder)
        parts = [
            name.removeprefix("part=") for name in Folder(self.spark, folder).names()
        ]
        return {
            int(part.removeprefix(prefix)): part
            for part in parts
            if part.startswith(prefix)
        }

    def adopt(self, table: str, part: str, *, alone: bool = False) -> None:
        """Add a staged part to the manifest, replacing the table's other parts if `alone`."""
        self._entry(table)["parts"] = [*([] if alone else self.parts(table)), part]

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema with `df`, which may derive from the table itself."""
        self.create(table, df.schema)
        return self.append(table, df)

    def revise(
        self,
        table: str,
        affected: Callable[[DataFrame], DataFrame],
        change: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `change` copy-on-write, rewriting only the files in which `affected` finds a row.

        Returns the original rows of the rewritten files.
        """
        affected_files = self._files_with(table, affected)
        self._unlist(table, affected_files)
        original_df = self.read_parts(table, sorted(affected_files)).drop("part")
        if affected_files:
            self.append(table, change(original_df))
        return original_df

    def _unlist(self, table: str, files: set[str]) -> None:
        """Remove `files` from the manifest, replacing their parents with the remaining entries."""
        entry = self._entry(table)
        parent_paths = {parent for file in files for parent in _parent_paths(file)}

        def expand_part(part: str) -> list[str]:
            if part not in parent_paths:
                return [part]
            if _is_attached(part):
                # An attached path may be partitioned, so set basePath to retain those columns.
                entry.setdefault("options", {"basePath": part})
            names = Folder(self.spark, self._location(table, part)).names()
            visible_paths = (
                f"{part}/{name}" for name in names if not name.startswith(("_", "."))
            )
            return [path for child in visible_paths for path in expand_part(child)]

        paths = [path for part in entry["parts"] for path in expand_part(part)]
        if untracked_files := files - set(paths):
            raise LookupError(f"{table} does not list {min(untracked_files)}")
        entry["parts"] = [path for path in paths if path not in files]

    def _files_with(
        self, table: str, affected: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Collect the files with affected rows, a subset of those the driver lists for the scan."""
        if not self.parts(table):
            return set()
        affected_df = affected(
            self.read_parts(table, self.parts(table), "_metadata.file_path")
        )
        managed_prefix = f"{Folder(self.spark, self.root).path}/{table}/part="
        urls = (
            row.file_path
            for row in affected_df.select("file_path").distinct().collect()
        )
        return {
            unquote(url).replace(":///", ":/", 1).removeprefix(managed_prefix)
            for url in urls
        }

    def fold_small_parts(self) -> None:
        """Compact small parts appended by this transaction or earlier ones that called this method.

        Compaction is size-tiered: only parts of similar size are merged, so each row is rewritten
        at most a few times while the part count stays low.
        """
        for table in self.tables:
            entry = self._entry(table)
            while True:
                row_counts = entry.get("small", {}) | self._appended
                part_sizes = {
                    part: row_counts.get(part, LARGE_PART_ROWS)
                    for part in entry["parts"]
                }
                entry["small"] = {
                    part: n for part, n in part_sizes.items() if n < LARGE_PART_ROWS
                }
                if not (
                    parts_to_compact := _select_parts_to_compact(table, entry["small"])
                ):
                    break
                entry["parts"] = [
                    part for part in entry["parts"] if part not in parts_to_compact
                ]
                self.append(
                    table, self.read_parts(table, parts_to_compact).hint("rebalance")
                )


def _select_parts_to_compact(table: str, row_counts: dict[str, int]) -> list[str]:
    if table == "municipalities":
        return list(row_counts) if len(row_counts) > 1 else []
    size_tiers: dict[int, list[str]] = {}
    for part, count in row_counts.items():
        size_tiers.setdefault(int(log(count, COMPACTION_MIN_PARTS)), []).append(part)
    return next(
        (parts for parts in size_tiers.values() if len(parts) >= COMPACTION_MIN_PARTS),
        [],
    )


class Warehouse(Snapshot):
    """The warehouse at `root`, opened at its latest version and advanced by its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"tables": {}, "marks": {}})
        self._versions = Folder(spark, f"{self.root}/_versions")
        self.version = 0
        if manifest_files := [
            name for name in self._versions.names() if name.endswith(".json")
        ]:
            self.version = int(manifest_files[-1].removesuffix(".json"))
            self._contents = json.loads(self._versions.read_text(manifest_files[-1]))

    def refresh(self) -> None:
        """Advance to the latest version, picking up commits from other writers."""
        while self._versions.has(name := f"{self.version + 1:08}.json"):
            self._contents = json.loads(self._versions.read_text(name))
            self.version += 1

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an error.

        Raises `FileExistsError` if another writer has committed since this instance's version.
        """
        txn = Transaction(self.spark, self.root, deepcopy(self._contents))
        version = self.version + 1
        yield txn
        self._versions.create_text(f"{version:08}.json", json.dumps(txn._contents))
        self.version, self._contents = version, txn._contents

    def attach(self, folder: str, *tables: str) -> "Warehouse":
        """Register unversioned tables from `folder` as the initial data, without copying them."""
        if existing_tables := sorted(set(tables) & set(self.tables)):
            raise ValueError(f"{self.root} already has {', '.join(existing_tables)}")
        with self.change() as txn:
            for table in tables:
                txn.create(table, schema.TABLES[table], table_path(folder, table))
        return self

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table with `df`, commit, and return the rows as written."""
        with self.change() as txn:
            return txn.replace(table, df)

    def unused_parts(self) -> list[str]:
        """List part folders unreferenced by this version: replaced, empty or from failed jobs."""
        referenced_parts = {
            part.partition("/")[0]
            for table in self.tables
            for part in self.parts(table)
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, f"{self.root}/{table}").names()
            if name.startswith("part=")
            and name.removeprefix("part=") not in referenced_parts
        ]


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Open the warehouse at `location`, falling back to the folder's three unversioned tables."""
    warehouse = Warehouse(spark, location)
    if warehouse.version:
        return warehouse
    snapshot = Transaction(spark, location, {"tables": {}, "marks": {}})
    for table, table_schema in schema.STAR_TABLES.items():
        snapshot.create(table, table_schema, table_path(location, table))
    return snapshot
