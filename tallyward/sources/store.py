"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses the old rows if a job fails midway. Instead, every write goes to a new
folder, ``_versions/<table>/write_id=<id>/``, and a numbered JSON manifest under ``_commits/`` lists the
folders that make up each table. Readers use the latest manifest, so they never see uncommitted writes, and
``Store.publish`` registers the tables in Spark's catalog. Nothing is ever deleted; ``Store.superseded``
lists the folders that a retention policy may remove.

Each location supports a single writer at a time. A commit fails if another job has committed in the meantime.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyward.scratch import new_scratch_path
from tallyward.session import configure
from tallyward.sources.folders import Folder

_COMMITS_DIR = "_commits"
_VERSIONS_DIR = "_versions"
_DATABASE = "catalog_database"
_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's date partition column and the columns each file is sorted by for data skipping.

    Rows are rebalanced by date, so a small partition gets one file and a large one is split across many tasks.
    Set ``is_balanced`` to skip that shuffle when every task already holds a file's worth of rows for each of its dates.
    Dictionary encoding is disabled for the high-cardinality columns in ``seldom_repeated``, where it is slow
    and saves little space.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    is_balanced: bool = False
    seldom_repeated: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        if self.partition_by:
            balanced_df = (
                df if self.is_balanced else df.hint("rebalance", self.partition_by)
            )
            return balanced_df.sortWithinPartitions(self.partition_by, *self.cluster_by)
        return df.sortWithinPartitions(*self.cluster_by) if self.cluster_by else df

    def writer(self, df: DataFrame) -> DataFrameWriter:
        options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name in self.seldom_repeated
        }
        writer = self.arrange(df).write.format("parquet").options(**options)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer


UNPARTITIONED = TableLayout()


class Snapshot:
    """A point-in-time view of a location's tables and their progress metadata."""

    def __init__(
        self, spark: SparkSession, folder: Folder, state: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._state = state

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def note(self, key: str, default: Any = None) -> Any:
        return self._state["notes"].get(key, default)

    def dates(self, table: str) -> list[date]:
        """Return the table's partition dates, or an empty list if it does not exist yet."""
        folders = self._entry(table)["folders"] if table in self else []
        values = {_partition_from_path(name).partition("=")[2] for name in folders} - {
            "",
            _NULL_PARTITION,
        }
        return sorted(map(date.fromisoformat, values))

    def paths(
        self, table: str, dates: Collection[date | None] | None = None
    ) -> list[str]:
        """Return the paths of the table's Parquet folders, optionally limited to the partitions for ``dates``."""
        entry = self._entry(table)
        selected = (
            None if dates is None else _partition_names(entry["partition_by"], dates)
        )
        folders = (
            name
            for name in entry["folders"]
            if selected is None or _partition_from_path(name) in selected
        )
        return [self.folder.path(f"{_VERSIONS_DIR}/{table}/{name}") for name in folders]

    def read(
        self, table: str, dates: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read the table. If ``dates`` is given, other partitions are pruned before file listing."""
        return self._scan(table, self.paths(table, dates))

    def sql(self, table: str) -> str:
        """Build a query for the table's current rows that any Spark session can run without this library."""
        schema = StructType.fromJson(self._entry(table)["schema"])
        partitions = defaultdict(list)
        for name in self._entry(table)["folders"]:
            partitions[name.partition("/")[0]].append(
                _partition_from_path(name).partition("=")[2]
            )

        def build_select(write_dir: str | None) -> str:
            sources = (f"`{name}`" if write_dir else "NULL" for name in schema.names)
            values = (
                f"CAST({source} AS {field.dataType.simpleString()})"
                for source, field in zip(sources, schema)
            )
            columns = ", ".join(
                f"{value} AS `{name}`" for value, name in zip(values, schema.names)
            )
            if write_dir is None:
                return f"SELECT {columns} WHERE false"
            path = self.folder.qualified(
                f"{_VERSIONS_DIR}/{table}/{write_dir}"
            ).replace("`", "``")
            date_column = self._entry(table)["partition_by"]
            active_dates = ", ".join(map(repr, partitions[write_dir]))
            condition = (
                f"coalesce(string(`{date_column}`), '{_NULL_PARTITION}') IN ({active_dates})"
                if date_column
                else "true"
            )
            return f"SELECT {columns} FROM parquet.`{path}` WHERE {condition}"

        return " UNION ALL ".join(map(build_select, partitions or [None]))

    def create_views(self, *tables: str) -> None:
        """Register the given tables (all by default) as temporary views for ``spark.table`` and SQL."""
        for table in tables or self.tables:
            self.read(table).createOrReplaceTempView(table)

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID, "string")
        )
        return (
            reader.option("basePath", self.folder.path(f"{_VERSIONS_DIR}/{table}"))
            .parquet(*paths)
            .select(*schema.names)
        )

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise LookupError(f"{self.folder.location} has no table {table}")
        return self._state["tables"][table]


class Transaction(Snapshot):
    """A set of writes that commit atomically. Reads within the transaction see its uncommitted writes.

    Multiple threads may write concurrently, as long as each writes to a different table.
    """

    def set_note(self, key: str, value: Any) -> None:
        """Record progress metadata, such as a completed batch, in the same commit as the rows it describes."""
        self._state["notes"][key] = value

    def replace(
        self, table: str, df: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> None:
        self._record(table, df, layout, self._write(table, df, layout))

    def append(
        self, table: str, df: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> None:
        existing_folders = self._folders_to_extend(table, df, layout)
        self._record(
            table, df, layout, existing_folders + self._write(table, df, layout)
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout,
        dates: Collection[date | None] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any in ``dates`` that receive no rows."""
        existing_folders = self._folders_to_extend(table, df, layout)
        new_folders = self._write(table, df, layout)
        replaced = {
            _partition_from_path(name) for name in new_folders
        } | _partition_names(layout.partition_by, dates)
        retained_folders = [
            name
            for name in existing_folders
            if _partition_from_path(name) not in replaced
        ]
        self._record(table, df, layout, retained_folders + new_folders)

    def take_back(self, table: str, num_appends: int) -> DataFrame:
        """Remove the latest appends from an unpartitioned table and return their rows for rewriting."""
        df = self._scan(table, self.paths(table)[-num_appends:])
        del self._entry(table)["folders"][-num_appends:]
        return df

    def _folders_to_extend(
        self, table: str, df: DataFrame, layout: TableLayout
    ) -> list[str]:
        if table not in self:
            return []
        entry = self._entry(table)
        stored_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(entry["schema"])
        }
        if (
            dict(df.dtypes) != stored_dtypes
            or layout.partition_by != entry["partition_by"]
        ):
            raise ValueError(
                f"the new rows of {table} differ from the stored ones in columns or partitioning"
            )
        return entry["folders"]

    def _write(self, table: str, df: DataFrame, layout: TableLayout) -> list[str]:
        write_dir = f"{_WRITE_ID}={uuid.uuid4().hex}"
        target = f"{_VERSIONS_DIR}/{table}/{write_dir}"
        layout.writer(df).save(self.folder.path(target))
        if layout.partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self.folder.children(target)
            if "=" in name
        ]

    def _record(
        self, table: str, df: DataFrame, layout: TableLayout, folders: list[str]
    ) -> None:
        self._state["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "partition_by": layout.partition_by,
            "folders": folders,
        }


class Store(Snapshot):
    """A location as of its latest commit. It stays pinned to that commit until it is refreshed or written to."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(
            configure(spark),
            Folder(spark, location),
            {"commit": 0, "tables": {}, "notes": {}},
        )
        self.refresh()

    def refresh(self) -> None:
        if self._state["commit"] and not self.folder.exists(
            _commit_file(self._state["commit"] + 1)
        ):
            return
        commits = [
            name
            for name in self.folder.children(_COMMITS_DIR)
            if name.endswith(".json")
        ]
        if commits:
            self._state = json.loads(
                self.folder.read_text(f"{_COMMITS_DIR}/{commits[-1]}")
            )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the ``with`` block's writes atomically on exit. Nothing is committed if it raises."""
        self.refresh()
        state = copy.deepcopy(self._state)
        yield Transaction(self.spark, self.folder, state)
        state["commit"] += 1
        temp_path = f"{_COMMITS_DIR}/{uuid.uuid4().hex}.draft"
        self.folder.write_text(temp_path, json.dumps(state))
        self.folder.rename(temp_path, _commit_file(state["commit"]))
        changed = [
            table
            for table, entry in state["tables"].items()
            if entry != self._state["tables"].get(table)
        ]
        self._state = state
        if self.note(_DATABASE):
            self._define_views(changed)

    def publish(self, database: str) -> None:
        """Register all tables as views in a Spark catalog database. Every later commit updates the views.

        Other sessions can query them by name for as long as the catalog persists. Call again to recreate them.
        """
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain name")
        with self.transaction() as txn:
            txn.set_note(_DATABASE, database)
        self._define_views(self.tables)

    def _define_views(self, tables: list[str]) -> None:
        database = self.note(_DATABASE)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for table in tables:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS {self.sql(table)}"
            )

    def superseded(self, table: str) -> list[str]:
        """List the folders of replaced or uncommitted writes. Call only while no job is writing to the location."""
        active_folders = set(self._entry(table)["folders"])
        partitioned_writes = {
            name.split("/")[0] for name in active_folders if _partition_from_path(name)
        }
        table_dir, candidates = f"{_VERSIONS_DIR}/{table}", []
        for write_dir in self.folder.children(table_dir):
            if write_dir in partitioned_writes:
                candidates += [
                    f"{write_dir}/{name}"
                    for name in self.folder.children(f"{table_dir}/{write_dir}")
                    if "=" in name
                ]
            elif write_dir.startswith(f"{_WRITE_ID}="):
                candidates.append(write_dir)
        return [
            self.folder.path(f"{table_dir}/{name}")
            for name in candidates
            if name not in active_folders
        ]


def open_output_store(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Store:
    """Open a job's output store at ``output_dir``, or in a new shared scratch folder named after the job."""
    return Store(spark, output_dir or new_scratch_path(spark, job_name))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )


def _commit_file(commit_number: int) -> str:
    return f"{_COMMITS_DIR}/{commit_number:012d}.json"


def _partition_from_path(folder: str) -> str:
    return folder.partition("/")[2]


def _partition_names(column: str, dates: Collection[date | None]) -> set[str]:
    return {f"{column}={day or _NULL_PARTITION}" for day in dates}
