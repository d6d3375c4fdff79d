"""Versioned Parquet tables with atomic commits.

Spark's file tables cannot be updated atomically, and the export and streaming jobs must tolerate
interruption at any point. Each write therefore creates a new Parquet directory (a part) and then
publishes a small version file that lists the table's parts:

    <path>/data/part=<token>/...    immutable Parquet data
    <path>/_versions/<n>.json       schema, key, parts and markers; the highest n is current

A job records its progress as commit markers (`marks`) in the version file that commits its rows, so
a restarted job knows what is already in the table. A table supports one writer at a time.

A table with a `MergeKey` is updated by appending only the changed rows. The key is stored with the
table, so every reader sees only the latest row per key (merge-on-read).
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from comeback.operators.keyed import order_sort_keys
from comeback.schema import create_empty_df
from comeback.sources import files

logger = logging.getLogger(__name__)

CommitMarkers = Mapping[str, int | bool]

# Tiered compaction merges this many updates into one part, this many of those into one, and so on.
FAN_IN = 8


@dataclass(frozen=True)
class MergeKey:
    """Defines the current row per key (`columns`) as the maximum by the SQL expressions `order`.

    If that row matches the SQL predicate `removed`, it is a tombstone and the key is deleted.
    """

    columns: Sequence[str]
    order: Sequence[str]
    removed: str = "false"


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    partition_by: list[str]
    parts: dict[str, str] = field(default_factory=dict)
    marks: dict[str, int | bool] = field(default_factory=dict)
    key: dict | None = None
    name: str | None = None

    def column_list(self) -> str:
        return ", ".join(f"`{column['name']}`" for column in self.schema["fields"])

    def current_rows(self, stored: str, with_removed: bool = False) -> str:
        """Build the SQL query that selects the current rows from the relation `stored`."""
        if not self.key:
            return f"SELECT * FROM {stored}"
        key = MergeKey(**self.key)
        if len(self.parts) > 1:
            keys = ", ".join(order_sort_keys(key.columns))
            value_cols = (
                f["name"] for f in self.schema["fields"] if f["name"] not in key.columns
            )
            latest_expr = f"max_by(struct({', '.join(value_cols)}), struct({', '.join(key.order)}))"
            latest_sql = (
                f"SELECT {keys}, {latest_expr} AS picked FROM {stored} GROUP BY {keys}"
            )
            stored = f"(SELECT {keys}, picked.* FROM ({latest_sql}))"
        exclude_predicate = "false" if with_removed else key.removed
        return f"SELECT {self.column_list()} FROM {stored} WHERE ({exclude_predicate}) IS NOT TRUE"


class VersionedTable:
    """A Parquet table at `path` that commits every change atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._number: int | None = None

    def exists(self) -> bool:
        return self._latest_number() is not None

    def marks(self) -> CommitMarkers:
        """Return the commit markers, or an empty mapping if the table does not exist."""
        return self._current().marks if self.exists() else {}

    def part_count(self) -> int:
        return len(self._current().parts)

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        key: MergeKey | None = None,
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema_json = schema.toNullable().jsonValue()
            self._publish(
                _Version(0, schema_json, list(partition_by), key=key and asdict(key))
            )

    def register(self, name: str) -> None:
        """Register the table as the catalog view `name`, which is refreshed on every commit."""
        version = self._current()
        if version.name != name and self.spark.catalog.tableExists(name):
            raise ValueError(f"The name {name} is taken by another table")
        self._commit(version, None, name=name)

    def read(self, with_removed: bool = False) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        version = self._current()
        return self._read_current(version, with_removed)

    def append(
        self, df: DataFrame, marks: CommitMarkers | None = None, load: str | None = None
    ) -> DataFrame:
        """Append `df`, matching columns by position, and return the rows as written.

        Reusing the name of an earlier `load` replaces that load's rows.
        """
        version = self._current()
        if load in version.marks and load not in version.parts:
            raise ValueError(
                f"{self.path} was rewritten since {load!r}, which cannot be redone"
            )
        folder = self._write(version, df)
        parts = {**version.parts, load or folder: folder}
        self._commit(
            version, {**(marks or {}), **({load: True} if load else {})}, parts=parts
        )
        return self._read(version, [folder])

    def overwrite(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Overwrite the data and schema with `df`, which may be derived from the table itself.

        If the table does not exist, it is created in the same commit.
        """
        schema = df.schema.toNullable().jsonValue()
        base = self._current() if self.exists() else _Version(0, schema, [])
        version = replace(base, schema=schema)
        folder = self._write(version, df)
        self._commit(version, marks, parts={folder: folder})

    def upsert(
        self,
        df: DataFrame,
        marks: CommitMarkers | None = None,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append `df`, which must have at most one row per key, and compact parts as needed.

        Compaction is tiered, so a row is rewritten only once per tier. It drops superseded rows
        and any other data that `prune` removes.
        """
        update_count = self.marks().get("updates", 0) + 1
        written_df = self.append(df, {**(marks or {}), "updates": update_count})
        while update_count % FAN_IN == 0:
            version = self._current()
            parts = list(version.parts.items())
            merged_df = self._read_current(
                replace(version, parts=dict(parts[-FAN_IN:])), True
            )
            folder = self._write(version, prune(merged_df).select(*merged_df.columns))
            self._commit(version, None, parts={**dict(parts[:-FAN_IN]), folder: folder})
            update_count //= FAN_IN
        return written_df

    def delete_where(
        self, condition: Column, marks: CommitMarkers | None = None
    ) -> None:
        """Delete rows where `condition` is true. As in SQL, rows where it is null are kept."""
        self.overwrite(self.read().where(~condition.eqNullSafe(True)), marks)

    def drop_column(self, name: str, marks: CommitMarkers | None = None) -> None:
        """Drop a column from the schema without rewriting any data."""
        version = self._current()
        remaining_fields = [
            column for column in version.schema["fields"] if column["name"] != name
        ]
        if (
            len(remaining_fields) == len(version.schema["fields"])
            or name in version.partition_by
        ):
            raise ValueError(f"{self.path} has no column {name!r} that can be dropped")
        self._commit(
            version, marks, schema={**version.schema, "fields": remaining_fields}
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and interrupted writes, which can be expired."""
        referenced_folders = set(self._current().parts.values())
        names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in names
            if name not in referenced_folders
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010}.json"

    def _latest_number(self) -> int | None:
        """Return the latest version number, listing once and then probing for newer versions."""
        if self._number is None:
            names = files.list_names(self.spark, f"{self.path}/_versions")
            numbers = (
                int(name.partition(".")[0]) for name in names if name.endswith(".json")
            )
            self._number = max(numbers, default=None)
            return self._number
        while files.exists(self.spark, self._version_file(self._number + 1)):
            self._number += 1
        return self._number

    def _current(self) -> _Version:
        number = self._latest_number()
        if number is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return _Version(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _publish(self, version: _Version) -> None:
        path = self._version_file(version.number)
        files.publish_text(self.spark, path, json.dumps(asdict(version)))
        if version.name:
            self._define_view(version)

    def _define_view(self, version: _Version) -> None:
        folders = (f"{self.path}/data/{folder}" for folder in version.parts.values())
        part_queries = [
            f"SELECT {version.column_list()} FROM parquet.`{folder.replace('`', '``')}`"
            for folder in folders
            if any(files.iter_data_files(self.spark, folder))
        ]
        schema = StructType.fromJson(version.schema)
        typed_nulls = ", ".join(
            f"CAST(NULL AS {c.dataType.simpleString()}) `{c.name}`" for c in schema
        )
        union_sql = (
            " UNION ALL ".join(part_queries) or f"SELECT {typed_nulls} WHERE false"
        )
        name = ".".join(
            f"`{part.replace('`', '``')}`" for part in version.name.split(".")
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {version.current_rows(f'({union_sql})')}"
        )

    def _commit(self, base: _Version, marks: CommitMarkers | None, **changes) -> None:
        all_marks = {**base.marks, **(marks or {})}
        self._publish(replace(base, number=base.number + 1, marks=all_marks, **changes))
        logger.info(
            "%s is at version %d %s", self.path, base.number + 1, list(marks or ())
        )

    def _write(self, version: _Version, df: DataFrame) -> str:
        schema = StructType.fromJson(version.schema)
        folder = f"part=p{uuid4().hex}"
        writer = (
            df.toDF(*schema.names).to(schema).write.partitionBy(*version.partition_by)
        )
        writer.parquet(f"{self.path}/data/{folder}")
        return folder

    def _read(self, version: _Version, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        data_dir = f"{self.path}/data"
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*(f"{data_dir}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _read_current(self, version: _Version, with_removed: bool) -> DataFrame:
        stored_df = self._read(version, list(version.parts.values()))
        if not version.key:
            return stored_df
        return self.spark.sql(
            version.current_rows("{stored}", with_removed), stored=stored_df
        )
