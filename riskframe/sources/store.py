"""A manifest-based store for a job's output tables, with atomic multi-table commits.

Every write goes to a new directory, and a small versioned manifest lists each table's directories.
Readers use the latest manifest, so a failed job's uncommitted writes are never visible, and a job
can read a table while writing its next version. Files are never deleted;
:meth:`TableStore.unreferenced_folders` lists the directories that are safe to remove. Do not
clean up by age, because old directories may still be referenced.
A store supports one writer at a time; a concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.runtime import new_scratch_path, preferring
from riskframe.sources import files

# These CSV options preserve surrounding whitespace, quotes, newlines and empty strings.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_ROUTE_COLUMN = "routed_to"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8


def _concurrent_file_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so tasks can write a few partitions without sorting."""
    return preferring(spark, _OPEN_FILES_SETTING, _MAX_OPEN_FILES, default="0")


class TableStore:
    """A store of tables under ``root``, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "output")).rstrip("/")
        self._version = 0
        self._draft: dict[str, Any] | None = None

    def __contains__(self, name: str) -> bool:
        return name in self._manifest()["tables"]

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._manifest()["tables"])

    def folders(self, name: str) -> list[str]:
        """Return a table's current data directories, for use by external readers."""
        return self._paths(self._entry(name))

    def unreferenced_folders(self) -> list[str]:
        """Return the superseded and orphaned directories that no table references.

        Call only when no job is writing, because uncommitted directories would be listed too.
        """
        tables = self._manifest()["tables"].values()
        referenced_dirs = {
            "/".join(directory.split("/")[:2])
            for table in tables
            for directory in table["folders"]
        }
        all_dirs = files.list_relative_paths(
            self.spark, self.root, "*/" + "[0-9a-f]" * 32
        )
        return [
            f"{self.root}/{directory}"
            for directory in all_dirs
            if directory not in referenced_dirs
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot using the schema it was written with."""
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        if not entry["folders"]:
            return self.spark.createDataFrame([], schema).limit(0)
        options = _FORMAT_OPTIONS[entry["format"]]
        return self.spark.read.load(
            self._paths(entry), entry["format"], schema, **options
        )

    def note(self, key: str, default: Any = None) -> Any:
        """Return a JSON metadata value from the manifest, or ``default`` if it is not set."""
        return self._manifest()["notes"].get(key, default)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically. Reads in the block see its pending writes."""
        if self._draft is not None:
            yield
            return
        self._draft = self._manifest()
        try:
            yield
            self._draft["version"] += 1
            files.create_text(
                self.spark,
                self._manifest_path(self._draft["version"]),
                json.dumps(self._draft),
                draft_path=f"{self.root}/_manifests/{uuid.uuid4().hex}.draft",
            )
        finally:
            self._draft = None

    def set_note(self, key: str, value: Any) -> None:
        """Store a small JSON metadata value, such as model parameters, in the manifest."""
        with self.transaction():
            self._draft["notes"][key] = value

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the table read back from storage."""
        directory = self._write(name, df, partition_by, file_format)
        self._register(name, df.schema, [directory], file_format)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to an unpartitioned Parquet table and return the new rows read back from storage."""
        directory = self._write(name, df)
        self._register(name, df.schema, [directory], keep_earlier=True)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{directory}")

    def route(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Write multiple tables in a single pass over ``df``.

        ``target_table`` names each row's destination, and ``columns_by_table`` lists its columns.
        """
        directory = self._write(
            next(iter(columns_by_table)),
            df.withColumn(_ROUTE_COLUMN, target_table),
            [_ROUTE_COLUMN],
        )
        with self.transaction():
            for name, columns in columns_by_table.items():
                partition_dir = f"{directory}/{_ROUTE_COLUMN}={name}"
                written_dirs = (
                    [partition_dir]
                    if files.exists(self.spark, f"{self.root}/{partition_dir}")
                    else []
                )
                schema = StructType([df.schema[column] for column in columns])
                self._register(name, schema, written_dirs, keep_earlier=append)

    def forget(self, name: str) -> None:
        """Drop a table from the manifest without deleting its files."""
        with self.transaction():
            del self._draft["tables"][name]

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> str:
        directory = f"{name}/{uuid.uuid4().hex}"
        writer = df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])
        with (
            _concurrent_file_writers(df.sparkSession) if partition_by else nullcontext()
        ):
            writer.save(
                f"{self.root}/{directory}", partitionBy=list(partition_by) or None
            )
        return directory

    def _register(
        self,
        name: str,
        schema: StructType,
        directories: list[str],
        file_format: str = "parquet",
        keep_earlier: bool = False,
    ) -> None:
        with self.transaction():
            tables = self._draft["tables"]
            if keep_earlier and name in tables:
                directories = tables[name]["folders"] + directories
            tables[name] = {
                "format": file_format,
                "schema": schema.jsonValue(),
                "folders": directories,
            }

    def _paths(self, entry: Mapping[str, Any]) -> list[str]:
        return [f"{self.root}/{directory}" for directory in entry["folders"]]

    def _entry(self, name: str) -> dict[str, Any]:
        tables = self._manifest()["tables"]
        if name not in tables:
            raise LookupError(
                f"No table named {name} has been published in {self.root}"
            )
        return tables[name]

    def _manifest(self) -> dict[str, Any]:
        if self._draft is not None:
            return self._draft
        # Long-running streams accumulate many manifests, so list them only until a version is cached.
        if not self._version:
            latest_file_name = files.find_last_file_name(
                self.spark, f"{self.root}/_manifests/*.json"
            )
            if latest_file_name is None:
                return {"version": 0, "tables": {}, "notes": {}}
            self._version = int(latest_file_name.removesuffix(".json"))
        version = self._version
        while files.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        self._version = version
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"
