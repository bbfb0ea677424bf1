"""Access tables by name, either under a warehouse root directory or in the session catalog."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently, new_scratch_path
from tillhouse.sources import parquet, paths, versions
from tillhouse.sources.batches import AppendTable


class MissingTableError(ValueError):
    """Raised when a job requires a table that has not been built."""


class Tables(Protocol):
    """Interface for reading a job's input tables."""

    spark: SparkSession

    def exists(self, name: str) -> bool:
        """Return whether the table exists and can be read."""

    def read(self, name: str) -> DataFrame:
        """Read the table, raising ``MissingTableError`` if it does not exist."""


class Warehouse:
    """Parquet tables and their streaming checkpoints, stored under a single root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def folder(self, name: str) -> str:
        """Return the storage path for a table."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name.")
        return f"{self.root}/{name}"

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def exists(self, name: str) -> bool:
        return bool(self._current(name) or self.batches(name).batch_ids())

    def read(self, name: str) -> DataFrame:
        if current_path := self._current(name):
            return self.spark.read.parquet(paths.escape_glob(current_path))
        table = self.batches(name)
        batch_ids = table.batch_ids()
        if not batch_ids:
            raise MissingTableError(
                f"There is no complete table {name} in {self.root}."
            )
        return table.read(batch_ids)

    def replace(
        self,
        name: str,
        df: DataFrame,
        schema: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Replace a table's data and schema, even if ``df`` is empty, and return the stored table.

        The data is written as a new version. Readers see the previous version until the write
        completes, and old versions are never deleted. If a DDL ``schema`` is given, its columns,
        types and comments are applied before writing.
        """
        if schema is not None:
            df = df.to(StructType.fromDDL(schema))
        version_path = versions.get_next_version_path(self.spark, self.folder(name))
        return parquet.write(df, version_path, partition_by=partition_by)

    def append(self, name: str, df: DataFrame, schema: str) -> DataFrame:
        """Append rows to a log table, creating it with the DDL ``schema`` if it does not exist."""
        expected = StructType.fromDDL(schema)
        if (
            self.exists(name)
            and self.read(name).schema.simpleString() != expected.simpleString()
        ):
            raise ValueError(
                f"Table {name} exists with columns other than {expected.names}."
            )
        return parquet.write(
            df.to(expected), self._current(name) or self.folder(name), "append"
        )

    def batches(self, name: str) -> AppendTable:
        """Return the named table as an append-only sink for micro-batches."""
        return AppendTable(self.spark, self.folder(name))

    def _current(self, name: str) -> str | None:
        """Return the path of the latest committed version or log table, or None if neither exists."""
        if version_path := versions.get_latest_version_path(
            self.spark, self.folder(name)
        ):
            return version_path
        is_log = paths.glob_paths(self.spark, self.folder(name), parquet.SUCCESS_MARKER)
        return self.folder(name) if is_log else None


class CatalogTables:
    """Tables and views in the session catalog, for externally managed data."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self._prefix = f"{database}." if database else ""

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._prefix + name)

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(f"The catalog has no table {self._prefix}{name}.")
        return self.spark.table(self._prefix + name)


def read_first_existing(tables: Tables, candidates: Sequence[str]) -> DataFrame:
    """Read the first table in ``candidates`` that exists."""
    for name in candidates:
        if tables.exists(name):
            return tables.read(name)
    raise MissingTableError(
        f"Build one of these tables first: {', '.join(candidates)}."
    )


class CandidateTables:
    """Resolves a table name by trying its ``candidates`` in order. Unmapped names are used as is."""

    def __init__(self, tables: Tables, candidates: Mapping[str, Sequence[str]] | None):
        self.spark = tables.spark
        self._tables = tables
        self._candidates = candidates or {}

    def exists(self, name: str) -> bool:
        return any(map(self._tables.exists, self._candidates.get(name, [name])))

    def read(self, name: str) -> DataFrame:
        return read_first_existing(self._tables, self._candidates.get(name, [name]))


def register_temp_views(tables: Tables, names: Iterable[str]) -> None:
    """Register each table as a temporary view with the same name."""
    run_concurrently(
        tables.spark,
        lambda name: tables.read(name).createOrReplaceTempView(name),
        names,
    )
