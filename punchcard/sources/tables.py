"""Loyalty programme table sources: a folder, a catalog, a JDBC database or supplied DataFrames."""

import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from punchcard.operators.conform import SchemaError
from punchcard.session import enable_skew_join_optimization
from punchcard.sources import storage
from punchcard.sources.literals import literal_table
from punchcard.sources.schemas import (
    BIGINT,
    SCHEMAS,
    SNAPSHOT_TABLES,
    foreign_keys,
    primary_key,
    upstream_tables,
)

# Filter predicates by table name, as Column expressions or SQL strings.
Filters = Mapping[str, Column | str]

# Modification time of each table path when it last passed the required-columns check.
_verified: dict[str, int] = {}


class MissingTableError(LookupError):
    """Raised when a requested table does not exist in the source."""


class Tables(ABC):
    """Base class for table sources. ``tables[name]`` returns a table with its declared schema."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def __contains__(self, name: str) -> bool:
        """Return whether the table exists in the source."""

    @abstractmethod
    def _read_stored(self, name: str) -> DataFrame:
        """Read a table with its source schema."""

    def _read_declared(self, name: str) -> DataFrame:
        raw_df = self._read_stored(name)
        if raw_df.schema.simpleString() == SCHEMAS[name].simpleString():
            return raw_df
        _require_columns(raw_df, name)
        return raw_df.withColumns(
            {f.name: col(f.name).cast(f.dataType) for f in SCHEMAS[name]}
        )

    def _require(self, name: str) -> None:
        if name not in self:
            raise MissingTableError(f"table {name} is missing")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._require(name)
            self._opened[name] = self._read_declared(name)
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Return a table with its source schema, whether or not it has a declared schema."""
        self._require(name)
        return self._read_stored(name)

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame of the rows appended to a table."""
        raise TypeError(f"{type(self).__name__} cannot stream {name}")

    def lies_in(self, folder: str) -> bool:
        """Return whether this source reads from the given folder."""
        return False

    def edition(self, names: Sequence[str]) -> str:
        """Return a fingerprint that changes with the tables, or a random id if unavailable."""
        return uuid.uuid4().hex[:16]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a source with the named tables overridden by the given DataFrames."""
        return FrameTables(self.spark, overrides, fallback=self)

    def missing_as_empty(self) -> "Tables":
        """Return a source that reads missing snapshot tables as empty DataFrames."""
        missing = [name for name in SNAPSHOT_TABLES if name not in self]
        return self.replacing(
            **{n: literal_table(self.spark, [], SCHEMAS[n]) for n in missing}
        )

    def sliced(self, where: Filters) -> "Tables":
        """Return a filtered source, cascading each filter to child tables through foreign keys.

        ``tables.sliced({"stores": "region = 'West'"})`` keeps that region's stores, their
        transactions and those transactions' line items. Any report can be run on the result.
        """
        return _FilteredTables(self, where)


# Job input: the path to a folder of Parquet tables, or a Tables instance.
Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Enable skew join optimization and resolve a job's ``source`` to a ``Tables`` instance."""
    enable_skew_join_optimization(spark)
    return source if isinstance(source, Tables) else FolderTables(spark, source)


class FolderTables(Tables):
    """Tables stored as ``<folder>/<name>.<format>``, each a file or a folder of files.

    ``files_per_batch`` limits how many new files a stream reads per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
    ):
        super().__init__(spark)
        self.folder = os.fspath(folder)
        self.file_format = file_format
        self.files_per_batch = files_per_batch

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return storage.child(self.folder, f"{name}.{self.file_format}")

    def __contains__(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    def lies_in(self, folder: str) -> bool:
        return storage.is_same_location(self.spark, self.folder, folder)

    def _read_stored(self, name: str) -> DataFrame:
        try:
            return self.spark.read.load(self.path(name), self.file_format)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or name not in SCHEMAS:
                raise
            # An empty partitioned table has no data files to infer a schema from.
            return literal_table(self.spark, [], SCHEMAS[name])

    def _read_declared(self, name: str) -> DataFrame:
        path = self.path(name)
        # Validate first: with an explicit schema, Spark silently reads missing columns as null.
        if _verified.get(path) != (
            mtime := storage.get_modification_time(self.spark, path)
        ):
            _require_columns(self._read_stored(name), name)
            _verified[path] = mtime
        return self.spark.read.load(path, self.file_format, SCHEMAS[name])

    def edition(self, names: Sequence[str]) -> str:
        for name in names:
            self._require(name)
        return storage.fingerprint_files(
            self.spark, [self.path(name) for name in names]
        )

    def stream(self, name: str) -> DataFrame:
        reader = self.spark.readStream.format(self.file_format).schema(
            self[name].schema
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if storage.is_folder(self.spark, self.path(name)):
            return reader.load(self.path(name))
        # The file stream source accepts a folder or a glob, but not the path of a single file.
        return reader.load(storage.child(self.folder, f"{{{name}.{self.file_format}}}"))


def require_distinct_target(source: Tables, folder: str) -> None:
    """Raise ``ValueError`` if the output folder is the one the source reads from."""
    if source.lies_in(folder):
        raise ValueError(f"writing to {folder} would overwrite the tables being read")


def write_tables(
    source: Tables,
    folder: str,
    frames: Mapping[str, DataFrame],
    file_format: str = "parquet",
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> FolderTables:
    """Write tables derived from a source into a folder that other jobs can use as their source."""
    require_distinct_target(source, folder)
    output = FolderTables(source.spark, folder, file_format)
    partition_cols = partition_by or {}

    def write_table(name: str) -> None:
        storage.save(
            frames[name], output.path(name), file_format, partition_cols.get(name, ())
        )

    storage.run_concurrently(source.spark, write_table, frames)
    return output


class CatalogTables(Tables):
    """Tables of one database in the session catalog, in any storage format."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _read_stored(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def stream(self, name: str) -> DataFrame:
        self._require(name)
        return self.spark.readStream.table(f"{self.database}.{name}")


class JdbcTables(Tables):
    """Tables read over JDBC, range-partitioned by primary key into ``connections`` partitions.

    ``table_names`` maps each logical table name to its name in the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table_names: Mapping[str, str],
        properties: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark)
        self.url = url
        self.table_names = table_names
        self.properties = {"fetchsize": "10000", **(properties or {})}
        self.connections = connections

    def __contains__(self, name: str) -> bool:
        return name in self.table_names

    def _read_stored(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            self.table_names[name],
            properties=self.properties,
            **self._key_ranges(name),
        )

    def _key_ranges(self, name: str) -> dict:
        if name not in SCHEMAS or SCHEMAS[name][0].dataType != BIGINT:
            return {}
        key = primary_key(name)
        query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {self.table_names[name]}) span"
        low, high = self.spark.read.jdbc(
            self.url, query, properties=self.properties
        ).first()
        if low is None:
            return {}
        return dict(
            column=key, lowerBound=low, upperBound=high, numPartitions=self.connections
        )


class FrameTables(Tables):
    """Tables backed by batch or streaming DataFrames. Other tables are read from ``fallback``."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        fallback: Tables | None = None,
    ):
        super().__init__(spark)
        self.frames = frames
        self.fallback = fallback

    def __contains__(self, name: str) -> bool:
        return name in self.frames or (
            self.fallback is not None and name in self.fallback
        )

    def lies_in(self, folder: str) -> bool:
        return self.fallback is not None and self.fallback.lies_in(folder)

    def _read_stored(self, name: str) -> DataFrame:
        return (
            self.frames[name] if name in self.frames else self.fallback.as_stored(name)
        )

    def _read_declared(self, name: str) -> DataFrame:
        return (
            super()._read_declared(name) if name in self.frames else self.fallback[name]
        )

    def stream(self, name: str) -> DataFrame:
        self._require(name)
        if name not in self.frames:
            return self.fallback.stream(name)
        return self[name] if self.frames[name].isStreaming else super().stream(name)


class _FilteredTables(Tables):
    def __init__(self, source: Tables, where: Filters):
        super().__init__(source.spark)
        if unknown := where.keys() - SCHEMAS.keys():
            raise ValueError(f"cannot filter unknown tables: {sorted(unknown)}")
        self.whole = source
        self.where = where

    def __contains__(self, name: str) -> bool:
        return name in self.whole

    def lies_in(self, folder: str) -> bool:
        return self.whole.lies_in(folder)

    def _read_stored(self, name: str) -> DataFrame:
        return self._slice(name, self.whole.as_stored(name))

    def _read_declared(self, name: str) -> DataFrame:
        return self._slice(name, self.whole[name])

    def _slice(self, name: str, df: DataFrame) -> DataFrame:
        filtered_df = df.where(self.where[name]) if name in self.where else df
        for fk in foreign_keys(name):
            if upstream_tables(fk.parent) & self.where.keys():
                parent_keys = self[fk.parent].select(
                    col(primary_key(fk.parent)).alias(fk.column)
                )
                filtered_df = filtered_df.join(parent_keys, fk.column, "left_semi")
        return filtered_df.select(*df.columns)


def _require_columns(df: DataFrame, name: str) -> None:
    present = {column.lower() for column in df.columns}
    if missing := [column for column in SCHEMAS[name].names if column not in present]:
        raise SchemaError(f"{name} lacks column {', '.join(missing)}")
