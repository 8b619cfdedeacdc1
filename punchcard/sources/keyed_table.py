"""Upserts into plain Parquet, which has no MERGE and cannot overwrite what a job is reading."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, pmod, split_part, struct
from pyspark.sql.types import IntegerType, IntegralType, StructField, StructType

from punchcard.functions.arithmetic import or_zero, integer_divide
from punchcard.operators.joins import is_broadcastable
from punchcard.operators.relational import union_all
from punchcard.sources import storage
from punchcard.sources.key_pages import (
    PAGE_ROWS,
    build_key_filter,
    lookup_write_options,
)
from punchcard.sources.literals import literal_table

# Part kinds: a single upsert, all upserts since the base snapshot, or a base snapshot. The names
# sort in this order, so each kind supersedes the earlier kinds at the same version.
_UPSERT = "upsert"
_ALL_UPSERTS = "upserts"
_WHOLE = "whole"

# The base snapshot is rewritten once the upserts reach this fraction of its size.
_COMPACTION_RATIO = 0.2

# ID ranges are assigned to partitions round-robin, so sparse IDs cannot exceed this many.
_MAX_RANGE_PARTITIONS = 4096

# Lookup keys are pushed down unless there are too many for a query plan, or so many relative to the
# table size that most pages match. Tables too small to allow more than a few keys skip pushdown.
_KEYS_PER_SCAN = 2000
_FEWEST_KEYS, _MOST_KEYS = 100, 100_000
_BYTES_PER_KEY = 96 * PAGE_ROWS


class RangePartitioning(NamedTuple):
    """Partitioning by ranges of ``size`` consecutive integers, or seconds for a timestamp."""

    column: str
    size: int

    def folder(self) -> Column:
        """Return an expression for each row's partition ID."""
        range_index = integer_divide(col(self.column).cast("bigint"), lit(self.size))
        return pmod(or_zero(range_index), lit(_MAX_RANGE_PARTITIONS)).cast("int")


class KeyedTable:
    """A merge-on-read table with a unique key, stored as a base snapshot plus later upserts.

    Each write creates a new versioned folder (a part) that is visible only once complete, so a
    failed write leaves the table unchanged. An upsert writes only its own rows. To keep reads
    cheap, every ``max_upserts`` upserts are compacted into one part, or into a new snapshot once
    they are large. With ``ranges`` on a key column, the snapshot is partitioned and all files are
    sorted by that column. A lookup then reads only the pages containing its keys, however sparse.

    Concurrent writers are not supported. The writer deletes its own superseded parts except for the
    latest ``keep``, so a running stream uses a bounded number of folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: list[str],
        max_upserts: int = 24,
        *,
        ranges: RangePartitioning | None = None,
        keep: int = 25,
    ):
        if ranges and ranges.column not in key:
            raise ValueError(
                f"the ranged column {ranges.column} is not part of the key"
            )
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self.max_upserts = max_upserts
        self.ranges = ranges
        self._retention = storage.RetentionPolicy(spark, keep)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return _latest_version(self._live_parts())

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._current(self._live_parts(), [lit(True)])

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching ``keys_df`` on the range column if set, else on the key."""
        if not self.ranges:
            return (
                self.read()
                .join(keys_df, self.key, "left_semi")
                .select(*self.schema.names)
            )
        parts = self._live_parts()
        df = self._current(parts, self._covering(keys_df, parts[0]) if parts else [])
        # A batch may contain many duplicates of a hot key.
        keys = keys_df.select(self.ranges.column)
        keys = keys if is_broadcastable(keys) else keys.distinct()
        return df.join(keys, self.ranges.column, "left_semi").select(*self.schema.names)

    def last_upserted(self) -> DataFrame:
        """Return the rows passed to the latest :meth:`upsert`."""
        version = self.version()
        part = _part_name(version, _UPSERT if version > 1 else _WHOLE)
        return self._scan([part]).select(*self.schema.names)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        parts = self._live_parts()
        version = _latest_version(parts) + 1
        self._write_part(df, version, _UPSERT if parts else _WHOLE)
        if len(parts) >= self.max_upserts:
            self._fold_upserts(version)

    def upsert_changed(self, df: DataFrame) -> None:
        """Like :meth:`upsert`, but write only new or changed rows."""
        existing_df = self.read().select(struct(*self.schema.names).alias("_stored"))
        unchanged = [
            col(name).eqNullSafe(col("_stored")[name]) for name in self.schema.names
        ]
        self.upsert(df.join(existing_df, unchanged, "left_anti"))

    def insert_new(self, df: DataFrame) -> None:
        """Insert only the rows whose keys are not already in the table."""
        self.upsert(df.join(self.read().select(*self.key), self.key, "left_anti"))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        self._write_part(df, self.version() + 1, _WHOLE)

    def superseded(self) -> list[str]:
        """List folders that new reads no longer use. The owner must delete those of past runs."""
        names = storage.list_complete_tables(self.spark, self.folder)
        unused = set(names) - set(_active_parts(names))
        return [storage.child(self.folder, name) for name in sorted(unused)]

    def _live_parts(self) -> list[str]:
        return _active_parts(storage.list_complete_tables(self.spark, self.folder))

    def _fold_upserts(self, version: int) -> None:
        parts = self._live_parts()
        sizes = [
            storage.size_in_bytes(self.spark, storage.child(self.folder, p))
            for p in parts
        ]
        if sum(sizes[1:]) >= _COMPACTION_RATIO * sizes[0]:
            self._write_part(self.read(), version, _WHOLE)
        else:
            latest_df = self._newest_rows(self._scan(parts[1:]), parts[1:])
            self._write_part(latest_df, version, _ALL_UPSERTS)

    def _write_part(self, df: DataFrame, version: int, kind: str) -> None:
        path = storage.child(self.folder, _part_name(version, kind))
        df, layout = df.select(*self.schema.names), {}
        if self.ranges:
            layout = {
                "sort_by": [self.ranges.column],
                "options": lookup_write_options(self.ranges.column),
            }
        if self.ranges and kind == _WHOLE:
            df = df.withColumn("_range", self.ranges.folder())
            layout["partition_by"] = ["_range"]
        storage.save(df, path, **layout)
        self._retention.wrote(path)
        if kind != _UPSERT:
            self._retention.clear(
                [storage.child(self.folder, p) for p in self._live_parts()]
            )

    def _covering(self, keys_df: DataFrame, base_part: str) -> list[Column]:
        """Build one predicate per scan, such that each requested row matches exactly one."""
        column = self.ranges.column
        partition_id = self.ranges.folder()
        base_bytes = storage.size_in_bytes(
            self.spark, storage.child(self.folder, base_part)
        )
        limit = min(base_bytes // _BYTES_PER_KEY, _MOST_KEYS)
        if limit >= _FEWEST_KEYS and isinstance(
            self.schema[column].dataType, IntegralType
        ):
            key_rows = sorted(
                keys_df.select(column, partition_id).dropna().distinct().take(limit + 1)
            )
            if len(key_rows) <= limit:
                starts = range(0, len(key_rows), _KEYS_PER_SCAN)
                batches = (
                    zip(*key_rows[start : start + _KEYS_PER_SCAN]) for start in starts
                )
                return [
                    _partition_filter(partition_ids)
                    & build_key_filter(self.spark, column, keys)
                    for keys, partition_ids in batches
                ]
        if len(self._scan([base_part]).inputFiles()) <= 1:
            return [lit(True)]
        return [
            _partition_filter(
                [value for value, in keys_df.select(partition_id).distinct().collect()]
            )
        ]

    def _current(self, parts: list[str], predicates: list[Column]) -> DataFrame:
        if not parts or not predicates:
            return literal_table(self.spark, [], self.schema)
        df = union_all(map(self._scan(parts[:1]).where, predicates))
        if upsert_parts := parts[1:]:
            upserts_df = union_all(map(self._scan(upsert_parts).where, predicates))
            upserted_keys = upserts_df.select(struct(*self.key).alias("_newer"))
            join_condition = [
                col(name).eqNullSafe(col("_newer")[name]) for name in self.key
            ]
            df = df.join(upserted_keys, join_condition, "left_anti")
            df = df.unionByName(self._newest_rows(upserts_df, upsert_parts))
        return df.select(*self.schema.names)

    def _scan(self, parts: list[str]) -> DataFrame:
        """Read the given parts, including ``_range`` and the parent folder name as ``_part``."""
        paths = [storage.child(self.folder, name) for name in parts]
        part = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
        read_schema = StructType([*self.schema, StructField("_range", IntegerType())])
        return (
            self.spark.read.schema(read_schema)
            .parquet(*paths)
            .withColumn("_part", part)
        )

    def _newest_rows(self, df: DataFrame, upsert_parts: list[str]) -> DataFrame:
        if len(upsert_parts) == 1:
            return df
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_part"))
        )
        return df.withColumn("_age", row_number).where(col("_age") == 1).drop("_age")


def _partition_filter(partition_ids: Sequence[int]) -> Column:
    """Match rows in the given range partitions, plus upsert rows, which are unpartitioned."""
    return col("_range").isin(set(partition_ids)) | isnull("_range")


def _part_name(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"


def _active_parts(names: list[str]) -> list[str]:
    """Return the latest base snapshot and the upserts to apply to it, given sorted part names."""
    parts = []
    for name in names:
        num_retained = {_WHOLE: 0, _ALL_UPSERTS: 1, _UPSERT: len(parts)}[
            name.partition("-")[2]
        ]
        parts = [*parts[:num_retained], name]
    return parts


def _latest_version(names: list[str]) -> int:
    return int(names[-1].partition("-")[0]) if names else 0
