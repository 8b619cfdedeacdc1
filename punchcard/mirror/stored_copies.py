"""Erase members from stored loads, archives, releases and replicas.

Only files that contain an erased row are modified. Each is rewritten without those rows, and tasks
then overwrite the original with the new content. No stored file or folder is deleted or renamed, so
readers that locate a copy by path, partition or version are unaffected.

Preserving row order requires a sort. To bound the sort size per task, a large part file keeps its
first million rows, and each further million is written to a new part file next to it.
"""

import posixpath
import re
import shutil
import uuid
from collections import Counter
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, regexp_replace, xxhash64

from punchcard.mirror.erasure import get_deleted_members
from punchcard.operators.relational import semi_join, union_all
from punchcard.sources import storage
from punchcard.sources.keyed_table import KeyedTable
from punchcard.sources.literals import literal_table
from punchcard.sources.schemas import BIGINT, columns
from punchcard.sources.storage import child
from punchcard.sources.tables import Source, open_tables

# Spark's file listing skips this folder, so the erasure log is not mistaken for a stored copy.
ERASURE_LOG_DIR = "_erasure"

_ROWS_PER_PIECE = 1_000_000
_PART_FILE_PATTERN = r"(/[^/]*=[^/]*)*/part-[^/]*$"
_TABLE_SUFFIX_PATTERN = re.compile(r"(\.parquet|/\d{10}-[a-z]+)$")
_REPORT_SCHEMA = """copy_name string, table_name string,
    rows_before bigint, rows_removed bigint, rows_after bigint"""


def erase_stored_copies(
    spark: SparkSession, source: Source, location: str
) -> DataFrame:
    """Remove members deleted in the change feed from every Parquet table under ``location``.

    Rows are matched on ``member_id``, or on the members' ``transaction_id`` values in tables that
    have only that key. Superseded versions of a table are cleaned and included in its counts.
    Source tables are not modified. No other job should access the copies while this one runs.

    Erased ids are logged under ``_erasure`` before any file changes, and row counts after each run.
    An interrupted run is completed by the next one. The job fails if any erased row remains.
    """
    tables = open_tables(spark, source)
    root = storage.qualify_path(spark, str(location))
    log_dir = child(root, ERASURE_LOG_DIR)
    staging_dir = child(root, ERASURE_LOG_DIR, "rewrites")
    for name in storage.list_complete_tables(spark, staging_dir):
        _copy_over(spark, child(staging_dir, name))
    copy_paths = [
        path
        for path in _list_parquet_tables(spark, root)
        if not tables.lies_in(posixpath.dirname(path))
    ]
    # Staging files left by an interrupted run may contain members who have since been deleted.
    paths = copy_paths + _list_parquet_tables(spark, staging_dir)
    dfs_by_path = dict(
        zip(paths, storage.run_concurrently(spark, spark.read.parquet, paths))
    )

    deleted_members = storage.stage(get_deleted_members(tables["mirror_changes"]))
    _id_table(spark, child(log_dir, "erased_members"), "member_id").insert_new(
        deleted_members
    )
    erased_transactions = _id_table(
        spark, child(log_dir, "erased_transactions"), "member_id", "transaction_id"
    )
    transaction_dfs = [
        df
        for df in dfs_by_path.values()
        if {*erased_transactions.key, "total"} <= set(df.columns)
    ]
    transaction_keys = union_all(
        df.select(*erased_transactions.key)
        for df in [erased_transactions.read(), *transaction_dfs]
    )
    erased_transactions.insert_new(
        semi_join(transaction_keys, deleted_members, "member_id").dropna().distinct()
    )
    transaction_ids = semi_join(
        erased_transactions.read(), deleted_members, "member_id"
    ).select("transaction_id")
    erased_ids = {
        "member_id": deleted_members,
        "transaction_id": storage.stage(transaction_ids.distinct()),
    }

    rows_before, rows_after = Counter(), Counter()
    row_counts = storage.run_concurrently(
        spark,
        lambda path: _erase_from_table(
            dfs_by_path[path], path, erased_ids, staging_dir
        ),
        paths,
    )
    for path, counts in zip(copy_paths, row_counts):
        name = posixpath.split(_TABLE_SUFFIX_PATTERN.sub("", path[len(root) + 1 :]))
        rows_before[name], rows_after[name] = (
            rows_before[name] + counts[0],
            rows_after[name] + counts[1],
        )
    report = [
        (
            *name,
            rows_before[name],
            rows_before[name] - rows_after[name],
            rows_after[name],
        )
        for name in rows_before
    ]
    reports_dir = child(log_dir, "cleaned_copies")
    run_partition = f"run={len(storage.list_complete_tables(spark, reports_dir)) + 1}"
    return storage.save(
        literal_table(spark, report, _REPORT_SCHEMA).coalesce(1),
        child(reports_dir, run_partition),
    )


def _list_parquet_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of all Parquet tables, whether single files or folders of part files."""
    if not storage.exists(spark, folder):
        return []
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    files = reader.load(folder, "binaryFile")
    tables = files.select(regexp_replace("path", _PART_FILE_PATTERN, "")).distinct()
    return sorted(path for path, in tables.collect())


def _id_table(spark: SparkSession, folder: str, *names: str) -> KeyedTable:
    return KeyedTable(
        spark, folder, columns(**dict.fromkeys(names, BIGINT)), list(names)
    )


def _erase_from_table(
    df: DataFrame, path: str, erased_ids: dict[str, DataFrame], staging_dir: str
) -> tuple[int, int]:
    """Delete rows matching ``erased_ids`` from a table; return its row counts before and after."""
    spark = df.sparkSession
    join_key = next((name for name in erased_ids if name in df.columns), None)
    if join_key is None:
        return (df.count(),) * 2

    def scan_table(table_df: DataFrame) -> tuple[int, dict[str, int]]:
        file_keys = table_df.select(join_key, col("_metadata.file_path").alias("file"))
        # File paths are much wider than ids, so carry only the path hash through the join.
        hashed_df = file_keys.select(join_key, xxhash64("file").alias("mark"))
        affected_hashes = (
            semi_join(hashed_df, erased_ids[join_key], join_key)
            .select("mark")
            .distinct()
        )
        file_row_counts = file_keys.groupBy("file").agg(count("*").alias("rows"))
        file_stats = file_row_counts.join(
            affected_hashes, xxhash64("file") == col("mark"), "left"
        ).collect()
        affected_counts = {
            row.file: row.rows for row in file_stats if row.mark is not None
        }
        return sum(row.rows for row in file_stats), affected_counts

    rows_before, affected_files = scan_table(df)
    if not affected_files:
        return rows_before, rows_before
    folder = child(staging_dir, uuid.uuid4().hex)
    retention = storage.RetentionPolicy(spark, keep=0)
    retention.wrote(folder)
    _rewrite_files_without_ids(erased_ids[join_key], path, affected_files, folder)
    _copy_over(spark, folder)
    retention.clear(())
    rows_after, still_affected_files = scan_table(spark.read.parquet(path))
    if still_affected_files:
        raise RuntimeError(f"erased members remain in {path}")
    return rows_before, rows_after


def _rewrite_files_without_ids(
    ids: DataFrame, path: str, file_row_counts: dict[str, int], folder: str
) -> None:
    """Rewrite files into ``folder`` without rows matching ``ids``, with a manifest of destinations.

    ``file_row_counts`` maps each file to its row count. Single-file tables are never split.
    """
    splits, target_paths = [], []
    for file, row_count in file_row_counts.items():
        rows_per_piece = (
            _ROWS_PER_PIECE if re.search(_PART_FILE_PATTERN, file) else row_count
        )
        splits.append((file, len(target_paths), rows_per_piece))
        stem = f"{file.removesuffix('.parquet')}.{posixpath.basename(folder)[:8]}"
        target_paths += [
            file,
            *(
                f"{stem}-{offset:012d}.parquet"
                for offset in range(rows_per_piece, row_count, rows_per_piece)
            ),
        ]

    spark = ids.sparkSession
    input_paths = [unquote(file) for file in file_row_counts]
    # Partition columns are encoded in the paths and must not be written into the data files.
    physical_df = spark.read.parquet(
        *input_paths, mergeSchema=True, recursiveFileLookup=True
    )
    base_path = path if storage.is_folder(spark, path) else posixpath.dirname(path)
    df = spark.read.options(basePath=base_path, mergeSchema=True).parquet(*input_paths)
    metadata_cols = {
        "_file": col("_metadata.file_path"),
        "_row": col("_metadata.row_index"),
    }
    splits_df = literal_table(spark, splits, "_file string, _first int, _step bigint")
    retained_df = (
        df.withColumns(metadata_cols)
        .join(broadcast(splits_df), "_file", "left")
        .withColumn("_piece", expr("int(_first + _row div _step)"))
        .join(ids, ids.columns, "left_anti")
        .repartitionById(len(target_paths), "_piece")
        .sortWithinPartitions("_piece", "_row")
        .select("_piece", *(f"`{name}`" for name in physical_df.columns))
    )
    retained_df.write.option("maxRecordsPerFile", 0).parquet(
        child(folder, "kept"), partitionBy="_piece"
    )
    (empty_file,) = storage.save(
        physical_df.limit(0), child(folder, "empty")
    ).inputFiles()

    replacements = dict.fromkeys(file_row_counts, empty_file)
    for file in (
        spark.read.schema(retained_df.schema)
        .parquet(child(folder, "kept"))
        .inputFiles()
    ):
        replacements[
            target_paths[int(re.fullmatch(r".*/_piece=(\d+)/.*", file)[1])]
        ] = file
    manifest = literal_table(
        spark, zip(replacements.values(), replacements), "new string, old string"
    )
    storage.save(manifest, child(folder, "moves"))
    storage.mark_complete(spark, folder)


def _copy_over(spark: SparkSession, folder: str) -> None:
    """Overwrite files with their rewritten versions. A retry repairs any partially written file."""

    def copy_files(batches):
        for batch in batches:
            for uris in zip(batch["new"].to_pylist(), batch["old"].to_pylist()):
                resolved = (
                    fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                    for uri in uris
                )
                (filesystem, new_path), (_, old_path) = resolved
                # Hadoop stores a local file's checksums in a .crc sidecar file.
                checksum_paths = [
                    re.sub("([^/]+)$", r".\1.crc", file)
                    for file in (new_path, old_path)
                ]
                for src, dst in ((new_path, old_path), checksum_paths):
                    required_paths = [src] if src == new_path else [src, dst]
                    if all(
                        info.is_file
                        for info in filesystem.get_file_info(required_paths)
                    ):
                        with filesystem.open_input_stream(src) as reader:
                            with filesystem.open_output_stream(dst) as writer:
                                shutil.copyfileobj(reader, writer)
            yield batch

    if not storage.exists(spark, child(folder, "copied")):
        manifest = spark.read.parquet(child(folder, "moves"))
        partitioned_df = manifest.repartition(spark.sparkContext.defaultParallelism)
        partitioned_df.mapInArrow(copy_files, manifest.schema).count()
        storage.write_text(spark, child(folder, "copied"), "")
