"""I/O helpers for the cluster's shared storage, on any Hadoop-compatible file system."""

import os
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, lower, xxhash64

Item = TypeVar("Item")
Result = TypeVar("Result")

# A job's output folder, or None for a new one under the shared folder.
Target = str | os.PathLike | None

# Formats that preserve all types and values. CSV, for example, conflates empty strings and nulls.
LOSSLESS_FORMATS = ("parquet", "orc", "delta", "iceberg")

_SUCCESS_MARKER = "_SUCCESS"
_CONCURRENT_JOBS = 8


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([folder.rstrip("/"), *names])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. On a cluster that would be a different
    folder on each machine, so the setting is required there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="punchcard-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: Target, job_name: str) -> str:
    """Return ``target`` as a path, or a unique path under the shared folder if it is None."""
    if target is not None:
        return os.fspath(target)
    return child(
        get_shared_folder(spark), "punchcard", f"{job_name}-{uuid.uuid4().hex}"
    )


def require_lossless_format(file_format: str) -> None:
    """Raise ``ValueError`` unless the format round-trips data exactly."""
    if file_format.lower() not in LOSSLESS_FORMATS:
        raise ValueError(
            f"{file_format} may change values; use one of {', '.join(LOSSLESS_FORMATS)}"
        )


def save(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a table, overwriting any existing data and schema, and read it back.

    ``sort_by`` orders the rows within each file.
    """
    require_lossless_format(file_format)
    if partition_by:
        # Without rebalancing, every task would write a small file into every partition.
        rows = rows.hint("rebalance", *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    (
        rows.write.mode("overwrite")
        .options(**options or {})
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .save(path, file_format)
    )
    return rows.sparkSession.read.load(path, file_format, rows.schema)


def save_result(rows: DataFrame, target: Target, name: str) -> DataFrame:
    """Write a job's result as the table ``name`` in its output folder, and read it back."""
    return save(
        rows, child(resolve_output_folder(rows.sparkSession, target, name), name)
    )


def save_tables(folder: str, /, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subfolder named after it, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    saved = run_concurrently(
        spark, lambda name: save(tables[name], child(folder, name)), tables
    )
    return dict(zip(tables, saved))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and return the staged copy.

    Unlike a cache, the copy survives executor loss and truncates the lineage. Its size is known, so
    Spark can choose a broadcast join before shuffling the other side. It is deleted when the
    application exits.
    """
    path = resolve_output_folder(rows.sparkSession, None, "staged")
    staged_df = save(rows, path)
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return staged_df


class RetentionPolicy:
    """Deletes superseded folders written by the current run.

    The latest ``keep`` are retained for readers that started before they were superseded. Folders
    that this run did not write are never deleted.
    """

    def __init__(self, spark: SparkSession, keep: int):
        self.spark = spark
        self.keep = keep
        self._written: list[str] = []

    def wrote(self, path: str) -> None:
        """Record a folder written by this run."""
        if path not in self._written:
            self._written.append(path)

    def clear(self, active_paths: Collection[str]) -> None:
        """Delete this run's folders that are not in ``active_paths``, except the last ``keep``."""
        superseded = [path for path in self._written if path not in active_paths]
        for path in superseded[: max(len(superseded) - self.keep, 0)]:
            fs, hadoop_path = _get_fs_and_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder, in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a short hash of the path, size and modification time of all files under ``paths``."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.select(lower(F.hex(coalesce(digest, lit(0))))).first()[0]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same anywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_location(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, path_a) == qualify_path(spark, path_b)


def list_complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the tables in ``folder`` that have a success marker."""
    fs, pattern = _get_fs_and_path(spark, child(folder, "*", _SUCCESS_MARKER))
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a success marker so :func:`list_complete_tables` lists ``folder`` under its parent."""
    write_text(spark, child(folder, _SUCCESS_MARKER), "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def change_extension(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Rename newly written part files so that their extension matches their actual format."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for path in (status.getPath() for status in fs.listStatus(hadoop_path)):
        if path.getName().endswith(old_ext):
            _, new_path = _get_fs_and_path(
                spark, path.toString().removesuffix(old_ext) + new_ext
            )
            if not fs.rename(path, new_path):
                raise OSError(f"could not rename {path.toString()}")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
