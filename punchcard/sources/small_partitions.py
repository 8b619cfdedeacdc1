"""Tables partitioned by a high-cardinality ID, where most partitions have few rows.

Spark's per-file overhead (a writer, a commit, a listing task and a reader) far exceeds the cost of
the rows in a small file. On a mounted file system, tasks therefore write and read the files
directly with Arrow. The result is a standard partitioned Parquet table.
"""

import os
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from punchcard.sources import storage

_ROWS_PER_BATCH = 10_000


def save_partitioned_by_id(df: DataFrame, path: str, key: str) -> DataFrame:
    """Overwrite a table partitioned by a non-null bigint column, and read it back."""
    spark = df.sparkSession
    scheme, _, root = storage.qualify_path(spark, path).partition(":")
    if scheme != "file":
        return storage.save(df, path, partition_by=[key])
    data_schema = df.drop(key).schema
    file_schema = to_arrow_schema(data_schema)

    def split_by_key(batches):
        for batch in batches:
            ids = pc.run_end_encode(batch[key])
            data = batch.drop_columns(key).cast(file_schema)
            ends = ids.run_ends.to_pylist()
            for key_value, start, end in zip(ids.values.to_pylist(), [0, *ends], ends):
                yield key_value, data[start:end]

    def write_files(batches):
        task = TaskContext.get()
        for key_value, chunks in groupby(split_by_key(batches), itemgetter(0)):
            folder = f"{root}/{key}={key_value}"
            file_path = f"{folder}/part-{task.partitionId():05d}.parquet"
            # Readers ignore the hidden temp file, and a retried task overwrites its own output.
            temp_path = f"{folder}/.attempt-{task.taskAttemptId()}"
            os.makedirs(folder, exist_ok=True)
            with pa.OSFile(temp_path, "wb") as sink, pq.ParquetWriter(
                sink, file_schema
            ) as writer:
                for _, chunk in chunks:
                    writer.write_batch(chunk)
            os.replace(temp_path, file_path)
            yield pa.record_batch({"id": [key_value], "file": [file_path]})

    def read_files(batches):
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with pa.OSFile(entry["file"]) as file:
                for chunk in pq.ParquetFile(file).iter_batches(
                    _ROWS_PER_BATCH, use_threads=False
                ):
                    yield chunk.append_column(key, pa.repeat(entry["id"], len(chunk)))

    # Truncate the table first, and write the success marker only after all files are written.
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    empty_writer = df.limit(0).write.options(
        partitionOverwriteMode="static", **no_marker_options
    )
    empty_writer.parquet(path, "overwrite", partitionBy=key)
    sorted_df = df.hint("rebalance", key).sortWithinPartitions(key)
    manifest = storage.stage(
        sorted_df.mapInArrow(write_files, "id bigint, file string")
    )
    storage.mark_complete(spark, path)
    repartitioned_manifest = manifest.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_manifest.mapInArrow(
        read_files, StructType([*data_schema, df.schema[key]])
    )
