"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from punchcard.sources.storage import child
from punchcard.sources.tables import Tables

_POLL_SECONDS = 5


def run_streams(
    folder: str, every: str | None, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run streaming queries concurrently until all available data is processed.

    With ``every``, the queries instead trigger at that interval until one terminates. Each query
    checkpoints to ``<folder>/checkpoints/<name>``. If one fails, the others are stopped and its
    error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint = child(folder, "checkpoints", name)
            queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint)
            )
        should_stop = any if every else all
        while not should_stop(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            continue
    finally:
        for query in queries:
            query.stop()


def build_change_feed_writer(
    tables: Tables, merge: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a stream writer that calls ``merge`` on each micro-batch of the change feed."""
    return tables.stream("mirror_changes").writeStream.foreachBatch(
        lambda batch_df, _: merge(batch_df)
    )
