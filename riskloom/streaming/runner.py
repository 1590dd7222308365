"""Helpers for starting streaming queries that checkpoint to their output workspace."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.workspace import Workspace


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query with the given trigger `interval`, such as "5 minutes".

    Without an interval, the query processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = workspace.path("checkpoints", name)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def foreach_batch_writer(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None], mode: str = "append"
) -> DataStreamWriter:
    """Build a `foreachBatch` writer. The last micro-batch may be replayed after a restart."""
    return df.writeStream.outputMode(mode).foreachBatch(write_batch)


def batch_tag(batch_id: int) -> str:
    """Return the tag that makes a micro-batch's writes idempotent on replay."""
    return f"batch{batch_id}"
