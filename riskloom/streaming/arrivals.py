"""Streaming arrival metrics for each daily batch."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import utc_date
from riskloom.functions.outcomes import default_label
from riskloom.schema import DELIVERY_TYPES, require_columns
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import foreach_batch_writer, start

_NAME = "live_arrivals"


def _deduplicate_arrivals(loans: DataFrame) -> DataFrame:
    """Return the distinct (`batch_date`, `id`) pairs over the lifetime of the stream.

    Streaming deduplication has no partial aggregation before its shuffle. Deduplicating each Arrow
    batch first keeps a frequently redelivered loan from skewing one task.
    """
    keys = loans.select("batch_date", "id")

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return keys.mapInArrow(deduplicate_batches, keys.schema).dropDuplicates()


def start_arrival_report_stream(
    workspace: Workspace, loans: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `arrival_report`. Cost scales with the micro-batch size."""
    require_columns(loans, ["id", *DELIVERY_TYPES, "loss"], "the loan stream")
    arrivals = loans.select("batch_date", "arrived_at", default_label().alias("label"))
    report = (
        arrivals.unionByName(_deduplicate_arrivals(loans), allowMissingColumns=True)
        .groupBy("batch_date")
        .agg(
            count("arrived_at").alias("n_rows"),
            count("id").alias("n_loans"),
            count_if(utc_date("arrived_at") > col("batch_date")).alias("n_late"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            avg("label").alias("default_rate"),
        )
    )
    table = workspace.table(_NAME)
    writer = foreach_batch_writer(
        report, lambda batch_df, _: table.replace(batch_df), "complete"
    )
    return start(writer, workspace, _NAME, interval)


def arrival_report(workspace: Workspace) -> DataFrame:
    """Read the arrival metrics for each `batch_date`.

    These are the row, distinct loan and late row counts, first and last arrival, and default rate.
    """
    return workspace.table(_NAME).read()
