"""The training table, deduplicated by loan so that a loan sampled twice is trained on once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, lit

from riskloom.operators.joins import union_all
from riskloom.schema import DELIVERY_TYPES, conform_to_schema
from riskloom.sources.tables import KeyedTable


class TrainingTable(KeyedTable):
    """All loan columns, plus the `batch_date` and `arrived_at` of each loan's latest delivery.

    Versions are ordered by batch date, then by arrival time. Both are null in the initial rows, so
    any delivery supersedes them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, keys=["id"], version=list(DELIVERY_TYPES))

    def start_from(self, train: DataFrame) -> None:
        """Store the initial training set, unless the table exists."""
        if not self.stored.exists():
            null_cols = {
                name: lit(None).cast(dtype) for name, dtype in DELIVERY_TYPES.items()
            }
            self.merge(train.withColumns(null_cols))

    def merge_deliveries(self, batches: DataFrame, tag: str | None = None) -> None:
        """Upsert delivered rows with a non-null loss, replacing matched rows in full."""
        delivered = conform_to_schema(batches, self.stored.read(), "the batch")
        self.merge(delivered.filter(col("loss").isNotNull()), tag)

    def _contenders(self, base: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        """Filter out base rows whose batch date is older than that of every delta row.

        File statistics let Spark skip those rows instead of decoding hundreds of columns again.
        """
        oldest = _oldest_batch_date(union_all(deltas)) if deltas else None
        return (
            base.filter(col("batch_date") >= lit(oldest).cast("date"))
            if oldest
            else base
        )


def _oldest_batch_date(df: DataFrame) -> str | None:
    """Return the earliest batch date, or None if `df` is empty or has a null date.

    The date is returned as a string because Python's date range is narrower than Spark's.
    """
    oldest = df.select("batch_date").orderBy(asc_nulls_first("batch_date")).limit(1)
    row = oldest.select(col("batch_date").cast("string")).first()
    return row[0] if row else None
