"""Helpers for running NumPy kernels over a DataFrame's Arrow batches with low memory use."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 6 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default suits narrow rows. Text batches reach that limit, and their buffers are
    allocated off-heap in both the executor and its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def map_batches(
    df: DataFrame, kernel: Kernel, passthrough_cols: Sequence[str], added_ddl: str
) -> DataFrame:
    """Apply a kernel that yields `passthrough_cols` from `df`, then the columns in `added_ddl`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        # Python workers are reused and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    fields = [
        *(df.schema[name] for name in passthrough_cols),
        *StructType.fromDDL(added_ddl),
    ]
    return df.mapInArrow(run, StructType(fields))
