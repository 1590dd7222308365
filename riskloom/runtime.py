"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import JobError
from riskloom.sources.files import passing_folder

CONCURRENT_JOBS = 8

_MAX_PARQUET_COLUMNS = 100
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM never JIT-compiles a method above this bytecode size, however hot it is.
_MAX_JIT_METHOD_BYTES = 8000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One daily cycle overflows the default codegen cache, and the next cycle reuses its classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording each expression's call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep one state row per loan, so the state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "riskloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master comes from `spark-submit` unless set in `conf`."""
    options = {**SESSION_DEFAULTS, **(conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    if _is_untuned_local(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, parallelism(spark))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _is_untuned_local(spark: SparkSession) -> bool:
    return _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise JobError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def jit_sized_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for stages too large to JIT-compile.

    By default, Spark fuses such stages and the JVM interprets them. An explicit limit is preserved.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is not None:
        yield
        return
    spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _MAX_JIT_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_HUGE_METHOD_LIMIT_KEY)


def columnar_format(rows: DataFrame) -> str:
    """Choose Parquet, or ORC for wide tables, where its column-wise encoding is a third the cost."""
    return "orc" if len(rows.columns) > _MAX_PARQUET_COLUMNS else "parquet"


def _write_and_reload(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    file_format = columnar_format(rows)
    rows.write.partitionBy(*partition_by).save(folder, file_format)
    return rows.sparkSession.read.load(folder, file_format, rows.schema)


def materialize_columnar(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize `rows` as columnar files so downstream reads can prune columns and partitions."""
    return _write_and_reload(
        rows, scratch_folder(rows.sparkSession, "columns"), partition_by
    )


@contextmanager
def scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield a columnar copy of `rows`, like `materialize_columnar`, and delete it on exit."""
    spark = rows.sparkSession
    with passing_folder(spark, shared_folder(spark), "columns") as temp_dir:
        yield _write_and_reload(rows, f"{temp_dir}/rows", partition_by)


def parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions.

    A local session with no explicit shuffle partition setting gets one partition per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_untuned_local(spark):
        return num_cores
    return max(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), num_cores)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, which avoids a Python task on each later use."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `submit(func, *args)`, which schedules calls on a thread pool in submission order.

    On exit, cancel pending calls and wait for running ones to finish.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)

    def submit(func: Callable[..., Any], *args: Any) -> Future:
        return pool.submit(inheritable_thread_target(spark)(func), *args)

    try:
        yield submit
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that small stages do not leave cores idle."""
    with background(spark) as submit:
        futures = [submit(step) for step in steps]
        return [future.result() for future in futures]
