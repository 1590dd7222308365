"""Read inputs by path or table name, with automatic format detection."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.errors import JobError, MissingInputError
from riskloom.operators.deliveries import LINE_COLUMNS
from riskloom.runtime import materialize_columnar
from riskloom.schema import LOAN_TYPES, require_columns
from riskloom.sources import files
from riskloom.sources.csv_files import (
    to_raw_lines,
    read_lines,
    read_loan_csv,
    strict_csv_options,
)
from riskloom.sources.tables import VersionedTable, open_table


def _detect_format(spark: SparkSession, source: str) -> str:
    if not files.exists(spark, source):
        if all(map(str.isidentifier, source.split("."))) and spark.catalog.tableExists(
            source
        ):
            return "catalog"
        raise MissingInputError(f"there is no file, folder or table named {source}")
    if file_format := _columnar_format(source):
        return file_format
    if VersionedTable(spark, source).exists():
        return "stored"
    return _columnar_format(files.find_data_file(spark, source) or "") or "csv"


def _columnar_format(path: str) -> str | None:
    extension = path.rstrip("/").rpartition(".")[2]
    return extension if extension in ("parquet", "orc") else None


def read_input(
    spark: SparkSession,
    source: str,
    required_columns: Iterable[str] = (),
    materialize_csv: bool = False,
    csv_types: Mapping[str, str] | None = LOAN_TYPES,
) -> DataFrame:
    """Read a catalog table, Parquet, ORC, a table stored by this package, or CSV with a header.

    Raises `SchemaError` if a required column is missing. Set `materialize_csv` in multi-pass jobs
    to parse CSV only once, into shared storage. `csv_types` is passed to `read_loan_csv`.
    """
    readers = {
        "catalog": spark.table,
        "parquet": spark.read.parquet,
        "orc": spark.read.orc,
        "stored": lambda folder: open_table(spark, folder).read(),
        "csv": lambda path: read_loan_csv(spark, path, csv_types),
    }
    source_format = _detect_format(spark, source)
    df = readers[source_format](source)
    require_columns(df, required_columns, source)
    return (
        materialize_columnar(df) if materialize_csv and source_format == "csv" else df
    )


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read delivery lines from a table of lines or a directory of raw CSV files."""
    if _detect_format(spark, source) == "csv":
        return materialize_columnar(read_lines(spark, source))
    return read_input(spark, source, LINE_COLUMNS)


def read_stream(
    spark: SparkSession,
    source: str,
    files_per_trigger: int | None = None,
    csv_types: Mapping[str, str] = LOAN_TYPES,
) -> DataFrame:
    """Stream Parquet, ORC or CSV data from a landing directory or a single file.

    The schema is derived from the existing files, so at least one must be present.
    """
    file_format = _detect_format(spark, source)
    if file_format in ("catalog", "stored"):
        raise JobError(
            f"{source} is a table; a stream needs a folder in which files land"
        )
    schema = read_input(spark, source, csv_types=csv_types).schema
    options = strict_csv_options() if file_format == "csv" else {}
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    return _load_file_stream(spark, reader, source, files_per_trigger)


def read_delivery_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream deliveries from tables of numbered lines, or whole CSV files via `to_raw_lines`."""
    if _detect_format(spark, source) != "csv":
        return read_stream(spark, source, files_per_trigger)
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    return to_raw_lines(
        spark, source, _load_file_stream(spark, reader, source, files_per_trigger)
    )


def _load_file_stream(
    spark: SparkSession,
    reader: DataStreamReader,
    source: str,
    files_per_trigger: int | None,
) -> DataFrame:
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if files.is_file(spark, source):
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        parent_dir, _, file_name = files.qualify_path(spark, source).rpartition("/")
        source = f"{parent_dir}/{{{file_name}}}"
    return reader.load(source)
