"""Read and write loans as CSV with a header, the system's external exchange format."""

import csv
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.operators.ordering import RANGE_COLUMN, with_row_index
from riskloom.schema import (
    DELIVERY_TYPES,
    LOAN_TYPES,
    REPORT_TYPES,
    SCORE_TYPES,
    columns_of_type,
    ddl,
    quoted,
)
from riskloom.sources import files

_DIALECT = {
    "header": "true",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}

# Special float values as pandas and Arrow write them. Java's NaN and Infinity are always accepted.
_PYTHON_FLOAT_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# Sidecar file recording the schema of the CSV output and whether any value spans lines.
# multiLine mode is used only when needed, because it prevents splitting a file across tasks.
_LAYOUT_FILE = "_layout.json"

# A null marker that never occurs lets Spark distinguish null (empty field) from empty string ("").
_UNUSED_NULL_MARKER = chr(0xFFFE)


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write CSV files and a layout sidecar for a lossless round trip through `read_written_csv`."""
    concatenated_strings = concat_ws("", *map(quoted, columns_of_type(df, ["string"])))
    observation = Observation()
    observed_df = df.observe(
        observation, bool_or(concatenated_strings.rlike("[\r\n]")).alias("multiline")
    )
    writer = observed_df.write.mode(mode).options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )
    writer.csv(folder)
    layout = {
        "schema": df.schema.jsonValue(),
        "multiline": bool(observation.get["multiline"]),
    }
    files.write_text(df.sparkSession, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout))


def replace_csv_partitions(
    df: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").options(
        **_DIALECT, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(*partition_by).csv(folder)


def strict_csv_options(null_marker: str = "NA") -> dict[str, str]:
    """Return reader options that fail fast on a header mismatch or malformed value."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": null_marker,
    }
    return _DIALECT | _PYTHON_FLOAT_OPTIONS | strict_options


def read_written_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_csv`, preserving its schema and exact string values."""
    layout = json.loads(files.read_text(spark, f"{folder}/{_LAYOUT_FILE}"))
    reader = spark.read.options(**strict_csv_options(_UNUSED_NULL_MARKER))
    if layout["multiline"]:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(folder, StructType.fromJson(layout["schema"]))


def read_loan_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = LOAN_TYPES
) -> DataFrame:
    """Read loans from a CSV file or directory, treating NA and empty fields as null.

    `types` is applied by column name, which avoids a schema inference pass and keeps one bad
    value from changing a type. Unknown columns are read as strings. Pass None for `types` to
    infer the schema. A header mismatch or malformed value fails the job; `plans.ingest` handles
    such deliveries.
    """
    if files.exists(spark, f"{path}/{_LAYOUT_FILE}"):
        return read_written_csv(spark, path)
    sample_file = files.find_data_file(spark, path)
    if sample_file is None:
        raise MissingInputError(f"there is no CSV file at {path}")
    reader = spark.read.options(**strict_csv_options())
    if types is None:
        return reader.csv(path, inferSchema=True)
    header = next(csv.reader([spark.read.text(sample_file).first()["value"]]))
    known_types = {**DELIVERY_TYPES, **SCORE_TYPES, **REPORT_TYPES, **types}
    return reader.csv(
        path, ddl({name: known_types.get(name, "string") for name in header})
    )


def to_raw_lines(spark: SparkSession, folder: str, text_df: DataFrame) -> DataFrame:
    """Convert batch or streaming text from `folder` to `file_name`, `block` and `line_text`.

    `file_name` is relative to `folder`, and `block` is the start offset of the file split.
    """
    root = files.qualify_path(spark, folder)
    if files.is_file(spark, folder):
        root = root.rpartition("/")[0]
    root_depth = len([part for part in root.split("/") if part])
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return text_df.select(
        regexp_replace(file_path, f"^(?:[^/]+/+){{{root_depth}}}", "").alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def add_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Number the lines of each file, returning `file_name`, `line_no` and `line_text`.

    Expects unshuffled `to_raw_lines` output for whole files. File splits are numbered in parallel.
    """
    ordered_df = raw_df.withColumns(
        {RANGE_COLUMN: col("block"), "read_as": monotonically_increasing_id()}
    )
    numbered_df = with_row_index(ordered_df, ["file_name"], ["read_as"])
    return numbered_df.select(
        "file_name", (col("row_index") + 1).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under `folder` as `file_name`, `line_no` and `line_text`."""
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    return add_line_numbers(to_raw_lines(spark, folder, text_df))
