"""File utilities for any Hadoop file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riskloom.errors import JobError, MissingInputError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it is not a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def passing_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a temporary directory in `parent`, deleted on exit. No others are ever deleted."""
    temp_dir = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return any non-empty file at or under `path` that is not hidden from Spark, or None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    file_statuses = fs.listFiles(hadoop_path, True)
    while file_statuses.hasNext():
        status = file_statuses.next()
        file_path = status.getPath().toString()
        is_hidden = any(
            part.startswith(("_", ".")) for part in file_path[len(root) :].split("/")
        )
        if status.getLen() and not is_hidden:
            return file_path
    return None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise MissingInputError(f"there is no file named {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    parent_dir, _, file_name = path.rpartition("/")
    _, temp_path = _resolve_hadoop_path(
        spark, f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise JobError(f"cannot create {path}; is another job writing there?")


def validate_output_path(
    spark: SparkSession, source_path: str, output_path: str
) -> None:
    """Raise `JobError` if overwriting `output_path` would delete the input at `source_path`."""
    if f"{qualify_path(spark, source_path)}/".startswith(
        f"{qualify_path(spark, output_path)}/"
    ):
        raise JobError(
            f"cannot replace {output_path} while reading {source_path}; choose another base"
        )
