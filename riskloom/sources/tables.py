"""Versioned tables that stay readable when a job fails partway through a write.

Each write goes to a new subfolder and becomes visible once a numbered file in `_commits` lists it.
No data is moved or deleted, so this is as safe on an object store as on HDFS, and a job may read a
table while overwriting it. The commit log is never listed, so writes do not slow down as it grows.
Each table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.operators.joins import first_per_key, broadcast_if_small, union_all
from riskloom.runtime import columnar_format
from riskloom.sources import files
from riskloom.sources.csv_files import read_written_csv, write_csv

PARTS_PER_COMPACTION = 32

_KEY_FILE = "_key.json"
# A keyed table's base part is rewritten once the deltas reach this fraction of its row count.
_REWRITE_RATIO = 0.25


class Part(NamedTuple):
    """A data subfolder, the tag of the write that added it, and its compaction level (`folds`)."""

    subfolder: str
    file_format: str
    tag: str | None = None
    folds: int = 0


class Content(NamedTuple):
    """The parts and schema of a committed snapshot or an uncommitted write."""

    parts: list[Part]
    schema: StructType

    def partition(self, column: str, value: object) -> "Content":
        """Select a single partition and drop the partition column from the schema."""
        return Content(
            [
                part._replace(subfolder=f"{part.subfolder}/{column}={value}")
                for part in self.parts
            ],
            StructType([field for field in self.schema if field.name != column]),
        )


class Commit(NamedTuple):
    """A completed write, numbered from 1, and the resulting table snapshot."""

    number: int
    tag: str | None
    content: Content


class VersionedTable:
    """A table consisting of the parts listed in its latest commit.

    A write may carry a `tag` identifying its run. Writing again with the same tag is a no-op, and
    reading `before` a tag returns the snapshot preceding that write. Together these make retries
    idempotent, so a restarted run does not duplicate data.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._commits_seen = 0

    def replace(
        self, df: DataFrame, tag: str | None = None, as_csv: bool = False
    ) -> None:
        """Overwrite the table with `df`."""
        if not self.tagged(tag):
            self.commit(self.write(df, as_csv), tag, full=True)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df`, which must match the table's schema."""
        if not self.tagged(tag):
            self.commit(self.write(df), tag)

    def write(
        self, df: DataFrame, as_csv: bool = False, partition_by: Sequence[str] = ()
    ) -> Content:
        """Stage `df` to be committed later, either at once or one partition at a time."""
        file_format = "csv" if as_csv else columnar_format(df)
        part = Part(
            f"{self.next_number():08d}-{uuid.uuid4().hex[:8]}.{file_format}",
            file_format,
        )
        if as_csv:
            write_csv(df, self._path(part))
        else:
            df.write.partitionBy(*partition_by).save(self._path(part), file_format)
        return Content([part], df.schema)

    def commit(
        self, staged: Content, tag: str | None = None, full: bool = False
    ) -> None:
        """Commit staged data as an append, or as an overwrite if `full` is set."""
        if self.tagged(tag):
            return
        for part in staged.parts:
            # Spark does not create a folder for an empty partition.
            files.make_folder(self.spark, self._path(part))
        number = self.next_number()
        existing_parts = (
            [] if full or number == 1 else self.numbered(number - 1).content.parts
        )
        parts = [*existing_parts, *(part._replace(tag=tag) for part in staged.parts)]
        if tag:
            # This marker is valid only once the commit it points to exists with the same tag.
            files.make_folder(self.spark, f"{self.folder}/_tags/{tag}/{number}")
        entry = {"tag": tag, "parts": parts, "schema": staged.schema.jsonValue()}
        files.write_text(self.spark, self._commit_file(number), json.dumps(entry))

    def compact(
        self,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
        parts_per_compaction: int = PARTS_PER_COMPACTION,
    ) -> bool:
        """Merge the latest parts if enough share a compaction level, and return whether it did.

        Calling this after each append keeps the part count low, and rewrites a row only once each
        time the table grows by a factor of `parts_per_compaction`. The first part is left as is.
        """
        parts, schema = self.content()
        head = parts[:-parts_per_compaction]
        tail = parts[-parts_per_compaction:]
        if not head or tail[0].folds != tail[-1].folds:
            return False
        (merged,) = self.write(combine(self.rows_of(Content(tail, schema)))).parts
        self.commit(
            Content([*head, merged._replace(folds=tail[0].folds + 1)], schema),
            full=True,
        )
        self.compact(combine, parts_per_compaction)
        return True

    def read(
        self, before: str | None = None, default: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, or return `default` if nothing has been committed."""
        if default is not None and not self.latest(before):
            return default
        return self.rows_of(self.content(before))

    def read_tagged(self, tags: Collection[str]) -> DataFrame:
        """Read the rows written with any of `tags`. Only valid for tables never compacted."""
        parts, schema = self.content()
        return self.rows_of(
            Content([part for part in parts if part.tag in tags], schema)
        )

    def rows_of(self, content: Content) -> DataFrame:
        """Read the parts listed in `content` into one DataFrame."""
        by_format = defaultdict(list)
        for part in content.parts:
            by_format[part.file_format].append(self._path(part))
        csv_dfs = [
            read_written_csv(self.spark, path) for path in by_format.pop("csv", [])
        ]
        columnar_dfs = [
            self.spark.read.load(paths, fmt, content.schema)
            for fmt, paths in by_format.items()
        ]
        return union_all([*csv_dfs, *columnar_dfs])

    def content(self, before: str | None = None) -> Content:
        """Return the current snapshot, or the one preceding the commit tagged `before`."""
        commit = self.latest(before)
        if commit is None:
            raise MissingInputError(f"nothing has been stored at {self.folder}")
        return commit.content

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_commit(1)

    def numbered(self, number: int) -> Commit:
        """Load the commit with the given number."""
        entry = json.loads(files.read_text(self.spark, self._commit_file(number)))
        parts = [Part(*part) for part in entry["parts"]]
        return Commit(
            number, entry["tag"], Content(parts, StructType.fromJson(entry["schema"]))
        )

    def latest(self, before: str | None = None) -> Commit | None:
        """Return the latest commit, or the one preceding the commit tagged `before`."""
        tagged_commit = self.tagged(before)
        number = (tagged_commit.number if tagged_commit else self.next_number()) - 1
        return self.numbered(number) if number else None

    def tagged(self, tag: str | None) -> Commit | None:
        """Return the commit with the given tag, if any."""
        markers = (
            files.list_folder(self.spark, f"{self.folder}/_tags/{tag}") if tag else []
        )
        commits = map(self.numbered, filter(self._has_commit, map(int, markers)))
        return next((commit for commit in commits if commit.tag == tag), None)

    def next_number(self) -> int:
        """Find the next commit number by exponential search, as commit numbers are contiguous."""
        stride = 1
        while self._has_commit(self._commits_seen + stride):
            self._commits_seen, stride = self._commits_seen + stride, 2 * stride
        candidates = range(self._commits_seen + 1, self._commits_seen + stride)
        self._commits_seen += bisect_left(
            candidates, True, key=lambda n: not self._has_commit(n)
        )
        return self._commits_seen + 1

    def superseded(self) -> list[str]:
        """List subfolders not in the current snapshot, for a retention job between runs."""
        used = {part.subfolder.partition("/")[0] for part in self.content().parts}
        names = files.list_folder(self.spark, self.folder)
        return [
            f"{self.folder}/{name}"
            for name in names
            if name[0].isdigit() and name not in used
        ]

    def _has_commit(self, number: int) -> bool:
        return files.exists(self.spark, self._commit_file(number))

    def _commit_file(self, number: int) -> str:
        return f"{self.folder}/_commits/{number:08d}.json"

    def _path(self, part: Part) -> str:
        return f"{self.folder}/{part.subfolder}"


class KeyedTable:
    """A merge-on-read table with the latest row per key, ordered by `version` with nulls lowest.

    The first part is the base and has unique keys. A merge only appends a delta, so its cost scales
    with the change rather than the table, and merges are idempotent and order-independent. Reads
    deduplicate only the changed keys. Deltas are compacted as they accumulate, and eventually
    merged into the base.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        version: Sequence[str],
        compact_after: int = PARTS_PER_COMPACTION,
    ) -> None:
        self.stored = VersionedTable(spark, folder)
        self.keys = keys
        self.version = version
        self.compact_after = compact_after

    def merge(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert `df`, inserting new keys and replacing rows that have an older version."""
        spark = self.stored.spark
        key_file = f"{self.stored.folder}/{_KEY_FILE}"
        if not files.exists(spark, key_file):
            key_spec = {"keys": self.keys, "version": self.version}
            files.write_text(spark, key_file, json.dumps(key_spec))
        self.stored.append(df if self.stored.exists() else self._first_bulk(df), tag)
        if self.stored.compact(self.winners, self.compact_after):
            base, delta = self._bulk_and_changes()
            if delta.count() >= _REWRITE_RATIO * base.count():
                self.stored.replace(self.read())

    def read(
        self, derive: Callable[[DataFrame], dict[str, Column]] | None = None
    ) -> DataFrame:
        """Read the latest row for each key.

        The base is shuffled only if there are too many changed keys to broadcast. `derive` returns
        extra columns to compute before deduplication, so that a summary of many columns can be
        shuffled instead of the columns themselves.
        """
        dfs = self._bulk_and_changes()
        base, *deltas = (df.withColumns(derive(df)) if derive else df for df in dfs)
        if not deltas:
            return base
        changed_keys = broadcast_if_small(self._keys_of(deltas[0]).distinct())
        return self._settled(base, changed_keys, deltas)

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest version."""
        return first_per_key(df, self.keys, [desc(name) for name in self.version])

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(struct(*self.keys).alias("changed_key"))

    def _first_bulk(self, df: DataFrame) -> DataFrame:
        """Deduplicate the initial load. Rows may be wide, so only duplicates are sorted."""
        counts = self._keys_of(df).groupBy("changed_key").count()
        duplicate_keys = broadcast_if_small(counts.filter("count > 1").drop("count"))
        return df if duplicate_keys.isEmpty() else self._settled(df, duplicate_keys, [])

    def _settled(
        self, base: DataFrame, keys: DataFrame, deltas: Sequence[DataFrame]
    ) -> DataFrame:
        """Return the base with each of `keys` resolved to its latest row in the base or deltas."""
        join_condition = struct(*self.keys) == col("changed_key")
        unchanged = base.join(keys, join_condition, "anti")
        candidates = self._contenders(base, deltas).join(keys, join_condition, "semi")
        return unchanged.unionByName(self.winners(union_all([candidates, *deltas])))

    def _contenders(self, base: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        """Return the base rows that could take precedence over a delta row with the same key."""
        return base

    def _bulk_and_changes(self) -> list[DataFrame]:
        parts, schema = self.stored.content()
        return [
            self.stored.rows_of(Content(group, schema))
            for group in (parts[:1], parts[1:])
            if group
        ]


def open_table(spark: SparkSession, folder: str) -> VersionedTable | KeyedTable:
    """Open `folder` as a `KeyedTable` if it has a key file, otherwise as a `VersionedTable`."""
    key_file = f"{folder}/{_KEY_FILE}"
    if files.exists(spark, key_file):
        return KeyedTable(spark, folder, **json.loads(files.read_text(spark, key_file)))
    return VersionedTable(spark, folder)
