"""The ingestion job: load delivered CSV files into a typed table and a quarantine table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom.operators.deliveries import (
    parse_accepted_loans,
    count_rows_per_file,
    infer_schema,
    validate_lines,
    rejected_lines,
)
from riskloom.operators.joins import lookup_join
from riskloom.runtime import run_concurrently
from riskloom.sources.inputs import read_deliveries
from riskloom.sources.tables import VersionedTable
from riskloom.sources.workspace import Workspace

_FOLDER = "deliveries"


class LoadedFiles:
    """The ingested data, exposing only the latest load of each file.

    A load appends to the loans and quarantine tables, then commits by recording its files in a
    manifest. Its rows are not visible until then, so reloading a file replaces its rows in both
    tables atomically, even if the new load has no rows for a table.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._types = workspace.loan_types
        self._loans, self._quarantine, self._files = (
            workspace.table(_FOLDER, name) for name in ("loans", "quarantine", "files")
        )

    def load(self, lines: DataFrame) -> None:
        """Load the lines of complete files, superseding earlier loads of the same file names."""
        tag = uuid.uuid4().hex
        load_no = lit(self._files.next_number())

        def append(table: VersionedTable, df: DataFrame) -> None:
            table.append(df.withColumn("load_no", load_no), tag)

        validated = validate_lines(lines, types=self._types)
        run_concurrently(
            lines.sparkSession,
            lambda: append(self._loans, parse_accepted_loans(validated, self._types)),
            lambda: append(self._quarantine, rejected_lines(validated)),
        )
        append(self._files, lines.select("file_name").distinct())

    def loans(self) -> DataFrame:
        """Return the accepted lines with `file_name`, `line_no` and all loan columns."""
        return self._current(self._loans)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return self._current(self._quarantine)

    def tally(self) -> DataFrame:
        """Count accepted lines, rejected lines and defaults per file."""
        return count_rows_per_file(self.loans(), self.quarantine(), self._files.read())

    def _current(self, table: VersionedTable) -> DataFrame:
        manifest = self._files.read()
        committed_tags = {part.tag for part in self._files.content().parts}
        df = table.read_tagged(committed_tags)
        if len(committed_tags) > 1:
            load_ranges = manifest.groupBy("file_name").agg(
                F.min("load_no").alias("first_load"),
                F.max("load_no").alias("latest_load"),
            )
            reloaded_files = load_ranges.filter("first_load < latest_load").drop(
                "first_load"
            )
            df = lookup_join(df, reloaded_files, ["file_name"])
            df = df.filter("latest_load IS NULL OR load_no = latest_load")
        return df.drop("load_no", "latest_load")


def load_files(workspace: Workspace, source: str) -> LoadedFiles:
    """Load a folder of CSV files, or a table of their lines."""
    loaded = LoadedFiles(workspace)
    loaded.load(read_deliveries(workspace.spark, source))
    return loaded


def infer_types(spark: SparkSession, source: str) -> dict[str, str]:
    """Infer the type of every column in the delivered files, for use as `loan_types`.

    Integers wider than 64 bits are declared as doubles, which is how a model reads them.
    """
    inferred = infer_schema(read_deliveries(spark, source)).select(
        "column_name", "inferred_type"
    )
    return dict(
        sorted(inferred.replace("decimal", "double", "inferred_type").collect())
    )
