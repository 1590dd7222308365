"""Streaming ingestion of CSV deliveries whose lines may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.deliveries import (
    LINE_COLUMNS,
    parse_accepted_loans,
    file_headers,
    count_rows_per_file,
    validate_lines,
    rejected_lines,
)
from riskloom.runtime import run_concurrently, materialize
from riskloom.schema import require_columns
from riskloom.sources.csv_files import add_line_numbers
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import batch_tag, foreach_batch_writer, start

_NAME = "live_deliveries"


class DeliveryIngestor:
    """Ingest a stream of CSV lines into a typed loan table and a quarantine table.

    Lines that arrive before their header are buffered in a separate table and validated once the
    header arrives. The buffer is overwritten only when a missing header arrives. A whole file is
    never held in a single task or in the state store.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._headers, self._waiting, self._loans, self._rejected = (
            workspace.table(_NAME, name)
            for name in ("headers", "waiting", "loans", "quarantine")
        )

    def load(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of numbered lines, or of whole files from `to_raw_lines`."""
        is_numbered = "block" not in lines.columns
        require_columns(lines, LINE_COLUMNS if is_numbered else (), "the line stream")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = (
                batch_df if is_numbered else materialize(add_line_numbers(batch_df))
            )
            self._absorb(batch_df.select(*LINE_COLUMNS), batch_tag(batch_id))

        return start(
            foreach_batch_writer(lines, process_batch), self._workspace, _NAME, interval
        )

    def loans(self) -> DataFrame:
        """Read the accepted lines: `file_name`, `line_no` and all loan columns."""
        return self._loans.read()

    def quarantine(self) -> DataFrame:
        """Read the rejected lines, including buffered lines with the reason `no_header`."""
        return self._rejected.read().unionByName(self._waiting.read())

    def tally(self) -> DataFrame:
        """Count accepted lines, rejected lines and defaults per file."""
        return count_rows_per_file(
            self.loans(), self.quarantine(), self._headers.read()
        )

    def _absorb(self, lines: DataFrame, tag: str) -> None:
        self._headers.append(file_headers(lines), tag)
        buffered = self._waiting.read(before=tag, default=lines.limit(0))
        ready_files = (
            buffered.select("file_name")
            .distinct()
            .join(file_headers(lines), "file_name")
        )
        if ready_files.isEmpty():
            pending, write_buffer = lines, self._waiting.append
        else:
            pending = lines.unionByName(buffered.select(*LINE_COLUMNS))
            write_buffer = self._waiting.replace
        headers = self._headers.read().join(
            pending.select("file_name").distinct(), "file_name"
        )
        validated = validate_lines(pending, headers, self._workspace.loan_types)
        accepted = parse_accepted_loans(validated, self._workspace.loan_types)

        def write_rejects() -> None:
            rejected = materialize(rejected_lines(validated))
            self._rejected.append(rejected.filter(col("reason") != "no_header"), tag)
            write_buffer(rejected.filter(col("reason") == "no_header"), tag)

        run_concurrently(
            lines.sparkSession, lambda: self._loans.append(accepted, tag), write_rejects
        )
        for table in (self._headers, self._waiting, self._loans, self._rejected):
            table.compact()
