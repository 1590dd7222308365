"""Run schedule, run ids and AUC thresholds."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.numbers import parse_number
from riskloom.operators.monitoring import run_auc_thresholds
from riskloom.sources import files

SCHEDULE_TYPES = {"run_id": "bigint", "run_date": "date", "border_text": "string"}


@dataclass(frozen=True)
class Run:
    """A single job run. `border` is its minimum AUC threshold, or None if missing or unparseable.

    Jobs on the same day share a run id. `job` keeps one from being mistaken for another's restart.
    """

    run_id: int
    run_date: date
    border: float | None = None
    job: str = "cycle"

    @property
    def tag(self) -> str:
        """The commit tag for this run's writes."""
        return f"{self.run_date}_{self.run_id}_{self.job}"

    @property
    def id_column(self) -> Column:
        """The run id as a literal `run_id` column."""
        return lit(self.run_id).cast("bigint").alias("run_id")


def parse_tag_date(tag: str) -> date:
    """Parse the run date from a commit tag."""
    return date.fromisoformat(tag.partition("_")[0])


class RunCalendar:
    """A lookup of runs by date.

    Scheduled dates take their run id and AUC threshold from the schedule. One row per date is
    expected; among duplicates, the highest run id is used. Unscheduled dates get a YYYYMMDD
    run id and the default threshold.
    """

    def __init__(
        self, schedule: DataFrame | None, default_threshold: float | None = None
    ) -> None:
        rows = [] if schedule is None else run_auc_thresholds(schedule).collect()
        rows.sort(key=lambda row: row.run_id)
        self._scheduled = {row.run_date: Run(*row) for row in rows}
        self._standing_border = default_threshold

    def run_on(self, run_date: date) -> Run:
        """Return the run for the given date."""
        return self._scheduled.get(run_date) or Run(
            int(f"{run_date:%Y%m%d}"), run_date, self._standing_border
        )

    def latest(self) -> Run:
        """Return the latest scheduled run, or today's run if the schedule is empty."""
        return self.run_on(max(self._scheduled, default=date.today()))


def read_threshold_file(spark: SparkSession, path: str) -> float | None:
    """Read a threshold from a hand-edited file; return None if missing or not a single number."""
    if not files.exists(spark, path):
        return None
    row = (
        spark.read.text(path, wholetext=True).selectExpr(parse_number("value")).first()
    )
    return row[0] if row else None
