"""The append-only log of each run's metrics and parameters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, struct, when

from riskloom.runtime import create_local_dataframe
from riskloom.sources.schedule import Run
from riskloom.sources.tables import KeyedTable

# Log keys. Downstream dashboards depend on these exact strings.
BATCH_AUC = "test_sample ROC_AUC"
OLD_AUC = "val_old_model ROC_AUC"
NEW_AUC = "val_new_model ROC_AUC"
ALPHA = "alpha"
P_VALUE = "pvalue"
BEST_AUC = "ROC_AUC_best"
MODEL_CHANGED = "best_model_changed flag"
ALERT = "alert"

METRICS = (BATCH_AUC, OLD_AUC, NEW_AUC)

_ENTRY_SCHEMA = "run_id bigint, run_date date, log_key string, log_value double"


class RunLog:
    """A log of `run_id`, `run_date`, `kind`, `log_key` and `log_value` entries, a few per run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, folder, ["run_id", "log_key"], ["write_no"])

    def read(self) -> DataFrame:
        """Return the latest entry for each run and key."""
        entries_df = self.table.winners(self.table.stored.read())
        return entries_df.select("run_id", "run_date", "kind", "log_key", "log_value")

    def append(self, entries_df: DataFrame, revise: bool = False) -> None:
        """Atomically append entries, deriving `kind` from the log key.

        Keys already logged for a run are skipped, so reruns are idempotent. With `revise`, a
        changed value is appended and supersedes the previous one.
        """
        entries_df = entries_df.select(
            "run_id", "run_date", "log_key", col("log_value").cast("double")
        )
        if self.table.stored.exists():
            dedup_key = struct("run_id", "log_key", *(["log_value"] if revise else []))
            existing_df = self.read() if revise else self.table.stored.read()
            existing_keys_df = existing_df.select(dedup_key.alias("known"))
            entries_df = entries_df.join(
                existing_keys_df, dedup_key == col("known"), "left_anti"
            )
        annotated_df = entries_df.withColumns(
            {
                "kind": when(col("log_key").isin(*METRICS), "metric").otherwise(
                    "param"
                ),
                "logged_at": current_timestamp(),
                "write_no": lit(self.table.stored.next_number()),
            }
        )
        self.table.merge(annotated_df.hint("rebalance"))

    def record(
        self,
        values_by_run: Mapping[Run, Mapping[str, float | None]],
        revise: bool = False,
    ) -> None:
        """Log in-memory values, keyed by run and log key, through `append`."""
        rows = [
            (run.run_id, run.run_date, *item)
            for run in values_by_run
            for item in values_by_run[run].items()
        ]
        self.append(create_local_dataframe(self.spark, rows, _ENTRY_SCHEMA), revise)
