"""A synthetic loan dataset with four features, for fast end-to-end job tests.

Default risk depends strongly on f1 and weakly on f2. The base model uses only f2, so a retrained
model outperforms it.
"""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from riskloom.settings import BoostingSettings, Settings
from riskloom.sources.workspace import Workspace

DAYS = [date(2030, 5, 1) + timedelta(days) for days in range(3)]
RUN_IDS = [11, 12, 13]
N_TRAIN, N_HOLDOUT, N_PER_DAY = 900, 800, 300

FAST_SETTINGS = Settings(
    features=("f1", "f2"),
    batch_fraction=0.5,
    boosting=BoostingSettings(iterations=8, patience=5, most_iterations=24),
)


def loans(n_rows: int, first_id: int) -> pa.Table:
    """Generate loans with non-contiguous IDs, some null and NaN features, and a few null losses."""
    rng = np.random.default_rng(first_id)
    strong_feature = rng.normal(size=n_rows).round(2)
    weak_feature = rng.integers(0, 4, n_rows)
    defaulted = rng.random(n_rows) < 1 / (
        1 + np.exp(2 - 2.5 * strong_feature - 0.6 * weak_feature)
    )

    def sample_missing_mask() -> np.ndarray:
        return rng.random(n_rows) < 0.03

    return pa.table(
        {
            "id": first_id + 2 * np.arange(n_rows),
            "f1": pa.array(
                np.where(sample_missing_mask(), np.nan, strong_feature),
                mask=sample_missing_mask(),
            ),
            "f2": pa.array(weak_feature, pa.int32(), mask=sample_missing_mask()),
            "f3": np.ones(n_rows),
            "f50": pa.array(
                rng.choice(["NA", "", " 7 ", "a,b", "3e2"], n_rows),
                mask=sample_missing_mask(),
            ),
            "loss": pa.array(
                defaulted * rng.integers(1, 100, n_rows),
                pa.int32(),
                mask=sample_missing_mask(),
            ),
        }
    )


def make_deliveries() -> pa.Table:
    """Generate one batch per day in `DAYS`, arriving at noon UTC."""
    return pa.concat_tables(
        loans(N_PER_DAY, 10_000 * batch_number)
        .append_column("batch_date", pa.repeat(day, N_PER_DAY))
        .append_column(
            "arrived_at", pa.repeat(f"{day}T12:00Z", N_PER_DAY).cast(_timestamp_type())
        )
        for batch_number, day in enumerate(DAYS, start=1)
    )


def _timestamp_type() -> pa.DataType:
    return pa.timestamp("us", "UTC")


def write_csv(table: pa.Table, path: Path | str) -> None:
    """Write a CSV that mimics an upstream export, with NA for missing values."""
    pdf = table.to_pandas(integer_object_nulls=True)
    pdf.to_csv(path, index=False, na_rep="NA", date_format="%Y-%m-%dT%H:%M:%SZ")


def make_small_workspace(spark: SparkSession, folder: Path) -> Workspace:
    """Write the input tables under `folder` and return an empty workspace that reads them."""
    inputs = {
        "train": loans(N_TRAIN, 1),
        "holdout": loans(N_HOLDOUT, 5_000),
        "batches": make_deliveries(),
        "models": pa.table(
            {
                "tree_id": [1, 2, 3],
                "model": ["base", "candidate", "inverted"],
                "features": [["f2"], ["f1", "f1"], ["f1"]],
                "thresholds": [[1.0], [0.0, 1.0], [0.0]],
                "leaves": [[-1.0, 0.5], [-3.0, 0.0, 9.0, 2.0], [1.0, -1.0]],
            }
        ),
        "schedule": pa.table(
            {
                "run_id": RUN_IDS,
                "run_date": DAYS,
                "border_text": ["0.7\n", "0,7", " 0.999 "],
            }
        ),
    }
    paths = {name: str(folder / f"{name}.parquet") for name in inputs}
    for name, table in inputs.items():
        pq.write_table(table, paths[name])
    return Workspace(spark, str(folder / "base"), **paths)
