"""Expected results of the exact streaming queries after processing all input, in DuckDB SQL."""

from riskloom.queries.common_sql import (
    LABEL,
    N_MISSING,
    LATEST_LOSS_REPORTS,
    probabilities,
)
from riskloom.queries.deliveries_sql import VALIDATED_LINES
from riskloom.queries.training_sets_sql import merged_rows

INFERENCE_TABLE = f"""
SELECT id, batch_date, arrived_at, probability, prediction
FROM {probabilities("loan_batches", "id, batch_date, arrived_at")}
WHERE model = 'base'
"""

FILE_ROW_COUNTS = f"""
{VALIDATED_LINES}
SELECT file_name, count(line_no) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND TRY_CAST(loss_text AS INTEGER) > 0) AS n_defaults
FROM (SELECT DISTINCT file_name FROM batch_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""

TRAINING_TABLE = merged_rows(f"loss, {N_MISSING} AS n_missing")

ARRIVAL_REPORT = f"""
SELECT batch_date, count(*) AS n_rows, count(DISTINCT id) AS n_loans,
       count(*) FILTER (epoch_us(arrived_at) >= epoch_us(batch_date + 1)) AS n_late,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       avg({LABEL}) AS default_rate
FROM loan_batches
GROUP BY batch_date
"""

LABELLED_LOANS = f"""
SELECT id, first_batch_date, reported_at, loss, {LABEL} AS label
FROM (SELECT id, min(batch_date) AS first_batch_date FROM loan_batches GROUP BY id)
LEFT JOIN {LATEST_LOSS_REPORTS} USING (id)
"""
