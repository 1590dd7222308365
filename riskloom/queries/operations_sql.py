"""Expected results of the daily jobs that use no randomness, in DuckDB SQL."""

from riskloom.queries.common_sql import PRODUCTION_COLUMNS, filled, probabilities
from riskloom.queries.evaluation_sql import AUC_BY_RUN_AND_MODEL
from riskloom.schema import PRODUCTION_FEATURES

_FILLED_COLUMNS = ", ".join(f"{filled(name)} AS {name}" for name in PRODUCTION_FEATURES)

BATCH_PREDICTIONS = f"""
SELECT id, batch_date, {_FILLED_COLUMNS}, probability, prediction
FROM {probabilities("loan_batches", f"id, batch_date, {PRODUCTION_COLUMNS}")}
WHERE model = 'base'
"""

BACKFILLED_LOG = f"""
WITH entries AS (
    SELECT DISTINCT run_id, 'param' AS kind, 'alpha' AS log_key, CAST(0.05 AS DOUBLE) AS log_value
    FROM score_log
    UNION ALL
    SELECT run_id, 'metric', 'val_' || model || '_model ROC_AUC', auc
    FROM ({AUC_BY_RUN_AND_MODEL}) WHERE model IN ('old', 'new')
)
SELECT run_id, run_date, kind, log_key, log_value
FROM entries LEFT JOIN scoring_runs USING (run_id)
"""
