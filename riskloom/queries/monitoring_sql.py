"""Expected results of the monitoring queries, in DuckDB SQL."""

from riskloom.queries.common_sql import (
    LABEL,
    NUMERIC_FEATURES,
    cells,
    parse_decimal,
    filled,
    rank_auc,
    trim_whitespace,
)
from riskloom.queries.evaluation_sql import AUC_BY_RUN_AND_MODEL
from riskloom.schema import PRODUCTION_FEATURES

QUALITY_ALERTS = f"""
SELECT run_id, model, run_date, auc, {parse_decimal(trim_whitespace("border_text"))} AS border,
       CASE WHEN border IS NULL THEN 'no_border' WHEN auc IS NULL THEN 'no_auc'
            WHEN auc < border THEN 'alert' ELSE 'good' END AS status
FROM ({AUC_BY_RUN_AND_MODEL}) LEFT JOIN scoring_runs USING (run_id)
"""

MODEL_AGEING = f"""
SELECT run_id, run_date, old_version,
       CAST(run_date - min(run_date) OVER (PARTITION BY old_version) AS INTEGER) AS age_days, auc,
       first(auc) OVER (PARTITION BY old_version ORDER BY run_date, run_id) AS auc_first,
       max(auc) OVER (PARTITION BY old_version ORDER BY run_date) AS auc_peak
FROM ({AUC_BY_RUN_AND_MODEL}) JOIN scoring_runs USING (run_id)
WHERE model = 'old' AND auc IS NOT NULL AND old_version IS NOT NULL
"""


def _moments(table: str) -> str:
    return f"""(
        SELECT column_name AS feature, count(finite) AS n, avg(finite) AS mean,
               if(min(finite) = max(finite), 0, var_samp(finite)) AS variance
        FROM (
            SELECT column_name, CASE WHEN isfinite(value) THEN value END AS finite
            FROM {cells(table, NUMERIC_FEATURES, "DOUBLE")}
        )
        GROUP BY column_name
    )"""


# The p-value is one minus the finite series in cos(angle) for Student's t-distribution with
# integer degrees of freedom (Abramowitz and Stegun, 26.7.3 and 26.7.4).
MEAN_SHIFT_TESTS = f"""
WITH tests AS (
    SELECT feature, a.n AS n_train, b.n AS n_new, a.mean AS mean_train, b.mean AS mean_new,
           a.n + b.n - 2 AS degrees,
           ((a.n - 1) * a.variance + (b.n - 1) * b.variance) / degrees AS pooled,
           CASE WHEN least(a.n, b.n) >= 2 AND pooled > 0
                THEN (a.mean - b.mean) / sqrt(pooled * (1 / a.n + 1 / b.n)) END AS t_statistic,
           atan(abs(t_statistic) / sqrt(greatest(degrees, 1))) AS angle
    FROM {_moments("loan_train")} AS a JOIN {_moments("loan_batches")} AS b USING (feature)
), terms AS (
    SELECT feature,
           product(if(power < 2, 1, (power - 1) / power)) OVER (PARTITION BY feature ORDER BY power)
               * pow(cos(angle), power) AS term
    FROM (
        SELECT feature, angle, unnest(generate_series(degrees % 2, degrees - 2, 2)) AS power
        FROM tests WHERE angle IS NOT NULL
    )
), tested AS (
    SELECT *, sin(angle) * coalesce(series, 0) AS inner_mass,
           1 - if(degrees % 2 = 0, inner_mass, 2 / pi() * (angle + inner_mass)) AS p
    FROM tests
    LEFT JOIN (SELECT feature, fsum(term) AS series FROM terms GROUP BY feature) USING (feature)
)
SELECT feature, n_train, n_new, mean_train, mean_new, t_statistic,
       if(p < 1e-9, 1e-9, p) AS p_value, coalesce(p < 0.05, false) AS shifted
FROM tested
"""

DAILY_FEATURE_SHIFT = f"""
WITH pooled AS (
    SELECT batch_date, column_name AS feature, value, {filled("value")} AS score, 1 AS label
    FROM {cells("loan_batches", list(PRODUCTION_FEATURES), "DOUBLE", keep="batch_date")}
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT batch_date) FROM loan_batches)), column_name, value,
           {filled("value")}, 0
    FROM {cells("loan_train", list(PRODUCTION_FEATURES), "DOUBLE")}
), figures AS (
    SELECT batch_date, feature,
           avg(CAST(value IS NULL OR isnan(value) AS INTEGER)) FILTER (label = 1) AS missing_share,
           median(score) FILTER (label = 1) AS median_batch,
           median(score) FILTER (label = 0) AS median_train
    FROM pooled GROUP BY batch_date, feature
)
SELECT figures.*, auc AS shift_auc
FROM figures JOIN {rank_auc("pooled", "batch_date, feature")} USING (batch_date, feature)
"""

LEAKAGE_REPORT = """
SELECT 'holdout' AS data_set, CAST(NULL AS DATE) AS batch_date, count(*) AS n_rows,
       count(DISTINCT id) AS n_loans,
       count(DISTINCT id) FILTER (id IN (SELECT id FROM loan_train)) AS n_in_train,
       0 AS n_in_earlier_batch,
       count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM loan_train)) AS n_unseen
FROM loan_holdout
UNION ALL
SELECT 'batch', batch_date, count(*), count(DISTINCT id), count(DISTINCT id) FILTER (trained),
       count(DISTINCT id) FILTER (NOT trained AND drawn_before),
       count(DISTINCT id) FILTER (NOT trained AND NOT drawn_before)
FROM (
    SELECT id, batch_date, id IN (SELECT id FROM loan_train) AS trained,
           EXISTS (
               SELECT 1 FROM loan_batches AS earlier
               WHERE earlier.id = batch.id AND earlier.batch_date < batch.batch_date
           ) AS drawn_before
    FROM loan_batches AS batch
)
GROUP BY batch_date
"""

FIRST_SEEN_AND_REPEAT_AUC = f"""
WITH dated AS (
    SELECT run_id, model, score, {LABEL} AS label,
           run_date > min(run_date) OVER (PARTITION BY id) AS repeated
    FROM score_log JOIN scoring_runs USING (run_id)
), aucs AS {rank_auc("dated", "run_id, model, repeated")}
SELECT run_id, model, coalesce(fresh.n_rows, 0) AS n_first, fresh.auc AS auc_first,
       coalesce(again.n_rows, 0) AS n_repeat, again.auc AS auc_repeat
FROM (SELECT DISTINCT run_id, model FROM dated)
LEFT JOIN (FROM aucs WHERE NOT repeated) AS fresh USING (run_id, model)
LEFT JOIN (FROM aucs WHERE repeated) AS again USING (run_id, model)
"""
