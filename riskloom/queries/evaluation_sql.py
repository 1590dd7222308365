"""Expected results of the exact evaluation queries, in DuckDB SQL."""

from riskloom.queries.common_sql import (
    LABEL,
    LOGGED_MODELS,
    LATEST_LOSS_REPORTS,
    IS_VALID_SCORE,
    VALID_SCORES,
    leaf_predictions,
    probabilities,
    rank_auc,
    roc_points,
)
from riskloom.schema import PRODUCTION_FEATURES

AUC_BY_MODEL = f"""
SELECT model, coalesce(n_rows, 0) AS n_rows, coalesce(n_defaults, 0) AS n_defaults, auc
FROM (SELECT DISTINCT model FROM score_log)
LEFT JOIN {rank_auc(VALID_SCORES, "model")} USING (model)
"""

AUC_BY_RUN_AND_MODEL = f"""
SELECT run_id, model, coalesce(n_rows, 0) AS n_rows, coalesce(n_defaults, 0) AS n_defaults, auc
FROM {LOGGED_MODELS}
LEFT JOIN {rank_auc(VALID_SCORES, "run_id, model")} USING (run_id, model)
"""

ROC_POINTS = roc_points(VALID_SCORES, "run_id, model")

SCORE_HISTOGRAMS = """
WITH binned AS (
    SELECT run_id, model, min(score) OVER whole AS low, max(score) OVER whole AS high,
           if(low = high, 6, least(10, 1 + floor(10 * ((score - low) / (high - low))))) AS bin_no
    FROM score_log WHERE isfinite(score)
    WINDOW whole AS (PARTITION BY run_id, model)
), bins AS (
    SELECT *, CAST(unnest(generate_series(1, 10)) AS INTEGER) AS bin_no
    FROM (SELECT DISTINCT run_id, model, low, high FROM binned)
)
SELECT run_id, model, bins.bin_no, if(low = high, low - 0.5, low) AS range_low,
       if(low = high, high + 0.5, high) AS range_high, coalesce(n_rows, 0) AS n_rows
FROM bins
LEFT JOIN (SELECT run_id, model, bin_no, count(*) AS n_rows FROM binned GROUP BY ALL)
    USING (run_id, model, bin_no)
"""

CONFUSION_COUNTS = f"""
SELECT run_id, model,
       count(*) FILTER ({IS_VALID_SCORE} AND score > 0.5 AND loss > 0) AS true_positives,
       count(*) FILTER ({IS_VALID_SCORE} AND score > 0.5 AND loss <= 0) AS false_positives,
       count(*) FILTER ({IS_VALID_SCORE} AND score <= 0.5 AND loss > 0) AS false_negatives,
       count(*) FILTER ({IS_VALID_SCORE} AND score <= 0.5 AND loss <= 0) AS true_negatives,
       count(*) FILTER (NOT {IS_VALID_SCORE}) AS n_skipped
FROM score_log
GROUP BY run_id, model
"""

_REVISED_SCORES = f"""(
    SELECT run_id, model, score, CAST(coalesce(report.loss, score_log.loss) > 0 AS INTEGER) AS label
    FROM score_log LEFT JOIN {LATEST_LOSS_REPORTS} AS report USING (id)
)"""

LOGGED_AND_REVISED_AUC = f"""
SELECT run_id, model, coalesce(logged.n_rows, 0) AS n_logged, logged.auc AS auc_logged,
       coalesce(revised.n_rows, 0) AS n_revised, revised.auc AS auc_revised
FROM {LOGGED_MODELS}
LEFT JOIN {rank_auc(VALID_SCORES, "run_id, model")} AS logged USING (run_id, model)
LEFT JOIN {rank_auc(_REVISED_SCORES, "run_id, model")} AS revised USING (run_id, model)
"""

_SCORED_BATCHES = f"""(
    SELECT batch_date, model, probability AS score, {LABEL} AS label
    FROM {probabilities("loan_batches", "batch_date, loss")}
)"""

BATCH_ROC_POINTS = roc_points(_SCORED_BATCHES, "batch_date, model")

BATCH_QUALITY_BY_MODEL = f"""
WITH scored AS {_SCORED_BATCHES}, totals AS (
    SELECT batch_date, model, count(*) AS n_rows, avg(score) AS mean_probability,
           count(*) FILTER (score > 0.5) AS n_predicted, count(label) AS n_labelled
    FROM scored GROUP BY batch_date, model
)
SELECT totals.*, auc
FROM totals LEFT JOIN {rank_auc("scored", "batch_date, model")} USING (batch_date, model)
"""

_ABLATED_COLUMNS = ", ".join(
    f"if(feature = '{name}', 0, {name}) AS {name}" for name in PRODUCTION_FEATURES
)

_ABLATED_HOLDOUT = f"""(
    SELECT loss, feature, {_ABLATED_COLUMNS}
    FROM (SELECT *, unnest({["none", *PRODUCTION_FEATURES]}) AS feature FROM loan_holdout)
)"""

FEATURE_ABLATION_AUC = f"""
WITH scored AS (
    SELECT model, feature, probability AS score, {LABEL} AS label
    FROM {probabilities(_ABLATED_HOLDOUT, "feature, loss")}
), aucs AS {rank_auc("scored", "model, feature")}
SELECT model, aucs.feature, aucs.auc AS auc_without, whole.auc - aucs.auc AS auc_loss
FROM aucs JOIN (SELECT * FROM aucs WHERE feature = 'none') AS whole USING (model)
WHERE aucs.feature IN (SELECT unnest(features) FROM model_trees)
"""

STAGED_AUC = f"""
WITH staged AS (
    SELECT tree_id, {LABEL} AS label,
           sum(leaf) OVER (PARTITION BY row_no, model ORDER BY tree_id) AS score
    FROM {leaf_predictions("loan_holdout", "loss")}
)
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY tree_id) AS INTEGER) AS iteration,
       auc,
       auc IS NOT NULL AND row_number() OVER (PARTITION BY model ORDER BY auc DESC, tree_id) = 1
           AS is_best
FROM model_trees LEFT JOIN {rank_auc("staged", "tree_id")} USING (tree_id)
"""
