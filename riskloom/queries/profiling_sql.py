"""Expected results of the exact profiling queries, in DuckDB SQL."""

from riskloom.queries.common_sql import (
    FEATURE_TYPES,
    LABEL,
    NUMERIC_FEATURES,
    PRODUCTION_COLUMNS,
    cells,
    filled,
    rank_auc,
)
from riskloom.schema import LOAN_TYPES, PRODUCTION_FEATURES

TABLE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name,
           (SELECT count(*) FROM {name}) AS n_rows,
           (SELECT count(DISTINCT id) FROM {name}) AS n_loans,
           CAST(count(*) AS INTEGER) AS n_columns,
           CAST(count_if(column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')) AS INTEGER) AS n_numeric,
           CAST(count_if(column_type = 'VARCHAR') AS INTEGER) AS n_text
    FROM (DESCRIBE {name})
    """ for name in ("loan_train", "loan_holdout", "loan_batches"))

FIRST_LOANS = (
    f"SELECT id, {PRODUCTION_COLUMNS}, loss FROM loan_train ORDER BY id LIMIT 5"
)


def _counts_of_type(data_type: str, is_nan: str = "false", is_na: str = "false") -> str:
    columns = [name for name, dtype in LOAN_TYPES.items() if dtype == data_type]
    return f"""
        SELECT column_name, '{data_type}' AS data_type, count(*) - count(value) AS n_null,
               count(*) FILTER ({is_nan}) AS n_nan, count(*) FILTER ({is_na}) AS n_na,
               count(DISTINCT value) AS n_distinct
        FROM {cells("loan_train", columns, data_type)}
        GROUP BY column_name
    """


_COUNTS = " UNION ALL ".join(
    [
        _counts_of_type("int"),
        _counts_of_type("bigint"),
        _counts_of_type("double", is_nan="isnan(value)"),
        _counts_of_type("string", is_na="value = 'NA'"),
    ]
)

COLUMN_COUNTS = f"SELECT column_name, n_null, n_nan, n_na, n_distinct FROM ({_COUNTS})"

COLUMN_KINDS = f"""
SELECT column_name, data_type,
       CASE WHEN data_type IN ('int', 'string') THEN n_distinct END AS n_distinct,
       CASE WHEN column_name = 'id' THEN 'other'
            WHEN data_type = 'string' THEN if(n_distinct <= 10, 'categorical', 'other')
            WHEN data_type = 'int' AND n_distinct <= 10 THEN 'discrete'
            ELSE 'continuous' END AS kind
FROM ({_COUNTS})
"""

LOSS_COUNTS = f"""
SELECT loss, {LABEL} AS label, count(*) AS n_loans,
       CAST(sum(count(*)) OVER (PARTITION BY loss > 0) AS BIGINT) AS n_label_loans,
       CAST(row_number() OVER (ORDER BY count(*) DESC, loss) AS INTEGER) AS count_rank
FROM loan_train WHERE loss IS NOT NULL
GROUP BY loss
"""

_RATES = """
count(*) AS n_rows, count(loss) AS n_labelled, count(*) FILTER (loss > 0) AS n_defaults,
n_defaults / nullif(n_labelled, 0) AS default_rate
"""

DEFAULT_RATES = f"""
SELECT 'train' AS data_set, CAST(NULL AS DATE) AS batch_date, {_RATES} FROM loan_train
UNION ALL SELECT 'holdout', NULL, {_RATES} FROM loan_holdout
UNION ALL SELECT 'batch', batch_date, {_RATES} FROM loan_batches GROUP BY batch_date
"""

_DISCRETE_CANDIDATES = [
    name for name, dtype in FEATURE_TYPES.items() if dtype in ("int", "string")
]

DISCRETE_VALUE_COUNTS = f"""
SELECT column_name AS feature, value AS value_text, count(*) AS n_loans,
       avg({LABEL}) AS default_rate
FROM {cells("loan_train", _DISCRETE_CANDIDATES, "VARCHAR")} WHERE value IS NOT NULL
GROUP BY column_name, value
QUALIFY count(*) OVER (PARTITION BY column_name) <= 10
"""

PRODUCTION_FEATURE_SUMMARY = f"""
SELECT column_name AS feature, count(known) AS n_values, min(known) AS min_value,
       max(known) AS max_value, median(known) AS median_value
FROM (
    SELECT column_name, if(isnan(value), NULL, value) AS known
    FROM {cells("loan_train", list(PRODUCTION_FEATURES), "DOUBLE")}
)
GROUP BY column_name
"""

_FEATURE_SCORES = f"""(
    SELECT column_name AS feature, {filled("value")} AS score, {LABEL} AS label
    FROM {cells("loan_train", NUMERIC_FEATURES, "DOUBLE")}
)"""

TOP_FEATURES_BY_AUC = f"""
SELECT CAST(row_number() OVER (ORDER BY lead DESC, CAST(feature[2:] AS INTEGER)) AS INTEGER)
           AS feature_rank,
       feature, auc, lead / pairs AS strength
FROM (
    SELECT *, n_defaults * (n_rows - n_defaults) AS pairs, abs(wins - pairs / 2) AS lead
    FROM {rank_auc(_FEATURE_SCORES, "feature")}
)
WHERE lead > 0
QUALIFY feature_rank <= 30
"""
