"""Expected results of the preparation queries, in DuckDB SQL."""

from riskloom.queries.common_sql import (
    FEATURE_TYPES,
    LABEL,
    N_MISSING,
    TEXT_FEATURES,
    cells,
    parse_decimal,
    filled,
    trim_whitespace,
)
from riskloom.schema import PRODUCTION_FEATURES

DEFAULT_LABELS = f"SELECT id, loss, {LABEL} AS label FROM loan_train"

_FILLED_COLUMNS = ", ".join(
    f"CAST({filled(name)} AS {FEATURE_TYPES[name]}) AS {name}"
    for name in PRODUCTION_FEATURES
)

FILLED_FEATURES = (
    f"SELECT id, {_FILLED_COLUMNS}, loss, {N_MISSING} AS n_filled FROM loan_train"
)

PARSED_TEXT_FEATURES = f"""
SELECT id, column_name AS feature, value AS raw_text,
       CASE WHEN missing THEN 0 ELSE parsed END AS number,
       CASE WHEN missing THEN 'missing' WHEN parsed IS NULL THEN 'bad' ELSE 'number' END AS outcome
FROM (
    SELECT *, {trim_whitespace("value")} AS bare, bare IS NULL OR bare IN ('', 'NA') AS missing,
           {parse_decimal("bare")} AS parsed
    FROM {cells("loan_train", TEXT_FEATURES, "VARCHAR")}
)
"""

_VECTOR = ", ".join(
    filled(parse_decimal(trim_whitespace(name)) if dtype == "string" else name)
    for name, dtype in FEATURE_TYPES.items()
)

FEATURE_VECTORS = (
    f"SELECT id, {LABEL} AS label, [{_VECTOR}] AS features FROM loan_train"
)
