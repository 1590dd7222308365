"""Expected result of the systematic sample, the only non-random sampling query, in DuckDB SQL."""

from riskloom.queries.common_sql import PRODUCTION_COLUMNS

EVERY_TENTH_LOAN = f"""
SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_index, {PRODUCTION_COLUMNS}, loss
FROM loan_train
QUALIFY row_index % 10 = 0
"""
