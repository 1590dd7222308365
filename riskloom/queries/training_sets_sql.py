"""DuckDB SQL equivalents of the deterministic training set queries."""

from riskloom.queries.common_sql import (
    N_MISSING,
    PRODUCTION_COLUMNS,
    LATEST_LOSS_REPORTS,
)

ENRICHED_ROWS = " UNION ALL ".join(
    f"SELECT id, {PRODUCTION_COLUMNS}, loss, {N_MISSING} AS n_missing FROM {table}"
    for table in ("loan_train", "loan_batches")
)


def merged_rows(columns: str) -> str:
    """Build SQL selecting each loan's `id`, delivery metadata and `columns` after the upsert."""
    return f"""
        SELECT id, batch_date, arrived_at, {columns} FROM loan_batches WHERE loss IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, arrived_at DESC) = 1
        UNION ALL
        SELECT id, NULL, NULL, {columns} FROM loan_train
        WHERE id NOT IN (SELECT id FROM loan_batches WHERE loss IS NOT NULL)
    """


MERGED_LOANS = merged_rows(f"{PRODUCTION_COLUMNS}, loss")

LABELLED_DELIVERIES = f"""
SELECT id, batch_date, arrived_at, coalesce(report.loss, batch.loss) AS loss,
       CAST(coalesce(report.loss, batch.loss) > 0 AS INTEGER) AS label,
       CASE WHEN report.loss IS NOT NULL THEN 'report'
            WHEN batch.loss IS NOT NULL THEN 'batch' ELSE 'none' END AS label_source
FROM loan_batches AS batch LEFT JOIN {LATEST_LOSS_REPORTS} AS report USING (id)
"""

UNSEEN_LOANS = f"""
SELECT id, batch_date, arrived_at, {PRODUCTION_COLUMNS}, loss
FROM loan_batches WHERE id NOT IN (SELECT id FROM loan_train)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date, arrived_at DESC) = 1
"""
