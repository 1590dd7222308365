"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour textbook formulas over speed and use a different algorithm from the
Spark code where possible, so that they provide an independent check.
"""

from riskloom.schema import LOAN_TYPES, PRODUCTION_FEATURES

FEATURE_TYPES = {
    name: dtype for name, dtype in LOAN_TYPES.items() if name not in ("id", "loss")
}
NUMERIC_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype != "string"]
TEXT_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype == "string"]

PRODUCTION_COLUMNS = ", ".join(PRODUCTION_FEATURES)
LABEL = "CAST(loss > 0 AS INTEGER)"
IS_VALID_SCORE = "(loss IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))"
VALID_SCORES = f"(SELECT *, {LABEL} AS label FROM score_log WHERE {IS_VALID_SCORE})"
LOGGED_MODELS = "(SELECT DISTINCT run_id, model FROM score_log)"

LATEST_LOSS_REPORTS = """(
    SELECT * FROM loan_labels WHERE loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, loss DESC) = 1
)"""


def trim_whitespace(text: str) -> str:
    """Build SQL that strips leading and trailing whitespace from `text`."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def parse_decimal(text: str) -> str:
    """Build SQL that parses `text` as a double, or yields null unless it is a finite decimal."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def filled(value: str) -> str:
    """Build SQL that casts `value` to a double, replacing null and NaN with 0."""
    return f"if(NOT isnan({value}), CAST({value} AS DOUBLE), 0)"


def value_list(columns: list[str], sql_type: str) -> str:
    """Build a SQL list of `columns`, each cast to `sql_type`."""
    return f"[{', '.join(f'CAST({name} AS {sql_type})' for name in columns)}]"


def cells(table: str, columns: list[str], sql_type: str, keep: str = "id, loss") -> str:
    """Build SQL that unpivots `columns` into rows of `keep`, `column_name` and `value`."""
    unpivot_expr = f"unnest({columns}) AS column_name, unnest({value_list(columns, sql_type)}) AS value"
    return f"(SELECT {keep}, {unpivot_expr} FROM {table})"


def rank_auc(scored: str, group_by: str) -> str:
    """Build SQL for `n_rows`, `n_defaults`, `wins` and `auc` per group, using the rank-sum formula."""
    return f"""(
        SELECT {group_by}, count(*) AS n_rows, CAST(sum(label) AS BIGINT) AS n_defaults,
               sum(label * mid_rank) - n_defaults * (n_defaults + 1) / 2 AS wins,
               wins / nullif(n_defaults * (n_rows - n_defaults), 0) AS auc
        FROM (
            SELECT {group_by}, label,
                   rank() OVER (PARTITION BY {group_by} ORDER BY score)
                       + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {scored} WHERE label IS NOT NULL AND NOT isnan(score)
        )
        GROUP BY {group_by}
    )"""


def roc_points(scored: str, group_by: str) -> str:
    """Build SQL for `point_no`, `threshold`, `fpr` and `tpr` of each group with both classes."""
    return f"""
    WITH points AS (
        SELECT {group_by}, row_number() OVER falling AS point_no, score AS threshold,
               sum(sum(1 - label)) OVER falling / nullif(sum(sum(1 - label)) OVER whole, 0) AS fpr,
               sum(sum(label)) OVER falling / nullif(sum(sum(label)) OVER whole, 0) AS tpr
        FROM {scored} WHERE label IS NOT NULL
        GROUP BY {group_by}, score
        WINDOW whole AS (PARTITION BY {group_by}),
               falling AS (PARTITION BY {group_by} ORDER BY score DESC)
        QUALIFY fpr IS NOT NULL AND tpr IS NOT NULL
    )
    SELECT * FROM points
    UNION ALL SELECT {group_by}, 0, NULL, 0, 0 FROM points GROUP BY {group_by}
    UNION ALL SELECT {group_by}, count(*) + 1, NULL, 1, 1 FROM points GROUP BY {group_by}
    """


def leaf_predictions(table: str, keep: str) -> str:
    """Build SQL for the `leaf` value of each saved tree for each loan row (`row_no`, `keep`)."""
    inputs = ", ".join(filled(name) for name in PRODUCTION_FEATURES)
    value = f"inputs[list_position({list(PRODUCTION_FEATURES)}, tree.features[i])]"
    return f"""(
        SELECT row_no, {keep}, tree.model, tree.tree_id,
               tree.leaves[1 + CAST(list_sum([
                   CASE WHEN {value} > tree.thresholds[i] THEN 1 << (i - 1) ELSE 0 END
                   FOR i IN generate_series(1, len(tree.features))
               ]) AS INTEGER)] AS leaf
        FROM (
            SELECT *, unnest((SELECT list(model_trees) FROM model_trees)) AS tree
            FROM (SELECT row_number() OVER () AS row_no, {keep}, [{inputs}] AS inputs FROM {table})
        )
    )"""


def probabilities(table: str, keep: str) -> str:
    """Build SQL for `keep`, `probability` and `prediction` per loan row and saved `model`."""
    return f"""(
        SELECT {keep}, model, 1 / (1 + exp(-sum(leaf ORDER BY tree_id))) AS probability,
               CAST(probability > 0.5 AS DOUBLE) AS prediction
        FROM {leaf_predictions(table, keep)}
        GROUP BY row_no, {keep}, model
    )"""


N_MISSING = f"""CAST(len([
    cell FOR cell IN {value_list(NUMERIC_FEATURES, "DOUBLE")} IF cell IS NULL OR isnan(cell)
]) AS INTEGER)"""
