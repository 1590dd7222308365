"""Expected results of the delivery queries, in DuckDB SQL."""

from riskloom.queries.common_sql import FEATURE_TYPES, parse_decimal
from riskloom.schema import LOAN_TYPES, PRODUCTION_FEATURES

_IS_INTEGER = "regexp_full_match(field, '[+-]?[0-9]+')"

_FIELDS = """
WITH lines AS (
    SELECT file_name, line.line_no, line.line_text, head.line_text AS header,
           string_split(line.line_text, ',') AS texts, string_split(head.line_text, ',') AS names
    FROM batch_lines AS line
    LEFT JOIN (FROM batch_lines WHERE line_no = 1) AS head USING (file_name)
    WHERE line.line_no != 1
), fields AS (
    SELECT file_name, line_no, generate_subscripts(names, 1) AS place, unnest(names) AS column_name,
           nullif(nullif(unnest(texts), ''), 'NA') AS field
    FROM lines WHERE len(texts) = len(names) AND line_text != header
)
"""

VALIDATED_LINES = f"""
{_FIELDS}, loan_columns(column_name, data_type) AS (
    VALUES {", ".join(map(str, LOAN_TYPES.items()))}
), loan_fields AS (
    SELECT *,
           field IS NULL OR CASE data_type
               WHEN 'int' THEN {_IS_INTEGER} AND TRY_CAST(field AS INTEGER) IS NOT NULL
               WHEN 'bigint' THEN {_IS_INTEGER} AND TRY_CAST(field AS BIGINT) IS NOT NULL
               WHEN 'double' THEN {parse_decimal("field")} IS NOT NULL
               ELSE true
           END AS fits
    FROM fields JOIN loan_columns USING (column_name)
    QUALIFY place = min(place) OVER (PARTITION BY file_name, column_name)
), checked AS (
    SELECT file_name, line_no, max(field) FILTER (column_name = 'id') AS id_text,
           max(field) FILTER (column_name = 'loss') AS loss_text,
           arg_min(column_name, place) FILTER (NOT fits) AS misfit
    FROM loan_fields GROUP BY file_name, line_no
), judged AS (
    SELECT file_name, line_no, misfit, loss_text, CAST(len(texts) AS INTEGER) AS n_fields,
           CASE WHEN header IS NULL THEN 'no_header'
                WHEN line_text = '' THEN 'blank'
                WHEN line_text = header THEN 'header'
                WHEN len(texts) != len(names) THEN 'field_count'
                WHEN id_text IS NULL THEN 'no_id'
                WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM lines LEFT JOIN checked USING (file_name, line_no)
)
"""

REJECTED_LINES = f"""
{VALIDATED_LINES}
SELECT file_name, line_no, reason, CASE WHEN reason = 'bad_value' THEN misfit END AS bad_column,
       n_fields
FROM judged WHERE reason IS NOT NULL
"""

_OUTPUT_COLUMNS = ", ".join(
    f"TRY_CAST(max(field) FILTER (column_name = '{name}') AS {LOAN_TYPES[name]}) AS {name}"
    for name in ("id", *PRODUCTION_FEATURES, "loss")
)

ACCEPTED_LINES = f"""
{VALIDATED_LINES}
SELECT file_name, line_no, {_OUTPUT_COLUMNS},
       CAST({len(FEATURE_TYPES)} - count(field) FILTER (column_name LIKE 'f%') AS INTEGER) AS n_null
FROM loan_fields JOIN judged USING (file_name, line_no)
WHERE reason IS NULL
GROUP BY file_name, line_no
"""

INFERRED_SCHEMA = f"""
{_FIELDS}
SELECT column_name,
       CASE count(field)
            WHEN 0 THEN 'string'
            WHEN count(TRY_CAST(field AS INTEGER)) FILTER ({_IS_INTEGER}) THEN 'int'
            WHEN count(TRY_CAST(field AS BIGINT)) FILTER ({_IS_INTEGER}) THEN 'bigint'
            WHEN count_if(regexp_full_match(field, '[+-]?0*[0-9]{{1,38}}')) THEN 'decimal'
            WHEN count({parse_decimal("field")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS n_values, count(*) - count(field) AS n_missing
FROM fields
GROUP BY column_name
UNION ALL
SELECT column_name, 'string', 0, 0
FROM (
    SELECT unnest(string_split(line_text, ',')) AS column_name FROM batch_lines WHERE line_no = 1
    EXCEPT SELECT column_name FROM fields
)
"""
