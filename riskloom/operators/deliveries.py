"""Validate and parse delivered CSV files, given as (`file_name`, `line_no`, `line_text`) rows.

Line 1 of each file is its header, and the set and order of columns vary between files. Fields are
split on commas, without quoting or trimming; an empty field or NA is a missing value. Spark's CSV
parser matches columns by position and accepts numbers such as `1d`, so lines are validated and
reordered to match the schema before they are parsed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    base64,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_csv,
    get,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_instr,
    regexp_replace,
    replace,
    sha1,
    size,
    split,
    substring_index,
    transform,
    unhex,
    when,
)

from riskloom.errors import SchemaError
from riskloom.functions.numbers import MISSING_VALUE_MARKERS, is_decimal, is_integer
from riskloom.operators.joins import lookup_join
from riskloom.operators.wide import string_array_literal, string_at
from riskloom.runtime import materialize
from riskloom.schema import LOAN_TYPES, ddl, quoted

LINE_COLUMNS = ("file_name", "line_no", "line_text")
REJECTION_COLUMNS = ("reason", "bad_column", "n_fields")

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "decimal", "double", "string")

# Formats that are valid for a type regardless of the digits. Other fields need the full check below.
_FAST_PATH_PATTERNS = {
    "int": r"[+-]?\d{1,9}",
    "bigint": r"[+-]?\d{1,18}",
    "double": r"[+-]?\d{1,99}+(?:\.\d*+)?+(?:[eE][+-]?\d\d?)?+",
}

_FIELD_MATCHES_TYPE = f"""
    CASE
        WHEN field IN {MISSING_VALUE_MARKERS} THEN true
        WHEN wanted = 'double' THEN {is_decimal("field")}
        WHEN wanted = 'int' THEN {is_integer("field")} AND try_cast(field AS int) IS NOT NULL
        WHEN wanted = 'bigint' THEN {is_integer("field")} AND try_cast(field AS bigint) IS NOT NULL
        ELSE true
    END
"""

# Characters that `from_csv` would interpret as a quote or as end of input.
_CSV_SPECIAL_CHARS = r'["\x00\uFFFF]'

# Fast path: most fields are a single digit, which can be detected without a regular expression.
_IS_SINGLE_DIGIT = "(octet_length(field) = 1 AND field >= '0' AND field <= '9')"

_NARROWEST_TYPE_INDEX = f"""
    CASE
        WHEN {_IS_SINGLE_DIGIT} THEN 0
        WHEN field IN {MISSING_VALUE_MARKERS} THEN NULL
        WHEN {is_integer("field")} AND length(trim(LEADING '+-0' FROM field)) <= 38 THEN
            CASE
                WHEN length(field) <= 9 THEN 0
                WHEN try_cast(field AS decimal(38, 0)) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
                WHEN try_cast(field AS decimal(38, 0)) BETWEEN {-(2**63)} AND {2**63 - 1} THEN 1
                ELSE 2
            END
        WHEN {is_decimal("field")} THEN 3
        ELSE 4
    END
"""


def file_headers(lines: DataFrame) -> DataFrame:
    """Return `file_name` and `header` for each file whose first line is in `lines`."""
    return lines.filter("line_no = 1").select(
        "file_name", col("line_text").alias("header")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return all lines except the first line of each file."""
    return lines.filter("line_no != 1").select(*LINE_COLUMNS)


def _field_count(text_col: str) -> Column:
    return octet_length(text_col) - octet_length(replace(text_col, lit(","))) + 1


def _with_header(
    lines: DataFrame,
    headers: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add each line's `header` and the columns that `derive_columns` builds from its field names.

    There are many files with long headers, but few distinct headers. Files are therefore joined to
    a short hash of their header, and each distinct header is parsed once. Both lookups stay small
    enough to broadcast up to about a million files, which avoids shuffling the line text.
    """
    hashed_headers = materialize(
        headers.withColumn("layout", base64(unhex(sha1("header"))))
    )
    layouts = (
        hashed_headers.select("layout", "header")
        .distinct()
        .withColumn("header_names", split("header", ",", -1))
        .withColumns(derive_columns(col("header_names")))
        .drop("header_names")
    )
    lines_with_layout = lookup_join(
        lines, hashed_headers.select("file_name", "layout"), ["file_name"]
    )
    return lookup_join(lines_with_layout, layouts, ["layout"]).drop("layout")


def _with_record(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `record`, the line projected onto `columns` in order, and their source `positions`."""

    def find_positions(header_names: Column) -> dict[str, Column]:
        indices = transform(
            string_array_literal(columns),
            lambda name: array_position(header_names, name) - 1,
        )
        return {"positions": indices.cast("array<int>")}

    projection_sql = "fields -> transform(positions, at -> get(fields, at))"
    reordered_sql = f"array_join(transform(array(split(line_text, ',', -1)), {projection_sql})[0], ',', '')"
    header_matches = col("header") == ",".join(columns)
    record = when(header_matches, col("line_text")).otherwise(expr(reordered_sql))
    # Emitting the record from a generator stops Spark from recomputing it in each filter that reads it.
    return _with_header(lines, headers, find_positions).withColumn(
        "record", explode(array(record))
    )


def _first_invalid_position(types: Mapping[str, str]) -> Column:
    """Return the position in the line of the first field that is invalid for its type, or null.

    A single regex over the whole record validates most lines ten times faster than per-field checks.
    """
    fast_path_pattern = "".join(
        f"(?>{_FAST_PATH_PATTERNS.get(data_type, '[^,]*+')},|,|NA,)"
        for data_type in types.values()
    )
    needs_full_check = (
        regexp_instr(concat("record", lit(",")), lit(rf"\A{fast_path_pattern}")) == 0
    )
    expected_types = f"split('{','.join(types.values())}', ',')"
    valid_flags = f"zip_with(split(record, ',', -1), {expected_types}, (field, wanted) -> {_FIELD_MATCHES_TYPE})"
    invalid_positions = (
        f"zip_with({valid_flags}, positions, (fit, at) -> if(fit, NULL, at))"
    )
    return when(needs_full_check, array_min(expr(invalid_positions)))


def validate_lines(
    lines: DataFrame,
    headers: DataFrame | None = None,
    types: Mapping[str, str] = LOAN_TYPES,
) -> DataFrame:
    """Return the data lines with their first rejection `reason`, which is null for valid lines.

    The reasons are `no_header`, `blank`, `header` (a repeated header), `field_count`, `no_id` and
    `bad_value`, for which `bad_column` names the leftmost invalid field. Columns are matched by
    exact name, using the first of any duplicates. `headers` defaults to the headers in `lines`.
    """
    if "id" not in types:
        raise SchemaError("the declared loan types lack the column id")
    headers = file_headers(lines) if headers is None else headers
    prefix_through_id = substring_index("record", ",", list(types).index("id") + 1)
    invalid_position = _first_invalid_position(types)
    reason = (
        when(col("header").isNull(), "no_header")
        .when(col("line_text") == "", "blank")
        .when(col("line_text") == col("header"), "header")
        .when(_field_count("line_text") != _field_count("header"), "field_count")
        .when(
            substring_index(prefix_through_id, ",", -1).isin(*MISSING_VALUE_MARKERS),
            "no_id",
        )
        .when(invalid_position.isNotNull(), "bad_value")
    )
    bad_column = when(
        col("reason") == "bad_value", get(split("header", ",", -1), invalid_position)
    )
    return (
        _with_record(data_lines(lines), headers, list(types))
        .withColumns({"reason": reason, "n_fields": _field_count("line_text")})
        .withColumn("bad_column", bad_column)
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their text and rejection reason."""
    return validated_lines.filter(col("reason").isNotNull()).select(
        *LINE_COLUMNS, *REJECTION_COLUMNS
    )


def parse_accepted_loans(
    validated_lines: DataFrame, types: Mapping[str, str] = LOAN_TYPES
) -> DataFrame:
    """Parse the valid lines into `file_name`, `line_no` and the typed loan columns."""
    sanitized_record = regexp_replace("record", _CSV_SPECIAL_CHARS, "?")
    typed_record = from_csv(sanitized_record, ddl(types), {"nullValue": "NA"})
    parsed_df = validated_lines.filter(col("reason").isNull()).select(
        "file_name",
        "line_no",
        typed_record.alias("numbers"),
        split("record", ",", -1).alias("texts"),
    )
    column_exprs = [
        (
            f"if(texts[{index}] IN {MISSING_VALUE_MARKERS}, NULL, texts[{index}]) AS {quoted(name)}"
            if data_type == "string"
            else f"numbers.{quoted(name)}"
        )
        for index, (name, data_type) in enumerate(types.items())
    ]
    return parsed_df.selectExpr("file_name", "line_no", *column_exprs)


def read_model_inputs(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the data lines with `id`, `label`, the zero-filled features and a `usable` flag.

    A line is usable if its field count matches the header, and every feature is in the header and
    is either missing or a decimal number. Other fields are not validated: `id` and `label` are
    null if they cannot be parsed.
    """
    field_exprs = [f"fields[{index}]" for index in range(len(features) + 2)]
    *feature_exprs, id_expr, loss_expr = field_exprs
    features_valid_sql = " AND ".join(
        f"({field} IN {MISSING_VALUE_MARKERS} OR {is_decimal(field)})"
        for field in feature_exprs
    )
    has_all_features = array_min(F.slice("positions", 1, len(features))) >= 0
    is_well_formed = has_all_features & (
        _field_count("line_text") == _field_count("header")
    )
    records = _with_record(
        data_lines(lines), file_headers(lines), [*features, "id", "loss"]
    )
    # Malformed lines get empty fields so that every array index stays in bounds.
    fields = split(
        when(is_well_formed, col("record")).otherwise("," * len(field_exprs)), ",", -1
    )
    return records.withColumn("fields", explode(array(fields))).select(
        *LINE_COLUMNS,
        coalesce(is_well_formed & expr(features_valid_sql), lit(False)).alias("usable"),
        expr(f"if({is_integer(id_expr)}, try_cast({id_expr} AS bigint), NULL) AS id"),
        expr(
            f"if({is_decimal(loss_expr)}, int(try_cast({loss_expr} AS double) > 0), NULL) AS label"
        ),
        *(
            expr(f"coalesce(try_cast({field} AS double), 0D) AS {quoted(name)}")
            for name, field in zip(features, feature_exprs)
        ),
    )


def count_rows_per_file(
    loans: DataFrame, quarantine: DataFrame, files: DataFrame
) -> DataFrame:
    """Return `n_accepted`, `n_rejected` and `n_defaults` for each `file_name` in any input."""
    outcomes = (
        loans.select("file_name", lit(True).alias("accepted"), "loss")
        .unionByName(quarantine.select("file_name", lit(False).alias("accepted")), True)
        .unionByName(files.select("file_name"), True)
    )
    return outcomes.groupBy("file_name").agg(
        count_if("accepted").alias("n_accepted"),
        count_if(~col("accepted")).alias("n_rejected"),
        count_if(col("loss") > 0).alias("n_defaults"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return the narrowest `inferred_type`, `n_values` and `n_missing` per header `column_name`.

    Repeated headers and lines whose field count differs from their header's are ignored.
    """
    headers = file_headers(lines)
    well_formed_lines = _with_header(
        data_lines(lines), headers, lambda header_names: {"names": header_names}
    ).filter(
        (_field_count("line_text") == size("names"))
        & (col("line_text") != col("header"))
    )
    column_stats = (
        well_formed_lines.select(
            "names", posexplode(split("line_text", ",", -1)).alias("at", "field")
        )
        .selectExpr("names[at] AS column_name", f"{_NARROWEST_TYPE_INDEX} AS type_no")
        .groupBy("column_name")
        .agg(
            F.max("type_no").alias("type_no"),
            count("type_no").alias("n_values"),
            count_if(isnull("type_no")).alias("n_missing"),
        )
    )
    column_name = explode(split("header", ",", -1)).alias("column_name")
    column_names = headers.select("header").distinct().select(column_name).distinct()
    fill_values = {
        "type_no": INFERRED_TYPES.index("string"),
        "n_values": 0,
        "n_missing": 0,
    }
    inferred_type = string_at(INFERRED_TYPES, "type_no").alias("inferred_type")
    schema_df = column_names.join(column_stats, "column_name", "left").fillna(
        fill_values
    )
    return schema_df.select("column_name", inferred_type, "n_values", "n_missing")
