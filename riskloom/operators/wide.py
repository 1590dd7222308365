"""Unpivot tables with hundreds of columns into (column, value) rows."""

import json
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    posexplode,
    posexplode_outer,
)

from riskloom.operators.joins import union_all
from riskloom.runtime import create_local_dataframe
from riskloom.schema import FLOATING_TYPES, INTEGER_TYPES, column_types, quoted

# Spark disables whole-stage code generation for rows with more than 100 fields.
_COLUMNS_PER_SCAN = 98


def melt(
    df: DataFrame,
    columns: Sequence[str],
    dtype: str,
    keep: Sequence[str | Column] = (),
    numbering: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot `columns` into rows of `keep`, `column_no` and the `value` cast to `dtype`.

    `column_no` is the column's index in `numbering` (default: `columns`), which is cheaper to
    aggregate on than its name. Columns are scanned in batches. A columnar file is still read only
    once in total, but by generated code, about ten times faster than `unpivot`. Each batch is also
    narrow enough for sketch aggregates to stay hash-based instead of falling back to sorting.
    """
    index_by_name = {name: index for index, name in enumerate(numbering or columns)}
    # Batches with the same column types reuse the same generated code.
    sorted_columns = sorted(columns, key=column_types(df).__getitem__)
    projections = []
    for names in list(batched(sorted_columns, _COLUMNS_PER_SCAN)) or [()]:
        indices = ", ".join(str(index_by_name[name]) for name in names)
        values = ", ".join(f"CAST({quoted(name)} AS {dtype})" for name in names)
        projections.append(
            df.select(
                *keep,
                expr(f"CAST(array({indices}) AS array<int>) AS numbers"),
                expr(f"CAST(array({values}) AS array<{dtype}>) AS cells"),
            )
        )
    combined = union_all(projections)
    keep_cols = combined.columns[: len(keep)]
    # Spark filters out empty arrays before an inner explode, which evaluates every value twice.
    explode = posexplode_outer if columns else posexplode
    values = combined.select(
        *keep_cols, "numbers", explode("cells").alias("slot", "value")
    )
    return values.select(*keep_cols, expr("numbers[slot] AS column_no"), "value")


def melt_by_type(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> dict[str, DataFrame]:
    """Apply `melt` losslessly, returning one DataFrame per type: `bigint`, `double` or `string`.

    Separate types are needed because doubles cannot represent large integers exactly.
    """
    types = column_types(df)
    columns_by_type: dict[str, list[str]] = {}
    for name in columns:
        if types[name] in INTEGER_TYPES:
            dtype = "bigint"
        else:
            dtype = "double" if types[name] in FLOATING_TYPES else "string"
        columns_by_type.setdefault(dtype, []).append(name)
    return {
        dtype: melt(df, names, dtype, keep, numbering=columns)
        for dtype, names in (columns_by_type or {"string": []}).items()
    }


def string_array_literal(values: Sequence[str | None]) -> Column:
    """Build a constant array in one JVM call, whereas `lit` needs one call per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def string_at(values: Sequence[str], index_col: str = "column_no") -> Column:
    """Return the element of `values` at `index_col`, e.g. the column name for a `column_no`."""
    return string_array_literal(values)[col(index_col)]


def complete_column_profile(
    profile: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Expand a profile keyed by `column_no` to one row per column, even if the table was empty.

    Column names are returned in `name_col`. Missing counts (the `n_*` columns) are filled with 0.
    """
    names = create_local_dataframe(
        profile.sparkSession, enumerate(columns), f"column_no int, {name_col} string"
    )
    count_cols = [column for column in profile.columns if column.startswith("n_")]
    return (
        names.join(profile, "column_no", "left").drop("column_no").fillna(0, count_cols)
    )
