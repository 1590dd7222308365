"""The loan columns: `id`, the anonymous features `f1` to `f800`, and `loss`."""

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from riskloom.errors import SchemaError

# The features that the production model reads, in the order of its input vector.
PRODUCTION_FEATURES = (
    "f674",
    "f2",
    "f67",
    "f471",
    "f766",
    "f670",
    "f596",
    "f332",
    "f464",
)

FEATURE_COUNT = 800
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")
NUMERIC_TYPES = (*INTEGER_TYPES, *FLOATING_TYPES, "decimal")

_FEATURE_NAME = re.compile(r"f[0-9]+")
_MAX_NAMES_IN_MESSAGE = 10


def _feature_type(number: int) -> str:
    if number % 50 == 0:
        return "string"
    if number % 100 == 25:
        return "bigint"
    if number % 2 == 1 or number in (332, 596, 766):
        return "double"
    return "int"


LOAN_TYPES = {
    "id": "bigint",
    **{f"f{number}": _feature_type(number) for number in range(1, FEATURE_COUNT + 1)},
    "loss": "int",
}

# What a delivered loan carries besides the loan columns.
DELIVERY_TYPES = {"batch_date": "date", "arrived_at": "timestamp"}

# The further columns of logged validation scores and of loss reports.
SCORE_TYPES = {
    "run_id": "bigint",
    "model": "string",
    "score": "double",
    "scored_at": "timestamp",
}
REPORT_TYPES = {"reported_at": "timestamp"}

# What a group of logged validation scores is identified by.
RUN_AND_MODEL = ("run_id", "model")


def quoted(name: str) -> str:
    """A column name as it is written in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def ddl(types: Mapping[str, str]) -> str:
    """A schema string for the given column types."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())


def column_types(table: DataFrame) -> dict[str, str]:
    """Each column's type name, without parameters such as a decimal's precision."""
    return {name: data_type.split("(")[0] for name, data_type in table.dtypes}


def columns_of_type(table: DataFrame, types: Collection[str]) -> list[str]:
    """The columns stored with one of the given types, in table order."""
    return [
        name for name, data_type in column_types(table).items() if data_type in types
    ]


def feature_columns(
    loans: DataFrame, types: Collection[str] | None = None
) -> list[str]:
    """The table's features in order of their numbers, optionally only those of some types."""
    names = loans.columns if types is None else columns_of_type(loans, types)
    return sorted(
        filter(_FEATURE_NAME.fullmatch, names), key=lambda name: int(name[1:])
    )


def require_columns(table: DataFrame, needed: Iterable[str], what: str) -> None:
    """Stop unless `table`, called `what` in the message, has every needed column."""
    present = set(table.columns)
    missing = [name for name in needed if name not in present]
    if missing:
        raise SchemaError(
            f"{what} lacks the column(s) {_format_truncated_list(missing)}"
        )


def conform_to_schema(
    rows: DataFrame, like: DataFrame, what: str, keep: Iterable[str] = ()
) -> DataFrame:
    """`rows` in the columns of `like`, matched by name; stops rather than convert a type."""
    names = [*like.columns, *keep]
    require_columns(rows, names, what)
    actual = dict(rows.dtypes)
    clashes = [
        f"{name} ({actual[name]} instead of {expected})"
        for name, expected in like.dtypes
        if actual[name] != expected
    ]
    if clashes:
        raise SchemaError(
            f"{what} has the wrong type in {_format_truncated_list(clashes)}"
        )
    return rows.selectExpr(*map(quoted, names))


def _format_truncated_list(items: list[str]) -> str:
    shown = ", ".join(items[:_MAX_NAMES_IN_MESSAGE])
    hidden = len(items) - _MAX_NAMES_IN_MESSAGE
    return f"{shown} and {hidden} more" if hidden > 0 else shown
