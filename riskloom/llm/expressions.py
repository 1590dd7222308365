"""Column expressions for strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    An expression referenced inside a `transform` or `filter` lambda would otherwise be
    re-evaluated for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+"), 0)


def split_lines(text: Column) -> Column:
    """Split `text` on line feeds, keeping empty lines. Null yields one empty line."""
    return split(coalesce(text, lit("")), "\n")


def stripped(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from `text`."""
    return btrim(text, lit(" \t\n\v\f\r"))
