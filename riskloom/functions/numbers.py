"""SQL expressions for parsing numeric values.

These functions take and return SQL strings. They are applied to hundreds of columns at once, and
one parsed string per column is far cheaper to build than a chain of `Column` calls.
"""

from riskloom.schema import FLOATING_TYPES

# Strings that represent a missing value. The tuple's repr is also used as a SQL IN list.
MISSING_VALUE_MARKERS = ("", "NA")

WHITESPACE = " \t\r\n"

# Possessive quantifiers keep the match linear on very long runs of digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks from `text`."""
    return f"btrim({text}, '{WHITESPACE}')"


def is_missing_text(text: str) -> str:
    """Check whether `text` is null, empty or exactly NA."""
    return f"coalesce({text} IN {MISSING_VALUE_MARKERS}, true)"


def is_integer(text: str) -> str:
    """Check whether `text` is an optionally signed sequence of ASCII digits."""
    return f"({text} RLIKE r'{INTEGER_PATTERN}')"


def is_decimal(text: str) -> str:
    """Check whether `text` is a decimal number within the range of a double.

    This is stricter than a cast, which also accepts padding, `NaN`, `1d` and hexadecimal.
    """
    is_finite = f"abs(try_cast({text} AS double)) < double('Infinity')"
    return f"({text} RLIKE r'{DECIMAL_PATTERN}' AND {is_finite})"


def parse_number(text: str) -> str:
    """Trim `text` and parse it as a double, or return null if it is not a decimal number."""
    trimmed = trim_whitespace(text)
    return f"CASE WHEN {is_decimal(trimmed)} THEN try_cast({trimmed} AS double) END"


def fill_missing_with_zero(value: str, data_type: str) -> str:
    """Fill null, NaN and unparseable values with 0. Strings become doubles; other types are kept."""
    if data_type == "string":
        return f"coalesce({parse_number(value)}, 0D)"
    zero = f"CAST(0 AS {data_type})"
    if data_type in FLOATING_TYPES:
        value = f"nanvl({value}, {zero})"
    return f"coalesce({value}, {zero})"


def to_model_input(value: str, data_type: str) -> str:
    """Cast `value` to a double for model input, using 0 for missing or unparseable values."""
    return f"CAST({fill_missing_with_zero(value, data_type)} AS double)"
