"""Counts that describe the quality of a text, from built-in functions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.expressions import bind, split_lines, split_words

REPEAT_WINDOW = 5

_POSITION_BITS = 32


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The `values` whose `key` occurs more than once. They must sort by that key first."""
    return bind(
        sort_array(values),
        lambda ordered: F.filter(
            ordered,
            lambda value, i: (key(value) == key(get(ordered, i - 1)))
            | (key(value) == key(get(ordered, i + 1))),
        ),
    )


def count_repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many of the `words` lie in a window of `width` that occurs twice or more among them.

    Windows are first sorted as numbers, a hash above the position. Only those whose hash repeats
    are then compared as text, so the count is exact and a long text takes n log n steps.
    """

    def window(position: Column) -> Column:
        return F.slice(words, position, width)

    def hashed(position: Column) -> Column:
        return shiftleft(xxhash64(window(position)), _POSITION_BITS) + position

    def spelled(number: Column) -> Column:
        position = number.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            array_join(window(position), " ").alias("words"), position.alias("at")
        )

    def covered(starts: Column) -> Column:
        # `least` skips the null before the first window, which so counts in full.
        added = transform(
            starts, lambda at, i: least(at - get(starts, i - 1), lit(width))
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    numbers = transform(sequence(lit(1), size(words) - width + 1), hashed)
    suspects = _filter_duplicates_by_key(
        numbers, lambda number: shiftright(number, _POSITION_BITS)
    )
    repeats = _filter_duplicates_by_key(
        transform(suspects, spelled), lambda found: found.words
    )
    return when(size(words) > width, bind(sort_array(repeats.at), covered)).otherwise(0)


def count_duplicate_lines(text: Column) -> Column:
    """How many lines have a word and equal an earlier line."""
    filled = F.filter(split_lines(text), lambda line: line.rlike(r"\S"))
    return bind(filled, lambda lines: size(lines) - size(array_distinct(lines)))


def text_signals(text: Column) -> Column:
    """A struct of counts over the whole text. Those of a null text are those of an empty one."""
    text = coalesce(text, lit(""))

    def counts(words: Column) -> Column:
        signals = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": count_repeated_words(words),
            "n_lines": size(split_lines(text)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in signals.items())
        )

    return bind(split_words(text), counts)
