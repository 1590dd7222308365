import random
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries, queries_sql
from riskloom.llm.lempel_ziv import ReferenceIndex, remove_factors
from riskloom.llm.substrings import remove_repeated_spans
from tests.llm.corpus import (
    documents,
    final_plan,
    edge_case_documents,
    random_text,
    split_on_whitespace,
    positions_to_spans,
    sliding_windows,
)
from tests.support import assert_same_rows

TEXT = st.lists(st.sampled_from("ab"), max_size=30).map(" ".join)


def find_covered_positions(words, window_counts, width):
    starts = (
        start
        for start, window in enumerate(sliding_windows(words, width))
        if window_counts[window] > 1
    )
    return {start + offset for start in starts for offset in range(width)}


def assert_equals_brute_force(spark, rows, width):
    window_counts = Counter(
        window
        for _, text in set(rows)
        for window in sliding_windows(split_on_whitespace(text), width)
    )
    expected = []
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        removed = find_covered_positions(words, window_counts, width)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        expected.append(
            repr(
                (
                    doc_id,
                    len(words),
                    len(removed),
                    positions_to_spans(removed),
                    remaining_words,
                    text is None,
                )
            )
        )
    result = remove_repeated_spans(documents(spark, rows), width).toArrow().to_pylist()
    actual = [tuple(row.values()) for row in result]
    actual = [
        repr((*row, split_on_whitespace(text), text is None)) for *row, text in actual
    ]
    assert sorted(actual) == sorted(expected)


@given(TEXT, st.lists(TEXT, max_size=3), st.integers(1, 6))
def test_factors_cover_exactly_the_repeated_windows(text, blocks, width):
    window_counts = Counter(
        window
        for part in (text, *blocks)
        for window in sliding_windows(part.split(), width)
    )
    spans, _ = remove_factors(
        text.encode(), [block.encode() for block in blocks], width
    )
    assert spans == [
        tuple(span.values())
        for span in positions_to_spans(
            find_covered_positions(text.split(), window_counts, width)
        )
    ]


@given(TEXT, st.lists(TEXT, max_size=3), st.integers(1, 6))
def test_each_factor_is_longest_match_across_blocks(text, blocks, width):
    word_lists = [part.split() for part in (text, *blocks)]
    suffixes = [
        words[position:] for words in word_lists for position in range(len(words))
    ]
    index = ReferenceIndex(text.encode(), [block.encode() for block in blocks], width)
    for start, length, source in index.long_factors():
        match_lengths = [
            len(commonprefix([suffixes[start], suffix])) for suffix in suffixes
        ]
        match_lengths[start] = 0
        assert length == match_lengths[source] == max(match_lengths)


def test_finds_repeat_across_factor_boundary():
    index = ReferenceIndex(
        b"a b c d e f g", [b"a b c d e", b"x c d e f y"], min_words=4
    )
    assert [factor[:2] for factor in index.long_factors()] == [(0, 5), (2, 4)]


def test_preserves_whitespace_in_remaining_text():
    _, remaining_text = remove_factors(
        b" one\n\na  b\tc\ntwo  three\n", [b"a b c"], min_words=3
    )
    assert remaining_text == b" one\n\ntwo  three\n"


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    passage = random_text(1, 35)
    original = random_text(2, 200).split()
    rows = [
        (1, f"{random_text(3, 40)} {passage}\n{random_text(4, 9)}"),
        (2, passage.replace(" ", "\t\n")),
        (3, passage.rpartition(" ")[0] + " other"),
        (4, f"{random_text(5, 40)} between {random_text(5, 40)}"),
        (5, "echo " * 36),
        (6, "once " * 35),
        (7, "tick tock " * 5000),
        (None, passage.upper()),
        *((100 + n, " ".join(original)) for n in range(30)),
        *(
            (600 + n, " ".join([*original[:n], f"e{n}", *original[n:]]))
            for n in range(0, 200, 5)
        ),
        *(
            (n, f"{random_text(n, 30)} {random_text(6, 20)} {random_text(100 + n, 30)}")
            for n in range(300, 350)
        ),
    ]
    assert_equals_brute_force(spark, rows + edge_case_documents(), 35)


@pytest.mark.parametrize(("alphabet", "width"), [("ab", 13), ("abcdefgh", 4)])
def test_random_texts_with_frequent_repeats_match_brute_force(spark, alphabet, width):
    rng = random.Random(width)
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randint(0, 80)))) for n in range(60)
    ]
    assert_equals_brute_force(spark, rows, width)


def test_empty_input(spark):
    assert_equals_brute_force(spark, [], 35)


def test_query_matches_sql_and_scans_documents_once(spark, sample):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = queries.substring_dedup(no_broadcast_session, sample.folder)
    assert final_plan(result_df).count("FileScan parquet [doc_id") == 1
    assert_same_rows(result_df, sample.sql(queries_sql.REPEATED_SPANS_SQL))
