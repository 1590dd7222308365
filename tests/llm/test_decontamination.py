import math
import random
import re
from collections import defaultdict

import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from riskloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    random_text,
    positions_to_spans,
    sliding_windows,
    with_other_columns,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = random_text(1, 25)
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION),
    (9, random_text(2, 12)),
    (3, "Zebra?"),
    (4, "red, green"),
    (5, "north east south west"),
    (None, "nameless item here"),
    (6, None),
    (7, " ... "),
]
ROWS = [
    (
        1,
        f"{random_text(3, 8)} {QUESTION.replace('k', 'K').replace(' ', ', ')} {random_text(4, 8)}",
    ),
    (2, " ".join(QUESTION.split()[3:13])),
    (3, " ".join(QUESTION.split()[3:12]) + " other"),
    (4, f"zebra zebras red_green {random_text(2, 12)}"),
    (5, "east south west north east south"),
    (6, f"{random_text(5, 40_000)} a nameless item here"),
    (None, "north east south west"),
    (7, "zebra"),
    (7, "zebra"),
    *edge_case_documents(),
]


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def window_matches(window, candidate, config):
    width = min(config.shingle_words, len(window))
    matches = [
        a == b
        for a, b in zip(
            sliding_windows(window, width), sliding_windows(candidate, width)
        )
    ]
    return sum(matches) >= math.ceil(round(config.containment * len(matches), 9))


def brute_force_contamination(rows, items, config=MatchConfig()):
    index_by_size = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        if size := min(config.window_words, len(reference_tokenize(text))):
            for window in sliding_windows(reference_tokenize(text), size):
                index_by_size[size][window].add(item_id)
    for doc_id, text in rows:
        words = reference_tokenize(text)
        positions = set()
        item_ids = set()
        for size, index in index_by_size.items():
            for start, candidate in enumerate(sliding_windows(words, size)):
                for window in (
                    index.keys() & {candidate} if config.containment == 1 else index
                ):
                    if window_matches(window, candidate, config):
                        positions.update(range(start, start + size))
                        item_ids |= index[window]
        yield doc_id, len(words), len(positions), positions_to_spans(positions), sorted(
            item_ids - {None}
        )


def test_detects_injected_items_and_handles_edge_cases(spark):
    result = find_contamination(
        documents(spark, ROWS),
        create_local_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA),
    )
    expected = list(brute_force_contamination(ROWS, BENCHMARK))
    assert [row[2] for row in expected[:7]] == [25, 10, 0, 15, 0, 3, 4]
    assert_same_rows(result, expected)


def test_drops_only_contaminated_documents(spark):
    result = drop_contaminated(
        documents(spark, ROWS),
        create_local_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA),
    )
    clean_rows = [
        row
        for row, report in zip(ROWS, brute_force_contamination(ROWS, BENCHMARK))
        if not report[2]
    ]
    assert_same_rows(result, with_other_columns(clean_rows))


@pytest.mark.parametrize(
    "matching", [MatchConfig(6, 2), MatchConfig(10, 1, containment=0.8)]
)
def test_prefix_filtering_matches_brute_force_on_random_texts(spark, matching):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(50)]
    items = [
        (n, " ".join(rng.choices("abcd", [5, 5, 5, 1], k=n + 4))) for n in range(14)
    ]
    result = find_contamination(
        documents(spark, rows),
        create_local_dataframe(spark, items, BENCHMARK_SCHEMA),
        matching,
    )
    assert_same_rows(result, brute_force_contamination(rows, items, matching))


def test_empty_corpus_or_benchmark(spark):
    benchmark_df = create_local_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA)
    assert_same_rows(find_contamination(documents(spark, []), benchmark_df), [])
    result = find_contamination(documents(spark, [(1, "zebra")]), benchmark_df.limit(0))
    assert_same_rows(result, [(1, 1, 0, [], [])])


def test_query_matches_reference_sql(spark, sample):
    result = queries.benchmark_contamination(spark, sample.folder)
    assert_same_rows(result, sample.sql(queries_sql.BENCHMARK_HITS_SQL))
