from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from riskloom.llm import queries
from riskloom.llm.lines import OverlapConfig, _lanes, remove_shared_lines
from riskloom.llm.patience import IndexedLines, align, find_common_blocks
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    with_other_columns,
)
from tests.support import assert_same_rows

LINES = st.lists(st.integers(0, 8), max_size=25).map(IndexedLines)


def longest_common_subsequence(left, right) -> int:
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        previous, lengths = lengths, [0]
        for j, right_line in enumerate(right):
            lengths.append(
                max(
                    previous[j] + (left_line == right_line),
                    previous[j + 1],
                    lengths[-1],
                )
            )
    return lengths[-1]


def text_from_seeds(*seeds: int) -> str:
    return "\n".join(random_text(seed, 12) if seed else "" for seed in seeds)


def find_minimal_passages(lines: list[str], least_chars: int) -> set[tuple[str, ...]]:
    """Return the shortest multiline passage of at least `least_chars` per start and end line."""
    shortest_by_start, shortest_by_end = {}, {}
    for first, last in combinations([n for n, line in enumerate(lines) if line], 2):
        passage = tuple(lines[first : last + 1])
        if sum(map(len, passage)) >= least_chars:
            shortest_by_start.setdefault(first, passage)
            shortest_by_end[last] = passage
    return {*shortest_by_start.values(), *shortest_by_end.values()}


@given(LINES, LINES)
def test_alignment_pairs_equal_lines_in_order_and_is_maximal(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(left), len(right))]
    ):
        assert i < next_i and j < next_j
        assert not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])


@given(st.permutations(range(12)), st.permutations(range(3, 15)))
def test_alignment_of_unique_lines_matches_lcs_length(left, right):
    assert len(
        align(IndexedLines(left), IndexedLines(right))
    ) == longest_common_subsequence(left, right)


def test_alignment_prefers_unique_lines_to_frequent_lines():
    assert align(IndexedLines("A---"), IndexedLines("---A")) == [(0, 3)]
    assert list(find_common_blocks(IndexedLines("ab-cd"), IndexedLines("xab-ycd"))) == [
        range(1, 4),
        range(5, 7),
    ]


def test_removes_common_blocks_from_later_document(spark):
    footer, passage = 99, (91, 92, 93, 94)
    cases = [
        (1, text_from_seeds(1, 0, 2, 3), text_from_seeds(1, 0, 2, 3)),
        (2, text_from_seeds(4, 1, 0, 2, 5), text_from_seeds(4, 5)),
        (
            3,
            text_from_seeds(3, 6, 4).replace("\n", " \r\n"),
            text_from_seeds(6) + " \r",
        ),
        (4, text_from_seeds(7, 7) + "\nshort", text_from_seeds(7, 7) + "\nshort"),
        (5, "short\n" + text_from_seeds(8), "short\n" + text_from_seeds(8)),
        (None, text_from_seeds(8, 9), text_from_seeds(9)),
        *(
            (100 + n, text_from_seeds(100 + n, 200 + n, 300 + n, footer), ...)
            for n in range(30)
        ),
        (400, text_from_seeds(400, *passage), ...),
        *(
            (401 + n, text_from_seeds(401 + n, *passage), text_from_seeds(401 + n))
            for n in range(30)
        ),
        (500, text_from_seeds(500), ...),
        *((501 + n, text_from_seeds(500), "") for n in range(300)),
        *((doc_id, text, ...) for doc_id, text in edge_case_documents()),
        (9999, edge_case_documents()[5][1] + "\nthe end", "the end"),
    ]
    result = remove_shared_lines(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, text if deduped is ... else deduped) for doc_id, text, deduped in cases
    ]
    assert_same_rows(result, with_other_columns(expected))


@pytest.mark.parametrize("copies", [21, 300])
def test_empties_duplicates_whose_lines_originate_in_separate_documents(spark, copies):
    seeds = range(1, 7)
    originals = [
        *((seed, text_from_seeds(seed, 50 + seed)) for seed in seeds),
        (100, text_from_seeds(*seeds)),
    ]
    duplicate_ids = range(101, 101 + copies)
    result = remove_shared_lines(
        documents(
            spark, originals + [(n, text_from_seeds(*seeds)) for n in duplicate_ids]
        )
    )
    # Counting the original documents, every shared line exceeds the rare-line threshold.
    assert_same_rows(
        result, with_other_columns(originals + [(n, "") for n in duplicate_ids])
    )


@pytest.mark.parametrize(
    "pieces",
    [
        [text_from_seeds(seed) for seed in range(1, 7)],
        [f"item {i}\n" for i in range(12)],
        [text_from_seeds(1)[:38] + "x\nand", "so", "on"],
    ],
    ids=["long lines", "short and blank lines", "short last lines"],
)
def test_removes_frequent_passage_whose_lines_originate_in_separate_documents(
    spark, pieces
):
    passage, ids = "\n".join(pieces), range(100, 130)
    rows = [
        (n, f"{piece}\n{text_from_seeds(50 + n)}") for n, piece in enumerate(pieces)
    ]
    rows += [
        (n, f"{text_from_seeds(n)}\n{passage}\n{text_from_seeds(100 + n)}") for n in ids
    ]
    result = remove_shared_lines(documents(spark, rows)).filter("doc_id > 100")
    assert_same_rows(
        result, with_other_columns((n, text_from_seeds(n, 100 + n)) for n in ids[1:])
    )


def test_removes_short_block_only_if_it_spans_entire_later_document(spark):
    cases = [
        (1, "yes\n" + text_from_seeds(1), ...),
        (2, "no\n" + text_from_seeds(2), ...),
        (3, "yes\nno", ...),
        *((4 + n, "yes\nno", "") for n in range(30)),
        (40, "maybe", ...),
        (41, "maybe", ""),
        (42, "maybe\n", ""),
        (43, "maybe\nnot", ...),
        (44, " \n ", ...),
        (45, " \n ", ...),
    ]
    result = remove_shared_lines(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, text if deduped is ... else deduped) for doc_id, text, deduped in cases
    ]
    assert_same_rows(result, with_other_columns(expected))


def test_keeps_one_copy_of_block_when_doc_ids_are_duplicated(spark):
    result = remove_shared_lines(
        documents(spark, [(1, text_from_seeds(1, 2)), (1, text_from_seeds(1, 3))])
    )
    lines = [line for row in result.collect() for line in row.text.split("\n")]
    assert sorted(lines) == sorted(text_from_seeds(1, 2, 3).split("\n"))


@pytest.mark.parametrize("anthology_id", [0, 9999])
def test_long_document_is_not_replicated_per_candidate_pair(
    spark, monkeypatch, anthology_id
):
    session = spark.newSession()
    captured = []
    seeds = range(1, 501)
    # Use small batches to check that the long document is retained across Arrow batches.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(
        "riskloom.llm.lines._lanes",
        lambda *args: captured.append(_lanes(*args)) or captured[-1],
    )
    rows = [
        (anthology_id, text_from_seeds(*seeds)),
        *((seed, text_from_seeds(seed)) for seed in seeds),
    ]
    result = remove_shared_lines(documents(session, rows)).select("doc_id", "text")
    earliest_ids = {0} if anthology_id == 0 else seeds
    assert_same_rows(
        result,
        [(doc_id, text if doc_id in earliest_ids else "") for doc_id, text in rows],
    )
    assert captured[0].agg(F.sum(size("digests"))).first()[0] == 2 * len(seeds)


def test_empty_input(spark):
    assert_same_rows(remove_shared_lines(documents(spark, [])), [])


def test_query_matches_reference_implementation(spark, sample):
    texts = dict(
        sorted(sample.frame("documents")[["doc_id", "text"]].itertuples(index=False))
    )
    lines_by_id = {
        n: [line.strip(" \t\v\f\r") for line in text.split("\n")]
        for n, text in texts.items()
    }
    line_counts = Counter(line for lines in lines_by_id.values() for line in lines)
    config = OverlapConfig()
    first_doc_ids = {}
    expected = []
    for doc_id, lines in lines_by_id.items():
        shared_by_doc, deleted = defaultdict(list), set()
        for line in filter(None, lines):
            if first_doc_ids.setdefault(line, doc_id) != doc_id:
                shared_by_doc[first_doc_ids[line]].append(line)
        keys = (
            [*find_minimal_passages(lines, config.least_block_chars), (None, *lines)]
            if any(lines)
            else []
        )
        candidate_ids = {first_doc_ids.setdefault(key, doc_id) for key in keys} - {
            doc_id
        }
        for earlier_id, shared in shared_by_doc.items():
            is_rare = min(map(line_counts.get, shared)) <= config.rare_occurrences
            if is_rare or len("".join(shared)) >= min(
                config.bulk_chars, len("".join(lines)) / 2
            ):
                candidate_ids.add(earlier_id)
        min_chars = min(config.least_block_chars, len("".join(lines)))
        for earlier_id in candidate_ids:
            for block in find_common_blocks(
                IndexedLines(lines_by_id[earlier_id]), IndexedLines(lines)
            ):
                if sum(len(lines[i]) for i in block) >= min_chars:
                    deleted.update(block)
        kept_lines = (
            line for n, line in enumerate(texts[doc_id].split("\n")) if n not in deleted
        )
        expected.append((doc_id, "\n".join(kept_lines), sorted(deleted)))
    assert any(deleted for *_, deleted in expected)
    assert_same_rows(queries.line_dedup(spark, sample.folder), expected)
