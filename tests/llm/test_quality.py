import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from riskloom.errors import JobError
from riskloom.llm import queries, queries_sql
from riskloom.llm.binomial import binomial_cdf
from riskloom.llm.quality import (
    FalseRejectionBound,
    Rule,
    apply_cutoffs,
    calibrate_cutoffs,
    evaluate_quality,
)
from riskloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    documents,
    final_plan,
    edge_case_documents,
    random_text,
    split_on_whitespace,
    sliding_windows,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
NOISE_RULES = [Rule("noise", "noise")]


def exact_binomial_cdf(successes: int, trials: int, probability: Fraction) -> float:
    p_num = probability.numerator
    q_num = probability.denominator - probability.numerator
    total = sum(
        math.comb(trials, k) * p_num**k * q_num ** (trials - k)
        for k in range(successes + 1)
    )
    return total / probability.denominator**trials


def reference_signals(text):
    words = split_on_whitespace(text)
    ngram_counts = Counter(sliding_windows(words, 5))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(words, 5))
        if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(5)})
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def holdout(spark, rows):
    """Build the signals and labels DataFrames from (stratum, noise, label) tuples."""
    rows_with_ids = [(n, *row, False) for n, row in enumerate(rows)]
    schema = (
        "doc_id bigint, stratum string, noise double, quality int, base_failed boolean"
    )
    holdout_df = create_local_dataframe(spark, rows_with_ids, schema)
    return holdout_df.drop("quality"), holdout_df.select("doc_id", "quality")


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 1),
        (1, 1),
        (0, 300),
        (3, 300),
        (60, 60),
        (1100, 5000),
        (1250, 5000),
    ]
    counts_df = create_local_dataframe(spark, cases, "k bigint, n bigint")
    for k, n, actual in counts_df.select(
        "*", binomial_cdf(col("k"), col("n"), 0.25)
    ).collect():
        assert actual == pytest.approx(
            exact_binomial_cdf(k, n, Fraction(1, 4)), rel=1e-9, abs=0
        )


def test_calibration_selects_best_cutoffs_within_false_rejection_bound(spark):
    rng = random.Random(1)
    strata = [None, *"abcdefghijk"]
    rows = [(stratum, rng.random(), 1) for stratum in strata for _ in range(400)]
    rows += [
        (stratum, rng.uniform(0.7, 1), 0) for stratum in strata for _ in range(600)
    ]
    rows += [("few", 0.1, 1)] * 20 + [("few", 0.9, 0)] * 20
    result = calibrate_cutoffs(
        *holdout(spark, rows), NOISE_RULES, FalseRejectionBound(0.1, 0.95)
    ).collect()
    assert {row.stratum for row in result} == set(strata)
    for row in result:
        stratum_rows = [
            (noise, label) for stratum, noise, label in rows if stratum == row.stratum
        ]
        candidates = []
        for cutoff in NOISE_RULES[0].cutoffs[80:]:
            rejected = Counter(label for noise, label in stratum_rows if noise > cutoff)
            if exact_binomial_cdf(rejected[1], 400, Fraction(1, 10)) <= 0.05 / (
                len(strata) + 1
            ):
                candidates.append((rejected[0] - rejected[1], cutoff))
        assert row.cutoff == max(candidates)[1]
        # Noise is uniform on [0, 1) for good documents, so the true false rejection rate is known.
        assert 1 - row.cutoff <= 0.1


def test_value_equal_to_cutoff_passes(spark):
    signals_df, _ = holdout(
        spark, [("a", 0.5, 1), ("a", 0.51, 1), ("b", 0.9, 1), ("a", None, 1)]
    )
    schema = "stratum string, rule string, cutoff double"
    cutoffs_df = create_local_dataframe(spark, [("a", "noise", 0.5)], schema)
    result = apply_cutoffs(signals_df, cutoffs_df, NOISE_RULES).select(
        "doc_id", "kept", "failed_rules"
    )
    assert_same_rows(
        result, [(0, True, []), (1, False, ["noise"]), (2, True, []), (3, True, [])]
    )


def test_signals_and_filter_decisions_on_edge_case_rows(spark):
    rng = random.Random(2)
    good_rows = [(n, random_text(n, 40)) for n in range(700)]
    # Synthetic low-quality documents with a high symbol ratio.
    noisy_rows = [
        (1000 + n, random_text(n, 40).replace(" ", "### ")) for n in range(20)
    ]
    repetitive_rows = [
        (2000 + n, "".join(rng.choices(["a ", "b\n"], k=n))) for n in range(60)
    ]
    edge_rows = [
        (3000, "a\n \n \na\na \n"),
        (3001, f"{random_text(1, 5)} {random_text(2, 40)} {random_text(1, 5)}"),
    ]
    rows = good_rows + noisy_rows + repetitive_rows + edge_rows + edge_case_documents()
    labels = (
        [(n, 1) for n, _ in good_rows]
        + [(n, 0) for n, _ in noisy_rows]
        + [(None, 0), (0, 0), (1, None)]
    )
    result = evaluate_quality(
        documents(spark, rows), create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    expected = [(n, *reference_signals(text)) for n, text in rows]
    expected = [
        (*row, not row[-1] and row[0] not in dict(noisy_rows)) for row in expected
    ]
    assert_same_rows(result.select("doc_id", *columns), expected)


def test_empty_input(spark):
    assert_same_rows(
        evaluate_quality(
            documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
        ),
        [],
    )


def test_zero_false_rejection_bound_raises():
    with pytest.raises(JobError):
        FalseRejectionBound(false_rejection=0.0)


def test_query_matches_reference_sql(spark, sample):
    result = queries.quality_rules(spark, sample.folder)
    assert "Python" not in final_plan(result)
    assert_same_rows(
        result.drop("kept", "failed_rules"), sample.sql(queries_sql.QUALITY_SIGNALS_SQL)
    )
