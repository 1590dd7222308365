"""Quality rules whose cutoffs are certified on labelled documents (Angelopoulos et al. 2021).

A rule rejects a document whose measure is above a cutoff. Every cutoff of a fixed grid is a
hypothesis: "it rejects too many good documents of this stratum". An exact binomial test on the
labelled documents has to refute that before the cutoff may be used. Nothing is fitted beforehand,
so all labels serve as the holdout. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    size,
    struct,
    when,
)

from riskloom.errors import JobError
from riskloom.llm.binomial import binomial_cdf
from riskloom.llm.documents import binary_labels
from riskloom.llm.signals import text_signals
from riskloom.operators.joins import first_per_key, lookup_join
from riskloom.runtime import materialize, materialize_columnar
from riskloom.schema import quoted, require_columns

# Documents that fail this are dropped whatever the labels say.
BASE_FAILURE_CONDITION = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A `measure`, as SQL over the text signals, and the ascending `cutoffs` to try for it."""

    name: str
    measure: str
    cutoffs: tuple[float, ...] = tuple(step / 100 for step in range(1, 100))


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)"),
    Rule("capitals", "try_divide(n_capitals, word_chars)"),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)"),
    Rule("short_words", "try_divide(n_words, word_chars)"),
    Rule(
        "long_words", "try_divide(word_chars, n_words)", tuple(map(float, range(5, 41)))
    ),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """With this `confidence`, no stratum loses more than `false_rejection` of its good documents.

    It speaks of the documents that pass the base rules, and holds if the labelled ones are an
    independent random sample of those.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise JobError(
                "false_rejection must be in (0, 1) and confidence in (0.5, 1)"
            )


def compute_quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """For every row: doc_id, `stratum`, the counts of `text_signals` and `base_failed`."""
    require_columns(docs, ["doc_id", "text", stratum], "the table of documents")
    # As the output of a generator, the struct is computed once and not once per field.
    signals = inline(array(text_signals(col("text"))))
    rows = docs.select("doc_id", col(quoted(stratum)).alias("stratum"), signals)
    return rows.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))


def _count_exceeded_cutoffs(rule: Rule) -> Column:
    return size(F.filter(lit(list(rule.cutoffs)), lambda cut: expr(rule.measure) > cut))


def _count_rejections(
    signals: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Per stratum, rule and cutoff: the good documents, and the good and bad ones it rejects."""
    holdout = signals.filter("not base_failed").join(
        binary_labels(labels, "quality"), "doc_id"
    )
    names = lit([rule.name for rule in rules])
    exceeded = map_from_arrays(names, array(*map(_count_exceeded_cutoffs, rules)))
    grids = map_from_arrays(names, array(*(lit(list(rule.cutoffs)) for rule in rules)))
    good = col("label") == 1
    rejected = col("step") < col("exceeded")

    def documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        holdout.select("stratum", "label", explode(exceeded).alias("rule", "exceeded"))
        .groupBy("stratum", "label", "rule", "exceeded")
        .count()
        .select("*", posexplode(grids[col("rule")]).alias("step", "cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            documents(good).alias("n_good"),
            documents(good & rejected).alias("good_rejected"),
            documents(~good & rejected).alias("bad_rejected"),
        )
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """The cutoff of each stratum and rule, with its counts on the holdout and its `p_value`.

    The rules share the allowed false rejection equally. The chance of error is divided among all
    pairs of stratum and rule (Bonferroni). Within a pair, p-values rise as the cutoff tightens, so
    its cutoffs are a fixed sequence of tests and need no further correction.

    Of the certified cutoffs, the one that rejects most bad documents net of good ones is taken,
    the loosest of equals. A rule that gains nothing in a stratum has no row and is off there.
    """
    counts = materialize(_count_rejections(signals, labels, rules))
    families = counts.select("stratum", "rule").distinct().count()
    level = (1 - guarantee.confidence) / max(families, 1)
    risk = guarantee.false_rejection / len(rules)
    errors = col("good_rejected")
    trials = col("n_good")
    # From the mean on, the p-value is at least a half, and its long sum can be spared.
    p_value = when(errors < risk * trials, binomial_cdf(errors, trials, risk))
    gain = col("bad_rejected") - errors
    useful = counts.withColumn("p_value", p_value).filter(
        (col("p_value") <= level) & (gain > 0)
    )
    return first_per_key(useful, ["stratum", "rule"], [gain.desc(), desc("cutoff")])


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the `failed_rules` of each row, and `kept` if it fails neither those nor the base."""
    by_rule = map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    limited = lookup_join(signals, cutoffs.groupBy("stratum").agg(by_rule), ["stratum"])
    verdicts = (when(expr(r.measure) > col("cutoffs")[r.name], r.name) for r in rules)
    return (
        limited.withColumn("failed_rules", array_compact(array(*verdicts)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Measure all documents, certify cutoffs on `labels` (doc_id, quality) and apply them.

    Returns one row per input row, repeats included. Null and empty texts fail the base rules. A
    measure equal to its cutoff passes. A null stratum is a stratum; one with too few labels gets
    the base rules alone. Null ids and labels certify nothing, and of conflicting labels "good"
    counts. Other columns are ignored, and no rows give no rows.
    """
    signals = materialize_columnar(compute_quality_signals(docs, stratum))
    return apply_cutoffs(
        signals, calibrate_cutoffs(signals, labels, rules, guarantee), rules
    )
