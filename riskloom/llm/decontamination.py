"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al. 2008).

Each window of a benchmark item is a set of shingles tagged with their offsets. A document span
missing at most m of them must contain at least one of any m + 1. So only a window's prefix, its
m + 1 shingles that are rarest in the corpus, is joined with the documents. Length and position
filters then prune candidates, and the rest are verified word by word.

The corpus is scanned twice, to count and to probe. Its texts are not shuffled for the search.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from riskloom.errors import JobError
from riskloom.llm import probes
from riskloom.llm.batches import map_batches
from riskloom.llm.documents import (
    select_keyed_texts,
    merge_spans,
    aggregate_for_skew_join,
    exclude_documents,
)
from riskloom.runtime import materialize_columnar
from riskloom.schema import require_columns


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark window to a document span.

    A window is `window_words` consecutive words of an item, or all of a shorter item. It matches
    a span of equal length that has at least the fraction `containment` of its shingles at the same
    offsets. A containment of 1 requires identical words; lower values allow substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise JobError(
                "windows and shingles need words, and containment must be in (0, 1]"
            )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct windows, with a `window` id shared by identical windows."""
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    items = benchmark.select("item_id", "text")
    sizes = {"window_words": config.window_words, "shingle_words": config.shingle_words}
    extract_windows = partial(probes.item_windows, **sizes)
    windows = map_batches(
        items, extract_windows, ["item_id"], probes.WINDOW_COLUMNS
    ).distinct()
    return windows.withColumn("window", unhex(md5(array_join("words", " "))))


def _build_bloom_filter(
    shingles: DataFrame, widths: tuple[int, ...]
) -> probes.BloomFilter:
    """Build a Bloom filter on `shingle`, collecting at most `BLOOM_FILTER_CELLS` rows."""
    cell = (
        shiftright("shingle", 6).bitwiseAND(probes.BLOOM_FILTER_CELLS - 1).alias("cell")
    )
    bits = bit_or(expr("shiftleft(1L, int(shingle & 63))")).alias("bits")
    cells = shingles.groupBy(cell).agg(bits).toArrow()
    return probes.BloomFilter(
        widths, cells["cell"].to_numpy(), cells["bits"].to_numpy()
    )


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, widths: tuple[int, ...], containment: float
) -> DataFrame:
    """Return one row per prefix `shingle` of each window, with the minimum overlap in `needed`."""
    n_shingles = size("shingles")
    distinct_windows = windows.select("window", "words", "shingles").distinct()
    shingles = distinct_windows.select(
        "window",
        "words",
        n_shingles.alias("n_shingles"),
        ceil(n_shingles * lit(containment).cast("decimal(10, 9)")).alias("needed"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    count_shingles = partial(
        probes.shingle_counts, sieve=_build_bloom_filter(shingles, widths)
    )
    partial_counts = map_batches(
        texts.select("text"), count_shingles, [], "shingle bigint, times bigint"
    )
    frequency_order = Window.partitionBy("window").orderBy(
        asc_nulls_first("times"), "shingle", "offset"
    )
    return (
        shingles.join(
            aggregate_for_skew_join(partial_counts, ["shingle"], times=F.sum("times")),
            "shingle",
            "left",
        )
        .withColumn("rarer", row_number().over(frequency_order) - 1)
        # A shingle absent from the corpus counts towards the prefix length but needs no probe.
        .filter("n_shingles - rarer >= needed and times > 0")
        .drop("rarer", "times")
    )


def _count_matching_shingles() -> Column:
    """Count the window's shingles that appear at the same offset in the candidate span."""
    width = size("words") - col("n_shingles") + 1
    shift = col("lead") - col("offset")
    matching_positions = F.filter(
        sequence(lit(1), "n_shingles"),
        lambda pos: F.slice("words", pos, width)
        == F.slice("context", shift + pos, width),
    )
    return size(matching_positions)


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, ...]:
    """Return each row's (doc, n_words), the matches (doc, start, end, window) and item windows."""
    texts = select_keyed_texts(docs)
    windows = materialize_columnar(_build_item_windows(benchmark, config))
    width = size("words") - size("shingles") + 1
    widths = tuple(windows.agg(collect_set(width)).first()[0])
    prefixes = materialize_columnar(
        _build_prefix_index(windows, texts, widths, config.containment)
    )
    bloom_filter = _build_bloom_filter(prefixes, widths)
    context_words = config.window_words - 1
    probe = partial(probes.document_probes, sieve=bloom_filter, reach=context_words)
    probe_results = materialize_columnar(
        map_batches(texts, probe, ["doc"], probes.PROBE_COLUMNS)
    )
    start = col("position") - col("offset")
    end = start + size("words")
    # The shingle's position determines the window's span, which must lie within the text.
    in_bounds = (start >= 0) & (end <= col("n_words"))
    matches = (
        probe_results.join(prefixes, "shingle")
        .filter(when(in_bounds, _count_matching_shingles() >= col("needed")))
        .select("doc", start.alias("start"), end.alias("end"), "window")
    )
    return (
        probe_results.filter("shingle is null").select("doc", "n_words"),
        matches,
        windows,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the matched word `spans` and sorted `item_ids` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    counts as a hit if it lies in a span that matches a window of `benchmark` (item_id, text).

    Null and empty texts have no words, and such items have no windows. An item with a null id can
    match but is not listed; a duplicate id is listed once. Rows with null document ids and
    duplicate rows each get an output row. Other columns are ignored. An empty corpus yields no
    rows, and an empty benchmark yields no hits.
    """
    word_counts, matches, windows = _find_window_matches(docs, benchmark, config)
    # Deduplicate first: duplicate rows yield identical matches, which would all go to one task.
    item_matches = matches.distinct().join(
        windows.select("window", "item_id"), "window"
    )
    hits = aggregate_for_skew_join(
        merge_spans(item_matches, ["doc"], items=collect_set("item_id")),
        ["doc"],
        n_hit=F.sum(col("end") - col("start")),
        spans=sort_array(collect_list(struct("start", "end"))),
        item_ids=sort_array(array_distinct(flatten(collect_list("items")))),
    )
    return word_counts.join(hits, "doc", "left").select(
        "doc.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows for which `find_contamination` has no hits, with all columns unchanged."""
    _, matches, _ = _find_window_matches(docs, benchmark, config)
    return exclude_documents(docs, matches)
