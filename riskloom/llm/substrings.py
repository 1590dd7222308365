"""Exact substring deduplication of word sequences using relative Lempel-Ziv parsing.

The whole corpus is the reference. A passage index identifies the reference blocks that could give
each document a long match. Only those blocks are joined to the document, which is then factorised
against all of them. One other occurrence is enough to confirm a duplicate, so the number of blocks
grows linearly with the number of copies rather than quadratically. Hashes only select candidate
blocks; factorisation compares the actual words.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    substring,
    transform,
    when,
)

from riskloom.errors import JobError
from riskloom.llm.batches import map_batches
from riskloom.llm.documents import (
    select_keyed_texts,
    merge_spans,
    aggregate_for_skew_join,
)
from riskloom.llm.expressions import bind
from riskloom.llm.lempel_ziv import PARSED_COLUMNS, parse_documents
from riskloom.llm.passages import ENTRY_COLUMNS, passage_entries, window_entries
from riskloom.operators.joins import anti_join, semi_join, union_all
from riskloom.runtime import materialize_columnar, scratch_table

_CONTENT_KEYS = ["anchor", "digest"]


def _location_struct() -> Column:
    return struct("doc", "start", "end")


def _build_index(texts: DataFrame, entries_fn: Callable, min_words: int) -> DataFrame:
    return map_batches(
        texts, partial(entries_fn, window=min_words), ["doc"], ENTRY_COLUMNS
    )


def _find_shared_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return passages with a non-unique anchor. Only these can contain a repeated window."""
    index = _build_index(texts.withColumn("start", lit(0)), passage_entries, min_words)
    with scratch_table(index) as passages:
        shared_anchors = aggregate_for_skew_join(
            passages, ["anchor"], times=count("*")
        ).filter("times > 1")
        return materialize_columnar(
            passages.join(shared_anchors, "anchor", "left_semi")
        )


def _get_first_and_last_locations(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's `first` and `last` location and its occurrence count (`places`)."""
    aggregations = {
        "first": F.min(_location_struct()),
        "last": F.max(_location_struct()),
    }
    return aggregate_for_skew_join(entries, keys, places=count("*"), **aggregations)


def _find_other_locations(
    entries: DataFrame, key_locations: DataFrame, keys: list[str]
) -> DataFrame:
    """Pair each entry's `doc` with another location (`source`, `start`, `end`) of its key, if any."""
    other = when(_location_struct() == col("first"), col("last")).otherwise(
        col("first")
    )
    paired = entries.join(key_locations.filter("first != last"), keys).select(
        "doc", other.alias("other")
    )
    return paired.select(
        "doc", col("other.doc").alias("source"), "other.start", "other.end"
    )


def _extract_reference_blocks(
    reference_spans: DataFrame, texts: DataFrame
) -> DataFrame:
    """Merge each document's spans and extract them from their `source` as `doc`, `start`, `text`."""
    merged_spans = (
        merge_spans(reference_spans, ["doc", "source"])
        .groupBy("doc", "source")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )

    def extract_spans(text_bytes: Column) -> Column:
        return transform(
            "spans",
            lambda span: struct(
                span.start.alias("start"),
                substring(text_bytes, span.start + 1, span.end - span.start).alias(
                    "text"
                ),
            ),
        )

    sources = merged_spans.join(texts.withColumnRenamed("doc", "source"), "source")
    return sources.select(
        "doc", inline(bind(col("text").cast("binary"), extract_spans))
    )


def _find_reference_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return spans per `doc` that together cover another occurrence of each repeated window."""
    passages = _find_shared_passages(texts, min_words)
    content_locations = materialize_columnar(
        _get_first_and_last_locations(passages, _CONTENT_KEYS)
    )
    # Different passages can share windows only if they share an anchor. Two such variants reference
    # each other. Three or more are indexed per window, which also splits hot anchors.
    variants = content_locations.select("anchor", "first.*")
    anchors = materialize_columnar(
        _get_first_and_last_locations(variants, ["anchor"]).filter("places > 1")
    )
    hot_variants = variants.join(anchors.filter("places > 2"), "anchor", "left_semi")
    hot_variant_texts = _extract_reference_blocks(
        hot_variants.withColumn("source", col("doc")), texts
    )
    windows = _build_index(hot_variant_texts, window_entries, min_words)
    return union_all(
        [
            _find_other_locations(passages, content_locations, _CONTENT_KEYS),
            _find_other_locations(variants, anchors.filter("places = 2"), ["anchor"]),
            _find_other_locations(
                windows,
                _get_first_and_last_locations(windows, _CONTENT_KEYS),
                _CONTENT_KEYS,
            ),
        ]
    )


def _factorise_texts(texts: DataFrame, min_words: int) -> DataFrame:
    """Parse `texts` into `doc` and `PARSED_COLUMNS`. The input must have one row per document."""
    # The parser already has the document's own text, so an empty block is enough to trigger it.
    is_self_reference = col("doc") == col("source")
    span_bounds = {
        name: when(is_self_reference, 0).otherwise(col(name))
        for name in ("start", "end")
    }
    reference_spans = _find_reference_spans(texts, min_words).withColumns(span_bounds)
    blocks = (
        _extract_reference_blocks(reference_spans, texts)
        .groupBy("doc")
        .agg(collect_list("text").alias("blocks"))
    )
    # Every join reads the same two columns keyed by `doc`, so Spark shuffles the texts only once.
    inputs = texts.join(blocks, "doc", "left")
    parse = partial(parse_documents, min_words=min_words)
    return map_batches(inputs, parse, ["doc"], PARSED_COLUMNS)


def remove_repeated_spans(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every occurrence of each sequence of `min_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared verbatim. Occurrences may overlap or be in the
    same document. Returns for every row: doc_id, n_words, n_removed, the removed `spans` as
    half-open ranges of word indices, and the remaining `text` with its original formatting.

    A null text has no words and stays null. Rows with the same id and text count as one document,
    not as repeats of each other; a null id is treated like any other id. Other columns are ignored.
    Empty input returns no rows. Each task parses one document and its blocks at a time, regardless
    of document length.
    """
    if min_words < 1:
        raise JobError("a repeated span needs at least one word")
    texts = select_keyed_texts(docs)
    duplicate_keys = materialize_columnar(
        texts.groupBy("doc").count().filter("count > 1").select("doc")
    )
    if duplicate_keys.isEmpty():
        parsed = _factorise_texts(texts, min_words)
    else:
        # Deduplicate to avoid join fan-out: each copy of a source would emit every requested block.
        deduplicated = anti_join(texts, duplicate_keys).unionByName(
            semi_join(texts, duplicate_keys).distinct()
        )
        parsed = texts.select("doc").join(
            _factorise_texts(deduplicated, min_words), "doc"
        )
    return parsed.select("doc.doc_id", *parsed.drop("doc").columns)
