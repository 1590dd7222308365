"""Near-duplicate document detection with SimHash (Charikar 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component forms a group. Fingerprints are deduplicated first, so exact duplicates contribute only
one row to the search.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from riskloom.errors import JobError
from riskloom.llm.batches import map_batches
from riskloom.llm.components import connected_components
from riskloom.llm.documents import (
    select_keyed_rows,
    select_keyed_texts,
    aggregate_for_skew_join,
)
from riskloom.llm.hamming import BITS, find_hamming_edges
from riskloom.llm.words import Words, ranks_within_groups, slice_batches, to_utf8_bytes
from riskloom.operators.joins import first_per_key
from riskloom.runtime import materialize_columnar

SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each consecutive group of hashes, sized by `counts`."""
    bin_offsets = 256 * np.repeat(np.arange(len(counts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts))
        .reshape(-1, 256)
        .astype(np.float64)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, BITS // 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh64_intdigest
    for batch in slice_batches(batches):
        # Normalise whitespace to single spaces so that every shingle is a slice of the buffer.
        words = Words.of(
            [b" ".join(text.lower().split()) for text in to_utf8_bytes(batch["text"])]
        )
        n_words, data = words.counts(), words.data
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        first_indices = np.repeat(words.bounds[:-1], n_shingles) + ranks_within_groups(
            n_shingles
        )
        last_indices = (
            first_indices + np.repeat(np.minimum(n_words, width), n_shingles) - 1
        )
        spans = zip(
            memoryview(words.starts[first_indices]),
            memoryview(words.ends[last_indices]),
        )
        hashes = np.fromiter(
            (digest(data[a:b], SEED) for a, b in spans), "<u8", len(first_indices)
        )
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": _majority_bits(hashes, n_shingles)}
        )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc`, `fingerprint` and `leader` (the minimum `doc` in its group)."""
    if shingle_words < 1:
        raise JobError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_batches, width=shingle_words)
    fingerprints = materialize_columnar(
        map_batches(
            select_keyed_texts(docs), fingerprint_fn, ["doc"], "fingerprint bigint"
        )
    )
    distinct = materialize_columnar(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    components = connected_components(find_hamming_edges(distinct, max_distance))
    with_roots = distinct.join(
        components, col("fingerprint") == col("node"), "left"
    ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    representatives = with_roots.join(
        aggregate_for_skew_join(with_roots, ["root"], leader=F.min("first")), "root"
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "doc", "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's doc_id, 64-bit `fingerprint` and `component_id` (its group's minimum id).

    Text is ASCII-lowercased and split on ASCII whitespace. Every shingle of the full text,
    including repeats, is hashed with XXH64; a text shorter than a shingle counts as one shingle. A
    fingerprint bit is set if it is set in more than half of the hashes, so ties give 0.

    Null and empty texts have fingerprint 0 and are linked as usual. Null ids are included, but
    `component_id` is null only if every id in the group is null. Duplicate rows are preserved and
    other columns are ignored. Empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each `near_duplicate_groups` group.

    Ties between rows with the same id are broken deterministically by content.
    """
    representatives = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc = leader")
        .select("doc")
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    deduplicated = first_per_key(select_keyed_rows(docs), ["doc"], [tiebreaker])
    return deduplicated.join(representatives.distinct(), "doc", "left_semi").select(
        "row.*"
    )
