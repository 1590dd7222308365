"""Content-defined chunking of texts into passages, so that duplicates can be looked up by hash.

A window's anchor is the minimum hash of its shingles (its minimizer). Identical windows have the
same anchor regardless of position. A passage spans the consecutive windows that share one
occurrence of their anchor, so each window belongs to exactly one passage and no passage contains
the same window twice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm.words import (
    Words,
    doubling_steps,
    shingle_hashes,
    slice_batches,
    to_utf8_bytes,
)

# Index entry schema, excluding `doc`: the anchor, a digest of the words, and their byte span.
ENTRY_COLUMNS = "anchor bigint, digest bigint, start int, end int"


def _compute_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and window anchors, both indexed by starting word."""
    # Longer shingles produce fewer chance matches; shorter ones produce fewer passages.
    width = (window + 2) // 3
    minimizers = shingles = shingle_hashes(hashes, width)
    for step in doubling_steps(window - width + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return shingles, minimizers


def _build_index_entries(
    batch: pa.RecordBatch,
    words: Words,
    anchors: np.ndarray,
    digests: np.ndarray,
    first_indices: np.ndarray,
    last_indices: np.ndarray,
) -> pa.RecordBatch:
    """Build index entries for the word spans from `first_indices` to `last_indices`, inclusive."""
    row_indices = words.bounds.searchsorted(first_indices, "right") - 1
    doc_offsets = (words.text_starts[:-1] - batch["start"].to_numpy())[row_indices]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row_indices),
            "anchor": anchors.view(np.int64),
            "digest": digests.view(np.int64),
            "start": (words.starts[first_indices] - doc_offsets).astype(np.int32),
            "end": (words.ends[last_indices] - doc_offsets).astype(np.int32),
        }
    )


def passage_entries(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one index entry per passage. Each input `text` begins at byte `start` of its `doc`."""
    for batch in slice_batches(batches):
        words = Words.of(to_utf8_bytes(batch["text"]))
        hashes, starts = words.hashes(), words.shingle_starts(window)
        shingles, anchors = (
            values[starts] for values in _compute_anchors(hashes, window)
        )
        ends_passage = np.ones(len(starts), np.bool_)
        ends_passage[:-1] = (np.diff(words.owners()[starts]) > 0) | (
            anchors[1:] != anchors[:-1]
        )
        ends_passage |= shingles == anchors
        first_indices = starts[np.roll(ends_passage, 1)]
        last_indices = starts[ends_passage] + window - 1
        view = memoryview(hashes)
        spans = zip(first_indices.tolist(), last_indices.tolist())
        digests = [
            xxhash.xxh3_64_intdigest(view[first : last + 1]) for first, last in spans
        ]
        yield _build_index_entries(
            batch,
            words,
            anchors[ends_passage],
            np.array(digests, np.uint64),
            first_indices,
            last_indices,
        )


def window_entries(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one index entry per window, in the same format as `passage_entries`."""
    for batch in slice_batches(batches):
        words = Words.of(to_utf8_bytes(batch["text"]))
        hashes = words.hashes()
        starts = words.shingle_starts(window)
        anchors = _compute_anchors(hashes, window)[1]
        digests = shingle_hashes(hashes, window)
        yield _build_index_entries(
            batch, words, anchors[starts], digests[starts], starts, starts + window - 1
        )
