"""Executor-side decontamination: shingle benchmark windows and locate the shingles in documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.words import (
    Words,
    extract_normalised_words,
    ranks_within_groups,
    shingle_hashes,
    slice_batches,
)

WINDOW_COLUMNS = "words array<string>, shingles array<bigint>"
PROBE_COLUMNS = (
    "n_words bigint, shingle bigint, position int, lead int, context array<string>"
)

# The Bloom filter has 2^21 64-bit cells (16 MB), regardless of the benchmark size.
BLOOM_FILTER_CELLS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A single-hash Bloom filter over shingles of the given `widths`, stored as its non-zero cells.

    It only prefilters the join input by dropping shingles that cannot match. The false positive
    rate rises as the filter fills up.
    """

    widths: tuple[int, ...]
    cells: np.ndarray
    bits: np.ndarray

    def sift(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its words, candidate shingles and their first word indices."""
        bitset = np.zeros(BLOOM_FILTER_CELLS, np.int64)
        bitset[self.cells] = self.bits
        for batch in slice_batches(batches):
            words = extract_normalised_words(batch["text"])
            hashes = words.hashes()
            candidates = [np.empty((2, 0), np.int64)]
            for width in self.widths:
                starts = words.shingle_starts(width)
                shingles = shingle_hashes(hashes, width).view(np.int64)[starts]
                cells = bitset[(shingles >> 6) & (BLOOM_FILTER_CELLS - 1)]
                hit_indices = np.flatnonzero((cells >> (shingles & 63)) & 1)
                candidates.append(
                    np.stack([shingles[hit_indices], starts[hit_indices]])
                )
            yield batch, words, *np.hstack(candidates)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + ranks_within_groups(lengths)


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def _extract_word_sequences(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Return a list of consecutive words for each start index and length."""
    return _to_list_array(
        words.to_arrow(_expand_ranges(starts, lengths)).cast(pa.string()), lengths
    )


def item_windows(
    batches: Iterator[pa.RecordBatch], window_words: int, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Expand each (item_id, text) into one row of `item_id` and `WINDOW_COLUMNS` per window."""
    for batch in slice_batches(batches):
        words = extract_normalised_words(batch["text"])
        hashes = words.hashes()
        row_indices = words.owners()
        window_sizes = np.minimum(words.counts(), window_words)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            starts = words.shingle_starts(size)
            starts = starts[window_sizes[row_indices[starts]] == size]
            width = min(shingle_words, size)
            counts = np.full(len(starts), size - width + 1)
            shingles = shingle_hashes(hashes, width).view(np.int64)[
                _expand_ranges(starts, counts)
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(row_indices[starts]),
                    "words": _extract_word_sequences(
                        words, starts, np.full(len(starts), size)
                    ),
                    "shingles": _to_list_array(shingles, counts),
                }
            )


def shingle_counts(
    batches: Iterator[pa.RecordBatch], sieve: BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Yield each `shingle` that passes the Bloom filter, with its per-slice count in `times`."""
    for _, _, shingles, _ in sieve.sift(batches):
        yield pa.record_batch(
            list(np.unique(shingles, return_counts=True)), ["shingle", "times"]
        )


def document_probes(
    batches: Iterator[pa.RecordBatch], sieve: BloomFilter, reach: int
) -> Iterator[pa.RecordBatch]:
    """Expand each (doc, text) into `doc` and `PROBE_COLUMNS` per shingle passing the Bloom filter.

    `context` holds the words within `reach` of the shingle's first word, and `lead` is how many of
    them precede it. Each input row also produces one row with a null shingle that carries its word
    count.
    """
    for batch, words, shingles, starts in sieve.sift(batches):
        row_indices = words.bounds.searchsorted(starts, "right") - 1
        word_counts = words.counts()
        positions = starts - words.bounds[row_indices]
        prefix_lengths = np.minimum(positions, reach)
        context_lengths = prefix_lengths + np.minimum(
            word_counts[row_indices] - positions, reach + 1
        )
        probes = pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "n_words": word_counts[row_indices],
                "shingle": shingles,
                "position": positions.astype(np.int32),
                "lead": prefix_lengths.astype(np.int32),
                "context": _extract_word_sequences(
                    words, starts - prefix_lengths, context_lengths
                ),
            }
        )
        yield probes
        null_columns = [
            pa.nulls(len(batch), column.type) for column in probes.columns[2:]
        ]
        yield pa.record_batch(
            [batch["doc"], word_counts, *null_columns], schema=probes.schema
        )
