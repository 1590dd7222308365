"""Vectorised word splitting and hashing with NumPy, for use inside Spark tasks.

All operations work on UTF-8 bytes. Separators are ASCII, so multi-byte characters are never split.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables for `bytes.translate` that flag the bytes belonging to a word.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

SLICE_BYTES = 1 << 20

_ROW_BYTES = 256
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that `column` holds about `size` bytes or elements, plus at most one row.

    Task memory usage then depends on the longest text rather than on Spark's batch size.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        row_ends = np.cumsum(
            length_fn(values).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        target_size = row_ends[-1:] // np.maximum(np.rint(row_ends[-1:] / size), 1) + 1
        slice_starts = np.flatnonzero(np.diff(row_ends // target_size, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def ranks_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for combining a sequence with itself into windows of `width` elements."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        yield step
        window_size += step


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` word hashes."""
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return hashes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans into one concatenated buffer."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Word offsets: text i contains the words in [bounds[i], bounds[i + 1]).
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], word_bytes: bytes = NON_SPACE) -> "Words":
        """Split texts into maximal runs of the bytes flagged in `word_bytes`."""
        data = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
        is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def shingle_starts(self, width: int) -> np.ndarray:
        """Return the start index of each `width`-word shingle that lies within a single text."""
        text_indices = self.owners()
        end_text_indices = text_indices[width - 1 :]
        return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)

    def to_arrow(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` (all by default) as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2) if indices is None else 2 * indices
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=1
        )
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = (
                chunks[starts] & _CHUNK_MASKS[np.minimum(remaining_bytes, _CHUNK_BYTES)]
            )
            return mix64(content + mix64(remaining_bytes.view(np.uint64)))

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_extra_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
        indices = np.repeat(long_words, n_extra_chunks)
        offsets = _CHUNK_BYTES * (ranks_within_groups(n_extra_chunks) + 1)
        np.add.at(
            hashes,
            indices,
            hash_chunks(self.starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes


def extract_normalised_words(texts: pa.Array) -> Words:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return Words.of([text.lower() for text in to_utf8_bytes(texts)], ALPHANUMERIC)
