"""Word-level relative Lempel-Ziv parsing of a document against its reference blocks."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import (
    Words,
    mix64,
    shingle_hashes,
    slice_batches,
    to_utf8_bytes,
)

PARSED_COLUMNS = "n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, text string"

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_INITIAL_STRIDE = 64


class Factor(NamedTuple):
    """A match of `length` words at `start` in the document and `source` in the reference."""

    start: int
    length: int
    source: int


class ReferenceIndex:
    """An index of the `min_words`-word windows in a document and its reference blocks.

    The document is block 0, so that repeats within the document itself are also found.
    """

    def __init__(self, text: bytes, blocks: Sequence[bytes], min_words: int) -> None:
        self.words = Words.of([text, *blocks])
        self._min_words = min_words
        self._symbols = pc.dictionary_encode(self.words.to_arrow()).indices.to_numpy()
        self._block_ends = self.words.bounds[self.words.owners() + 1]
        starts = self.words.shingle_starts(min_words)
        window_hashes = shingle_hashes(
            mix64(self._symbols.astype(np.uint64) + 1), min_words
        )[starts]
        order = np.argsort(window_hashes)
        self._sources = starts[order]
        sorted_hashes = window_hashes[order]
        doc_hashes = window_hashes[starts < self.words.bounds[1]]
        self._lows = sorted_hashes.searchsorted(doc_hashes)
        self._highs = sorted_hashes.searchsorted(doc_hashes, "right")

    def _match_length(self, start: int, source: int) -> int:
        """Return the common prefix length in words at two positions, bounded by their blocks."""
        max_length = min(
            self._block_ends[start] - start, self._block_ends[source] - source
        )
        doc_symbols = self._symbols[start : start + max_length]
        source_symbols = self._symbols[source : source + max_length]
        n_matched, stride = 0, _INITIAL_STRIDE
        while n_matched < max_length:
            mismatches = (
                doc_symbols[n_matched : n_matched + stride]
                != source_symbols[n_matched : n_matched + stride]
            )
            if mismatches.any():
                return n_matched + int(mismatches.argmax())
            n_matched, stride = n_matched + stride, 4 * stride
        return int(max_length)

    def _factor_at(self, start: int) -> Factor | None:
        """Return the longest factor at `start` from any other position, or None if too short."""
        sources = self._sources[self._lows[start] : self._highs[start]]
        sources = sources[sources != start]
        longest = Factor(start, 0, start)
        while len(sources):
            length = self._match_length(start, sources[0])
            longest = max(longest, Factor(start, length, int(sources[0])))
            if start + length == self._block_ends[start]:
                break
            # A longer factor must fit in its block and match the word where this one stopped.
            sources = sources[sources + longest.length < self._block_ends[sources]]
            sources = sources[
                self._symbols[sources + length] == self._symbols[start + length]
            ]
        return longest if longest.length >= self._min_words else None

    def long_factors(self) -> Iterator[Factor]:
        """Parse the document greedily from the left; words outside the factors are literals.

        A repeat may begin inside one factor and extend fewer than `min_words` words past it. To
        catch these, the parser backtracks at each boundary to the first window that crosses it.
        The factors then cover exactly the repeated windows, regardless of the sources chosen.
        """
        # Every window matches itself in the index, so a factor needs at least one more match.
        candidate_starts = np.flatnonzero(self._highs - self._lows > 1)
        position = 0
        while (idx := candidate_starts.searchsorted(position)) < len(candidate_starts):
            start = int(candidate_starts[idx])
            position = start + 1
            if factor := self._factor_at(start):
                yield factor
                position = start + factor.length - self._min_words + 1


def remove_factors(
    text: bytes, blocks: Sequence[bytes], min_words: int
) -> tuple[list[tuple[int, int]], bytes]:
    """Return the word spans covered by long factors, and the text with those spans removed.

    Each span's trailing whitespace is removed with it. All other bytes are preserved.
    """
    reference = ReferenceIndex(text, blocks, min_words)
    spans: list[tuple[int, int]] = []
    for start, length, _ in reference.long_factors():
        extends_previous = spans and start <= spans[-1][1]
        spans.append((spans.pop()[0] if extends_previous else start, start + length))
    words = reference.words
    offsets = np.append(
        words.starts[: words.bounds[1]] - words.text_starts[0], len(text)
    )
    slice_bounds = [
        0,
        *(offsets[boundary] for span in spans for boundary in span),
        len(text),
    ]
    return spans, b"".join(
        text[start:end] for start, end in zip(slice_bounds[::2], slice_bounds[1::2])
    )


def parse_documents(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Map (doc, text, blocks) batches to doc and `PARSED_COLUMNS`. Null blocks mean no repeats."""
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.binary())
        parsed = [
            ([], text) if blocks is None else remove_factors(text, blocks, min_words)
            for text, blocks in zip(texts.to_pylist(), batch["blocks"].to_pylist())
        ]
        spans, deduplicated_texts = zip(*parsed)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_words": Words.of(to_utf8_bytes(texts)).counts(),
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, _SPANS),
                "text": pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
            }
        )
