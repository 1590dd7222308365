"""Cache token ids so that each distinct word is tokenised once per task."""

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each slice scans the whole cache, so slices must be large enough to amortise that cost.
CACHED_SLICE_BYTES = 3 << 20

_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 4096


class WordCache:
    """An Arrow-backed cache mapping words to token ids.

    The `encode` callback receives cache misses in sorted order. Once full, the cache stops adding
    entries; frequent words tend to appear early, so they are already cached by then.
    """

    def __init__(
        self,
        encode: Callable[[Sequence[str]], Sequence[Sequence[int]]],
        capacity_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where text i is `words[offsets[i]:offsets[i + 1]]`."""
        dict_array = pc.dictionary_encode(words)
        cache_indices = self._places(dict_array.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(dict_array.dictionary.take(misses))]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = self._extended(dict_array.dictionary.take(misses))
        ids_by_word = ids.take(cache_indices).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1. The hash table is built on the smaller side."""
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        return cache_indices

    def _extended(self, new_words: pa.Array) -> pa.ListArray:
        """Return the cached ids followed by those of `new_words`, caching them if they fit."""
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [self._ids, *(pa.array(self._encode(b), TOKEN_IDS_TYPE) for b in batches)]
        )
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._capacity_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids
