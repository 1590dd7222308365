import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.word_cache import WordCache
from riskloom.llm.words import (
    Words,
    extract_normalised_words,
    shingle_hashes,
    slice_batches,
    to_utf8_bytes,
)
from tests.llm.corpus import ascii_lower, split_on_whitespace, sliding_windows

TEXTS = st.lists(
    st.none() | st.text("abZ9é😀\x00_ \n\x0b\u00a0", max_size=40), max_size=6
)
SIMILAR_WORDS = st.lists(
    st.sampled_from(["a", "a\x00", "b" * 8, "b" * 9, "b" * 16 + "c"])
)


def group_words_by_text(words: Words) -> list[list[str]]:
    flat_words = words.to_arrow().to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    column = pa.array(texts, pa.string())
    assert group_words_by_text(Words.of(to_utf8_bytes(column))) == [
        split_on_whitespace(text) for text in texts
    ]
    expected_normalised = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert group_words_by_text(extract_normalised_words(column)) == expected_normalised


@given(SIMILAR_WORDS, st.integers(1, 7))
def test_hashes_match_iff_shingles_are_equal(words, width):
    hashes = shingle_hashes(
        Words.of([" ".join(words).encode()]).hashes(), width
    ).tolist()
    shingles = sliding_windows(words, width)
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_slices_preserve_rows_and_fit_size_limit_excluding_largest_row():
    texts = ["a" * 300] * 40 + ["b" * 50_000, None, ""] + ["c" * 300] * 40
    batches = list(slice_batches([pa.record_batch({"text": texts})], size=4000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        sum(sorted(map(len, to_utf8_bytes(batch["text"])))[:-1]) <= 4000
        for batch in batches
    )


def test_full_cache_still_encodes_every_word():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return [list(word.encode()) for word in words]

    cache = WordCache(encode, capacity_bytes=100)
    for words in (["a", "b", "a"], [f"w{n}" for n in range(50)] + ["b"], ["w7", "a"]):
        ids = cache.encode(
            pa.array(words, pa.large_string()), np.array([0, 0, len(words)])
        )
        assert ids.to_pylist() == [[], list("".join(words).encode())]
    assert (
        encoded_words.count("a"),
        encoded_words.count("b"),
        encoded_words.count("w7"),
    ) == (1, 1, 2)
