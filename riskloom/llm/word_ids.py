"""Encode individual words for tokenizers that split on whitespace and discard it."""

import re
import string
from collections.abc import Sequence

from tokenizers import Tokenizer

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_WHITESPACE_PROBE_TEXT = " It's one\ttwo,\n\n3  (four)\r\nfive\x0bsix\x0c. Señor McCoy!"


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Return the token ids of each text, without adding special tokens."""
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class WordEncoder:
    """An equivalent of `encode_texts` optimised for individual words.

    A tokenizer spends most of its time on normalisation and pre-tokenisation, where it tracks every
    offset. Words of Latin letters skip both: each letter's normalised mid-word form and the
    trailing punctuation that gets split off are precomputed, so the word is passed directly to the
    tokenizer's model. All other words fall back to the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._spellings = {}
        for letter in _LATIN_LETTERS:
            if match := re.fullmatch("a([^ ]+)a", " ".join(self._split(f"a{letter}a"))):
                self._spellings[ord(letter)] = match[1]
        punctuation = [
            p
            for p in _TRAILING_PUNCTUATION
            if self._split(f"a{p}") == ["a", *self._split(p)]
        ]
        self._mark_ids = dict(
            zip(["", *punctuation], encode_texts(tokenizer, ["", *punctuation]))
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        has_token_conflict = any(
            not text.strip(_LATIN_LETTERS + _TRAILING_PUNCTUATION)
            for text in added_tokens
        )
        self._letters = "" if has_token_conflict else "".join(map(chr, self._spellings))

    def __call__(self, words: Sequence[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        encoded = []
        for word in words:
            suffix = word.lstrip(self._letters)
            if suffix in self._mark_ids:
                normalised = word.removesuffix(suffix).translate(self._spellings)
                encoded.append(
                    [token.id for token in tokenize(normalised)]
                    + self._mark_ids[suffix]
                )
            else:
                encoded.append(
                    self._tokenizer.encode(word, add_special_tokens=False).ids
                )
        return encoded

    def matches_whole_texts(self) -> bool:
        """Check that per-word and whole-text encoding agree on a sample with mixed whitespace."""
        per_word_ids = [
            token_id for ids in self(_WHITESPACE_PROBE_TEXT.split()) for token_id in ids
        ]
        return [per_word_ids] == encode_texts(self._tokenizer, [_WHITESPACE_PROBE_TEXT])

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenise `text` into the segments passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [segment for segment, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
