"""SentencePiece encoding and decoding of DataFrames, each in a single pass without a shuffle.

Text is normalised with the model's own rules, then segmented by `viterbi`. If no piece spans a word
and the following space, words are independent and each task encodes a distinct word only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import map_batches
from riskloom.llm.piece_model import SPACE_MARK, PieceModel
from riskloom.llm.viterbi import Segmenter
from riskloom.llm.word_cache import CACHED_SLICE_BYTES, WordCache
from riskloom.llm.words import slice_batches, to_utf8_bytes
from riskloom.schema import require_columns


class PieceEncoder:
    """Encode an Arrow array of texts into lists of token ids."""

    def __init__(self, model: PieceModel) -> None:
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._cache = WordCache(Segmenter(model))
        spans_words = any(" " in piece.lstrip(" ") for piece in model.pieces)
        self._by_word = " " in model.pieces and not spans_words

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        space_marker = SPACE_MARK.encode()
        normalised = [
            self._normalize(text).replace(space_marker, b" ")
            for text in to_utf8_bytes(texts)
        ]
        data = b"".join(normalised)
        text_starts = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        if self._by_word:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        return self._cache.encode(words, offsets.searchsorted(text_starts))


class PieceDecoder:
    """Decode an Arrow array of token id lists into texts."""

    def __init__(self, model: PieceModel) -> None:
        self._unknown_id = model.unknown_id
        # The second half of the lookup table holds each id's surface form at the start of a text.
        initial_surfaces = list(model.surfaces)
        if model.adds_space:
            for piece_id, _ in model.pieces.values():
                initial_surfaces[piece_id] = initial_surfaces[piece_id].removeprefix(
                    b" "
                )
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_visible)
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        visible_indices = np.flatnonzero(np.append(self._is_visible[ids], True))
        first_visible = visible_indices[visible_indices.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        pieces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        texts = [
            data.decode(errors="replace")
            for data in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    encode = PieceEncoder(model)
    decode = PieceDecoder(model)
    for batch in slice_batches(batches, size=CACHED_SLICE_BYTES):
        ids = encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trips": pc.equal(decode(ids), batch["text"].fill_null("")),
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    decode = PieceDecoder(model)
    for batch in slice_batches(batches, "ids"):
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": decode(batch["ids"])})


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row's full text, returning `doc_id`, `ids`, `n_tokens` and `round_trips`.

    A text does not round-trip if normalisation changes it, or if it contains an out-of-vocabulary
    character or the model's space marker. Null and empty texts produce no ids and do round-trip.
    Ties between paths are broken in favour of the longer last piece. Null ids and duplicate rows
    each produce an output row. Other columns are ignored, and empty input produces empty output.
    """
    require_columns(docs, ["doc_id", "text"], "the table of documents")
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = "ids array<int>, n_tokens bigint, round_trips boolean"
    return map_batches(texts, partial(_encode_batches, model=model), ["doc_id"], schema)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null list decodes to null. Control ids produce no text, null and out-of-vocabulary ids decode
    as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    require_columns(encoded, ["doc_id", "ids"], "the table of ids")
    rows = encoded.select("doc_id", col("ids").cast("array<bigint>"))
    return map_batches(
        rows, partial(_decode_batches, model=model), ["doc_id"], "text string"
    )
