import random
import struct
import weakref

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.errors import DataError
from riskloom.llm import queries
from riskloom.llm.piece_model import parse_piece_model
from riskloom.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from riskloom.llm.viterbi import Segmenter
from riskloom.llm.vocabularies import PIECE_BPE, load_piece_model, vocabulary_path
from riskloom.runtime import create_local_dataframe
from tests.llm.corpus import documents, edge_case_documents
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    "  a  b\n\nc ",
    " " * 70 + "x",
    "a▁b",
    "ｆｕｌｌ ﬁ 12345",
    "<s> <0x41>",
    "f();\r\n" * 3,
]


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark, vocabulary_path(PIECE_BPE))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def make_unigram_model(scores: dict[str, float], kind: int = 1) -> bytes:
    """Serialize a synthetic unigram model with an `<unk>` piece and no byte-fallback pieces."""

    def encode_field(field_number: int, data: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(data)]) + data

    def serialize_piece(text: str, score: float, kind: int) -> bytes:
        fields = (
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, kind])
        )
        return encode_field(1, fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, kind) for entry in scores.items()
    )


def test_segmenter_is_freed_immediately_when_unreferenced(model):
    segmenter = Segmenter(model)
    segmenter([" some words"])
    segmenter_ref = weakref.ref(segmenter)
    del segmenter
    assert segmenter_ref() is None


def test_ids_match_sentencepiece_on_random_piece_sequences(model, library):
    rng, pieces = random.Random(0), list(model.pieces)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(3000)]
    texts += [
        "".join(rng.choices("aaer -=\n🦩", k=rng.randint(0, 60))) for _ in range(1000)
    ]
    ids = PieceEncoder(model)(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert PieceDecoder(model)(ids).to_pylist() == texts


@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("abc ", max_size=20), max_size=5),
)
def test_unigram_viterbi_path_matches_sentencepiece(scores, texts):
    serialized = make_unigram_model(scores)
    result = PieceEncoder(parse_piece_model(serialized))(pa.array(texts, pa.string()))
    processor = SentencePieceProcessor(model_proto=serialized)
    assert result.to_pylist() == [processor.encode(text) for text in texts]


def test_rejects_unsupported_and_invalid_models():
    with pytest.raises(DataError, match="user-defined"):
        parse_piece_model(make_unigram_model({"a": -1}, kind=4))
    with pytest.raises(DataError, match="not a SentencePiece model"):
        parse_piece_model(b"plain text")


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    rows = list(enumerate(EDGE_CASE_TEXTS)) + edge_case_documents()
    id_lists = [library.encode(text or "") for _, text in rows]
    encoded_df = encode_pieces(documents(spark, rows), model)
    expected = [
        (n, ids, len(ids), text != "a▁b") for (n, text), ids in zip(rows, id_lists)
    ]
    assert_same_rows(encoded_df, expected)
    expected_decoded = [(n, (text or "").replace("▁", " ")) for n, text in rows]
    assert_same_rows(decode_pieces(encoded_df, model), expected_decoded)


def test_decodes_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    id_lists = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [library.piece_to_id("<0xFF>"), word_id],
        [2],
        [],
    ]
    rows = [*enumerate(id_lists), (7, None), (8, [None, -1, 2**40])]
    result = decode_pieces(
        create_local_dataframe(spark, rows, "doc_id int, ids array<bigint>"), model
    )
    expected = [
        *enumerate(map(library.decode, id_lists)),
        (7, None),
        (8, library.decode([0, 0, 0])),
    ]
    assert_same_rows(result, expected)


def test_empty_input(spark, model):
    assert_same_rows(
        decode_pieces(encode_pieces(documents(spark, []), model), model), []
    )


def test_query_matches_sentencepiece_and_round_trips(spark, sample, library):
    docs_pdf = sample.frame("documents")
    id_lists = library.encode(list(docs_pdf.text))
    expected = [(n, ids, len(ids), True) for n, ids in zip(docs_pdf.doc_id, id_lists)]
    assert_same_rows(queries.sentencepiece_ids(spark, sample.folder), expected)
