"""What encoding and decoding need to know of a SentencePiece model file."""

from collections.abc import Iterator
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

from riskloom.errors import DataError

SPACE_MARK = "▁"

# Field numbers and enum values from the published model format (sentencepiece_model.proto).
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_MARKS_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _SIZED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value |= (data[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | data[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    The message is parsed manually because the library does not expose the model type.
    """
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _SIZED
                else (_WIRE_TYPE_SIZES[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. `pieces` and `surfaces` use a plain space for the space marker."""

    serialized: bytes
    # The id and score of every piece that can match input text.
    pieces: dict[str, tuple[int, float]]
    # The decoded bytes for each id.
    surfaces: list[bytes]
    unknown_id: int
    # The ids of the 256 byte pieces, if the model uses byte fallback.
    byte_ids: list[int]
    is_bpe: bool
    adds_space: bool


def parse_piece_model(serialized: bytes) -> PieceModel:
    """Parse a serialized model, rejecting features that would make ids differ from SentencePiece's."""
    try:
        processor = SentencePieceProcessor(model_proto=serialized)
    except RuntimeError as error:
        raise DataError("this is not a SentencePiece model") from error
    fields = list(_fields(serialized))
    trainer, normalizer, denormalizer = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    entries = (
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    piece_types = [entry.get(_PIECE_TYPE, _NORMAL) for entry in entries]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    unsupported = {
        "word or character models": model_type not in (_UNIGRAM, _BPE),
        "user-defined or unused pieces": set(piece_types)
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "unmarked spaces": not normalizer.get(_MARKS_SPACES, True),
        "rules for decoding": denormalizer.get(_CHARACTER_MAP),
    }
    if detected := [feature for feature, present in unsupported.items() if present]:
        raise DataError(f"not supported in SentencePiece models: {', '.join(detected)}")

    pieces, surfaces, byte_ids = {}, [], {}
    for piece_id, piece_type in enumerate(piece_types):
        text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if piece_type == _NORMAL:
            pieces[text] = piece_id, processor.get_score(piece_id)
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(text.removeprefix("<0x").removesuffix(">")))
            byte_ids[surfaces[-1]] = piece_id
        else:
            surfaces.append(processor.decode([piece_id]).encode())
    return PieceModel(
        serialized,
        pieces,
        surfaces,
        processor.unk_id(),
        [byte_ids[byte] for byte in sorted(byte_ids)],
        is_bpe=model_type == _BPE,
        adds_space=bool(normalizer.get(_ADDS_SPACE, True)),
    )
