"""Parse the vocabulary and settings from a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Represents a space in a model's pieces.
SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_BYTE = 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with space markers replaced by literal spaces."""

    ids: dict[str, int]
    # Merge priority: the adjacent pair that forms the highest-scoring piece is merged first.
    scores: dict[str, float]
    # The id of each byte value, used as a fallback for out-of-vocabulary characters.
    byte_ids: list[int]
    # The decoded bytes for each id.
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    # Whether to prepend a space to the text, so that the first word is tokenized like the others.
    leading_space: bool
    # User-defined pieces, such as turn markers. They are always matched whole and never merged.
    reserved: frozenset[str]


def parse_model(content: bytes) -> PieceModel:
    """Parse a model file, rejecting models that need more than BPE merges, user-defined pieces and byte fallback."""
    fields = list(_iter_protobuf_fields(content))
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value for field_number, value in fields if field_number == section
                )
            )
        )
        for section in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    ids = {}
    scores = {}
    byte_ids = {}
    control_ids = {}
    surfaces = []
    for piece_id, piece in enumerate(
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ):
        piece_type = piece.get(_KIND, _NORMAL)
        surface = piece[_TEXT].replace(SPACE_MARK.encode(), b" ")
        if piece_type == _NORMAL:
            ids[surface.decode()] = piece_id
            scores[surface.decode()] = struct.unpack("<f", piece.get(_SCORE, bytes(4)))[
                0
            ]
        elif piece_type == _USER_DEFINED:
            # Spaces in the input are escaped before matching, so a piece containing a literal space can never match.
            if b" " not in piece[_TEXT]:
                ids[surface.decode()] = piece_id
        elif piece_type == _BYTE:
            surface = bytes([int(surface.strip(b"<>"), 16)])
            byte_ids[surface[0]] = piece_id
        elif piece_type == _CONTROL:
            control_ids[surface], surface = piece_id, b""
        elif piece_type == _UNKNOWN:
            surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        else:
            raise ValueError("Cannot encode with a model that has unused pieces.")
        surfaces.append(surface)

    bos_eos_ids = [
        control_ids.get(trainer.get(_BEGIN_PIECE, b"<s>")),
        control_ids.get(trainer.get(_END_PIECE, b"</s>")),
    ]
    checks = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK) or len(byte_ids) != 256,
        "has no begin or end piece": None in bos_eos_ids,
        "normalises characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"Cannot encode with a model that {' and '.join(errors)}.")
    ids_by_byte = [byte_ids[value] for value in range(256)]
    leading_space = bool(normalizer.get(_LEADING_SPACE, True))
    return PieceModel(
        ids,
        scores,
        ids_by_byte,
        surfaces,
        *bos_eos_ids,
        leading_space,
        frozenset(ids.keys() - scores.keys()),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (_VARINT, _DELIMITED):
            value, position = _read_varint(message, position)
        else:
            value = _FIXED_BYTES.get(wire_type, len(message))
        if wire_type != _VARINT:
            value, position = message[position : position + value], position + value
        if position > len(message):
            raise ValueError("The model file is cut off or of another format.")
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for position in range(start, len(message)):
        value |= (message[position] & 0x7F) << 7 * (position - start)
        if message[position] < 0x80:
            return value, position + 1
    raise ValueError("The model file is cut off or of another format.")
