"""Parser for the vocabulary and settings of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from stayline.errors import ModelError

# Enum values for the piece types and the BPE model type, from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with space markers replaced by spaces. Higher-scoring merges apply first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_leading_space: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a serialized model, raising `ModelError` if its tokenization cannot be reproduced exactly.

        Only BPE models with byte fallback and no text normalization are supported, as used by language models.
        """
        fields = list(_fields(content))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3, 5)
        )
        piece_types = tuple(entry.get(3, NORMAL) for entry in entries)
        checks = {
            "is not a merge model": trainer.get(3) != BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(35),
            "marks the ends of words": trainer.get(24),
            "rewrites characters": normaliser.get(2) or denormaliser.get(2),
            "removes spaces or leaves them unmarked": normaliser.get(4, 1)
            or not normaliser.get(5, 1),
            "has user-defined or unused pieces": set(piece_types)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ModelError(f"Unsupported SentencePiece model: it {', '.join(errors)}")
        return cls(
            pieces=tuple(
                entry[1].decode().replace(SPACE_MARKER, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=piece_types,
            adds_leading_space=bool(normaliser.get(3, 1)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type in (1, 2, 5):
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ModelError("Not a SentencePiece model file")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ModelError("Not a SentencePiece model file")
