"""Read the vocabulary from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelcast.errors import MalformedInputError
from reelcast.sources.storage import Location

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Piece types and protobuf field numbers of the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_MERGE_TYPE = 2


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback, indexed by id. ``pieces`` uses plain spaces in place of ``SPACE_MARK``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    adds_space: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model file. Raise ``MalformedInputError`` if it normalises text or is otherwise unsupported."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
        begin_id = trainer.get(_BEGIN_ID, 1)
        end_id = trainer.get(_END_ID, 2)
        error_conditions = {
            "isn't of the merge type": trainer.get(_MODEL_TYPE) != _MERGE_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "has no begin or end id": max(begin_id, end_id) >= len(entries),
            "has user-defined or unused pieces": not set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "rewrites characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezes spaces": normalizer.get(_SQUEEZES_SPACES, 1),
            "doesn't mark spaces ahead of words": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_MARKS_SPACES, 1),
        }
        if errors := [error for error, applies in error_conditions.items() if applies]:
            raise MalformedInputError(f"the tokenizer model {' and '.join(errors)}")
        return cls(
            pieces=tuple(
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=kinds,
            begin_id=begin_id,
            end_id=end_id,
            adds_space=bool(normalizer.get(_ADDS_SPACE, 1)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load the model from ``path`` on any Spark-supported file system, or the default from ``TOKENIZER_DIR``."""
        return cls.parse(
            Location(
                spark, path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}"
            ).read_bytes()
        )

    def ids_of_kind(self, kind: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that ``piece_id`` decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {NORMAL: piece.encode(), UNKNOWN: self.unknown_surface, CONTROL: b""}[
            kind
        ]
