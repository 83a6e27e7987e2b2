"""Spark functions for SentencePiece encoding and decoding, using a backtracking BPE encoder.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: running BPE on
the concatenated pair yields the same two pieces. The encoder therefore does not need to run merges over the whole
text. It tries the longest piece first, falls back to shorter ones, and backtracks when none is compatible.
"""

import math
import re
from collections.abc import Callable, Iterable
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import octet_length

from reelcast.llm.batches import as_bytes, make_batched_udf, struct_array, unpack_binary
from reelcast.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

CACHE_ENTRIES = 1 << 18
_LONGEST_CACHED_WORD = 64
_ID = np.dtype("<u4")


def _packed(piece_id: int) -> bytes:
    return piece_id.to_bytes(_ID.itemsize, "little")


class _Cache(dict):
    """Memoization cache that evicts all entries when it reaches capacity."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self._compute(key)
        if len(key) <= _LONGEST_CACHED_WORD:
            self[key] = value
        return value


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, emitting one replacement character for each invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))


def _build_pretokenizer_pattern(pieces: Iterable[str]) -> str:
    """Build a regex that splits only at boundaries no piece can cross, so words can be encoded and cached separately.

    An alphabet is a connected component of characters that co-occur in pieces. A word is any leading spaces followed
    by a run of characters from one alphabet.
    """
    alphabets = []
    for piece in pieces:
        characters = set(piece.lstrip(" "))
        if " " in characters:
            return "(?s).+"
        if len(piece.lstrip(" ")) > 1 and not any(
            characters <= alphabet for alphabet in alphabets
        ):
            merged = characters.union(
                *(alphabet for alphabet in alphabets if alphabet & characters)
            )
            alphabets = [
                merged,
                *(alphabet for alphabet in alphabets if not alphabet & characters),
            ]
    alternatives = (
        f"[{re.escape(''.join(sorted(alphabet)))}]+|"
        for alphabet in sorted(alphabets, key=len, reverse=True)
    )
    return f" *+(?:{''.join(alternatives)}[^ ])| +"


class PieceEncoder:
    """Encodes text to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of_kind(NORMAL)
        byte_ids = model.ids_of_kind(BYTE)
        self._prefix = " " * model.adds_space
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in ids.items()
        }
        self._packed = {piece: _packed(piece_id) for piece, piece_id in ids.items()}
        self._packed_bytes = [
            _packed(byte_ids[f"<0x{value:02X}>"]) for value in range(256)
        ]
        # Match reversed pieces against reversed text, so match end positions map to start positions in the original.
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for piece in ids:
            if len(piece) > 1:
                self._matcher.add_word(piece[::-1], piece)
                prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
                self._shorter[piece] = next(
                    (prefix for prefix in prefixes if prefix in ids), piece[0]
                )
        self._matcher.make_automaton()
        self._split = re.compile(_build_pretokenizer_pattern(self._shorter)).findall
        self._compatible = _Cache(self._is_compatible)
        self._words = _Cache(self._encode_word)

    def _merged(self, text: str) -> list[str]:
        """Run BPE: merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
        get_score, no_merge = self._scores.get, -math.inf
        symbols = list(text)
        scores = [
            get_score(left + right, no_merge) for left, right in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > no_merge:
            idx = scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(symbols[idx - 1] + symbols[idx], no_merge)
            if idx < len(scores):
                scores[idx] = get_score(symbols[idx] + symbols[idx + 1], no_merge)
        return symbols

    def _is_compatible(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        return self._merged(left + right) == ([left, right] if left else [right])

    def _pieces(self, word: str) -> list[str]:
        longest_match = list(word)
        for reverse_idx, piece in self._matcher.iter(word[::-1]):
            if len(piece) > len(longest_match[~reverse_idx]):
                longest_match[~reverse_idx] = piece
        # Only one compatible piece sequence reaches each position, so failed positions never need to be retried.
        failed_bitset = bytearray(len(word) // 8 + 1)
        compatible = self._compatible
        get_shorter_piece = self._shorter.get
        stack, pos, piece = [""], 0, longest_match[0]
        while True:
            end = pos + len(piece)
            if (
                not failed_bitset[end >> 3] >> (end & 7) & 1
                and compatible[stack[-1], piece]
            ):
                stack.append(piece)
                if end == len(word):
                    return stack[1:]
                pos, piece = end, longest_match[end]
                continue
            while not (piece := get_shorter_piece(piece)):
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = stack.pop()
                pos -= len(piece)

    def _as_byte_ids(self, character: str) -> bytes:
        return b"".join([self._packed_bytes[value] for value in character.encode()])

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            [
                self._packed.get(piece) or self._as_byte_ids(piece)
                for piece in self._pieces(word)
            ]
        )

    def encode(self, text: str) -> bytes:
        words = (
            self._split(self._prefix + text.replace(SPACE_MARK, " ")) if text else []
        )
        return b"".join(map(self._words.__getitem__, words))


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all rows and the row offsets."""
    sizes = pc.binary_length(packed).fill_null(0).to_numpy()
    if (sizes % _ID.itemsize).any():
        raise ValueError(f"packed ids take {_ID.itemsize} bytes each")
    return unpack_binary(packed, _ID), np.append(
        0, np.cumsum(sizes // _ID.itemsize)
    ).astype(np.int32)


class PieceDecoder:
    """Decodes arrays of packed token ids to text."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(
            map(model.surface, range(len(model.pieces))), pa.binary()
        )
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._is_control = np.equal(model.kinds, CONTROL)

    def _starts_with_added_space(self, ids: np.ndarray) -> bool:
        model = self._model
        for piece_id in ids:
            if model.kinds[piece_id] != CONTROL:
                return (
                    model.adds_space
                    and model.kinds[piece_id] == NORMAL
                    and model.pieces[piece_id][0] == " "
                )
        return False

    def decode(self, packed: pa.Array) -> pa.Array:
        ids, offsets = _unpack_ids(packed)
        ids = np.where(ids < len(self._surfaces), ids, self._unknown_id)
        # A multi-byte character cannot span a control token, so split rows there and decode each run separately.
        run_offsets = np.union1d(offsets, np.flatnonzero(self._is_control[ids])).astype(
            np.int32
        )
        runs = pc.binary_join(
            pa.ListArray.from_arrays(run_offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        texts = (
            "".join(map(_decode_utf8, runs[start:end]))
            for start, end in pairwise(np.searchsorted(run_offsets, offsets))
        )
        prefix_flags = map(self._starts_with_added_space, np.split(ids, offsets[1:-1]))
        return pa.array(
            [text[has_prefix:] for text, has_prefix in zip(texts, prefix_flags)],
            pa.string(),
        )


def _make_batch_encoder(
    model: PieceModel, add_begin: bool = True, add_end: bool = True
) -> Callable[[pa.Array], pa.Array]:
    encoder = PieceEncoder(model)
    bos = _packed(model.begin_id) * add_begin
    eos = _packed(model.end_id) * add_end
    return lambda texts: pa.array(
        [bos + encoder.encode(_decode_utf8(text)) + eos for text in as_bytes(texts)]
    )


def encode(
    text: Column | str, model: PieceModel, add_begin: bool = True, add_end: bool = True
) -> Column:
    """Encode text to the same ids as the SentencePiece library, packed as little-endian unsigned 32-bit integers.

    Null is treated as an empty string, which yields only the BOS and EOS ids. Encoding runs in linear time and never
    truncates. Rows are encoded independently, so duplicate rows get the same ids.
    """
    return make_batched_udf(
        lambda: _make_batch_encoder(model, add_begin, add_end), "binary"
    )(text)


def decode(packed_ids: Column | str, model: PieceModel) -> Column:
    """Decode packed token ids to the same text as the SentencePiece library.

    Null decodes to an empty string, and out-of-vocabulary ids are treated as the unknown piece.
    """
    return make_batched_udf(lambda: PieceDecoder(model).decode, "string")(packed_ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode text in a single UDF, returning a struct of ``ids`` and ``decoded``.

    Chaining ``encode`` and ``decode`` would require two Python workers per task.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encode_batch = _make_batch_encoder(model)
        decoder = PieceDecoder(model)
        return lambda texts: struct_array(
            ids=(ids := encode_batch(texts)), decoded=decoder.decode(ids)
        )

    return make_batched_udf(make_batch_fn, "ids binary, decoded string")(text)


def encode_with_mask(
    text: Column | str, spans: Column | str, model: PieceModel
) -> Column:
    """Return a struct of ``ids``, as in ``encode``, and ``mask``: one byte per token, 1 if it starts inside a span.

    ``spans`` is an array of ``start`` and ``end`` character offsets, zero-based and end-exclusive. Spans may overlap or
    extend past the text, and null spans are ignored. The full text is encoded at once, so spans do not affect the ids.
    The mask is always 0 for the BOS and EOS tokens.
    """

    def make_batch_fn() -> Callable[[pa.Array, pa.Array], pa.Array]:
        encode_batch = _make_batch_encoder(model)
        surfaces = list(map(model.surface, range(len(model.pieces))))
        # A UTF-8 continuation byte counts as zero characters and belongs to the character started before it.
        chars_per_piece = np.array(
            [sum(byte & 0xC0 != 0x80 for byte in surface) for surface in surfaces]
        )

        def build_mask(packed: bytes, row_spans: list[dict | None] | None) -> bytes:
            char_counts = chars_per_piece[np.frombuffer(packed, _ID)[1:-1]]
            char_offsets = np.maximum(
                np.cumsum(char_counts) - np.maximum(char_counts, 1) - model.adds_space,
                0,
            )
            in_span = np.zeros(len(char_offsets), bool)
            for span in row_spans or ():
                if span and None not in (bounds := [span["start"], span["end"]]):
                    in_span[slice(*np.searchsorted(char_offsets, bounds))] = True
            return b"\0" + in_span.tobytes() + b"\0"

        def encode_and_mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            return struct_array(
                ids=ids, mask=list(map(build_mask, as_bytes(ids), spans.to_pylist()))
            )

        return encode_and_mask

    return make_batched_udf(make_batch_fn, "ids binary, mask binary")(text, spans)


def id_count(packed_ids: Column | str) -> Column:
    return (octet_length(packed_ids) / _ID.itemsize).cast("bigint")


def id_array(packed_ids: Column | str) -> Column:
    """Unpack token ids into an integer array. Null yields an empty array."""

    def unpack_to_lists(packed: pa.Array) -> pa.Array:
        ids, offsets = _unpack_ids(packed)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    return make_batched_udf(lambda: unpack_to_lists, "array<int>")(packed_ids)
