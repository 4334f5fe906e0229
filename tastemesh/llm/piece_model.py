"""Array-backed SentencePiece model (BPE or unigram) with vectorized tokenization of text chunks.

The whitespace marker is represented as a plain space throughout. Normalization rules are precompiled for the
`sentencepiece` library, so a model that has any requires that library, including on executors, for normalization only.
"""

import heapq
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemesh.llm.arrays import Ragged, run_start_mask
from tastemesh.llm.unigram import INSIDE, UNCOVERED, Lattice

WHITESPACE_MARKER = "▁"

# Piece types and field numbers from the model file's protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_SPELLING, _SCORE, _TYPE = 1, 2, 3
_ALGORITHM, _MARKER_AS_SUFFIX, _UNKNOWN_SURFACE, _BEGIN_ID, _END_ID = 3, 24, 44, 41, 42
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2

# Unigram scoring: an unknown character gets the minimum piece score minus the penalty, and a user-defined piece gets
# the bonus for each byte after its first.
_UNKNOWN_PENALTY, _RESERVED_BONUS = 10.0, 0.1

_NO_PIECE, _STALE = -1, -2
_NO_RANK = np.iinfo(np.int32).max
_LONG_CHUNK_THRESHOLD = 128


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece lookup tables. `types`, `token_bytes` and `ranks` are indexed by id; equal scores share a rank.

    `pair_keys` is the sorted array of mergeable piece pairs, and `pair_ids` holds the merged id of each pair.
    `reserved` maps user-defined pieces, which are never split or merged, to their ids. A unigram model has no pairs or
    reserved pieces and scores all of its pieces in `lattice` instead.
    """

    types: np.ndarray
    token_bytes: Ragged
    ranks: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray
    joined_bytes: np.ndarray
    reserved: dict[str, int]
    lattice: Lattice | None
    normalize: Callable[[pa.Array], pa.Array] | None
    squeezes_spaces: bool
    prefix: str
    begin_id: int
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        """Load a `.model` file. The file only needs to exist on the driver."""
        serialized = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer_spec, normalizer_spec, denormalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        types = np.array([entry.get(_TYPE, NORMAL) for entry in entries], np.uint8)
        _validate_model_spec(types, trainer_spec, normalizer_spec, denormalizer_spec)
        [unknown_id], collapse_spaces = np.flatnonzero(types == UNKNOWN), bool(
            normalizer_spec.get(_SQUEEZE_SPACES, True)
        )

        pieces = [
            entry[_SPELLING].decode().replace(WHITESPACE_MARKER, " ")
            for entry in entries
        ]
        ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(types == NORMAL).tolist()
        }
        byte_ids = {
            int(pieces[piece_id][1:-1], 16): piece_id
            for piece_id in np.flatnonzero(types == BYTE).tolist()
        }
        reserved = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(types == USER_DEFINED).tolist()
        }
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in (ids | reserved).items()
        }
        id_to_bytes |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        id_to_bytes[unknown_id] = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())

        byte_bigram_mask = np.zeros((256, 256), bool)
        is_unigram = trainer_spec.get(_ALGORITHM, _UNIGRAM) == _UNIGRAM
        lattice = None
        for piece_id in (ids | reserved if is_unigram else ids).values():
            byte_bigram_mask[
                list(id_to_bytes[piece_id][:-1]), list(id_to_bytes[piece_id][1:])
            ] = True
        scores = np.array(
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
        )
        if is_unigram:
            lattice, ids, reserved = _build_lattice(ids, reserved, scores), {}, {}

        characters, vocab = set("".join(ids)), set(ids)
        if not characters <= vocab:
            raise ValueError("every character of a piece must be a piece itself")
        character_ids = np.full(
            ord(max(characters, default=" ")) + 2, _NO_PIECE, np.int32
        )
        character_ids[list(map(ord, characters))] = list(map(ids.get, characters))

        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        merges = {
            ids[left] << 32 | ids[right]: ids[left + right]
            for left, right in splits
            if {left, right} <= vocab
        }
        # Add a sentinel key that matches no pair and keeps binary search results in bounds.
        merges[np.iinfo(np.int64).max] = _NO_PIECE
        return cls(
            types=types,
            token_bytes=Ragged.of_bytes(
                pa.array([id_to_bytes.get(piece_id) for piece_id in range(len(pieces))])
            ),
            ranks=np.append(np.unique(-scores, return_inverse=True)[1], _NO_RANK),
            character_ids=character_ids,
            byte_ids=np.array(
                [byte_ids.get(byte, unknown_id) for byte in range(256)], np.int32
            ),
            pair_keys=np.array(sorted(merges)),
            pair_ids=np.array([merges[key] for key in sorted(merges)], np.int32),
            joined_bytes=byte_bigram_mask,
            reserved=reserved,
            lattice=lattice,
            normalize=(
                _build_normalizer(serialized)
                if normalizer_spec.get(_CHARACTER_MAP) or collapse_spaces
                else None
            ),
            squeezes_spaces=collapse_spaces,
            prefix=" " if normalizer_spec.get(_DUMMY_PREFIX, True) else "",
            begin_id=trainer_spec.get(_BEGIN_ID, 1),
            end_id=trainer_spec.get(_END_ID, 2),
        )

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into marker-prefixed words, also splitting between characters that no piece spans.

        Each user-defined piece becomes its own chunk. A null text yields no chunks.
        """
        data, offsets = Ragged.of_bytes(
            pc.replace_substring(self._marked(texts), WHITESPACE_MARKER, " ")
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = ~self.joined_bytes.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ] & _char_start_mask(data[1:])
        is_start[offsets] = True
        for start, end in self._reserved_spans(data, offsets):
            is_start[start:end] = False
            is_start[start] = is_start[end] = True
        bounds = np.flatnonzero(is_start)
        return Ragged(
            Ragged(data, bounds).to_binary().view(pa.string()),
            np.searchsorted(bounds, offsets),
        ).to_lists()

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk. BPE merges adjacent pairs by descending score, leftmost first on ties.

        A unigram model picks the segmentation with the highest total score. An out-of-vocabulary character falls back
        to byte pieces, or to one unknown id per byte if the model has no byte fallback.
        """
        data, offsets = Ragged.of_bytes(chunks)
        is_char_start = _char_start_mask(data)
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")

        def apply_byte_fallback(
            ids_per_char: np.ndarray, unknown_sentinel: int
        ) -> Ragged:
            ids_per_byte = ids_per_char[np.cumsum(is_char_start) - 1]
            is_oov = ids_per_byte == unknown_sentinel
            return Ragged(
                np.where(is_oov, self.byte_ids[data], ids_per_byte), offsets
            ).where(is_char_start | is_oov)

        if self.lattice:
            characters = Ragged(
                code_points, np.searchsorted(np.flatnonzero(is_char_start), offsets)
            )
            symbols = apply_byte_fallback(
                self.lattice.best_pieces(characters), UNCOVERED
            )
            return symbols.where(symbols.values != INSIDE).to_lists()

        symbols = apply_byte_fallback(
            self.character_ids.take(code_points, mode="clip"), _NO_PIECE
        )
        lengths = symbols.lengths
        self._merge_side_by_side(
            symbols, (lengths > 1) & (lengths <= _LONG_CHUNK_THRESHOLD)
        )
        if len(long_rows := np.flatnonzero(lengths > _LONG_CHUNK_THRESHOLD)):
            merges = dict(
                zip(
                    self.pair_keys.tolist(),
                    zip(self.ranks[self.pair_ids].tolist(), self.pair_ids.tolist()),
                )
            )
            for row in long_rows:
                symbols.row(row)[:] = _merge_with_heap(
                    symbols.row(row).tolist(), merges
                )
        merged = symbols.where(symbols.values != _NO_PIECE).to_lists()
        if not self.reserved:
            return merged
        reserved_ids = pa.array(
            [[piece_id] for piece_id in self.reserved.values()], merged.type
        )
        return pc.coalesce(
            reserved_ids.take(pc.index_in(chunks, pa.array(list(self.reserved)))),
            merged,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts into token ids within a single task, without adding control ids."""
        chunks = self.chunks(texts)
        distinct_chunks = chunks.values.dictionary_encode()
        ids = self.segment(distinct_chunks.dictionary).take(distinct_chunks.indices)
        return self.concatenated(ids, chunks.offsets)

    def concatenated(
        self, ids: pa.ListArray, chunk_offsets: pa.Array | np.ndarray
    ) -> pa.ListArray:
        """Concatenate the token ids of each text's chunks, collapsing consecutive unknown ids even across chunks."""
        text_tokens = pa.ListArray.from_arrays(
            ids.offsets.take(chunk_offsets), ids.values
        )
        fallback_id = self.byte_ids[0]
        if self.types[fallback_id] == BYTE:
            return text_tokens
        rows = Ragged.of_lists(text_tokens)
        row_indices = text_tokens.value_parent_indices().to_numpy()
        return rows.where(
            run_start_mask(row_indices, rows.values) | (rows.values != fallback_id)
        ).to_lists()

    def leading_markers(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip when decoding: at most one, or one per piece if spaces are collapsed."""
        count = 0
        for piece_id in ids if self.prefix or self.squeezes_spaces else ():
            if self.types[piece_id] == CONTROL:
                continue
            piece = (
                self.token_bytes.row(piece_id).tobytes()
                if self.types[piece_id] in (NORMAL, USER_DEFINED)
                else b""
            )
            count += piece.startswith(b" ")
            if piece != b" " or not self.squeezes_spaces:
                break
        return count

    def _marked(self, texts: pa.Array) -> pa.Array:
        if self.normalize:
            return self.normalize(texts)
        return pc.utf8_replace_slice(
            pc.if_else(pc.equal(texts, ""), None, texts), 0, 0, self.prefix
        )

    def _reserved_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of user-defined pieces in each text, using leftmost-longest matching."""
        if self.reserved:
            longest_first = sorted(
                map(str.encode, self.reserved), key=len, reverse=True
            )
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(data.data, start, end)
                )

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[positions] == keys, self.pair_ids[positions], _NO_PIECE
        ).take(pairs.indices)

    def _merge_side_by_side(self, symbols: Ragged, chunk_mask: np.ndarray) -> None:
        """Run vectorized BPE in place, one merge per selected chunk per step. Each right symbol becomes `_NO_PIECE`."""
        ids = symbols.values
        lengths = symbols.lengths[chunk_mask]
        active = np.flatnonzero(np.repeat(chunk_mask, symbols.lengths))
        merge_ids = np.full(len(active), _STALE, np.int32)
        while len(active):
            ends = np.cumsum(lengths)
            merge_ids[ends - 1] = _NO_PIECE
            stale = np.flatnonzero(merge_ids == _STALE)
            merge_ids[stale] = self._joined(ids[active[stale]], ids[active[stale + 1]])

            best_merges = np.minimum.reduceat(
                self.ranks[merge_ids] << 32 | np.arange(len(active)), ends - lengths
            )
            has_merge = best_merges >> 32 != _NO_RANK
            pair_starts = best_merges[has_merge] & 0xFFFFFFFF
            ids[active[pair_starts]], ids[active[pair_starts + 1]] = (
                merge_ids[pair_starts],
                _NO_PIECE,
            )
            merge_ids[pair_starts] = merge_ids[pair_starts - 1] = _STALE
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[pair_starts + 1] = False
            active = active[keep_mask]
            merge_ids = merge_ids[keep_mask]
            lengths = lengths[has_merge] - 1


def _build_lattice(
    ids: dict[str, int], reserved: dict[str, int], scores: np.ndarray
) -> Lattice:
    unknown_score = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
    scores = scores.copy()
    scores[list(reserved.values())] = np.float32(
        [_RESERVED_BONUS * (len(piece.encode()) - 1) for piece in reserved]
    )
    return Lattice.of_pieces(ids | reserved, scores, unknown_score)


def _merge_with_heap(ids: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    """Apply BPE merges with a heap to one chunk that is too long to rescan at every step, such as a run of spaces."""
    ids = [*ids, _NO_PIECE]
    prev_index = list(range(-1, len(ids)))
    next_index = list(range(1, len(ids) + 1))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(left: int) -> None:
        key = ids[left] << 32 | ids[next_index[left]] if left >= 0 else None
        if key in merges:
            heapq.heappush(heap, (merges[key][0], left, key))

    for position in range(len(ids) - 1):
        push_candidate(position)
    while heap:
        _, left, key = heapq.heappop(heap)
        right = next_index[left]
        if ids[left] << 32 | ids[right] == key:
            ids[left], ids[right] = merges[key][1], _NO_PIECE
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
    return ids[:-1]


def _char_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def _build_normalizer(serialized: bytes) -> Callable[[pa.Array], pa.Array]:
    """Return a function that applies the model's normalization rules and adds its dummy prefix, if enabled."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=serialized)
    return lambda texts: pa.array(
        [processor.normalize(text or "") for text in texts.to_pylist()], pa.string()
    )


def _validate_model_spec(
    types: np.ndarray,
    trainer_spec: dict,
    normalizer_spec: dict,
    denormalizer_spec: dict,
) -> None:
    unsupported = [
        trainer_spec.get(_ALGORITHM, _UNIGRAM) not in (_UNIGRAM, _BPE)
        or trainer_spec.get(_MARKER_AS_SUFFIX),
        denormalizer_spec.get(_CHARACTER_MAP)
        or not normalizer_spec.get(_ESCAPE_SPACES, True),
        np.count_nonzero(types == BYTE) not in (0, 256) or UNUSED in types,
    ]
    if any(unsupported):
        raise ValueError(
            "only BPE and unigram models with leading markers, no denormalization and no unused pieces"
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += length
            yield field_number, message[position - length : position]
