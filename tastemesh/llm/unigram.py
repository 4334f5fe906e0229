"""Viterbi segmentation under a unigram model (Kudo, ACL 2018), vectorized across many chunks.

Each character boundary is a lattice node, and each occurrence of a piece is an arc. Arcs are found by traversing a trie
from all positions at once. The best paths are then extended by one character per step in all chunks long enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tastemesh.llm.arrays import Ragged, concat_ranges, run_start_mask

# Sentinels returned by `best_pieces` for a non-initial character of a piece and for a character that no piece covers.
INSIDE, UNCOVERED = -1, -2

_CODE_BITS = 21


@dataclass(frozen=True)
class Lattice:
    """A trie of pieces. `branches` holds the sorted keys `parent << 21 | code point` of all nodes except the root.

    `ids` and `scores` are parallel to `branches`. A node that is only a prefix of longer pieces has the id `UNCOVERED`.
    """

    branches: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def of_pieces(
        cls, ids: dict[str, int], scores: np.ndarray, unknown_score: float
    ) -> "Lattice":
        nodes = {"": 0}
        for prefix in sorted(
            {piece[:end] for piece in ids for end in range(1, len(piece) + 1)},
            key=_length_sort_key,
        ):
            nodes[prefix] = len(nodes)
        prefixes = list(nodes)[1:]
        # The last key is a sentinel that matches no character and keeps every binary search in bounds.
        branches = [
            *(
                nodes[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
                for prefix in prefixes
            ),
            np.iinfo(int).max,
        ]
        piece_ids = np.array(
            [*(ids.get(prefix, UNCOVERED) for prefix in prefixes), UNCOVERED], np.int32
        )
        return cls(
            np.array(branches),
            piece_ids,
            np.where(piece_ids == UNCOVERED, unknown_score, scores[piece_ids]),
        )

    def best_pieces(self, chunks: Ragged) -> np.ndarray:
        """Return, for each code point, the id of the piece that starts there on its chunk's best path, if any.

        Ties are broken in favor of the path with the longer last piece.
        """
        rows = np.arange(len(chunks.offsets) - 1)
        starts, lengths, branches = map(np.concatenate, zip(*self._arcs(chunks)))
        end_offsets = concat_ranges(0, chunks.lengths)[starts] + lengths
        order = np.argsort(end_offsets, kind="stable")
        starts = starts[order]
        lengths = lengths[order]
        branches = branches[order]

        # Offset by the chunk index so that adjacent chunks do not share a boundary node.
        sources = starts + np.repeat(rows, chunks.lengths)[starts]
        targets = sources + lengths
        scores = self.scores[branches]
        best_scores = np.full(len(chunks.values) + len(rows), -np.inf)
        best_scores[chunks.offsets[:-1] + rows] = 0
        for first, end in pairwise(
            [*np.flatnonzero(run_start_mask(end_offsets[order])).tolist(), len(order)]
        ):
            np.maximum.at(
                best_scores,
                targets[first:end],
                best_scores[sources[first:end]] + scores[first:end],
            )

        # A node's incoming arcs are ordered by length, so the highest index is the longest piece.
        best_arcs = np.flatnonzero(
            best_scores[sources] + scores == best_scores[targets]
        )
        backpointers = np.full(len(best_scores), -1)
        np.maximum.at(backpointers, targets[best_arcs], best_arcs)
        pieces = np.full(len(chunks.values), INSIDE, np.int32)
        arcs = backpointers[chunks.offsets[1:] + rows]
        while len(arcs := arcs[arcs >= 0]):
            pieces[starts[arcs]] = self.ids[branches[arcs]]
            arcs = backpointers[sources[arcs]]
        return pieces

    def _arcs(
        self, chunks: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arc starts, lengths and trie branches, shortest first. Every character gets an arc, even if unknown."""
        starts = np.arange(len(chunks.values))
        chunk_ends = np.repeat(chunks.offsets[1:], chunks.lengths)
        branches, length = np.full(len(starts), -1), 0
        while len(starts) or not length:
            keys = (branches + 1) << _CODE_BITS | chunks.values[starts + length]
            branches = np.searchsorted(self.branches, keys)
            length = length + 1
            branches[self.branches[branches] != keys] = -1
            matches = np.flatnonzero((self.ids[branches] != UNCOVERED) | (length == 1))
            yield starts[matches], np.full(len(matches), length, np.int32), branches[
                matches
            ].astype(np.int32)
            can_extend = (branches >= 0) & (starts + length < chunk_ends[starts])
            starts = starts[can_extend]
            branches = branches[can_extend]


def _length_sort_key(text: str) -> tuple[int, str]:
    return len(text), text
