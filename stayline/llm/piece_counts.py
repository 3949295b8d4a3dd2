"""Vectorized token counting for batches of short segments.

Packing only needs the token count of a text. This module runs the backtracking search from `tokenizing` on all
segments of a batch in lockstep. Only one valid piece sequence can end at a given position, so the only state the
search needs is the last piece and the piece count at each position.
"""

from collections.abc import Callable, Collection, Sequence

import numpy as np

from stayline.llm.batches import sizes_to_offsets

CODE_BITS = 21
PAIR_TABLE_SIZE = 1_048_573

# Id of the empty piece, used as a sentinel at the start of a segment and after the shortest candidate.
NO_PIECE = 0


class PieceCounter:
    """Counts tokens using a model's vocabulary and a predicate for whether two pieces can be adjacent."""

    def __init__(
        self, pieces: Collection[str], is_compatible: Callable[[str, str], bool]
    ):
        # Build a trie with one node per piece prefix; a piece is identified by its node id.
        self._prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(self._prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in self._prefixes])
        edges = parents[1:] << CODE_BITS | np.array(
            [ord(prefix[-1]) for prefix in self._prefixes[1:]]
        )
        self._edges = np.sort(edges)
        self._children = np.argsort(edges) + 1
        self._lengths = np.array(list(map(len, self._prefixes)))

        self._longest_piece = np.zeros(len(parents), np.int64)
        for node_id, prefix in enumerate(self._prefixes):
            self._longest_piece[node_id] = (
                node_id if prefix in pieces else self._longest_piece[parents[node_id]]
            )
        self._next_shorter = self._longest_piece[parents]
        self._is_compatible = is_compatible
        self._verdicts = np.full(PAIR_TABLE_SIZE, -1)

    def counts(self, segments: Sequence[str]) -> np.ndarray:
        """Return the piece count of each non-empty segment.

        Segments that contain an out-of-vocabulary character are skipped and get a count of 0.
        """
        offsets = sizes_to_offsets(np.fromiter(map(len, segments), int) + 1)
        code_points = np.frombuffer(
            " ".join([*segments, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        is_end = np.zeros(len(code_points), bool)
        is_end[offsets[1:] - 1] = True
        longest_match, is_piece = self._longest_matches(
            np.where(is_end, 2**CODE_BITS - 1, code_points)
        )

        last_piece = np.zeros_like(code_points)
        n_pieces = np.zeros_like(code_points)
        failed = np.zeros_like(is_end)
        pos = offsets[:-1][np.logical_and.reduceat(is_piece | is_end, offsets[:-1])]
        piece = longest_match[pos]
        while len(pos):
            end = pos + self._lengths[piece]
            must_backtrack = piece == NO_PIECE
            failed[pos[must_backtrack]] = True
            is_valid = ~failed[end]
            is_valid[is_valid] = self._may_follow(
                last_piece[pos[is_valid]], piece[is_valid]
            )
            last_piece[end[is_valid]], n_pieces[end[is_valid]] = (
                piece[is_valid],
                n_pieces[pos[is_valid]] + 1,
            )

            rejected_piece = np.where(must_backtrack, last_piece[pos], piece)
            pos = np.where(
                is_valid, end, pos - must_backtrack * self._lengths[rejected_piece]
            )
            piece = np.where(
                is_valid, longest_match[pos], self._next_shorter[rejected_piece]
            )[~is_end[pos]]
            pos = pos[~is_end[pos]]
        return n_pieces[is_end]

    def _longest_matches(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest piece starting at each position, and whether the character there is itself a piece."""
        nodes = np.zeros_like(code_points)
        starts = np.arange(len(code_points))
        depth = 0
        is_piece = np.zeros(len(code_points), bool)
        while len(starts):
            edge_keys = nodes[starts] << CODE_BITS | code_points[starts + depth]
            edge_indices = np.searchsorted(self._edges[:-1], edge_keys)
            has_edge = self._edges[edge_indices] == edge_keys
            starts, depth = starts[has_edge], depth + 1
            nodes[starts] = self._children[edge_indices[has_edge]]
            if depth == 1:
                is_piece = self._longest_piece[nodes] != NO_PIECE
        return self._longest_piece[nodes], is_piece

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible, using a direct-mapped cache.

        Each cache slot holds the most recent pair that mapped to it, with the result in the lowest bit.
        """
        pair_keys = left * len(self._prefixes) + right
        entries = self._verdicts[pair_keys % PAIR_TABLE_SIZE]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        piece_strings = (
            map(self._prefixes.__getitem__, side[misses].tolist())
            for side in (left, right)
        )
        entries[misses] = pair_keys[misses] << 1 | np.fromiter(
            map(self._is_compatible, *piece_strings), bool
        )
        self._verdicts[pair_keys[misses] % PAIR_TABLE_SIZE] = entries[misses]
        return (entries & 1).astype(bool)
