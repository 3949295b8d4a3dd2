"""Cover tree over one shard's vectors, for maximum inner product search within a score window.

An extra dimension gives all vectors the same norm (Bachrach et al. 2014), placing them on a sphere where the inner
product with an anchor (query vector) depends only on the angle. The tree (Beygelzimer, Kakade and Langford 2006) uses
this angular distance. Each node is a data point that covers its descendants within the radius of its level. Its
children are separated by more than the next level's radius, and the first child is the node's own point. The angle
between an anchor and a node, plus or minus the node's radius, bounds the scores of the whole subtree.
"""

import heapq
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from stayline.llm import batches, vectors

# The radius shrinks by a factor of BASE per level. Nodes with at most LEAF_SIZE points are leaves.
BASE = 1.3
LEAF_SIZE = 128

# Angles derived from double-precision cosines are indistinguishable below this tolerance, so it pads every radius.
ANGLE_TOLERANCE = 1e-6

# Batch sizes for comparing points against new centres and for verifying leaf points, respectively.
CENTER_BATCH_SIZE = 128
POINT_BATCH_SIZE = 1_024

EligibilityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Branch:
    """The children of a node. Child i is the point `centres[i]`, and all its `members(i)` lie within `radii[i]`."""

    level: int
    centres: np.ndarray
    radii: np.ndarray
    points: np.ndarray
    offsets: np.ndarray
    inner: dict[int, "Branch"]

    def members(self, children: np.ndarray) -> np.ndarray:
        """Return the indices of all points in the subtrees of the given children."""
        sizes = np.diff(self.offsets)[children]
        return self.points[
            np.repeat(self.offsets[children], sizes) + batches.local_indices(sizes)
        ]


class ScoreWindows:
    """Tracks the top `k` points in each of an anchor's score windows. Window bounds are inclusive."""

    def __init__(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, k: int):
        self._floors = lower_bounds.copy()
        self._highs = upper_bounds
        self._k = k
        self._scores = np.zeros((lower_bounds.size, k), np.int64)
        self._points = np.full((lower_bounds.size, k), -1)

    def wanted(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum score each anchor can still accept, as column vectors.

        Once a window is full, its lower bound rises to its k-th best score.
        """
        lows = self._floors[anchors]
        highs = self._highs[anchors]
        is_open = lows <= highs
        return (
            np.where(is_open, lows, np.inf).min(1)[:, None],
            np.where(is_open, highs, -np.inf).max(1)[:, None],
        )

    def offer(
        self, anchors: np.ndarray, points: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into the top `k` of each matching window. Ties go to the lower point index."""
        pair, slot = np.nonzero(
            (scores[:, None] >= self._floors[anchors])
            & (scores[:, None] <= self._highs[anchors])
        )
        window_ids = anchors[pair] * self._highs.shape[1] + slot
        affected_windows = np.unique(window_ids)
        row, column = np.nonzero(self._points[affected_windows] >= 0)
        existing = affected_windows[row], column
        window_ids = np.append(window_ids, existing[0])
        points = np.append(points[pair], self._points[existing])
        scores = np.append(scores[pair], self._scores[existing])

        order, rank = vectors.rank_within_groups(window_ids, scores, points)
        top_k = order[rank < self._k]
        kth_best = order[rank == self._k - 1]
        self._scores[window_ids[top_k], rank[rank < self._k]] = scores[top_k]
        self._points[window_ids[top_k], rank[rank < self._k]] = points[top_k]
        self._floors.flat[window_ids[kth_best]] = scores[kth_best]

    def found(self) -> tuple[np.ndarray, ...]:
        """Return the results as arrays of anchor index, window index, point index and score."""
        filled = np.nonzero(self._points >= 0)
        return (
            *np.divmod(filled[0], self._highs.shape[1]),
            self._points[filled],
            self._scores[filled],
        )


class CoverTree:
    """Cover tree over a matrix of integer vectors. `n_verified` counts the pairs scored across all searches."""

    def __init__(self, matrix: np.ndarray, leaf_points: int = LEAF_SIZE):
        self._matrix = matrix
        self._values = matrix.astype(float)
        self._norms = vectors.norms(matrix)
        self._largest = max(self._norms.max(), 1)
        self._leaf_points = leaf_points
        extra_dim = np.sqrt(1 - (self._norms / self._largest) ** 2)
        self.sphere = np.column_stack([self._values / self._largest, extra_dim])
        self.root = self._branch(
            np.arange(len(matrix)), math.ceil(math.log(math.pi, BASE))
        )
        self.n_verified = 0

    def search(
        self,
        anchors: np.ndarray,
        windows: ScoreWindows,
        is_eligible: EligibilityPredicate,
    ) -> None:
        """Populate `windows` using best-first search.

        Anchors traverse the tree as a batch. Each prunes the nodes whose scores are above its windows or below their
        current lower bounds. `is_eligible` takes anchor and point indices and flags the pairs that may be returned.
        """
        anchor_norms = vectors.norms(anchors)[:, None]
        unit_anchors = anchors / np.maximum(anchor_norms, 1)
        score_scale = anchor_norms * self._largest
        tie_breaker = itertools.count()
        queue = [
            (
                0.0,
                next(tie_breaker),
                self.root,
                np.arange(len(anchors)),
                np.full(len(anchors), np.inf),
            )
        ]
        while queue:
            *_, branch, active, branch_bounds = heapq.heappop(queue)
            active = active[branch_bounds >= windows.wanted(active)[0][:, 0]]
            for children in _iter_chunks(
                np.arange(len(branch.centres) if len(active) else 0), POINT_BATCH_SIZE
            ):
                cosines = (
                    unit_anchors[active] @ self.sphere[branch.centres[children], :-1].T
                )
                min_cos, max_cos = _cosine_bounds(cosines, branch.radii[children])
                min_score, max_score = windows.wanted(active)
                upper_bounds = max_cos * score_scale[active]
                should_visit = (upper_bounds >= min_score) & (
                    min_cos * score_scale[active] <= max_score
                )

                is_internal = np.isin(children, list(branch.inner))
                for i in np.flatnonzero(is_internal & should_visit.any(axis=0)):
                    anchor_mask = should_visit[:, i]
                    entry = (
                        -max_cos[anchor_mask, i].max(),
                        next(tie_breaker),
                        branch.inner[children[i]],
                    )
                    heapq.heappush(
                        queue,
                        (*entry, active[anchor_mask], upper_bounds[anchor_mask, i]),
                    )
                should_visit[:, is_internal] = False
                for points in _iter_chunks(
                    branch.members(children[should_visit.any(axis=0)]), POINT_BATCH_SIZE
                ):
                    self._verify(
                        anchors,
                        active[should_visit.any(axis=1)],
                        points,
                        windows,
                        is_eligible,
                    )

    def _verify(
        self,
        anchors: np.ndarray,
        active: np.ndarray,
        points: np.ndarray,
        windows: ScoreWindows,
        is_eligible: EligibilityPredicate,
    ) -> None:
        self.n_verified += len(active) * len(points)
        (min_score, max_score), anchor_norms = windows.wanted(active), vectors.norms(
            anchors[active]
        )
        products = anchors[active].astype(float) @ self._values[points].T
        is_candidate = (products >= min_score) & (products <= max_score)
        if anchor_norms.max() * self._largest >= vectors.EXACT_IN_DOUBLES:
            is_candidate |= (
                np.outer(anchor_norms, self._norms[points]) >= vectors.EXACT_IN_DOUBLES
            )
        row, column = np.nonzero(is_candidate)
        eligible_mask = is_eligible(active[row], points[column])
        row = row[eligible_mask]
        column = column[eligible_mask]

        anchor, point = active[row], points[column]
        is_inexact = anchor_norms[row] * self._norms[point] >= vectors.EXACT_IN_DOUBLES
        scores = np.where(is_inexact, 0, products[row, column]).astype(np.int64)
        scores[is_inexact] = vectors.exact_inner_products(
            anchors[anchor[is_inexact]], self._matrix[point[is_inexact]]
        )
        windows.offer(anchor, point, scores)

    def _branch(self, points: np.ndarray, level: int) -> Branch:
        """Build the children at `level`, recursing into those too large to be leaves. `points[0]` is the parent."""
        centres, labels, cosines = _build_greedy_net(
            self.sphere[points], math.cos(BASE**level) if BASE**level < math.pi else -2
        )
        cosines[centres] = np.inf
        order = np.lexsort((-cosines, labels))
        offsets = batches.sizes_to_offsets(np.bincount(labels))
        radii = np.arccos(cosines[order][offsets[1:] - 1].clip(-1, 1))
        branch = Branch(
            level, points[centres], radii + ANGLE_TOLERANCE, points[order], offsets, {}
        )
        for i in np.flatnonzero(
            (np.diff(offsets) > self._leaf_points) & (radii > ANGLE_TOLERANCE)
        ):
            # Skip levels where the node's only child would be itself.
            next_level = min(math.ceil(math.log(radii[i], BASE)), level) - 1
            branch.inner[i] = self._branch(
                branch.points[offsets[i] : offsets[i + 1]], next_level
            )
        return branch


def _build_greedy_net(
    points: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily select centres so that every point has a cosine similarity of at least `min_cosine` to one of them.

    The similarity between any two centres is below `min_cosine`. Returns the centres' positions in `points` and, for
    each point, the index of its nearest centre and its cosine similarity to that centre.
    """
    centres = []
    nearest = np.zeros(len(points), np.int64)
    cosines = np.full(len(points), -np.inf)
    while len(candidates := np.flatnonzero(cosines < min_cosine)[:CENTER_BATCH_SIZE]):
        is_far = points[candidates] @ points[candidates].T < min_cosine
        is_selected = np.ones(len(candidates), bool)
        for i in range(len(candidates)):
            if is_selected[i]:
                is_selected[i + 1 :] &= is_far[i, i + 1 :]
        new_centres = candidates[is_selected]
        similarities = points @ points[new_centres].T
        similarities[new_centres, np.arange(len(new_centres))] = np.inf
        is_closer = similarities.max(axis=1) > cosines
        nearest[is_closer] = len(centres) + similarities[is_closer].argmax(axis=1)
        cosines[is_closer] = similarities[is_closer].max(axis=1)
        centres.extend(new_centres)
    return np.array(centres), nearest, cosines


def _cosine_bounds(
    cosines: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds cos(angle + radius) and cos(angle - radius), with both angles clamped to [0, pi]."""
    radii = np.minimum(radii, math.pi)
    cos_term = cosines * np.cos(radii)
    sin_term = np.sqrt(np.maximum(1 - cosines**2, 0)) * np.sin(radii)
    lower = np.where(cosines <= -np.cos(radii), -1, cos_term - sin_term)
    return (
        lower - ANGLE_TOLERANCE,
        np.where(cosines >= np.cos(radii), 1, cos_term + sin_term) + ANGLE_TOLERANCE,
    )


def _iter_chunks(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (items[start : start + size] for start in range(0, len(items), size))
