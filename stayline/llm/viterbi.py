"""Batched Viterbi decoding with a constant penalty for switching labels.

The steps of a sequence depend on each other, so NumPy can only vectorize across sequences. Long sequences are
therefore split into blocks. A block's transfer matrix holds the best score for each pair of incoming and final labels.
Chaining these with max-plus products fixes the label at each block boundary, so the blocks can be decoded as a batch.
"""

import itertools

import numpy as np

from stayline.llm import batches

# Deliberately not a power of two, which would cause cache conflict misses between blocks.
BLOCK_STEPS = 500

# Transfer matrices cost O(labels^2) per step. Above this many labels, stepwise decoding is cheaper.
MAX_BLOCKED_LABELS = 48


def viterbi_decode(
    scores: np.ndarray,
    lengths: np.ndarray,
    switch_penalty: float,
    block_steps: int = BLOCK_STEPS,
) -> np.ndarray:
    """Return the best-path label for each step. `scores` has one row per step, with all sequences concatenated."""
    if scores.shape[1] > MAX_BLOCKED_LABELS:
        return _decode_stepwise(scores, lengths, switch_penalty)
    n_blocks = -(-lengths // block_steps)
    sizes = np.minimum(
        np.repeat(lengths, n_blocks) - batches.local_indices(n_blocks) * block_steps,
        block_steps,
    )
    offsets = batches.sizes_to_offsets(sizes)
    chained = np.flatnonzero(np.repeat(n_blocks > 1, n_blocks))
    transfers = _compute_transfer_matrices(
        scores, offsets[chained], sizes[chained], switch_penalty
    )

    constrained = scores.copy()
    labels = np.arange(scores.shape[1])
    for start, stop in itertools.pairwise(
        batches.sizes_to_offsets(n_blocks[n_blocks > 1])
    ):
        splits = offsets[chained[start + 1 : stop]]
        off_path = _decode_block_boundaries(transfers[start:stop])[:, None] != labels
        constrained[splits - 1] = np.where(off_path, -np.inf, constrained[splits - 1])
        constrained[splits] -= switch_penalty * off_path
    return _decode_stepwise(constrained, sizes, switch_penalty)


def _compute_transfer_matrices(
    scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path scores, indexed by block, incoming label and final label."""
    longest_first = np.argsort(-sizes)
    totals = np.where(np.eye(scores.shape[1]), 0, -np.inf)[:, :, None].repeat(
        len(sizes), axis=2
    )
    for step in range(sizes.max(initial=0)):
        active_blocks = longest_first[: np.count_nonzero(sizes > step)]
        active_totals = totals[:, :, : len(active_blocks)]
        np.maximum(
            active_totals,
            active_totals.max(axis=1, keepdims=True) - penalty,
            out=active_totals,
        )
        active_totals += scores[starts[active_blocks] + step].T
    return totals.transpose(2, 0, 1)[np.argsort(longest_first)]


def _decode_block_boundaries(transfers: np.ndarray) -> np.ndarray:
    """Return the best-path label at the end of each block of a sequence except the last. Ties keep the same label."""
    forward_scores = [np.zeros(transfers.shape[1])]
    for transfer in transfers:
        totals = (forward_scores[-1][:, None] + transfer).max(axis=0)
        forward_scores.append(totals - totals.max())
    path = [forward_scores[-1].argmax()]
    for block in range(len(transfers) - 1, 0, -1):
        totals = forward_scores[block] + transfers[block, :, path[-1]]
        path.append(path[-1] if totals[path[-1]] == totals.max() else totals.argmax())
    return np.array(path[:0:-1])


def _decode_stepwise(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    # Pack steps in time-major order, longest sequence first, so the active sequences always form a contiguous prefix.
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    timestep = batches.local_indices(lengths)
    offsets = batches.sizes_to_offsets(np.bincount(timestep))
    packed_index = offsets[timestep] + np.repeat(rank, lengths)
    totals = np.empty(scores.shape[::-1], scores.dtype)
    totals[:, packed_index] = scores.T

    steps = list(
        zip(offsets[:-2].tolist(), offsets[1:-1].tolist(), offsets[2:].tolist())
    )
    keep_label = np.zeros(totals.shape, bool)
    for prev_start, start, stop in steps:
        prev_totals = totals[:, prev_start : prev_start + stop - start]
        relative_totals = prev_totals - prev_totals.max(axis=0)
        keep_label[:, start:stop] = relative_totals >= -switch_penalty
        totals[:, start:stop] += np.maximum(relative_totals, -switch_penalty)

    labels = totals.argmax(axis=0)
    indices = np.arange(len(packed_index))
    for prev_start, start, stop in reversed(steps):
        current = labels[start:stop]
        np.copyto(
            labels[prev_start : prev_start + stop - start],
            current,
            where=keep_label[current, indices[start:stop]],
        )
    return labels[packed_index]
