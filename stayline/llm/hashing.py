"""Vectorised XXH64 hashing of many short byte ranges."""

import numpy as np
import xxhash

from stayline.llm.batches import sizes_to_offsets

# The five primes from the XXH64 specification, and the minimum input length for stripe processing.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5
STRIPE_BYTES = 32


def xxh64_ranges(
    content: bytes, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each range. Short ranges are batched by length; longer ones are hashed one by one."""
    lengths = np.minimum(stops - starts, STRIPE_BYTES).astype(np.uint8)
    offsets = sizes_to_offsets(np.bincount(lengths, minlength=STRIPE_BYTES + 1))
    *short_groups, long_indices = np.split(
        np.argsort(lengths, kind="stable"), offsets[1:-1]
    )
    # Overlapping view with one little-endian uint64 starting at every byte offset.
    lanes = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=1)
    hashes = np.empty(len(starts), "<u8")
    for length, indices in enumerate(short_groups):
        hashes[indices] = _hash_short_ranges(lanes, starts[indices], length, seed)
    ranges = zip(starts[long_indices].tolist(), stops[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh64_intdigest(content[a:b], seed) for a, b in ranges), np.uint64
    )
    return hashes


def _hash_short_ranges(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + PRIME_5 + length) % 2**64, np.uint64)
    for pos in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(lanes[starts + pos] * PRIME_2, 31) * PRIME_1, 27
            )
            * PRIME_1
            + PRIME_4
        )
    tail = lanes[starts + length // 8 * 8]
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ (tail & 0xFFFFFFFF) * PRIME_1, 23) * PRIME_2 + PRIME_3
        )
        tail = tail >> 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * PRIME_5, 11) * PRIME_1
        tail = tail >> 8
    state = (state ^ state >> 33) * PRIME_2
    state = (state ^ state >> 29) * PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
