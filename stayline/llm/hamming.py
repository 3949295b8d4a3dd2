"""Exact Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum to d - m + 1, any
fingerprint within distance d is within the threshold of at least one partition (Qin et al., 2018).
Thresholds are allocated per fingerprint, so it probes many buckets in partitions where its value is rare and none where
it is common. Grouping correlated bits into the same partition amplifies those differences.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm import batches
from stayline.llm.components import local_connected_components
from stayline.operators.bounded import join_lookup

N_BITS = 64

# Candidate counts are exact up to this many bits. Wider partitions are split into cells assumed to be independent.
CELL_BITS = 16

# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 32

# Buckets with more entries or probes than this are split into tiles to spread verification across tasks.
TILE_SIZE = 1024

PAIR_BATCH_SIZE = 2**20
MAX_EDGES_PER_FOREST = 2**20


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a distance histogram for each of its cells.

    `shells[cell][d, v]` is the fraction of fingerprints at Hamming distance d from value v within that cell.
    """

    bits: tuple[int, ...]
    shells: tuple[np.ndarray, ...]

    def candidate_shares(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the fraction of all fingerprints matched by probing this partition, by threshold and fingerprint."""
        pmf, *cell_pmfs = (
            hist[:, extract_bits(fingerprints, cell)]
            for cell, hist in zip(_split_into_cells(self.bits), self.shells)
        )
        for cell_pmf in cell_pmfs:
            pmf = np.array(
                [
                    (pmf[: distance + 1] * cell_pmf[distance::-1]).sum(axis=0)
                    for distance in range(len(pmf))
                ]
            )
        return pmf.cumsum(axis=0)


def find_spanning_edges(
    points_df: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connectivity as the graph of all pairs within `max_distance`.

    `points_df` must be deduplicated on `fingerprint` and is scanned several times. Every near pair is found and
    verified, but each task emits only a spanning forest of its pairs, so large near-duplicate clusters yield few rows.
    `n_parts`, the number of bit partitions, affects only performance and is derived from the row count by default.
    """
    bit_counts = _aggregate_counters(
        points_df, _count_bit_cooccurrences, (N_BITS + 1) ** 2
    ).reshape(N_BITS + 1, -1)
    n_points = int(bit_counts[-1, -1])
    groups = group_correlated_bits(
        _compute_bit_correlations(bit_counts),
        n_parts or choose_part_count(n_points, max_distance),
    )
    parts_bc = batches.broadcast(
        points_df.sparkSession,
        _build_bit_partitions(points_df, groups, max_distance, n_points),
    )

    def assign_buckets(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield from _generate_entries_and_probes(
                batch["fingerprint"].to_numpy(), parts_bc.value, max_distance, n_points
            )

    schema = "bucket long, fingerprint long, is_entry boolean, is_probe boolean"
    keyed_df = points_df.select("fingerprint").mapInArrow(assign_buckets, schema)
    return _build_tiles(keyed_df, tile_size).mapInArrow(
        lambda tiles: _verify(tiles, max_distance), "node long, root long"
    )


def choose_part_count(n_points: int, max_distance: int) -> int:
    """Return the cheapest number of bit partitions, assuming uniform bits. More points favour fewer, wider ones."""

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        budgets = [
            len(chunk) for chunk in np.array_split(range(max_distance + 1), n_parts)
        ]
        n_probes = sum(
            math.comb(width, n_flips) for budget in budgets for n_flips in range(budget)
        )
        return n_probes * (PROBE_COST + n_points / 2**width)

    return min(range(2, min(max(max_distance + 1, 2), N_BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    correlations: np.ndarray, n_parts: int
) -> list[tuple[int, ...]]:
    """Split the bits into groups of roughly equal size, greedily adding the bit most correlated with each group."""
    abs_corr = np.abs(correlations) * (1 - np.eye(N_BITS))
    unassigned, groups = list(range(N_BITS)), []
    for chunk in np.array_split(range(N_BITS), n_parts):
        group: list[int] = []
        while len(group) < len(chunk):
            group.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds by partition and fingerprint, given `costs[part, threshold + 1, fingerprint]`.

    Dynamic programming allocates a budget of d + 1 units across the partitions; u units give a threshold of u - 1.
    """
    _, n_options, n_rows = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_options)
        ]
        min_costs = np.array([total.min(axis=0) for total in totals])
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
    remaining = np.full(n_rows, n_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_rows)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer."""
    return sum((fingerprints >> bit & 1) << i for i, bit in enumerate(bits))


def _split_into_cells(bits: Sequence[int]) -> list[Sequence[int]]:
    return [bits[start : start + CELL_BITS] for start in range(0, len(bits), CELL_BITS)]


def _aggregate_counters(
    points_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum a fixed-size array of counters over all points, pre-aggregating within each task."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in record_batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"counter": np.flatnonzero(totals), "n": totals[totals != 0]}
        )

    partial_counts_df = points_df.select("fingerprint").mapInArrow(
        count_partition, "counter long, n long"
    )
    counts_table = (
        partial_counts_df.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(size)
    totals[counts_table["counter"].to_numpy()] = counts_table["n"].to_numpy()
    return totals


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra always-set bit gives the per-bit and row counts."""
    bits = np.hstack(
        [
            fingerprints[:, None] >> np.arange(N_BITS) & 1,
            np.ones((len(fingerprints), 1)),
        ]
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _compute_bit_correlations(cooccurrences: np.ndarray) -> np.ndarray:
    joint_probs = cooccurrences / max(cooccurrences[-1, -1], 1)
    means = joint_probs[-1, :-1]
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    return (joint_probs[:-1, :-1] - np.outer(means, means)) / np.outer(stddevs, stddevs)


def _build_bit_partitions(
    points_df: DataFrame,
    groups: list[tuple[int, ...]],
    max_distance: int,
    n_points: int,
) -> list[BitPartition]:
    cells = [cell for group in groups for cell in _split_into_cells(group)]
    n_values = 2**CELL_BITS

    def count_values(fingerprints: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(extract_bits(fingerprints, cell), minlength=n_values)
                for cell in cells
            ]
        )

    counts = dict(
        zip(
            cells,
            _aggregate_counters(points_df, count_values, len(cells) * n_values).reshape(
                len(cells), -1
            ),
        )
    )

    def build_distance_histogram(cell: Sequence[int]) -> np.ndarray:
        values = np.arange(2 ** len(cell))
        histogram = np.zeros((max_distance + 1, len(values)), np.float32)
        histogram[0] = counts[cell][values] / max(n_points, 1)
        for bit in range(len(cell)):
            histogram[1:] += histogram[:-1, values ^ 1 << bit]
        return histogram

    return [
        BitPartition(
            group, tuple(map(build_distance_histogram, _split_into_cells(group)))
        )
        for group in groups
    ]


def _generate_entries_and_probes(
    fingerprints: np.ndarray,
    parts: Sequence[BitPartition],
    max_distance: int,
    n_points: int,
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and bit partition, emit an entry for its own bucket and probes for all within threshold."""
    costs = np.zeros((len(parts), max_distance + 2, len(fingerprints)))
    for cost, part in zip(costs, parts):
        n_probes = np.cumsum(
            [
                float(math.comb(len(part.bits), n_flips))
                for n_flips in range(max_distance + 1)
            ]
        )
        cost[1:] = (
            n_points * part.candidate_shares(fingerprints)
            + PROBE_COST * n_probes[:, None]
        )

    for part_idx, (part, thresholds) in enumerate(
        zip(parts, allocate_thresholds(costs))
    ):
        bucket_keys = extract_bits(fingerprints, part.bits) | part_idx << 32
        for n_flips in range(thresholds.max(initial=0) + 1):
            masks = [
                sum(1 << bit for bit in bits)
                for bits in itertools.combinations(range(len(part.bits)), n_flips)
            ]
            rows = np.flatnonzero((thresholds >= n_flips) | (n_flips == 0))
            for chunk in np.array_split(
                rows, len(rows) * len(masks) // PAIR_BATCH_SIZE + 1
            ):
                yield pa.record_batch(
                    {
                        "bucket": (bucket_keys[chunk, None] ^ masks).ravel(),
                        "fingerprint": fingerprints[chunk].repeat(len(masks)),
                        "is_entry": np.full(len(chunk) * len(masks), n_flips == 0),
                        "is_probe": (thresholds[chunk] >= 0).repeat(len(masks)),
                    }
                )


def _build_tiles(keyed_df: DataFrame, tile_size: int) -> DataFrame:
    """Split buckets into tiles of up to roughly `tile_size` `entries` and `probes`, covering each pair exactly once."""
    roles = ("entry", "probe")
    bands_df = keyed_df.groupBy("bucket").agg(
        *[F.ceil(F.count_if(f"is_{r}") / tile_size).alias(f"{r}_bands") for r in roles]
    )
    joined_df = join_lookup(
        keyed_df,
        bands_df.filter(F.greatest("entry_bands", "probe_bands") > 1),
        ["bucket"],
        "left",
    )
    entry_bands, probe_bands = (F.greatest(f"{role}_bands", F.lit(1)) for role in roles)
    entry_band, probe_band = (
        F.pmod(F.xxhash64("fingerprint"), n) for n in (entry_bands, probe_bands)
    )

    def assign_tiles(
        role: str, n_tiles: Column, id_fn: Callable[[Column], Column]
    ) -> Column:
        return F.when(
            F.col(f"is_{role}"), F.transform(F.sequence(F.lit(0), n_tiles - 1), id_fn)
        ).otherwise(F.array())

    entry_tiles = assign_tiles(
        "entry", probe_bands, lambda band: entry_band * probe_bands + band
    )
    probe_tiles = assign_tiles(
        "probe", entry_bands, lambda band: band * probe_bands + probe_band
    )
    exploded_df = joined_df.withColumn(
        "tile", F.explode(F.array_union(entry_tiles, probe_tiles))
    )
    is_entry = F.col("is_entry") & (F.floor(F.col("tile") / probe_bands) == entry_band)
    is_probe = F.col("is_probe") & (F.col("tile") % probe_bands == probe_band)
    tiles_df = exploded_df.groupBy("bucket", "tile").agg(
        F.collect_list(F.when(is_entry, F.col("fingerprint"))).alias("entries"),
        F.collect_list(F.when(is_probe, F.col("fingerprint"))).alias("probes"),
    )
    # Every fingerprint finds all of its neighbours, so only pairs with entry < probe need checking.
    return tiles_df.filter(F.array_min("entries") < F.array_max("probes")).select(
        "entries", "probes"
    )


def _verify(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(local_connected_components(*np.hstack(edges))), ["node", "root"]
        )

    edges, n_edges = [], 0
    for near_pairs in itertools.chain.from_iterable(
        _find_near_pairs(batch, max_distance) for batch in tiles
    ):
        edges.append(near_pairs)
        if (n_edges := n_edges + near_pairs.shape[1]) >= MAX_EDGES_PER_FOREST:
            yield build_spanning_forest(edges)
            edges, n_edges = [], 0
    if n_edges:
        yield build_spanning_forest(edges)


def _find_near_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    entries, probes = (
        tiles[name].flatten().to_numpy() for name in ("entries", "probes")
    )
    n_entries, n_probes = (
        tiles[name].value_lengths().to_numpy() for name in ("entries", "probes")
    )
    entry_offsets = batches.sizes_to_offsets(n_entries)[:-1].repeat(n_probes)
    n_candidates = n_entries.repeat(n_probes)
    for chunk in batches.iter_bounded_slices(n_candidates, PAIR_BATCH_SIZE):
        sizes = n_candidates[chunk]
        probe = probes[chunk].repeat(sizes)
        entry = entries[
            entry_offsets[chunk].repeat(sizes) + batches.local_indices(sizes)
        ]
        is_near = (
            np.bitwise_count((probe ^ entry).view(np.uint64)) <= max_distance
        ) & (entry < probe)
        yield np.array([probe[is_near], entry[is_near]])
