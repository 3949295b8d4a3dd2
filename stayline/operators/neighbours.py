"""K-nearest-neighbour search over mixed numeric and text features, without comparing all pairs.

1. Among rows with identical features, only the k + 1 smallest ids can be a neighbour of any row. The other
   duplicates are excluded from the search and reuse the result of the (k + 1)-th row.
2. A bounded sample is used to partition the feature space into regions of similar size. All rows are then counted,
   and oversized regions are split again from their own samples until none remain. A region that cannot be split,
   because its rows differ only in text features, is hash-partitioned into several cells.
3. Each row is queried against its own (home) cell. The distance to its k-th neighbour there is its search radius,
   an upper bound on the distance to its true neighbours.
4. Each row is then queried against the other cells within that radius, and the results are merged. A cell
   that receives too many queries is sharded across several tasks.
"""

import json
import math
import statistics
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stayline.domain import ID_COL, SEED
from stayline.errors import SizeLimitError, ValidationError
from stayline.functions.batches import columns_to_matrix, group_values_by_row
from stayline.functions.draws import deterministic_uniform
from stayline.functions.space import (
    TIE_DECIMALS,
    KDPartition,
    Points,
    find_nearest_neighbors,
    add_tie_tolerance,
)
from stayline.models.terms import numeric_features, text_features
from stayline.operators.bounded import collect_bounded, join_lookup
from stayline.operators.ordering import top_n_per_group
from stayline.session import compute_partition_count
from stayline.sources.scratch import checkpoint

N_NEIGHBOURS = 5

# Searching only the cells within this fraction of the radius finds nearly all neighbours with far fewer queries.
APPROXIMATE_SEARCH_RADIUS_RATIO = 0.5

# Target range for rows per cell. A region with more than twice the maximum is oversized.
MIN_CELL_ROWS, MAX_CELL_ROWS = 1_024, 32_768
MAX_TASK_VISITS = 200_000

# Limits on the regions that one sample is drawn for, and on the cells in the partitioning serialized to each task.
MAX_REGIONS, MAX_CELLS = 16_384, 1_000_000
SAMPLE_ROWS_PER_REGION = 64

_NEIGHBOUR_SCHEMA = "neighbour_id long, squared double"


def nearest_neighbours(
    rows: DataFrame,
    k: int = N_NEIGHBOURS,
    reach_share: float = 1.0,
    seed: int = SEED,
    cell_rows: int | None = None,
    task_visits: int = MAX_TASK_VISITS,
) -> DataFrame:
    """Return each row's `k` nearest neighbours, excluding itself, as (subscriber_id, rank, neighbour_id, distance).

    The squared distance is the sum of squared differences of the unscaled numeric features, plus a penalty for each
    mismatched text feature: the squared median of the numeric features' standard deviations (Chawla et al. 2002).
    Ties go to the smaller id. The search is exact when `reach_share` is 1; for smaller values, a returned neighbour
    is at most 1 / `reach_share` times as far away as the true neighbour of the same rank.
    """
    space = _FeatureSpace.of(rows, k, reach_share)
    search_rows = checkpoint(
        top_n_per_group(
            rows.select(ID_COL, *space.features),
            space.features,
            [ID_COL],
            k + 1,
            "_copy",
        )
    )
    points = search_rows.drop("_copy")
    cells = _SpatialPartitioning.of(points, space, seed, cell_rows)

    assigned = _assign_cells(points, space, cells)
    home_schema = f"{assigned.schema.toDDL()}, _found array<struct<{_NEIGHBOUR_SCHEMA}>>, _reach double, _visits array<int>"
    # The search is compute-heavy relative to its input size, so run one task per cell.
    by_cell = assigned.repartitionById(cells.count, "_cell").groupBy("_cell")
    home_results = checkpoint(
        by_cell.applyInArrow(lambda home: _search_home(home, space, cells), home_schema)
    )
    pairs = home_results.select(ID_COL, F.inline("_found"))
    if cells.count > 1:
        pairs = pairs.unionByName(_visit_cells(home_results, space, cells, task_visits))

    ranked = top_n_per_group(
        pairs,
        [ID_COL],
        [F.rint(F.col("squared") * 10**TIE_DECIMALS), "neighbour_id"],
        k,
    )
    neighbours = ranked.select(
        ID_COL, "rank", "neighbour_id", F.sqrt("squared").alias("distance")
    )
    representatives = search_rows.where(F.col("_copy") == k + 1)
    return (
        neighbours
        if representatives.isEmpty()
        else _propagate_neighbours_to_duplicates(
            checkpoint(neighbours), rows, representatives, space
        )
    )


@dataclass(frozen=True)
class _FeatureSpace:
    """Distance metric and search parameters. All-null numeric features are excluded."""

    numeric: Sequence[str]
    text: Sequence[str]
    penalty: float
    n_rows: int
    k: int
    reach_share: float

    @classmethod
    def of(cls, rows: DataFrame, k: int, reach_share: float) -> Self:
        names = numeric_features(rows)
        n_rows, *column_stats = rows.agg(
            F.count("*"), *[F.struct(F.count(n), F.stddev_pop(n)) for n in names]
        ).first()
        stddevs = {}
        for name, (n_values, stddev) in zip(names, column_stats):
            if n_values and (n_values < n_rows or not math.isfinite(stddev)):
                raise ValidationError(
                    f"{name} has missing or infinite values; fill them before measuring distances"
                )
            if n_values:
                stddevs[name] = stddev
        penalty = statistics.median(stddevs.values()) ** 2 if stddevs else 1.0
        return cls(list(stddevs), text_features(rows), penalty, n_rows, k, reach_share)

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.text]

    def points(self, rows: pa.Table) -> Points:
        codes = np.empty((rows.num_rows, len(self.text)), dtype=np.int32)
        for col_idx, name in enumerate(self.text):
            codes[:, col_idx] = pc.dictionary_encode(
                rows[name].combine_chunks(), "encode"
            ).indices
        return Points(
            rows[ID_COL].to_numpy(),
            np.ascontiguousarray(columns_to_matrix(rows, self.numeric)),
            codes,
        )

    def nearest(
        self, queries: Points, candidates: Points, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return find_nearest_neighbors(
            queries, candidates, sq_radius, self.k, self.penalty, self.reach_share
        )


@dataclass(frozen=True)
class _SpatialPartitioning:
    """Partitioning of the feature space, where region r contains the cells in [`firsts[r]`, `firsts[r + 1]`).

    The partitioning is deterministic given the rows and the seed. It does not affect the result of an exact search.
    """

    regions: KDPartition
    firsts: np.ndarray

    @classmethod
    def of(
        cls, points: DataFrame, space: _FeatureSpace, seed: int, cell_rows: int | None
    ) -> Self:
        min_rows = cell_rows or MIN_CELL_ROWS
        max_rows = cell_rows or MAX_CELL_ROWS
        if space.n_rows > MAX_CELLS * max_rows:
            raise SizeLimitError(
                f"{space.n_rows:,} rows need more than {MAX_CELLS:,} cells; choose larger ones"
            )
        regions, n_regions = KDPartition(root=0, count=1), min(
            compute_partition_count(space.n_rows, min_rows, max_rows), MAX_REGIONS
        )
        if n_regions > 1 and space.numeric:
            is_sampled = (
                deterministic_uniform(seed, "cells", ID_COL)
                < n_regions * SAMPLE_ROWS_PER_REGION / space.n_rows
            )
            regions = _build_cells_from_sample(
                points.where(is_sampled).select(ID_COL, *space.numeric).toArrow(), space
            )

        oversized = _find_oversized_regions(points, space, regions, 2 * max_rows)
        while oversized and (
            subregions := _split_oversized_regions(
                points, space, regions, oversized, max_rows, seed
            )
        ):
            regions = regions.refined(subregions)
            oversized = _find_oversized_regions(points, space, regions, 2 * max_rows)
        n_cells = [
            math.ceil(oversized.get(region, 1) / max_rows)
            for region in range(regions.count)
        ]
        return cls(regions, np.cumsum([0, *n_cells]))

    @classmethod
    def undivided(cls, regions: KDPartition) -> Self:
        return cls(regions, np.arange(regions.count + 1))

    @property
    def count(self) -> int:
        return int(self.firsts[-1])

    def locate(self, ids: np.ndarray, coords: np.ndarray) -> np.ndarray:
        region = self.regions.locate(coords)
        id_hash = (pd.util.hash_array(ids) >> np.uint64(1)).astype(np.int64)
        return (self.firsts[region] + id_hash % np.diff(self.firsts)[region]).astype(
            np.int32
        )

    def within(
        self, coords: np.ndarray, sq_radius: np.ndarray, radius_ratio: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        for region, indices in self.regions.within(coords, sq_radius, radius_ratio):
            yield from (
                (cell, indices)
                for cell in range(self.firsts[region], self.firsts[region + 1])
            )


def _assign_cells(
    points: DataFrame, space: _FeatureSpace, cells: _SpatialPartitioning
) -> DataFrame:
    """Add a `_cell` column with the id of the cell that contains each row."""

    def append_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = cells.locate(
                batch[ID_COL].to_numpy(), columns_to_matrix(batch, space.numeric)
            )
            yield batch.append_column("_cell", pa.array(cell_ids))

    return points.mapInArrow(append_cell_ids, f"{points.schema.toDDL()}, _cell int")


def _build_cells_from_sample(sample: pa.Table, space: _FeatureSpace) -> KDPartition:
    return KDPartition.around(
        columns_to_matrix(sample.sort_by(ID_COL), space.numeric),
        SAMPLE_ROWS_PER_REGION * 3 // 2,
    )


def _find_oversized_regions(
    points: DataFrame, space: _FeatureSpace, regions: KDPartition, limit: int
) -> dict[int, int]:
    """Return the row count of each region with more than `limit` rows."""
    if space.n_rows <= limit:
        return {}
    sizes = (
        _assign_cells(
            points.select(ID_COL, *space.numeric),
            space,
            _SpatialPartitioning.undivided(regions),
        )
        .groupBy("_cell")
        .count()
    )
    return dict(
        collect_bounded(
            sizes.where(F.col("count") > limit), MAX_CELLS, "overfull regions"
        )
    )


def _split_oversized_regions(
    points: DataFrame,
    space: _FeatureSpace,
    regions: KDPartition,
    oversized: Mapping[int, int],
    cell_rows: int,
    seed: int,
) -> dict[int, KDPartition]:
    """Return subregions for each oversized region that can be split, built in a task from its bounded sample."""
    sample_rates = np.zeros(regions.count)
    for region, n_rows in oversized.items():
        sample_rates[region] = (
            min(math.ceil(n_rows / cell_rows), MAX_REGIONS)
            * SAMPLE_ROWS_PER_REGION
            / n_rows
        )

    @F.arrow_udf("double")
    def get_sample_rate(region: pa.Array) -> pa.Array:
        return pa.array(sample_rates[region.to_numpy()])

    def split_region(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "region": sample["_cell"][:1],
                "cells": [json.dumps(astuple(_build_cells_from_sample(sample, space)))],
            }
        )

    with_random = points.select(
        ID_COL,
        *space.numeric,
        deterministic_uniform(seed, f"cells of {regions.count}", ID_COL).alias("_draw"),
    )
    assigned = _assign_cells(
        with_random.where(F.col("_draw") < sample_rates.max()),
        space,
        _SpatialPartitioning.undivided(regions),
    )
    splits = (
        assigned.where(F.col("_draw") < get_sample_rate("_cell"))
        .groupBy("_cell")
        .applyInArrow(split_region, "region int, cells string")
    )
    subregions = {
        region: KDPartition(*json.loads(cells))
        for region, cells in collect_bounded(splits, len(oversized), "regions")
    }
    return {region: cells for region, cells in subregions.items() if cells.count > 1}


def _search_home(
    home: pa.Table, space: _FeatureSpace, cells: _SpatialPartitioning
) -> pa.Table:
    """Search one cell, appending each row's neighbours, its squared search radius and the other cells in range."""
    points = space.points(home)
    sq_radius = np.full(home.num_rows, np.inf)
    query_idx, neighbour_idx, sq_distance = space.nearest(points, points, sq_radius)
    is_kth = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) == space.k - 1
    )
    sq_radius[query_idx[is_kth]] = add_tie_tolerance(sq_distance[is_kth])
    pairs = pa.StructArray.from_arrays(
        [points.ids[neighbour_idx], sq_distance], ["neighbour_id", "squared"]
    )

    queries_by_cell = dict(cells.within(points.numbers, sq_radius, space.reach_share))
    row_idx = np.concatenate(list(queries_by_cell.values()))
    target_cells = np.repeat(
        list(queries_by_cell), [len(indices) for indices in queries_by_cell.values()]
    ).astype(np.int32)
    is_other_cell = target_cells != home["_cell"][0].as_py()
    return (
        home.append_column(
            "_found", group_values_by_row(query_idx, pairs, home.num_rows)
        )
        .append_column("_reach", pa.array(sq_radius))
        .append_column(
            "_visits",
            group_values_by_row(
                row_idx[is_other_cell],
                pa.array(target_cells[is_other_cell]),
                home.num_rows,
            ),
        )
    )


def _visit_cells(
    home_results: DataFrame,
    space: _FeatureSpace,
    cells: _SpatialPartitioning,
    task_visits: int,
) -> DataFrame:
    """Search the other cells within each row's radius. A cell's own rows are replicated to each of its shards."""
    cell_queries = home_results.select(
        ID_COL, *space.features, "_reach", F.explode("_visits").alias("_cell")
    )
    shard_counts = checkpoint(
        cell_queries.groupBy("_cell").agg(
            F.ceil(F.count("*") / task_visits).alias("_shards")
        )
    )
    query_shard = F.pmod(F.xxhash64(ID_COL), F.col("_shards"))
    all_shards = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))

    def group_by_shard(rows: DataFrame, shard: Column) -> GroupedData:
        # Both sides derive from the same DataFrame; re-alias the columns to avoid ambiguous references in the cogroup.
        sharded = (
            join_lookup(rows, shard_counts, ["_cell"])
            .select(*rows.columns, shard)
            .toDF(*rows.columns, "_shard")
        )
        return sharded.repartition(cells.count, "_cell", "_shard").groupBy(
            "_cell", "_shard"
        )

    def search_shard(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        points = space.points(
            pa.concat_tables(
                [
                    side.select([ID_COL, *space.features])
                    for side in (query_rows, candidate_rows)
                ]
            )
        )
        queries = points[: query_rows.num_rows]
        candidates = points[query_rows.num_rows :]
        query_idx, neighbour_idx, sq_distance = space.nearest(
            queries, candidates, query_rows["_reach"].to_numpy()
        )
        return pa.table(
            {
                ID_COL: queries.ids[query_idx],
                "neighbour_id": candidates.ids[neighbour_idx],
                "squared": sq_distance,
            }
        )

    candidate_groups = group_by_shard(
        home_results.select(ID_COL, *space.features, "_cell"), all_shards
    )
    return (
        group_by_shard(cell_queries, query_shard)
        .cogroup(candidate_groups)
        .applyInArrow(search_shard, f"{ID_COL} long, {_NEIGHBOUR_SCHEMA}")
    )


def _propagate_neighbours_to_duplicates(
    neighbours: DataFrame,
    rows: DataFrame,
    representatives: DataFrame,
    space: _FeatureSpace,
) -> DataFrame:
    """Copy the neighbours of the last searched duplicate to the duplicates that were excluded from the search."""
    point = F.struct(*space.features).alias("point")
    result = F.struct("rank", "neighbour_id", "distance")
    results_by_point = (
        representatives.select(ID_COL, point)
        .join(neighbours, ID_COL)
        .groupBy(F.col(ID_COL).alias("stand_in"), "point")
        .agg(F.collect_list(result).alias("results"))
    )
    duplicates = join_lookup(
        rows.select(ID_COL, point), results_by_point, ["point"]
    ).where(F.col(ID_COL) > F.col("stand_in"))
    return neighbours.unionByName(duplicates.select(ID_COL, F.inline("results")))
