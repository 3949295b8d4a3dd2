"""Exact ranks and running totals over groups of any size.

A window partitioned by model or label would sort a whole group in one task. To avoid this, the sort
order is split into contiguous slices. Window functions run within each slice, and a small table with
one row per group and slice provides the offsets from the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayline.sources.scratch import checkpoint

SLICE_COL = "_slice"


@dataclass(frozen=True)
class SlicedOrder:
    """Rows with a slice ID that is non-decreasing along `order` within each group. `by` keys must be non-null."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def by_range(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Use range partitioning to create slices of roughly equal size for any distribution.

        Spark samples the range boundaries, so the rows are checkpointed to give every consumer the same slices.
        """
        partitioned_df = df.repartitionByRange(*by, *order).withColumn(
            SLICE_COL, F.spark_partition_id()
        )
        return cls(checkpoint(partitioned_df), by, order)

    @classmethod
    def by_prefix(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        prefix: Column,
    ) -> Self:
        """Create slices from the prefix of a uniformly distributed sort key, such as a hash."""
        return cls(df.withColumn(SLICE_COL, prefix), by, order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a projection or filter, preserving the slice assignments."""
        return replace(self, rows=func(self.rows))

    def with_running_totals(self, *columns: str) -> Self:
        """Add `<column>_running`, the inclusive cumulative sum, and `<column>_total`, the group total."""
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        all_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_totals = self.rows.groupBy(*self._keys).agg(
            *[F.sum(name).alias(name) for name in columns]
        )
        offsets = slice_totals.select(
            *self._keys,
            *[
                F.coalesce(F.sum(name).over(preceding_slices), F.lit(0)).alias(
                    f"{name}_running"
                )
                for name in columns
            ],
            *[F.sum(name).over(all_slices).alias(f"{name}_total") for name in columns],
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            f"{name}_running": F.col(f"{name}_running")
            + F.sum(name).over(running_window)
            for name in columns
        }
        return replace(
            self, rows=self.rows.join(offsets, self._keys).withColumns(running_totals)
        )

    def with_rank(self, rank_col: str, size_col: str | None = None) -> Self:
        """Add each row's 1-based rank within its group and, optionally, the group size."""
        counted = self.transform(
            lambda df: df.withColumn("_row", F.lit(1))
        ).with_running_totals("_row")
        renames = {
            "_row_running": rank_col,
            **({"_row_total": size_col} if size_col else {}),
        }
        return counted.transform(
            lambda df: df.withColumnsRenamed(renames).drop("_row", "_row_total")
        )

    def with_next(self, output_col: str, value: Column, position: Column) -> Self:
        """Add the next row's `value`, or null for the last row of a group.

        `value` must be non-null, and `position` must increase with the sort order.
        """
        first_values = self.rows.groupBy(*self._keys).agg(
            F.min_by(value, position).alias(output_col)
        )
        next_slice_values = first_values.withColumn(
            output_col, F.lead(output_col).over(self._across_slices)
        )
        next_value = F.coalesce(
            F.lead(value).over(self._within_slice), F.col(output_col)
        )
        return replace(
            self,
            rows=self.rows.join(next_slice_values, self._keys).withColumn(
                output_col, next_value
            ),
        )

    def result(self) -> DataFrame:
        """Return the rows without the slice ID column."""
        return self.rows.drop(SLICE_COL)

    @property
    def _keys(self) -> list[str]:
        return [*self.by, SLICE_COL]

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(SLICE_COL)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group with their rank. Spark keeps only `n` per task before shuffling."""
    if not by:
        df = df.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
