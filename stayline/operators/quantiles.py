"""Exact percentiles and summary statistics for groups of any size.

Spark's `percentile` collects every distinct value of a group in one task. This module computes value
counts first and ranks them across the cluster, so no task holds more than one slice of a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.values import explode_records, record
from stayline.operators.ordering import SlicedOrder


def unpivot_measures(
    df: DataFrame, measures: Mapping[str, Column] | Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into (measure, value) rows."""
    measure_exprs = (
        measures
        if isinstance(measures, Mapping)
        else {name: F.col(name) for name in measures}
    )
    return df.select(
        explode_records(
            record(measure=name, value=value.cast("double"))
            for name, value in measure_exprs.items()
        )
    )


def value_counts(df: DataFrame, by: Sequence[str]) -> SlicedOrder:
    """Return each group's distinct non-null `value`s in ascending order, with their row counts in `copies`."""
    counts = (
        df.filter(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(F.count("*").alias("copies"))
    )
    return SlicedOrder.by_range(counts, by, ["value"])


def compute_percentiles(counts: SlicedOrder, percentiles: Sequence[int]) -> DataFrame:
    """Return one row per `value_counts` group, with linearly interpolated percentiles in columns such as `p50`."""
    cumulative_df = counts.with_running_totals("copies").result()
    return cumulative_df.groupBy(*counts.by).agg(*map(_percentile, percentiles))


def summary(counts: SlicedOrder, percentiles: Sequence[int]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, percentiles and maximum of each group."""
    value, frequency = F.col("value"), F.col("copies")
    weighted = counts.transform(lambda df: df.withColumn("mass", value * frequency))
    cumulative_df = weighted.with_running_totals("copies", "mass").result()
    deviation = value - F.col("mass_total") / F.col("copies_total")
    return cumulative_df.groupBy(*counts.by).agg(
        F.sum(frequency).alias("n"),
        (F.sum("mass") / F.sum(frequency)).alias("mean"),
        F.sqrt(
            F.try_divide(F.sum(frequency * deviation * deviation), F.sum(frequency) - 1)
        ).alias("std"),
        F.min(value).alias("min_value"),
        *map(_percentile, percentiles),
        F.max(value).alias("max_value"),
    )


def summarise_groups(
    df: DataFrame, groups: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute `summary` for exactly the given groups. Groups without values are included with n = 0."""
    summary_df = summary(value_counts(df, groups.columns), percentiles)
    return groups.join(summary_df, groups.columns, "left").fillna({"n": 0})


def _percentile(percent: int) -> Column:
    # Scale the position percent * (n - 1) / 100 by 100 so that it stays an integer.
    position = (F.col("copies_total") - 1) * percent
    last_position = (F.col("copies_running") - 1) * 100
    lower = F.min(F.when(last_position + 100 > position, F.col("value")))
    upper = F.min(F.when(last_position >= position, F.col("value")))
    return (lower + (upper - lower) * (F.max(position % 100) / 100)).alias(
        f"p{percent}"
    )
