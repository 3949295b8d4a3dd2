"""Univariate profiling of the merged tables: missing values, summary statistics, skewness and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.domain import DATA_VOLUME_COL, PANEL_MEASURES
from stayline.functions.values import (
    aggregate_to_rows,
    explode_records,
    record,
    rounded_percent,
)
from stayline.operators.audit import table_profile
from stayline.operators.bounded import join_lookup, create_literal_df
from stayline.operators.quantiles import (
    unpivot_measures,
    compute_percentiles,
    summarise_groups,
    value_counts,
)
from stayline.sources.scratch import checkpoint

KEY_MEASURES = ("recharge_amount", "mou_onnet", DATA_VOLUME_COL)
SUMMARY_PERCENTS = (1, 25, 50, 75, 99)
HISTOGRAM_BINS = 35

# Histograms show the data volume in gigabytes.
DISPLAY_UNITS = {DATA_VOLUME_COL: 1e9}

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def missingness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the columns that contain nulls, ranked within each table by descending null count."""
    rank_window = Window.partitionBy("source").orderBy(F.desc("n_null"), "column_name")
    return (
        table_profile(tables)
        .filter("n_null > 0")
        .select(
            "source",
            "column_name",
            F.col("n_null").alias("n_missing"),
            rounded_percent(F.col("n_null"), F.col("n_rows")).alias("pct_missing"),
            F.row_number().over(rank_window).alias("rank"),
        )
    )


def numeric_summary(
    subscribers: DataFrame, usage: DataFrame, measures: Sequence[str] = KEY_MEASURES
) -> DataFrame:
    """Compute the count, mean, dispersion and exact percentiles of subscriber age and the usage measures."""
    values = unpivot_measures(subscribers, ["age"]).unionByName(
        unpivot_measures(usage, measures)
    )
    groups = create_literal_df(
        usage.sparkSession, [(name,) for name in ("age", *measures)], "measure string"
    )
    return summarise_groups(values, groups, SUMMARY_PERCENTS)


def approx_numeric_summary(
    panel: DataFrame,
    measures: Sequence[str] = PANEL_MEASURES,
    percents: Sequence[int] = SUMMARY_PERCENTS,
) -> DataFrame:
    """Estimate percentiles of the measures with mergeable sketches, in a single scan and without a sort."""
    fractions = [percent / 100 for percent in percents]
    sketches = [
        record(
            measure=name,
            n=F.count(name),
            estimates=F.percentile_approx(name, fractions, SKETCH_ACCURACY),
        )
        for name in measures
    ]
    estimates = (
        record(pct=pct, n=F.col("n"), estimate=F.get("estimates", i))
        for i, pct in enumerate(percents)
    )
    return aggregate_to_rows(panel, sketches).select(
        "measure", explode_records(estimates)
    )


def log1p_skew(usage: DataFrame, measures: Sequence[str] = KEY_MEASURES) -> DataFrame:
    """Compute each measure's bias-adjusted skewness before and after log1p, which excludes values <= -1."""
    skew_stats = [
        record(
            measure=name,
            n_before=F.count(name),
            skew_before=_adjusted_skewness(F.col(name)),
            n_after=F.count(F.log1p(name)),
            skew_after=_adjusted_skewness(F.log1p(name)),
        )
        for name in measures
    ]
    return aggregate_to_rows(usage, skew_stats)


def histograms(
    usage: DataFrame,
    measures: Sequence[str] = KEY_MEASURES,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute equal-width histograms: 'raw' from 0 to the 99th percentile, and 'log1p' over its full range."""
    scaled = {name: F.col(name) / DISPLAY_UNITS.get(name, 1.0) for name in measures}
    counts = value_counts(unpivot_measures(usage, scaled), ["measure"])
    variants = explode_records(
        [
            record(variant="raw", v=F.col("value")),
            record(variant="log1p", v=F.log1p("value")),
        ]
    )
    values = counts.result().select("measure", "copies", variants)

    keys = ["measure", "variant"]
    v = F.col("v")
    lo = F.col("lo")
    hi = F.col("hi")
    raw_ranges = compute_percentiles(counts, [99]).selectExpr(
        "measure", "'raw' as variant", "0d as lo", "p99 as hi"
    )
    log_ranges = (
        values.filter("variant = 'log1p'")
        .groupBy(*keys)
        .agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    )
    ranges = checkpoint(raw_ranges.unionByName(log_ranges).filter(hi > lo))

    bin_no = F.least(F.floor(n_bins * (v - lo) / (hi - lo)), F.lit(n_bins - 1)).cast(
        "int"
    )
    in_range = join_lookup(values, ranges, keys).filter(v.between(lo, hi))
    bin_counts = in_range.groupBy(*keys, bin_no.alias("bin_no")).agg(
        F.sum("copies").alias("n")
    )
    bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    )
    return bins.join(bin_counts, [*keys, "bin_no"], "left").select(
        *keys,
        "bin_no",
        (lo + (hi - lo) * F.col("bin_no") / n_bins).alias("lower_edge"),
        (lo + (hi - lo) * (F.col("bin_no") + 1) / n_bins).alias("upper_edge"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def _adjusted_skewness(value: Column) -> Column:
    n = F.count(value).cast("double")
    adjusted = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(F.min(value) == F.max(value), 0.0).otherwise(adjusted))
