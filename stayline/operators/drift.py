"""Measure feature drift between a model's training baseline and the current population.

Labels for a new snapshot are unavailable for 90 days, so feature drift is the first sign of a broken data feed or a
stale model. Both populations are pre-aggregated to counts per bin before being shuffled. Bin edges are exact
quantiles, computed by ranking only the distinct values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.errors import ValidationError
from stayline.functions.values import explode_records, finite_or_null, quoted, record
from stayline.models.terms import numeric_features, text_features
from stayline.operators.bounded import join_lookup
from stayline.operators.quantiles import value_counts

N_BINS = 10

# Round to six decimal places so that floating-point error does not split tied values.
ROUNDING_SCALE = 1e6

# Added to both counts of every bin to keep the PSI finite when a bin is empty in one population.
SMOOTHING_PSEUDOCOUNT = 0.5

# Conventional population stability index (PSI) thresholds for moderate and major drift, inclusive.
MODERATE_FROM, MAJOR_FROM = 0.1, 0.25


def count_rows_by_bin(
    baseline: DataFrame, current: DataFrame, n_bands: int = N_BINS
) -> DataFrame:
    """Count the rows of both populations per `feature` and bin, as `n_baseline` and `n_current`.

    Numeric values are binned by `up_to`, the smallest baseline quantile at or above the value, or infinity if there is
    none. Tied quantiles collapse into one bin. Categorical values are binned by `level`. Null and non-finite values
    share the bin where both `up_to` and `level` are null. Rows are not deduplicated. `current` must contain every
    feature of `baseline`; its other columns are ignored.
    """
    numeric_cols = numeric_features(baseline)
    text_cols = text_features(baseline)
    if missing := (set(numeric_cols) - set(numeric_features(current))) | (
        set(text_cols) - set(text_features(current))
    ):
        raise ValidationError(
            f"The current rows lack the features {sorted(missing)}, or hold them in another type"
        )
    records = [
        record(feature=name, value=_round_feature(name), level=None)
        for name in numeric_cols
    ]
    records += [
        record(feature=name, value=None, level=F.col(quoted(name)))
        for name in text_cols
    ]
    baseline_long, current_long = (
        df.select(
            F.lit(is_current).alias("is_current"),
            explode_records(records, "feature string, value double, level string"),
        )
        for df, is_current in ((baseline, False), (current, True))
    )

    value = F.col("value")
    upper_edge = F.coalesce(
        F.array_min(F.filter("limits", lambda edge: edge >= value)), F.lit(float("inf"))
    )
    with_edges = join_lookup(
        baseline_long.union(current_long),
        _compute_bin_edges(baseline_long, n_bands),
        ["feature"],
        "left",
    )
    return with_edges.groupBy(
        "feature", F.when(value.isNotNull(), upper_edge).alias("up_to"), "level"
    ).agg(
        F.count_if(~F.col("is_current")).alias("n_baseline"),
        F.count_if("is_current").alias("n_current"),
    )


def compute_psi(bin_counts: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (`psi`) and severity (`shift`) from `count_rows_by_bin` output.

    PSI is the sum of (q - p) ln(q / p) over all bins, where p and q are the baseline and current proportions. The
    result also includes each population's missing rate and the fraction of current rows in bins unseen in the baseline.
    If a population is empty, its rates, `psi` and `shift` are null.
    """
    n_baseline = F.col("n_baseline")
    n_current = F.col("n_current")
    expected = n_baseline + SMOOTHING_PSEUDOCOUNT
    actual = n_current + SMOOTHING_PSEUDOCOUNT
    # The totals cancel out of the logarithms, so one aggregation suffices regardless of a feature's cardinality.
    psi = F.sum(actual * F.log(actual / expected)) / F.sum(actual) - F.sum(
        expected * F.log(actual / expected)
    ) / F.sum(expected)
    is_missing = F.col("up_to").isNull() & F.col("level").isNull()

    def fraction_where(n_rows: Column, condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, n_rows).otherwise(0)), F.sum(n_rows)
        )

    metrics = bin_counts.groupBy("feature").agg(
        F.count("*").alias("n_bands"),
        fraction_where(n_baseline, is_missing).alias("missing_baseline"),
        fraction_where(n_current, is_missing).alias("missing_current"),
        fraction_where(n_current, n_baseline == 0).alias("unseen_current"),
        F.when((F.sum(n_baseline) > 0) & (F.sum(n_current) > 0), psi).alias("psi"),
    )
    psi_col = F.col("psi")
    severity = F.when(psi_col >= MAJOR_FROM, "major").when(
        psi_col >= MODERATE_FROM, "moderate"
    )
    return metrics.withColumn("shift", severity.when(psi_col.isNotNull(), "stable"))


def _round_feature(col_name: str) -> Column:
    return finite_or_null(
        F.rint(F.col(quoted(col_name)).cast("double") * ROUNDING_SCALE) / ROUNDING_SCALE
    )


def _compute_bin_edges(values: DataFrame, n_bins: int) -> DataFrame:
    """Return up to `n_bins` upper bin edges per numeric feature: the exact quantiles at multiples of 1 / `n_bins`."""
    ranked = value_counts(values, ["feature"]).with_running_totals("copies").result()
    is_edge = f"{n_bins} * copies_running div copies_total > {n_bins} * (copies_running - copies) div copies_total"
    return (
        ranked.filter(is_edge)
        .groupBy("feature")
        .agg(F.collect_list("value").alias("limits"))
    )
