"""SHAP dependence: which feature values raise or lower the predicted risk across all explained subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.bounded import join_lookup
from stayline.operators.quantiles import summary, value_counts
from stayline.sources.scratch import checkpoint

N_BINS = 10

_FEATURE_KEY = ["model", "feature"]


def attribution_dependence(attributions: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Summarise SHAP values per model, feature and value bin, or per categorical level for non-numeric rows.

    `attributions` has one row per subscriber, model and feature, and is scanned twice. Medians are exact but computed
    without loading a whole bin into one task, since a single value or level may account for most of a feature's rows.
    """
    level = F.when(F.col("band_no").isNull(), F.col("value_str")).alias("level")
    # Use a struct as the join key: unlike separate columns, structs with matching null fields compare equal.
    group_key = F.struct(*_FEATURE_KEY, "band_no", level).alias("group")
    binned = checkpoint(
        with_value_bins(attributions, n_bins).select(
            group_key, "value_num", F.col("shap_value").alias("value")
        )
    )
    bin_stats = binned.groupBy("group").agg(
        F.min("value_num").alias("lowest"),
        F.max("value_num").alias("highest"),
        F.avg((F.col("value") > 0).cast("double")).alias("share_raising"),
    )
    shap_stats = summary(value_counts(binned, ["group"]), [50])
    return shap_stats.join(bin_stats, "group").selectExpr(
        "group.*",
        "n as n_rows",
        "lowest as min_value",
        "highest as max_value",
        "mean as shap_mean",
        "min_value as shap_min",
        "p50 as shap_median",
        "max_value as shap_max",
        "share_raising",
    )


def with_value_bins(attributions: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Add `band_no`, the zero-based quantile bin of `value_num` within each model and feature.

    Tied values all take the bin of their midpoint rank, so some bins may be empty. Only distinct values are ranked;
    rows are then assigned to bins through a small lookup table of lower bin edges.
    """
    ranked = value_counts(
        attributions.withColumn("value", F.col("value_num")), _FEATURE_KEY
    ).with_running_totals("copies")
    bin_no = F.expr(
        f"int({n_bins} * (2 * copies_running - copies) div (2 * copies_total))"
    ).alias("band_no")
    bins = (
        ranked.result()
        .groupBy(*_FEATURE_KEY, bin_no)
        .agg(F.min("value").alias("start"))
    )
    lower_edges = bins.groupBy(*_FEATURE_KEY).agg(
        F.collect_list(F.struct("start", "band_no")).alias("_starts")
    )
    candidate_bins = F.filter(
        "_starts", lambda edge: edge["start"] <= F.col("value_num")
    )
    binned = join_lookup(attributions, lower_edges, _FEATURE_KEY, "left").withColumn(
        "band_no", F.array_max(candidate_bins["band_no"])
    )
    return binned.drop("_starts")
