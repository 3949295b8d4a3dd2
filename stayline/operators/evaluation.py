"""Model evaluation: classification metrics, curves, calibration and cost-based thresholds.

Scores come in a long-format table of (model, label, p). Rows whose label is not 0 or 1 are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.domain import LABEL_COL
from stayline.functions.values import sum_columns, explode_records, indicator, record
from stayline.operators.bounded import join_lookup
from stayline.operators.ordering import SlicedOrder, top_n_per_group
from stayline.sources.scratch import checkpoint

METRICS = ("recall", "precision", "f1", "roc_auc", "pr_auc")
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
CLASS_CUTOFF = 0.5
CURVE_POINTS = 150
CALIBRATION_BINS = 10

# Candidate decision thresholds in percent, and the cost of a false negative relative to a false positive.
LOWEST_THRESHOLD_PCT = 5
HIGHEST_THRESHOLD_PCT = 95
FALSE_NEGATIVE_COSTS = (2, 5, 10)
DEFAULT_FALSE_NEGATIVE_COST = 5

# The approximate metrics clip log-odds to this magnitude, bin them in steps of 0.001 and meet these error tolerances.
MAX_LOG_ODDS, BINS_PER_LOG_ODDS = 40, 1_000
ROC_TOLERANCE, PR_TOLERANCE = 0.005, 0.01

# If the bins are too coarse, each refinement pass splits this many bins per model into this many sub-bins each.
REFINED_BINS, PARTS_PER_BIN = 1_024, 256


def filter_labelled(scores: DataFrame) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return scores.filter(F.col(LABEL_COL).isin(0, 1))


def count_labels_by_score(
    scores: DataFrame, by: Sequence[str] = ("model",)
) -> SlicedOrder:
    """Count positive (`pos`) and negative (`neg`) rows per model and distinct score, in descending score order.

    Ties are aggregated before sorting. The result is the input to the exact metrics and both curves.
    """
    score_counts = filter_labelled(scores).groupBy(*by, "p").agg(*_class_counts())
    return SlicedOrder.by_range(score_counts, by, [F.desc("p")])


def classification_metrics(score_counts: SlicedOrder) -> DataFrame:
    """Compute recall, precision and F1 for p > 0.5, plus exact (unbinned) ROC AUC and average precision."""
    pos = F.col("pos")
    neg = F.col("neg")
    is_predicted = F.col("p") > CLASS_CUTOFF
    tp = F.sum(F.when(is_predicted, pos))
    n_predicted = F.sum(F.when(is_predicted, pos + neg))
    ratios = {
        "recall": (tp, F.sum(pos)),
        "precision": (tp, n_predicted),
        "f1": (2 * tp, n_predicted + F.sum(pos)),
    }
    return (
        score_counts.with_running_totals("pos", "neg")
        .result()
        .groupBy(*score_counts.by)
        .agg(
            F.sum(pos + neg).alias("n_rows"),
            F.sum(pos).alias("n_positive"),
            *[
                F.coalesce(F.try_divide(*operands), F.lit(0.0)).alias(name)
                for name, operands in ratios.items()
            ],
            _roc_auc().alias("roc_auc"),
            F.try_divide(F.sum(pos * _cumulative_precision()), F.sum(pos)).alias(
                "pr_auc"
            ),
        )
    )


def approx_ranking_metrics(scores: DataFrame) -> DataFrame:
    """Estimate ROC AUC and average precision from a per-model histogram of log-odds, without sorting the rows.

    Error bounds come from the bins that contain more than one distinct score. While a model exceeds the tolerances,
    its highest-error bins are split and the histogram is recomputed. Each refinement pass adds a bounded number
    of bins.
    """
    p = F.col("p")
    low = F.col("low")
    high = F.col("high")
    log_odds = F.coalesce(F.log(p), F.lit(-2 * MAX_LOG_ODDS)) - F.coalesce(
        F.log1p(-p), F.lit(-2 * MAX_LOG_ODDS)
    )
    bin_no = F.floor(
        F.greatest(F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS))
        * BINS_PER_LOG_ODDS
    )
    # Split bins spanning orders of magnitude on a log scale. Map log(0) to -750, below the log of any positive double.
    log_p, log_low, log_high = (
        F.coalesce(F.log(value), F.lit(-750)) for value in (p, low, high)
    )
    position_in_bin = F.when(
        high > 2 * low, (log_p - log_low) / (log_high - log_low)
    ).otherwise((p - low) / (high - low))

    rows = filter_labelled(scores).select(
        "model", LABEL_COL, "p", F.array(bin_no).alias("bin")
    )
    while True:
        bins = checkpoint(_ranking_histogram(rows))
        positives = F.sum("pos")
        roc_error = F.try_divide(F.sum("roc_error"), positives * 1.0 * F.sum("neg"))
        exceeds_tolerance = (roc_error > ROC_TOLERANCE) | (
            F.try_divide(F.sum("pr_error"), positives) > PR_TOLERANCE
        )
        models = bins.groupBy("model").agg(
            exceeds_tolerance.alias("is_crowded"), F.sum("neg").alias("n_neg")
        )
        models_to_refine = models.filter("is_crowded")
        if models_to_refine.isEmpty():
            return bins.groupBy("model").agg(
                F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
                positives.alias("n_positive"),
                _roc_auc().alias("est_roc_auc"),
                F.try_divide(F.sum(F.col("pos") * F.col("precision")), positives).alias(
                    "est_pr_auc"
                ),
            )
        error = F.col("pr_error") + F.col("roc_error") / F.col("n_neg")
        bins_to_split = top_n_per_group(
            bins.filter(low < high).join(models_to_refine, "model"),
            ["model"],
            [error.desc(), "bin"],
            REFINED_BINS,
        )
        with_bounds = join_lookup(
            rows,
            bins_to_split.select("model", "bin", "low", "high"),
            ["model", "bin"],
            "left",
        )
        sub_bin = F.coalesce(F.floor(position_in_bin * PARTS_PER_BIN), F.lit(0))
        rows = with_bounds.select(
            "model", LABEL_COL, "p", F.concat("bin", F.array(sub_bin)).alias("bin")
        )


def best_model_per_metric(metrics: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the models within `tolerance` of the best value for each of the five metrics."""
    values = metrics.select(
        "model",
        explode_records(record(metric=name, value=F.col(name)) for name in METRICS),
    )
    metric_window = Window.partitionBy("metric")
    best = values.withColumn("top", F.max("value").over(metric_window)).filter(
        F.col("top") - F.col("value") < tolerance
    )
    return best.select(
        "metric",
        "model",
        "value",
        F.count("*").over(metric_window).cast("int").alias("n_best"),
    )


def roc_curve(score_counts: SlicedOrder) -> DataFrame:
    """Compute the exact ROC curve from (0, 0), dropping intermediate points between two identical steps."""
    step = F.struct("pos", "neg")
    is_first = F.col("pos_running") + F.col("neg_running") == F.col("pos") + F.col(
        "neg"
    )
    vertices = (
        score_counts.with_next("next_step", step, -F.col("p"))
        .with_running_totals("pos", "neg")
        .transform(
            lambda rows: checkpoint(
                rows.filter(is_first | ~step.eqNullSafe(F.col("next_step")))
            )
        )
    )
    return _prepend_origin(vertices.with_rank("point_no", "n_points").result()).select(
        "model",
        "point_no",
        "threshold",
        "fp",
        "tp",
        F.try_divide("fp", "neg_total").alias("fpr"),
        F.try_divide("tp", "pos_total").alias("tpr"),
        "n_points",
    )


def pr_curve(score_counts: SlicedOrder) -> DataFrame:
    """Compute the exact precision-recall curve from recall 0 and precision 1, with one point per distinct score."""
    with_counter = score_counts.transform(
        lambda rows: rows.withColumn("point", F.lit(1))
    )
    running_totals = with_counter.with_running_totals("pos", "neg", "point").result()
    points = running_totals.withColumnsRenamed(
        {"point_running": "point_no", "point_total": "n_points"}
    )
    at_origin = F.col("point_no") == 0
    return _prepend_origin(points).select(
        "model",
        "point_no",
        "threshold",
        F.when(at_origin, 0.0)
        .otherwise(F.try_divide("tp", "pos_total"))
        .alias("recall"),
        F.when(at_origin, 1.0)
        .otherwise(F.try_divide("tp", F.col("tp") + F.col("fp")))
        .alias("precision"),
        "n_points",
    )


def downsample_curve(curve: DataFrame, n_points: int = CURVE_POINTS) -> DataFrame:
    """Downsample each model's curve to at most `n_points` evenly spaced points, including both endpoints.

    A point is kept if its index is i * last_index div (n_points - 1) for some i. Each row only has to check the
    smallest i that yields at least its own index, so downsampling is a simple filter.
    """
    if n_points < 2:
        raise ValueError("A thinned curve keeps both of its ends")
    last_index = "(n_points - 1)"
    n_intervals = n_points - 1
    sample_index = f"((point_no * {n_intervals} + {last_index} - 1) div {last_index})"
    return curve.filter(f"{sample_index} * {last_index} div {n_intervals} = point_no")


def build_downsampled_curves(
    score_counts: SlicedOrder, n_points: int = CURVE_POINTS
) -> DataFrame:
    """Return each model's ROC and PR curves as (curve, point_no, x, y), downsampled for reporting."""
    roc = downsample_curve(roc_curve(score_counts), n_points).selectExpr(
        "model", "'roc' as curve", "point_no", "fpr as x", "tpr as y"
    )
    return roc.union(
        downsample_curve(pr_curve(score_counts), n_points).selectExpr(
            "model", "'pr'", "point_no", "recall", "precision"
        )
    )


def calibration_table(scores: DataFrame, n_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compute the mean score and observed rate per right-closed score bin, along with each model's Brier score."""
    model_window = Window.partitionBy("model")
    return (
        filter_labelled(scores)
        .groupBy("model", _calibration_bin(n_bins).alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("p").alias("mean_p"),
            F.avg(LABEL_COL).alias("observed_rate"),
            _squared_error(),
        )
        .withColumn(
            "brier",
            F.sum("squared_error").over(model_window)
            / F.sum("n_rows").over(model_window),
        )
        .drop("squared_error")
    )


def calibration_arrays(scores: DataFrame, n_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Return the `calibration_table` bins as arrays, one row per model. Empty bins have count 0 and a null mean."""
    bin_conditions = [F.col("bin_no") == bin_no for bin_no in range(n_bins)]
    is_positive = F.col(LABEL_COL) == 1
    return (
        filter_labelled(scores)
        .withColumn("bin_no", _calibration_bin(n_bins))
        .groupBy("model")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(is_positive).alias("n_positive"),
            F.array(*map(F.count_if, bin_conditions)).alias("bin_rows"),
            F.array(
                *[F.count_if(in_bin & is_positive) for in_bin in bin_conditions]
            ).alias("bin_positives"),
            F.array(
                *[F.avg(F.when(in_bin, F.col("p"))) for in_bin in bin_conditions]
            ).alias("bin_mean_p"),
        )
    )


def threshold_sweep(
    scores: DataFrame, fn_costs: Sequence[int] = FALSE_NEGATIVE_COSTS
) -> DataFrame:
    """Compute each model's confusion counts and costs at every candidate threshold in a single scan.

    Scores are bucketed by rounding down to a whole percent. Each threshold then treats the buckets at or
    above it as predicted positive.
    """
    rounded_pct = F.floor(F.col("p") * 100 + 0.5)
    floor_pct = rounded_pct - indicator(F.col("p") < rounded_pct / 100)
    buckets = (
        filter_labelled(scores)
        .groupBy("model", floor_pct.alias("reached"))
        .agg(*_class_counts())
    )
    candidates = F.explode(
        F.sequence(F.lit(LOWEST_THRESHOLD_PCT), F.lit(HIGHEST_THRESHOLD_PCT))
    )
    return (
        buckets.withColumn("threshold_pct", candidates)
        .groupBy("model", "threshold_pct")
        .agg(
            *_confusion_aggregates(
                F.col("reached") >= F.col("threshold_pct"), F.col("pos"), F.col("neg")
            )
        )
        .withColumns(
            {f"cost_{cost}": F.col("fp") + cost * F.col("fn") for cost in fn_costs}
        )
    )


def select_min_cost_thresholds(
    sweep: DataFrame, fn_costs: Sequence[int] = FALSE_NEGATIVE_COSTS
) -> DataFrame:
    """Select the minimum-cost threshold per model and false negative cost. Ties go to the lowest threshold."""
    total_cost = (F.col("fp") + F.col("fn_cost") * F.col("fn")).alias("total_cost")
    return (
        sweep.withColumn("fn_cost", F.explode(F.lit(list(fn_costs))))
        .groupBy("model", "fn_cost")
        .agg(
            F.min(
                F.struct(
                    total_cost,
                    (F.col("threshold_pct") / 100).alias("threshold"),
                    *CONFUSION_COLUMNS,
                )
            ).alias("best")
        )
        .select(
            "model",
            "fn_cost",
            *[
                f"best.{name}"
                for name in ("threshold", *CONFUSION_COLUMNS, "total_cost")
            ],
        )
    )


def confusion_at_threshold(
    scores: DataFrame,
    threshold: float,
    fn_cost: int = DEFAULT_FALSE_NEGATIVE_COST,
    fp_cost: int = 1,
) -> DataFrame:
    """Compute each model's confusion counts and total cost, predicting positive for scores >= `threshold`."""
    counts = (
        filter_labelled(scores)
        .groupBy("model")
        .agg(
            *_confusion_aggregates(
                F.col("p") >= threshold, F.col(LABEL_COL), 1 - F.col(LABEL_COL)
            )
        )
    )
    total_cost = fn_cost * F.col("fn") + fp_cost * F.col("fp")
    return counts.select(
        "model",
        F.lit(threshold).alias("threshold"),
        *CONFUSION_COLUMNS,
        total_cost.alias("total_cost"),
    )


def _ranking_histogram(rows: DataFrame) -> DataFrame:
    """Compute class counts, score range, estimated precision and ROC/PR error bounds per model and `bin`."""
    pos, neg, tp, fp = map(F.col, ("pos", "neg", "pos_running", "neg_running"))
    running_window = (
        Window.partitionBy("model")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bins = rows.groupBy("model", "bin").agg(
        *_class_counts(), F.min("p").alias("low"), F.max("p").alias("high")
    )
    bins = bins.withColumns(
        {f"{name}_running": F.sum(name).over(running_window) for name in ("pos", "neg")}
    )

    # In a bin with several distinct scores, precision is highest at the last positive when all positives rank first,
    # and lowest at the first positive when they all rank last. Use the midpoint as the estimate.
    is_mixed = (F.col("low") < F.col("high")) & (pos > 0)
    max_precision = F.try_divide(tp, tp + fp - neg)
    min_precision = (tp - pos + 1) / (tp - pos + 1 + fp)
    return bins.withColumns(
        {
            "precision": F.when(
                is_mixed, (max_precision + min_precision) / 2
            ).otherwise(_cumulative_precision()),
            "roc_error": F.when(is_mixed, pos / 2 * neg).otherwise(0),
            "pr_error": F.when(
                is_mixed, pos * (max_precision - min_precision) / 2
            ).otherwise(0),
        }
    )


def _calibration_bin(n_bins: int) -> Column:
    return sum_columns(
        indicator(F.col("p") > edge / n_bins) for edge in range(1, n_bins)
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(LABEL_COL) == 1).alias("pos"),
        F.count_if(F.col(LABEL_COL) == 0).alias("neg"),
    ]


def _squared_error() -> Column:
    return F.sum(F.pow(F.col("p") - F.col(LABEL_COL), 2)).alias("squared_error")


def _confusion_aggregates(
    is_flagged: Column, positives: Column, negatives: Column
) -> list[Column]:
    cells = (
        (~is_flagged, negatives),
        (is_flagged, negatives),
        (~is_flagged, positives),
        (is_flagged, positives),
    )
    return [
        F.sum(F.when(condition, count).otherwise(0)).alias(name)
        for name, (condition, count) in zip(CONFUSION_COLUMNS, cells)
    ]


def _cumulative_precision() -> Column:
    return F.col("pos_running") / (F.col("pos_running") + F.col("neg_running"))


def _roc_auc() -> Column:
    positives_above = F.col("pos_running") - F.col("pos") / 2
    return F.try_divide(
        F.sum(F.col("neg") * positives_above),
        F.sum("pos").cast("double") * F.sum("neg"),
    )


def _prepend_origin(points: DataFrame) -> DataFrame:
    """Return points as (point_no, threshold, fp, tp), prepending the origin as point 0 and adding it to `n_points`."""
    zero = F.lit(0).cast("bigint")
    origin = record(
        point_no=zero, threshold=F.lit(None).cast("double"), fp=zero, tp=zero
    )
    point = record(
        point_no=F.col("point_no"),
        threshold=F.col("p"),
        fp=F.col("neg_running"),
        tp=F.col("pos_running"),
    )
    point_array = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return points.select(
        "model",
        "pos_total",
        "neg_total",
        (F.col("n_points") + 1).alias("n_points"),
        F.inline(point_array),
    )
