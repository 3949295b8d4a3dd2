"""Survival analysis of subscriber lifetimes: the survival table, Kaplan-Meier curves and log-rank tests.

Subscribers are first counted per group and day of tenure. Every window and per-group step runs on that
life table, whose size is bounded by the date range rather than the number of subscribers.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.domain import ID_COL, OUTCOME_COL, TENURE_CLASS_COL, TENURE_CLASSES
from stayline.errors import SizeLimitError
from stayline.functions.dates import elapsed_days
from stayline.functions.tails import Z_95, chi_square_p_value
from stayline.functions.values import record
from stayline.operators.bounded import create_literal_df
from stayline.operators.segments import explode_segment_levels
from stayline.sources.scratch import checkpoint

GROUP_KEY = ("segment", "level")
OVERALL_SEGMENT = "all"
AGE_BAND_YEARS = 20

# Cap the number of levels because a log-rank test inverts a levels-by-levels matrix.
MAX_TESTED_LEVELS = 2_000


def compute_lifetimes(subscribers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Compute days from activation to churn, or to the censoring date for retained subscribers.

    The censoring date is the latest churn or call date of any subscriber. Invalid durations are not
    filtered out. `carry` lists additional columns to pass through.
    """
    df = checkpoint(
        subscribers.select(
            ID_COL,
            OUTCOME_COL,
            "date_activation",
            "churn_date",
            "last_call_date",
            *carry,
        )
    )
    censor_date = df.agg(
        F.greatest(F.max("churn_date"), F.max("last_call_date"))
    ).scalar()
    end_date = F.when(F.col(OUTCOME_COL), F.col("churn_date")).otherwise(
        F.col("censor_date")
    )
    return df.withColumn("censor_date", censor_date).select(
        ID_COL,
        elapsed_days(F.col("date_activation"), end_date).alias("duration"),
        F.col(OUTCOME_COL).cast("int").alias("event"),
        "censor_date",
        *carry,
    )


def filter_valid_lifetimes(all_lifetimes: DataFrame) -> DataFrame:
    """Return the survival table: lifetimes with a non-null, non-negative duration."""
    return all_lifetimes.where(F.col("duration") >= 0)


def censoring_summary(all_lifetimes: DataFrame) -> DataFrame:
    """Return one row with the censoring date and the counts of valid and dropped lifetimes."""
    n_valid = F.count_if(F.col("duration") >= 0)
    return all_lifetimes.agg(
        F.max("censor_date").alias("censor_date"),
        n_valid.alias("n_kept"),
        (F.count("*") - n_valid).alias("n_dropped"),
    )


def attribute_segments(
    tenure_classes: Sequence[str] | None = TENURE_CLASSES,
) -> dict[str, Column]:
    """Return the standard segments for survival analysis. Pass None to include all tenure classes."""
    age = F.col("age")
    tenure = F.col(TENURE_CLASS_COL)
    return {
        "gender": F.col("gender"),
        "marital_status": F.col("marital_status"),
        TENURE_CLASS_COL: (
            tenure
            if tenure_classes is None
            else F.when(tenure.isin(*tenure_classes), tenure)
        ),
        "age_group": F.when(age <= 18, "Under 18")
        .when(age <= 50, "18-50")
        .when(age > 50, "Over 50"),
    }


def build_life_table(survival: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Count events and censored observations per segment, non-null level and duration."""
    return (
        survival.select("duration", "event", explode_segment_levels(segments))
        .where(F.col("level").isNotNull())
        .groupBy(*GROUP_KEY, "duration")
        .agg(
            F.sum("event").alias("n_events"),
            F.sum(1 - F.col("event")).alias("n_censored"),
        )
    )


def kaplan_meier_by_group(
    survival: DataFrame, segments: Mapping[str, Column]
) -> DataFrame:
    """Estimate a survival curve from day 0 per segment and level, with 95% log-log Greenwood confidence intervals."""
    duration_window = Window.partitionBy(*GROUP_KEY).orderBy("duration")
    running_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    day = F.struct("duration", "n_events", "n_censored")
    day_zero = record(
        **dict.fromkeys(("duration", "n_events", "n_censored"), F.lit(0).cast("bigint"))
    )
    needs_day_zero = (F.row_number().over(duration_window) == 1) & (
        F.col("duration") > 0
    )
    life_table = build_life_table(survival, segments).withColumn(
        "starts_late", needs_day_zero
    )
    life_table = life_table.select(
        *GROUP_KEY,
        F.inline(
            F.when(F.col("starts_late"), F.array(day_zero, day)).otherwise(F.array(day))
        ),
    )

    exits = F.col("n_events") + F.col("n_censored")
    n = F.col("n_at_risk").cast("double")
    d = F.col("n_events")
    curve = life_table.withColumn(
        "n_at_risk",
        F.sum(exits).over(group_window) - F.sum(exits).over(running_window) + exits,
    ).withColumns(
        {
            "survival": F.product(1 - d / n).over(running_window),
            "greenwood": F.sum(F.try_divide(d, n * (n - d))).over(running_window),
        }
    )
    s = F.col("survival")
    half_width = F.when(
        (s > 0) & (s < 1), F.try_divide(Z_95 * F.sqrt("greenwood"), -F.log(s))
    ).otherwise(0.0)
    return curve.select(
        *GROUP_KEY,
        "duration",
        "n_at_risk",
        "n_events",
        "n_censored",
        "survival",
        F.pow(s, F.exp(half_width)).alias("survival_lower"),
        F.pow(s, F.exp(-half_width)).alias("survival_upper"),
    )


def kaplan_meier(survival: DataFrame) -> DataFrame:
    """Estimate the overall survival curve across all subscribers."""
    return kaplan_meier_by_group(
        survival, {OVERALL_SEGMENT: F.lit(OVERALL_SEGMENT)}
    ).drop(*GROUP_KEY)


def median_survival(survival: DataFrame, band_years: int = AGE_BAND_YEARS) -> DataFrame:
    """Compute the median lifetime overall and per age band. The median is null if survival stays above 0.5."""
    band_start = F.floor(F.col("age") / band_years) * band_years
    age_band = F.concat(
        band_start.cast("string"), F.lit("-"), (band_start + band_years).cast("string")
    )
    curves = kaplan_meier_by_group(
        survival, {OVERALL_SEGMENT: F.lit(OVERALL_SEGMENT), "age_band": age_band}
    )
    medians = curves.groupBy(*GROUP_KEY).agg(
        F.sum(F.col("n_events") + F.col("n_censored")).alias("n_subscribers"),
        F.sum("n_events").alias("n_events"),
        F.min(F.when(F.col("survival") <= 0.5 + 1e-9, F.col("duration"))).alias(
            "median_days"
        ),
        F.min("survival").alias("final_survival"),
    )
    return medians.drop("segment").withColumnRenamed("level", "age_band")


def logrank_tests(survival: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Run a log-rank test per segment to check whether its levels have the same survival curve."""
    life_table = checkpoint(build_life_table(survival, segments))
    segment_counts = life_table.groupBy("segment").agg(
        F.count_distinct("level"),
        F.sum(F.col("n_events") + F.col("n_censored")),
        F.sum("n_events"),
    )
    sizes = {name: (name, 0, 0, 0) for name in segments} | {
        row.segment: tuple(row) for row in segment_counts.collect()
    }
    for name, n_levels, _, _ in sizes.values():
        if n_levels > MAX_TESTED_LEVELS:
            raise SizeLimitError(
                f"{name} has {n_levels:,} levels; a log-rank test takes {MAX_TESTED_LEVELS:,}"
            )
    schema = "segment string, n_groups int, n_subscribers long, n_events long"
    test_results = life_table.groupBy("segment").applyInPandas(
        _logrank_test, "segment string, statistic double, p_value double"
    )
    return create_literal_df(survival.sparkSession, sizes.values(), schema).join(
        test_results, "segment", "left"
    )


def _logrank_test(days: pd.DataFrame) -> pd.DataFrame:
    """Compute the log-rank statistic and p-value from one segment's life table."""
    level_codes, levels = pd.factorize(days["level"], sort=True)
    event_times = np.unique(days.loc[days["n_events"] > 0, "duration"])
    if len(levels) < 2 or not len(event_times):
        return pd.DataFrame(
            {"segment": days["segment"][:1], "statistic": np.nan, "p_value": np.nan}
        )

    # Subscribers are at risk at every event time up to their duration. Row 0 holds those censored before any event.
    events, exits = np.zeros((2, len(event_times) + 1, len(levels)))
    time_indices = np.searchsorted(event_times, days["duration"], side="right")
    np.add.at(events, (time_indices, level_codes), days["n_events"].to_numpy())
    np.add.at(
        exits,
        (time_indices, level_codes),
        (days["n_events"] + days["n_censored"]).to_numpy(),
    )
    at_risk = np.cumsum(exits[:0:-1], axis=0)[::-1]

    n, d = at_risk.sum(axis=1), events[1:].sum(axis=1)
    at_risk_fraction = at_risk / n[:, None]
    residuals = events.sum(axis=0) - d @ at_risk_fraction
    weight = d * (n - d) / np.maximum(n - 1, 1)
    covariance = (
        np.diag(weight @ at_risk_fraction)
        - (at_risk_fraction.T * weight) @ at_risk_fraction
    )
    # The residuals (observed minus expected events) sum to 0, so the last level is redundant.
    statistic = (
        residuals[:-1]
        @ np.linalg.pinv(covariance[:-1, :-1], rtol=1e-13, hermitian=True)
        @ residuals[:-1]
    )
    p_value = chi_square_p_value(statistic, len(levels) - 1)
    return pd.DataFrame(
        {"segment": days["segment"][:1], "statistic": statistic, "p_value": p_value}
    )
