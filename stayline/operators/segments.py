"""Churn analysis by subscriber segment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import (
    MISSING_CATEGORY,
    OUTCOME_COL,
    TENURE_CLASS_COL,
    TENURE_CLASSES,
    CATEGORICAL_FEATURES,
)
from stayline.functions.values import (
    aggregate_to_rows,
    explode_records,
    record,
    rounded_percent,
)
from stayline.operators.bounded import join_lookup, create_literal_df
from stayline.operators.ordering import top_n_per_group
from stayline.sources.scratch import checkpoint

DEMOGRAPHIC_SEGMENTS = (*CATEGORICAL_FEATURES, "contact_city")
CATEGORICAL_ATTRIBUTES = (*CATEGORICAL_FEATURES, TENURE_CLASS_COL)

# Rates based on fewer subscribers than this are flagged as unreliable.
MIN_SEGMENT_SIZE = 100


def explode_segment_levels(segments: Mapping[str, Column]) -> Column:
    """Explode each row into one (segment, level) row per segment, so all segments are aggregated in one scan."""
    return explode_records(
        record(segment=name, level=level) for name, level in segments.items()
    )


def churn_rate_by_segment(
    subscribers: DataFrame,
    columns: Sequence[str] = DEMOGRAPHIC_SEGMENTS,
    min_size: int = MIN_SEGMENT_SIZE,
) -> DataFrame:
    """Compute the size and churn rate of each level of `columns` and of three age buckets. Null counts as a level."""
    age = F.col("age")
    age_bucket = (
        F.when(age < 18, "Under 18").when(age < 60, "18-60").when(age >= 60, "Over 60")
    )
    levels = explode_segment_levels(
        {**{name: F.col(name) for name in columns}, "age_bucket": age_bucket}
    )
    return (
        subscribers.select(OUTCOME_COL, levels)
        .groupBy("segment", "level")
        .agg(
            F.count("*").alias("n_subscribers"),
            F.count_if(OUTCOME_COL).alias("n_churn"),
        )
        .withColumn("churn_rate", F.col("n_churn") / F.col("n_subscribers"))
        .withColumn("is_small", F.col("n_subscribers") < min_size)
    )


def churn_rate_by_tenure(
    subscribers: DataFrame, tenure_classes: Sequence[str] = TENURE_CLASSES
) -> DataFrame:
    """Compute the size, percentage and churn rate of the given tenure classes. Empty classes get null metrics."""
    tenure = F.col(TENURE_CLASS_COL)

    def build_class_metrics(position: int, name: str) -> Column:
        n_subscribers = F.sum(F.when(tenure == name, 1))
        return record(
            **{TENURE_CLASS_COL: name},
            class_order=position,
            n_subscribers=n_subscribers,
            pct=rounded_percent(
                n_subscribers, F.count_if(tenure.isin(*tenure_classes))
            ),
            churn_rate=F.count_if((tenure == name) & F.col(OUTCOME_COL))
            / n_subscribers,
        )

    return aggregate_to_rows(
        subscribers,
        [
            build_class_metrics(position, name)
            for position, name in enumerate(tenure_classes, start=1)
        ],
    )


def cramers_v(
    subscribers: DataFrame, features: Sequence[str] = CATEGORICAL_ATTRIBUTES
) -> DataFrame:
    """Rank categorical features by Cramer's V against churn, applying Yates' correction to 2 x 2 tables."""
    levels = explode_segment_levels(
        {name: F.coalesce(name, F.lit(MISSING_CATEGORY)) for name in features}
    )
    contingency_df = checkpoint(
        subscribers.select(OUTCOME_COL, levels)
        .groupBy(F.col("segment").alias("feature"), "level")
        .agg(
            F.count("*").cast("double").alias("size"),
            F.count_if(OUTCOME_COL).alias("churners"),
        )
    )
    marginal_totals = contingency_df.groupBy("feature").agg(
        F.count("*").alias("n_levels"),
        F.sum("size").alias("n"),
        F.sum("churners").alias("n_churn"),
    )

    # Within a level, churned and retained counts have the same absolute deviation from their expected values.
    size = F.col("size")
    n = F.col("n")
    n_churn = F.col("n_churn")
    n_levels = F.col("n_levels")
    expected_churned = size * n_churn / n
    expected_retained = size * (n - n_churn) / n
    correction = F.when(n_levels == 2, 0.5).otherwise(0.0)
    deviation = F.greatest(
        F.abs(F.col("churners") - expected_churned) - correction, F.lit(0.0)
    )
    contribution = F.try_divide(deviation * deviation, expected_churned) + F.try_divide(
        deviation * deviation, expected_retained
    )
    associations = (
        join_lookup(contingency_df, marginal_totals, ["feature"])
        .groupBy("feature", "n_levels", "n")
        .agg(F.sum(F.when(n_levels > 1, contribution)).alias("chi2"))
        .select(
            "feature", "n_levels", "chi2", F.sqrt(F.col("chi2") / n).alias("cramers_v")
        )
    )
    features_df = create_literal_df(
        subscribers.sparkSession, zip(features), "feature string"
    )
    result_df = features_df.join(associations, "feature", "left").fillna(
        {"n_levels": 0}
    )
    return top_n_per_group(
        result_df, [], [F.desc_nulls_last("cramers_v"), "feature"], len(features)
    )
