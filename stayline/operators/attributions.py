"""Aggregation and ranking of SHAP values from any source, with one row per subscriber, model and feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.domain import ENSEMBLE_MEMBERS, ID_COL, CATEGORICAL_FEATURES
from stayline.functions.values import sum_columns, finite_or_null
from stayline.operators.bounded import join_lookup
from stayline.operators.ordering import top_n_per_group

TOP_DRIVERS = 10
TOP_FACTORS = 6

# Round sums so that floating-point summation order cannot break a tie between two factors.
DECIMALS = 9


def sum_by_parent_feature(
    attributions: DataFrame, parent_features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Sum the SHAP values of one-hot columns such as gender_M by categorical feature, to make models comparable.

    Rows with a null key column or a null or non-finite SHAP value are dropped, and exact duplicates count once.
    """
    feature = F.col("feature")
    parent = F.coalesce(
        *[F.when(feature.startswith(f"{name}_"), name) for name in parent_features],
        feature,
    )
    valid_rows = attributions.select(
        ID_COL,
        "model",
        feature.alias("input_column"),
        parent.alias("feature"),
        finite_or_null(F.col("value_num")).alias("value_num"),
        "value_str",
        finite_or_null(F.col("shap_value")).alias("shap_value"),
    ).dropna(subset=[ID_COL, "model", "feature", "shap_value"])
    return (
        valid_rows.distinct()
        .groupBy(ID_COL, "model", "feature")
        .agg(
            F.round(F.sum("shap_value"), DECIMALS).alias("shap_value"),
            F.size(F.collect_set("input_column")).alias("n_columns"),
            F.when(~feature.isin(*parent_features), F.max("value_num")).alias(
                "value_num"
            ),
            F.max("value_str").alias("value_str"),
        )
    )


def ensemble_attributions(
    attributions: DataFrame, members: Sequence[str] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Average SHAP values across ensemble members, for subscribers that have attributions from every member.

    The values explain the members' mean log-odds, not their mean probability.
    """
    model = F.col("model")
    member_bit = sum_columns(
        F.when(model == name, 1 << position).otherwise(0)
        for position, name in enumerate(members)
    )
    means = (
        attributions.filter(model.isin(*members))
        .groupBy(ID_COL, "feature")
        .agg(
            F.round(F.sum("shap_value") / len(members), DECIMALS).alias("shap_value"),
            F.count("*").cast("int").alias("n_members"),
            F.bit_or(member_bit).alias("members"),
        )
    )
    # Aggregation leaves one row per subscriber and feature regardless of input size, so window partitions stay small.
    has_all_members = F.bit_count(
        F.bit_or("members").over(Window.partitionBy(ID_COL))
    ) == len(members)
    return (
        means.withColumn("members", has_all_members).filter("members").drop("members")
    )


def global_drivers(
    attributions: DataFrame,
    catalogue: DataFrame,
    top_n: int = TOP_DRIVERS,
    population: DataFrame | None = None,
) -> DataFrame:
    """Return each model's top features by mean absolute SHAP value over all explained subscribers.

    If another table lists those subscribers per model, pass it as `population` to avoid a second scan.
    """
    totals = attributions.groupBy("model", "feature").agg(
        F.sum(F.abs("shap_value")).alias("total"),
        (F.max("n_columns") > 1).alias("is_categorical_group"),
    )
    top_features = top_n_per_group(
        totals, ["model"], [F.round("total", DECIMALS).desc(), "feature"], top_n
    )
    subscribers = attributions if population is None else population
    subscriber_counts = subscribers.groupBy("model").agg(
        F.count_distinct(ID_COL).alias("n_explained")
    )
    labels = catalogue.select("feature", "short_label", "note")
    return join_lookup(
        top_features.join(subscriber_counts, "model"), labels, ["feature"], "left"
    ).select(
        "model",
        "feature",
        "rank",
        (F.col("total") / F.col("n_explained")).alias("mean_abs_shap"),
        "is_categorical_group",
        F.coalesce("short_label", "feature").alias("short_label"),
        "note",
    )


def top_factors(
    attributions: DataFrame, catalogue: DataFrame, top_n: int = TOP_FACTORS
) -> DataFrame:
    """Return the top features by absolute SHAP value per subscriber and model, breaking ties by catalogue order."""
    with_feature_order = join_lookup(
        attributions, catalogue.select("feature", "feature_order"), ["feature"], "left"
    )
    order_by = [
        F.abs("shap_value").desc(),
        F.asc_nulls_last("feature_order"),
        "feature",
    ]
    top_features = top_n_per_group(
        with_feature_order, [ID_COL, "model"], order_by, top_n
    )
    return top_features.select(
        ID_COL, "model", "rank", "feature", "value_num", "value_str", "shap_value"
    )
