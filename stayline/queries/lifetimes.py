"""Survival analysis of subscriber lifetimes."""

from pyspark.sql import DataFrame, SparkSession

from stayline.domain import TENURE_CLASS_COL, CATEGORICAL_FEATURES
from stayline.models.hazards import HazardsModel, fit_hazards
from stayline.operators import survival
from stayline.plans.figures import log_metrics
from stayline.plans.merge import SUBSCRIBERS
from stayline.plans.studies import run_survival_study
from stayline.queries.inputs import QueryInputs

SEGMENT_ATTRIBUTES = ("age", "gender", "marital_status", TENURE_CLASS_COL)


def survival_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write survival curves, log-rank tests and a hazards model, and return the strongest hazard ratios."""
    inputs = QueryInputs(spark, data_dir)
    return run_survival_study(
        inputs.workspace("survival", {SUBSCRIBERS.name: inputs.subscribers})
    )


def survival_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's right-censored lifetime and log the number of dropped rows."""
    lifetimes = survival.compute_lifetimes(QueryInputs(spark, data_dir).lifecycle)
    log_metrics(
        "survival_table", survival.censoring_summary(lifetimes).first().asDict()
    )
    return survival.filter_valid_lifetimes(lifetimes)


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall Kaplan-Meier survival curve with its 95% confidence band."""
    return survival.kaplan_meier(
        survival.filter_valid_lifetimes(
            survival.compute_lifetimes(QueryInputs(spark, data_dir).lifecycle)
        )
    )


def kaplan_meier_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves by gender, marital status, tenure class and age group."""
    return survival.kaplan_meier_by_group(
        _build_survival_table(spark, data_dir, *SEGMENT_ATTRIBUTES),
        survival.attribute_segments(),
    )


def median_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median survival time overall and per 20-year age band."""
    return survival.median_survival(_build_survival_table(spark, data_dir, "age"))


def logrank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log-rank tests for survival differences between the levels of each of the four segment attributes."""
    segments = survival.attribute_segments(tenure_classes=None)
    return survival.logrank_tests(
        _build_survival_table(spark, data_dir, *SEGMENT_ATTRIBUTES), segments
    )


def cox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Cox model of churn on demographics and return its coefficients. Log the number of rows missing an age."""
    return _fit_hazards_model(spark, data_dir).coefficients()


def individual_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each remaining subscriber's survival probability now and in 90 and 365 days."""
    return _fit_hazards_model(spark, data_dir).individual_survival()


def _build_survival_table(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return survival.filter_valid_lifetimes(
        survival.compute_lifetimes(QueryInputs(spark, data_dir).subscribers, attributes)
    )


def _fit_hazards_model(spark: SparkSession, data_dir: str) -> HazardsModel:
    model = fit_hazards(
        _build_survival_table(spark, data_dir, "age", *CATEGORICAL_FEATURES)
    )
    log_metrics(
        "cox_fit", {"n_without_age": model.n_dropped, "converged": model.converged}
    )
    return model
