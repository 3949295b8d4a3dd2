"""Exploratory analysis of the merged subscriber and usage panel tables."""

from pyspark.sql import DataFrame, SparkSession

from stayline.operators import cities, correlation, distributions, segments, timeline
from stayline.plans.figures import log_metrics
from stayline.plans.merge import PANEL, SUBSCRIBERS
from stayline.plans.studies import run_exploration
from stayline.queries.inputs import QueryInputs


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all summary tables and return the key metrics."""
    inputs = QueryInputs(spark, data_dir)
    return run_exploration(
        inputs.workspace(
            "exploration",
            {SUBSCRIBERS.name: inputs.subscribers, PANEL.name: inputs.panel},
        )
    )


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of both merged tables by missing values after cleaning."""
    inputs = QueryInputs(spark, data_dir)
    return distributions.missingness(
        {SUBSCRIBERS.name: inputs.subscribers, PANEL.name: inputs.panel}
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for age and the three key usage measures."""
    inputs = QueryInputs(spark, data_dir)
    return distributions.numeric_summary(inputs.subscribers, inputs.usage)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for all usage measures."""
    return distributions.approx_numeric_summary(QueryInputs(spark, data_dir).panel)


def log1p_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a log1p transform reduces the skewness of the key usage measures."""
    return distributions.log1p_skew(QueryInputs(spark, data_dir).usage)


def usage_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the key usage measures before and after the log transform."""
    return distributions.histograms(QueryInputs(spark, data_dir).usage)


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscriber count and churn rate per demographic segment and age bucket."""
    return segments.churn_rate_by_segment(QueryInputs(spark, data_dir).subscribers)


def churn_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscriber count, share and churn rate for each of the five tenure classes."""
    return segments.churn_rate_by_tenure(QueryInputs(spark, data_dir).lifecycle)


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categorical attributes by their association with churn, using Cramér's V."""
    return segments.cramers_v(QueryInputs(spark, data_dir).subscribers)


def inactivity_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's days without a call, with the quartiles for their churn class."""
    inputs = QueryInputs(spark, data_dir)
    return timeline.inactivity_by_class(inputs.lifecycle, inputs.usage)


def churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churners per calendar month."""
    return timeline.churn_by_month(QueryInputs(spark, data_dir).lifecycle)


def churn_date_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent exact churn timestamps."""
    return timeline.churn_date_concentration(QueryInputs(spark, data_dir).lifecycle)


def event_aligned_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churners' usage rows with the number of days from each month to the churn date."""
    inputs = QueryInputs(spark, data_dir)
    return timeline.align_usage_to_churn(inputs.usage, inputs.lifecycle)


def pre_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the decline in spending and activity before churn."""
    inputs = QueryInputs(spark, data_dir)
    return timeline.pre_churn_trend(inputs.usage, inputs.lifecycle)


def cohort_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly mean usage between eventual churners and non-churners."""
    inputs = QueryInputs(spark, data_dir)
    return timeline.cohort_baseline(inputs.usage, inputs.lifecycle)


def usage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the usage measures."""
    return correlation.correlations(QueryInputs(spark, data_dir).panel)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each subscriber's mean usage onto two principal components, and log the loadings and score ranges."""
    inputs = QueryInputs(spark, data_dir)
    projection = correlation.compute_usage_pca(inputs.panel, inputs.lifecycle)
    log_metrics("pca_projection", {"n_dropped": projection.n_dropped})
    log_metrics(
        "pca loadings",
        {row.measure: (row.pc1, row.pc2) for row in projection.loadings.collect()},
    )
    log_metrics(
        "pca score ranges",
        {row.measure: (row.p1, row.p99) for row in projection.score_ranges().collect()},
    )
    return projection.scores


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage measure's loadings on the two principal components, with their variance and score ranges."""
    inputs = QueryInputs(spark, data_dir)
    return correlation.compute_usage_pca(
        inputs.panel, inputs.lifecycle.limit(0)
    ).ranked_loadings()


def normalize_cities(
    spark: SparkSession, data_dir: str, ratio: float = cities.SUGGESTION_RATIO
) -> DataFrame:
    """Normalise each subscriber's city name and suggest a more frequent spelling for likely typos."""
    return cities.normalise_cities(QueryInputs(spark, data_dir).subscribers, ratio)
