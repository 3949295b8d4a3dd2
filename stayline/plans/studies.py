"""Exploratory data analysis and survival analysis of the two merged tables."""

from functools import partial

from pyspark.sql import DataFrame

from stayline.domain import TENURE_CLASS_COL, CATEGORICAL_FEATURES
from stayline.models.hazards import fit_hazards, hazard_ratios
from stayline.operators import correlation, distributions, segments, survival, timeline
from stayline.operators.merging import require_unique_key
from stayline.plans.figures import log_metrics
from stayline.plans.merge import PANEL, SUBSCRIBERS, MergedTableSpec
from stayline.session import map_concurrently
from stayline.sources.workspace import Workspace


def run_exploration(workspace: Workspace) -> DataFrame:
    """Write all summary tables under `exploration/`, grouped by section, and return the headline metrics."""
    subscribers, panel = map_concurrently(
        workspace.spark, partial(_read_validated, workspace), (SUBSCRIBERS, PANEL)
    )

    def run_pca() -> DataFrame:
        result = correlation.compute_usage_pca(panel, subscribers)
        log_metrics("pca_projection", {"n_dropped": result.n_dropped})
        workspace.write("exploration/relations/pca_loadings", result.loadings)
        workspace.write("exploration/relations/pca_score_ranges", result.score_ranges())
        return result.scores

    sections = {
        "relations/pca_projection": run_pca,
        "relations/usage_correlations": partial(correlation.correlations, panel),
        "overview/missingness": partial(
            distributions.missingness,
            {SUBSCRIBERS.name: subscribers, PANEL.name: panel},
        ),
        "overview/numeric_summary": partial(
            distributions.numeric_summary, subscribers, panel
        ),
        "overview/log1p_skew": partial(distributions.log1p_skew, panel),
        "overview/usage_histograms": partial(distributions.histograms, panel),
        "outcome/churn_rate_by_segment": partial(
            segments.churn_rate_by_segment, subscribers
        ),
        "outcome/churn_rate_by_tenure": partial(
            segments.churn_rate_by_tenure, subscribers
        ),
        "outcome/cramers_v": partial(segments.cramers_v, subscribers),
        "time/inactivity_by_class": partial(
            timeline.inactivity_by_class, subscribers, panel
        ),
        "time/churn_by_month": partial(timeline.churn_by_month, subscribers),
        "time/churn_date_concentration": partial(
            timeline.churn_date_concentration, subscribers
        ),
        "behaviour/pre_churn_trend": partial(
            timeline.pre_churn_trend, panel, subscribers
        ),
        "behaviour/cohort_baseline": partial(
            timeline.cohort_baseline, panel, subscribers
        ),
        "headline": partial(timeline.headline_figures, subscribers, panel),
    }
    return workspace.write_all("exploration", sections)["headline"]


def run_survival_study(workspace: Workspace) -> DataFrame:
    """Write Kaplan-Meier curves, log-rank tests and a Cox model under `survival/`; return the strongest hazard ratios."""
    lifetimes = survival.compute_lifetimes(
        workspace.read(SUBSCRIBERS.name),
        carry=("age", *CATEGORICAL_FEATURES, TENURE_CLASS_COL),
    )
    survival_df = workspace.write(
        "survival/survival_table", survival.filter_valid_lifetimes(lifetimes)
    )

    def fit_cox_model() -> DataFrame:
        model = fit_hazards(survival_df)
        log_metrics(
            "cox_fit", {"n_without_age": model.n_dropped, "converged": model.converged}
        )
        workspace.write("survival/individual_survival", model.individual_survival())
        return model.coefficients()

    outputs = {
        "cox_fit": fit_cox_model,
        "censoring": partial(survival.censoring_summary, lifetimes),
        "kaplan_meier": partial(survival.kaplan_meier, survival_df),
        "kaplan_meier_by_group": partial(
            survival.kaplan_meier_by_group, survival_df, survival.attribute_segments()
        ),
        "median_survival": partial(survival.median_survival, survival_df),
        "logrank_tests": partial(
            survival.logrank_tests,
            survival_df,
            survival.attribute_segments(tenure_classes=None),
        ),
    }
    return workspace.write(
        "survival/hazard_ratios",
        hazard_ratios(workspace.write_all("survival", outputs)["cox_fit"]),
    )


def _read_validated(workspace: Workspace, table: MergedTableSpec) -> DataFrame:
    df = workspace.read(table.name)
    require_unique_key(df, table.key, table.name, table.required)
    return df
