"""Data quality audits, cleaning and merging of the raw sources."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stayline.domain import ID_COL, PERIOD_COL
from stayline.functions.values import union_all
from stayline.operators import audit, cleaning, merging
from stayline.plans.audit import run_audit
from stayline.plans.figures import log_metrics, write_report_table
from stayline.plans.merge import CLEANERS, PANEL, SUBSCRIBERS, MergedTableSpec
from stayline.sources.schemas import RAW_KEYS
from stayline.sources.scratch import checkpoint
from stayline.sources.tables import read_raw_tables, read_table
from stayline.sources.workspace import Workspace


def audit_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit and return the report in long format."""
    return run_audit(
        read_raw_tables(spark, data_dir), Workspace.temporary(spark, "audit")
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, column types and null counts of each raw source."""
    return audit.table_profile(read_raw_tables(spark, data_dir))


def date_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify raw date and month columns and report their parse rates and ranges."""
    return audit.date_column_profile(read_raw_tables(spark, data_dir))


def raw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw label value and the class it maps to."""
    return audit.raw_labels(read_table(spark, data_dir, "churn_status"))


def label_date_audit(
    spark: SparkSession, data_dir: str, reports: Workspace | None = None
) -> DataFrame:
    """Return each raw date column's fill rate for churners and non-churners, and write all raw labels to `reports`."""
    write_report_table(
        reports or Workspace.temporary(spark, "reports"),
        "raw_labels",
        raw_labels(spark, data_dir),
    )
    return audit.label_date_audit(read_table(spark, data_dir, "churn_status"))


def tenure_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tenure-like string columns against the churn label, and log a summary of any numeric ones."""
    sources = read_raw_tables(spark, data_dir)
    if any(audit.find_tenure_columns(df, NumericType) for df in sources.values()):
        for summary in audit.tenure_numbers(sources).collect():
            log_metrics("tenure-like column", summary.asDict())
    return audit.tenure_levels(sources)


def chronology_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lifecycle rows whose dates are out of chronological order."""
    return audit.chronology_violations(read_table(spark, data_dir, "churn_status"))


def lifecycle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inactivity, lifespan and lead time in the raw data."""
    return audit.lifecycle_gaps(
        read_table(spark, data_dir, "churn_status"),
        read_table(spark, data_dir, "monthly_agg"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and exact duplicate rows in each raw source."""
    return audit.duplicate_keys(read_raw_tables(spark, data_dir), RAW_KEYS)


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five sample lifecycle rows with a null ID, along with the total count of such rows."""
    return audit.null_key_example(read_table(spark, data_dir, "churn_status"))


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raw source's coverage of the subscriber IDs in the lifecycle table."""
    return audit.key_overlap(read_raw_tables(spark, data_dir))


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sketch-based estimates of `key_overlap`."""
    return audit.approx_key_overlap(read_raw_tables(spark, data_dir))


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the demographics and log how many ages were set to null and how many languages were recoded."""
    return _clean_and_report(spark, data_dir, "sociodemo")


def clean_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifecycle rows with the churn flag and parsed dates."""
    return cleaning.clean_lifecycle(read_table(spark, data_dir, "churn_status"))


def clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean monthly usage and log the number of values above the limit in each column."""
    return _clean_and_report(spark, data_dir, "monthly_agg")


def clean_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle purchases with a parsed month."""
    return cleaning.clean_bundles(read_table(spark, data_dir, "data_bundle"))


def subscriber_static(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    reports: Workspace | None = None,
) -> DataFrame:
    """Return one validated row per subscriber. Duplicate keys are written to `reports`, or raise if `strict`."""
    return _merge_and_report(spark, data_dir, SUBSCRIBERS, strict, reports)


def monthly_usage(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    reports: Workspace | None = None,
) -> DataFrame:
    """Return one validated row per subscriber-month. Duplicate keys are written to `reports`, or raise if `strict`."""
    return _merge_and_report(spark, data_dir, PANEL, strict, reports)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate join keys after cleaning and flag those whose rows conflict."""
    subscriber_duplicates, panel_duplicates = (
        _find_duplicate_keys(_match_sources(spark, data_dir, spec), spec)
        for spec in (SUBSCRIBERS, PANEL)
    )
    return panel_duplicates.unionByName(
        subscriber_duplicates, allowMissingColumns=True
    ).select("source", ID_COL, PERIOD_COL, "n_rows", "is_conflict")


def _clean_and_report(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, source)
    log_metrics(source, cleaning.count_changes(source, raw_df))
    return CLEANERS[source](raw_df)


def _match_sources(
    spark: SparkSession, data_dir: str, spec: MergedTableSpec
) -> DataFrame:
    cleaned_dfs = [
        CLEANERS[source](read_table(spark, data_dir, source))
        for source in spec.sources.values()
    ]
    return merging.outer_join_sources(*cleaned_dfs, spec.key)


def _find_duplicate_keys(joined_df: DataFrame, spec: MergedTableSpec) -> DataFrame:
    return union_all(
        merging.find_duplicate_keys(joined_df, spec.key, side).withColumn(
            "source", F.lit(source)
        )
        for side, source in spec.sources.items()
    )


def _merge_and_report(
    spark: SparkSession,
    data_dir: str,
    spec: MergedTableSpec,
    strict: bool,
    reports: Workspace | None,
) -> DataFrame:
    joined_df = checkpoint(_match_sources(spark, data_dir, spec))
    if strict:
        merging.require_no_duplicate_keys(joined_df, spec.key)
    workspace = reports or Workspace.temporary(spark, "reports")
    write_report_table(
        workspace,
        f"repeated_keys/{spec.name}",
        _find_duplicate_keys(joined_df, spec),
        logging.WARNING,
    )
    return merging.select_merged_rows(joined_df)
