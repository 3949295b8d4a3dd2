"""Row-level cleaning of the four raw sources. The transformations need no shuffle, so they also work on streams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import (
    BUNDLE_REVENUE_COL,
    CALL_MINUTES_COLS,
    DATA_VOLUME_COL,
    ID_COL,
    LIFECYCLE_DATE_COLS,
    OUTCOME_COL,
    PERIOD_COL,
    TENURE_CLASS_COL,
    USAGE_MEASURES,
)
from stayline.functions.dates import parse_period, parse_timestamp
from stayline.functions.values import empty_to_null, finite_or_null

# Valid age range in years, inclusive.
MIN_AGE, MAX_AGE = 0, 100

# The only known misspelt language value and its correction.
MISSPELT_LANGUAGE = "Francais"
CORRECT_LANGUAGE = "Français"

# Maximum monthly usage per phone line: 31 days in minutes, and 100 GB in bytes.
USAGE_LIMITS = {**dict.fromkeys(CALL_MINUTES_COLS, 44_640.0), DATA_VOLUME_COL: 1e11}

# Measures that the billing system leaves empty when there was no activity.
ZERO_FILL_MEASURES = (
    DATA_VOLUME_COL,
    "total_data_revenu_amount",
    "total_voice_revenu_amount",
)


def has_churned(raw_label: Column) -> Column:
    """Return true for 'yes', ignoring case and surrounding whitespace, and false for anything else, including null."""
    return F.coalesce(
        raw_label.rlike(r"(?i)\A\p{IsWhite_Space}*yes\p{IsWhite_Space}*\z"),
        F.lit(False),
    )


def clean_demographics(sociodemo: DataFrame) -> DataFrame:
    """Drop rows with a null id, set out-of-range ages and empty strings to null, and fix the language spelling."""
    age = F.col("age")
    language = F.col("customer_language")
    return sociodemo.filter(F.col(ID_COL).isNotNull()).select(
        ID_COL,
        _clean_text("msisdn"),
        F.when(age.between(MIN_AGE, MAX_AGE), age).alias("age"),
        _clean_text("gender"),
        _clean_text("marital_status"),
        F.when(language == MISSPELT_LANGUAGE, CORRECT_LANGUAGE)
        .otherwise(empty_to_null(language))
        .alias("customer_language"),
        _clean_text("contact_city"),
    )


def parse_lifecycle(churn_status: DataFrame) -> DataFrame:
    """Parse the dates and add the outcome flag without dropping rows. The churn date is null for non-churners."""
    outcome = has_churned(F.col("churn"))
    dates = {name: parse_timestamp(name) for name in LIFECYCLE_DATE_COLS}
    dates["churn_date"] = F.when(outcome, dates["churn_date"])
    return churn_status.select(
        ID_COL,
        _clean_text("churn"),
        *[parsed.alias(name) for name, parsed in dates.items()],
        _clean_text(TENURE_CLASS_COL),
        _clean_text("sales_channel_description"),
        outcome.alias(OUTCOME_COL),
    )


def clean_lifecycle(churn_status: DataFrame) -> DataFrame:
    """Drop rows with a null id and apply `parse_lifecycle`."""
    return parse_lifecycle(churn_status.filter(F.col(ID_COL).isNotNull()))


def clean_usage(monthly_agg: DataFrame, *carry: Column) -> DataFrame:
    """Parse the period, zero-fill `ZERO_FILL_MEASURES`, then set values above `USAGE_LIMITS` to null.

    The order matters: an out-of-range volume must end up null, not zero. `carry` adds columns computed from
    the raw values.
    """
    return monthly_agg.select(
        ID_COL,
        "period_id",
        *[_clean_measure(name).alias(name) for name in USAGE_MEASURES],
        parse_period("period_id").alias(PERIOD_COL),
        *carry,
    )


def clean_bundles(data_bundle: DataFrame, *carry: Column) -> DataFrame:
    """Parse the period and set non-finite revenue to null. `carry` adds columns computed from the raw values."""
    revenue = finite_or_null(F.col(BUNDLE_REVENUE_COL)).alias(BUNDLE_REVENUE_COL)
    return data_bundle.select(
        ID_COL, parse_period("periode").alias(PERIOD_COL), revenue, *carry
    )


def exceeds_limit(measure: str) -> Column:
    """Check whether a raw usage value is finite and above its limit in `USAGE_LIMITS`."""
    return finite_or_null(F.col(measure)) > USAGE_LIMITS[measure]


def count_changes(source: str, raw_df: DataFrame) -> dict[str, int]:
    """Count a source's input rows, the rows retained by cleaning, and the values nulled or recoded in those rows."""
    is_retained = (
        F.col(ID_COL).isNotNull()
        if source in ("sociodemo", "churn_status")
        else F.lit(True)
    )
    counts = [
        F.count_if(is_retained & is_changed).alias(name)
        for name, is_changed in build_change_flags(source).items()
    ]
    return (
        raw_df.agg(
            F.count("*").alias("n_read"),
            F.count_if(is_retained).alias("n_cleaned"),
            *counts,
        )
        .first()
        .asDict()
    )


def build_change_flags(source: str) -> dict[str, Column]:
    """Return a boolean column per cleaning rule of a source, flagging raw rows whose value is nulled or recoded."""
    if source == "sociodemo":
        return {
            "age_nulled": ~F.isnan("age") & ~F.col("age").between(MIN_AGE, MAX_AGE),
            "customer_language_recoded": F.col("customer_language")
            == MISSPELT_LANGUAGE,
        }
    if source == "churn_status":
        unparsed = {
            f"{name}_unparsed": _fails_to_parse(name, parse_timestamp)
            for name in LIFECYCLE_DATE_COLS
        }
        unparsed["churn_date_unparsed"] &= has_churned(F.col("churn"))
        return {
            **unparsed,
            "churn_date_cleared": ~has_churned(F.col("churn"))
            & (F.col("churn_date") != ""),
        }
    if source == "monthly_agg":
        above_limit = {
            f"{name}_above_limit": exceeds_limit(name) for name in USAGE_LIMITS
        }
        return {
            **above_limit,
            "period_id_unparsed": _fails_to_parse("period_id", parse_period),
        }
    if source == "data_bundle":
        return {"periode_unparsed": _fails_to_parse("periode", parse_period)}
    raise ValueError(f"Unknown source {source!r}")


def _clean_text(col_name: str) -> Column:
    return empty_to_null(F.col(col_name)).alias(col_name)


def _fails_to_parse(col_name: str, parser: Callable[[str], Column]) -> Column:
    return (F.col(col_name) != "") & parser(col_name).isNull()


def _clean_measure(measure: str) -> Column:
    value = finite_or_null(F.col(measure))
    if measure in ZERO_FILL_MEASURES:
        value = F.coalesce(value, F.lit(0.0))
    return (
        F.when(value <= USAGE_LIMITS[measure], value)
        if measure in USAGE_LIMITS
        else value
    )
