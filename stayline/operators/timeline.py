"""Churn timing and pre-churn usage trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.domain import DATA_VOLUME_COL, ID_COL, OUTCOME_COL, PERIOD_COL
from stayline.functions.dates import elapsed_days, start_of_day
from stayline.functions.values import indicator
from stayline.operators.bounded import join_lookup
from stayline.operators.ordering import top_n_per_group
from stayline.operators.quantiles import compute_percentiles, value_counts
from stayline.sources.scratch import checkpoint

TREND_MEASURES = (
    "recharge_amount",
    "number_of_recharges",
    "mou_onnet",
    DATA_VOLUME_COL,
)

# Lookback window and bucket width of the pre-churn trend, in days.
TREND_DAYS, TREND_BUCKET_DAYS = 210, 15

TOP_CHURN_DATES = 15


def headline_figures(subscribers: DataFrame, panel: DataFrame) -> DataFrame:
    """Return one row with the overall churn rate and the counts and date ranges of both merged tables."""
    months = panel.select(PERIOD_COL).distinct()
    return subscribers.agg(
        F.count("*").alias("n_subscribers"),
        F.count_if(OUTCOME_COL).alias("n_churn"),
        F.count_if(~F.col(OUTCOME_COL)).alias("n_no_churn"),
        F.avg(F.col(OUTCOME_COL).cast("int")).alias("churn_rate"),
        F.min("date_activation").alias("first_activation"),
        F.max("date_activation").alias("last_activation"),
        F.min("churn_date").alias("first_churn"),
        F.max("churn_date").alias("last_churn"),
    ).withColumns(
        {
            "n_usage_rows": panel.agg(F.count("*")).scalar(),
            "n_usage_subscribers": panel.agg(F.count_distinct(ID_COL)).scalar(),
            "n_periods": months.agg(F.count(PERIOD_COL)).scalar(),
            "first_period": months.agg(F.min(PERIOD_COL)).scalar(),
            "last_period": months.agg(F.max(PERIOD_COL)).scalar(),
        }
    )


def inactivity_by_class(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each subscriber's days since their last call as of the latest usage month, with quartiles per outcome."""
    latest_month = start_of_day(F.lit(usage.agg(F.max(PERIOD_COL)).first()[0]))
    inactivity_days = elapsed_days(F.col("last_call_date"), latest_month)
    inactivity_df = checkpoint(
        subscribers.select(
            ID_COL, OUTCOME_COL, inactivity_days.alias("inactivity_days")
        )
    )
    values = inactivity_df.withColumn("value", F.col("inactivity_days").cast("double"))
    quartiles = compute_percentiles(value_counts(values, [OUTCOME_COL]), (25, 50, 75))
    return join_lookup(inactivity_df, quartiles, [OUTCOME_COL], "left").select(
        *inactivity_df.columns,
        *[F.col(name).alias(f"class_{name}") for name in ("p25", "p50", "p75")],
    )


def churn_by_month(subscribers: DataFrame) -> DataFrame:
    """Count churners per calendar month, omitting months without churn."""
    churners = subscribers.filter(F.col(OUTCOME_COL) & F.col("churn_date").isNotNull())
    month = F.trunc(F.col("churn_date").cast("date"), "month").alias("churn_month")
    return churners.groupBy(month).agg(F.count("*").alias("n_churners"))


def churn_date_concentration(
    subscribers: DataFrame, top_n: int = TOP_CHURN_DATES
) -> DataFrame:
    """Return the most frequent exact churn timestamps and their share of all churners, to reveal bulk closures."""
    counts = checkpoint(
        subscribers.filter(OUTCOME_COL)
        .groupBy("churn_date")
        .agg(F.count("*").alias("n_churners"))
    )
    top_dates = top_n_per_group(
        counts.filter("churn_date is not null"),
        [],
        [F.desc("n_churners"), "churn_date"],
        top_n,
    )
    total_churners = counts.agg(F.sum("n_churners")).scalar()
    return top_dates.select(
        "churn_date",
        "rank",
        "n_churners",
        total_churners.alias("total_churners"),
        counts.agg(F.count("churn_date")).scalar().alias("n_distinct_dates"),
        (top_dates.agg(F.sum("n_churners")).scalar() / total_churners).alias(
            "top_share"
        ),
    )


def align_usage_to_churn(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return usage for churners with a known churn date, adding `days_before_churn` (negative after churn)."""
    churners = subscribers.filter(
        F.col(OUTCOME_COL) & F.col("churn_date").isNotNull()
    ).select(ID_COL, "churn_date")
    days_before_churn = elapsed_days(
        start_of_day(F.col(PERIOD_COL)), F.col("churn_date")
    )
    return usage.join(churners, ID_COL).withColumn(
        "days_before_churn", days_before_churn
    )


def pre_churn_trend(
    usage: DataFrame,
    subscribers: DataFrame,
    measures: Sequence[str] = TREND_MEASURES,
    max_days: int = TREND_DAYS,
    bucket_days: int = TREND_BUCKET_DAYS,
) -> DataFrame:
    """Compute churners' mean usage and share of active months, bucketed by days before churn."""
    days = F.col("days_before_churn")
    is_active = F.greatest("number_of_recharges", "mou_onnet") > 0
    return (
        align_usage_to_churn(usage, subscribers)
        .filter(days.between(0, max_days))
        .groupBy((days - days % bucket_days).cast("int").alias("bucket"))
        .agg(
            F.count("*").alias("n_observations"),
            *[F.avg(name).alias(f"{name}_mean") for name in measures],
            F.avg(indicator(is_active)).alias("active_share"),
        )
    )


def cohort_baseline(
    usage: DataFrame, subscribers: DataFrame, measures: Sequence[str] = TREND_MEASURES
) -> DataFrame:
    """Compute monthly mean usage for retained subscribers and for eventual churners."""
    cohorts = {"no_churn": ~F.col(OUTCOME_COL), "churn": F.col(OUTCOME_COL)}
    mean_exprs = [
        F.avg(F.when(is_member, F.col(name))).alias(f"{name}_{cohort}")
        for name in measures
        for cohort, is_member in cohorts.items()
    ]
    return (
        usage.filter(F.col(PERIOD_COL).isNotNull())
        .join(subscribers.select(ID_COL, OUTCOME_COL), ID_COL)
        .groupBy(PERIOD_COL)
        .agg(*mean_exprs)
    )
