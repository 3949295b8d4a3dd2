"""Point-in-time features and the churn label for the subscribers who are active on a snapshot date."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import (
    BUNDLE_REVENUE_COL,
    CALL_MINUTES_COLS,
    DATA_VOLUME_COL,
    ID_COL,
    LABEL_COL,
    PERIOD_COL,
    SNAPSHOT_DATE_COL,
    CATEGORICAL_FEATURES,
)
from stayline.functions.dates import elapsed_days, start_of_day
from stayline.functions.values import indicator, log1p_clipped
from stayline.sources.scratch import checkpoint

# Window features as (measure, statistic). Their order determines which of two correlated features is kept.
WINDOW_STATISTICS = (
    ("recharge_amount", "mean"),
    ("recharge_amount", "sum"),
    ("number_of_recharges", "mean"),
    ("mou_onnet", "mean"),
    (DATA_VOLUME_COL, "mean"),
    ("total_data_revenu_amount", "mean"),
    ("total_voice_revenu_amount", "mean"),
    (BUNDLE_REVENUE_COL, "mean"),
)
WINDOW_FEATURES = (
    *(f"{measure}_{statistic}" for measure, statistic in WINDOW_STATISTICS),
    "n_periods_observed",
)

# Counts are left untransformed; all other window features are heavy-tailed and are log-transformed in the snapshot.
COUNT_FEATURES = ("number_of_recharges_mean", "n_periods_observed")

# Measures whose month-over-month change is a feature.
DELTA_MEASURES = (
    "recharge_amount",
    "mou_onnet",
    DATA_VOLUME_COL,
    "total_data_revenu_amount",
    BUNDLE_REVENUE_COL,
)
DELTA_FEATURES = tuple(f"{measure}_delta" for measure in DELTA_MEASURES)


@dataclass(frozen=True)
class SnapshotSpec:
    """Snapshot settings. Features cover `window_days` before midnight on `day`; the label covers `horizon_days` after."""

    day: date = date(2024, 12, 1)
    window_days: int = 90
    horizon_days: int = 90

    def __post_init__(self) -> None:
        if self.window_days < 1 or self.horizon_days < 1:
            raise ValueError(
                "The observation window and the horizon must each be at least one day"
            )

    @property
    def months(self) -> list[date]:
        """The months whose first day falls in the observation window, in chronological order."""
        days = (
            self.day - timedelta(offset) for offset in range(self.window_days, 0, -1)
        )
        return [day for day in days if day.day == 1]

    @property
    def silence_days(self) -> int:
        """The default recency, in days, for a subscriber with no calls in the window."""
        return self.window_days + 1

    def in_window(self) -> Column:
        """Return the observation window predicate. The bounds are literals, so other months are pruned from the scan."""
        return (F.col(PERIOD_COL) >= self.day - timedelta(self.window_days)) & (
            F.col(PERIOD_COL) < self.day
        )


def active_population(subscribers: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return the subscribers active on the snapshot date, labelled 1 if they churn within the horizon."""
    snapshot_ts = start_of_day(spec.day)
    churn_date = F.col("churn_date")
    active = subscribers.filter(
        (F.col("date_activation") <= snapshot_ts)
        & (churn_date.isNull() | (churn_date > snapshot_ts))
    )
    return active.withColumn(
        LABEL_COL,
        indicator(churn_date <= start_of_day(spec.day + timedelta(spec.horizon_days))),
    )


def window_features(
    population: DataFrame, panel: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Aggregate each subscriber's usage over the observation window. Means skip missing months; no usage yields 0."""
    return _with_usage(
        population.select(ID_COL), panel, spec, _window_aggregates()
    ).fillna(0, WINDOW_FEATURES)


def period_deltas(
    population: DataFrame, panel: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Compute each subscriber's log-scale change between the population's two latest months in the window."""
    monthly_usage = _with_usage(
        population.select(ID_COL), panel, spec, _monthly_aggregates(spec)
    )
    return _with_deltas(monthly_usage, spec).select(ID_COL, *DELTA_FEATURES)


def snapshot(subscribers: DataFrame, panel: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Build the modelling table: twenty features and the label for every active subscriber.

    All usage features come from one aggregation over the observation window and one join on the subscriber id.
    """
    population = active_population(subscribers, spec).select(
        ID_COL,
        _days_since_last_call(spec),
        elapsed_days(F.col("date_activation"), start_of_day(spec.day)).alias(
            "tenure_days"
        ),
        "age",
        *CATEGORICAL_FEATURES,
        LABEL_COL,
    )
    features = _with_usage(
        population, panel, spec, _window_aggregates() + _monthly_aggregates(spec)
    )
    return _with_deltas(features.fillna(0, COUNT_FEATURES), spec).select(
        ID_COL,
        *[
            name if name in COUNT_FEATURES else log1p_clipped(F.col(name)).alias(name)
            for name in WINDOW_FEATURES
        ],
        "days_since_last_call",
        "tenure_days",
        "age",
        *CATEGORICAL_FEATURES,
        *DELTA_FEATURES,
        LABEL_COL,
        F.lit(spec.day).alias(SNAPSHOT_DATE_COL),
    )


def leak_free_recency(
    population: DataFrame, usage: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Compute recency from call minutes billed before the snapshot date, alongside the recency used by `snapshot`.

    `snapshot` derives recency from the last recorded call, which may be after the snapshot date
    (`sees_future`), so a small value leaks the fact that no later call happened. `safe_days` avoids this leakage.
    """
    had_calls = (F.col(PERIOD_COL) < spec.day) & (F.greatest(*CALL_MINUTES_COLS) > 0)
    last_call_months = (
        usage.filter(had_calls)
        .groupBy(ID_COL)
        .agg(F.max(PERIOD_COL).alias("last_call_month"))
    )
    days_since_month_end = F.datediff(F.lit(spec.day), F.last_day("last_call_month"))
    safe_days = F.greatest(
        F.least(days_since_month_end, F.lit(spec.silence_days)), F.lit(0)
    )
    return population.join(last_call_months, ID_COL, "left").select(
        ID_COL,
        "last_call_month",
        safe_days.cast("bigint").alias("safe_days"),
        _days_since_last_call(spec),
        F.coalesce(
            F.col("last_call_date") >= start_of_day(spec.day), F.lit(False)
        ).alias("sees_future"),
    )


def leak_free_snapshot(
    subscribers: DataFrame, panel: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Build `snapshot` with `safe_days` as `days_since_last_call`, so no feature depends on future usage or calls."""
    # Calls before this month give the same recency as no calls, so older months are pruned from the scan.
    recent_usage = panel.filter(
        F.col(PERIOD_COL) >= (spec.day - timedelta(spec.silence_days)).replace(day=1)
    )
    recency = leak_free_recency(
        active_population(subscribers, spec), recent_usage, spec
    ).select(ID_COL, "safe_days")
    features = snapshot(subscribers, panel, spec).join(recency, ID_COL)
    return features.withColumn("days_since_last_call", F.col("safe_days")).drop(
        "safe_days"
    )


def _days_since_last_call(spec: SnapshotSpec) -> Column:
    last_call = F.col("last_call_date")
    snapshot_ts = start_of_day(spec.day)
    days = F.least(
        F.when(last_call < snapshot_ts, elapsed_days(last_call, snapshot_ts)),
        F.lit(spec.silence_days),
    )
    return days.alias("days_since_last_call")


def _window_aggregates() -> list[Column]:
    agg_functions = {"mean": F.avg, "sum": F.sum}
    aggregates = [
        agg_functions[name](measure).alias(f"{measure}_{name}")
        for measure, name in WINDOW_STATISTICS
    ]
    # The panel has one row per subscriber and month, so the row count is the number of observed months.
    return [*aggregates, F.count("*").alias("n_periods_observed")]


def _monthly_aggregates(spec: SnapshotSpec) -> list[Column]:
    """Build aggregates that pivot each month in the window into a presence flag and its delta measures."""
    aggregates = []
    for month in spec.months:
        in_month = F.col(PERIOD_COL) == month
        aggregates.append(F.max(in_month).alias(f"seen_{month:%Y%m}"))
        aggregates += [
            F.max(F.when(in_month, F.col(name))).alias(f"{name}_{month:%Y%m}")
            for name in DELTA_MEASURES
        ]
    return aggregates


def _with_usage(
    population: DataFrame,
    panel: DataFrame,
    spec: SnapshotSpec,
    aggregates: list[Column],
) -> DataFrame:
    if not aggregates:
        return population
    return population.join(
        panel.filter(spec.in_window()).groupBy(ID_COL).agg(*aggregates), ID_COL, "left"
    )


def _with_deltas(monthly_usage: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Add log-scale deltas between the two latest months with data, chosen once for the whole population."""
    df, months = checkpoint(monthly_usage), spec.months
    if months:
        presence_flags = df.agg(
            *[F.max(f"seen_{month:%Y%m}") for month in months]
        ).first()
        months = [month for month, has_data in zip(months, presence_flags) if has_data]
    if len(months) < 2:
        return df.withColumns(dict.fromkeys(DELTA_FEATURES, F.lit(0.0)))

    def log_value(measure: str, month: date) -> Column:
        return log1p_clipped(F.col(f"{measure}_{month:%Y%m}"))

    previous, latest = months[-2:]
    return df.withColumns(
        {
            f"{name}_delta": log_value(name, latest) - log_value(name, previous)
            for name in DELTA_MEASURES
        }
    )
