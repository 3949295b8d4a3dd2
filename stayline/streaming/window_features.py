"""Keep observation-window features up to date as late, duplicate or restated usage rows arrive."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayline.domain import (
    BUNDLE_REVENUE_COL,
    ID_COL,
    PANEL_KEY,
    PERIOD_COL,
    SUBSCRIBER_KEY,
    USAGE_MEASURES,
)
from stayline.functions.values import record
from stayline.operators.bounded import semi_join_with_pushdown
from stayline.operators.cleaning import clean_usage
from stayline.operators.features import (
    WINDOW_FEATURES,
    WINDOW_STATISTICS,
    SnapshotSpec,
    active_population,
    window_features,
)
from stayline.operators.merging import hash_columns, deduplicate_by_key
from stayline.sources.keyed import KeyedTable
from stayline.sources.scratch import checkpoint
from stayline.sources.workspace import Workspace
from stayline.streaming.inbox import FileStreamSource

STREAMED_MEASURES = tuple(
    dict.fromkeys(
        measure for measure, _ in WINDOW_STATISTICS if measure != BUNDLE_REVENUE_COL
    )
)


def get_feature_table(workspace: Workspace, spec: SnapshotSpec) -> KeyedTable:
    """Return the feature table for an observation window, with one row per active subscriber."""
    return KeyedTable(
        workspace, f"window_features/{spec.day}_{spec.window_days}d", SUBSCRIBER_KEY
    )


def start_window_features(
    source: FileStreamSource,
    table: KeyedTable,
    subscribers_df: DataFrame,
    bundles_df: DataFrame,
    spec: SnapshotSpec,
) -> StreamingQuery:
    """Update `table` after each micro-batch of raw usage. `subscribers_df` and the cleaned `bundles_df` are static.

    Streaming state holds the measures and the min and max row hash per subscriber and month in the window, so its
    size is independent of the row count. An exact duplicate leaves the state unchanged, while a conflicting row makes
    the min and max differ, which permanently excludes that month. Only changed subscribers are recomputed.
    """
    if not spec.months:
        raise ValueError(
            "No month starts within the observation window, so there is nothing to stream"
        )
    spark = table.workspace.spark
    static_dfs = {
        "population": active_population(subscribers_df, spec).select(ID_COL),
        "revenue": deduplicate_by_key(bundles_df.filter(spec.in_window()), PANEL_KEY),
    }
    sorted_builders = {
        name: partial(df.orderBy, ID_COL) for name, df in static_dfs.items()
    }
    population_df, revenue_df = (
        Workspace.temporary(spark, "static")
        .write_all("sorted", sorted_builders)
        .values()
    )
    if not table.version():
        zero_features = {
            name: F.lit(0).cast("bigint" if name == "n_periods_observed" else "double")
            for name in WINDOW_FEATURES
        }
        table.upsert(population_df.withColumns(zero_features))

    usage_df = clean_usage(source.read(spark, "monthly_agg")).filter(
        spec.in_window() & F.col(ID_COL).isNotNull()
    )
    month_states = F.array(*map(_aggregate_month_state, spec.months)).alias("months")
    state_df = (
        usage_df.withColumn("fingerprint", hash_columns(USAGE_MEASURES))
        .groupBy(ID_COL)
        .agg(month_states)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changed_df = checkpoint(batch_df)
        consistent_df = changed_df.select(ID_COL, F.inline("months")).filter(
            "is_consistent"
        )
        active_df, purchases_df = (
            semi_join_with_pushdown(df, changed_df, [ID_COL])
            for df in (population_df, revenue_df)
        )
        panel_df = consistent_df.join(purchases_df, list(PANEL_KEY), "left").fillna(
            {BUNDLE_REVENUE_COL: 0.0}
        )
        table.upsert(window_features(active_df, panel_df, spec))

    return source.start(state_df, table.workspace, table.name, process_batch)


def _aggregate_month_state(month: date) -> Column:
    def value_in_month(name: str) -> Column:
        return F.when(F.col(PERIOD_COL) == month, F.col(name))

    return record(
        **{PERIOD_COL: month},
        is_consistent=F.min(value_in_month("fingerprint"))
        == F.max(value_in_month("fingerprint")),
        **{name: F.max(value_in_month(name)) for name in STREAMED_MEASURES},
    )
