"""Streaming ingestion and cleaning of usage files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayline.domain import CALL_MINUTES_COLS, DATA_VOLUME_COL, ID_COL, PERIOD_COL
from stayline.functions.values import sum_columns, indicator
from stayline.operators.cleaning import clean_usage, exceeds_limit
from stayline.session import map_concurrently
from stayline.sources.workspace import Workspace
from stayline.streaming.inbox import FileStreamSource

STORED = "usage_ingest/rows"
QUARANTINE = "usage_ingest/quarantine"
COUNTS = "usage_ingest/counts"
BATCH_COLUMN = "batch_no"
QUALITY_METRICS = (
    "n_stored",
    "n_quarantined",
    "n_minutes_nulled",
    "n_volume_nulled",
    "recharge_total",
)


def start_usage_ingest(
    source: FileStreamSource, workspace: Workspace
) -> StreamingQuery:
    """Start a query that appends cleaned usage rows to a table, quarantines rows with invalid keys, and counts both.

    Each micro-batch writes its own partition of every output, with valid rows further partitioned by month. A batch
    replayed after a failure overwrites its partitions, so each row is stored exactly once.
    """
    nulled_counts = {
        "n_minutes_nulled": sum_columns(
            indicator(exceeds_limit(name)) for name in CALL_MINUTES_COLS
        ),
        "n_volume_nulled": indicator(exceeds_limit(DATA_VOLUME_COL)),
    }
    cleaned_df = clean_usage(
        source.read(workspace.spark, "monthly_agg"),
        *[count.alias(name) for name, count in nulled_counts.items()],
    )
    quarantine_reason = F.when(F.col(ID_COL).isNull(), "missing_id").when(
        F.col(PERIOD_COL).isNull(), "invalid_period"
    )
    is_valid = F.col("reason").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = (
            batch_df.persist()
            .groupBy(PERIOD_COL)
            .agg(
                F.count_if(is_valid).alias("n_stored"),
                F.count_if(~is_valid).alias("n_quarantined"),
                *[
                    F.sum(F.when(is_valid, F.col(name))).alias(name)
                    for name in nulled_counts
                ],
                F.sum(F.when(is_valid, F.col("recharge_amount"))).alias(
                    "recharge_total"
                ),
            )
        )
        usage_df = batch_df.drop(*nulled_counts)
        outputs = {
            STORED: usage_df.filter(is_valid).drop("reason"),
            QUARANTINE: usage_df.filter(~is_valid),
            COUNTS: metrics_df.fillna(0),
        }

        def write_output(name: str) -> None:
            output_df = outputs[name].withColumn(
                BATCH_COLUMN, F.lit(batch_id).cast("bigint")
            )
            workspace.write_partition(
                name,
                output_df,
                BATCH_COLUMN,
                batch_id,
                [PERIOD_COL] if name == STORED else [],
            )

        try:
            map_concurrently(workspace.spark, write_output, outputs)
        finally:
            batch_df.unpersist()

    return source.start(
        cleaned_df.withColumn("reason", quarantine_reason),
        workspace,
        "usage_ingest",
        process_batch,
    )


def summarize_monthly_quality(workspace: Workspace) -> DataFrame:
    """Aggregate data quality metrics by month across all processed batches."""
    return (
        workspace.read(COUNTS)
        .groupBy(PERIOD_COL)
        .agg(*[F.sum(name).alias(name) for name in QUALITY_METRICS])
    )
