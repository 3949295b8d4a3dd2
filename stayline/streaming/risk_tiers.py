"""Incrementally maintained subscriber counts per risk tier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayline.functions.values import indicator, union_all
from stayline.operators.risk import get_latest_scores, with_risk_tiers
from stayline.sources.keyed import KeyedTable
from stayline.sources.workspace import Workspace
from stayline.streaming.inbox import FileStreamSource

COUNTS_TABLE = "risk_tier_counts"
COUNTS_METADATA_FILE = f"{COUNTS_TABLE}/counted.json"

# Sum scores as decimals so that retracting a score introduces no rounding error.
EXACT_SUM_TYPE = "decimal(38, 18)"


def start_risk_tiers(source: FileStreamSource, scores: KeyedTable) -> StreamingQuery:
    """Start a query that upserts incoming score log rows into `scores` and keeps the tier counts in sync."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scores.upsert(get_latest_scores(batch_df))
        update_tier_counts(scores)

    return source.start(
        source.read(scores.workspace.spark, "backtest_scores"),
        scores.workspace,
        "risk_tiers",
        process_batch,
    )


def update_tier_counts(scores: KeyedTable) -> None:
    """Update the counts to the current table version by retracting the old rows of changed keys and adding the new ones.

    The last processed version is recorded, so a replayed batch or another job's upsert is counted once. A full recount
    happens only if that version is unavailable. Writes alternate between two directories so one is always readable.
    """
    workspace = scores.workspace
    version = scores.version()
    metadata = workspace.read_note(COUNTS_METADATA_FILE) or {"version": 0, "turn": 0}
    if changes := scores.changes_since(metadata["version"]):
        counts_df = union_all(
            [
                _read_stored_counts(workspace),
                *map(_build_count_deltas, changes, (-1, 1)),
            ]
        )
    else:
        counts_df = _build_count_deltas(scores.read(), 1)
    totals_df = counts_df.groupBy("model", "risk_tier").agg(
        *[F.sum(name).alias(name) for name in counts_df.columns[2:]]
    )
    workspace.write(
        f"{COUNTS_TABLE}/turn_{1 - metadata['turn']}",
        totals_df.filter("n_subscribers > 0"),
    )
    workspace.write_note(
        COUNTS_METADATA_FILE, {"version": version, "turn": 1 - metadata["turn"]}
    )


def read_tier_counts(workspace: Workspace) -> DataFrame:
    """Return the current subscriber count, flagged count and mean score for each model's non-empty tiers."""
    mean_p = F.col("sum_p").cast("double") / F.col("n_subscribers")
    return _read_stored_counts(workspace).withColumn("mean_p", mean_p).drop("sum_p")


def _read_stored_counts(workspace: Workspace) -> DataFrame:
    return workspace.read(
        f"{COUNTS_TABLE}/turn_{(workspace.read_note(COUNTS_METADATA_FILE) or {}).get('turn')}"
    )


def _build_count_deltas(scores: DataFrame, sign: int) -> DataFrame:
    return with_risk_tiers(scores).select(
        "model",
        "risk_tier",
        F.lit(sign).alias("n_subscribers"),
        (sign * indicator(F.col("is_flagged"))).alias("n_flagged"),
        (sign * F.col("p")).cast(EXACT_SUM_TYPE).alias("sum_p"),
    )
