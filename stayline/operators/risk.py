"""Churn score views for the retention team: latest scores, risk tiers, outreach lists and search."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import DECISION_THRESHOLD, ID_COL, LABEL_COL
from stayline.functions.values import explode_records, indicator, record
from stayline.operators.ordering import SlicedOrder, top_n_per_group

SCORE_KEY = (ID_COL, "model")
SCORE_PRECEDENCE = ("scored_at", "p", LABEL_COL)

# Risk tiers and the inclusive lower probability bounds of the medium and high tiers.
RISK_TIERS = ("low", "medium", "high")
MEDIUM_FROM, HIGH_FROM = 0.20, 0.50

OUTREACH_PRESETS = {
    "aggressive": 0.10,
    "balanced": DECISION_THRESHOLD,
    "conservative": 0.50,
}
TOP_RISK_ROWS = 3


def score_rejection_reason() -> Column:
    """Return the rejection reason for a score log row, or null if the row is valid."""
    is_valid_probability = F.coalesce(F.col("p").between(0, 1), F.lit(False))
    return (
        F.when(F.col(ID_COL).isNull(), "missing_id")
        .when(F.col("model").isNull(), "missing_model")
        .when(~is_valid_probability, "invalid_probability")
    )


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid row per subscriber and model, breaking ties by highest score, then highest label.

    Deduplication uses a max aggregate, so it can be applied incrementally to any mix of earlier results and new rows.
    """
    latest_score = F.max(F.struct(*SCORE_PRECEDENCE)).alias("newest")
    latest_df = (
        score_log.filter(score_rejection_reason().isNull())
        .groupBy(*SCORE_KEY)
        .agg(latest_score)
    )
    return latest_df.select(
        *SCORE_KEY, f"newest.{LABEL_COL}", "newest.p", "newest.scored_at"
    )


def risk_tier(probability: Column) -> Column:
    """Map a churn probability to 'low', 'medium' or 'high'."""
    low, medium, high = RISK_TIERS
    return (
        F.when(probability < MEDIUM_FROM, low)
        .when(probability < HIGH_FROM, medium)
        .otherwise(high)
    )


def with_risk_tiers(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add the risk tier and the decision flag. They are independent, so a low-tier subscriber can be flagged."""
    return scores.withColumns(
        {"risk_tier": risk_tier(F.col("p")), "is_flagged": F.col("p") >= threshold}
    )


def portfolio_overview(scores: DataFrame) -> DataFrame:
    """Return each model's subscriber count and mean score, with one row per risk tier, including empty tiers."""
    tier = risk_tier(F.col("p"))
    totals = scores.groupBy("model").agg(
        F.count("*").alias("total_customers"),
        F.avg("p").alias("avg_probability"),
        *[F.count_if(tier == name).alias(name) for name in RISK_TIERS],
    )
    tiers = explode_records(
        record(
            risk_tier=name,
            n_subscribers=F.col(name),
            pct=100 * F.col(name) / F.col("total_customers"),
        )
        for name in RISK_TIERS
    )
    return totals.select("model", tiers, "total_customers", "avg_probability")


def get_top_risk_scores(
    scores: DataFrame, n: int = TOP_RISK_ROWS, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return each model's `n` highest scores among the flagged subscribers."""
    top_scores = top_n_per_group(
        scores.filter(F.col("p") >= threshold), ["model"], [F.desc("p"), ID_COL], n
    )
    return top_scores.select("model", "rank", ID_COL, "p")


def build_outreach_lists(
    scores: DataFrame, presets: Mapping[str, float] = OUTREACH_PRESETS
) -> DataFrame:
    """Build the full outreach list for each model and preset threshold, with `rank` and `n_flagged`.

    A higher-threshold list is a prefix of a lower-threshold one, so the scores are ranked only once.
    """
    probability = F.col("p")
    flag_cols = {name: f"_listed{position}" for position, name in enumerate(presets)}
    eligible_df = scores.filter(probability >= min(presets.values())).withColumns(
        {
            "_row": F.lit(1),
            **{
                flag_cols[name]: indicator(probability >= threshold)
                for name, threshold in presets.items()
            },
        }
    )
    ranked = SlicedOrder.by_range(
        eligible_df, ["model"], [F.desc("p"), ID_COL]
    ).with_running_totals("_row", *flag_cols.values())
    memberships = explode_records(
        record(
            preset=name,
            is_listed=F.col(flag_col) == 1,
            n_flagged=F.col(f"{flag_col}_total"),
        )
        for name, flag_col in flag_cols.items()
    )
    outreach_df = ranked.result().select(
        *scores.columns, F.col("_row_running").alias("rank"), memberships
    )
    return outreach_df.filter("is_listed").drop("is_listed")


def find_subscribers(scores: DataFrame, query: str) -> DataFrame:
    """Return the scores of subscribers whose ID contains the trimmed query. A blank query matches all subscribers."""
    id_string = F.col(ID_COL).cast("string")
    search_term = query.strip()
    return scores.filter(id_string.contains(search_term)).select(
        ID_COL, "model", "p", (id_string == search_term).alias("is_exact")
    )
