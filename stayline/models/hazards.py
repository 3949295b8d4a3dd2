"""Cox proportional hazards regression with Efron's handling of ties (Cox 1972, Efron 1977).

Subscribers with the same duration and covariates are grouped into one weighted row. Each Newton step then
runs two distributed aggregations: risk sums per day of tenure, and one weighted cross-product of the terms.
The data collected to the driver scales with days and terms, not with the number of subscribers or tied events.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import ID_COL, MISSING_CATEGORY, CATEGORICAL_FEATURES
from stayline.errors import SizeLimitError
from stayline.functions.batches import columns_to_matrix
from stayline.functions.tails import Z_95, normal_two_sided_p_value
from stayline.functions.values import sum_columns
from stayline.models.terms import INDICATOR, Term, build_unscaled_terms, vocabularies
from stayline.operators.bounded import create_literal_df
from stayline.operators.ordering import top_n_per_group
from stayline.sources.scratch import checkpoint

DAYS_AHEAD = (0, 90, 365)
TOP_HAZARD_RATIOS = 12

MAX_STEPS = 30
MAX_HALVINGS = 20
STEP_TOLERANCE = 1e-7

# Maximum change in a subscriber's log hazard from a single term in one Newton step.
MAX_STEP_EFFECT = 5.0

# Limits on data collected to the driver: number of terms, and distinct durations times terms.
MAX_TERMS = 2_000
MAX_RISK_SUMS = 20_000_000


@dataclass(frozen=True)
class DailyIncrements:
    """Sparse increments indexed by day of tenure, sorted by day in ascending order."""

    days: np.ndarray
    amounts: np.ndarray

    def up_to(self, query_days: np.ndarray) -> np.ndarray:
        """Return the cumulative sum up to and including each query day."""
        return np.concatenate([[0.0], self.amounts.cumsum()])[
            np.searchsorted(self.days, query_days, side="right")
        ]

    def latest(self, query_days: np.ndarray) -> np.ndarray:
        """Return the latest increment on or before each query day."""
        return np.concatenate([[0.0], self.amounts])[
            np.searchsorted(self.days, query_days, side="right")
        ]


@dataclass(frozen=True)
class HazardsModel:
    """A fitted Cox model. Terms are mean-centred and store their coefficients as weights."""

    rows: DataFrame
    terms: Sequence[Term]
    std_errors: Sequence[float]
    converged: bool
    n_dropped: int
    baseline: DailyIncrements

    def coefficients(self) -> DataFrame:
        """Return each term's coefficient, standard error, Wald p-value and 95% confidence interval."""
        rows = []
        for term, std_error in zip(self.terms, self.std_errors):
            coef, margin = term.weight, Z_95 * std_error
            wald_stats = (
                (
                    std_error,
                    normal_two_sided_p_value(coef / std_error),
                    coef - margin,
                    coef + margin,
                )
                if std_error
                else [None] * 4
            )
            rows.append((term.term, coef, *wald_stats, self.converged))
        stat_cols = ("coef", "std_error", "p_value", "coef_lower", "coef_upper")
        schema = ", ".join(
            [
                "term string",
                *(f"{name} double" for name in stat_cols),
                "converged boolean",
            ]
        )
        return create_literal_df(self.rows.sparkSession, rows, schema)

    def relative_hazard(self) -> Column:
        """Return a subscriber's hazard relative to one with mean covariate values."""
        return F.exp(sum_columns(term.value() * term.weight for term in self.terms))

    def individual_survival(self, days_ahead: Sequence[int] = DAYS_AHEAD) -> DataFrame:
        """Predict cumulative hazard and survival for each censored subscriber using the Breslow baseline."""
        baseline_increments = self.baseline

        @F.arrow_udf("double")
        def cumulative_baseline_hazard(days: pa.Array) -> pa.Array:
            return pa.array(baseline_increments.up_to(days.to_numpy()))

        forecast_df = (
            self.rows.filter("event = 0")
            .withColumn("relative_hazard", self.relative_hazard())
            .withColumn("days_ahead", F.explode(F.lit(list(days_ahead))))
            .withColumn("tenure_days", F.col("duration") + F.col("days_ahead"))
            .withColumn("baseline", cumulative_baseline_hazard("tenure_days"))
        )
        cumulative_hazard = F.col("baseline") * F.col("relative_hazard")
        return forecast_df.select(
            ID_COL,
            "days_ahead",
            "tenure_days",
            "relative_hazard",
            cumulative_hazard.alias("cumulative_hazard"),
            F.exp(-cumulative_hazard).alias("survival"),
        )


def fit_hazards(
    survival_df: DataFrame,
    numeric_cols: Sequence[str] = ("age",),
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> HazardsModel:
    """Fit an unpenalised Cox model, dropping rows with a missing numeric covariate.

    Null categories form a separate level, and each feature's first level is the reference level. The model is
    `converged` if the likelihood has a unique finite maximum. The tenure class is excluded from the default
    covariates because it is derived from the duration.
    """
    complete_df = survival_df.dropna(subset=list(numeric_cols)).fillna(
        MISSING_CATEGORY, list(categorical_cols)
    )
    grouped_df = checkpoint(
        complete_df.groupBy("duration", *numeric_cols, *categorical_cols).agg(
            F.count("*").alias("n"), F.sum("event").alias("d")
        )
    )
    terms = build_unscaled_terms(
        [*numeric_cols, *categorical_cols], vocabularies(grouped_df, categorical_cols)
    )
    if len(terms) > MAX_TERMS:
        raise SizeLimitError(
            f"A hazards model takes {MAX_TERMS:,} terms, not {len(terms):,}"
        )

    likelihood = _PartialLikelihood(grouped_df, terms)
    n_dropped = survival_df.count() - likelihood.n_rows
    if not likelihood.n_events:
        return HazardsModel(
            complete_df,
            terms,
            [0.0] * len(terms),
            False,
            n_dropped,
            DailyIncrements(np.empty(0), np.empty(0)),
        )

    state, covariance, converged = _maximise_likelihood(likelihood)
    scales = np.array([term.spread for term in likelihood.terms])
    fitted_terms = [
        replace(term, spread=1.0, weight=float(w))
        for term, w in zip(likelihood.terms, state.beta / scales)
    ]
    std_errors = np.sqrt(covariance.diagonal().clip(0)) / scales
    return HazardsModel(
        complete_df,
        fitted_terms,
        std_errors.tolist(),
        converged,
        n_dropped,
        state.baseline,
    )


def hazard_ratios(
    coefficients_df: DataFrame, top_n: int = TOP_HAZARD_RATIOS
) -> DataFrame:
    """Return hazard ratios and 95% confidence intervals for the terms with the largest absolute coefficients."""
    return top_n_per_group(
        coefficients_df, [], [F.abs("coef").desc(), "term"], top_n
    ).select(
        "term",
        "rank",
        "coef",
        F.exp("coef").alias("hazard_ratio"),
        F.exp("coef_lower").alias("ratio_lower"),
        F.exp("coef_upper").alias("ratio_upper"),
        "p_value",
        "converged",
    )


def compute_tie_sums(
    a: np.ndarray, d: np.ndarray, n_direct: int = 32
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sums of ln u, u and u squared, with u = a / (a - l) for l = 0 .. d - 1 and a >= d.

    A bulk closure can produce any number of tied events. The last `n_direct` terms are summed directly and the
    rest by the Euler-Maclaurin formula, which is accurate to rounding error there and takes constant time in d.
    """
    tie_indices = d[:, None] - 1 - np.arange(n_direct)
    u = np.where(tie_indices >= 0, a[:, None] / (a[:, None] - tie_indices), 0.0)
    sum_log_u = np.log(np.maximum(u, 1.0)).sum(axis=1)
    sum_u = u.sum(axis=1)
    sum_u_sq = (u * u).sum(axis=1)

    n_approx = np.maximum(d - n_direct, 0)
    lower = a - n_approx
    log_ratio = np.log1p(n_approx / lower)
    delta = {power: a**-power * np.expm1(power * log_ratio) for power in range(1, 8)}
    sum_log_u += (
        n_approx
        - (lower + 0.5) * log_ratio
        + delta[1] / 12
        - delta[3] / 360
        + delta[5] / 1260
    )
    sum_u += a * (
        log_ratio - delta[1] / 2 + delta[2] / 12 - delta[4] / 120 + delta[6] / 252
    )
    sum_u_sq += (
        a * a * (delta[1] - delta[2] / 2 + delta[3] / 6 - delta[5] / 30 + delta[7] / 42)
    )
    return sum_log_u, sum_u, sum_u_sq


@dataclass(frozen=True)
class _LikelihoodState:
    """Log-likelihood and gradient at `beta`, with each event day's contribution to the Hessian and baseline hazard."""

    beta: np.ndarray
    log_likelihood: float
    gradient: np.ndarray
    mean_products: np.ndarray
    at_risk_weight: DailyIncrements
    event_weight: DailyIncrements
    baseline: DailyIncrements


class _PartialLikelihood:
    """Efron's partial likelihood over grouped subscriber counts, with terms centred and scaled to unit range."""

    def __init__(self, kinds: DataFrame, terms: Sequence[Term]) -> None:
        n = F.col("n")
        d = F.col("d")
        values = [term.value() for term in terms]
        term_stats = [
            F.array(F.sum(n * x) / F.sum(n), F.max(x) - F.min(x), F.sum(d * x))
            for x in values
        ]
        totals = kinds.agg(
            F.sum(n), F.sum(d), F.count_distinct("duration"), *term_stats
        ).first()
        self.n_rows, self.n_events, n_days = (total or 0 for total in totals[:3])
        if n_days * len(terms) > MAX_RISK_SUMS:
            raise SizeLimitError(
                f"{n_days:,} durations times {len(terms):,} terms exceed {MAX_RISK_SUMS:,} risk sums"
            )

        means, scales, event_totals = np.nan_to_num(np.array(totals[3:], dtype=float)).T
        scales[scales == 0] = 1.0
        self._event_totals = (event_totals - self.n_events * means) / scales
        self.terms, events_per_level = [], {}
        for term, mean, scale, event_total in zip(
            terms, means.tolist(), scales.tolist(), event_totals
        ):
            self.terms.append(replace(term, center=mean, spread=scale))
            if term.kind == INDICATOR:
                events_per_level.setdefault(term.feature, []).append(event_total)
        # A level with no events, including the reference level, makes coefficients diverge (monotone likelihood).
        self.has_eventless_level = any(
            0 in counts or sum(counts) == self.n_events
            for counts in events_per_level.values()
        )

        self._names = [f"x{position}" for position in range(len(terms))]
        design_cols = [
            term.value().alias(name) for term, name in zip(self.terms, self._names)
        ]
        self._design = kinds.select("duration", "n", "d", *design_cols)
        self._sums = [
            F.expr(f"sum({count_col} * risk * {x})")
            for count_col in "nd"
            for x in ("1", *self._names)
        ]

    def at(self, beta: np.ndarray) -> _LikelihoodState:
        """Evaluate the log-likelihood and gradient from daily risk sums over all subscribers and over churners."""
        linear_predictor = " + ".join(
            f"{name} * {float(weight)!r}d" for name, weight in zip(self._names, beta)
        )
        risk_df = self._design.withColumn("risk", F.expr(f"exp({linear_predictor})"))
        table = (
            risk_df.groupBy("duration")
            .agg(F.sum("d"), *self._sums)
            .toArrow()
            .sort_by("duration")
        )
        sums = columns_to_matrix(table, table.schema.names)
        width = len(beta) + 1
        has_event = sums[:, 1] > 0
        at_risk_sums = np.cumsum(sums[::-1, 2 : 2 + width], axis=0)[::-1][has_event]
        event_sums = sums[has_event, 2 + width :]
        days = sums[has_event, 0].astype(int)
        d = sums[has_event, 1]

        # At the l-th of d tied events the risk set mean is event_mean + u * mean_diff, with u as in compute_tie_sums.
        total_risk = at_risk_sums[:, 0]
        event_mean = event_sums[:, 1:] / event_sums[:, :1]
        mean_diff = at_risk_sums[:, 1:] / at_risk_sums[:, :1] - event_mean
        sum_log_u, sum_u, sum_u_sq = compute_tie_sums(
            d * np.maximum(total_risk / event_sums[:, 0], 1.0), d
        )
        cross_term = (event_mean.T * sum_u) @ mean_diff

        return _LikelihoodState(
            beta=beta,
            log_likelihood=self._event_totals @ beta
            - d @ np.log(total_risk)
            + sum_log_u.sum(),
            gradient=self._event_totals - d @ event_mean - sum_u @ mean_diff,
            mean_products=(event_mean.T * d) @ event_mean
            + cross_term
            + cross_term.T
            + (mean_diff.T * sum_u_sq) @ mean_diff,
            at_risk_weight=DailyIncrements(days, sum_u / total_risk),
            event_weight=DailyIncrements(days, (d - sum_u) / event_sums[:, 0]),
            baseline=DailyIncrements(days, d / total_risk),
        )

    def information(self, state: _LikelihoodState) -> np.ndarray:
        """Return the negative Hessian: the weighted cross-product of the terms minus that of their risk set means."""
        term_cols = self._names

        def compute_cross_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(term_cols), len(term_cols)))
            for batch in batches:
                x, (n, d) = (
                    columns_to_matrix(batch, term_cols),
                    columns_to_matrix(batch, ["n", "d"]).T,
                )
                durations = batch.column("duration").to_numpy()
                exposure = n * state.at_risk_weight.up_to(
                    durations
                ) + d * state.event_weight.latest(durations)
                total += (x.T * np.exp(x @ state.beta) * exposure) @ x
            yield pa.RecordBatch.from_pydict(
                {"cell": np.arange(total.size), "product": total.ravel()}
            )

        cells_df = (
            self._design.mapInArrow(compute_cross_products, "cell long, product double")
            .groupBy("cell")
            .sum("product")
        )
        products = cells_df.toArrow().sort_by("cell").column(1).to_numpy()
        return products.reshape(state.mean_products.shape) - state.mean_products


def _maximise_likelihood(
    likelihood: _PartialLikelihood,
) -> tuple[_LikelihoodState, np.ndarray, bool]:
    """Run Newton's method with step halving. Return the final state, its covariance and a convergence flag."""
    state = likelihood.at(np.zeros(len(likelihood.terms)))
    improvement = math.inf
    for _ in range(MAX_STEPS):
        eigenvalues, eigenvectors = np.linalg.eigh(likelihood.information(state))
        is_positive = eigenvalues > 1e-12 * likelihood.n_events
        covariance = (
            eigenvectors[:, is_positive] / eigenvalues[is_positive]
        ) @ eigenvectors[:, is_positive].T
        step = covariance @ state.gradient
        if np.abs(step).max() < STEP_TOLERANCE:
            converged = bool(is_positive.all()) and not likelihood.has_eventless_level
            return replace(state, beta=state.beta + step), covariance, converged
        if likelihood.has_eventless_level and improvement < 1e-2:
            break

        step *= min(1.0, MAX_STEP_EFFECT / np.abs(step).max())
        for _ in range(MAX_HALVINGS):
            candidate = likelihood.at(state.beta + step)
            improvement = candidate.log_likelihood - state.log_likelihood
            if (
                improvement > -1e-12 * abs(state.log_likelihood)
                and np.isfinite(candidate.mean_products).all()
            ):
                break
            step /= 2
        else:
            break
        state = candidate
    return state, covariance, False
