"""Pairwise moments, Pearson correlations and principal component analysis (PCA) for numeric columns."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.domain import ID_COL, OUTCOME_COL, PANEL_MEASURES
from stayline.functions.batches import columns_to_matrix
from stayline.functions.values import sum_columns, explode_records, record
from stayline.operators.bounded import create_literal_df
from stayline.operators.ordering import top_n_per_group
from stayline.operators.quantiles import (
    unpivot_measures,
    compute_percentiles,
    value_counts,
)
from stayline.sources.scratch import checkpoint

STRONG_CORRELATION = 0.7

_PER_COLUMN_STATS = [
    f"{stat}_{side}" for side in "ij" for stat in ("mean", "squares", "low", "high")
]
_PARTIAL_SCHEMA = "i long, j long, n double, products double, " + ", ".join(
    f"{name} double" for name in _PER_COLUMN_STATS
)


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics for each pair of column indices i <= j, over the rows where both values are present.

    Returns n_rows, mean_i, the population covariance and the Pearson correlation. If either column is
    constant, the covariance is 0 and the correlation is null. Pairs with no complete rows are omitted.

    One aggregate per pair would update hundreds of buffers per row outside whole-stage codegen. Instead, each
    task reduces its partition with a few matrix products, and Spark merges one partial result per task and pair.
    """
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    partials = numeric_df.mapInArrow(_reduce_partition, _PARTIAL_SCHEMA)

    n = F.col("n")
    pair_window = Window.partitionBy("i", "j")
    means = {
        side: F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ij"
    }
    shifted = partials.withColumns(
        {f"shift_{side}": F.col(f"mean_{side}") - means[side] for side in "ij"}
    )
    cross_products = F.expr("sum(products + n * shift_i * shift_j)")
    norm_i, norm_j = (
        F.expr(f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))")
        for side in "ij"
    )
    both_vary = F.expr("min(low_i) < max(high_i) and min(low_j) < max(high_j)")
    r = F.try_divide(cross_products, norm_i * norm_j)
    return shifted.groupBy("i", "j").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        (F.sum(n * F.col("mean_i")) / F.sum(n)).alias("mean_i"),
        F.when(both_vary, cross_products / F.sum(n)).otherwise(0.0).alias("covariance"),
        F.when(
            both_vary & ~F.isnan(r), F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
        ).alias("correlation"),
    )


def correlations(
    df: DataFrame,
    columns: Sequence[str] = PANEL_MEASURES,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Compute the Pearson correlation of every column pair. `strong_rank` ranks the pairs with |r| >= `threshold`."""
    names = sorted(columns)
    pairs = [(i, j, names[i], names[j]) for j in range(len(names)) for i in range(j)]
    pairs_df = create_literal_df(
        df.sparkSession, pairs, "i long, j long, feature_1 string, feature_2 string"
    )
    pair_stats = pairs_df.join(pairwise_moments(df, names), ["i", "j"], "left").fillna(
        {"n_rows": 0}
    )
    abs_corr = F.abs("correlation")
    ranked = top_n_per_group(
        pair_stats,
        [],
        [abs_corr.desc_nulls_last(), "feature_1", "feature_2"],
        len(pairs),
    )
    strong_rank = F.when(abs_corr >= threshold, F.col("rank")).alias("strong_rank")
    return ranked.select("feature_1", "feature_2", "n_rows", "correlation", strong_rank)


@dataclass(frozen=True)
class PcaProjection:
    """PCA scores and loadings, with counts of the subscribers projected and those dropped for missing measures."""

    scores: DataFrame
    loadings: DataFrame
    n_projected: int
    n_dropped: int

    def score_ranges(self) -> DataFrame:
        """Return the 1st and 99th percentiles of each component's scores, for use as outlier-robust axis limits."""
        return compute_percentiles(
            value_counts(
                unpivot_measures(self.scores, self.loadings.columns[1:]), ["measure"]
            ),
            (1, 99),
        )

    def ranked_loadings(self) -> DataFrame:
        """Return one row per component and measure, with explained variance and score range. Empty without scores."""
        names = self.loadings.columns[1:]
        unpivoted = self.loadings.select(
            "measure",
            explode_records(record(name=name, loading=F.col(name)) for name in names),
        )
        explained_variance = self.scores.limit(1).select(
            explode_records(
                record(
                    name=name,
                    component=component,
                    variance_pct=F.col(f"{name}_variance_pct"),
                )
                for component, name in enumerate(names, start=1)
            )
        )
        enriched = unpivoted.join(explained_variance, "name").join(
            self.score_ranges().toDF("name", "score_p1", "score_p99"), "name"
        )
        rank_window = Window.partitionBy("component").orderBy(
            F.round(F.abs("loading"), 6).desc(), "measure"
        )
        return enriched.select(
            "component",
            "measure",
            "loading",
            F.row_number().over(rank_window).alias("rank"),
            "variance_pct",
            "score_p1",
            "score_p99",
            F.lit(self.n_projected).cast("bigint").alias("n_subscribers"),
            F.lit(self.n_dropped).cast("bigint").alias("n_dropped"),
        )


def compute_usage_pca(
    panel: DataFrame,
    subscribers: DataFrame,
    measures: Sequence[str] = PANEL_MEASURES,
    n_components: int = 2,
) -> PcaProjection:
    """Project each subscriber's standardised mean usage onto the principal components.

    Only the pairwise moments are collected to the driver; scores are computed with column expressions. Each
    component's sign is chosen so that its largest-magnitude loading is positive.
    """
    valid_panel = panel.filter(F.col(ID_COL).isNotNull())
    mean_usage = checkpoint(
        valid_panel.groupBy(ID_COL).agg(*[F.avg(name).alias(name) for name in measures])
    )
    complete_cases = mean_usage.dropna()

    n_rows = 0
    means = np.zeros(len(measures))
    covariance = np.zeros((len(measures), len(measures)))
    for pair in pairwise_moments(complete_cases, measures).collect():
        n_rows, means[pair.i] = pair.n_rows, pair.mean_i
        covariance[pair.i, pair.j] = covariance[pair.j, pair.i] = pair.covariance
    stddevs = np.where(covariance.diagonal() > 0, np.sqrt(covariance.diagonal()), 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))

    standardised = [
        (F.col(name) - float(mean)) / float(std)
        for name, mean, std in zip(measures, means, stddevs)
    ]
    loadings, score_cols, variance_cols = {}, [], []
    for component in range(1, n_components + 1):
        eigenvector = eigenvectors[:, -component]
        weights = loadings[f"pc{component}"] = (
            eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        ).tolist()
        score_cols.append(
            sum_columns(z * weight for z, weight in zip(standardised, weights)).alias(
                f"pc{component}"
            )
        )
        variance_pct = F.try_divide(
            F.lit(100 * float(eigenvalues[-component])), F.lit(float(eigenvalues.sum()))
        )
        variance_cols.append(variance_pct.alias(f"pc{component}_variance_pct"))

    projected = complete_cases.filter(F.lit(n_rows >= 2)).select(
        ID_COL, *score_cols, *variance_cols
    )
    schema = ", ".join(["measure string", *(f"{name} double" for name in loadings)])
    return PcaProjection(
        scores=projected.join(subscribers.select(ID_COL, OUTCOME_COL), ID_COL, "left"),
        loadings=create_literal_df(
            panel.sparkSession, zip(measures, *loadings.values()), schema
        ),
        n_projected=n_rows,
        n_dropped=mean_usage.count() - n_rows,
    )


@dataclass
class _Moments:
    """Square matrices where entry [i, j] is a statistic of column i over the rows where column j is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_Moments":
        present = ~np.isnan(values)
        # Centre on the median to keep the sums of squares numerically stable despite large offsets and outliers.
        medians = np.array(
            [
                np.median(column[mask]) if mask.any() else 0.0
                for column, mask in zip(values.T, present.T)
            ]
        )
        centred = np.where(present, values - medians, 0.0)
        weights = present.astype(float)
        n, sums = weights.T @ weights, centred.T @ weights
        centred_mean = sums / np.maximum(n, 1)

        is_complete = present.all(axis=1)
        complete = values[is_complete]
        incomplete = values[~is_complete]
        has_value = present[~is_complete]

        def compute_extrema(ufunc: np.ufunc, initial: float) -> np.ndarray:
            per_column = [
                ufunc.reduce(incomplete[mask], axis=0, initial=initial)
                for mask in has_value.T
            ]
            return ufunc(
                np.column_stack(per_column),
                ufunc.reduce(complete, axis=0, initial=initial)[:, None],
            )

        return cls(
            n=n,
            mean=centred_mean + medians[:, None],
            squares=(centred * centred).T @ weights - sums * centred_mean,
            products=centred.T @ centred - sums * centred_mean.T,
            low=compute_extrema(np.fmin, np.inf),
            high=compute_extrema(np.fmax, -np.inf),
        )

    def merge(self, other: "_Moments") -> "_Moments":
        """Combine two partial results using the pairwise update of Chan, Golub and LeVeque."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _Moments(
            n=n,
            mean=self.mean + delta * weight,
            squares=self.squares + other.squares + delta * delta * self.n * weight,
            products=self.products + other.products + delta * delta.T * self.n * weight,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
        )


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _Moments.of(columns_to_matrix(batch, batch.schema.names))
        total = moments if total is None else total.merge(moments)
    if total is None:
        return
    i, j = np.nonzero(np.triu(total.n))
    columns = {"i": i, "j": j, "n": total.n[i, j], "products": total.products[i, j]}
    for name in _PER_COLUMN_STATS:
        stat, side = name.split("_")
        columns[name] = getattr(total, stat)[(i, j) if side == "i" else (j, i)]
    yield pa.RecordBatch.from_pydict(columns)
