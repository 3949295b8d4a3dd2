"""Missing value imputation and correlation-based feature selection, both fitted on training data only."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.domain import LABEL_COL, MISSING_CATEGORY, SNAPSHOT_DATE_COL
from stayline.functions.values import indicator
from stayline.models.stages import FittedStage, learned_param
from stayline.models.terms import feature_columns, count_levels, numeric_features
from stayline.operators.bounded import create_literal_df
from stayline.operators.correlation import pairwise_moments
from stayline.operators.quantiles import (
    unpivot_measures,
    compute_percentiles,
    value_counts,
)
from stayline.session import run_concurrently

REDUNDANT_CORRELATION = 0.80

# Nearly constant with monthly data, so it is dropped regardless of its correlations.
ALWAYS_DROPPED = ("n_periods_observed",)


class FeaturePreprocessor(Estimator):
    """Learns exact medians, modes and vocabularies for imputation.

    `median_cols` are imputed with the median and gain a `_was_missing` flag. `mode_cols` are imputed with the
    mode, breaking ties by the smallest value. In `missing_level_cols`, null is treated as a separate level.
    """

    def __init__(
        self,
        median_cols: Sequence[str] = ("age",),
        mode_cols: Sequence[str] = ("gender", "marital_status"),
        missing_level_cols: Sequence[str] = ("customer_language",),
    ) -> None:
        super().__init__()
        self.by_median = median_cols
        self.by_mode = mode_cols
        self.as_level = missing_level_cols

    def _fit(self, dataset: DataFrame) -> "PreparationModel":
        medians, counts_by_col = run_concurrently(
            dataset.sparkSession,
            lambda: self._medians(dataset),
            lambda: count_levels(dataset, [*self.by_mode, *self.as_level]),
        )
        fill_values, vocabularies = {}, {}
        for name, level_counts in counts_by_col.items():
            non_null_levels = [level for level in level_counts if level is not None]
            fill_values[name] = (
                max(non_null_levels, key=level_counts.get, default=None)
                if name in self.by_mode
                else MISSING_CATEGORY
            )
            vocabularies[name] = sorted(
                {
                    fill_values[name] if level is None else level
                    for level in level_counts
                }
                - {None}
            )
        return PreparationModel(
            medians=medians, fills=fill_values, vocabularies=vocabularies
        )

    def _medians(self, train_df: DataFrame) -> dict[str, float | None]:
        if not self.by_median:
            return {}
        medians_df = compute_percentiles(
            value_counts(unpivot_measures(train_df, self.by_median), ["measure"]), [50]
        )
        return dict.fromkeys(self.by_median) | dict(medians_df.collect())


class PreparationModel(FittedStage):
    """Imputes nulls, then sets levels not seen in the imputed training data to null."""

    medians = learned_param(
        "medians", "train median of each numeric column; null without values"
    )
    fills = learned_param("fills", "what replaces a null in each text column")
    vocabularies = learned_param(
        "vocabularies", "levels of each text column among the filled train rows"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_exprs = {}
        for name, median in self.getOrDefault(self.medians).items():
            column_exprs[name] = F.coalesce(name, F.lit(median))
            column_exprs[f"{name}_was_missing"] = indicator(F.col(name).isNull())
        for name, fill_value in self.getOrDefault(self.fills).items():
            imputed = F.coalesce(name, F.lit(fill_value))
            column_exprs[name] = F.when(
                imputed.isin(self.getOrDefault(self.vocabularies)[name]), imputed
            )
        prepared_df = dataset.withColumns(column_exprs)
        return prepared_df.select(
            sorted(
                prepared_df.columns,
                key=lambda name: name in (LABEL_COL, SNAPSHOT_DATE_COL),
            )
        )


class CorrelationFeatureSelector(Estimator):
    """Learns which features to drop: the later one of each highly correlated pair, plus `always_dropped`.

    Pairs are processed in column order, and a feature already dropped cannot cause another to be dropped.
    Categorical features are not checked for correlation.
    """

    def __init__(
        self,
        threshold: float = REDUNDANT_CORRELATION,
        always_dropped: Sequence[str] = ALWAYS_DROPPED,
    ) -> None:
        super().__init__()
        self.threshold = threshold
        self.always_dropped = always_dropped

    def _fit(self, dataset: DataFrame) -> "SelectionModel":
        numeric_cols = numeric_features(dataset)
        correlated_pairs_df = (
            pairwise_moments(dataset, numeric_cols)
            .filter("i < j")
            .filter(F.abs("correlation") >= self.threshold)
        )
        correlated_drops = {}
        for i, j, correlation in sorted(
            correlated_pairs_df.select("i", "j", "correlation").collect()
        ):
            if numeric_cols[i] not in correlated_drops:
                correlated_drops.setdefault(
                    numeric_cols[j], ["correlated", numeric_cols[i], correlation]
                )
        features = feature_columns(dataset)
        explicit_drops = {
            name: ["listed", None, None]
            for name in self.always_dropped
            if name in features
        }
        return SelectionModel(
            features=features, dropped=explicit_drops | correlated_drops
        )


class SelectionModel(FittedStage):
    """Drops the redundant feature columns without filtering any rows."""

    features = learned_param("features", "all features that were considered, in order")
    dropped = learned_param(
        "dropped", "status, cause and correlation of each dropped feature"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getOrDefault(self.dropped))

    def decisions(self, spark: SparkSession) -> DataFrame:
        """Return each feature's selection status: 'kept', 'correlated' (with the correlated feature) or 'listed'."""
        dropped = self.getOrDefault(self.dropped)
        rows = [
            (name, position, *dropped.get(name, ["kept", None, None]))
            for position, name in enumerate(self.getOrDefault(self.features), start=1)
        ]
        schema = "feature string, feature_order int, status string, dropped_by string, correlation double"
        return create_literal_df(spark, rows, schema)
