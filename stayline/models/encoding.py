"""Encode prepared feature columns as feature vectors for MLlib estimators."""

from dataclasses import asdict, replace

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.values import explode_records, quoted, record
from stayline.models.stages import FittedStage, learned_param
from stayline.models.terms import (
    NUMERIC,
    Term,
    feature_columns,
    text_features,
    build_unscaled_terms,
    vocabularies,
)

FEATURES_COL = "features"

# Fill value used by tree models for numeric features that are still null after preparation.
TREE_NULL_VALUE = 0.0


class DesignEncoder(Estimator):
    """Fits a design matrix encoding: z-scores using the population standard deviation, and drop-first indicators.

    MLlib's scaler uses the sample standard deviation and its one-hot encoder drops the last level, which would
    give different coefficients.
    """

    def __init__(self, scale_indicators: bool = False) -> None:
        super().__init__()
        self.scale_indicators = scale_indicators

    def _fit(self, dataset: DataFrame) -> "DesignModel":
        terms = build_unscaled_terms(
            feature_columns(dataset), vocabularies(dataset, text_features(dataset))
        )
        scaled_indices = [
            idx
            for idx, term in enumerate(terms)
            if term.kind == NUMERIC or self.scale_indicators
        ]
        input_cols = [
            (
                F.col(terms[idx].feature).cast("double")
                if terms[idx].kind == NUMERIC
                else terms[idx].value()
            )
            for idx in scaled_indices
        ]
        values_df = dataset.select(
            F.posexplode(F.array(*input_cols).cast("array<double>")).alias(
                "position", "x"
            )
        )
        stddev_expr = F.when(F.min("x") < F.max("x"), F.stddev_pop("x"))
        for position, mean, stddev in (
            values_df.groupBy("position").agg(F.avg("x"), stddev_expr).collect()
        ):
            idx = scaled_indices[position]
            terms[idx] = replace(terms[idx], center=mean or 0.0, spread=stddev or 1.0)
        return DesignModel(design=[asdict(term) for term in terms])


class DesignModel(FittedStage):
    """Adds the feature vector of encoded terms. Null numeric values and null or unseen levels are encoded as zeros."""

    design = learned_param(
        "design", "name, source column, level, centre and spread of each term"
    )

    def terms(self) -> list[Term]:
        """Return the terms in vector order."""
        return [Term(**fields) for fields in self.getOrDefault(self.design)]

    def values(self) -> Column:
        """Return the term values as an array of doubles."""
        return F.array(*[term.value() for term in self.terms()])

    def long_form(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Unpivot to one row per input row and term, with `keep_cols` followed by `term` and `value`."""
        return df.select(
            *keep_cols,
            explode_records(
                record(term=term.term, value=term.value()) for term in self.terms()
            ),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(FEATURES_COL, array_to_vector(self.values()))


class TreeEncoder(Estimator):
    """Fits a tree model's encoding: numeric features pass through, and string features become categorical indices."""

    def _fit(self, dataset: DataFrame) -> "TreeEncoderModel":
        return TreeEncoderModel(
            features=feature_columns(dataset),
            levels=vocabularies(dataset, text_features(dataset)),
        )


class TreeEncoderModel(FittedStage):
    """Adds the feature vector. Levels are indexed from 1; 0 is reserved for null or unseen levels."""

    features = learned_param("features", "the input columns in vector order")
    levels = learned_param("levels", "the levels of each text feature")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        levels = self.getOrDefault(self.levels)
        encoded_cols, attributes = [], {}
        for position, name in enumerate(self.getOrDefault(self.features)):
            attribute = {"idx": position, "name": name}
            if name in levels:
                index = F.array_position(
                    F.lit(levels[name]).cast("array<string>"), F.col(name)
                )
                encoded_cols.append(F.coalesce(index, F.lit(0)).cast("double"))
                attributes.setdefault("nominal", []).append(
                    {**attribute, "num_vals": max(len(levels[name]), 1) + 1}
                )
            else:
                encoded_cols.append(
                    F.expr(f"coalesce(double({quoted(name)}), {TREE_NULL_VALUE}d)")
                )
                attributes.setdefault("numeric", []).append(attribute)
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(encoded_cols)}}
        return dataset.select(
            "*",
            array_to_vector(F.array(*encoded_cols)).alias(
                FEATURES_COL, metadata=metadata
            ),
        )
