"""Linear models represented as lists of terms, with scoring and exact SHAP values as column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import ID_COL
from stayline.errors import ModelError
from stayline.functions.values import sum_columns, explode_records, record
from stayline.models.terms import (
    INDICATOR,
    INTERCEPT,
    NUMERIC,
    Term,
    numeric_features,
    text_features,
)
from stayline.operators.bounded import collect_bounded
from stayline.sources.schemas import SCHEMAS

MAX_TERMS = 10_000


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class LinearModel:
    """A model whose log-odds are the weighted sum of its terms."""

    terms: Sequence[Term]

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> Self:
        """Load a model from a table with one row per term."""
        rows = collect_bounded(
            terms_df.select(SCHEMAS["linear_terms"].names), MAX_TERMS, "linear terms"
        )
        return cls(
            sorted((Term(**row.asDict()) for row in rows), key=lambda term: term.term)
        )

    def check(self, df: DataFrame) -> None:
        """Raise `ModelError` unless every term is well formed and references a feature of the right type."""
        features_by_kind = {NUMERIC: numeric_features(df), INDICATOR: text_features(df)}
        for term in self.terms:
            if term.kind not in (INTERCEPT, *features_by_kind):
                raise ModelError(
                    f"Term {term.term!r} has the unknown kind {term.kind!r}"
                )
            if (
                term.kind in features_by_kind
                and term.feature not in features_by_kind[term.kind]
            ):
                raise ModelError(
                    f"Term {term.term!r} needs the unknown {term.kind} feature {term.feature!r}"
                )
            if not all(
                value is not None and math.isfinite(value)
                for value in (term.center, term.spread, term.weight)
            ):
                raise ModelError(
                    f"Term {term.term!r} holds a number that is not finite"
                )

    def margin(self) -> Column:
        """Return the log-odds as a column expression."""
        return sum_columns(term.value() * term.weight for term in self.terms).cast(
            "double"
        )

    def margins(self, df: DataFrame) -> DataFrame:
        """Return the ID and log-odds of every row."""
        self.check(df)
        return df.select(ID_COL, self.margin().alias("margin"))

    def attributions(
        self,
        df: DataFrame,
        background_df: DataFrame,
        passthrough_cols: Sequence[str] = (ID_COL,),
    ) -> DataFrame:
        """Return each feature's contribution to a row's log-odds, relative to the mean over `background_df`.

        These are the model's exact Shapley values. A categorical feature's indicator terms are summed. If
        `background_df` is empty there is no baseline, so the result is empty.
        """
        self.check(df)
        values = [term.value() for term in self.terms]
        n_background, *means = background_df.agg(
            F.count("*"), *map(F.avg, values)
        ).first()
        contributions, base_value = {}, 0.0
        for term, value, mean in zip(self.terms, values, means):
            base_value += term.weight * (mean or 0.0)
            if term.kind != INTERCEPT:
                contributions.setdefault(term.feature, []).append(
                    (value - (mean or 0.0)) * term.weight
                )
        shap_records = [
            record(feature=name, shap_value=sum_columns(exprs))
            for name, exprs in contributions.items()
        ]
        exploded_shap = explode_records(
            shap_records, "feature string, shap_value double"
        )
        return df.filter(F.lit(n_background > 0)).select(
            *passthrough_cols, exploded_shap, F.lit(base_value).alias("base_value")
        )
