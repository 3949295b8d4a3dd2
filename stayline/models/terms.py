"""Linear model terms: standardised numeric features and indicator variables for categorical levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from stayline.domain import ID_COL, LABEL_COL, SNAPSHOT_DATE_COL, SPLIT_COL
from stayline.functions.values import explode_records, quoted, record
from stayline.operators.bounded import collect_bounded

INTERCEPT = "intercept"
NUMERIC = "numeric"
INDICATOR = "indicator"

# Identifier, provenance and label columns. They are never used as features.
ROW_KEY = "row_key"
PROVENANCE_COLUMNS = ("base_id", "copy_no", "is_synthetic", "neighbour_id", "gap")
NON_FEATURE_COLUMNS = (
    ID_COL,
    ROW_KEY,
    LABEL_COL,
    SNAPSHOT_DATE_COL,
    SPLIT_COL,
    "fold",
    "draw_no",
    *PROVENANCE_COLUMNS,
)

# Vocabularies are stored in the model. A string column with higher cardinality is an identifier, not a category.
MAX_LEVELS = 50_000


@dataclass(frozen=True)
class Term:
    """One input of a linear model, (x - center) / spread, and its weight once the model is fitted."""

    term: str
    kind: str
    feature: str = ""
    level_name: str = ""
    center: float = 0.0
    spread: float = 1.0
    weight: float = 0.0

    def value(self) -> Column:
        """Return the standardised input, or 0 if a numeric value is null or the spread is 0."""
        if self.spread == 0:
            return F.lit(0.0)
        if self.kind == NUMERIC:
            return F.expr(
                f"coalesce((double({quoted(self.feature)}) - {self.center!r}d) / {self.spread!r}d, 0d)"
            )
        scaled_one = (1 - self.center) / self.spread
        scaled_zero = (0 - self.center) / self.spread
        if self.kind == INTERCEPT:
            return F.lit(scaled_one)
        return F.when(
            F.col(quoted(self.feature)) == self.level_name, scaled_one
        ).otherwise(scaled_zero)


def feature_columns(
    df: DataFrame, data_type: type | tuple[type, ...] = (NumericType, StringType)
) -> list[str]:
    """Return the feature column names of the given data type, in schema order."""
    return [
        field.name
        for field in df.schema
        if field.name not in NON_FEATURE_COLUMNS
        and isinstance(field.dataType, data_type)
    ]


def numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric feature column names, in schema order."""
    return feature_columns(df, NumericType)


def text_features(df: DataFrame) -> list[str]:
    """Return the categorical feature column names, in schema order."""
    return feature_columns(df, StringType)


def count_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    """Count rows per level of each categorical column, in code point order. Any nulls are counted under None."""
    counts: dict[str, dict[str | None, int]] = {name: {} for name in columns}
    if columns:
        unpivoted_df = df.select(
            explode_records(record(feature=name, level=F.col(name)) for name in columns)
        )
        rows = collect_bounded(
            unpivoted_df.groupBy("feature", "level").count(),
            MAX_LEVELS,
            f"levels in {list(columns)}",
        )
        for feature, level, count in sorted(
            rows, key=lambda row: (row.level is None, row.level or "")
        ):
            counts[feature][level] = count
    return counts


def vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the distinct non-null values of each categorical column, in code point order."""
    counts = count_levels(df, columns)
    return {
        name: [level for level in levels if level is not None]
        for name, levels in counts.items()
    }


def build_unscaled_terms(
    features: Sequence[str], levels: Mapping[str, Sequence[str]]
) -> list[Term]:
    """Build one term per numeric feature and dummy-encode each feature in `levels`, dropping its first level."""
    terms = []
    for name in features:
        if name in levels:
            terms += [
                Term(f"{name}_{level}", INDICATOR, name, level)
                for level in levels[name][1:]
            ]
        else:
            terms.append(Term(name, NUMERIC, name))
    return terms
