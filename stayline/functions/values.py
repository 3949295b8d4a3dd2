"""Helpers for null handling, log transforms and unpivoting columns into rows."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(column: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(column != "", column)


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison is enough."""
    return F.when(F.abs(column) < math.inf, column)


def missing_to_null(field: StructField) -> Column:
    """Return the field's column with NaN or empty strings, depending on its data type, replaced by null."""
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        return empty_to_null(column)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.nanvl(column, F.lit(None))
    return column


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null in every column."""
    return df.select(*[missing_to_null(field).alias(field.name) for field in df.schema])


def log1p_clipped(column: Column) -> Column:
    """Return ln(1 + max(x, 0)), treating null as 0."""
    return F.log1p(F.greatest(column, F.lit(0.0)))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, rounded half to even to two decimals."""
    return F.bround(F.try_divide(numerator * 100.0, denominator), 2)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, added left to right, or 0 if there are none."""
    return reduce(operator.add, columns, F.lit(0))


def record(**fields: object) -> Column:
    """Build a struct with the given field names. Non-column values become literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column], schema: str | None = None) -> Column:
    """Return a generator expression that explodes each input row into one row per struct in `records`.

    Pass the struct fields as `schema` if `records` may be empty, since they cannot be inferred in that case.
    """
    struct_array = F.array(*records)
    return F.inline(
        struct_array.cast(f"array<struct<{schema}>>") if schema else struct_array
    )


def aggregate_to_rows(df: DataFrame, records: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single pass over `df`."""
    return df.agg(F.array(*records).alias("records")).select(F.inline("records"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
