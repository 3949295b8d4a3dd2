"""Helpers for composing large column expressions from Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row even if it is used repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]
