"""Helpers for logging job metrics to the `stayline` logger."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.domain import LABEL_COL
from stayline.sources.workspace import Workspace

logger = logging.getLogger("stayline")


def log_metrics(prefix: str, metrics: Mapping[str, object]) -> None:
    """Log metrics as `name=value` pairs on one line."""
    logger.info(
        "%s: %s",
        prefix,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )


def log_label_distribution(prefix: str, df: DataFrame) -> None:
    """Log the row count and positive label rate of a labelled DataFrame."""
    log_metrics(
        prefix,
        df.agg(F.count("*").alias("n_rows"), F.avg(LABEL_COL).alias("label_rate"))
        .first()
        .asDict(),
    )


def write_report_table(
    workspace: Workspace, name: str, df: DataFrame, level: int = logging.INFO
) -> None:
    """Write a report of any size as a table, and log its row count and path at `level`, or at INFO if it is empty."""
    n_rows = workspace.write(name, df).count()
    logger.log(
        level if n_rows else logging.INFO,
        "%s: n_rows=%s, path=%s",
        name,
        n_rows,
        workspace.path(name),
    )
