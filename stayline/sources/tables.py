"""Read Parquet input tables, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.sources.schemas import RAW_SOURCES, SCHEMAS
from stayline.sources.workspace import Workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four raw sources with inferred schemas, so that an audit covers every column in the files."""
    return {
        name: spark.read.parquet(f"{folder}/{name}.parquet") for name in RAW_SOURCES
    }


def spread(df: DataFrame, min_task_rows: int) -> DataFrame:
    """Split a stored table into more files when needed to parallelize expensive per-row work.

    A Parquet row group is read by one task, and many tools write a whole table as a single row group. If parallelism
    can at least double with `min_task_rows` per task, the table is rewritten to the shared directory, one file per task.
    Repartitioning alone is not enough, because Spark pushes filters below it. Tables with many files are not scanned.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > n_cores:
        return df
    partition_ids_df = df.select(F.spark_partition_id().alias("split"))
    n_rows, n_nonempty_partitions = partition_ids_df.agg(
        F.count("*"), F.count_distinct("split")
    ).first()
    n_tasks = min(n_cores, n_rows // min_task_rows)
    if n_tasks < 2 * max(n_nonempty_partitions, 1):
        return df
    return Workspace.temporary(spark, "spread").write("rows", df.repartition(n_tasks))
