"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from stayline.errors import ConfigurationError
from stayline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, or under the warehouse if that is unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            files.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            sc.setCheckpointDir(
                _create_folder(spark, get_persistent_folder(spark), "stayline-scratch")
            )
    return sc.getCheckpointDir()


def get_persistent_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that outlives the application, by default the warehouse.

    On a cluster, a warehouse on local disk is not shared between nodes. In that case `spark.checkpoint.dir` is used
    instead and must be set.
    """
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if spark.sparkContext.master.startswith("local") or not files.qualify_path(
        spark, warehouse_dir
    ).startswith("file:"):
        return warehouse_dir
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return configured_dir
    raise ConfigurationError(
        f"{warehouse_dir} is local to each machine; set {CHECKPOINT_SETTING} to a folder that all share"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return _create_folder(spark, get_shared_folder(spark), prefix)


def get_application_folder(spark: SparkSession, name: str) -> str:
    """Get or create the named shared directory, which is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{name}"
    with _setup_lock:
        if not files.exists(spark, path):
            files.ManagedFolder(spark, path).remove_at_exit()
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _create_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
    files.ManagedFolder(spark, path).remove_at_exit()
    return path
