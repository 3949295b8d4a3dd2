"""A Parquet file source for restartable streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayline.sources.schemas import SCHEMAS
from stayline.sources.workspace import Workspace

# State grows with the subscriber count, so keep it on disk instead of the heap unless the session sets another provider.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """The input directory, batch size and trigger of a file stream.

    With an `interval` such as '5 minutes', the job keeps running. Without one, it processes all available files
    and stops, which suits scheduled runs.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming files as a stream with the input table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def start(
        self,
        df: DataFrame,
        workspace: Workspace,
        job_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of new or updated rows to `process_batch`, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode("update").option(
            "checkpointLocation", workspace.path(f"progress/{job_name}")
        )
        # A query copies the session config at startup, so the overrides can be reverted right afterwards.
        conf = workspace.spark.conf
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                conf.set(key, STATE_STORE_SETTINGS[key])
            return writer.foreachBatch(process_batch).trigger(**trigger).start()
        finally:
            for key in unset_keys:
                conf.unset(key)
