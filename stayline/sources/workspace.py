"""Storage for the tables, reports and models that jobs produce."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayline.errors import SourceError
from stayline.session import map_concurrently
from stayline.sources import delivery, files
from stayline.sources.scratch import get_application_folder, create_scratch_folder

SCHEMA_FILE = "_schema.json"
SUCCESS_MARKER = "_SUCCESS"

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Layouts for partitioned writes: shuffle each partition into a few files, or write one file per task and partition.
GATHERED, PER_TASK = "gathered", "per task"


@dataclass(frozen=True)
class Workspace:
    """Named datasets under one root directory.

    A sidecar schema file is written after a dataset's files are committed. It marks the dataset as complete,
    preserves column order and types across partitioned writes, and allows an empty dataset to be read back.
    Workspaces with the same `model_root` share their fitted classifiers, which are stored by version.
    """

    spark: SparkSession
    root: str
    model_root: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str) -> Self:
        """Create a workspace in shared scratch space that is deleted when the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark, prefix),
            get_application_folder(spark, "models"),
        )

    def model_store(self) -> Self:
        """Return the workspace that stores fitted classifiers."""
        return type(self)(self.spark, self.model_root or self.path("models"))

    def path(self, name: str) -> str:
        """Return the path of a dataset."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a dataset has been completely written."""
        return self._schema(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a complete Parquet table. Tables written by other tools must have a `_SUCCESS` marker."""
        schema = self._schema(name)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(self.path(name)).to(schema)
        if not files.exists(self.spark, self.path(name)):
            raise SourceError(
                f"No table at {self.path(name)}; run the job that writes it first."
            )
        has_schema_file, has_marker = (
            files.exists(self.spark, self.path(f"{name}/{n}"))
            for n in (SCHEMA_FILE, SUCCESS_MARKER)
        )
        if has_schema_file or not has_marker:
            raise SourceError(
                f"The table at {self.path(name)} is unfinished; run the job that writes it again."
            )
        return self.spark.read.parquet(self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: str = GATHERED,
    ) -> DataFrame:
        """Overwrite an entire Parquet table and read it back.

        `PER_TASK` avoids a full shuffle. It works best with large tasks and few partitions.
        """
        return self._overwrite(name, df, partition_by, "static", layout)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` and return the full table.

        Dynamic partition overwrite is not atomic, so the table is marked incomplete during the write.
        """
        self.write_note(f"{name}/{SCHEMA_FILE}", None)
        return self._overwrite(name, df, partition_by, "dynamic", GATHERED)

    def write_partition(
        self,
        name: str,
        df: DataFrame,
        column: str,
        value: date | int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite one partition with `df`, which may be empty. Every row must have `column` equal to `value`."""
        partition_path = (
            f"{self.path(name)}/{column}={NULL_PARTITION if value is None else value}"
        )
        writer = (
            df.drop(column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*partition_by).parquet(partition_path)
        self._note_schema(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a Parquet table."""
        df.write.mode("append").parquet(self.path(name))
        self._note_schema(name, df)

    def write_all(
        self,
        folder: str,
        builders: Mapping[str, Callable[[], DataFrame]],
        partition_by: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, then read them back."""

        def write_table(name: str) -> DataFrame:
            return self.write(f"{folder}/{name}", builders[name](), partition_by)

        return dict(zip(builders, map_concurrently(self.spark, write_table, builders)))

    def write_csv(self, name: str, report_df: DataFrame) -> None:
        """Write a small report, such as one row per model or term, as a single CSV file with a header."""
        delivery.write_csv(report_df.coalesce(1), self.path(name), "overwrite")
        self._note_schema(name, report_df)

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write nested rows as UTF-8 JSON Lines and read them back."""
        df.write.mode("overwrite").json(
            self.path(name), encoding="UTF-8", ignoreNullFields=False
        )
        self._note_schema(name, df)
        return self.read_json(name)

    def read_json(self, name: str) -> DataFrame:
        """Read a dataset written by `write_json`."""
        schema = self._schema(name)
        if schema is None:
            raise SourceError(f"No complete JSON dataset at {self.path(name)}")
        return self.spark.read.schema(schema).json(self.path(name), mode="FAILFAST")

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON value, such as settings or counts, to a single file."""
        files.write_note(self.spark, self.path(name), content)

    def read_note(self, name: str) -> Any:
        """Read a JSON value written by `write_note`. Return None if the file is missing or truncated."""
        return files.read_note(self.spark, self.path(name))

    def _overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
        layout: str,
    ) -> DataFrame:
        # Rebalance to write few files per partition while still splitting skewed partitions.
        output_df = (
            df.hint("rebalance", *partition_by)
            if partition_by and layout == GATHERED
            else df
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_by).parquet(self.path(name))
        self._note_schema(name, df)
        return self.read(name)

    def _note_schema(self, name: str, df: DataFrame) -> None:
        self.write_note(f"{name}/{SCHEMA_FILE}", df.schema.toNullable().jsonValue())

    def _schema(self, name: str) -> StructType | None:
        schema_json = self.read_note(f"{name}/{SCHEMA_FILE}")
        return None if schema_json is None else StructType.fromJson(schema_json)
