"""Persistent result cache that lets an interrupted job resume without repeating completed work."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.merging import hash_columns
from stayline.sources.workspace import Workspace

RUNS_METADATA_FILE = "runs.json"

CacheKey = Mapping[str, Any]


@dataclass(frozen=True)
class ResultCache:
    """File-based cache for small results. The cache key (`recipe`) holds every input that a result depends on.

    Each entry is a separate write-once file, so threads can write concurrently and a partially written entry is a
    cache miss. Entries for unused keys remain in the folder and are ignored.
    """

    folder: Workspace
    run_no: int

    @classmethod
    def start_run(cls, folder: Workspace) -> Self:
        """Open or create the cache in `folder` and increment its run number."""
        run_no = (folder.read_note(RUNS_METADATA_FILE) or 0) + 1
        folder.write_note(RUNS_METADATA_FILE, run_no)
        return cls(folder, run_no)

    def find(self, recipe: CacheKey) -> dict[str, Any] | None:
        """Return the cached result, including the `run_no` that wrote it, or None on a cache miss."""
        entry = self.folder.read_note(_entry_path(recipe))
        return entry and entry["result"]

    def record(self, recipe: CacheKey, result: Mapping[str, Any]) -> None:
        """Write a result to the cache, along with its key to aid debugging."""
        self.folder.write_note(
            _entry_path(recipe),
            {"recipe": recipe, "result": {**result, "run_no": self.run_no}},
        )


def hash_cache_key(recipe: CacheKey) -> str:
    """Return the SHA-256 hash of a cache key, independent of field order."""
    return hashlib.sha256(json.dumps(recipe, sort_keys=True).encode()).hexdigest()


def compute_table_checksum(df: DataFrame) -> str:
    """Return a checksum over all rows, independent of row order and partitioning."""
    return str(
        df.agg(F.sum(hash_columns(df.columns).cast("decimal(38, 0)"))).first()[0]
    )


def _entry_path(recipe: CacheKey) -> str:
    return f"entries/{hash_cache_key(recipe)}.json"
