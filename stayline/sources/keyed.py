"""Merge-on-read upserts for plain Parquet, with a cost that scales with batch size rather than table size."""

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.errors import SourceError
from stayline.functions.values import union_all
from stayline.operators.bounded import create_literal_df, semi_join_with_pushdown
from stayline.sources import files
from stayline.sources.workspace import Workspace

VERSION_COLUMN = "_version"
PART_PREFIX = "part_"
MAX_DELTAS = 16

# Deltas are compacted together until they reach this fraction of the base row count, then merged into the base.
COMPACTION_RATIO = 0.25

# How long to retain files replaced by compaction, since readers may still be using them.
RETENTION = timedelta(days=1)


class TablePart(NamedTuple):
    """Metadata for one write: its directory label, the latest upsert version it includes, and its row count."""

    label: str
    version: int
    n_rows: int

    @property
    def folder(self) -> str:
        """The part's directory name, relative to the table root."""
        return f"{PART_PREFIX}{self.label}"


class Manifest(NamedTuple):
    """Table state after `number` commits: the live parts, and when each other directory was retired (epoch seconds)."""

    number: int
    parts: Sequence[TablePart]
    retired: Mapping[str, float]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null key, supporting a single writer and concurrent readers.

    Data is stored as a base and a few deltas, each sorted by key. An upsert adds one delta, and reads deduplicate the
    keys found in deltas: the row with the highest `precedence` values is kept, with ties going to the latest upsert.

    Each write creates an immutable directory that becomes visible once the manifest lists it, so readers never see
    partial writes and an interrupted upsert needs no recovery. `read` returns a snapshot that stays valid for at least
    `retention`, regardless of later writes. After that period, a commit deletes the unreferenced directories written
    by this instance. Directories from earlier runs are never deleted; `folders` reports which are safe to remove.
    """

    workspace: Workspace
    name: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    max_deltas: int = MAX_DELTAS
    retention: timedelta = RETENTION
    _written: dict[str, files.ManagedFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the number of committed upserts."""
        return max((part.version for part in self._manifest().parts), default=0)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        base_df, *delta_dfs = map(self._rows, self._parts())
        if not delta_dfs:
            return base_df.drop(VERSION_COLUMN)
        updates_df = union_all(delta_dfs)
        key = list(self.key)
        merged_df = self._resolved(
            base_df.join(updates_df, key, "left_semi").unionByName(updates_df)
        )
        return (
            base_df.join(updates_df, key, "left_anti")
            .unionByName(merged_df)
            .select(base_df.drop(VERSION_COLUMN).columns)
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the previous and current rows for keys upserted after `version`, or None if it was compacted away."""
        parts = self._parts()
        if version not in [part.version for part in parts]:
            return None
        history_df = union_all(
            self._rows(part) for part in parts if part.version <= version
        )
        updates_df = union_all(
            [
                history_df.limit(0),
                *(self._rows(part) for part in parts if part.version > version),
            ]
        )
        previous_df = self._resolved(
            semi_join_with_pushdown(history_df, updates_df, self.key)
        )
        return previous_df.drop(VERSION_COLUMN), self._resolved(
            previous_df.unionByName(updates_df)
        ).drop(VERSION_COLUMN)

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows of `df`, whose keys must be unique. The first upsert creates the base."""
        if len(self._manifest().parts) > self.max_deltas:
            base, *deltas = self._parts()
            should_rewrite_base = (
                sum(delta.n_rows for delta in deltas) >= COMPACTION_RATIO * base.n_rows
            )
            self._merge_parts(n_kept=0 if should_rewrite_base else 1)
        version = self.version() + 1
        self._commit(
            self._manifest().parts,
            df.withColumn(VERSION_COLUMN, F.lit(version).cast("bigint")),
            version,
        )

    def compact(self) -> None:
        """Rewrite the table as a single base with no deltas."""
        self._merge_parts(n_kept=0)

    def folders(self) -> DataFrame:
        """List each directory's `path` and `state`: 'live', 'retained' (for readers) or 'expired' (safe to delete)."""
        manifest = self._manifest()
        rows = [
            (self._path(part.folder), "live", part.version, part.n_rows)
            for part in manifest.parts
        ]
        for folder, retired_at in self._unused(
            manifest.parts, manifest.retired
        ).items():
            rows.append(
                (
                    self._path(folder),
                    "expired" if self._has_expired(retired_at) else "retained",
                    None,
                    None,
                )
            )
        return create_literal_df(
            self.workspace.spark,
            rows,
            "path string, state string, version long, n_rows long",
        )

    def _merge_parts(self, n_kept: int) -> None:
        parts = self._parts()
        self._commit(
            parts[:n_kept],
            self._resolved(union_all(map(self._rows, parts[n_kept:]))),
            parts[-1].version,
        )

    def _commit(
        self, unchanged_parts: Sequence[TablePart], df: DataFrame, version: int
    ) -> None:
        prev_manifest = self._manifest()
        new_part = TablePart(f"{version}_{uuid.uuid4().hex[:12]}", version, 0)
        self._written[new_part.folder] = files.ManagedFolder(
            self.workspace.spark, self._path(new_part.folder)
        )
        written_df = self.workspace.write(
            f"{self.name}/{new_part.folder}", df.orderBy(*self.key)
        )
        parts = [*unchanged_parts, new_part._replace(n_rows=written_df.count())]

        for folder, retired_at in prev_manifest.retired.items():
            if folder in self._written and self._has_expired(retired_at):
                self._written.pop(folder).remove()
        # Alternate between two manifest files so the previous one stays intact while the next is written.
        manifest = Manifest(
            prev_manifest.number + 1, parts, self._unused(parts, prev_manifest.retired)
        )
        self.workspace.write_note(
            f"{self.name}/manifest_{prev_manifest.number % 2}.json", manifest._asdict()
        )

    def _unused(
        self, parts: Sequence[TablePart], retired: Mapping[str, float]
    ) -> dict[str, float]:
        """Map directories not in `parts`, including interrupted writes, to when they were first seen unreferenced."""
        existing = set(
            files.list_names(
                self.workspace.spark, self.workspace.path(self.name), PART_PREFIX
            )
        )
        return {
            folder: retired.get(folder, time.time())
            for folder in existing - {part.folder for part in parts}
        }

    def _has_expired(self, retired_at: float) -> bool:
        return time.time() - retired_at >= self.retention.total_seconds()

    def _manifest(self) -> Manifest:
        manifests = filter(
            None,
            (
                self.workspace.read_note(f"{self.name}/manifest_{slot}.json")
                for slot in (0, 1)
            ),
        )
        latest = max(
            manifests,
            key=lambda manifest: manifest["number"],
            default={"number": 0, "parts": []},
        )
        return Manifest(
            latest["number"],
            [TablePart(*part) for part in latest["parts"]],
            latest.get("retired", {}),
        )

    def _parts(self) -> Sequence[TablePart]:
        if parts := self._manifest().parts:
            return parts
        raise SourceError(
            f"No table at {self.workspace.path(self.name)}; run the job that writes it first."
        )

    def _path(self, folder: str) -> str:
        return self.workspace.path(f"{self.name}/{folder}")

    def _rows(self, part: TablePart) -> DataFrame:
        return self.workspace.read(f"{self.name}/{part.folder}")

    def _resolved(self, df: DataFrame) -> DataFrame:
        order_cols = dict.fromkeys(
            [*self.precedence, VERSION_COLUMN, *df.drop(*self.key).columns]
        )
        deduplicated_df = df.groupBy(*self.key).agg(
            F.max(F.struct(*order_cols)).alias("winner")
        )
        return deduplicated_df.select(*self.key, "winner.*").select(df.columns)
