"""Merge the raw CSV sources into the two tables that all downstream jobs read."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stayline.domain import ID_COL, OUTCOME_COL, PANEL_KEY, PERIOD_COL, SUBSCRIBER_KEY
from stayline.functions.values import record
from stayline.operators import cleaning, merging
from stayline.operators.bounded import create_literal_df
from stayline.operators.merging import EXTRA, MAIN
from stayline.plans.figures import log_metrics
from stayline.session import map_concurrently, run_concurrently
from stayline.sources.delivery import RawSourceFiles, read_raw_sources
from stayline.sources.scratch import checkpoint
from stayline.sources.workspace import PER_TASK, Workspace

CLEANERS = {
    "churn_status": cleaning.clean_lifecycle,
    "sociodemo": cleaning.clean_demographics,
    "monthly_agg": cleaning.clean_usage,
    "data_bundle": cleaning.clean_bundles,
}

RECONCILIATION_SCHEMA = (
    "source string, n_read long, n_no_id long, n_copies long, n_conflicting long, n_kept long, n_unmatched long, "
    "output_table string, n_output_rows long, n_output_subscribers long"
)


@dataclass(frozen=True)
class MergedTableSpec:
    """Specification of an output table: the source for each join side, its constraints and its partitioning."""

    name: str
    sources: Mapping[str, str]
    key: Sequence[str]
    required: Sequence[str] = ()
    partition_by: Sequence[str] = ()


SUBSCRIBERS = MergedTableSpec(
    "subscriber_static",
    {MAIN: "churn_status", EXTRA: "sociodemo"},
    SUBSCRIBER_KEY,
    (ID_COL, OUTCOME_COL),
)
PANEL = MergedTableSpec(
    "monthly_usage",
    {MAIN: "monthly_agg", EXTRA: "data_bundle"},
    PANEL_KEY,
    partition_by=(PERIOD_COL,),
)

# The panel's cleaned source rows are retained, partitioned by month and load, to support incremental loads. Writes
# alternate between two folders so that a failed merge leaves the active history intact. The metadata file points to
# the active folder. It is stored in the panel's directory, so overwriting the panel also deletes the pointer.
LOAD, FIRST_LOAD = "load_name", "full merge"
HISTORY_FOLDERS = ("loads", "loads_next")
LOADS_METADATA_FILE = f"{PANEL.name}/_has_loads.json"

CHANGES_COLUMN = "_changes"


def run_merge(
    source_files: RawSourceFiles,
    workspace: Workspace,
    strict: bool = False,
    keep_loads: bool = True,
) -> DataFrame:
    """Clean, validate and join the four sources, and return a row count reconciliation for each source.

    Conflicting rows with the same key are written to `quarantine/`. With `strict`, any duplicate key fails the job
    instead, before anything is written to the workspace. Existing tables are replaced only after both new tables pass
    validation. With `keep_loads`, the cleaned monthly rows start a new load history for incremental panel refreshes.
    """
    spark = workspace.spark
    tables = (SUBSCRIBERS, PANEL)
    monthly_sources = PANEL.sources.values()
    raw_sources = read_raw_sources(spark, source_files)
    scratch = Workspace.temporary(spark, "parsed")
    history_folder = next(
        folder
        for folder in HISTORY_FOLDERS
        if folder != get_active_history_folder(workspace)
    )
    # Reuse the new load history as staging for the largest sources, unless strict mode must validate before writing.
    staging = workspace if keep_loads and not strict else scratch

    def clean_source(name: str) -> _CleanedSource:
        if name in monthly_sources:
            source = _stage_load(name, raw_sources[name], staging, history_folder)
        else:
            raw_df = scratch.write(name, raw_sources[name])
            source = _CleanedSource(
                CLEANERS[name](raw_df), cleaning.count_changes(name, raw_df)
            )
        log_metrics(name, source.counts)
        return source

    sources = dict(zip(raw_sources, map_concurrently(spark, clean_source, raw_sources)))

    def join_and_validate(table: MergedTableSpec) -> DataFrame:
        joined_df = checkpoint(
            merging.outer_join_sources(
                *[sources[name].rows for name in table.sources.values()], table.key
            )
        )
        if strict:
            merging.require_no_duplicate_keys(joined_df, table.key)
        merging.require_unique_key(
            merging.select_merged_rows(joined_df), table.key, table.name, table.required
        )
        return joined_df

    validated = list(zip(tables, map_concurrently(spark, join_and_validate, tables)))
    reconciliations = map_concurrently(
        spark, lambda pair: _write_merged_table(*pair, sources, workspace), validated
    )
    if keep_loads and staging is scratch:
        workspace.write_all(
            history_folder,
            {
                n: partial(scratch.read, f"{history_folder}/{n}")
                for n in monthly_sources
            },
            [PERIOD_COL, LOAD],
        )
    if keep_loads:
        workspace.write_note(LOADS_METADATA_FILE, history_folder)
    workspace.write_note(
        "merge/cleaning_counts.json",
        {name: source.counts for name, source in sources.items()},
    )
    return workspace.write(
        "merge/accounts",
        create_literal_df(spark, sum(reconciliations, []), RECONCILIATION_SCHEMA),
    )


def get_active_history_folder(workspace: Workspace) -> str | None:
    """Return the folder holding the current panel's load history, or None if no history was retained."""
    stored_folder = workspace.read_note(LOADS_METADATA_FILE)
    return stored_folder and (
        stored_folder if stored_folder in HISTORY_FOLDERS else HISTORY_FOLDERS[0]
    )


def to_load_history(cleaned_df: DataFrame, load_name: str) -> DataFrame:
    """Convert cleaned monthly rows to the load history schema."""
    return cleaned_df.drop(*merging.MERGE_EXCLUDED_COLUMNS).withColumn(
        LOAD, F.lit(load_name)
    )


def stage_raw_sources(
    spark: SparkSession, source_files: RawSourceFiles
) -> dict[str, DataFrame]:
    """Stage the four CSV sources as temporary Parquet tables so that repeated scans do not parse them again."""
    raw_sources = read_raw_sources(spark, source_files)
    staging = Workspace.temporary(spark, "parsed")
    return dict(
        zip(
            raw_sources,
            map_concurrently(
                spark, lambda name: staging.write(name, raw_sources[name]), raw_sources
            ),
        )
    )


class _CleanedSource(NamedTuple):
    rows: DataFrame
    counts: Mapping[str, int]


def _stage_load(
    name: str, raw_df: DataFrame, staging: Workspace, history_folder: str
) -> _CleanedSource:
    """Parse, clean and stage a monthly source in one pass, with per-row flags recording what cleaning changed."""
    changes = record(**cleaning.build_change_flags(name)).alias(CHANGES_COLUMN)
    load_df = to_load_history(CLEANERS[name](raw_df, changes), FIRST_LOAD)
    staged_df = staging.write(
        f"{history_folder}/{name}", load_df, [PERIOD_COL, LOAD], PER_TASK
    )
    flags = staged_df.select(f"{CHANGES_COLUMN}.*")
    n_rows, *n_changed = flags.agg(
        F.count("*"), *map(F.count_if, flags.columns)
    ).first()
    counts = {
        "n_read": n_rows,
        "n_cleaned": n_rows,
        **dict(zip(flags.columns, n_changed)),
    }
    return _CleanedSource(staged_df.drop(CHANGES_COLUMN, LOAD), counts)


def _write_merged_table(
    table: MergedTableSpec,
    joined_df: DataFrame,
    sources: Mapping[str, _CleanedSource],
    workspace: Workspace,
) -> list[tuple]:
    """Write a merged table, quarantine conflicting source rows, and return one reconciliation row per source."""

    def write_table() -> Row:
        output_df = workspace.write(
            table.name,
            merging.select_merged_rows(joined_df),
            table.partition_by,
            PER_TASK,
        )
        return output_df.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(ID_COL).alias("n_subscribers"),
        ).first()

    def quarantine_conflicts() -> list[int]:
        # Find the duplicate keys on both sides in a single scan of the wide joined table.
        duplicate_keys = checkpoint(
            merging.find_duplicates_on_either_side(joined_df, table.key)
        )

        def quarantine_side(side: str) -> int:
            source = table.sources[side]
            conflicts = merging.find_conflicting_rows(
                sources[source].rows, duplicate_keys, table.key, side
            )
            return workspace.write(
                f"quarantine/{source}", conflicts, table.partition_by
            ).count()

        return map_concurrently(workspace.spark, quarantine_side, table.sources)

    is_retained = {side: F.col(f"{side}_kept") for side in table.sources}
    totals = joined_df.agg(
        F.count_if(is_retained[MAIN] & is_retained[EXTRA]),
        *map(F.count_if, is_retained.values()),
    )
    output_counts, conflict_counts, (n_matched, *retained_counts) = run_concurrently(
        workspace.spark, write_table, quarantine_conflicts, totals.first
    )
    log_metrics(table.name, output_counts.asDict())

    reconciliation_rows = []
    for source, n_retained, n_conflicting in zip(
        table.sources.values(), retained_counts, conflict_counts
    ):
        n_read = sources[source].counts["n_read"]
        n_cleaned = sources[source].counts["n_cleaned"]
        n_duplicates = n_cleaned - n_retained - n_conflicting
        reconciliation_rows.append(
            (
                source,
                n_read,
                n_read - n_cleaned,
                n_duplicates,
                n_conflicting,
                n_retained,
                n_retained - n_matched,
                table.name,
                *output_counts,
            )
        )
    return reconciliation_rows
