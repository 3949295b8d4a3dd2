"""Data quality audit of the raw sources, before any cleaning."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from stayline.operators import audit
from stayline.sources.schemas import RAW_KEYS
from stayline.sources.workspace import Workspace


def run_audit(sources: audit.SourceTables, workspace: Workspace) -> DataFrame:
    """Write all check results and a few example rows under `audit/`, and return their metrics in long format.

    Data quality issues never fail the job. `sources` come from `merge.stage_raw_sources` or `tables.read_raw_tables`.
    """
    lifecycle = sources[audit.LIFECYCLE_SOURCE]
    checks = {
        "lifecycle_gaps": partial(
            audit.lifecycle_gaps, lifecycle, sources["monthly_agg"]
        ),
        "duplicate_keys": partial(audit.duplicate_keys, sources, RAW_KEYS),
        "table_profile": partial(audit.table_profile, sources),
        "date_column_profile": partial(audit.date_column_profile, sources),
        "label_date_audit": partial(audit.label_date_audit, lifecycle),
        "raw_labels": partial(audit.raw_labels, lifecycle),
        "tenure_column_profile": partial(audit.tenure_levels, sources),
        "chronology_violations": partial(audit.chronology_violations, lifecycle),
        "key_overlap": partial(audit.key_overlap, sources),
        "examples/missing_id": partial(audit.null_key_example, lifecycle),
    }
    for name, table in sources.items():
        checks[f"examples/repeated_key_{name}"] = partial(
            audit.repeated_key_example, table, RAW_KEYS[name]
        )
    if any(audit.find_tenure_columns(table, NumericType) for table in sources.values()):
        checks["tenure_column_summary"] = partial(audit.tenure_numbers, sources)
    return workspace.write(
        "audit/report", audit.build_audit_report(workspace.write_all("audit", checks))
    )
