"""Monitor feature drift between the training population and a new population."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.drift import N_BINS, count_rows_by_bin, compute_psi
from stayline.sources.workspace import Workspace

BANDS = "drift/bands"
FEATURES = "drift/features"
SUMMARY = "drift/summary"


def run_drift(
    workspace: Workspace, baseline: DataFrame, current: DataFrame, n_bins: int = N_BINS
) -> DataFrame:
    """Write both populations' bin counts and each feature's PSI, and return the features by descending PSI."""
    counts = workspace.write(BANDS, count_rows_by_bin(baseline, current, n_bins))
    ranked_df = workspace.write(FEATURES, compute_psi(counts)).orderBy(
        F.desc("psi"), "feature"
    )
    workspace.write_csv(SUMMARY, ranked_df)
    return ranked_df
