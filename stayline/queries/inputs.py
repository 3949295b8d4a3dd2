"""Access to the input tables in a data directory and the tables derived from them."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.domain import ID_COL, LABEL_COL, MAIN_MODEL, PANEL_KEY, SUBSCRIBER_KEY
from stayline.operators import (
    attributions,
    balancing,
    cleaning,
    features,
    merging,
    risk,
    sampling,
)
from stayline.plans.datasets import fit_preprocessing, run_balancing, run_selection
from stayline.plans.fits import Presets, load_or_fit
from stayline.plans.merge import PANEL
from stayline.session import map_concurrently
from stayline.sources.scratch import checkpoint
from stayline.sources.tables import read_table
from stayline.sources.workspace import Workspace


class QueryInputs:
    """Lazily builds derived tables with the default snapshot settings and reuses them within a single query."""

    spec = features.SnapshotSpec()

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def workspace(self, purpose: str, tables: Mapping[str, DataFrame]) -> Workspace:
        """Create a temporary workspace and write a job's input tables to it."""
        workspace = Workspace.temporary(self.spark, purpose)
        partition_cols = {PANEL.name: PANEL.partition_by}
        map_concurrently(
            self.spark,
            lambda name: workspace.write(
                name, tables[name], partition_cols.get(name, ())
            ),
            tables,
        )
        return workspace

    def trained_workspace(
        self, model_names: Sequence[str], presets: Presets
    ) -> Workspace:
        """Create a temporary workspace containing the fitted preprocessing steps and the named classifiers."""
        workspace = self.workspace("trained", {"train": self.train, "test": self.test})
        run_selection(workspace, forest_trees=0)
        run_balancing(workspace, compare=False)
        load_or_fit(workspace, model_names, presets)
        return workspace

    @cached_property
    def lifecycle(self) -> DataFrame:
        """Cleaned, deduplicated lifecycle rows: `subscribers` without the demographics."""
        return merging.deduplicate_by_key(
            cleaning.clean_lifecycle(self.table("churn_status")), SUBSCRIBER_KEY
        )

    @cached_property
    def subscribers(self) -> DataFrame:
        """One validated row per subscriber."""
        lifecycle = cleaning.clean_lifecycle(self.table("churn_status"))
        return merging.build_subscriber_table(
            lifecycle, cleaning.clean_demographics(self.table("sociodemo"))
        )

    @cached_property
    def usage(self) -> DataFrame:
        """Cleaned, deduplicated monthly usage: `panel` without the bundle revenue."""
        return merging.deduplicate_by_key(
            cleaning.clean_usage(self.table("monthly_agg")), PANEL_KEY
        )

    @cached_property
    def panel(self) -> DataFrame:
        """One validated row per subscriber and month."""
        usage = cleaning.clean_usage(self.table("monthly_agg"))
        return merging.build_usage_panel(
            usage, cleaning.clean_bundles(self.table("data_bundle"))
        )

    @cached_property
    def population(self) -> DataFrame:
        """Labelled lifecycle rows for subscribers who are active on the snapshot date."""
        return features.active_population(self.lifecycle, self.spec)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Features and label for each active subscriber."""
        return features.snapshot(self.subscribers, self.panel, self.spec)

    @cached_property
    def split_labels(self) -> DataFrame:
        """`split` without the feature columns, which do not affect the train/test assignment."""
        return sampling.stratified_split(
            checkpoint(self.population.select(ID_COL, LABEL_COL))
        )

    @cached_property
    def split(self) -> DataFrame:
        """The snapshot with each row's train/test assignment."""
        return checkpoint(sampling.stratified_split(self.snapshot))

    @cached_property
    def train(self) -> DataFrame:
        """The snapshot's training rows."""
        return sampling.filter_split(self.split, sampling.TRAIN)

    @cached_property
    def test(self) -> DataFrame:
        """The snapshot's test rows."""
        return sampling.filter_split(self.split, sampling.TEST)

    @cached_property
    def selected(self) -> DataFrame:
        """`split` after imputation and feature selection."""
        return fit_preprocessing(self.train).transform(self.split)

    @cached_property
    def train_selected(self) -> DataFrame:
        """The training rows of `selected`."""
        return sampling.filter_split(self.selected, sampling.TRAIN)

    @cached_property
    def test_selected(self) -> DataFrame:
        """The test rows of `selected`."""
        return sampling.filter_split(self.selected, sampling.TEST)

    @cached_property
    def train_balanced(self) -> DataFrame:
        """`train_selected` with the minority class oversampled."""
        return balancing.drop_provenance(balancing.oversample(self.train_selected))

    @cached_property
    def scores(self) -> DataFrame:
        """The latest score per subscriber and model in the score log."""
        return risk.get_latest_scores(self.table("backtest_scores"))

    @cached_property
    def main_scores(self) -> DataFrame:
        """`scores` filtered to the main model."""
        return self.scores.filter(F.col("model") == MAIN_MODEL)

    @cached_property
    def attributions(self) -> DataFrame:
        """The backtest attributions, summed per parent feature."""
        return attributions.sum_by_parent_feature(self.table("backtest_attributions"))

    @cached_property
    def main_attributions(self) -> DataFrame:
        """`attributions` filtered to the main model."""
        return self.attributions.filter(F.col("model") == MAIN_MODEL)

    @cached_property
    def catalogue(self) -> DataFrame:
        """Descriptive metadata for each feature."""
        return self.table("feature_catalogue")
