"""Train, version and load classifiers.

A model version is a hash of the training data, the hyperparameters and the seed. Each model is saved under its version,
so it is reused only while all three are unchanged, and every score and report can be traced back to its model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from stayline.domain import ENSEMBLE, ENSEMBLE_MEMBERS, LOGISTIC, SEED
from stayline.errors import ModelError, SourceError
from stayline.models.boosting import BoostedTrees
from stayline.models.classifiers import (
    BOOSTING_PRESETS,
    BoostingSettings,
    TrainingSet,
    fit_boosted,
    fit_logistic,
    get_tree_count,
)
from stayline.models.terms import feature_columns
from stayline.operators.bounded import create_literal_df
from stayline.plans.datasets import PREPROCESSING_METADATA_PATH
from stayline.plans.ledger import hash_cache_key, compute_table_checksum
from stayline.session import map_concurrently
from stayline.sources.workspace import Workspace

Presets = Mapping[str, BoostingSettings]

TRAINING_TABLE = "train_balanced"
TUNING_RESULTS_PATH = "tuning/best_settings.json"


@dataclass(frozen=True)
class FittedModels:
    """Fitted classifiers keyed by name, with their versions and required features."""

    models: Mapping[str, PipelineModel]
    versions: Mapping[str, str]
    features: Sequence[str]

    def identities(self, spark: SparkSession) -> DataFrame:
        """Return each model's version, tree count and settings, plus an ensemble row if the models form the ensemble."""
        rows = [
            (
                name,
                self.versions[name],
                get_tree_count(model),
                _get_scalar_params(model),
            )
            for name, model in self.models.items()
        ]
        if set(self.models) == set(ENSEMBLE_MEMBERS):
            rows.append(
                (
                    ENSEMBLE,
                    _compute_model_version(ENSEMBLE, self.versions),
                    None,
                    [("members", ",".join(self.models))],
                )
            )
        return create_literal_df(
            spark,
            rows,
            "model string, model_version string, n_trees int, settings map<string, string>",
        )


def load_or_fit(
    workspace: Workspace,
    names: Sequence[str],
    presets: Presets | None = None,
    seed: int = SEED,
    refit: bool = False,
) -> FittedModels:
    """Load or fit the named classifiers for `train_balanced` and register them as the workspace's current models.

    A model is fitted and saved if its version is not in the model store or `refit` is set. Tuned settings override
    `presets`. Without `presets`, a model reuses the settings and seed from its last training run.
    """
    spark = workspace.spark
    store = workspace.model_store()
    train_df = workspace.read(TRAINING_TABLE)
    inputs = _get_fit_inputs(workspace)
    settings = load_current_settings(workspace, presets or BOOSTING_PRESETS)

    def build_config(name: str) -> dict:
        requested = {
            "settings": asdict(settings[name]) if name in settings else None,
            "seed": seed,
        }
        return {
            **(
                (None if presets else workspace.read_note(_current_metadata_path(name)))
                or requested
            ),
            **inputs,
        }

    configs = {name: build_config(name) for name in names}
    versions = {name: _compute_model_version(name, configs[name]) for name in names}
    names_to_fit = [
        name
        for name in names
        if refit or store.read_note(f"{versions[name]}/_recipe.json") is None
    ]
    train = TrainingSet.of(train_df) if names_to_fit else None

    def load_or_fit_model(name: str) -> PipelineModel:
        if name not in names_to_fit:
            return PipelineModel.load(store.path(versions[name]))
        if name == LOGISTIC:
            model = fit_logistic(train)
        else:
            model = fit_boosted(
                train,
                BoostingSettings(**configs[name]["settings"]),
                configs[name]["seed"],
            )
        model.write().overwrite().save(store.path(versions[name]))
        store.write_note(f"{versions[name]}/_recipe.json", configs[name])
        return model

    models = dict(zip(names, map_concurrently(spark, load_or_fit_model, names)))
    for name in names:
        workspace.write_note(_current_metadata_path(name), configs[name])
    return FittedModels(models, versions, inputs["features"])


def load_current_models(workspace: Workspace, names: Sequence[str]) -> FittedModels:
    """Load the workspace's current classifiers. Raises if the preprocessing or training data changed after fitting."""
    configs = {
        name: workspace.read_note(_current_metadata_path(name)) for name in names
    }
    inputs = _get_fit_inputs(workspace)
    if missing := [name for name in names if configs[name] is None]:
        raise SourceError(
            f"No saved models {missing} in {workspace.root}; train them first."
        )
    if stale := [name for name in names if configs[name] | inputs != configs[name]]:
        raise ModelError(
            f"The models {stale} are older than their preparation or training rows; train them again."
        )
    versions = {name: _compute_model_version(name, configs[name]) for name in names}
    store = workspace.model_store()
    models = map_concurrently(
        workspace.spark,
        lambda name: PipelineModel.load(store.path(versions[name])),
        names,
    )
    return FittedModels(
        dict(zip(names, models)), versions, configs[names[0]]["features"]
    )


def load_current_settings(workspace: Workspace, presets: Presets) -> Presets:
    """Return the presets, overridden by the results of the latest tuning run."""
    tuned = workspace.read_note(TUNING_RESULTS_PATH) or {}
    return {
        **presets,
        **{
            model: BoostingSettings(**result["settings"])
            for model, result in tuned.items()
        },
    }


def _get_fit_inputs(workspace: Workspace) -> dict:
    """Return the preprocessing metadata, plus the training table's features and checksum if the table exists."""
    inputs = {"preparation": workspace.read_note(PREPROCESSING_METADATA_PATH)}
    if workspace.has(TRAINING_TABLE):
        train_df = workspace.read(TRAINING_TABLE)
        inputs |= {
            "features": feature_columns(train_df),
            "rows": compute_table_checksum(train_df),
        }
    return inputs


def _compute_model_version(name: str, config: Mapping) -> str:
    # Preprocessing only affects the model through the training data, so exclude it from the hash.
    cache_key = {key: value for key, value in config.items() if key != "preparation"}
    return f"{name}-{hash_cache_key(cache_key)[:16]}"


def _current_metadata_path(name: str) -> str:
    return f"models/{name}.json"


def _get_scalar_params(model: PipelineModel) -> list[tuple[str, str]]:
    classifier = model.stages[-1]
    values = {
        param.name: classifier.getOrDefault(param)
        for param in classifier.params
        if classifier.isSet(param)
    }
    if isinstance(classifier, BoostedTrees):
        values = values["settings"]
    return [
        (name, str(value))
        for name, value in values.items()
        if not isinstance(value, list)
    ]
