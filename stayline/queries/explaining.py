"""Queries that derive churn drivers, reasons, retention actions and narratives from the input feature attributions."""

import pkgutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.domain import DECISION_THRESHOLD, ID_COL
from stayline.errors import ModelError
from stayline.operators import attributions, dependence, explanations, risk
from stayline.plans.figures import logger
from stayline.plans.generation import HostedModelClient, generate_texts
from stayline.queries.inputs import QueryInputs
from stayline.sources.scratch import checkpoint, get_persistent_folder
from stayline.sources.workspace import Workspace

# Spark config key for the `connect` function used in hosted text generation, given as `module:function`.
GENERATOR_SETTING = "spark.stayline.textGenerator"


def grouped_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributions with indicator columns summed by parent feature."""
    return QueryInputs(spark, data_dir).attributions


def ensemble_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributions averaged across the three ensemble members."""
    return attributions.ensemble_attributions(QueryInputs(spark, data_dir).attributions)


def global_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features with the largest impact on each model's scores."""
    inputs = QueryInputs(spark, data_dir)
    return attributions.global_drivers(
        checkpoint(inputs.attributions.drop("value_num", "value_str")), inputs.catalogue
    )


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's effect on churn risk by decile or category."""
    return dependence.attribution_dependence(
        checkpoint(QueryInputs(spark, data_dir).attributions.drop(ID_COL, "n_columns"))
    )


def top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six factors for each score that has attributions."""
    inputs = QueryInputs(spark, data_dir)
    return attributions.top_factors(inputs.attributions, inputs.catalogue)


def factor_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a business-friendly description of each top factor."""
    inputs = QueryInputs(spark, data_dir)
    return _described(inputs.attributions, inputs.catalogue).drop(
        "value_num", "value_str", "shap_value"
    )


def retention_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one retention action per subscriber with attributions from the main model."""
    inputs = QueryInputs(spark, data_dir)
    factors = attributions.top_factors(inputs.main_attributions, inputs.catalogue)
    return explanations.retention_actions(
        factors, inputs.catalogue, _load_phrases(inputs)
    ).drop("model")


def narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plain-language explanation per subscriber with a score and attributions from the main model."""
    inputs = QueryInputs(spark, data_dir)
    descriptions = _described(inputs.main_attributions, inputs.catalogue)
    return explanations.narratives(
        inputs.main_scores, descriptions, _load_phrases(inputs)
    ).drop("model")


def prompt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one prompt per subscriber for an external text generator, without sending any requests."""
    inputs = QueryInputs(spark, data_dir)
    factors = attributions.top_factors(inputs.main_attributions, inputs.catalogue)
    return explanations.prompts(inputs.main_scores, factors).drop("model")


def generated_explanations(
    spark: SparkSession,
    data_dir: str,
    client: HostedModelClient | None = None,
    response_cache: Workspace | None = None,
    strict: bool = False,
) -> DataFrame:
    """Generate an explanation with one suggested action for each flagged subscriber that has attributions.

    Text is generated through `client`, which defaults to the one configured by `spark.stayline.textGenerator`.
    Responses are cached across runs in `response_cache`, by default under the session's warehouse directory. If there
    is no answer or no model is configured, falls back to the phrase book narrative; `written_by` records the source.
    With `strict`, raises if no model is configured.
    """
    if client is None and (factory_name := spark.conf.get(GENERATOR_SETTING, None)):
        client = HostedModelClient(pkgutil.resolve_name(factory_name))
    if client is None and strict:
        raise ModelError(f"No hosted model is configured; set {GENERATOR_SETTING}")
    inputs = QueryInputs(spark, data_dir)
    flagged_df = checkpoint(inputs.main_scores.filter(F.col("p") >= DECISION_THRESHOLD))
    descriptions = checkpoint(
        _described(inputs.main_attributions, inputs.catalogue).join(
            flagged_df, [ID_COL, "model"], "left_semi"
        )
    )
    prompts = explanations.prompts(flagged_df, descriptions)
    if client is None:
        logger.warning(
            "%s is not set, so all explanations come from the phrase book",
            GENERATOR_SETTING,
        )
        generated_df = prompts.withColumn("answer", F.lit(None).cast("string"))
    else:
        cache_workspace = response_cache or Workspace(
            spark, f"{get_persistent_folder(spark)}/stayline"
        )
        generated_df = generate_texts(cache_workspace, prompts, client)
    fallback_df = explanations.narratives(
        flagged_df, descriptions, _load_phrases(inputs)
    ).select(ID_COL, "explanation")
    return (
        generated_df.join(fallback_df, ID_COL)
        .join(flagged_df.select(ID_COL, "p"), ID_COL)
        .select(
            ID_COL,
            "p",
            "probability_text",
            "factor_lines",
            F.coalesce("answer", "explanation").alias("explanation"),
            F.when(F.col("answer").isNull(), "phrase_book")
            .otherwise("hosted_model")
            .alias("written_by"),
        )
    )


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's ranked outreach lists for three thresholds, with each subscriber's main reason."""
    inputs = QueryInputs(spark, data_dir)
    reasons = explanations.main_reasons(
        _described(inputs.main_attributions, inputs.catalogue)
    )
    outreach_df = risk.build_outreach_lists(
        inputs.main_scores.select(ID_COL, "model", "p")
    ).join(reasons, [ID_COL, "model"], "left")
    return outreach_df.select(
        "preset", ID_COL, "rank", "p", "feature", "clause", "n_flagged"
    )


def _described(attributions_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    checkpointed_df = checkpoint(attributions_df.drop("n_columns"))
    factors = attributions.top_factors(checkpointed_df, catalogue)
    medians = explanations.feature_medians(checkpointed_df, catalogue)
    return explanations.describe_factors(factors, medians, catalogue)


def _load_phrases(inputs: QueryInputs) -> explanations.Phrases:
    return explanations.read_phrases(inputs.table("phrase_book"))
