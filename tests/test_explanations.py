"""Tests for model explanations: descriptions, actions, narratives, prompts and text generation."""

import re
import sys
from types import SimpleNamespace

import pandas as pd
import pytest
from stayline.operators import attributions
from stayline.operators.bounded import create_literal_df
from stayline.plans.generation import RESPONSES_TABLE, HostedModelClient, generate_texts
from tests.support import assert_same_rows, collect_by_key, get_physical_plan, table

PHRASES = {
    "intro_1": "Risk:",
    "raising_1": "Up:",
    "offset_1": "But",
    "calm_1": "Calm:",
    "action_tenure_long": "Thank them.",
}


@pytest.fixture
def catalogue(spark):
    entries = [
        (
            "days",
            "tenure",
            "numeric",
            [("high", None), ("high", "old"), ("high", "ancient"), ("low", "new")],
        ),
        ("gap", "coverage", "flag", [("present", "has a gap")]),
        ("gender", "demographic", "categorical", [("F", "a woman")]),
    ]
    rows = [
        {
            "feature": name,
            "feature_order": i,
            "short_label": name.upper(),
            "category": category,
            "kind": kind,
            "clauses": clauses,
        }
        for i, (name, category, kind, clauses) in enumerate(entries)
    ]
    return table(spark, "feature_catalogue", rows)


@pytest.fixture
def grouped(spark):
    rows = [
        (-1, "days", 1095, None, 0.9),
        (-1, "days", 1095, None, 0.9),
        (-1, "gender_F", 1, "F", 0.7),
        (-1, "gender_M", 0, "F", -0.2),
        (-1, "age_group", 1, None, 0.5),
        (-1, "gap", 1, None, -0.5),
        (3, "days", 5, None, 0.0),
        (3, "gender", None, "X", float("nan")),
        (4, "gap", float("inf"), None, 0.1),
    ]
    columns = ("subscriber_id", "feature", "value_num", "value_str", "shap_value")
    return attributions.sum_by_parent_feature(
        table(
            spark,
            "backtest_attributions",
            [dict(zip(columns, row), model="m") for row in rows],
        )
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_grouping_uses_two_shuffles_and_ensemble_adds_two(data):
    plans = [
        get_physical_plan(df)
        for df in (
            data.attributions,
            attributions.ensemble_attributions(data.attributions),
        )
    ]
    assert [plan.count(") Exchange") for plan in plans] == [
        2,
        4,
    ] and "Join" not in plans[1]
    # The shuffle key includes the value columns, so one id's raw rows are spread across partitions until aggregation.
    assert re.search(r"hashpartitioning\([^)]*shap_value", plans[0])


def test_top_factors_break_ties_by_catalogue_order_with_unlisted_features_last(
    grouped, catalogue
):
    top_factors_df = (
        attributions.top_factors(grouped, catalogue)
        .where("subscriber_id = -1")
        .select("rank", "feature", "shap_value")
    )
    assert_same_rows(
        top_factors_df,
        [(1, "days", 0.9), (2, "gap", -0.5), (3, "gender", 0.5), (4, "age_group", 0.5)],
    )


def test_deduplicates_prompts_and_retries_failures_on_next_run(spark, workspace):
    # Prompts and responses are synthetic test data; no external requests are made.
    prompts_df = create_literal_df(
        spark,
        [(1, "same"), (2, "same"), (3, "hard")],
        "subscriber_id long, prompt string",
    )

    def generate_answers(responses: dict) -> dict:
        client = HostedModelClient(
            lambda _: lambda prompt, _: responses[prompt],
            n_passes=1,
            first_pause=0,
            chunk_prompts=1,
        )
        return {
            key: row.answer
            for key, row in collect_by_key(
                generate_texts(workspace, prompts_df, client), "subscriber_id"
            ).items()
        }

    assert generate_answers({"same": " first "}) == {
        1: " first ",
        2: " first ",
        3: None,
    }
    assert generate_answers({"same": "again", "hard": "second"}) == {
        1: " first ",
        2: " first ",
        3: "second",
    }
    assert_same_rows(
        workspace.read(RESPONSES_TABLE).drop("prompt_key"),
        [(" first ", None), (None, "KeyError"), ("second", None)],
    )


def test_all_prompts_succeed_after_service_recovers(spark, workspace, tmp_path):
    # The fake service fails its first 50 requests and counts requests by logging one byte for each.
    request_log = tmp_path / "requests"

    def complete(prompt: str, max_tokens: int) -> str:
        with request_log.open("ab") as file:
            file.write(b".")
            if file.tell() <= 50:
                raise ConnectionError
        return f"{prompt} in {max_tokens} tokens"

    client = HostedModelClient(lambda _: complete, n_connections=1, first_pause=0)
    actual_df = generate_texts(
        workspace, spark.range(1_000).selectExpr("string(id) as prompt"), client
    )
    assert_same_rows(
        actual_df, [(str(key), f"{key} in 400 tokens") for key in range(1_000)]
    )
    assert request_log.stat().st_size == 1_050


def make_client_with_outage(
    start: float, duration_seconds: float, **options
) -> HostedModelClient:
    """Create a client for a fake service with an outage on a simulated clock. The outage also breaks open connections."""
    clock = SimpleNamespace(now=0.0, pauses=[])
    clock.monotonic = lambda: clock.now

    def sleep(delay: float) -> None:
        clock.pauses.append(delay)
        clock.now += delay

    def connect(_):
        opened_at = clock.now

        def complete(prompt: str, _) -> str:
            clock.now += 0.5
            if prompt == "poison" or (
                clock.now > start and opened_at < start + duration_seconds
            ):
                raise ConnectionError
            return prompt.upper()

        return complete

    clock.sleep = sleep
    return HostedModelClient(connect, clock=clock, **options)


def collect_responses(client: HostedModelClient, prompts: list[str]) -> pd.DataFrame:
    return pd.concat(
        client.ask_all([pd.DataFrame({"prompt_key": prompts, "prompt": prompts})])
    ).set_index("prompt_key")


@pytest.mark.parametrize(("n_prompts", "start"), [(1, 0), (1_000, 0), (1_000, 20)])
def test_all_prompts_succeed_despite_ten_minute_outage(
    spark, workspace, n_prompts, start
):
    prompts_df = spark.range(n_prompts).selectExpr("concat('p', id) as prompt")
    actual_df = generate_texts(
        workspace, prompts_df, make_client_with_outage(start, 600, n_passes=1)
    )
    assert_same_rows(actual_df, [(f"p{key}", f"P{key}") for key in range(n_prompts)])


def test_backoff_is_capped_and_stops_when_outage_budget_is_exhausted():
    client = make_client_with_outage(1, 1e9, max_pause=8, outage_budget=100)
    assert (
        collect_responses(client, ["a", "b", "c", "d"])["error"].tolist()
        == [None] * 2 + ["unreachable: ConnectionError"] * 2
    )
    assert client.clock.pauses[:5] == [1, 2, 4, 8, 8] and 100 <= client.clock.now <= 110


def test_poison_prompt_does_not_block_other_prompts():
    assert collect_responses(make_client_with_outage(1e9, 0), ["poison", "a"])[
        "answer"
    ].to_dict() == {"a": "A", "poison": None}


def test_persistent_outage_stops_requests_and_next_run_resumes(
    spark, workspace, caplog
):
    prompts_df = spark.range(40).selectExpr("concat('p', id) as prompt")
    assert (
        generate_texts(
            workspace, prompts_df, make_client_with_outage(0, 1e9, chunk_prompts=20)
        )
        .dropna()
        .isEmpty()
    )
    assert (
        "no reply for 3600 seconds" in caplog.text
        and workspace.read(RESPONSES_TABLE).count() < 40
    )
    assert (
        generate_texts(workspace, prompts_df, make_client_with_outage(1e9, 0))
        .dropna()
        .count()
        == 40
    )
