"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting in the cascade."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from stayline.llm import quality, queries
from stayline.llm.quality import RuleCascade, QualityRule, CascadeStage
from stayline.llm.statements import DOCUMENT_QUALITY_SQL
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

FIXED_ORDER_CASCADE = RuleCascade(
    [CascadeStage(rule) for rule in quality.RULES], queries.QUALITY_METRICS
)


def reference_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_random_and_long_texts(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "A",
        "é#",
        "🧠",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "\x85",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\nx\r\nx\n \n \nx",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(300)
    ]
    # With this many distinct trigrams, some of their 32-bit hashes collide.
    texts += [" ".join(map(str, range(300_000))), "on and " * 100_000, "x" * 2_000_000]
    result_df = FIXED_ORDER_CASCADE.judge(make_documents(spark, texts)).select(
        "doc_id", *queries.QUALITY_METRICS
    )
    assert_same_rows(
        result_df,
        [(doc_id, *reference_measures(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    lines = [prose(seed, 12) for seed in range(12)]
    text_by_rule = {
        None: "\n".join(lines),
        "too_short": prose(1, 49),
        "repeated_words": " ".join(lines[:3] * 2),
        "word_length": " ".join(
            line.replace(" ", "") for line in map(prose, range(60), [3] * 60)
        ),
        "symbols": "\n".join(f"<{line}>" for line in lines),
        "few_letters": " ".join([*lines, *map(str, range(1_000, 1_040))]),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullets": "\n".join(f" • {line}" for line in lines),
        "ellipses": "\n".join(f"{line}… " for line in lines),
    }
    docs = make_documents(spark, list(text_by_rule.values()))
    assert_same_rows(
        FIXED_ORDER_CASCADE.judge(docs).select("doc_id", "rejected_by"),
        enumerate(text_by_rule),
    )
    assert_same_rows(
        RuleCascade.calibrate(docs).keep(docs.union(docs)),
        docs.where("doc_id = 0").collect() * 2,
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def starts_with(digits: str):
        return lambda text: text.whole.rlike(f"^[{digits}]")

    rules = [
        QualityRule("never", lambda text: F.lit(None).cast("boolean")),
        QualityRule(
            "slow",
            lambda text: (text["n_repeat_words"] >= 0) & starts_with("0-7")(text),
        ),
        QualityRule("covered", starts_with("0")),
        QualityRule("quick", starts_with("0-6")),
    ]
    docs = make_documents(
        spark,
        [
            f"{doc_id % 10} {prose(doc_id, 3_000)}"[: 20 if doc_id % 10 < 7 else None]
            for doc_id in range(1_500)
        ],
    )
    stages = RuleCascade.calibrate(docs, rules).stages
    assert [
        stage.rule.name for stage in stages if stage.rule.name in ("quick", "slow")
    ] == ["quick", "slow"]
    assert {stage.rule.name: stage.selectivity for stage in stages}[
        "slow"
    ] == pytest.approx(1 / 3)
    assert (
        stages[-1].selectivity == 0
        and max(stages, key=lambda stage: stage.cost).rule.name == "slow"
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "fragile", lambda text: F.assert_true(text["n_words"] >= 50).isNotNull()
    )
    docs = make_documents(spark, ["too short", prose(1, 80)]).repartition(1)
    assert (
        RuleCascade([CascadeStage(quality.TOO_SHORT), CascadeStage(raising_rule)])
        .keep(docs)
        .count()
        == 1
    )
    with pytest.raises(SparkRuntimeException):
        RuleCascade([CascadeStage(raising_rule), CascadeStage(quality.TOO_SHORT)]).keep(
            docs
        ).count()


def test_handles_null_ids_duplicates_empty_input_and_no_rules(spark):
    docs = with_conflicting_columns(
        create_literal_df(
            spark,
            [(None, None), (1, prose(1, 60)), (1, prose(1, 60))],
            DOCUMENTS_SCHEMA,
        )
    )
    docs = docs.withColumns(
        dict.fromkeys(["verdict", "kept", "trial", "n_words"], F.lit("extra"))
    )
    cascade = RuleCascade.calibrate(docs.limit(0))
    assert [stage.rule for stage in cascade.stages] == list(
        quality.RULES
    ) and cascade.judge(docs.limit(0)).isEmpty()
    assert_same_rows(
        cascade.judge(docs),
        [(None, "too_short", False), (1, None, True), (1, None, True)],
    )
    assert_same_rows(RuleCascade.calibrate(docs, rules=[]).keep(docs), docs)


def test_document_quality_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, each_data_dir
):
    result_df = queries.document_quality(spark, each_data_dir)
    assert not re.search("Python|Pandas|InArrow|Exchange", get_physical_plan(result_df))
    assert get_physical_plan(result_df).count("sort_array") == 2
    assert_same_rows(result_df, run_corpus_sql(DOCUMENT_QUALITY_SQL, each_data_dir))


def test_verdicts_agree_with_the_quality_labels(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    labeled_df = queries.document_quality(spark, data_dir).join(labels, "doc_id")
    pass_rates = dict(
        labeled_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2, pass_rates
