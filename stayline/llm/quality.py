"""Text quality filtering as a short-circuiting rule cascade, using only built-in Spark functions.

A text is rejected by the first rule it fails, and the remaining rules are skipped. Rule order affects the cost but
not which texts pass, so each rule's cost and rejection rate are profiled on a sample and the rules are ordered by
rejections per unit cost. Because rules overlap, the ordering is greedy: each stage is the rule that performs best on
the texts that passed the earlier stages (Babu et al. 2004). The cascade is a single expression and needs no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import SEED
from stayline.llm.expressions import let
from stayline.operators.bounded import collect_bounded

SAMPLE_ROWS = 2_000
WINDOW_WORDS = 3

# In these patterns, whitespace means a space or any character from tab through carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*+[•‣⁃◦*-]"
ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*+\z"


@dataclass(frozen=True)
class Text:
    """A text column with its words and precomputed metrics (`known`). `text[name]` returns any metric in `METRICS`."""

    whole: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    @property
    def lines(self) -> Column:
        """The non-blank lines of the text, split on line feeds."""
        return F.filter(
            F.split(self.whole, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )

    def __getitem__(self, measure: str) -> Column:
        return (
            self.known[measure]
            if measure in self.known
            else METRICS[measure](self).cast("bigint")
        )


METRICS: Mapping[str, Callable[[Text], Column]] = {
    "n_words": lambda text: F.size(text.words),
    "word_chars": lambda text: F.length(F.concat_ws("", text.words)),
    "n_symbols": lambda text: F.regexp_count(text.whole, F.lit(SYMBOL_PATTERN)),
    "n_letter_words": lambda text: _count_matching(text.words, r"\p{L}"),
    "n_repeat_words": lambda text: _count_repeat_words(text.words),
    "n_lines": lambda text: F.size(text.lines),
    "n_dup_lines": lambda text: let(
        text.lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ),
    "n_bullet_lines": lambda text: _count_matching(text.lines, BULLET_LINE_PATTERN),
    "n_ellipsis_lines": lambda text: _count_matching(text.lines, ELLIPSIS_LINE_PATTERN),
}


class QualityRule(NamedTuple):
    """A named rejection predicate on a `Text` or a DataFrame with the required metrics. A null result passes."""

    name: str
    rejects: Callable[[Text | DataFrame], Column]


TOO_SHORT = QualityRule("too_short", lambda text: text["n_words"] < 50)
REPEATED_WORDS = QualityRule(
    "repeated_words", lambda text: 100 * text["n_repeat_words"] > 50 * text["n_words"]
)

# The remaining thresholds come from Rae et al. (2021), omitting their English stop word and maximum length rules.
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    QualityRule(
        "word_length",
        lambda text: ~text["word_chars"].between(
            3 * text["n_words"], 10 * text["n_words"]
        ),
    ),
    QualityRule("symbols", lambda text: 100 * text["n_symbols"] > 10 * text["n_words"]),
    QualityRule(
        "few_letters", lambda text: 100 * text["n_letter_words"] < 80 * text["n_words"]
    ),
    QualityRule(
        "repeated_lines", lambda text: 100 * text["n_dup_lines"] > 30 * text["n_lines"]
    ),
    QualityRule(
        "bullets", lambda text: 100 * text["n_bullet_lines"] > 90 * text["n_lines"]
    ),
    QualityRule(
        "ellipses", lambda text: 100 * text["n_ellipsis_lines"] > 30 * text["n_lines"]
    ),
)


class CascadeStage(NamedTuple):
    """A rule with its mean cost in nanoseconds and its rejection rate, measured on the sampled texts that reach it."""

    rule: QualityRule
    cost: float = 0.0
    selectivity: float = 0.0


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order. The `reported` metrics are computed for every text before any rule runs."""

    stages: Sequence[CascadeStage]
    reported: Sequence[str] = ()

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        reported: Sequence[str] = (),
        sample_rows: int = SAMPLE_ROWS,
        text_column: str = "text",
    ) -> Self:
        """Order the rules by profiling them on a random sample of about `sample_rows` full texts.

        Ties, such as between rules that reject no additional texts, go to the cheaper rule. Empty input preserves
        the given order.
        """
        sample = docs.select(text_column).sample(
            min(sample_rows / max(docs.count(), 1), 1.0), SEED
        )
        profiles = sample.select(
            _with_text_metrics(
                text_column, reported, lambda text: _profile_rules(rules, text)
            ).alias("trial")
        )
        timestamps = F.col("trial.clock")
        costs = F.array(
            *[F.sum(timestamps[i + 1] - timestamps[i]) for i in range(len(rules))]
        )
        failure_patterns = profiles.groupBy("trial.broken").agg(
            F.count("*").alias("n_texts"), costs.alias("costs")
        )
        remaining_patterns = collect_bounded(
            failure_patterns, 2 * sample_rows + 100, "patterns of broken rules"
        )

        stages = []
        remaining_rules = dict(enumerate(rules))
        while remaining_rules:
            estimates = {
                i: _estimate_stage(rule, i, remaining_patterns)
                for i, rule in remaining_rules.items()
            }
            best_index = min(estimates, key=lambda i: _stage_sort_key(estimates[i]))
            stages.append(estimates[best_index])
            remaining_patterns = [
                pattern
                for pattern in remaining_patterns
                if not pattern.broken[best_index]
            ]
            del remaining_rules[best_index]
        return cls(stages, reported)

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the full text's reported metrics and `rejected_by`, the first failed rule or null.

        Null text is treated as empty. If several rules fail, the one reported depends on the rule order, and
        therefore on the calibration timings.
        """

        def evaluate_rules(parsed: Text) -> Column:
            rejected_by = F.when(F.lit(False), "")
            for stage in self.stages:
                rejected_by = rejected_by.when(
                    stage.rule.rejects(parsed), stage.rule.name
                )
            return F.struct(
                *[parsed[name].alias(name) for name in self.reported],
                rejected_by.alias("rejected_by"),
            )

        return _with_text_metrics(text, self.reported, evaluate_rules)

    def judge(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, the `verdict` fields and `kept` for every input row, including duplicates and null ids.

        Other columns are ignored, and empty input returns no rows. A text of n words takes O(n log n) time.
        """
        evaluated = docs.select(
            F.col(id_column).alias("id"), self.verdict(text_column).alias("verdict")
        )
        is_kept = F.col("verdict.rejected_by").isNull()
        return evaluated.select(
            F.col("id").alias(id_column), "verdict.*", is_kept.alias("kept")
        )

    def keep(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that pass every rule, unchanged and including duplicates."""
        return docs.filter(self.verdict(text_column)["rejected_by"].isNull())


def _with_text_metrics(
    text: Column | str, reported: Sequence[str], body: Callable[[Text], Column]
) -> Column:
    full_text = F.coalesce(text, F.lit(""))

    def bind_metrics(words: Column) -> Column:
        parsed = Text(full_text, words)
        metrics = F.array(*[parsed[name] for name in reported])
        return let(
            metrics,
            lambda values: body(
                replace(parsed, known={n: values[i] for i, n in enumerate(reported)})
            ),
        )

    return let(F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0), bind_metrics)


def _profile_rules(rules: Sequence[QualityRule], text: Text) -> Column:
    """Return per-rule failure flags (`broken`) and JVM timestamps (`clock`) taken at the start and after each rule."""

    def with_timestamp(is_rejected: Column) -> Column:
        now = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")
        return F.struct(
            F.coalesce(is_rejected, F.lit(False)).alias("broken"), now.alias("clock")
        )

    results = F.array(
        with_timestamp(F.lit(False)),
        *[with_timestamp(rule.rejects(text)) for rule in rules],
    )
    return let(
        results,
        lambda r: F.struct(
            F.slice(r.broken, 2, len(rules)).alias("broken"), r.clock.alias("clock")
        ),
    )


def _estimate_stage(
    rule: QualityRule, rule_index: int, patterns: Sequence
) -> CascadeStage:
    n_texts = max(sum(pattern.n_texts for pattern in patterns), 1)
    n_rejected = sum(
        pattern.n_texts for pattern in patterns if pattern.broken[rule_index]
    )
    return CascadeStage(
        rule,
        sum(pattern.costs[rule_index] for pattern in patterns) / n_texts,
        n_rejected / n_texts,
    )


def _stage_sort_key(stage: CascadeStage) -> tuple[float, float]:
    return -stage.selectivity / max(stage.cost, 1), stage.cost


def _count_matching(items: Column, pattern: str) -> Column:
    return F.size(F.filter(items, lambda item: item.rlike(pattern)))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into one integer, with its hash in the high bits and its position in the low bits. Sorting
    these finds the few candidate duplicates. Only the candidates are then compared by text, which keeps the count
    exact despite hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = _filter_duplicate_keys(
        F.transform(starts, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["window"]
    )
    positions = F.transform(
        duplicates["start"], lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)
