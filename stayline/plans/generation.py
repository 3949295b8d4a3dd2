"""Generate explanations with a hosted language model.

The library is provider-agnostic and stores no credentials. The caller supplies `connect`, which runs on the executors
with the API key from their environment and returns a completion function that takes a prompt and a token limit.
"""

import math
import os
import time
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.bounded import create_literal_df, salted_join
from stayline.plans.figures import logger, log_metrics
from stayline.sources.workspace import Workspace

ClientFactory = Callable[[str | None], Callable[[str, int], str]]

API_KEY_ENV_VAR = "STAYLINE_GENERATOR_KEY"
RESPONSES_TABLE = "generated_texts"
ANSWER_SCHEMA = "prompt_key string, answer string, error string"
BLANK, UNREACHABLE = "blank answer", "unreachable"


class Clock(Protocol):
    """The subset of the `time` module used by the retry logic."""

    def monotonic(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


@dataclass(frozen=True)
class HostedModelClient:
    """Hosted model client with a retry policy. At most `n_connections` requests are in flight.

    An exception listed in `refusals` means the service rejected that prompt, which is retried in the next pass, up to
    `n_passes` in total. Any other exception is treated as a possible outage: the task reconnects with exponential
    backoff, from `first_pause` to `max_pause` seconds, and gives up after `outage_budget` seconds without a response.
    """

    connect: ClientFactory
    n_connections: int = 8
    max_tokens: int = 400
    n_passes: int = 3
    first_pause: float = 1.0
    chunk_prompts: int = 10_000
    max_pause: float = 60.0
    outage_budget: float = 3_600.0
    refusals: tuple[type[Exception], ...] = (ValueError, LookupError)
    clock: Clock = time

    def ask_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send one partition's prompts. Only exception types are recorded, since messages may contain request data."""
        pending = deque(
            pair
            for batch in batches
            for pair in zip(batch["prompt_key"], batch["prompt"])
        )
        yield pd.DataFrame(
            self._replies(pending), columns=["prompt_key", "answer", "error"]
        )

    def _replies(
        self, pending: deque[tuple[str, str]]
    ) -> Iterator[tuple[str, str | None, str | None]]:
        complete = None
        backoff = self.first_pause
        last_response_time = self.clock.monotonic()
        while pending:
            key, prompt = pending[0]
            try:
                complete = complete or self.connect(os.environ.get(API_KEY_ENV_VAR))
                response = self._ask(complete, prompt)
            except Exception as exc:
                if self.clock.monotonic() - last_response_time >= self.outage_budget:
                    yield from (
                        (key, None, f"{UNREACHABLE}: {type(exc).__name__}")
                        for key, _ in pending
                    )
                    return
                self.clock.sleep(backoff)
                # Move the prompt to the back of the queue so that one that keeps failing does not block the rest.
                pending.rotate(-1)
                complete, backoff = None, min(2 * backoff, self.max_pause)
            else:
                pending.popleft()
                backoff, last_response_time = self.first_pause, self.clock.monotonic()
                yield key, *response

    def _ask(
        self, complete: Callable[[str, int], str], prompt: str
    ) -> tuple[str | None, str | None]:
        try:
            answer = complete(prompt, self.max_tokens)
        except self.refusals as exc:
            return None, type(exc).__name__
        return (answer, None) if answer and answer.strip() else (None, BLANK)


def generate_texts(
    workspace: Workspace, prompts: DataFrame, client: HostedModelClient
) -> DataFrame:
    """Add the model's `answer` to every row with a `prompt`, or null if the service returned none.

    Prompts are deduplicated before sending. Answers are cached after each chunk and reused by later passes and runs.
    An outage shorter than the client's `outage_budget` delays prompts without skipping any. If an entire chunk times
    out, sending stops with a warning and the next run resumes with the remaining prompts.
    """
    keyed_df = prompts.withColumn("prompt_key", F.sha2("prompt", 256))
    if not workspace.has(RESPONSES_TABLE):
        workspace.append(
            RESPONSES_TABLE, create_literal_df(workspace.spark, [], ANSWER_SCHEMA)
        )
    if not _send_pending_prompts(
        workspace, keyed_df.select("prompt_key", "prompt").dropna().distinct(), client
    ):
        logger.warning(
            "The hosted model gave no reply for %g seconds; run the job again later",
            client.outage_budget,
        )
    return salted_join(
        keyed_df, _read_cached_answers(workspace), ["prompt_key"], "left"
    ).drop("prompt_key")


def _send_pending_prompts(
    workspace: Workspace, pending_df: DataFrame, client: HostedModelClient
) -> bool:
    """Send unanswered prompts in up to `n_passes` passes. Return whether the service stayed reachable."""
    staging = Workspace.temporary(workspace.spark, "prompts")
    for pass_no in range(1, client.n_passes + 1):
        pending_df = pending_df.join(
            _read_cached_answers(workspace), "prompt_key", "left_anti"
        )
        if not (n_pending := pending_df.count()):
            break
        log_metrics("text generation", {"pass_no": pass_no, "n_unanswered": n_pending})
        n_chunks = math.ceil(n_pending / client.chunk_prompts)
        chunk = F.pmod(F.xxhash64("prompt_key"), F.lit(n_chunks))
        pending_df = staging.write(
            f"pass_{pass_no}", pending_df.withColumn("chunk", chunk), ["chunk"]
        )
        for chunk_no in range(n_chunks):
            requests = pending_df.where(F.col("chunk") == chunk_no).repartition(
                client.n_connections, "prompt_key"
            )
            responses = staging.write(
                f"replies_{pass_no}_{chunk_no}",
                requests.mapInPandas(client.ask_all, ANSWER_SCHEMA),
            )
            workspace.append(RESPONSES_TABLE, responses)
            if responses.agg(
                F.bool_and(
                    F.coalesce(F.col("error").startswith(UNREACHABLE), F.lit(False))
                )
            ).first()[0]:
                return False
    return True


def _read_cached_answers(workspace: Workspace) -> DataFrame:
    return (
        workspace.read(RESPONSES_TABLE)
        .dropna(subset="answer")
        .groupBy("prompt_key")
        .agg(F.min("answer").alias("answer"))
    )
