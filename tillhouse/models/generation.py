"""Text generation over a column of prompts, with requests sent from the executors."""

import inspect
import json
import sys
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, struct

from tillhouse.models.journal import ReplyJournal
from tillhouse.models.prompts import FACTS_HEADING
from tillhouse.models.replies import with_reply_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EmptyReplyError(RuntimeError):
    """Raised when a reply is required but the model returns an empty one."""


@dataclass(frozen=True)
class GenerationConfig:
    """Sampling parameters and the ``system`` prompt for a job's requests.

    If ``is_required`` is set, an empty reply counts as a failed attempt.
    """

    temperature: float
    max_tokens: int
    system: str = ""
    is_required: bool = False


@dataclass(frozen=True)
class TextModel:
    """A user-supplied model with rate limit and retry settings. The defaults suit a hosted service.

    ``complete(prompt, temperature, max_tokens, system)`` runs on the executors and returns text,
    or content blocks as a list or dict. If it has no ``system`` parameter, the system prompt is
    prepended to the prompt. At most ``max_concurrency`` requests are in flight, or one per task if
    that is None, each followed by a delay of ``pause_seconds``. A request that raises is tried up
    to ``attempts`` times before its task fails. Jobs that use a journal commit their replies in
    batches of about ``requests_per_batch``.
    """

    complete: Callable[..., str | list | dict | None]
    pause_seconds: float = 0.3
    max_concurrency: int | None = 8
    attempts: int = 3
    requests_per_batch: int = 2_000

    @classmethod
    def in_process(cls, complete: Callable) -> "TextModel":
        """Create a model that runs inside the tasks and so needs no rate limiting or journal."""
        return cls(complete, pause_seconds=0.0, max_concurrency=None, attempts=1)

    def ask(self, prompt: str, config: GenerationConfig) -> str | None:
        """Request one raw reply, retrying with backoff. Content blocks are serialized as JSON."""
        for attempt in range(1, self.attempts + 1):
            try:
                reply = self._request(prompt, config)
                break
            except Exception:
                if attempt == self.attempts:
                    raise
                time.sleep(self.pause_seconds * 4**attempt)
        if self.pause_seconds:
            time.sleep(self.pause_seconds)
        if reply is None or isinstance(reply, str):
            return reply
        return json.dumps(reply, ensure_ascii=False)

    def _request(
        self, prompt: str, config: GenerationConfig
    ) -> str | list | dict | None:
        kwargs = {}
        if "system" in inspect.signature(self.complete).parameters:
            kwargs = {"system": config.system}
        elif config.system:
            prompt = config.system + FACTS_HEADING + prompt
        reply = self.complete(prompt, config.temperature, config.max_tokens, **kwargs)
        if config.is_required and not (
            reply.strip() if isinstance(reply, str) else reply
        ):
            raise EmptyReplyError("The model returned an empty reply.")
        return reply


def with_raw_replies(
    df: DataFrame,
    prompt: Column,
    model: TextModel,
    config: GenerationConfig,
    output_col: str,
    journal: ReplyJournal | None = None,
) -> DataFrame:
    """Add the model's unparsed reply to each prompt as ``output_col``. Null prompts are not sent.

    With a ``journal``, a concurrency-limited model is called eagerly, and only for missing replies.
    Otherwise every action on the result calls the model again, so write it once and read it back.
    """
    if not model.max_concurrency:
        return df.withColumn(output_col, _build_reply_udf(model, config)(prompt))

    # Requests are I/O-bound, so a few multithreaded tasks can reach a high concurrency limit.
    num_tasks = min(
        model.max_concurrency, df.sparkSession.sparkContext.defaultParallelism
    )
    reply_udf = _build_reply_udf(
        model, config, threads=model.max_concurrency // num_tasks
    )
    if journal is None:
        return df.repartition(num_tasks).withColumn(output_col, reply_udf(prompt))

    def fetch_replies(requests: DataFrame) -> DataFrame:
        return requests.repartition(num_tasks).withColumn("reply", reply_udf("prompt"))

    request = struct(prompt.alias("prompt"), lit(repr(config)), struct("*"))
    return journal.with_replies(
        df, request, fetch_replies, model.requests_per_batch, output_col
    )


def with_replies(
    df: DataFrame,
    prompt: Column,
    model: TextModel,
    config: GenerationConfig,
    output_col: str,
    fallback: str = "",
    journal: ReplyJournal | None = None,
) -> DataFrame:
    """Like ``with_raw_replies``, but add each reply's plain text, or ``fallback`` if it is empty."""
    raw_df = with_raw_replies(df, prompt, model, config, "_raw_reply", journal)
    text_df = with_reply_text(raw_df, "_raw_reply", output_col).drop("_raw_reply")
    return text_df.replace("", fallback, subset=output_col) if fallback else text_df


def register_model(
    spark: SparkSession, name: str, model: TextModel, config: GenerationConfig
) -> None:
    """Register a SQL UDF ``name(prompt)`` that returns the model's raw reply."""
    spark.udf.register(name, _build_reply_udf(model, config))


def _build_reply_udf(
    model: TextModel, config: GenerationConfig, threads: int = 1
) -> Callable[[Column | str], Column]:
    """Build the UDF, marked nondeterministic so the optimizer won't duplicate or move requests."""

    def fetch_reply(prompt: str | None) -> str | None:
        return None if prompt is None else model.ask(prompt, config)

    def model_reply(prompts: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(threads) as pool:
            replies = (pool.map if threads > 1 else map)(
                fetch_reply, prompts.to_pylist()
            )
            return pa.array(list(replies), pa.string())

    return arrow_udf(model_reply, "string").asNondeterministic()
