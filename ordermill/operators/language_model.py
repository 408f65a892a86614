"""Asking a language model to plan and to answer a whole table of questions.

A model is any function from a prompt to a reply. Both steps fill the columns that the request log has for them, so
everything downstream works alike on fresh and on logged replies.
"""

import json
import logging
import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    concat_ws,
    lit,
    pandas_udf,
    when,
)

from ordermill.operators.joins import lookup
from ordermill.scratch import materialize
from ordermill.session import pickle_module_by_value

log = logging.getLogger(__name__)

LanguageModel = Callable[[str], str]

API_KEY_VARIABLE = "ORDERMILL_MODEL_KEY"
CALLS_PER_TASK = 4

PLANNER_INSTRUCTIONS = """\
Decide which reports are needed for the business question at the end.
top_products: units and revenue per product, best first
revenue_by_segment: revenue per kind of customer
monthly_revenue: revenue month by month
anomalies_sales: months with unusually low revenue
Reply with nothing but their names, exactly as above, separated by commas.

"""
WRITER_INSTRUCTIONS = "Answer the business question at the end in one coherent text, from all the reports below.\n"

pickle_module_by_value(__name__)


class QuotaExceededError(Exception):
    """What a model raises when its provider refuses further calls."""


@dataclass(frozen=True)
class ChatEndpoint:
    """A model behind the common chat-completions protocol. The key is read from the executors' environment.

    A call that is refused as one too many is tried again after growing pauses, before the quota counts as spent.
    """

    url: str
    name: str
    timeout_seconds: float = 60.0
    pauses_seconds: Sequence[float] = (1.0, 4.0, 16.0)

    def __call__(self, prompt: str) -> str:
        for pause in self.pauses_seconds:
            try:
                return self._post(prompt)
            except QuotaExceededError:
                # Calls that were refused together shouldn't come back together.
                time.sleep(pause * random.uniform(0.5, 1.5))
        return self._post(prompt)

    def _post(self, prompt: str) -> str:
        body = {
            "model": self.name,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if key := os.environ.get(API_KEY_VARIABLE):
            request.add_unredirected_header("Authorization", f"Bearer {key}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code == HTTPStatus.TOO_MANY_REQUESTS:
                raise QuotaExceededError(error.reason) from error
            raise


def with_planner_reply(requests: DataFrame, model: LanguageModel) -> DataFrame:
    """Set ``planner_reply`` to what the model says about the tools for the question; null if the call fails."""
    called = _with_model_call(
        requests, ["question"], concat(lit(PLANNER_INSTRUCTIONS), "question"), model
    )
    return called.withColumn("planner_reply", col("call.reply")).drop("call")


def with_analyst_reply(
    requests: DataFrame, tool_data: Mapping[str, str], model: LanguageModel
) -> DataFrame:
    """Set ``analyst_status``, ``analyst_reply`` and ``analyst_error`` from the data of each request's ``tools``."""
    reports = [
        when(array_contains("tools", tool), f"{tool}: {data}")
        for tool, data in sorted(tool_data.items())
    ]
    prompt = concat_ws("\n", lit(WRITER_INSTRUCTIONS), *reports, lit(""), "question")
    outcome = {
        f"analyst_{field}": col("call")[field] for field in ("status", "reply", "error")
    }
    return (
        _with_model_call(requests, ["question", "tools"], prompt, model)
        .withColumns(outcome)
        .drop("call")
    )


def _with_model_call(
    requests: DataFrame, key: Sequence[str], prompt: Column, model: LanguageModel
) -> DataFrame:
    """Add ``call``, a struct of ``status``, ``reply`` and the ``error`` that a failed call raised.

    Requests that agree in ``key`` share one call. The replies are stored before anything reads them, because a
    call costs money and need not give the same reply again.
    """

    def ask(text: str) -> tuple[str, str | None, str | None]:
        try:
            return "ok", model(text), None
        except Exception as error:
            log.warning("A call to the language model failed: %r", error)
            # By name, since a task's copy of the class is not the one that a model from another module imports.
            kind = type(error).__name__
            return (
                "quota" if kind == QuotaExceededError.__name__ else "error",
                None,
                f"{kind}: {error}",
            )

    @pandas_udf("status string, reply string, error string")
    def call(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            for prompts in batches:
                yield pd.DataFrame(
                    list(pool.map(ask, prompts)), columns=["status", "reply", "error"]
                )

    tasks = requests.sparkSession.sparkContext.defaultParallelism
    distinct = requests.dropDuplicates(list(key)).repartition(tasks, *key)
    return lookup(
        requests,
        materialize(
            distinct.select(*key, call.asNondeterministic()(prompt).alias("call"))
        ),
        key,
    )
