"""Batch jobs that run the analytics agent over a table of questions, and agent usage reports.

Jobs that call an LLM configure it from ``spark.ordermill.model.url`` and ``spark.ordermill.model.name`` unless a
model is passed in. If neither is provided, they replay the replies from the request log and set ``replayed`` to true.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    sort_array,
    split,
)

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.operators import answers, routing, sessions
from ordermill.operators.joins import lookup
from ordermill.operators.kpis import FIGURE_DEFAULTS
from ordermill.operators.language_model import (
    ChatEndpoint,
    LanguageModel,
    with_analyst_reply,
    with_planner_reply,
)
from ordermill.operators.marts import HEADLINE_MARTS, build_headline_mart_rows
from ordermill.plans.marts import publish_marts
from ordermill.plans.serving import read_headline_marts, read_available_headline_marts
from ordermill.scratch import checkpoint, materialize
from ordermill.sources.warehouse import Warehouse, read_star, read_table

log = logging.getLogger(__name__)

MODEL_URL_SETTING = "spark.ordermill.model.url"
MODEL_NAME_SETTING = "spark.ordermill.model.name"
DEFAULT_SESSION_ID = "default"


def get_configured_model(spark: SparkSession) -> LanguageModel | None:
    if url := spark.conf.get(MODEL_URL_SETTING, None):
        return ChatEndpoint(url, spark.conf.get(MODEL_NAME_SETTING))
    log.info("%s is not set, so no language model is asked", MODEL_URL_SETTING)
    return None


def plan_requests(requests: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Add the selected ``tools`` and the source of that decision (``decided_by``) to each request."""
    return routing.with_tools(
        requests if model is None else with_planner_reply(requests, model)
    )


def answer_requests(
    requests: DataFrame,
    mart_rows: DataFrame,
    mart_errors: Mapping[str, str] | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Add ``tools``, their KPIs, and either ``answer`` or ``failed_step`` and ``error`` to each request.

    ``mart_errors`` maps each mart missing from ``mart_rows`` to its read error. Only requests that need it fail.
    """
    planned_df = answers.with_figures(plan_requests(requests, model), mart_rows)
    planned_df = answers.with_tool_failure(planned_df, mart_errors or {})
    if model is not None:
        data_by_tool = dict(
            answers.tool_data(mart_rows, answers.tool_metrics(mart_rows)).collect()
        )
        replies_df = with_analyst_reply(
            planned_df.filter(isnull("failed_step")), data_by_tool, model
        )
        planned_df = replies_df.unionByName(
            planned_df.filter(isnotnull("failed_step")), allowMissingColumns=True
        )
    return answers.with_answer(planned_df)


def answer_logged_requests(warehouse: Warehouse) -> DataFrame:
    """Rebuild the ``answers`` table from the published marts and logged replies, and return it."""
    answers_df = answer_requests(
        warehouse.read("ask_requests"), *read_available_headline_marts(warehouse)
    )
    request_cols = ("request_id", "session_id", "question", "tools")
    result_cols = ("answer", "failed_step", "error")
    return warehouse.replace(
        "answers", answers_df.select(*request_cols, *FIGURE_DEFAULTS, *result_cols)
    )


def select_error_records(answers_df: DataFrame) -> DataFrame:
    failed_df = answers_df.filter(isnotnull("failed_step"))
    return failed_df.select(
        "request_id", "session_id", "question", "failed_step", "error"
    )


def read_briefs(warehouse: Warehouse) -> DataFrame:
    """Read each request's ``question``, ``tools`` and ``data`` from the tables written by ``answer_briefs``."""
    return lookup(warehouse.read("request_plans"), warehouse.read("plan_data"), "plan")


def answer_questions(
    warehouse: Warehouse,
    questions: Sequence[str],
    session_id: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer new questions and append them to the request log, which feeds the transcripts and usage reports.

    Without a model, fall back to keyword routing and the local summary, as for an empty plan and an exhausted quota.
    """
    request_log = warehouse.batch_table("ask_requests", schemas.ASK_REQUESTS)
    (last_id,) = request_log.read().agg(F.max("request_id")).first()
    numbered_questions = enumerate(questions, (last_id or 0) + 1)
    now = datetime.now(UTC)
    rows = [
        (request_id, session_id, now, question, "", "quota", None)
        for request_id, question in numbered_questions
    ]
    requests = create_literal_df(warehouse.spark, schemas.ASK_REQUESTS, rows)
    answers_df = answer_requests(
        requests, *read_available_headline_marts(warehouse), model
    )
    request_log.append(answers_df)
    return answers_df


def agent_batch_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Answer each logged request from the published marts, and return its tools and headline KPIs.

    The ``answers`` table stores the logged reply, the local summary if the model quota was exhausted, or an error.
    No model is called. A KPI is null unless the request uses the tool that provides it.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    publish_marts(warehouse, HEADLINE_MARTS)
    answers_df = answer_logged_requests(warehouse)
    return answers_df.select(
        "request_id",
        "tools",
        "top_product",
        "top_segment",
        "percent_change",
        "anomaly_count",
    )


def answer_briefs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the full answer generation input for each logged request, and return the metrics per plan.

    A ``plan`` is a set of tools. Its data is stored once in ``plan_data``, and ``request_plans`` maps each request to
    its plan; ``read_briefs`` joins the two tables. No model is called.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    publish_marts(warehouse, HEADLINE_MARTS)
    mart_rows = read_headline_marts(warehouse)
    metrics = materialize(answers.tool_metrics(mart_rows))
    plan_key = array_join(sort_array("tools"), ",").alias("plan")
    planned_df = plan_requests(warehouse.read("ask_requests")).select(
        "request_id", "question", "tools", plan_key
    )
    plan_counts = (
        warehouse.replace("request_plans", planned_df)
        .groupBy("plan")
        .agg(count("*").alias("requests"))
    )
    plan_tools = materialize(
        plan_counts.withColumn("tool", explode(split("plan", ",")))
    )

    json_fields = sort_array(collect_list(format_string('"%s":%s', "tool", "data")))
    payload = format_string("{%s}", array_join(json_fields, ",")).alias("data")
    warehouse.replace(
        "plan_data",
        plan_tools.join(answers.tool_data(mart_rows, metrics), "tool")
        .groupBy("plan")
        .agg(payload),
    )
    metric_cols = ("revenue", "absolute_change", "percent")
    return plan_tools.join(metrics, "tool").select(
        "plan", "metric", "label", "requests", *metric_cols
    )


def llm_tool_planning(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Use the LLM to select the tools for each question. A failed call falls back to the monthly revenue tool."""
    model = model or get_configured_model(spark)
    planned_df = plan_requests(_read_requests(spark, data_dir), model).withColumn(
        "replayed", lit(model is None)
    )
    return planned_df.select(
        "request_id", "planner_reply", "tools", "decided_by", "replayed"
    )


def llm_answer_writing(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Use the LLM to answer each question from its tool data. Quota errors fall back to the local summary."""
    mart_rows = checkpoint(build_headline_mart_rows(read_star(spark, data_dir)))
    model = model or get_configured_model(spark)
    answers_df = answer_requests(
        _read_requests(spark, data_dir), mart_rows, model=model
    )
    replayed = lit(model is None).alias("replayed")
    return answers_df.select(
        "request_id", "tools", "analyst_status", "answer", "error", replayed
    )


def kpi_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads for answer generation: each tool's rows serialized as one JSON array."""
    return answers.tool_payloads(build_headline_mart_rows(read_star(spark, data_dir)))


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each question to a single tool by keyword, and return the tool and the matched keyword.

    Keywords are matched as case-insensitive substrings. If none matches, the monthly revenue tool is used.
    """
    question = col("question")
    tool = routing.keyword_tool(question)
    keyword = routing.keyword(question)
    return _read_requests(spark, data_dir).select(
        "request_id", tool.alias("tool"), keyword.alias("keyword")
    )


def parse_tool_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the planner's free-text replies into ordered lists of known tools, applying fallbacks.

    Unknown and duplicate names are dropped. A failed call falls back to the monthly revenue tool, and a reply with
    no known tool falls back to keyword routing; ``decided_by`` records which case applied.
    """
    return routing.explode_tool_choices(_read_requests(spark, data_dir)).select(
        "request_id", "position", "tool", "decided_by"
    )


def agent_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily usage per tool, with counts of planning fallbacks, quota errors and failed answers."""
    return routing.aggregate_daily_usage(_read_requests(spark, data_dir))


def session_transcript(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each session's chat history as numbered user and assistant turns.

    Requests are ordered by timestamp, then by ID. Failed requests have no assistant turn.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    return warehouse.replace(
        "chat_history", sessions.build_transcript(warehouse.read("ask_requests"))
    )


def session_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with the immediately preceding questions in its session, as context for follow-ups."""
    return sessions.build_request_context(_read_requests(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ask_requests")
