"""Chat sessions: transcripts, per-request context and sessionization into visits.

All callers that omit a session id share one session, so the log can be heavily skewed. None of these
operators runs a window over a whole session's requests.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    hour,
    lag,
    lit,
    make_dt_interval,
    minute,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from ordermill.functions.dates import timestamp_to_date, seconds_between
from ordermill.operators.ordering import (
    rows_before,
    sum_preceding,
    with_running_aggregates,
)

MAX_CONTEXT_QUESTIONS = 3
IDLE_TIMEOUT_MINUTES = 30
REQUESTS_PER_PAGE = 10_000

_REQUEST_ORDER = ["session_id", "asked_at", "request_id"]


def build_transcript(requests: DataFrame) -> DataFrame:
    """Return each session's numbered turns: the user's question, then the assistant's reply unless the request failed."""
    user_turn = struct(lit("user").alias("role"), col("question").alias("content"))
    assistant_turn = struct(
        lit("assistant").alias("role"), col("analyst_reply").alias("content")
    )
    turns = when(_is_failed(), array(user_turn)).otherwise(
        array(user_turn, assistant_turn)
    )
    with_offsets = with_running_aggregates(
        requests.select(*_REQUEST_ORDER, turns.alias("turns")),
        _REQUEST_ORDER,
        earlier=sum_preceding(size("turns"), within=["session_id"]),
    )
    return with_offsets.select("*", posexplode("turns")).select(
        "session_id",
        (col("earlier") + col("pos") + 1).alias("turn"),
        "request_id",
        "col.role",
        "col.content",
    )


def build_request_context(
    requests: DataFrame, page_size: int = REQUESTS_PER_PAGE
) -> DataFrame:
    """Return each request's position in its session, the most recent prior questions and the time since the last one.

    Sessions are split into pages of ``page_size`` requests, each prefixed with the preceding few requests for context.
    """
    indexed = with_running_aggregates(
        requests.select(*_REQUEST_ORDER, "question"),
        _REQUEST_ORDER,
        index=rows_before(within=["session_id"]),
    )
    primary_page = floor(col("index") / page_size)
    last_page = floor((col("index") + MAX_CONTEXT_QUESTIONS) / page_size)
    page_window = Window.partitionBy("session_id", "page").orderBy("index")
    return (
        indexed.withColumn("page", explode(sequence(primary_page, last_page)))
        .withColumns(
            {
                "question_no": col("index") + 1,
                "earlier_questions": collect_list("question").over(
                    page_window.rowsBetween(-MAX_CONTEXT_QUESTIONS, -1)
                ),
                "seconds_since_previous": seconds_between(
                    lag("asked_at").over(page_window), col("asked_at")
                ),
            }
        )
        .filter(col("page") == primary_page)
        .select(
            "request_id",
            "session_id",
            "question_no",
            "earlier_questions",
            "seconds_since_previous",
        )
    )


def preaggregate_visits(requests: DataFrame) -> DataFrame:
    """Pre-aggregate requests by session and fixed time bucket, using the same schema as ``visits``.

    A bucket is no longer than the idle timeout, so all its requests belong to one visit. Regardless of volume,
    a session produces at most a few dozen rows per day.
    """
    time_bucket = floor(
        (hour("asked_at") * 60 + minute("asked_at")) / IDLE_TIMEOUT_MINUTES
    )
    return (
        requests.groupBy(
            "session_id",
            timestamp_to_date("asked_at").alias("day"),
            time_bucket.alias("slot"),
        )
        .agg(
            F.min("asked_at").alias("first_asked_at"),
            F.max("asked_at").alias("last_asked_at"),
            count("*").alias("requests"),
            count_if(_is_failed()).alias("failed_requests"),
        )
        .drop("day", "slot")
    )


def visits(spans: DataFrame) -> DataFrame:
    """Merge a session's ``preaggregate_visits`` rows or existing visits when the gap is at most the idle timeout."""
    session_window = Window.partitionBy("session_id").orderBy("first_asked_at")
    previous_end = F.max("last_asked_at").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_timeout = col("first_asked_at") <= previous_end + make_dt_interval(
        mins=lit(IDLE_TIMEOUT_MINUTES)
    )
    return (
        spans.withColumn("starts", when(within_timeout, 0).otherwise(1))
        .withColumn("visit", F.sum("starts").over(session_window))
        .groupBy("session_id", "visit")
        .agg(
            F.min("first_asked_at").alias("first_asked_at"),
            F.max("last_asked_at").alias("last_asked_at"),
            F.sum("requests").alias("requests"),
            F.sum("failed_requests").alias("failed_requests"),
        )
        .drop("visit")
    )


def _is_failed() -> Column:
    return col("analyst_status") == "error"
