"""Route business questions to the tools that answer them.

An LLM planner replies with comma-separated tool names. If the planner call failed, the default tool is used.
If the reply names no known tool, routing falls back to keyword matching on the question.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    when,
)

from ordermill.functions.dates import timestamp_to_date
from ordermill.functions.text import WHITESPACE_PATTERN

TOOLS = ("top_products", "revenue_by_segment", "monthly_revenue", "anomalies_sales")
DEFAULT_TOOL = "monthly_revenue"
# Keyword-to-tool mapping in priority order: the first matching entry is used.
KEYWORD_TOOLS = {
    "segment": "revenue_by_segment",
    "product": "top_products",
    "anomal": "anomalies_sales",
}

# Matches a tool name delimited by commas or the start or end of the reply, ignoring surrounding whitespace.
_TOOL_NAME_PATTERN = (
    rf"(?:\A|,){WHITESPACE_PATTERN}*+({'|'.join(TOOLS)}){WHITESPACE_PATTERN}*+(?=,|\z)"
)


def keyword(question: Column) -> Column:
    """Return the highest-priority routing keyword in the question, or null if none matches."""
    return coalesce(
        *[when(_contains_ignore_case(question, word), word) for word in KEYWORD_TOOLS]
    )


def keyword_tool(question: Column) -> Column:
    matches = [
        when(_contains_ignore_case(question, word), tool)
        for word, tool in KEYWORD_TOOLS.items()
    ]
    return coalesce(*matches, lit(DEFAULT_TOOL))


def extract_tool_names(reply: Column) -> Column:
    """Extract the distinct known tool names from a planner reply, in order of appearance."""
    return array_distinct(regexp_extract_all(reply, lit(_TOOL_NAME_PATTERN), 1))


def with_tools(requests: DataFrame) -> DataFrame:
    """Add the selected ``tools`` and their source, ``decided_by``: ``planner``, ``planner_error`` or ``keyword``."""
    planner_failed = isnull("planner_reply")
    has_tools = size("tools") > 0
    fallback = when(planner_failed, DEFAULT_TOOL).otherwise(
        keyword_tool(col("question"))
    )
    return requests.withColumn(
        "tools", extract_tool_names(col("planner_reply"))
    ).withColumns(
        {
            "tools": when(has_tools, col("tools")).otherwise(array(fallback)),
            "decided_by": when(planner_failed, "planner_error")
            .when(has_tools, "planner")
            .otherwise("keyword"),
        }
    )


def explode_tool_choices(requests: DataFrame) -> DataFrame:
    """Return one row per request and selected ``tool``, with its 1-based ``position``."""
    exploded = with_tools(requests).select(
        "*", posexplode_outer("tools").alias("position", "tool")
    )
    return exploded.withColumn("position", col("position") + 1)


def aggregate_daily_usage(requests: DataFrame) -> DataFrame:
    """Count requests, sessions, planner fallbacks, and quota-limited and failed answers per day and tool."""
    return (
        explode_tool_choices(requests)
        .groupBy(timestamp_to_date("asked_at").alias("day"), "tool")
        .agg(
            count("*").alias("requests"),
            count_distinct("session_id").alias("sessions"),
            count_if(col("decided_by") != "planner").alias("fallback_plans"),
            count_if(col("analyst_status") == "quota").alias("quota_answers"),
            count_if(col("analyst_status") == "error").alias("failed_answers"),
        )
    )


def _contains_ignore_case(question: Column, word: str) -> Column:
    """Match an ASCII word in the question, ignoring case. The regex avoids lowercasing the question for each word."""
    return question.rlike(f"(?i){word}")
