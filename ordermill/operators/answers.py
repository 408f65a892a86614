"""Question answering: the payloads and metrics of each tool, and the final answer for each request."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    stack,
    struct,
    to_json,
    when,
)

from ordermill.functions import money
from ordermill.operators import kpis
from ordermill.operators.marts import (
    MONTHLY_REVENUE,
    REVENUE_BY_SEGMENT,
    TOP_PRODUCTS,
    Mart,
    when_mart,
)

TOOL_FIGURES = {
    "top_products": ("top_product", "top_product_revenue", "top_product_share"),
    "revenue_by_segment": ("top_segment", "top_segment_share"),
    "monthly_revenue": ("previous_revenue", "current_revenue", "percent_change"),
    "anomalies_sales": ("anomaly_count",),
}
TOOL_MARTS = {
    "top_products": TOP_PRODUCTS,
    "revenue_by_segment": REVENUE_BY_SEGMENT,
    "monthly_revenue": MONTHLY_REVENUE,
    "anomalies_sales": MONTHLY_REVENUE,
}
WRITER_STEP = "analyst"
FAILURE_NOTICE = "The call to the answer writer failed; the request log has no details."

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def tool_payloads(mart_rows: DataFrame) -> DataFrame:
    """Serialize the rows of each ``tool`` as a JSON array. Its size scales with the catalogue or calendar, not orders."""
    key = col("group_key")
    revenue = col("revenue")
    revenue_desc = struct(revenue.isNull(), -revenue)
    tool_aggs = {
        "top_products": _collect_mart_rows(
            TOP_PRODUCTS, revenue_desc, key.alias("product_name"), "units_sold"
        ),
        "revenue_by_segment": _collect_mart_rows(
            REVENUE_BY_SEGMENT, revenue_desc, key.alias("segment")
        ),
        "monthly_revenue": _collect_mart_rows(MONTHLY_REVENUE, key, key.alias("month")),
        "anomalies_sales": kpis.collect_low_revenue_months(
            key, when_mart(MONTHLY_REVENUE, revenue)
        ),
    }
    aggregated = mart_rows.agg(
        *[column.alias(tool) for tool, column in tool_aggs.items()]
    )
    return aggregated.select(inline(array(*map(_build_payload, tool_aggs))))


def tool_metrics(mart_rows: DataFrame) -> DataFrame:
    """Return all tool metrics as ``tool``, ``metric``, ``label``, ``revenue``, ``absolute_change``, ``percent``.

    Covers each product's and segment's revenue share, the latest two months and the change between them, and
    low-revenue months. Groups with null revenue are excluded.
    """

    def select_groups(mart: Mart, label: str) -> DataFrame:
        with_revenue = mart_rows.filter(
            (col("mart") == mart.name) & isnotnull("revenue")
        )
        return with_revenue.select(col("group_key").alias(label), "revenue")

    def compute_shares(mart: Mart, metric: str) -> DataFrame:
        groups = select_groups(mart, "label")
        share = money.percent_of(
            col("revenue"), groups.agg(money.total("revenue")).scalar()
        )
        return groups.select(
            lit(mart.name), lit(metric), "label", "revenue", null_double, share
        )

    null_double = lit(None).cast("double")
    months = select_groups(MONTHLY_REVENUE, "month")
    previous = [
        lit("previous"),
        "previous_month",
        "previous_revenue",
        null_double,
        null_double,
    ]
    current = [
        lit("current"),
        "current_month",
        "current_revenue",
        "absolute_change",
        "percent_change",
    ]
    change = kpis.latest_monthly_change(months).select(
        lit("monthly_revenue"), stack(lit(2), *previous, *current)
    )
    anomalies = kpis.find_low_revenue_months(months).select(
        lit("anomalies_sales"),
        lit("anomaly"),
        "month",
        "revenue",
        null_double,
        null_double,
    )
    metrics = (
        compute_shares(TOP_PRODUCTS, "product")
        .union(compute_shares(REVENUE_BY_SEGMENT, "segment"))
        .union(change)
        .union(anomalies)
    )
    return metrics.toDF(
        "tool", "metric", "label", "revenue", "absolute_change", "percent"
    )


def tool_data(mart_rows: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build the answer writer's ``data`` for each ``tool``: a JSON object of its ``rows`` and ``tool_metrics``."""
    entries = sort_array(collect_list(struct(*metrics.drop("tool").columns)))
    metrics_json = metrics.groupBy("tool").agg(
        to_json(entries, _KEEP_NULLS_OPTIONS).alias("metrics")
    )
    data = format_string(
        '{"rows":%s,"metrics":%s}', "payload", coalesce("metrics", lit("[]"))
    )
    return (
        tool_payloads(mart_rows)
        .join(metrics_json, "tool", "left")
        .select("tool", data.alias("data"))
    )


def with_figures(requests: DataFrame, mart_rows: DataFrame) -> DataFrame:
    """Add the figures for each request's ``tools``, leaving the rest null. They are computed once for all requests."""
    figures = kpis.headline_figures(mart_rows)
    values = figures.first()
    return requests.withColumns(
        {
            name: when(
                array_contains("tools", tool),
                lit(values[name]).cast(figures.schema[name].dataType),
            )
            for tool, names in TOOL_FIGURES.items()
            for name in names
        }
    )


def with_tool_failure(requests: DataFrame, mart_errors: Mapping[str, str]) -> DataFrame:
    """Add ``failed_step``, the request's first tool whose mart is in ``mart_errors``, and the matching ``error``."""
    tool_errors = {
        tool: mart_errors[mart.name]
        for tool, mart in TOOL_MARTS.items()
        if mart.name in mart_errors
    }
    null_string = lit(None).cast("string")
    step = (
        get(array_intersect("tools", lit(list(tool_errors))), 0)
        if tool_errors
        else null_string
    )
    error = coalesce(
        *[when(step == tool, message) for tool, message in tool_errors.items()],
        null_string
    )
    return requests.withColumns({"failed_step": step, "error": error})


def with_answer(requests: DataFrame) -> DataFrame:
    """Add ``answer`` to the output of ``with_tool_failure``: the model's reply, or a tool summary if out of quota.

    A request stops at its first failure, in a tool or in the answer writer, and then has a null answer.
    """
    status = col("analyst_status")
    lines = [
        when(array_contains("tools", tool), line)
        for tool, line in kpis.summary_lines().items()
    ]
    answer = when(status == "quota", concat_ws("\n", *lines)).when(
        status != "error", col("analyst_reply")
    )
    writer_error = (
        col("analyst_error") if "analyst_error" in requests.columns else FAILURE_NOTICE
    )
    with_status = requests.withColumn(
        "analyst_status", when(isnull("failed_step"), status).otherwise("error")
    )
    return with_status.withColumns(
        {
            "answer": answer,
            "failed_step": coalesce(
                "failed_step", when(status == "error", WRITER_STEP)
            ),
            "error": coalesce("error", when(status == "error", writer_error)),
        }
    )


def _collect_mart_rows(mart: Mart, sort_key: Column, *fields: Column | str) -> Column:
    """Build an aggregate that collects a mart's rows into a sorted array of structs of ``fields`` and revenue."""
    entry = struct(sort_key, struct(*fields, "revenue").alias("record"))
    return sort_array(collect_list(when_mart(mart, entry)))["record"]


def _build_payload(tool: str) -> Column:
    payload = to_json(tool, _KEEP_NULLS_OPTIONS)
    return struct(
        lit(tool).alias("tool"),
        size(tool).cast("bigint").alias("entry_count"),
        payload.alias("payload"),
    )
