"""Tests for agent planning and question answering. The questions, model, replies and API key are all fake."""

import io
import json
import urllib.error
from datetime import datetime
from unittest.mock import patch
from uuid import uuid4

import pytest

from ordermill.operators import sessions
from ordermill.operators.answers import FAILURE_NOTICE
from ordermill.operators.language_model import (
    API_KEY_VARIABLE,
    ChatEndpoint,
    QuotaExceededError,
)
from ordermill.operators.marts import TOP_PRODUCTS
from ordermill.plans import agent, agent_sql, kpis_sql, marts_sql
from ordermill.plans.marts import publish_marts
from ordermill.sources.warehouse import Warehouse, read_table
from tests import shops
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql


def write_shop_with_requests(data_dir, *requests):
    fields = ("question", "planner_reply", "analyst_status", "analyst_reply")
    request_log = [
        {
            "request_id": request_id,
            "session_id": "s",
            "asked_at": datetime(2025, 1, 1),
            **dict(zip(fields, request)),
        }
        for request_id, request in enumerate(requests, 1)
    ]
    return shops.write(data_dir, **shops.SMALL_SHOP, ask_requests=request_log)


def test_each_logged_request_gets_reply_summary_or_error(spark, warehouse, tmp_path):
    data_dir = write_shop_with_requests(
        tmp_path / "data",
        ("Best product?", "top_products", "ok", "The laptop."),
        ("Which segment leads?", "no idea", "quota", None),
        ("And now?", None, "error", None),
    )
    agent.agent_batch_run(spark, data_dir, warehouse.root)
    replied, summarised, failed = (
        warehouse.read("answers").orderBy("request_id").collect()
    )
    assert (replied.answer, replied.error) == ("The laptop.", None)
    assert summarised.answer == "Top customer segment: Consumer, with 48.8% of revenue."
    assert (failed.tools, failed.answer, failed.error) == (
        ["monthly_revenue"],
        None,
        FAILURE_NOTICE,
    )


def test_llm_plans_and_answers_with_fallback_for_each_failure(spark, tmp_path):
    def fake_model(prompt):
        question = prompt.splitlines()[-1]
        is_planning = prompt.startswith("Decide")
        if question == "down":
            raise ConnectionError("no route")
        if is_planning:
            return (
                "top_products, anomalies_sales"
                if question == "best?"
                else "I can't tell."
            )
        if question == "busy segment":
            raise QuotaExceededError
        return f"{'Laptop' in prompt} {'Consumer' in prompt} {uuid4()}"

    data_dir = write_shop_with_requests(
        tmp_path,
        *[
            (question, "", "ok")
            for question in ("best?", "best?", "busy segment", "down")
        ],
    )
    first, repeated, throttled, failed = (
        agent.llm_answer_writing(spark, data_dir, fake_model)
        .orderBy("request_id")
        .collect()
    )
    assert first.tools == ["top_products", "anomalies_sales"]
    assert first.answer.startswith("True False") and repeated.answer == first.answer
    assert (throttled.tools, throttled.analyst_status) == (
        ["revenue_by_segment"],
        "quota",
    ) and "Consumer" in throttled.answer
    assert (failed.tools, failed.error, failed.replayed) == (
        ["monthly_revenue"],
        "ConnectionError: no route",
        False,
    )


def test_answer_prompt_includes_all_segment_shares_and_both_months(spark, tmp_path):
    def fake_model(prompt):
        return (
            "revenue_by_segment,monthly_revenue"
            if prompt.startswith("Decide")
            else prompt
        )

    (result,) = agent.llm_answer_writing(
        spark, write_shop_with_requests(tmp_path, ("How are we?", "", "ok")), fake_model
    ).collect()
    reports = dict(
        line.split(": ", 1) for line in result.answer.splitlines() if ": {" in line
    )
    segments, months = (json.loads(reports[tool])["metrics"] for tool in result.tools)
    shares = {entry["label"]: round(entry["percent"], 1) for entry in segments}
    assert shares == {"Consumer": 48.8, "Corporate": 43.4, "Small Business": 7.8}
    changes = [
        (entry["label"], entry["revenue"], entry["absolute_change"]) for entry in months
    ]
    assert changes == [("2026-05", 1500, -3450), ("2025-01", 4950, None)]


def test_briefs_preserve_tool_order_per_request(spark, warehouse, tmp_path):
    replies = ["top_products,anomalies_sales", "anomalies_sales,top_products"]
    data_dir = write_shop_with_requests(
        tmp_path / "data", *[("?", reply, "ok") for reply in replies]
    )
    metrics_df = agent.answer_briefs(spark, data_dir, warehouse.root).filter(
        "revenue = 1500 OR label = 'Desk'"
    )
    expected = [
        ("anomaly", "2026-05", 2, 1500.0, None, None),
        ("product", "Desk", 2, 500.0, None, 500 / 64.5),
    ]
    assert_rows_equal(metrics_df, [(replies[1], *row) for row in expected])
    briefs = agent.read_briefs(warehouse).orderBy("request_id").collect()
    assert [",".join(brief.tools) for brief in briefs] == replies
    sizes = {
        tool: (len(data["rows"]), len(data["metrics"]))
        for tool, data in json.loads(briefs[0].data).items()
    }
    assert sizes == {"top_products": (5, 5), "anomalies_sales": (1, 1)}


def test_missing_mart_fails_only_dependent_requests(spark, tmp_path):
    requests = [
        ("a", "top_products,anomalies_sales,monthly_revenue", "error"),
        ("b", "top_products", "ok", "Laptop."),
    ]
    warehouse = Warehouse.on_top_of(
        spark,
        write_shop_with_requests(tmp_path, *requests, ("c", "top_products", "error")),
    )
    publish_marts(warehouse, [TOP_PRODUCTS])
    assert_rows_equal(
        agent.answer_logged_requests(warehouse).select(
            "question", "answer", "failed_step", "error"
        ),
        [
            (
                "a",
                None,
                "anomalies_sales",
                "The mart 'monthly_revenue' has not been built",
            ),
            ("b", "Laptop.", None, None),
            ("c", None, "analyst", FAILURE_NOTICE),
        ],
    )


def test_chat_endpoint_sends_api_key_and_retries_rate_limit_before_raising(monkeypatch):
    monkeypatch.setenv(API_KEY_VARIABLE, "made-up")
    endpoint = ChatEndpoint("https://model.invalid/chat", "small", pauses_seconds=[0])
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "top_products"}}]}).encode()
    )
    http_429 = urllib.error.HTTPError(endpoint.url, 429, "Too many requests", {}, None)
    with patch(
        "urllib.request.urlopen", side_effect=[http_429, response, http_429, http_429]
    ) as mock_urlopen:
        assert endpoint("Best product?") == "top_products"
        with pytest.raises(QuotaExceededError):
            endpoint("Best product?")
    request = mock_urlopen.call_args.args[0]
    assert request.get_header("Authorization") == "Bearer made-up"
    assert json.loads(request.data)["messages"] == [
        {"role": "user", "content": "Best product?"}
    ]


@pytest.mark.parametrize("shop", ["odd_dir", "empty_dir"])
def test_json_payloads_match_marts(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    sql_by_tool = {
        "top_products": f"SELECT * EXCLUDE (revenue_rank) FROM ({marts_sql.TOP_PRODUCTS})",
        "revenue_by_segment": marts_sql.REVENUE_BY_SEGMENT,
        "monthly_revenue": marts_sql.MONTHLY_REVENUE,
        "anomalies_sales": kpis_sql.SALES_ANOMALIES,
    }
    payloads = {row.tool: row for row in agent.kpi_json(spark, data_dir).collect()}
    assert payloads.keys() == sql_by_tool.keys()
    for tool, sql in sql_by_tool.items():
        entries, expected = json.loads(payloads[tool].payload), run_sql(data_dir, sql)
        assert len(entries) == payloads[tool].entry_count
        assert all(list(entry) == expected.column_names for entry in entries)
        assert_rows_equal(expected, [entry.values() for entry in entries])
    revenues = [
        entry["revenue"] for entry in json.loads(payloads["top_products"].payload)
    ]
    assert revenues == sorted(
        revenues, key=lambda revenue: (revenue is None, -(revenue or 0))
    )


@pytest.mark.parametrize("page_size", [1, 5])
def test_session_context_spans_page_boundaries(spark, odd_dir, page_size):
    context_df = sessions.build_request_context(
        read_table(spark, odd_dir, "ask_requests"), page_size
    )
    assert_matches_sql(context_df, odd_dir, agent_sql.SESSION_CONTEXT)
