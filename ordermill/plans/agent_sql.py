"""Reference SQL for the ``agent`` jobs when they replay the request log."""

from ordermill.plans.kpis_sql import HEADLINE_KPI_CTES
from ordermill.plans.shared_sql import FACT_CTE, MONTH, TOTAL_AMOUNT, percent, trim_sql

PLANNED_CTES = f"""
split AS (
    SELECT *, [{trim_sql("piece")} FOR piece IN string_split(planner_reply, ',')] AS pieces,
           [word FOR word IN ['segment', 'product', 'anomal'] IF contains(lower(question), word)][1] AS keyword
    FROM ask_requests),
routed AS (
    SELECT *,
           list_filter(pieces, lambda piece, i: list_position(pieces, piece) = i
               AND piece IN ('top_products', 'revenue_by_segment', 'monthly_revenue', 'anomalies_sales')) AS named,
           CASE keyword WHEN 'segment' THEN 'revenue_by_segment' WHEN 'product' THEN 'top_products'
               WHEN 'anomal' THEN 'anomalies_sales' ELSE 'monthly_revenue' END AS keyword_tool
    FROM split),
planned AS (
    SELECT *,
           CASE WHEN planner_reply IS NULL THEN 'planner_error' WHEN len(named) > 0 THEN 'planner'
               ELSE 'keyword' END AS decided_by,
           CASE decided_by WHEN 'planner' THEN named WHEN 'keyword' THEN [keyword_tool]
               ELSE ['monthly_revenue'] END AS tools
    FROM routed)"""

ROUTE_QUESTIONS = (
    f"WITH {PLANNED_CTES} SELECT request_id, keyword_tool AS tool, keyword FROM planned"
)

LLM_TOOL_PLANNING = f"WITH {PLANNED_CTES} SELECT request_id, planner_reply, tools, decided_by, true AS replayed FROM planned"

PARSE_TOOL_LIST = f"""
WITH {PLANNED_CTES}
SELECT request_id, generate_subscripts(tools, 1)::INTEGER AS position, unnest(tools) AS tool, decided_by FROM planned
"""

AGENT_USAGE_DAILY = f"""
WITH {PLANNED_CTES}
SELECT asked_at::DATE AS day, tool, count(*) AS requests, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (decided_by <> 'planner') AS fallback_plans,
       count(*) FILTER (analyst_status = 'quota') AS quota_answers,
       count(*) FILTER (analyst_status = 'error') AS failed_answers
FROM (SELECT *, unnest(tools) AS tool FROM planned) GROUP BY ALL
"""

AGENT_BATCH_RUN = f"""
WITH {PLANNED_CTES}, {HEADLINE_KPI_CTES}
SELECT request_id, tools,
       if('top_products' IN tools, (SELECT top_product FROM figures), NULL) AS top_product,
       if('revenue_by_segment' IN tools, (SELECT top_segment FROM figures), NULL) AS top_segment,
       if('monthly_revenue' IN tools, (SELECT percent_change FROM figures), NULL) AS percent_change,
       if('anomalies_sales' IN tools, (SELECT anomaly_count FROM figures), NULL) AS anomaly_count
FROM planned
"""

ANSWER_BRIEFS = f"""
WITH {PLANNED_CTES}, {FACT_CTE},
plans AS (SELECT list_sort(tools) AS own, count(*) AS requests FROM planned GROUP BY ALL),
groups AS (
    SELECT 'top_products' AS tool, 'product' AS metric, product_name AS label, {TOTAL_AMOUNT} AS revenue FROM fact GROUP BY 3
    UNION ALL SELECT 'revenue_by_segment', 'segment', segment, {TOTAL_AMOUNT} FROM fact GROUP BY 3),
months AS (SELECT {MONTH} AS label, {TOTAL_AMOUNT} AS revenue FROM fact GROUP BY 1 HAVING revenue IS NOT NULL),
dated AS (
    SELECT *, row_number() OVER (ORDER BY label DESC) AS age, lag(revenue) OVER (ORDER BY label) AS base
    FROM months WHERE label IS NOT NULL),
metrics AS (
    SELECT *, NULL AS absolute_change, {percent("revenue", "sum(revenue) OVER (PARTITION BY tool)")} AS percent
    FROM groups WHERE revenue IS NOT NULL
    UNION ALL SELECT 'monthly_revenue', 'previous', label, revenue, NULL, NULL FROM dated WHERE age = 2
    UNION ALL SELECT 'monthly_revenue', 'current', label, revenue, revenue - base, {percent("revenue - base", "base")}
    FROM dated WHERE age = 1 AND base IS NOT NULL
    UNION ALL SELECT 'anomalies_sales', 'anomaly', label, revenue, NULL, NULL FROM months
    QUALIFY revenue * 5 * count(*) OVER () < sum(revenue) OVER () * 4)
SELECT array_to_string(own, ',') AS plan, metric, label, requests, revenue::DOUBLE AS revenue,
       absolute_change::DOUBLE AS absolute_change, percent
FROM plans JOIN metrics ON list_contains(own, tool)
"""

SESSION_TRANSCRIPT = """
WITH turns AS (
    SELECT *, 1 AS step, 'user' AS role, question AS content FROM ask_requests
    UNION ALL SELECT *, 2, 'assistant', analyst_reply FROM ask_requests WHERE analyst_status <> 'error')
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY asked_at, request_id, step) AS turn,
       request_id, role, content
FROM turns
"""

SESSION_CONTEXT = """
SELECT request_id, session_id, row_number() OVER own AS question_no,
       coalesce(list(question) OVER (own ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), []) AS earlier_questions,
       (epoch_us(asked_at) - epoch_us(lag(asked_at) OVER own)) // 1000000 AS seconds_since_previous
FROM ask_requests WINDOW own AS (PARTITION BY session_id ORDER BY asked_at, request_id)
"""
