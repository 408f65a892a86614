"""Reference SQL for the expected output of the ``kpis`` jobs."""

from ordermill.plans.shared_sql import (
    FACT_CTE,
    MONTHLY_REVENUE_CTES,
    TOTAL_AMOUNT,
    percent,
)

_LATEST_CHANGE_SQL = f"""
SELECT month AS current_month, previous_month, revenue::DOUBLE AS current_revenue,
       previous::DOUBLE AS previous_revenue, (revenue - previous)::DOUBLE AS absolute_change,
       {percent("revenue - previous", "previous")} AS percent_change
FROM (
    SELECT *, lag(month) OVER (ORDER BY month) AS previous_month, lag(revenue) OVER (ORDER BY month) AS previous
    FROM compared WHERE month IS NOT NULL ORDER BY month DESC LIMIT 1)
WHERE previous_month IS NOT NULL"""

_LOW_MONTHS_SQL = """
SELECT month, revenue::DOUBLE AS revenue, 'Below expected range' AS reason
FROM months m WHERE m.revenue * (SELECT count(revenue) FROM months) * 5 < (SELECT sum(revenue) FROM months) * 4"""


def _revenue_share_sql(column: str, alias: str) -> str:
    share = percent(TOTAL_AMOUNT, f"sum({TOTAL_AMOUNT}) OVER ()")
    return f"SELECT {column} AS {alias}, {TOTAL_AMOUNT}::DOUBLE AS revenue, {share} AS share FROM fact GROUP BY {column}"


def _top_by_revenue_sql(column: str) -> str:
    return f"""
    SELECT * FROM ({_revenue_share_sql(column, "name")}) WHERE revenue IS NOT NULL
    ORDER BY round(revenue, 2) DESC, name NULLS LAST LIMIT 1"""


# Defines ``figures``, a single-row CTE in which unavailable KPIs are null.
HEADLINE_KPI_CTES = f"""
{MONTHLY_REVENUE_CTES},
compared AS (SELECT * FROM months WHERE revenue IS NOT NULL),
figures AS (
    SELECT previous_revenue, current_revenue, percent_change, p.name AS top_product,
           round(p.revenue, 2) AS top_product_revenue, p.share AS top_product_share,
           s.name AS top_segment, s.share AS top_segment_share, anomaly_count
    FROM (SELECT count(*) AS anomaly_count FROM ({_LOW_MONTHS_SQL}))
    POSITIONAL JOIN ({_LATEST_CHANGE_SQL})
    POSITIONAL JOIN ({_top_by_revenue_sql("product_name")}) p
    POSITIONAL JOIN ({_top_by_revenue_sql("segment")}) s)"""

REVENUE_DELTA = f"WITH {MONTHLY_REVENUE_CTES}, compared AS (SELECT * FROM months) {_LATEST_CHANGE_SQL}"

PRODUCT_SHARE = f"WITH {FACT_CTE} {_revenue_share_sql('product_name', 'product')}"

SEGMENT_SHARE = f"WITH {FACT_CTE} {_revenue_share_sql('segment', 'segment')}"

SALES_ANOMALIES = f"WITH {MONTHLY_REVENUE_CTES} {_LOW_MONTHS_SQL}"

EXECUTIVE_SUMMARY = f"""
WITH {HEADLINE_KPI_CTES},
stated AS (
    SELECT coalesce(previous_revenue, 0) AS previous_revenue, coalesce(current_revenue, 0) AS current_revenue,
           coalesce(percent_change, 0) AS percent_change, coalesce(top_product, 'N/A') AS top_product,
           coalesce(top_product_revenue, 0) AS top_product_revenue,
           coalesce(top_product_share, 0) AS top_product_share, coalesce(top_segment, 'N/A') AS top_segment,
           coalesce(top_segment_share, 0) AS top_segment_share, anomaly_count
    FROM figures)
SELECT *, concat_ws(chr(10),
    printf('Revenue %s from $%,.0f to $%,.0f, a change of %.1f%%.',
           CASE sign(current_revenue - previous_revenue) WHEN 1 THEN 'increased' WHEN -1 THEN 'decreased'
           ELSE 'went' END, previous_revenue, current_revenue, percent_change),
    printf('Top product: %s, with $%,.0f or %.1f%% of revenue.', top_product, top_product_revenue, top_product_share),
    printf('Top customer segment: %s, with %.1f%% of revenue.', top_segment, top_segment_share),
    printf('Unusual months: %d.', anomaly_count)) AS summary
FROM stated
"""
