"""Serve marts to consumers outside the warehouse. Access is restricted to an allow-list."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.operators import kpis
from ordermill.operators.marts import (
    HEADLINE_MARTS,
    SERVED_MARTS,
    summarize_tables,
    union_headline_marts,
)
from ordermill.plans.marts import publish_marts
from ordermill.session import run_in_parallel
from ordermill.sources.warehouse import Warehouse

# The customer mart is excluded because it contains PII (names). The last entry is reserved: no model builds it yet.
ALLOWED_MARTS = (*(mart.name for mart in SERVED_MARTS), "monthly_revenue_month")

_MART_ROW_SCHEMA = schemas.table(
    mart=schemas.TEXT,
    group_key=schemas.TEXT,
    units_sold=schemas.BIGINT,
    revenue=schemas.DOUBLE,
)
_EXPORT_STATUS_SCHEMA = schemas.table(
    requested=schemas.TEXT,
    status=schemas.TEXT,
    row_count=schemas.BIGINT,
    total_revenue=schemas.DOUBLE,
)


class MartNotAllowedError(PermissionError):
    """The requested mart is not on the allow-list."""


class MartNotFoundError(LookupError):
    """The requested mart is allowed but does not exist in the warehouse."""


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    if name not in ALLOWED_MARTS:
        raise MartNotAllowedError(f"{name!r} is not a mart that may be handed out")
    if not warehouse.exists(name):
        raise MartNotFoundError(f"The mart {name!r} has not been built")
    return warehouse.read(name)


def read_headline_marts(warehouse: Warehouse) -> DataFrame:
    """Read and union the three marts from which all KPIs and answers are derived."""
    return union_headline_marts(
        {mart.name: read_mart(warehouse, mart.name) for mart in HEADLINE_MARTS}
    )


def read_available_headline_marts(
    warehouse: Warehouse,
) -> tuple[DataFrame, dict[str, str]]:
    """Like ``read_headline_marts``, but skip missing marts and also return an error message for each of them."""
    marts_df = create_literal_df(warehouse.spark, _MART_ROW_SCHEMA)
    errors = {}
    for mart in HEADLINE_MARTS:
        try:
            marts_df = marts_df.union(
                union_headline_marts({mart.name: read_mart(warehouse, mart.name)})
            )
        except MartNotFoundError as error:
            errors[mart.name] = str(error)
    return marts_df, errors


# Equivalent to the jobs of the same names, but computed from published marts to avoid scanning the orders.
PUBLISHED_KPIS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "revenue_delta": lambda warehouse: kpis.latest_monthly_change(
        read_mart(warehouse, "monthly_revenue")
    ),
    "product_share": lambda warehouse: kpis.product_shares(
        read_mart(warehouse, "top_products")
    ),
    "segment_share": lambda warehouse: kpis.segment_shares(
        read_mart(warehouse, "revenue_by_segment")
    ),
    "sales_anomalies": lambda warehouse: kpis.find_low_revenue_months(
        read_mart(warehouse, "monthly_revenue")
    ),
    "executive_summary": lambda warehouse: kpis.with_summary(
        kpis.headline_figures(read_headline_marts(warehouse))
    ),
}


def export_marts(
    warehouse: Warehouse, names: Sequence[str], folder: str, *, overwrite: bool = False
) -> DataFrame:
    """Write each named mart as JSON Lines to ``<folder>/<name>.json``, which must not exist unless ``overwrite`` is set.

    Returns one status row per name: ``served`` (with the exported row count and revenue), ``missing`` or ``refused``.
    """
    spark = warehouse.spark

    def export_mart(name: str) -> tuple[str, DataFrame | None]:
        try:
            mart = read_mart(warehouse, name)
        except MartNotAllowedError:
            return "refused", None
        except MartNotFoundError:
            return "missing", None
        output_path = f"{folder}/{name}.json"
        mart.write.json(
            output_path,
            mode="overwrite" if overwrite else "errorifexists",
            ignoreNullFields=False,
        )
        return "served", spark.read.schema(mart.schema).json(output_path)

    exports = {
        (name, status): df
        for name, (status, df) in run_in_parallel(spark, export_mart, names).items()
    }
    served_marts = {key: df for key, df in exports.items() if df is not None}
    skipped_df = create_literal_df(
        spark,
        _EXPORT_STATUS_SCHEMA,
        [(*key, None, None) for key in exports if key not in served_marts],
    )
    return (
        skipped_df.union(summarize_tables(served_marts, ["requested", "status"]))
        if served_marts
        else skipped_df
    )


def serve_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    names: Sequence[str] = ALLOWED_MARTS,
) -> DataFrame:
    """Rebuild the served marts, export the requested ones as JSON Lines, and return one status row per name."""
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    publish_marts(warehouse, SERVED_MARTS)
    return export_marts(warehouse, names, f"{warehouse.root}/exports", overwrite=True)
