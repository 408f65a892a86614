"""Jobs that build the mart tables, either individually from the sources or together from the stored fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import marts
from ordermill.operators.marts import Mart
from ordermill.operators.sales import RollUps, with_unit_price
from ordermill.plans.fact import (
    ENRICHED_MODEL,
    FACT_TABLE,
    FactUpdate,
    register_temp_views,
    get_fact_table,
    read_fact,
    get_staging_models,
    update_fact,
)
from ordermill.plans.loading import OrderLoader
from ordermill.schemas import SOURCE_TABLES
from ordermill.scratch import materialize, short_lived_intermediates
from ordermill.sources.warehouse import Warehouse

PREVIEW_ROWS = 5
TOTALS_TABLE = "sales_totals"

_ALL_ROLL_UPS = RollUps([mart.grain for mart in marts.ALL_MARTS])


@short_lived_intermediates()
def publish_marts(warehouse: Warehouse, wanted: Sequence[Mart]) -> dict[str, DataFrame]:
    """Overwrite the ``wanted`` marts using a single scan of the sources, and return them keyed by name."""
    roll_ups = RollUps([mart.grain for mart in wanted])
    totals = materialize(roll_ups.totals(warehouse.star().sales(*roll_ups.keys)))
    return _publish_marts_from_totals(totals, roll_ups, warehouse, wanted)


def update_totals(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the pre-aggregated fact totals that all marts are built from.

    Only fact rows appended since the last update are read. Falls back to a full scan if the fact table was rebuilt
    or the last update didn't finish.
    """
    fact = get_fact_table(warehouse)
    last_bookmark = warehouse.notes(TOTALS_TABLE).get("covers")
    if last_bookmark == fact.bookmark():
        return warehouse.read(TOTALS_TABLE)
    new_rows = fact.appended_since(last_bookmark)
    sales, previous_totals = (
        (fact.read(), None)
        if new_rows is None
        else (new_rows, warehouse.read(TOTALS_TABLE))
    )
    totals = warehouse.replace(
        TOTALS_TABLE, _ALL_ROLL_UPS.totals(sales, previous_totals)
    )
    warehouse.set_notes(TOTALS_TABLE, covers=fact.bookmark())
    return totals


def build_models(
    warehouse: Warehouse, update_mode: FactUpdate
) -> dict[tuple[str, str], DataFrame]:
    """Build all models in dependency order: the staging views, the fact table, the enriched view and the marts.

    The result is keyed by ``(name, kind)``, where kind is ``view`` or ``table``.
    """
    views = register_temp_views(get_staging_models(warehouse.star()))
    fact = update_fact(warehouse, update_mode).drop("load_run")
    views |= register_temp_views({ENRICHED_MODEL: with_unit_price(fact)})
    tables = {
        FACT_TABLE: fact,
        **_publish_marts_from_totals(
            update_totals(warehouse), _ALL_ROLL_UPS, warehouse, marts.ALL_MARTS
        ),
    }
    return {
        (name, "view" if name in views else "table"): model
        for name, model in (views | tables).items()
    }


def register_warehouse_views(warehouse: Warehouse) -> None:
    """Register the source tables and all models of a built warehouse as Spark SQL temp views."""
    existing_tables = [
        name
        for name in (*SOURCE_TABLES, *(mart.name for mart in marts.ALL_MARTS))
        if warehouse.exists(name)
    ]
    fact = read_fact(warehouse).drop("load_run")
    models = {
        **get_staging_models(warehouse.star()),
        FACT_TABLE: fact,
        ENRICHED_MODEL: with_unit_price(fact),
    }
    register_temp_views(
        models | {name: warehouse.read(name) for name in existing_tables}
    )


def warehouse_model_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully rebuild all eleven models and report the row count and total amount of each.

    The metrics are read back from the built models. The fact table and all marts must have the same total.
    """
    return _summarize_models(
        build_models(
            Warehouse.on_top_of(spark, data_dir, warehouse_dir), FactUpdate.FULL
        )
    )


def warehouse_model_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the pending files, incrementally update the fact table and marts, and summarize all models.

    Models that don't exist yet are first built from the stored orders. If the dimensions are unchanged, the metrics
    match those of a full rebuild.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    if not get_fact_table(warehouse).batches():
        update_fact(warehouse, FactUpdate.FULL)
        update_totals(warehouse)
    OrderLoader(warehouse).load_deliveries(warehouse.read("daily_orders"))
    return _summarize_models(build_models(warehouse, FactUpdate.NEW_KEYS))


def mart_refresh_preview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the three headline marts and return the top five rows of each by revenue.

    The preview is read back from the written tables as a sanity check.
    """
    published_marts = publish_marts(
        Warehouse.on_top_of(spark, data_dir, warehouse_dir), marts.HEADLINE_MARTS
    )
    return marts.top_rows_per_mart(
        marts.union_headline_marts(published_marts), PREVIEW_ROWS
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of revenue per calendar month of the order date.

    Refunds are included, late-arriving orders count toward their order month, and undated orders get a null month.
    """
    return _publish_mart(marts.MONTHLY_REVENUE, spark, data_dir, warehouse_dir)


def revenue_by_segment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of revenue per customer segment.

    Segment spellings are not normalized. Orders without a known customer or segment are grouped under null.
    """
    return _publish_mart(marts.REVENUE_BY_SEGMENT, spark, data_dir, warehouse_dir)


def revenue_by_segment_by_day(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of revenue per order date and customer segment."""
    return _publish_mart(marts.REVENUE_BY_SEGMENT_DAY, spark, data_dir, warehouse_dir)


def top_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of units and revenue per product name, ranked by revenue.

    Products with the same name are grouped together, unknown ones under null. Revenues equal to the cent share a rank.
    """
    return _publish_mart(marts.TOP_PRODUCTS, spark, data_dir, warehouse_dir)


def top_products_by_day(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of units and revenue per order date and product name, ranked by revenue.

    The rank is global, not partitioned by day, and null revenues sort last.
    """
    return _publish_mart(marts.TOP_PRODUCTS_DAY, spark, data_dir, warehouse_dir)


def customer_ltv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of lifetime value and order count per customer.

    The grain is customer id, name and segment. The order count includes refunds and orders with a null amount.
    """
    return _publish_mart(marts.CUSTOMER_LTV, spark, data_dir, warehouse_dir)


@short_lived_intermediates()
def _publish_mart(
    mart: Mart, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    return warehouse.replace(mart.name, mart.build(warehouse.star().sales(*mart.grain)))


def _publish_marts_from_totals(
    totals: DataFrame, roll_ups: RollUps, warehouse: Warehouse, wanted: Sequence[Mart]
) -> dict[str, DataFrame]:
    marts_by_name = {mart.name: mart for mart in wanted}
    return warehouse.replace_all(
        marts_by_name,
        lambda name: marts_by_name[name].build(
            roll_ups.covering(totals, marts_by_name[name].grain)
        ),
    )


def _summarize_models(models: dict[tuple[str, str], DataFrame]) -> DataFrame:
    return marts.summarize_tables(models, ["model", "kind"]).withColumnRenamed(
        "total", "total_amount"
    )
