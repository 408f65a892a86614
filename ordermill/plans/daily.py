"""The daily job: load and validate new orders, build the fact table and marts, and test the published data."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.operators.quality import OrderProfile
from ordermill.operators.sales import stage_orders
from ordermill.plans.dimensions import Source, refresh_dimensions
from ordermill.plans.fact import FactUpdate, read_fact
from ordermill.plans.loading import OrderLoader
from ordermill.plans.marts import build_models
from ordermill.plans.quality import check_orders, run_data_tests
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum attempts per stage, in execution order. A failed load must be investigated before it is rerun.
STAGE_ATTEMPTS = {"load": 1, "validate": 2, "transform": 2, "test": 1}

RUN_LOG = schemas.table(
    run=schemas.INT,
    first_batch=schemas.INT,
    last_batch=schemas.INT,
    stage=schemas.TEXT,
    position=schemas.INT,
    status=schemas.TEXT,
    measure=schemas.BIGINT,
    finished_at=schemas.TIMESTAMP,
)

StageResult = tuple[str, int | None]


@dataclass(frozen=True)
class Delivery:
    """One day's input: a landing folder or parsed order files, and optional customer and product snapshots."""

    orders: str | DataFrame
    dimensions: tuple[Source, Source] | None = None


class DailyJob:
    """Runs the four stages and records a status and a measure for each in the ``run_log`` table.

    ========= ================================================ ==========================================
    stage     status other than ``ok``                         measure
    ========= ================================================ ==========================================
    load      ``warned`` if malformed files were skipped       rows appended
    validate  ``warned`` if there are suspect rows             rows with a null or duplicate order ID
    transform                                                  fact rows
    test      ``failed`` if a test fails; marts are retained   failed tests
    ========= ================================================ ==========================================

    A stage that raises is logged as ``error`` and stops the job. The next invocation resumes that run from the
    incomplete stage instead of starting a new one.

    With ``check_new_only``, validation and tests skip orders checked by an earlier run. Their cost then scales
    with the day's orders instead of the full history, and a data quality issue fails only one run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        delivery: Delivery,
        fact_update: FactUpdate = FactUpdate.NEW_KEYS,
        *,
        check_new_only: bool = False,
    ):
        self.warehouse = warehouse
        self.delivery = delivery
        self.fact_update = fact_update
        self.check_new_only = check_new_only
        self._loader = OrderLoader(warehouse)
        self._log = warehouse.batch_table("run_log", RUN_LOG)
        self._findings: OrderProfile | None = None

    def run(self, until: str = "test") -> DataFrame:
        """Start or resume a run, execute up to and including stage ``until``, and return the completed stages."""
        run_id, first_batch, num_completed = self._starting_point()
        self._findings = None
        from_batch = self._first_unchecked_batch(run_id) if self.check_new_only else 0
        actions = {
            "load": lambda: self._load(first_batch),
            "validate": lambda: self._validate(from_batch),
            "transform": self._transform,
            "test": lambda: self._test(from_batch),
        }
        stages = list(STAGE_ATTEMPTS)
        for stage in stages[num_completed : stages.index(until) + 1]:
            result: StageResult = ("error", None)
            try:
                result = _try_run_stage(stage, actions[stage])
            finally:
                log.info("Run %d, stage %s: %s (%s)", run_id, stage, *result)
                batch_range = first_batch, self._loader.orders.last_batch()
                entry = (
                    run_id,
                    *batch_range,
                    stage,
                    stages.index(stage) + 1,
                    *result,
                    datetime.now(UTC),
                )
                self._log.append(
                    create_literal_df(self.warehouse.spark, RUN_LOG, [entry])
                )
        entries = self._log.read().filter(
            (col("run") == run_id) & (col("status") != "error")
        )
        return entries.select("stage", "position", "status", "measure")

    def _starting_point(self) -> tuple[int, int, int]:
        """Return the run ID, the first order batch the run loads, and the number of completed stages."""
        last_entry: Row | None = self._log.read(since=self._log.last_batch()).first()
        num_completed = (
            0
            if last_entry is None
            else last_entry.position - (last_entry.status == "error")
        )
        if last_entry is not None and num_completed < len(STAGE_ATTEMPTS):
            return last_entry.run, last_entry.first_batch, num_completed
        return (
            (1 if last_entry is None else last_entry.run + 1),
            self._loader.ledger.last_batch() + 1,
            0,
        )

    def _first_unchecked_batch(self, run: int) -> int:
        """Return the first unchecked order batch. Each earlier run checked all batches present after its load."""
        earlier_loads = self._log.read().filter(
            (col("run") < run) & (col("stage") == "load")
        )
        (last_checked_batch,) = earlier_loads.agg(F.max("last_batch")).first()
        return 0 if last_checked_batch is None else last_checked_batch + 1

    def _load(self, first_batch: int) -> StageResult:
        orders = self.delivery.orders
        malformed_files = None
        if self.delivery.dimensions:
            refresh_dimensions(self.warehouse, *self.delivery.dimensions)
        if isinstance(orders, str):
            malformed_files = self._loader.load_folder(orders, skip_malformed=True)
        else:
            self._loader.load_deliveries(orders)
        return ("warned" if malformed_files else "ok"), self._loader.orders.read(
            since=first_batch
        ).count()

    def _validate(self, from_batch: int) -> StageResult:
        self._findings = check_orders(self._loader.orders.read(since=from_batch))
        return (
            "warned" if self._findings.suspect_rows else "ok"
        ), self._findings.suspect_rows

    def _transform(self) -> StageResult:
        build_models(self.warehouse, self.fact_update)
        return "ok", read_fact(self.warehouse).count()

    def _test(self, from_batch: int) -> StageResult:
        star = self.warehouse.star().with_orders(
            stage_orders(self._loader.orders.read(since=from_batch))
        )
        _, failed_tests = run_data_tests(
            self.warehouse, star, read_fact(self.warehouse, from_batch), self._findings
        )
        return ("failed" if failed_tests else "ok"), failed_tests


def daily_run_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily job on pending deliveries, or resume an interrupted run, and return each stage's status.

    Validation checks only warn. Data test failures fail the run, but only after the marts are published.
    """
    warehouse = Warehouse.on_top_of(spark, data_dir, warehouse_dir)
    return DailyJob(
        warehouse, Delivery(warehouse.read("daily_orders")), FactUpdate.FULL
    ).run()


def _try_run_stage(stage: str, action: Callable[[], StageResult]) -> StageResult:
    for _ in range(STAGE_ATTEMPTS[stage] - 1):
        try:
            return action()
        except Exception:
            log.warning("Stage %s failed and is tried again", stage, exc_info=True)
    return action()
