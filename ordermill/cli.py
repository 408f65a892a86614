"""Load, model, test and query an order warehouse. The exit status is 1 if a test fails or a file holds up a load."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ordermill.jobs import discover_jobs
from ordermill.plans.agent import (
    DEFAULT_SESSION_ID,
    answer_questions,
    get_configured_model,
)
from ordermill.plans.compaction import compact_orders
from ordermill.plans.daily import STAGE_ATTEMPTS, DailyJob, Delivery
from ordermill.plans.dimensions import load_snapshot
from ordermill.plans.fact import FactUpdate, get_fact_id_index, read_fact
from ordermill.plans.loading import OrderLoader
from ordermill.plans.marts import build_models, register_warehouse_views
from ordermill.plans.quality import check_orders, run_data_tests
from ordermill.plans.serving import PUBLISHED_KPIS, export_marts
from ordermill.session import start_session
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.ingest import ingest_order_files
from ordermill.streaming.runner import Pace

SHOWN_ROWS = 50

_OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder of the warehouse's tables"},
    "--base": {
        "help": "a folder of source tables for the warehouse to continue from now on; it is only read"
    },
    "--landing": {
        "required": True,
        "help": "the folder in which the daily order files arrive",
    },
    "--customers": {
        "required": True,
        "help": "the customer CSV file, or a folder of its parts",
    },
    "--products": {
        "required": True,
        "help": "the product CSV file, or a folder of its parts",
    },
    "--orders": {
        "required": True,
        "help": "the order snapshot's CSV file, or a folder of its parts",
    },
    "--fact-update": {
        "type": FactUpdate,
        "choices": list(FactUpdate),
        "default": FactUpdate.NEW_KEYS,
    },
    "--until": {
        "choices": list(STAGE_ATTEMPTS),
        "default": "test",
        "help": "stop after this stage",
    },
    "--check-new-only": {
        "action": "store_true",
        "help": "check only the orders that no earlier run has checked",
    },
    "--buckets": {
        "type": int,
        "required": True,
        "help": "about one for every ten million orders that are expected",
    },
    "--skip-malformed": {
        "action": "store_true",
        "help": "load the files behind a malformed one too",
    },
    "--max-files-per-batch": {"type": int},
    "--poll-every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for files this often, like '5 minutes'",
    },
    "--to": {"required": True, "help": "the folder to write to"},
    "--overwrite": {
        "action": "store_true",
        "help": "replace earlier exports of the same marts",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet, instead of showing its first rows"
    },
    "--session": {
        "default": DEFAULT_SESSION_ID,
        "help": "the chat session to log the questions under",
    },
    "figure": {"choices": list(PUBLISHED_KPIS)},
    "marts": {"nargs": "+"},
    "questions": {"nargs": "+"},
    "query": {},
}


def daily(args: Namespace) -> bool:
    """Load the day's files, check them, build the fact and the marts, and test them; or resume a stopped run."""
    delivery = Delivery(args.landing, (args.customers, args.products))
    report = DailyJob(
        _open_warehouse(args),
        delivery,
        args.fact_update,
        check_new_only=args.check_new_only,
    ).run(args.until)
    _show(report.orderBy("position"))
    return report.filter(col("status") == "failed").isEmpty()


def load(args: Namespace) -> bool:
    """Append the new files of the landing folder to the order table, and show what each did."""
    loader = OrderLoader(_open_warehouse(args))
    malformed = loader.load_folder(args.landing, skip_malformed=args.skip_malformed)
    _show(loader.audit().orderBy(desc("rows_before"), desc("file_name")))
    return args.skip_malformed or malformed is None


def watch(args: Namespace) -> bool:
    """Ingest the landing folder as a stream."""
    ingest_order_files(
        _open_warehouse(args),
        args.landing,
        Pace(args.max_files_per_batch, args.poll_every),
    )
    return True


def snapshot(args: Namespace) -> bool:
    """Replace the customers, the products and the snapshot orders from a one-off export."""
    load_snapshot(_open_warehouse(args), args.customers, args.products, args.orders)
    return True


def build(args: Namespace) -> bool:
    """Bring the fact and the marts up to date."""
    build_models(_open_warehouse(args), args.fact_update)
    return True


def index(args: Namespace) -> bool:
    """Write the bucketed ids of the orders and the fact anew, to merge their files or change the number of buckets."""
    warehouse = _open_warehouse(args)
    for ids in (OrderLoader(warehouse).ids, get_fact_id_index(warehouse)):
        ids.build(args.buckets)
    return True


def compact(args: Namespace) -> bool:
    """Merge the batches that the loads of each past month have left in the order table and the ledger."""
    compact_orders(OrderLoader(_open_warehouse(args)))
    return True


def check(args: Namespace) -> bool:
    """Check the order table and run the data tests on the built models."""
    warehouse = _open_warehouse(args)
    check_orders(warehouse.read("incremental_orders"))
    report, failed_tests = run_data_tests(
        warehouse, warehouse.star(), read_fact(warehouse)
    )
    _show(report.orderBy("passed", "model", "column_name"))
    return failed_tests == 0


def export(args: Namespace) -> bool:
    """Write marts on the allow-list as JSON records."""
    receipts = export_marts(
        _open_warehouse(args), args.marts, args.to, overwrite=args.overwrite
    )
    _show(receipts)
    return receipts.filter(col("status") != "served").isEmpty()


def figure(args: Namespace) -> bool:
    """Show or store a key figure, from the built marts."""
    _write_or_show(PUBLISHED_KPIS[args.figure](_open_warehouse(args)), args.output)
    return True


def ask(args: Namespace) -> bool:
    """Answer business questions from the built marts, and log them."""
    warehouse = _open_warehouse(args)
    answers = answer_questions(
        warehouse, args.questions, args.session, get_configured_model(warehouse.spark)
    )
    rows = answers.orderBy("request_id").take(len(args.questions))
    for row in rows:
        print(f"{row.question} [{', '.join(row.tools)}]\n{row.answer or row.error}\n")
    return not any(row.error for row in rows)


def sql(args: Namespace) -> bool:
    """Run a Spark SQL query on the source tables and the built models, and show or store its result."""
    warehouse = _open_warehouse(args)
    register_warehouse_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.query), args.output)
    return True


def run(args: Namespace) -> bool:
    """Run one job on a folder of source tables, and show or store its result."""
    job = discover_jobs()[args.job]
    kept_in = (
        {"warehouse_dir": args.warehouse}
        if "warehouse_dir" in inspect.signature(job).parameters
        else {}
    )
    _write_or_show(
        job(start_session(), args.data, **kept_in, **dict(args.set)), args.output
    )
    return True


def jobs(_: Namespace) -> bool:
    """List the jobs that 'run' can start."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return True


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    return 0 if args.command(args) else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], bool], *options: str) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        for option in options:
            own.add_argument(option, **_OPTIONS[option])
        return own

    warehouse = ("--warehouse", "--base")
    add(
        daily,
        *warehouse,
        "--landing",
        "--customers",
        "--products",
        "--fact-update",
        "--check-new-only",
        "--until",
    )
    add(load, *warehouse, "--landing", "--skip-malformed")
    add(watch, *warehouse, "--landing", "--max-files-per-batch", "--poll-every")
    add(snapshot, *warehouse, "--customers", "--products", "--orders")
    add(build, *warehouse, "--fact-update")
    add(index, *warehouse, "--buckets")
    add(compact, *warehouse)
    add(check, *warehouse)
    add(export, *warehouse, "--to", "--overwrite", "marts")
    add(figure, *warehouse, "--output", "figure")
    add(ask, *warehouse, "--session", "questions")
    add(sql, *warehouse, "--output", "query")
    add(jobs)
    one_job = add(run, "--output")
    one_job.add_argument(
        "job", choices=list(discover_jobs()), metavar="JOB", help="a name from 'jobs'"
    )
    one_job.add_argument(
        "--data", required=True, help="the folder of the source tables; it is only read"
    )
    one_job.add_argument(
        "--warehouse",
        help="where the tables that the job writes are kept; by default they aren't",
    )
    one_job.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="like top=10 or backtest=false",
    )
    return parser


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _open_warehouse(args: Namespace) -> Warehouse:
    spark = start_session()
    return (
        Warehouse.on_top_of(spark, args.base, args.warehouse)
        if args.base
        else Warehouse(spark, args.warehouse)
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _show(rows: DataFrame) -> None:
    rows.show(SHOWN_ROWS, truncate=False)
