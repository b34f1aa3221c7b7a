"""Set up the sources, update and inspect the job, or run a ready-made plan."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.jobs.config import JobConfig
from cupel.jobs.medallion import MedallionJob
from cupel.jobs.orders import get_status_repair_exprs
from cupel.jobs.setup import set_up_sources
from cupel.plans import available_plans
from cupel.session import build_session, cached
from cupel.sinks.warehouse import Warehouse

Options = argparse.Namespace
MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    return options.command(options) or 0


def setup(options: Options) -> None:
    """Create the source tables from Parquet orders and a customer export."""
    spark = _get_or_create_session()
    warehouse = Warehouse(spark, options.root, options.namespace)
    orders = spark.read.parquet(options.orders)
    customers = spark.read.parquet(options.customers)
    sources = set_up_sources(warehouse, orders, customers, options.run_time)
    for role, table in sources._asdict().items():
        print(f'{role} = "{table.location}"')


def update(options: Options) -> None:
    """Process the new input, and show how it fared under the rules."""
    job = _load_job(options)
    (job.full_refresh if options.full_refresh else job.update)(options.run_time)
    _show(job.events.quality_report())


def report(options: Options) -> None:
    """Show the latest rule results, the size of every layer, and gold."""
    job = _load_job(options)
    for table in (
        job.events.quality_report(),
        job.row_counts(),
        job.sales.gold.by_segment(),
    ):
        _show(table)


def validate(options: Options) -> int:
    """Reconcile gold with silver, and fail if any count or sum differs."""
    sales = _load_job(options).sales
    _show(sales.reconcile())
    with cached(sales.discrepancies()) as discrepancies:
        if discrepancies.isEmpty():
            return 0
        _show(discrepancies)
    return 1


def trace(options: Options) -> None:
    """Show which tables hold the given order or customer keys."""
    job = _load_job(options)
    _show(
        (job.trace_orders if options.kind == "orders" else job.trace_customers)(
            *options.keys
        )
    )


def repair(options: Options) -> None:
    """Release the dropped orders whose status is only misspelled."""
    print(
        f"{_load_job(options).replay_dropped(get_status_repair_exprs())} orders released to bronze"
    )


def sql(options: Options) -> None:
    """Run a query on the job's tables."""
    warehouse = _load_job(options).warehouse
    _write_or_show(warehouse.spark.sql(options.query), options.output)


def plans(_: Options) -> None:
    """List the ready-made plans."""
    for name, plan in sorted(available_plans().items()):
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def run(options: Options) -> None:
    """Run a ready-made plan on a folder of recorded tables."""
    _write_or_show(
        available_plans()[options.plan](_get_or_create_session(), options.data_dir),
        options.output,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[Options], int | None], *positional: str
    ) -> argparse.ArgumentParser:
        arguments = commands.add_parser(command.__name__, help=command.__doc__)
        arguments.set_defaults(command=command)
        for name in positional:
            arguments.add_argument(name)
        return arguments

    setting_up = add(setup, "root", "namespace", "orders", "customers")
    updating = add(update, "config")
    for timed in (setting_up, updating):
        timed.add_argument(
            "--run-time", type=_instant, help="ISO time in place of the clock"
        )
    updating.add_argument(
        "--full-refresh", action="store_true", help="rebuild silver and gold"
    )
    for command in (report, validate, repair):
        add(command, "config")
    tracing = add(trace, "config")
    tracing.add_argument("kind", choices=["orders", "customers"])
    tracing.add_argument("keys", type=int, nargs="+")
    querying = add(sql, "config", "query")
    add(plans)
    running = add(run)
    running.add_argument("plan", choices=available_plans(), metavar="plan")
    running.add_argument("data_dir")
    for writing in (querying, running):
        writing.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_job(options: Options) -> MedallionJob:
    return JobConfig.load(options.config).open(_get_or_create_session())


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)
