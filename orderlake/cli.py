"""The command line: one subcommand per job, for a scheduler or a person to start."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.models.star import STAGING_MODELS, Models
from orderlake.plans import fact_loads, raw_loads, repairs
from orderlake.plans.audit import get_latest_attempts
from orderlake.plans.backfill import backfill_rates
from orderlake.plans.daily import run_daily
from orderlake.plans.dashboard import (
    DashboardError,
    ensure_published,
    publish_dashboard,
)
from orderlake.plans.ingest import Inbox, ingest
from orderlake.plans.publish import publish_warehouse
from orderlake.plans.recovery import recover_unfinished_runs
from orderlake.plans.refresh import RefreshError, refresh, with_stored_marts
from orderlake.registry import discover_queries, run_query
from orderlake.schemas import ORDER_FEED, RAW_TABLES, SUPPLIER_COLUMNS
from orderlake.session import build_session
from orderlake.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_THRESHOLDS,
    Calendar,
    Run,
    Thresholds,
)
from orderlake.sources.drops import CATALOG_PREFIX, DropFolder
from orderlake.sources.warehouse import MARTS, Warehouse
from orderlake.sources.zones import FILE_FORMATS, Zone
from orderlake.streaming import catalog, facts, feed
from orderlake.streaming.runner import (
    run_available_now,
    start_stream,
    read_parquet_stream,
)

logger = logging.getLogger(__name__)

_STREAMS = ("orders", "changes", "rejects", "facts", "store-revenue", "catalog")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the job that the arguments name, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    try:
        options.job(_Invocation(spark or build_session(), options))
    except (RefreshError, DashboardError) as failure:
        logger.error("%s", failure)
        return 1
    return 0


@dataclass(frozen=True)
class _Invocation:
    """The parsed options, as the objects that the jobs take."""

    spark: SparkSession
    options: Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def run(self) -> Run:
        return Run(self.options.run_id, self.options.now)

    @property
    def calendar(self) -> Calendar:
        return Calendar(*self.options.calendar)

    @property
    def models(self) -> Models:
        return Models(self.warehouse.read_raw, self.run.day, self.calendar)

    @property
    def thresholds(self) -> Thresholds:
        return Thresholds(null_customer_rate=self.options.null_customer_rate)

    @property
    def inbox(self) -> Inbox:
        drops = self.options.supplier_files
        choice = self.options.file_prefix, tuple(
            self.options.expected_columns.split(",")
        )
        return Inbox(
            orders=self.options.orders,
            customers=self.options.customers,
            rate_payloads=self.options.rates,
            supplier_files=DropFolder(self.spark, drops, *choice) if drops else None,
            received_from=self.options.received_from,
            received_before=self.options.received_before,
            invert_quotes=self.options.invert_quotes,
        )


def _daily(call: _Invocation) -> None:
    """Ingest the sources, load the raw tables and refresh the marts."""
    run_daily(
        call.warehouse,
        call.inbox,
        call.run,
        call.thresholds,
        calendar=call.calendar,
        full_refresh=call.options.full_refresh,
    )


def _ingest(call: _Invocation) -> None:
    """Validate the sources and land them in the bronze and quarantine zones."""
    landings = ingest(
        call.warehouse,
        call.inbox,
        call.run,
        dry_run=call.options.dry_run,
        bronze_format=FILE_FORMATS[call.options.format],
    )
    print(*landings, sep="\n")


def _reload(call: _Invocation) -> None:
    """Rebuild the raw tables from all bronze files."""
    bronze = Zone(call.spark, call.options.bronze or call.warehouse.bronze.path)
    print(raw_loads.reload_raw_tables(bronze, call.warehouse))


def _append(call: _Invocation) -> None:
    """Append the landed order changes that are newer than the raw table's high-water mark."""
    print(
        raw_loads.append_landed_changes(call.warehouse, call.run.run_id),
        "rows appended",
    )


def _refresh(call: _Invocation) -> None:
    """Stage the raw tables, run the gates, write the marts and test them."""
    refresh(
        call.warehouse,
        call.models,
        call.thresholds,
        full_refresh=call.options.full_refresh,
    )


def _merge(call: _Invocation) -> None:
    """Upsert the order changes since the high-water mark into the fact table."""
    fact_loads.merge_recent_changes(call.warehouse, call.models)


def _repair(call: _Invocation) -> None:
    """Find and mend what incremental loads of the fact table have missed."""
    correct = call.models.fact_orders
    differences = repairs.repair_fact_drift(call.warehouse, correct, call.run.run_id)
    differences.groupBy("action").count().show()


def _rollback(call: _Invocation) -> None:
    """Split the raw orders into the rows of failed runs and the rest."""
    runs = get_latest_attempts(call.warehouse)
    changes = repairs.roll_back_failed_runs(
        call.warehouse, call.models.raw_orders, runs, call.run
    )
    changes.groupBy("effect").count().show()


def _recover(call: _Invocation) -> None:
    """Withdraw the raw orders of runs that were killed, and close those runs as failed."""
    recover_unfinished_runs(call.warehouse).select("run_id", "start_time").show(
        truncate=False
    )


def _replay(call: _Invocation) -> None:
    """Judge the quarantined orders and customers again, and load those that now pass."""
    for replay in (
        repairs.replay_quarantined_orders,
        repairs.replay_quarantined_customers,
    ):
        replay(call.warehouse, call.run).groupBy("released").count().show()
    raw_loads.load_run(call.warehouse, call.run.run_id)


def _backfill(call: _Invocation) -> None:
    """Load late exchange rates and revalue the stored orders whose rate they change."""
    rates = call.options.rates
    invert = call.options.invert_quotes
    backfill_rates(call.warehouse, rates, call.run, invert).groupBy(
        "currency_code"
    ).count().show()


def _publish(call: _Invocation) -> None:
    """Rebuild the marts, and name them, the raw tables and the staging views in the catalog."""
    schemas = call.options.staging_schema, call.options.marts_schema
    publish_warehouse(call.warehouse, call.run.day, *schemas, call.calendar)


def _dashboard(call: _Invocation) -> None:
    """Publish the dashboard reports from the stored marts."""
    published = publish_dashboard(
        call.warehouse, with_stored_marts(call.models, call.warehouse)
    )
    print(*published, sep="\n")
    ensure_published(published)


def _inventory(call: _Invocation) -> None:
    """Show the load days, rows, files and bytes of each bronze source."""
    call.warehouse.bronze.inventory().show(truncate=False)


def _stream(call: _Invocation) -> None:
    """Run a streaming job over a folder, until it has caught up or at an interval."""
    spark = call.spark
    warehouse = call.warehouse
    options = call.options
    if options.name == "catalog":
        files = DropFolder(spark, options.source, options.file_prefix).stream()
        job = catalog.maintain_catalog(files, warehouse, buckets=options.buckets)
    elif options.name in ("facts", "store-revenue"):
        changes = read_parquet_stream(
            spark, options.source, RAW_TABLES["raw_orders"], options.batch_bytes
        )
        build = (
            facts.merge_facts if options.name == "facts" else facts.total_store_revenue
        )
        job = build(
            changes, warehouse, facts.Pricing(lambda: call.models.stg_exchange_rates)
        )
    else:
        build = {
            "orders": feed.land_orders,
            "changes": feed.deduplicate_changes,
            "rejects": feed.watch_rejects,
        }[options.name]
        job = build(
            read_parquet_stream(spark, options.source, ORDER_FEED, options.batch_bytes),
            warehouse,
        )

    progress = warehouse.stream_progress(options.name)
    if options.every is None:
        run_available_now(job, progress)
    else:
        start_stream(job, progress, options.every).awaitTermination()


def _sql(call: _Invocation) -> None:
    """Run a Spark SQL statement over the raw tables, the staging models and the stored marts."""
    with_stored_marts(call.models, call.warehouse).publish(
        *RAW_TABLES, *STAGING_MODELS, *MARTS
    )
    _show_or_write(call.spark.sql(call.options.statement), call.options.output)


def _query(call: _Invocation) -> None:
    """Run a named query over an export."""
    options = call.options
    _show_or_write(
        run_query(call.spark, options.name, options.export, call.run), options.output
    )


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    fresh = Run()
    timed = ArgumentParser(add_help=False)
    timed.add_argument(
        "--run-id", default=fresh.run_id, help="reuse an id to retry that run"
    )
    timed.add_argument(
        "--now", type=_instant, default=fresh.now, help="ISO time, UTC by default"
    )

    store = ArgumentParser(add_help=False, parents=[timed])
    store.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    store.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=astuple(DEFAULT_CALENDAR),
        metavar="DAY",
        help="first and last day of the date dimension",
    )

    result = ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="store the result as Parquet in this new folder"
    )

    drops = ArgumentParser(add_help=False)
    drops.add_argument(
        "--file-prefix", default=CATALOG_PREFIX, help="of the supplier files"
    )

    quotes = ArgumentParser(add_help=False)
    quotes.add_argument(
        "--invert-quotes", action="store_true", help="quotes are units per dollar"
    )

    inbox = ArgumentParser(add_help=False, parents=[drops, quotes])
    inbox.add_argument("--orders", help="Parquet order records")
    inbox.add_argument("--customers", help="Parquet customer records")
    inbox.add_argument("--rates", help="Parquet answers of the rate service")
    inbox.add_argument("--supplier-files", help="folder of supplier CSV files")
    inbox.add_argument(
        "--received-from", type=_instant, help="skip records that arrived earlier"
    )
    inbox.add_argument(
        "--received-before", type=_instant, help="skip records from this time on"
    )
    inbox.add_argument(
        "--expected-columns",
        default=",".join(SUPPLIER_COLUMNS),
        help="report supplier files whose header lacks one of these comma-separated names",
    )

    gated = ArgumentParser(add_help=False)
    gated.add_argument(
        "--full-refresh", action="store_true", help="rebuild the whole fact table"
    )
    gated.add_argument(
        "--null-customer-rate",
        type=float,
        default=DEFAULT_THRESHOLDS.null_customer_rate,
        help="share of the day's orders without a customer at which the refresh is blocked",
    )

    parser = ArgumentParser(
        prog="orderlake", description=__doc__, fromfile_prefix_chars="@"
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable[[_Invocation], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = job.__name__.lstrip("_")
        purpose = job.__doc__
        command = jobs.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        command.set_defaults(job=job)
        return command

    add(_daily, store, inbox, gated)
    command = add(_ingest, store, inbox)
    command.add_argument(
        "--dry-run", action="store_true", help="judge and count, write nothing"
    )
    command.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    add(_reload, store).add_argument(
        "--bronze", help="a bronze zone other than the warehouse's"
    )
    add(_refresh, store, gated)
    for job in (
        _append,
        _merge,
        _repair,
        _rollback,
        _recover,
        _replay,
        _dashboard,
        _inventory,
    ):
        add(job, store)
    add(_backfill, store, quotes).add_argument(
        "--rates", required=True, help="Parquet answers"
    )
    command = add(_publish, store)
    command.add_argument("--staging-schema", default="staging")
    command.add_argument("--marts-schema", default="marts")
    command = add(_stream, store, drops)
    command.add_argument(
        "--buckets",
        type=int,
        default=catalog.CATALOG_BUCKETS,
        help="folders of the catalog table",
    )
    command.add_argument("name", choices=_STREAMS)
    command.add_argument("--source", required=True, help="the folder to watch")
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--batch-bytes", type=int, help="split a backlog into batches this big"
    )
    add(_sql, store, result).add_argument("statement")
    command = add(_query, timed, result)
    command.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument(
        "--export", required=True, help="folder with a Parquet table per name"
    )
    return parser
