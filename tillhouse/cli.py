"""Command-line interface for warehouse loads, reports, streaming jobs and queries."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from getpass import getpass

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.plans.full_run import run_warehouse
from tillhouse.plans.views import publish_catalog_view
from tillhouse.registry import PACKAGES, get_all_queries, get_package_queries
from tillhouse.reports.catalog import DEFAULT_ROW_LIMIT, REPORTS, run_reports
from tillhouse.reports.standard import REPORT_YEAR
from tillhouse.session import build_session
from tillhouse.sources.jdbc import Database
from tillhouse.sources.segments import LandingZone, read_csv_stream
from tillhouse.sources.warehouse import DatabaseWarehouse, Warehouse
from tillhouse.streaming.alerts import SpikeAlertJob
from tillhouse.streaming.job import MicroBatchJob
from tillhouse.streaming.loads import FactLoadJob, FileIngestJob
from tillhouse.streaming.orders import OrderAssemblyJob
from tillhouse.streaming.product_changes import (
    MasterRefreshJob,
    PendingMatchJob,
    feed_with_deliveries,
)
from tillhouse.streaming.totals import (
    AffinityCountsJob,
    QuarterlyTotalsJob,
    SlidingRevenueJob,
)

PASSWORD_ENV_VAR = "TILLHOUSE_DATABASE_PASSWORD"

_TYPE_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    bool: lambda text: text.lower() in ("true", "yes", "1"),
}

_AGGREGATION_JOBS = {
    "quarter_totals": QuarterlyTotalsJob,
    "sliding_revenue": SlidingRevenueJob,
    "affinity_counts": AffinityCountsJob,
}
_PRODUCT_DELIVERY_JOBS = {
    "master_refresh": MasterRefreshJob,
    "pending_match": PendingMatchJob,
}
_OTHER_STREAM_JOBS = ("file_ingest", "fact_load", "order_assembly", "spike_alerts")


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _run(args: Namespace) -> None:
    """Load the three CSV inputs into a warehouse and print all ten reports."""
    if args.view_schema and args.database_url:
        raise SystemExit("leave out --view-schema: a database keeps the view itself")
    warehouse = _build_warehouse(args)
    input_paths = (args.customers, args.products, args.transactions)
    reports = run_warehouse(
        warehouse, *input_paths, year=args.year, export=not args.no_export
    )
    if args.view_schema:
        publish_catalog_view(warehouse, args.view_schema)
    for name, df in reports.items():
        _show(name, REPORTS[name].first_rows(df, args.limit), args.limit)


def _run_report(args: Namespace) -> None:
    """Print one or all reports from the warehouse's fact table."""
    warehouse = _build_warehouse(args)
    if not warehouse.facts.exists():
        raise SystemExit("the warehouse has no fact table yet")
    report_names = [args.name] if args.name else REPORTS
    for name, df in run_reports(warehouse.sales(), report_names, args.year, args.limit):
        _show(name, df, args.limit)


def _run_stream(args: Namespace) -> None:
    """Run a streaming job on files arriving in a landing directory."""
    if (args.job in _PRODUCT_DELIVERY_JOBS) != bool(args.deliveries):
        raise SystemExit(
            f"--deliveries goes with {' and '.join(_PRODUCT_DELIVERY_JOBS)}, which need it"
        )
    warehouse = _build_warehouse(args)
    spark = warehouse.spark
    files_per_segment = args.files_per_segment
    if args.job == "file_ingest":
        stream = read_csv_stream(spark, args.landing, files_per_segment)
    else:
        stream = LandingZone(
            spark, args.landing, schemas.FEED_SCHEMA, files_per_segment
        ).stream()
    if args.deliveries:
        deliveries = LandingZone(
            spark, args.deliveries, schemas.PRODUCT_UPDATE_SCHEMA, files_per_segment
        )
        stream = feed_with_deliveries(stream, deliveries.stream())
    job = _build_stream_job(args, warehouse)
    if args.once or args.finish:
        job.catch_up(stream)
        if args.finish:
            job.finish()
    else:
        job.start(stream).awaitTermination()


def _run_compaction(args: Namespace) -> None:
    """Compact the small files left by loads in one year of the fact table."""
    facts = Warehouse(build_session(args.master), args.warehouse).facts
    if not facts.exists():
        raise SystemExit("the warehouse has no fact table yet")
    facts.compact(args.year)


def _run_query(args: Namespace) -> None:
    """Run a query on the tables in a data directory."""
    query = get_all_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"unknown query {args.name!r}; the command 'list' names them all"
        )
    options = _parse_query_options(query, args)
    result = query(build_session(args.master), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(args.name, result, args.limit)


def _list_queries(_: Namespace) -> None:
    """List all queries with their descriptions."""
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _parse_query_options(
    query: Callable[..., DataFrame], args: Namespace
) -> dict[str, object]:
    """Build the query's keyword arguments, parsing each value as its annotated type."""
    parameters = inspect.signature(query).parameters
    options = {}
    if args.output_dir:
        if "output_dir" not in parameters:
            raise SystemExit(
                f"{args.name} stores no tables; use --save to keep its result"
            )
        options["output_dir"] = args.output_dir
    if args.database_url:
        if "database" not in parameters:
            raise SystemExit(f"{args.name} uses no database")
        options["database"] = _build_database(args)
    parsers = {
        name: _TYPE_PARSERS[parameter.annotation]
        for name, parameter in parameters.items()
        if parameter.annotation in _TYPE_PARSERS
    }
    for setting in args.set:
        name, _, raw_value = setting.partition("=")
        if name not in parsers:
            raise SystemExit(
                f"{args.name} has no setting {name!r}; it has {sorted(parsers)}"
            )
        options[name] = parsers[name](raw_value)
    return options


def _build_warehouse(args: Namespace) -> Warehouse:
    spark = build_session(args.master)
    dedup_key = schemas.ORDER_KEY if args.one_per_order else schemas.LINE_KEY
    if not args.database_url:
        return Warehouse(spark, args.warehouse, dedup_key)
    return DatabaseWarehouse(spark, _build_database(args), args.warehouse, dedup_key)


def _build_database(args: Namespace) -> Database:
    password = os.environ.get(PASSWORD_ENV_VAR)
    if args.database_user and password is None:
        password = getpass(f"Password for {args.database_user}: ")
    connection_args = (
        args.database_url,
        args.database_user,
        password,
        args.database_class,
    )
    return Database(
        *connection_args, connections=args.connections, batch_size=args.batch_size
    )


def _build_stream_job(args: Namespace, warehouse: Warehouse) -> MicroBatchJob:
    name, clock_slack = args.job, args.clock_slack
    spark = warehouse.spark
    job_dir = warehouse.path(f"streams/{name}")
    if name == "file_ingest":
        return FileIngestJob(warehouse)
    if name == "order_assembly":
        return OrderAssemblyJob(spark, job_dir, clock_slack)
    if not warehouse.products.exists():
        raise SystemExit(f"{name} needs the warehouse's products; load them first")
    read_products = warehouse.products.read
    if name == "fact_load":
        return FactLoadJob(warehouse, read_products, warehouse.customers.read)
    if name == "spike_alerts":
        return SpikeAlertJob(spark, job_dir, read_products, clock_slack)
    if name in _AGGREGATION_JOBS:
        return _AGGREGATION_JOBS[name](spark, job_dir, read_products)
    return _PRODUCT_DELIVERY_JOBS[name](
        spark, job_dir, read_products, clock_slack, args.max_delivery_lag
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _show(title: str, df: DataFrame, limit: int) -> None:
    print(title)
    df.show(limit, truncate=False)


def _build_parser() -> ArgumentParser:
    session_options = ArgumentParser(add_help=False)
    session_options.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )

    database_options = ArgumentParser(add_help=False)
    database_options.add_argument(
        "--database-url", help="JDBC URL, to keep staging and facts there"
    )
    database_options.add_argument(
        "--database-user",
        help=f"the password is taken from {PASSWORD_ENV_VAR}, or asked for",
    )
    database_options.add_argument(
        "--database-class", help="the JDBC class, if its jar came with --jars"
    )
    database_options.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="tasks that move one table",
    )
    database_options.add_argument(
        "--batch-size",
        type=int,
        default=Database.batch_size,
        help="rows per round trip",
    )

    warehouse_options = ArgumentParser(
        add_help=False, parents=[session_options, database_options]
    )
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    warehouse_options.add_argument(
        "--one-per-order",
        action="store_true",
        help="take a second row of an order as a duplicate",
    )

    report_options = ArgumentParser(add_help=False)
    report_options.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="for the one-year reports"
    )
    report_options.add_argument(
        "--limit", type=int, default=DEFAULT_ROW_LIMIT, help="rows to list per report"
    )

    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run, warehouse_options, report_options)
    for source in ("customers", "products", "transactions"):
        run_parser.add_argument(
            f"--{source}", required=True, help="a CSV file, folder or glob"
        )
    run_parser.add_argument(
        "--no-export", action="store_true", help="skip the customer by product CSV"
    )
    run_parser.add_argument(
        "--view-schema", help="metastore schema in which to keep the quarterly view"
    )

    report_parser = add_command(
        "report", _run_report, warehouse_options, report_options
    )
    report_parser.add_argument("name", nargs="?", choices=list(REPORTS))

    stream_parser = add_command("stream", _run_stream, warehouse_options)
    stream_parser.add_argument(
        "job",
        choices=[*_OTHER_STREAM_JOBS, *_AGGREGATION_JOBS, *_PRODUCT_DELIVERY_JOBS],
    )
    stream_parser.add_argument(
        "--landing", required=True, help="where transaction files arrive"
    )
    stream_parser.add_argument("--deliveries", help="where product deliveries arrive")
    stream_parser.add_argument("--files-per-segment", type=int, default=1000)
    stream_parser.add_argument(
        "--clock-slack",
        type=_parse_seconds,
        default="0",
        help="seconds to wait for late stamps",
    )
    stream_parser.add_argument(
        "--max-delivery-lag",
        type=_parse_seconds,
        help="seconds that deliveries may land behind the feed",
    )
    stream_parser.add_argument("--once", action="store_true", help="catch up and stop")
    stream_parser.add_argument(
        "--finish",
        action="store_true",
        help="catch up, then settle all that is still held open",
    )

    compact_parser = add_command("compact", _run_compaction, session_options)
    compact_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    compact_parser.add_argument("--year", type=int, required=True)

    query_parser = add_command("query", _run_query, session_options, database_options)
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--output-dir", help="where a job that stores tables keeps them"
    )
    query_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as year=2020",
    )
    query_parser.add_argument("--limit", type=int, default=20, help="rows to show")

    add_command("list", _list_queries)
    return parser
