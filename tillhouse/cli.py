"""Command-line interface with one subcommand per scheduled job, plus subcommands for inspecting results."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.values import utc_now
from tillhouse.plans.build import TABLES, build
from tillhouse.plans.daily import run_daily
from tillhouse.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.plans.erasure import erase_customers, find_expired_customers
from tillhouse.plans.ingestion import attach_raw_layer, ingest, recover_skipped
from tillhouse.plans.mart_delta import refresh_daily_sales_delta
from tillhouse.plans.marts import MARTS, SCHEDULED_MARTS, refresh_marts
from tillhouse.plans.raw_compaction import compact_raw_layer, rows_by_batch
from tillhouse.plans.rollback import roll_back
from tillhouse.plans.sales_layout import (
    cluster_sales,
    date_range_sizes,
    find_sales,
    sales_total,
)
from tillhouse.plans.star import StoredStar
from tillhouse.plans.upkeep import compact_tables, create_views
from tillhouse.quality.checks import run_checks
from tillhouse.quality.reconciliation import reconcile_layers
from tillhouse.reports.menu import build_report_registry
from tillhouse.session import build_session
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    read_raw_stream,
)
from tillhouse.sources.landing_folder import read_landing_folder, read_landing_stream
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.items import match_lines_with_orders, monitor_item_quality
from tillhouse.streaming.landing import ingest_as_files_land
from tillhouse.streaming.orders import count_daily_orders, start_order_upsert

_FEEDS = {feed.name: feed for feed in FEEDS}

_OPTIONS = {
    "folder": {"help": "the folder to read"},
    "job": {
        "choices": ["clean_orders", "daily_orders", "line_matches", "item_quality"]
    },
    "name": {"nargs": "?", "help": "the report; leave it out to list them"},
    "query": {"help": "one Spark SQL statement"},
    "batches": {"nargs": "+", "help": "the ids of the batches"},
    "customers": {"nargs": "*", "help": "the ids of the customers"},
    "--inactive-since": {
        "type": date.fromisoformat,
        "help": "also all without an edit or an order from this day on",
    },
    "--rows-per-file": {
        "type": int,
        "help": "the most rows in a file; default: what one shuffle partition holds",
    },
    "--batch-id": {
        "help": "default: a new one; give the id of a failed run to resume it"
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "the business date; default: the present day in UTC",
    },
    "--delivered-at": {
        "type": datetime.fromisoformat,
        "help": "the ingestion time of the rows; default: now",
    },
    "--feed": {
        "action": "append",
        "choices": list(_FEEDS),
        "help": "only this feed; may be repeated",
    },
    "--table": {
        "action": "append",
        "choices": TABLES,
        "help": "only this table; may be repeated",
    },
    "--mart": {
        "action": "append",
        "choices": list(MARTS),
        "help": "only this mart; may be repeated",
    },
    "--cap-watermarks": {
        "action": "store_true",
        "help": "never move a watermark past the delivery time",
    },
    "--rescan": {
        "action": "store_true",
        "help": "derive every row again, as after a change of the rules",
    },
    "--every": {
        "help": "keep running and look this often, such as '5 minutes'; default: stop when caught up"
    },
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "the first order date",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "the last order date",
    },
    "--store-id": {},
    "--customer-id": {},
    "--product-id": {},
}


def _attach(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize the raw layer from a folder of existing raw tables, without copying them."""
    attach_raw_layer(warehouse, args.folder)


def _ingest(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the files in a landing folder into the raw layer."""
    feeds = [_FEEDS[name] for name in args.feed or _FEEDS]
    return ingest(
        warehouse,
        _read_delivery(warehouse, args),
        args.batch_id,
        feeds,
        args.cap_watermarks,
    )


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Stream files from a landing folder into the raw layer, exactly once."""
    ingest_as_files_land(
        warehouse, read_landing_stream(warehouse.spark, args.folder), args.every
    ).awaitTermination()


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Update a table by streaming new files from a folder of raw order and order line datasets."""
    read_orders, read_items = (
        partial(read_raw_stream, warehouse.spark, args.folder, feed)
        for feed in (ORDERS, ORDER_ITEMS)
    )
    if args.job == "clean_orders":
        read_customer_keys = partial(StoredStar(warehouse).keys, CUSTOMERS)
        query = start_order_upsert(
            warehouse,
            read_orders(),
            read_customer_keys,
            lambda: utc_now().date(),
            args.every,
        )
    elif args.job == "daily_orders":
        query = count_daily_orders(warehouse, read_orders(), interval=args.every)
    elif args.job == "line_matches":
        query = match_lines_with_orders(
            warehouse, read_items(), read_orders(), interval=args.every
        )
    else:
        query = monitor_item_quality(warehouse, read_items(), interval=args.every)
    query.awaitTermination()


def _recover(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill records from a landing folder that were skipped by a watermark."""
    for feed in (
        _FEEDS[name] for name in args.feed or _FEEDS if _FEEDS[name].versioned
    ):
        recover_skipped(warehouse, _read_delivery(warehouse, args), feed, args.batch_id)


def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Load the clean tables, rejects, dimensions and facts from the raw layer."""
    build(
        warehouse, args.today, args.batch_id, args.table or TABLES, rescan=args.rescan
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill customer and product dimension history from the raw layer. Run before the first build."""
    star = StoredStar(warehouse)
    validated_dfs = {
        d: star.check(d.feed, star.raw(d.feed), args.today)
        for d in (DIM_CUSTOMER, DIM_PRODUCT)
    }
    loads = [
        dimension.backfill(warehouse, df) for dimension, df in validated_dfs.items()
    ]
    warehouse.commit(*(change for load in loads for change in load.changes))


def _repartition(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Repartition the sales fact by date range, cluster it by store and date, and show partition sizes."""
    cluster_sales(warehouse, args.rows_per_file)
    return date_range_sizes(warehouse)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the marts from the stored facts and dimensions."""
    refresh_marts(warehouse, args.mart or SCHEDULED_MARTS, args.batch_id)


def _update(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally refresh the daily sales mart and list the changed rows."""
    return refresh_daily_sales_delta(warehouse, args.batch_id)


def _check(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the data quality checks and store the results."""
    return run_checks(warehouse, args.today, args.batch_id)


def _reconcile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Check consistency across the warehouse layers."""
    return reconcile_layers(warehouse)


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest a landing folder, build the tables, refresh the marts and run the data quality checks."""
    run_daily(warehouse, _read_delivery(warehouse, args), args.today, args.batch_id)


def _report(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Run a report, an audit or a model on the stored tables."""
    reports = build_report_registry(warehouse, StoredStar(warehouse), args.today)
    if args.name is None:
        print(*reports, sep="\n")
        return None
    if args.name not in reports:
        raise SystemExit(
            f"there is no report {args.name}; choose from {', '.join(reports)}"
        )
    return reports[args.name]()


def _lookup(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count and sum the sales of a store, a customer or a product."""
    filters = {
        name: value
        for name in ("store_id", "customer_id", "product_id")
        if (value := getattr(args, name))
    }
    return sales_total(find_sales(warehouse, args.first, args.last, **filters))


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a SQL query with every stored table registered as a view."""
    create_views(warehouse)
    return warehouse.spark.sql(args.query)


def _rollback(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Roll back batches from the raw layer and all downstream tables, and list the changed rows."""
    return roll_back(
        warehouse, _create_ids_df(warehouse, "batch_id", args.batches), args.today
    )


def _compact(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Archive duplicate raw rows and show row counts by batch."""
    feeds = [_FEEDS[name] for name in args.feed or _FEEDS]
    compact_raw_layer(warehouse, feeds, args.batch_id)
    return rows_by_batch(warehouse, feeds)


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase customers' names and contact details, and list the replaced files that you must then delete."""
    customer_ids = _create_ids_df(warehouse, "customer_id", args.customers)
    if args.inactive_since:
        customer_ids = customer_ids.union(
            find_expired_customers(StoredStar(warehouse).raw, args.inactive_since)
        )
    print(*erase_customers(warehouse, customer_ids), sep="\n")


def _tidy(warehouse: Warehouse, args: Namespace) -> None:
    """Compact small files, and list unreferenced folders and files."""
    compact_tables(warehouse)
    print(*warehouse.unlisted_paths(), sep="\n")


def _create_ids_df(
    warehouse: Warehouse, column: str, values: Sequence[str]
) -> DataFrame:
    return warehouse.spark.createDataFrame(
        [(value,) for value in values], f"{column} string"
    )


def _read_delivery(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return read_landing_folder(warehouse.spark, args.folder, args.delivered_at)


_COMMANDS = {
    "attach": (_attach, "folder"),
    "ingest": (
        _ingest,
        "folder",
        "--delivered-at",
        "--feed",
        "--cap-watermarks",
        "--batch-id",
    ),
    "watch": (_watch, "folder", "--every"),
    "stream": (_stream, "job", "folder", "--every"),
    "recover": (_recover, "folder", "--delivered-at", "--feed", "--batch-id"),
    "build": (_build, "--today", "--table", "--rescan", "--batch-id"),
    "backfill": (_backfill,),
    "repartition": (_repartition, "--rows-per-file"),
    "refresh": (_refresh, "--mart", "--batch-id"),
    "update": (_update, "--batch-id"),
    "check": (_check, "--today", "--batch-id"),
    "reconcile": (_reconcile,),
    "daily": (_daily, "folder", "--delivered-at", "--today", "--batch-id"),
    "report": (_report, "name", "--today"),
    "lookup": (
        _lookup,
        "--store-id",
        "--customer-id",
        "--product-id",
        "--first",
        "--last",
    ),
    "sql": (_sql, "query"),
    "rollback": (_rollback, "batches", "--today"),
    "compact": (_compact, "--feed", "--batch-id"),
    "erase": (_erase, "customers", "--inactive-since"),
    "tidy": (_tidy,),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillhouse", description="A retail sales warehouse on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="the Spark master; default: what spark-submit was given"
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(
            run=handler, today=utc_now().date(), delivered_at=utc_now()
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = args.run(Warehouse(build_session(args.master), args.warehouse), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
