"""Command-line interface. Run ``python -m tickloom --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tickloom.jobs import discover_jobs
from tickloom.plans.cashflow import EXPORT_DATE_FORMATS, merge_quarter_table
from tickloom.plans.catch_up import catch_up
from tickloom.plans.export import send_star_schema
from tickloom.plans.full_load import run_load
from tickloom.plans.prices import store_price_history
from tickloom.plans.replay import replay_quarantine
from tickloom.reports.scheduled_run import publish_reports
from tickloom.reports.statistics import refresh_since, refresh_stats
from tickloom.session import build_session
from tickloom.sources.database import URL_SETTING, Database
from tickloom.sources.landing import (
    LONG_PRICES,
    WATCHLIST,
    ZONE_SETTING,
    read_feed,
    read_wide_prices,
)
from tickloom.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    if zone := getattr(arguments, "zone", None):
        build_session().conf.set(ZONE_SETTING, zone)
    arguments.command(arguments)


def _load(arguments: argparse.Namespace) -> None:
    """Merge landed profiles, statements and bars into the warehouse."""
    warehouse = Warehouse(build_session(), arguments.warehouse, arguments.seed)
    symbols = arguments.symbols or read_feed(
        warehouse.spark, arguments.landing, WATCHLIST
    )
    run_load(
        arguments.landing,
        warehouse,
        symbols,
        arguments.run_time,
        not arguments.no_wide_feed,
    )


def _load_quarters(arguments: argparse.Namespace) -> None:
    """Merge a CSV export with a row per quarter and a column per line item."""
    warehouse = _open_warehouse(arguments)
    # Keep amounts as strings until they are stored, to avoid losing precision in a double.
    csv_df = warehouse.spark.read.csv(arguments.csv, header=True, mode="FAILFAST")
    quarters_df = csv_df.withColumnRenamed(arguments.order_by, "ingest_seq").withColumn(
        "ingest_seq", F.col("ingest_seq").cast("bigint")
    )
    merge_quarter_table(
        warehouse, quarters_df, arguments.run_time, date_formats=arguments.date_format
    )


def _load_history(arguments: argparse.Namespace) -> None:
    """Store the wide price feed as bars, including all metrics and unknown tickers."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    store_price_history(warehouse, read_wide_prices(warehouse.spark, arguments.landing))


def _replay(arguments: argparse.Namespace) -> None:
    """Load quarantined bars that now have a matching company."""
    replay_quarantine(_open_warehouse(arguments), arguments.run_time)


def _catch_up(arguments: argparse.Namespace) -> None:
    """Merge the price feed one fetch date at a time, skipping completed loads."""
    warehouse = _open_warehouse(arguments)
    landed_df = read_feed(warehouse.spark, arguments.landing, LONG_PRICES)
    for load_date in catch_up(warehouse, landed_df, arguments.run_time):
        print(f"loaded {load_date}")


def _refresh(arguments: argparse.Namespace) -> None:
    """Refresh the stored hourly statistics."""
    if arguments.since:
        refresh_since(_open_warehouse(arguments), arguments.since)
    else:
        refresh_stats(_open_warehouse(arguments))


def _report(arguments: argparse.Namespace) -> None:
    """Write the moving-average, hourly-return and top-performers reports."""
    for name in publish_reports(_open_warehouse(arguments)):
        print(f"published {name}")


def _export(arguments: argparse.Namespace) -> None:
    """Upsert the star schema into the database at spark.tickloom.jdbc.url."""
    warehouse = _open_warehouse(arguments)
    database = Database(
        warehouse.spark, warehouse.spark.conf.get(URL_SETTING), arguments.schema
    )
    send_star_schema(warehouse, database, arguments.since)


def _superseded(arguments: argparse.Namespace) -> None:
    """Print the directories and files that are no longer referenced by any table."""
    for path in _open_warehouse(arguments).superseded_paths():
        print(path)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job, and show its result or write it as Parquet."""
    job = discover_jobs()[arguments.job]
    job_options = {
        "output_dir": arguments.warehouse,
        "run_time": arguments.run_time,
        "every": arguments.every,
    }
    supported = job_options.keys() & inspect.signature(job).parameters
    result_df = job(
        build_session(),
        arguments.data,
        **{name: job_options[name] for name in supported},
    )
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=False)


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    """Open a loaded or seeded warehouse, or exit so that a mistyped path is not read as empty."""
    warehouse = Warehouse(build_session(), arguments.warehouse, arguments.seed)
    if not warehouse.companies.exists():
        raise SystemExit(
            f"There is no warehouse at {arguments.warehouse}; run `load` first"
        )
    return warehouse


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    warehouse_opts.add_argument(
        "--seed", help="a folder of existing tables to start from"
    )
    zone_opts = argparse.ArgumentParser(add_help=False)
    zone_opts.add_argument(
        "--zone", help="the exchange's time zone, if times land as instants"
    )
    landing_opts = argparse.ArgumentParser(add_help=False, parents=[zone_opts])
    landing_opts.add_argument(
        "--landing", required=True, help="the folder of the landed feeds"
    )
    run_time_opts = argparse.ArgumentParser(add_help=False)
    run_time_opts.add_argument(
        "--run-time",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc),
        help="the ISO time to stamp written rows with; now by default",
    )
    since_opts = argparse.ArgumentParser(add_help=False)
    since_opts.add_argument(
        "--since",
        type=_parse_timestamp,
        help="only for bars written from this ISO time",
    )

    parser = argparse.ArgumentParser(
        prog="tickloom", description="A stock-market warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    load = add_command("load", _load, landing_opts, warehouse_opts, run_time_opts)
    load.add_argument(
        "--symbols", nargs="+", help="the symbols to load; the watchlist by default"
    )
    load.add_argument(
        "--no-wide-feed", action="store_true", help="load the long price feed only"
    )
    quarters = add_command(
        "load-quarters", _load_quarters, warehouse_opts, run_time_opts
    )
    quarters.add_argument(
        "csv", help="a file or folder with a stock symbol and a fiscal date"
    )
    quarters.add_argument(
        "--order-by", required=True, help="the column that numbers the rows"
    )
    quarters.add_argument(
        "--date-format",
        nargs="+",
        default=EXPORT_DATE_FORMATS,
        help="patterns besides ISO",
    )
    add_command("load-history", _load_history, landing_opts, warehouse_opts)
    add_command("replay", _replay, warehouse_opts, run_time_opts)
    add_command("catch-up", _catch_up, landing_opts, warehouse_opts, run_time_opts)
    add_command("refresh", _refresh, warehouse_opts, since_opts)
    add_command("report", _report, warehouse_opts)
    add_command("export", _export, warehouse_opts, since_opts).add_argument(
        "--schema", help="the database schema"
    )
    add_command("superseded", _superseded, warehouse_opts)
    add_command("jobs", _jobs)
    run = add_command("run", _run, run_time_opts, zone_opts)
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that `jobs` lists"
    )
    run.add_argument(
        "--data", required=True, help="the folder of the feeds and tables to read"
    )
    run.add_argument(
        "--warehouse", help="where the job writes tables; a scratch folder by default"
    )
    run.add_argument("--result", help="a new folder for the result")
    run.add_argument(
        "--every", help="keep a stream running, with a batch at this interval"
    )
    return parser
