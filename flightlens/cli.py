"""Command-line interface with one subcommand per job. The exit status is 0 on success and 1 on failure."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.log_cleaning import clean_flight_log
from flightlens.operators.marts import MARTS
from flightlens.operators.quality import control_totals
from flightlens.operators.regions import ALL_REGIONS
from flightlens.plans import (
    build,
    checks,
    dashboard,
    dimensions,
    export,
    facts,
    feed,
    logs,
    refresh,
    training,
)
from flightlens.plans.catalog import publish_catalog
from flightlens.plans.reporting import REPORTS, ReportContext
from flightlens.queries import named_queries
from flightlens.session import build_session
from flightlens.sources.archive import read_with_schema, read_for_parsing
from flightlens.sources.feed import LAYOUTS, read_feed_files
from flightlens.sources.flight_log import (
    read_log_files,
    read_log_lines,
    split_log_lines,
)
from flightlens.sources.regions import read_regions
from flightlens.sources.streams import FILES_PER_BATCH, read_stream
from flightlens.storage.external import ExternalTable
from flightlens.storage.pointer import ConcurrentUpdateError
from flightlens.storage.warehouse import MissingTableError, Warehouse
from flightlens.streaming import (
    events,
    feed_status,
    landings,
    live_marts,
    monitors,
    scoring,
)
from flightlens.streaming.batches import DEFAULT_INTERVAL_SECONDS

logger = logging.getLogger(__name__)

_PATHS = {
    "airlines": "CSV file or folder of airlines",
    "airports": "CSV file or folder of airports",
    "archive": "folder of archived Parquet tables",
    "events": "folder in which live event files arrive",
    "feed": "file or folder of feed records",
    "history": "Parquet flight history",
    "landing": "folder for landed feed records and rejected fetches",
    "lines": "Parquet table of log lines (file_id, line_no, line)",
    "logs": "file or folder of CSV flight logs",
    "output": "folder for the result",
    "pages": "Parquet table of feed pages",
    "records": "folder in which feed record files arrive",
    "staging": "folder for the staged Parquet files",
    "warehouse": "the warehouse folder",
}

# These errors have self-explanatory messages, so they are logged without a stack trace.
_EXPECTED_ERRORS = (
    FileNotFoundError,
    ConcurrentUpdateError,
    MissingTableError,
    build.StaleMartError,
    checks.FailedChecksError,
    dimensions.InvalidKeyError,
    export.IncompleteExportError,
    logs.ReconciliationError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. If it returns a DataFrame, show it, or write it as Parquet when ``--save`` is set."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightlens").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def _clean_logs(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV flight logs and write them as Parquet."""
    logs.process_flight_logs(
        spark, args.logs, args.output, args.roll_overnight, args.by_day
    )


def _quarantine_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split log lines into accepted and quarantined, and count the quarantined lines by reason."""
    quarantined = logs.quarantine_log_lines(_read_input_lines(spark, args), args.output)
    return quarantined.groupBy("reason").count()


def _load_external(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a table in an external system with the cleaned logs, and reconcile it."""
    target = ExternalTable(args.format, args.table, dict(args.option), args.in_catalog)
    return logs.load_external_table(
        clean_flight_log(read_log_files(spark, args.logs)), args.staging, target
    )


def _ingest_pages(spark: SparkSession, args: Namespace) -> None:
    """Write the records from accepted feed fetches to the landing zone."""
    feed.ingest_feed_pages(spark, args.pages, args.landing)


def _scan_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten feed records to Parquet, and count the valid and malformed records."""
    scanned = feed.scan_feed_records(
        read_feed_files(spark, args.feed, args.layout), args.output
    )
    return scanned.groupBy("is_valid").count()


def _load_feed(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the fact table with repaired feed and history records."""
    feed.load_feed(spark, args.feed, args.warehouse, args.layout, args.history)


def _load_arrays(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the delivered flights table with records from JSON array files, including their source positions."""
    feed.load_feed_arrays(spark, args.feed, args.warehouse)


def _load_history(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the fact table with a copy of the Parquet history, partitioned by day."""
    facts.load_history(Warehouse(spark, args.warehouse), args.history)


def _load_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the airline and airport dimension tables."""
    dimensions.load_dimensions(spark, args.airlines, args.airports, args.warehouse)


def _adopt_history(spark: SparkSession, args: Namespace) -> None:
    """Register existing Parquet history as the fact table without copying it."""
    facts.adopt_history(Warehouse(spark, args.warehouse), args.history)


def _add_logs(spark: SparkSession, args: Namespace) -> None:
    """Append a log delivery and update the marts incrementally. Idempotent per delivery name."""
    flights = clean_flight_log(read_log_files(spark, args.logs))
    facts.apply_delivery_incrementally(
        Warehouse(spark, args.warehouse), args.delivery, flights
    )


def _merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Upsert each flight's latest log line into the fact table and the marts."""
    corrections = clean_flight_log(split_log_lines(_read_input_lines(spark, args)))
    merge = facts.correct_and_repair if args.repair else facts.merge_corrections
    merge(Warehouse(spark, args.warehouse), corrections)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair self-routes and missing delay causes in the fact table, and list the changed rows."""
    return facts.repair_facts(Warehouse(spark, args.warehouse))


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the marts from the fact table, and show their control totals."""
    build.build_warehouse(spark, args.warehouse)
    return control_totals(
        build.read_relations(Warehouse(spark, args.warehouse).snapshot())
    )


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the not-null checks."""
    return checks.check_warehouse(spark, args.warehouse, args.strict)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export staging, marts and lookup tables as CSV."""
    export.require_complete(export.export_csv(spark, args.warehouse, args.output))


def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List folders that no table references. They are safe to delete while no job is running."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _publish_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's four JSON documents."""
    dashboard.publish_dashboard(spark, args.warehouse, args.output)


def _publish_catalog(spark: SparkSession, args: Namespace) -> None:
    """Register the fact table, lookup tables and marts in the Spark catalog."""
    publish_catalog(Warehouse(spark, args.warehouse).snapshot(), args.namespace)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Run the feed pipeline end to end, from pages to CSV exports."""
    refresh.sync_from_feed(
        spark,
        pages_path=args.pages,
        airlines_path=args.airlines,
        airports_path=args.airports,
        landing_path=args.landing,
        warehouse_path=args.warehouse,
        export_path=args.output,
        history_path=args.history,
        run_id=args.run_id,
    )


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline from CSV logs to marts, with strict data quality checks."""
    refresh.refresh_from_logs(
        spark, args.logs, args.warehouse, args.run_id, args.retries, args.retry_wait
    )


def _live(spark: SparkSession, args: Namespace) -> None:
    """Append live events to the fact table and keep the marts up to date."""
    stream = _read_input_stream(spark, args, args.events, "live_flights")
    warehouse = Warehouse(spark, args.warehouse)
    query = live_marts.start_live_refresh(
        stream, warehouse, MARTS, args.interval, args.dashboard, args.namespace
    )
    query.awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and store live events, and update delay windows, bursts, stream health and scores."""
    stream = _read_input_stream(spark, args, args.events, "live_flights")
    warehouse = Warehouse(spark, args.warehouse)
    consumers = [
        *monitors.MONITORS,
        *([scoring.make_late_arrival_scorer(spark, args.model)] if args.model else []),
    ]
    events.start_event_stream(
        stream, warehouse, consumers, args.interval
    ).awaitTermination()


def _track_status(spark: SparkSession, args: Namespace) -> None:
    """Track each flight's latest status from the stream of feed records."""
    stream = _read_input_stream(spark, args, args.records, "feed_records")
    feed_status.start_status_stream(
        stream, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def _match_landings(spark: SparkSession, args: Namespace) -> None:
    """Match live departures with the feed records that confirm their landing."""
    streams = _read_input_stream(
        spark, args, args.events, "live_flights"
    ), _read_input_stream(spark, args, args.records, "feed_records")
    landings.start_landing_match(
        *streams, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a flight model, and evaluate it on flights from the cutoff date onward."""
    training.train_flight_model(
        read_with_schema(spark, args.history, "flight_history"),
        args.kind,
        args.cutoff,
        args.output,
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a dashboard or workbook report against a warehouse."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    region_airports = read_regions(spark, args.regions)
    return REPORTS[args.name](
        ReportContext(
            snapshot, region_airports, args.region, args.search, args.top, args.hub
        )
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse tables."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    build.register_views(snapshot)
    if snapshot.has(feed_status.STATUS_UPDATES_TABLE):
        feed_status.read_status(snapshot).createOrReplaceTempView("flight_status")
    if snapshot.has(landings.MATCHES_TABLE):
        landings.read_matches(snapshot).createOrReplaceTempView("departure_matches")
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against an archive."""
    return named_queries()[args.name](spark, args.archive)


def _read_input_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_log_lines(spark, args.logs)
        if args.logs
        else read_for_parsing(spark, args.lines, "flight_log")
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, folder: str, schema_name: str
) -> DataFrame:
    return read_stream(
        spark, folder, schema_name, args.files_per_batch, args.file_format
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flightlens", description="Flight delay analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=25,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, help=_PATHS[option])
        return subparser

    _add_load_commands(add_command)
    _add_warehouse_commands(add_command)
    _add_stream_commands(add_command)
    _add_analysis_commands(add_command)
    return parser


def _add_line_source(subparser: argparse.ArgumentParser) -> None:
    source_group = subparser.add_mutually_exclusive_group(required=True)
    for option in ("logs", "lines"):
        source_group.add_argument(f"--{option}", help=_PATHS[option])


def _add_load_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    clean = add_command("clean-logs", _clean_logs, "logs", "output")
    clean.add_argument(
        "--roll-overnight",
        action="store_true",
        help="put overnight arrivals on the next day",
    )
    clean.add_argument(
        "--by-day", action="store_true", help="write a folder per flight date"
    )
    _add_line_source(add_command("quarantine-logs", _quarantine_logs, "output"))

    external = add_command("load-external", _load_external, "logs", "staging")
    external.add_argument(
        "--format", required=True, help="Spark data source of the target, such as jdbc"
    )
    external.add_argument(
        "--table", required=True, help="the target's name, or its folder"
    )
    external.add_argument(
        "--in-catalog",
        action="store_true",
        help="the name is that of a table in Spark's catalog",
    )
    external.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )

    add_command("ingest-pages", _ingest_pages, "pages", "landing")
    scan = add_command("scan-feed", _scan_feed, "feed", "output")
    load = add_command("load-feed", _load_feed, "feed", "warehouse")
    load.add_argument("--history", help=_PATHS["history"])
    for subparser in (scan, load):
        subparser.add_argument(
            "--layout",
            choices=LAYOUTS,
            required=True,
            help="how the files hold records",
        )
    add_command("load-arrays", _load_arrays, "feed", "warehouse")
    add_command("load-history", _load_history, "history", "warehouse")
    add_command(
        "load-dimensions", _load_dimensions, "airlines", "airports", "warehouse"
    )
    add_command("adopt-history", _adopt_history, "history", "warehouse")


def _add_warehouse_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    add_logs = add_command("add-logs", _add_logs, "logs", "warehouse")
    add_logs.add_argument(
        "--delivery", required=True, help="a name that identifies this delivery"
    )
    merge = add_command("merge-corrections", _merge_corrections, "warehouse")
    merge.add_argument(
        "--repair", action="store_true", help="also repair the facts, in the same step"
    )
    _add_line_source(merge)
    add_command("repair", _repair, "warehouse")
    add_command("build", _build, "warehouse")
    check = add_command("check", _check, "warehouse")
    check.add_argument("--strict", action="store_true", help="fail instead of warning")
    add_command("export", _export, "warehouse", "output")
    add_command("publish-dashboard", _publish_dashboard, "warehouse", "output")
    add_command("publish-catalog", _publish_catalog, "warehouse").add_argument(
        "--namespace", required=True
    )
    add_command("list-unused", _list_unused, "warehouse")

    sync = add_command(
        "sync", _sync, "pages", "airlines", "airports", "landing", "warehouse", "output"
    )
    sync.add_argument("--history", help=_PATHS["history"])
    daily = add_command("daily", _daily, "logs", "warehouse")
    daily.add_argument(
        "--retries", type=int, default=2, help="further attempts at a broken stage"
    )
    daily.add_argument("--retry-wait", type=float, default=300, metavar="SECONDS")
    for subparser in (sync, daily):
        subparser.add_argument(
            "--run-id", help="a restart under the same id skips finished stages"
        )


def _add_analysis_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    report = add_command("report", _report, "warehouse")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument(
        "--top", type=int, help="only this many of the network's busiest routes"
    )
    report.add_argument(
        "--region", default=ALL_REGIONS, help="only routes with an end in this region"
    )
    report.add_argument(
        "--regions",
        help="CSV file of region_code,iata_code to use instead of the default regions",
    )
    report.add_argument(
        "--search",
        default="",
        help="only routes whose airport codes or cities hold this text",
    )
    report.add_argument("--hub", help="only flights from this airport")

    train = add_command("train", _train, "history", "output")
    train.add_argument("kind", choices=training.FLIGHT_MODELS)
    train.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="the first held-out day",
    )
    add_command("sql", _sql, "warehouse").add_argument("statement")
    query = add_command("query", _query, "archive")
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )


def _add_stream_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    live = add_command("live", _live, "events", "warehouse")
    live.add_argument(
        "--dashboard",
        help="folder in which to republish the dashboard after each batch",
    )
    live.add_argument(
        "--namespace", help="catalog namespace whose tables are to follow each batch"
    )
    monitor = add_command("monitor", _monitor, "events", "warehouse")
    monitor.add_argument(
        "--model", help="folder of a late_arrivals model to score events with"
    )
    status = add_command("track-status", _track_status, "records", "warehouse")
    match = add_command(
        "match-landings", _match_landings, "events", "records", "warehouse"
    )
    for subparser in (live, monitor, status, match):
        subparser.add_argument(
            "--interval",
            type=float,
            default=DEFAULT_INTERVAL_SECONDS,
            metavar="SECONDS",
        )
        subparser.add_argument(
            "--catch-up",
            dest="interval",
            action="store_const",
            const=None,
            help="end once nothing is waiting",
        )
        subparser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        subparser.add_argument(
            "--file-format", choices=("parquet", "json"), default="parquet"
        )
