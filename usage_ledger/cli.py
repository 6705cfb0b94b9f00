"""Command-line interface for running the streams, the scheduled job, a named query or ad hoc SQL."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.operators.pricing import default_rate_card
from usage_ledger.operators.reports import order_alerts, order_report
from usage_ledger.operators.staging import stage_events
from usage_ledger.plans.refresh import Refresh, refresh_with_quality_gate
from usage_ledger.plans.repair import quarantine_and_refresh
from usage_ledger.plans.scheduled import hourly_run
from usage_ledger.queries import catalog
from usage_ledger.schemas import API_CALL
from usage_ledger.session import build_session
from usage_ledger.sources.databases import get_configured_database
from usage_ledger.sources.inputs import get_file_batch_options, stream_parquet
from usage_ledger.sources.tables import scan_table
from usage_ledger.sources.topics import FolderTopic, KafkaTopic, Topic
from usage_ledger.sources.warehouse import Warehouse
from usage_ledger.streaming.ingest import start_metering, start_topic_ingest
from usage_ledger.streaming.runner import (
    DRAIN_TIMEOUT_S,
    TRIGGER_INTERVAL,
    StreamRun,
    monitor_streams,
)

EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 3 if failed quality checks blocked the alerts and report."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return (
        args.run(build_session(master=args.master, settings=dict(args.conf)), args) or 0
    )


def _run_meter(spark: SparkSession, args: argparse.Namespace) -> None:
    rates = scan_table(spark, args.rates) if args.rates else default_rate_card(spark)
    calls = stream_parquet(spark, args.calls, API_CALL, **get_file_batch_options(spark))
    monitor_streams(
        [start_metering(calls, rates, _build_topic(args), _build_stream_run(args))],
        args.seconds,
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    store = (
        get_configured_database(spark) if args.database else Warehouse(args.warehouse)
    )
    tables = store.events, store.minute_windows
    monitor_streams(
        start_topic_ingest(
            spark, _build_topic(args), *tables, _build_stream_run(args), args.start
        ),
        args.seconds,
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(args.warehouse)
    source = (
        get_configured_database(spark).events
        if args.database
        else args.source or warehouse.events
    )
    raw_events = scan_table(spark, source)
    if args.quarantine:
        return _report_refresh(
            quarantine_and_refresh(raw_events, warehouse, args.as_of), args
        )
    return _report_refresh(
        refresh_with_quality_gate(
            raw_events, warehouse, args.as_of, store_staging=args.database
        ),
        args,
    )


def _run_hourly(spark: SparkSession, args: argparse.Namespace) -> int:
    refresh = hourly_run(
        spark,
        _build_topic(args),
        Warehouse(args.warehouse),
        args.as_of,
        args.start,
        args.seconds,
    )
    return _report_refresh(refresh, args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(catalog()[args.name](spark, args.data_dir), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    view_names = Warehouse(args.warehouse).register_views(spark)
    if "event_table" in view_names and "stage_events" not in view_names:
        stage_events(spark.table("event_table")).createOrReplaceTempView("stage_events")
    _write_or_show(spark.sql(args.statement), args)


def _build_topic(args: argparse.Namespace) -> Topic:
    options = dict(args.topic_option)
    return (
        KafkaTopic(args.kafka, args.topic, options)
        if args.kafka
        else FolderTopic(args.topic, options)
    )


def _build_stream_run(args: argparse.Namespace) -> StreamRun:
    return StreamRun(
        Warehouse(args.warehouse).checkpoints, None if args.drain else args.interval
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _report_refresh(refresh: Refresh, args: argparse.Namespace) -> int:
    refresh.summary().show(truncate=False)
    if refresh.failed_checks:
        return EXIT_CHECKS_FAILED
    order_alerts(refresh.outputs["recent_anomalies"]).show(args.rows, truncate=40)
    order_report(refresh.outputs["team_cost_report"]).show(args.rows, truncate=40)
    return 0


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_KEY_VALUE_ARG_OPTIONS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="usage-ledger", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one that Spark is configured with",
    )
    parser.add_argument(
        "--conf", **_KEY_VALUE_ARG_OPTIONS, help="a Spark setting; may be repeated"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    warehouse, topic, stream, as_of, output = (make_parent_parser() for _ in range(5))
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="the folder for the tables and the streams' progress",
    )
    topic.add_argument(
        "--topic", required=True, help="a folder or, with --kafka, the name of a topic"
    )
    topic.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    topic.add_argument(
        "--topic-option",
        **_KEY_VALUE_ARG_OPTIONS,
        help="an option of the Kafka or file source; may be repeated",
    )
    stream.add_argument(
        "--interval", default=TRIGGER_INTERVAL, help="the time between batches"
    )
    stream.add_argument(
        "--drain", action="store_true", help="take what is waiting, then stop"
    )
    stream.add_argument("--seconds", type=float, help="stop after this long")
    as_of.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time of the alerts, in UTC; by default now",
    )
    output.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    meter = add_command(
        "meter",
        _run_meter,
        "Meter a growing call log onto the topic.",
        warehouse,
        topic,
        stream,
    )
    meter.add_argument(
        "--calls", required=True, help="the Parquet folder of the call log"
    )
    meter.add_argument(
        "--rates",
        help="a rate card, as a Parquet path or table name; by default the built-in one",
    )

    ingest = add_command(
        "ingest",
        _run_ingest,
        "Feed the event and window tables from the topic.",
        warehouse,
        topic,
        stream,
    )
    ingest.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="where a first run begins",
    )
    ingest.add_argument(
        "--database", action="store_true", help="write to the configured database"
    )

    refresh = add_command(
        "refresh",
        _run_refresh,
        "Rebuild and check the marts, then alert and report.",
        warehouse,
        as_of,
    )
    source_group = refresh.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source",
        help="the events, as a Parquet path or table name; by default the warehouse's",
    )
    source_group.add_argument(
        "--database",
        action="store_true",
        help="read the events from the configured database",
    )
    refresh.add_argument(
        "--quarantine",
        action="store_true",
        help="first set aside the rows that would fail a check",
    )

    hourly = add_command(
        "hourly", _run_hourly, "Drain the topic, then refresh.", warehouse, topic, as_of
    )
    hourly.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="earliest",
        help="where a first run begins",
    )
    hourly.add_argument(
        "--seconds",
        type=float,
        default=DRAIN_TIMEOUT_S,
        help="the time limit for draining",
    )

    query = add_command(
        "query", _run_query, "Run a named query over a data folder.", output
    )
    query.add_argument(
        "name",
        choices=list(catalog()),
        metavar="name",
        help="one of those that 'list' prints",
    )
    query.add_argument("data_dir", help="the folder that holds the input tables")

    add_command(
        "sql", _run_sql, "Run SQL over the warehouse's tables.", warehouse, output
    ).add_argument("statement")
    add_command("list", None, "List the named queries.")
    return parser
