"""Clean, report on and stream an insurance broker's income records."""

import inspect
import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from primaledger import catalog
from primaledger.operators.cleaning import clean_enriched, repair_raw_values
from primaledger.operators.ranking import order_by_measure_desc
from primaledger.operators.summaries import count_by
from primaledger.plans.jobs.basic import run_basic
from primaledger.plans.jobs.enriched import DEFAULT_VIEW, run_enriched
from primaledger.plans.jobs.publisher import publish_exports
from primaledger.plans.quality.deliveries import quarantine
from primaledger.plans.quality.export_files import audit_exports
from primaledger.plans.upkeep.stored_ledger import (
    load_records,
    merge_messages,
    open_ledger_table,
)
from primaledger.plans.upkeep.stored_summary import merge_delivery, open_summary_table
from primaledger.schema import SPANISH_HEADINGS, SPANISH_NAMES
from primaledger.session import SMALL_FILES_CONFIG, defaults, session_builder
from primaledger.sources.csv import read_by_header, read_by_position, write_report
from primaledger.sources.messages import decode
from primaledger.sources.parquet import replace_table
from primaledger.sources.topics import topic_at
from primaledger.sources.views import show_preview
from primaledger.streaming import (
    board,
    dead_letters,
    hourly,
    ingest,
    latest,
    replays,
    sliding,
)
from primaledger.streaming.batch_reports import report_batches
from primaledger.streaming.reports import LIVE_REPORTS, SqlReport
from primaledger.workspace import tidy_up

# Maps each consumer name to its (streaming job, table reader) pair.
_CONSUMERS = {
    "client-board": (board.keep_client_board, board.read_board),
    "dead-letters": (dead_letters.divert_dead_letters, dead_letters.read_dead_letters),
    "distinct-records": (replays.drop_replays, replays.read_distinct_records),
    "enriched-records": (ingest.ingest_messages, ingest.read_ingested_messages),
    "latest-records": (latest.upsert_latest, latest.read_latest),
    "sliding-amounts": (sliding.slide_amounts, sliding.read_windows),
    **{
        f"hourly-{report.name.replace('_', '-')}": (
            partial(hourly.report_hourly, report=report),
            partial(hourly.read_hourly, report=report),
        )
        for report in LIVE_REPORTS
    },
}
_ARGUMENTS = {
    "input": {"help": "folder of CSV exports"},
    "output": {"help": "folder for the results"},
    "progress": {"help": "folder in which the stream keeps its progress"},
    "topic": {
        "type": topic_at,
        "help": "kafka://SERVERS/NAME, or a folder standing in for it",
    },
    "consumer": {"choices": list(_CONSUMERS), "help": "the table to keep up to date"},
    "data": {"help": "folder of the stored tables"},
    "table": {"help": "folder of the table to keep up to date"},
    "change": {
        "help": "a name for this change; one that the table already has is skipped"
    },
    "--repair": {
        "action": "store_true",
        "help": "first repair cells whose meaning is plain",
    },
    "--follow": {
        "action": "store_true",
        "help": "wait for more input until interrupted",
    },
    "--spanish-names": {"action": "store_true", "help": "name the columns in Spanish"},
    "--csv-parts": {
        "action": "store_true",
        "help": "write the CSV as a folder of part files",
    },
    "--sql": {"help": "a further report, as SQL over the view"},
    "--view": {
        "default": DEFAULT_VIEW,
        "help": "name of the view (default: %(default)s)",
    },
    "--on-error": {
        "choices": ["stop", "skip"],
        "default": "stop",
        "help": "if a batch fails",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "replace this Parquet table with the whole result",
    },
}


def _basic(args: Namespace) -> None:
    """Clean the exports leniently, show four reports, and save Parquet and CSV."""
    run_basic(
        _spark(),
        args.input,
        args.output,
        single_csv=not args.csv_parts,
        names=_column_name_mapping(args),
    )


def _enriched(args: Namespace) -> None:
    """Clean the exports strictly, show three reports, and save Parquet partitioned by quarter."""
    spark = _spark()
    run_enriched(
        spark,
        args.input,
        args.output,
        view=args.view,
        cache=bool(args.sql),
        names=_column_name_mapping(args),
        share_names=_header_mappings(args).get("payment_share", {}),
    )
    if args.sql:
        show_preview("SQL report", spark.sql(args.sql))


def _audit(args: Namespace) -> None:
    """Audit the header and record structure of each export and save a CSV report."""
    write_report(audit_exports(_spark(), args.input), args.output)


def _validate(args: Namespace) -> None:
    """Split the exported records into an accepted table and a quarantine table."""
    raw_df = read_by_header(_spark(), args.input)
    with defaults(_spark(), SMALL_FILES_CONFIG):
        _, rejected_df = quarantine(
            repair_raw_values(raw_df) if args.repair else raw_df, args.output
        )
    show_preview(
        "Quarantined",
        count_by(rejected_df, ["reasons"]).orderBy(
            *order_by_measure_desc("n", "reasons")
        ),
    )


def _load(args: Namespace) -> None:
    """Load the exported records into a ledger table, typed but not cleaned."""
    ledger = open_ledger_table(_spark(), args.table)
    load_records(ledger, read_by_position(_spark(), args.input), args.change)
    _output_result("Ledger", ledger.read(), args)


def _merge(args: Namespace) -> None:
    """Upsert the latest version of each record from a topic into a ledger table."""
    ledger = open_ledger_table(_spark(), args.table)
    merge_messages(ledger, decode(args.topic.read(_spark())), args.change)
    _output_result("Ledger", ledger.read(), args)


def _refresh(args: Namespace) -> None:
    """Incrementally update a monthly summary table from the exports."""
    summary = open_summary_table(_spark(), args.table)
    merge_delivery(
        summary, clean_enriched(read_by_position(_spark(), args.input)), args.change
    )
    _output_result("Monthly summary", summary.read().orderBy("year", "month"), args)


def _publish(args: Namespace) -> None:
    """Publish each exported record to a topic as a JSON message."""
    publish_exports(_spark(), args.input, args.topic)


def _stream(args: Namespace) -> None:
    """Show and save the four live reports for each micro-batch of a topic."""
    reports = (
        [*LIVE_REPORTS, SqlReport("sql", args.view, args.sql)]
        if args.sql
        else LIVE_REPORTS
    )
    job = partial(
        report_batches,
        reports=reports,
        on_error=args.on_error,
        headings=_header_mappings(args),
    )
    job(_spark(), args.topic, args.output, args.progress, _stop_event(args))


def _consume(args: Namespace) -> None:
    """Consume a topic to keep a table up to date."""
    job, read_table = _CONSUMERS[args.consumer]
    job(_spark(), args.topic, args.output, args.progress, _stop_event(args))
    _output_result(args.consumer, read_table(_spark(), args.output), args)


def _ingest(args: Namespace) -> None:
    """Clean and ingest each new export from a landing directory into a table, exactly once."""
    ingest.ingest_exports(
        _spark(), args.input, args.output, args.progress, _stop_event(args)
    )


def _query(args: Namespace) -> None:
    """Run a built-in query on the stored tables."""
    _output_result(args.name, catalog.queries()[args.name](_spark(), args.data), args)


def _list(_args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(catalog.queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _output_result(title: str, result_df: DataFrame, args: Namespace) -> None:
    show_preview(title, replace_table(result_df, args.save) if args.save else result_df)


def _column_name_mapping(args: Namespace) -> dict[str, str]:
    return SPANISH_NAMES if args.spanish_names else {}


def _header_mappings(args: Namespace) -> dict[str, dict[str, str]]:
    return SPANISH_HEADINGS if args.spanish_names else {}


def _stop_event(args: Namespace) -> Event | None:
    """With --follow, return an event set on SIGINT or SIGTERM. Call after creating the session."""
    if not args.follow:
        return None
    stop_event = Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: stop_event.set())
    return stop_event


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="primaledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arguments: str
    ) -> None:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, **argument_specs[argument])

    query_name_spec = {
        "choices": sorted(catalog.queries()),
        "metavar": "name",
        "help": "see `list`",
    }
    argument_specs = _ARGUMENTS | {"name": query_name_spec}
    stream_args = ("output", "progress", "--follow")
    add_command("basic", _basic, "input", "output", "--csv-parts", "--spanish-names")
    add_command(
        "enriched", _enriched, "input", "output", "--sql", "--view", "--spanish-names"
    )
    add_command("audit", _audit, "input", "output")
    add_command("validate", _validate, "input", "output", "--repair")
    add_command("load", _load, "input", "table", "change", "--save")
    add_command("merge", _merge, "topic", "table", "change", "--save")
    add_command("refresh", _refresh, "input", "table", "change", "--save")
    add_command("publish", _publish, "input", "topic")
    add_command(
        "stream",
        _stream,
        "topic",
        *stream_args,
        "--on-error",
        "--sql",
        "--view",
        "--spanish-names",
    )
    add_command("consume", _consume, "consumer", "topic", *stream_args, "--save")
    add_command("ingest", _ingest, "input", *stream_args)
    add_command("query", _query, "name", "data", "--save")
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("primaledger").setLevel(logging.INFO)
    with tidy_up():
        args.run(args)
