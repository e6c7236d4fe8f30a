"""Command-line interface. Each command wraps a function and exposes its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsemill.jobs import (
    activity_report,
    ingest,
    logs,
    morning_reports,
    profiles,
    retention,
    sketches,
)
from pulsemill.periods import Period
from pulsemill.plans.registry import discover_plans
from pulsemill.session import build_session
from pulsemill.sources.catalog import register_logs, run_sql
from pulsemill.sources.schemas import SchemaError
from pulsemill.sources.tables import Table
from pulsemill.streaming import feed, kpis, messenger, unanswered
from pulsemill.streaming.activity_report import start_activity_report


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date like 2024-01-31"
        ) from None


def _parse_period(text: str) -> Period:
    start, _, end = text.partition("..")
    try:
        return Period(_parse_date(start), _parse_date(end or start))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _to_option_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=100)


def run_plan(
    spark: SparkSession,
    name: str,
    source: str,
    run_date: date | None = None,
    period: Period | None = None,
    output: str | None = None,
) -> None:
    """Run one of the predefined queries."""
    plan = discover_plans()[name]
    date_args = {
        key: value
        for key, value in (("run_date", run_date), ("period", period))
        if value
    }
    for unsupported_arg in date_args.keys() - plan.date_parameters:
        raise SystemExit(
            f"pulsemill: {name} takes no {_to_option_flag(unsupported_arg)}"
        )
    _write_or_show(plan.run(spark, source, **date_args), output)


def _format_plan_list() -> str:
    lines = ["queries:"]
    for name, plan in sorted(discover_plans().items()):
        options = "".join(f" [{_to_option_flag(key)}]" for key in plan.date_parameters)
        lines += [f"  {name}{options}", f"      {plan.run.__doc__}"]
    return "\n".join(lines)


def run_statement(
    spark: SparkSession,
    text: str,
    source: str | None = None,
    report: str | None = None,
    database: str = "pulsemill",
    parameters: Sequence[tuple[str, str]] = (),
    output: str | None = None,
) -> None:
    """Run a SQL statement against the logs, the activity report, or both."""
    if source:
        register_logs(spark, source, database)
    if report:
        Table.open(spark, report).show_as(database, activity_report.REPORT_NAME)
    _write_or_show(run_sql(spark, text, database, dict(parameters)), output)


def read_table(spark: SparkSession, target: str, output: str | None = None) -> None:
    """Show or export the current rows of a job's output table."""
    _write_or_show(Table.open(spark, target).read(), output)


def list_folders(spark: SparkSession, target: str, retired: bool = False) -> None:
    """List a table's current data directories or its obsolete paths."""
    table = Table.open(spark, target)
    for path in table.retired_paths() if retired else table.folders():
        print(path)


def merge_files(spark: SparkSession, target: str) -> None:
    """Compact the small files left by appends. Run only while no job is writing to the table."""
    Table.open(spark, target).merge_files()


COMMANDS: dict[str, Callable] = {
    "daily-activity": activity_report.load_yesterday,
    "import-history": activity_report.import_history,
    "replace-days": activity_report.replace_days,
    "catch-up": activity_report.catch_up,
    "correct-late": activity_report.correct_late_days,
    "repair-report": activity_report.repair,
    "publish-report": activity_report.publish_report,
    "feed-report": morning_reports.write_feed_report,
    "app-report": morning_reports.write_app_report,
    "ingest-feed": ingest.ingest_feed_export,
    "ingest-messages": ingest.ingest_message_export,
    "copy-feed": ingest.copy_feed_events,
    "merge-feed": ingest.merge_feed_export,
    "recover-exports": ingest.recover_exports,
    "copy-logs": logs.copy_logs,
    "compact-logs": logs.compact_logs,
    "load-arrivals": logs.load_arrivals,
    "expire-events": retention.expire_events,
    "erase-dormant": retention.erase_dormant_accounts,
    "sample-panel": logs.sample_panel,
    "build-profiles": profiles.build_profiles,
    "update-profiles": profiles.update_profiles,
    "store-sketches": sketches.store_user_sketches,
    "stream-activity-report": start_activity_report,
    "stream-feed-kpis": kpis.start_feed_kpis,
    "stream-app-intraday": kpis.start_app_intraday,
    "stream-feed-landing": feed.start_feed_landing,
    "stream-feed-sessions": feed.start_feed_sessions,
    "stream-contact-totals": messenger.start_contact_totals,
    "stream-burst-alerts": messenger.start_burst_alerts,
    "stream-unanswered": unanswered.start_unanswered,
    "query": run_plan,
    "sql": run_statement,
    "read": read_table,
    "folders": list_folders,
    "merge-files": merge_files,
}

OPTIONS = {
    "source": {"help": "folder that holds the logs"},
    "target": {"help": "folder of the job's table or tables"},
    "export": {"help": "Parquet file or folder with the lines of a dump"},
    "dumps": {"help": "folder that holds both dumps"},
    "logs": {"help": "folder of the stored logs, which the job changes"},
    "archive": {"help": "folder of the table of archived counts"},
    "report": {"help": "folder of the activity report"},
    "output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
    "run_date": {"type": _parse_date, "help": "the day of the run, such as 2024-01-31"},
    "period": {
        "type": _parse_period,
        "help": "first and last day, such as 2024-01-23..2024-01-30",
    },
    "through": {
        "type": _parse_date,
        "help": "the last load date to include, which must be over",
    },
    "load_date": {"type": _parse_date, "help": "the last load date to take rows of"},
    "recovered_at": {
        "type": datetime.fromisoformat,
        "help": "a time like 2024-01-31T23:00",
    },
    "days_to_keep": {"type": int, "help": "how many days of raw events stay"},
    "dormant_days": {
        "type": int,
        "help": "after how many days of silence an account is erased",
    },
    "buckets": {
        "type": int,
        "help": "into how many parts a new table divides its users",
    },
    "loaded_since": {"type": _parse_date, "help": "the first load date to look at"},
    "days_per_step": {"type": int, "help": "how many days to store at a time"},
    "on_time_only": {
        "action": "store_true",
        "help": "leave out rows that missed their load",
    },
    "share": {"type": float, "help": "the share of users to keep"},
    "seed": {"type": int, "help": "another seed draws another sample"},
    "every": {
        "type": _seconds,
        "help": "seconds between batches; without it, stop when done",
    },
    "name": {
        "choices": sorted(discover_plans()),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "text": {"help": "the statement, with :db and other :name markers"},
    "database": {"help": "the database to show the tables in"},
    "table_name": {"help": "the name of the table within its database"},
    "parameters": {
        "type": _parse_key_value,
        "nargs": "*",
        "help": "name=value for each marker",
    },
    "retired": {"action": "store_true", "help": "list replaced and failed writes"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per entry in ``COMMANDS``. Parameters without a default are required."""
    parser = argparse.ArgumentParser(prog="pulsemill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            command,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_plan_list() if handler is run_plan else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for name, parameter in list(inspect.signature(handler).parameters.items())[1:]:
            subparser.add_argument(
                _to_option_flag(name),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it starts a streaming query, block until the query terminates."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pulsemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = COMMANDS[options.pop("command")](spark, **options)
    except (FileNotFoundError, SchemaError) as error:
        raise SystemExit(f"pulsemill: {error}") from None
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
