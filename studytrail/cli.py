"""Run the jobs and queries from the command line. Each job prints the folder that it published."""

import argparse
import inspect
import posixpath
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators.cleaning import InvalidInputError
from studytrail.operators.wordings import DEFAULT_WORDINGS, wordings_from
from studytrail.plans import (
    backfill,
    corrections,
    feedback,
    integration,
    organizing,
    publishing,
    summarizing,
    term,
    week_closing,
)
from studytrail.queries import catalogue
from studytrail.session import build_session
from studytrail.sources.daily_sheets import read_daily_sheet
from studytrail.sources.file_rules import (
    STUDENT_FOLDER,
    with_period_prefix,
    period_folder,
)
from studytrail.sources.folders import read_file_tree, list_subfolders
from studytrail.sources.packed import pack_new_exports, read_packed_exports
from studytrail.sources.tables import Tables, read_table
from studytrail.storage import paths
from studytrail.storage.versions import Version, current_version
from studytrail.streaming import activity, ingest, totals

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], Version | None]

_SESSION_STREAMS = {
    "dedupe-sessions": ingest.dedupe_sessions,
    "daily-rollup": totals.daily_rollup,
    "student-standing": totals.student_standing,
    "hourly-activity": activity.hourly_activity,
    "study-sittings": activity.study_sittings,
}

_OPTIONS = {
    "--exports": {
        "required": True,
        "help": "the export tree, or a .parquet table of its files",
    },
    "--only": {
        "nargs": "+",
        "metavar": "FOLDER",
        "help": "read just these period folders",
    },
    "--flat": {
        "action": "store_true",
        "help": "--exports is one week's folder, whatever it holds",
    },
    "--starts-on": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the term's first day",
    },
    "--ends-on": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the term's last day",
    },
    "--daily": {
        "required": True,
        "help": "the daily table, as a CSV sheet or a .parquet table",
    },
    "--sessions": {"required": True, "help": "a practice_sessions table"},
    "--tables": {"required": True, "help": "the folder that holds the input tables"},
    "--output": {
        "required": True,
        "help": "the root under which the job publishes and resumes",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of listing it",
    },
    "--exclude": {
        "action": "append",
        "default": [],
        "metavar": "NAME",
        "help": "a name to leave out",
    },
    "--exclusion-table": {"help": "an excluded_students table"},
    "--periods": {"help": "a report_periods table, for the period folders' labels"},
    "--label": {
        "action": "append",
        "nargs": 2,
        "metavar": ("FOLDER", "LABEL"),
        "help": "in place of --periods",
    },
    "--period-label": {"required": True, "help": "the heading of the reports"},
    "--messages": {
        "help": "a feedback_messages table, in place of the built-in wording"
    },
    "--formats": {
        "nargs": "+",
        "choices": list(feedback.RENDERERS),
        "default": ["html"],
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "for the output's name; today by default",
    },
    "--report-date": {
        "type": date.fromisoformat,
        "help": "printed on reports; today by default",
    },
    "--report-time": {
        "type": datetime.fromisoformat,
        "help": "printed on reports; now by default",
    },
    "--redo": {
        "action": "append",
        "default": [],
        "metavar": "FOLDER",
        "help": "a period to do again",
    },
    "--save": {
        "help": "a new folder for the result as Parquet, instead of showing its first rows"
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "query": {
        "choices": sorted(catalogue()),
        "metavar": "QUERY",
        "help": "see the list command",
    },
    "stream": {"choices": ["export-ingest", "weak-field-alerts", *_SESSION_STREAMS]},
}
_EXPORTS = ("--exports", "--only", "--flat", "--output")
_EXCLUSION = ("--exclude", "--exclusion-table")
_TERM = ("--period-label", "--starts-on", "--ends-on")
_LABELS = ("--periods", "--label")
_REPORTS = (*_EXCLUSION, "--messages", "--formats", "--report-date")


def _read_export_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read exports by period. A folder without period subfolders is one period named after it."""
    root = args.exports
    if root.rstrip("/").endswith(".parquet"):
        files_df = read_packed_exports(spark, root)
        return (
            files_df.filter(period_folder().isin(args.only)) if args.only else files_df
        )
    if args.flat or list_subfolders(spark, root) <= {STUDENT_FOLDER}:
        period_name = posixpath.basename(paths.qualify_path(spark, root))
        return with_period_prefix(read_file_tree(spark, root), period_name)
    return read_file_tree(spark, root, args.only or ())


def _read_daily(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.daily.rstrip("/").endswith(".parquet"):
        return read_table(spark, args.daily, "daily_records")
    return read_daily_sheet(spark, args.daily)


def _read_exclusions(spark: SparkSession, args: Arguments) -> DataFrame | None:
    table_df = args.exclusion_table and read_table(
        spark, args.exclusion_table, "excluded_students"
    )
    if not args.exclude:
        return table_df
    inline_df = spark.createDataFrame(
        [(name,) for name in args.exclude], "student_name string"
    )
    return (
        inline_df
        if table_df is None
        else inline_df.union(table_df.select("student_name"))
    )


def _read_periods(spark: SparkSession, args: Arguments) -> DataFrame | None:
    if args.label:
        labels = list(dict(args.label).items())
        return spark.createDataFrame(
            labels, "period_folder string, period_label string"
        )
    return args.periods and read_table(spark, args.periods, "report_periods")


def _build_report_options(
    spark: SparkSession, args: Arguments
) -> feedback.ReportOptions:
    messages = DEFAULT_WORDINGS
    if args.messages:
        messages = wordings_from(read_table(spark, args.messages, "feedback_messages"))
    report_date = args.report_date or date.today()
    return feedback.ReportOptions(
        report_date, _read_exclusions(spark, args), messages, args.formats
    )


def _pack_exports(spark: SparkSession, args: Arguments) -> None:
    """Add the export tree's new and corrected files to the export_files table."""
    pack_new_exports(
        spark, args.exports, Tables(spark, args.tables).path("export_files")
    )


def _integrate_by_name(spark: SparkSession, args: Arguments) -> Version:
    """Integrate each period's filtered exports, identifying students by name."""
    return integration.integrate_by_name(
        _read_export_files(spark, args), args.output, args.strict
    )


def _integrate_by_id(spark: SparkSession, args: Arguments) -> Version:
    """Integrate the whole export tree, identifying students by short ID."""
    return integration.integrate_by_id(
        _read_export_files(spark, args), args.output, args.run_date or date.today()
    )


def _split_by_student(spark: SparkSession, args: Arguments) -> Version:
    """Split each period's exports into one CSV per student."""
    return organizing.organize_by_student(_read_export_files(spark, args), args.output)


def _summarize(spark: SparkSession, args: Arguments) -> Version:
    """Write each period's student summary and cohort report."""
    return summarizing.summarize_cohort(
        _read_export_files(spark, args),
        args.output,
        args.report_time or datetime.now(),
        _read_exclusions(spark, args),
        _read_periods(spark, args),
        args.strict,
    )


def _split_then_summarize(spark: SparkSession, args: Arguments) -> Version:
    """Split the exports per student, then summarize them together with the new files."""
    return summarizing.split_then_summarize(
        _read_export_files(spark, args), args.output, _read_exclusions(spark, args)
    )


def _write_feedback_reports(spark: SparkSession, args: Arguments) -> Version:
    """Write each student's report from the daily table."""
    options = _build_report_options(spark, args)
    return feedback.student_feedback(
        _read_daily(spark, args), args.output, args.period_label, options
    )


def _run_weekly_reports(spark: SparkSession, args: Arguments) -> Version:
    """Build the daily sheet from the exports, then generate each student's report."""
    options = _build_report_options(spark, args)
    return feedback.exports_to_feedback(
        _read_export_files(spark, args),
        args.output,
        options,
        _read_periods(spark, args),
    )


def _close_week(spark: SparkSession, args: Arguments) -> Version:
    """Run the full weekly pipeline and reconcile each student's report with the summary."""
    options = _build_report_options(spark, args)
    return week_closing.close_week(
        _read_export_files(spark, args),
        args.output,
        options,
        _read_periods(spark, args),
    )


def _run_term_report(spark: SparkSession, args: Arguments) -> Version:
    """Generate term reports from the archived daily table, stored sessions and exports."""
    report_term = term.Term(args.period_label, args.starts_on, args.ends_on)
    options = _build_report_options(spark, args)
    return term.term_reports(
        Tables(spark, args.tables), args.output, report_term, options
    )


def _refresh_daily(spark: SparkSession, args: Arguments) -> Version:
    """Incrementally update a stored daily table from new and overwritten export files."""
    return corrections.apply_export_folder(spark, args.exports, args.output)


def _publish_daily(spark: SparkSession, args: Arguments) -> Version | None:
    """Publish the daily table as a sorted CSV sheet."""
    publishing.publish_daily_csv(
        _read_daily(spark, args), args.output, args.run_date or date.today()
    )
    return current_version(spark, args.output)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the stored periods that have not been fully integrated."""
    sessions_df = read_table(spark, args.sessions, "practice_sessions")
    for period in backfill.backfill(sessions_df, args.output, args.redo):
        print(f"integrated {period}")


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job until it has caught up, or with --every until it is stopped."""
    tables = Tables(spark, args.tables)
    if args.stream == "export-ingest":
        job = ingest.export_ingest(tables.stream("export_files"), args.output)
    elif args.stream == "weak-field-alerts":
        session_stream = tables.stream("practice_sessions")
        job = totals.weak_field_alerts(
            session_stream, tables.daily, tables.excluded, args.output
        )
    else:
        job = _SESSION_STREAMS[args.stream](
            tables.stream("practice_sessions"), args.output
        )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the built-in queries."""
    query = catalogue()[args.query]
    has_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.tables, args.output)
        if has_output
        else query(spark, args.tables)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "pack-exports": (_pack_exports, ["--exports", "--tables"]),
    "integrate-by-name": (_integrate_by_name, [*_EXPORTS, "--strict"]),
    "integrate-by-id": (_integrate_by_id, [*_EXPORTS, "--run-date"]),
    "organize": (_split_by_student, [*_EXPORTS]),
    "summarize": (
        _summarize,
        [*_EXPORTS, *_EXCLUSION, *_LABELS, "--report-time", "--strict"],
    ),
    "split-then-summarize": (_split_then_summarize, [*_EXPORTS, *_EXCLUSION]),
    "feedback": (
        _write_feedback_reports,
        ["--daily", "--output", "--period-label", *_REPORTS],
    ),
    "weekly": (_run_weekly_reports, [*_EXPORTS, *_LABELS, *_REPORTS]),
    "close-week": (_close_week, [*_EXPORTS, *_LABELS, *_REPORTS]),
    "term": (_run_term_report, ["--tables", "--output", *_TERM, *_REPORTS]),
    "refresh": (_refresh_daily, ["--exports", "--output"]),
    "publish-daily": (_publish_daily, ["--daily", "--output", "--run-date"]),
    "backfill": (_backfill, ["--sessions", "--output", "--redo"]),
    "stream": (_run_stream, ["stream", "--tables", "--output", "--every"]),
    "query": (_run_query, ["query", "--tables", "--output", "--save"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studytrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            argument = subparser.add_argument(option, **_OPTIONS[option])
            if (name, option) == ("query", "--output"):
                # Many queries write no output, and the rest default to a scratch directory.
                argument.required = False
    subparsers.add_parser("list", help="Describe the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalogue().items()):
            print(f"{name}: {query.__doc__}")
        return
    command, _ = _COMMANDS[args.command]
    try:
        published_version = command(build_session(), args)
    except InvalidInputError as error:
        raise SystemExit(f"nothing was written: {error}") from None
    if published_version:
        print(published_version.folder)
