"""Run the top-up log jobs from the command line.

Arguments can be kept in a file, one per line, and passed as @file. That also keeps passwords
out of the process list.
"""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.jobs.dashboard_views import create_dashboard_views
from airtally.jobs.days import DayRange
from airtally.jobs.event_tables import load_notices, load_province_table, load_requests
from airtally.jobs.failure_report import report_day, run_failure_report
from airtally.jobs.log_replay import replay_log, resend_missing_lines
from airtally.jobs.notice_reports import NOTICE_REPORTS, read_stored_notices
from airtally.jobs.rebuilds import rebuild_counters, write_minute_totals
from airtally.jobs.reprocessing import Quarantine
from airtally.jobs.success_history import SuccessHistory
from airtally.jobs.tables import FAILURE_REPORT
from airtally.operators.events import parse_notices
from airtally.operators.messages import consumer_lag
from airtally.operators.provinces import with_province
from airtally.operators.spellings import FormatVariants
from airtally.plans.catalog import PLANS
from airtally.session import build_session
from airtally.sinks.batch_table import list_compacted_folders, read_history_table
from airtally.sinks.counter_store import Counters, CounterStore
from airtally.sinks.jdbc import JdbcWarehouse
from airtally.sinks.keyed_table import (
    read_keyed_table,
    is_keyed_table,
    list_superseded_folders,
)
from airtally.sinks.loads import list_superseded_loads
from airtally.sinks.redis_hashes import RedisHashes
from airtally.sinks.warehouse import ParquetWarehouse
from airtally.sources.files import load_provinces, read_log_files
from airtally.sources.topics import FolderTopic, KafkaTopic, Topic
from airtally.streaming.consumer_group import ConsumerGroupJob
from airtally.streaming.deadlines import ClosedHoursJob, OverdueRequestsJob
from airtally.streaming.deduplication import DeduplicatedSummaryJob
from airtally.streaming.failures import FailureAlertsJob, FailureRankingJob
from airtally.streaming.indicators import IndicatorCounters, IndicatorsJob, MirrorSinks
from airtally.streaming.job import StreamJob, StreamSettings
from airtally.streaming.log_files import LateFileMergeJob, LogShippingJob
from airtally.streaming.order_status import OrderStatusJob
from airtally.streaming.positions import PartitionLedgerJob, ResumeJob
from airtally.streaming.raw import ArchiveJob, QuarantineJob
from airtally.streaming.silences import InactivityAlertsJob
from airtally.streaming.topic_clock import WatermarkSettings

Action = Callable[[SparkSession, Namespace], StreamJob | None]
Options = Callable[[ArgumentParser], None]

_MAX_ROWS_SHOWN = 50

_COMMANDS: dict[str, tuple[Action, Sequence[Options]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and run the command."""
    args = build_parser().parse_args(argv)
    job = args.action(build_session(f"airtally {args.command}"), args)
    if job is None:
        return
    if args.once:
        job.catch_up()
    else:
        job.start().awaitTermination()


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = ArgumentParser("airtally", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in options:
            add_options(subparser)
    return parser


def _register_command(name: str, *options: Options) -> Callable[[Action], Action]:
    """Register an action as a subcommand, using its docstring as the help text.

    If the action returns a streaming job, :func:`main` runs it.
    """

    def register(action: Action) -> Action:
        _COMMANDS[name] = (action, options)
        return action

    return register


def _add_input_args(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="JSON-lines log file or folder")


def _provinces(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--provinces", required=True, help="text file of 'code name' lines"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the job's tables")


def _add_day_args(parser: ArgumentParser) -> None:
    parser.add_argument("--day", required=True, type=report_day, help="as yyyyMMdd")
    parser.add_argument(
        "--top",
        type=_parse_positive_int,
        help="keep this many provinces (default: all)",
    )


def _add_day_range_args(parser: ArgumentParser) -> None:
    help_text = (
        "as yyyyMMdd; the input must hold all lines of these days, late ones too"
    )
    for flag in ("--first-day", "--last-day"):
        parser.add_argument(flag, required=True, type=report_day, help=help_text)


def _topic(parser: ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--topic-folder", help="folder that stands in for the topic"
    )
    topic_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    parser.add_argument(
        "--kafka-partitions",
        type=_parse_positive_int,
        help="the topic's partition count",
    )
    _add_key_value_arg(parser, "--kafka-option", "option of Spark's Kafka connector")


def _add_stream_args(parser: ArgumentParser) -> None:
    _output(parser)
    parser.add_argument(
        "--checkpoint", help="folder for the read position (default: in output)"
    )
    parser.add_argument("--interval", help="time between batches, such as '5 seconds'")
    parser.add_argument("--once", action="store_true", help="catch up, then stop")


def _add_database_args(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--jdbc-url", required=required, help="database for the indicators"
    )
    _add_key_value_arg(
        parser, "--jdbc-option", "connection property, such as user or password"
    )


def _add_redis_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--redis-url", help="Redis server that receives the running totals"
    )


def _add_rate_limit_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch", type=_parse_positive_int, default=1, help="default: 1"
    )


def _slices(parser: ArgumentParser) -> None:
    help_text = (
        "period of start time that a batch rewrites together (default: %(default)s)"
    )
    parser.add_argument(
        "--slices", choices=("minute", "hour", "day"), default="hour", help=help_text
    )


def _clock(parser: ArgumentParser) -> None:
    defaults = WatermarkSettings()
    for flag, default, help_text in (
        (
            "--disorder",
            defaults.disorder,
            "how far a message can lag within its partition",
        ),
        (
            "--idle-timeout",
            defaults.idle_timeout,
            "how long to wait for a silent partition",
        ),
    ):
        help_text += " (default: %(default)s)"
        parser.add_argument(
            flag,
            type=_parse_minutes,
            default=default,
            metavar="MINUTES",
            help=help_text,
        )
    help_text = (
        "partitions to wait for at the start (default: --kafka-partitions, or 1)"
    )
    parser.add_argument("--partitions", type=_parse_positive_int, help=help_text)


def _add_handover_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--group", required=True, help="name under which the offsets are saved"
    )
    parser.add_argument(
        "--to", required=True, help="new folder for 'offsets' and 'counters'"
    )


def _add_takeover_args(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--take-over",
        nargs=3,
        required=required,
        metavar=("GROUP", "OFFSETS", "COUNTERS"),
        help="consumer group to continue, and Parquet tables of the saved offsets and counters",
    )


def _group(parser: ArgumentParser) -> None:
    help_text = (
        "run as this consumer group, from and to the table of positions in that folder"
    )
    parser.add_argument("--group", nargs=2, metavar=("NAME", "FOLDER"), help=help_text)


def _add_silence_args(parser: ArgumentParser) -> None:
    help_text = "the longest silence that raises no alert (default: %(default)s)"
    parser.add_argument(
        "--limit", type=_parse_minutes, default="60", metavar="MINUTES", help=help_text
    )


def _add_cutoff_args(parser: ArgumentParser) -> None:
    help_text = "the first day that keeps its snapshots, as yyyyMMdd"
    parser.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, help=help_text
    )


def _add_reprocess_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--admit", metavar="TABLE", help="a stream's quarantine to take in first"
    )
    _add_key_value_arg(
        parser, "--field-name", "another name of a field, as service_name=serviceName"
    )
    help_text = "another format of the end time, such as 'yyyy-MM-dd HH:mm:ss'"
    parser.add_argument("--time-format", action="append", default=[], help=help_text)


def _table(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="folder of one table in a job's output")


def _add_query_args(parser: ArgumentParser) -> None:
    _add_result_args(parser, PLANS)
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")


def _add_notice_report_args(parser: ArgumentParser) -> None:
    _add_result_args(parser, NOTICE_REPORTS)
    parser.add_argument(
        "--tables", required=True, help="the output folder of load-notices"
    )
    parser.add_argument(
        "--first-day", type=report_day, help="as yyyyMMdd (default: earliest)"
    )
    parser.add_argument(
        "--last-day", type=report_day, help="as yyyyMMdd (default: latest)"
    )


def _add_result_args(parser: ArgumentParser, names: Iterable[str]) -> None:
    parser.add_argument(
        "name", choices=sorted(names), metavar="name", help="one of %(choices)s"
    )
    parser.add_argument(
        "--output", help="new folder for the result (default: show its top)"
    )


def _add_key_value_arg(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _parse_minutes(text: str) -> timedelta:
    if not text.isdecimal():
        raise ArgumentTypeError("expected a whole number of minutes")
    return timedelta(minutes=int(text))


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError("expected a positive whole number")
    return int(text)


@_register_command(
    "indicators",
    _topic,
    _provinces,
    _add_stream_args,
    _group,
    _add_takeover_args,
    _add_database_args,
    _add_redis_args,
)
def _cmd_indicators(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain the four real-time indicators and quarantine invalid messages."""
    mirrors = MirrorSinks(_build_jdbc_warehouse(spark, args), _build_redis_hashes(args))
    common_args = (
        spark,
        _build_topic(args),
        _build_stream_settings(args),
        args.provinces,
    )
    if args.group:
        job = ConsumerGroupJob(*common_args, *args.group, mirrors)
    else:
        job = IndicatorsJob(*common_args, mirrors)
    if args.take_over:
        job.take_over(*_read_takeover_state(spark, args))
    return job


@_register_command("lag", _topic, _output)
def _cmd_lag(spark: SparkSession, args: Namespace) -> None:
    """Show the consumer lag per partition for an indicators, resume or ledger job."""
    lag = consumer_lag(
        _build_topic(args).read(spark), _read_group_offsets(spark, args, "job")
    )
    lag.drop("group_name").orderBy(F.desc("unread"), "partition_id").show(
        _MAX_ROWS_SHOWN
    )


@_register_command("hand-over", _output, _add_handover_args)
def _cmd_hand_over(spark: SparkSession, args: Namespace) -> None:
    """Export the offsets and counters of an indicators or resume job that has caught up."""
    _read_group_offsets(spark, args, args.group).write.parquet(f"{args.to}/offsets")
    _open_counters(spark, args, MirrorSinks()).read().write.parquet(
        f"{args.to}/counters"
    )


@_register_command(
    "failure-report",
    _add_input_args,
    _add_day_args,
    _provinces,
    _output,
    _add_database_args,
)
def _cmd_failure_report(spark: SparkSession, args: Namespace) -> None:
    """Add one day's ranking of provinces to the failure report."""
    warehouse = ParquetWarehouse(spark, args.output)
    reports = _build_jdbc_warehouse(spark, args) or warehouse
    run_failure_report(
        spark,
        args.input,
        args.day,
        args.provinces,
        warehouse,
        reports=reports,
        n=args.top,
    )
    ranking = reports.read(FAILURE_REPORT).filter(F.col("day") == args.day)
    ranking.orderBy("position").show(_MAX_ROWS_SHOWN)


@_register_command("replay", _add_input_args, _topic)
def _cmd_replay(spark: SparkSession, args: Namespace) -> None:
    """Publish every line of the input log files to the topic."""
    replay_log(spark, args.input, _build_topic(args))


@_register_command("resend", _add_input_args, _topic)
def _cmd_resend(spark: SparkSession, args: Namespace) -> None:
    """Publish only the log lines that are missing from the topic."""
    resend_missing_lines(spark, args.input, _build_topic(args))


@_register_command(
    "ship", _add_input_args, _topic, _add_stream_args, _add_rate_limit_args
)
def _cmd_ship(spark: SparkSession, args: Namespace) -> StreamJob:
    """Publish log files to the topic as they arrive, with rate limiting."""
    settings = _build_stream_settings(args)
    topic = _build_topic(args)
    return LogShippingJob(spark, args.input, settings, topic, args.files_per_batch)


@_register_command("load-provinces", _provinces, _output)
def _cmd_load_provinces(spark: SparkSession, args: Namespace) -> None:
    """Load the province file into a dimension table with one name per code."""
    load_province_table(spark, args.provinces, ParquetWarehouse(spark, args.output))


@_register_command("load-notices", _add_input_args, _provinces, _output)
def _cmd_load_notices(spark: SparkSession, args: Namespace) -> None:
    """Load notices from log files into a typed table."""
    load_notices(
        spark, args.input, args.provinces, ParquetWarehouse(spark, args.output)
    )


@_register_command("load-requests", _add_input_args, _provinces, _output)
def _cmd_load_requests(spark: SparkSession, args: Namespace) -> None:
    """Load requests from log files into a typed table."""
    load_requests(
        spark, args.input, args.provinces, ParquetWarehouse(spark, args.output)
    )


@_register_command("merge-files", _add_input_args, _provinces, _add_stream_args)
def _cmd_merge_files(spark: SparkSession, args: Namespace) -> StreamJob:
    """Merge new log files into totals per day and province."""
    provinces = load_provinces(spark, args.provinces)
    return LateFileMergeJob(spark, args.input, _build_stream_settings(args), provinces)


@_register_command(
    "rebuild-minutes", _add_input_args, _add_day_range_args, _provinces, _output
)
def _cmd_rebuild_minutes(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the totals per minute and province for a date range from log files."""
    days = DayRange(args.first_day, args.last_day)
    write_minute_totals(
        _read_notices(spark, args), ParquetWarehouse(spark, args.output), days
    )


@_register_command("record-history", _topic, _add_day_range_args, _provinces, _output)
def _cmd_record_history(spark: SparkSession, args: Namespace) -> None:
    """Store five-second snapshots of province success rates from the topic for a date range."""
    notices = parse_notices(_build_topic(args).read(spark), "payload")
    enriched_notices = with_province(notices, load_provinces(spark, args.provinces))
    SuccessHistory(Folder(spark, args.output)).record(
        enriched_notices, DayRange(args.first_day, args.last_day)
    )


@_register_command("compact-history", _output, _add_cutoff_args)
def _cmd_compact_history(spark: SparkSession, args: Namespace) -> None:
    """Compact snapshots before the cutoff date into one row per province and hour."""
    history = SuccessHistory(Folder(spark, args.output))
    if not history.table.exists():
        raise ValueError(f"{args.output} holds no recorded history")
    history.compact(args.cutoff)


@_register_command("reprocess", _output, _add_reprocess_args)
def _cmd_reprocess(spark: SparkSession, args: Namespace) -> None:
    """Recover quarantined messages that are valid with alternate field names or time formats."""
    variants = FormatVariants(dict(args.field_name), args.time_format)
    quarantine = Quarantine(Folder(spark, args.output))
    if args.admit:
        quarantine.admit(_read_table_rows(Folder(spark, args.admit)))
    quarantine.reprocess(variants)
    quarantine.outcomes().groupBy("outcome").count().orderBy("outcome").show()


@_register_command(
    "resume",
    _topic,
    _provinces,
    _add_stream_args,
    partial(_add_takeover_args, required=True),
    _add_redis_args,
)
def _cmd_resume(spark: SparkSession, args: Namespace) -> StreamJob:
    """Resume from a consumer group's saved offsets and counters."""
    provinces = load_provinces(spark, args.provinces)
    takeover_args = (*_read_takeover_state(spark, args), _build_redis_hashes(args))
    return ResumeJob(
        spark,
        _build_topic(args),
        _build_stream_settings(args),
        provinces,
        *takeover_args,
    )


@_register_command(
    "rebuild-counters",
    _add_input_args,
    _add_day_range_args,
    _provinces,
    _output,
    _add_database_args,
    _add_redis_args,
)
def _cmd_rebuild_counters(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a paused indicators or resume job's totals for a date range from log files."""
    store = _open_counters(
        spark,
        args,
        MirrorSinks(_build_jdbc_warehouse(spark, args), _build_redis_hashes(args)),
    )
    repairs = rebuild_counters(
        _read_notices(spark, args), store, DayRange(args.first_day, args.last_day)
    )
    repairs.groupBy("action").count().show()


@_register_command("failure-ranking", _topic, _provinces, _add_stream_args)
def _cmd_failure_ranking(spark: SparkSession, args: Namespace) -> StreamJob:
    """Update the failure report continuously during the day."""
    provinces = load_provinces(spark, args.provinces)
    return FailureRankingJob(
        spark, _build_topic(args), _build_stream_settings(args), provinces
    )


@_register_command("failure-alerts", _topic, _provinces, _add_stream_args)
def _cmd_failure_alerts(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain alerts for provinces where half of the top-ups in a 15-minute window fail."""
    provinces = load_provinces(spark, args.provinces)
    return FailureAlertsJob(
        spark, _build_topic(args), _build_stream_settings(args), provinces
    )


@_register_command(
    "silence-alerts", _topic, _provinces, _add_stream_args, _add_silence_args
)
def _cmd_silence_alerts(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain inactivity alerts for provinces whose notices have stopped arriving."""
    provinces = load_provinces(spark, args.provinces)
    return InactivityAlertsJob(
        spark, _build_topic(args), _build_stream_settings(args), provinces, args.limit
    )


@_register_command("order-status", _topic, _add_stream_args, _slices)
def _cmd_order_status(spark: SparkSession, args: Namespace) -> StreamJob:
    """Track the latest status of each order."""
    return OrderStatusJob(
        spark, _build_topic(args), _build_stream_settings(args), args.slices
    )


@_register_command("deduplicated-summary", _topic, _add_stream_args)
def _cmd_deduplicated_summary(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain daily totals, deduplicating resent messages."""
    return DeduplicatedSummaryJob(
        spark, _build_topic(args), _build_stream_settings(args)
    )


@_register_command("overdue-requests", _topic, _add_stream_args, _clock)
def _cmd_overdue_requests(spark: SparkSession, args: Namespace) -> StreamJob:
    """Report accepted requests that get no notice within 30 minutes."""
    return OverdueRequestsJob(
        spark,
        _build_topic(args),
        _build_stream_settings(args),
        clock=_build_clock_settings(args),
    )


@_register_command("closed-hours", _topic, _add_stream_args, _clock)
def _cmd_closed_hours(spark: SparkSession, args: Namespace) -> StreamJob:
    """Publish each hour's final totals two hours after it ends."""
    return ClosedHoursJob(
        spark,
        _build_topic(args),
        _build_stream_settings(args),
        clock=_build_clock_settings(args),
    )


@_register_command("ledger", _topic, _add_stream_args)
def _cmd_ledger(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain a per-partition ledger that accounts for every message."""
    return PartitionLedgerJob(spark, _build_topic(args), _build_stream_settings(args))


@_register_command("quarantine", _topic, _add_stream_args)
def _cmd_quarantine(spark: SparkSession, args: Namespace) -> StreamJob:
    """Quarantine invalid messages with their partition, offset and rejection reason."""
    return QuarantineJob(spark, _build_topic(args), _build_stream_settings(args))


@_register_command("archive", _topic, _add_stream_args)
def _cmd_archive(spark: SparkSession, args: Namespace) -> StreamJob:
    """Archive all messages, partitioned by day."""
    return ArchiveJob(spark, _build_topic(args), _build_stream_settings(args))


@_register_command("create-views", partial(_add_database_args, required=True))
def _cmd_create_views(spark: SparkSession, args: Namespace) -> None:
    """Create the database views that existing dashboards query."""
    create_dashboard_views(_build_jdbc_warehouse(spark, args))


@_register_command("show", _table)
def _cmd_show(spark: SparkSession, args: Namespace) -> None:
    """Show the current rows of a streaming job's totals or history, in descending key order."""
    df = _read_table_rows(Folder(spark, args.table))
    df.orderBy(df.columns, ascending=False).show(_MAX_ROWS_SHOWN, truncate=False)


@_register_command("superseded", _table)
def _cmd_superseded(spark: SparkSession, args: Namespace) -> None:
    """List a table's old versions, compacted batches and replaced loads, which can be deleted."""
    table = Folder(spark, args.table)
    for folder in (
        list_superseded_folders(table)
        + list_compacted_folders(table)
        + list_superseded_loads(table)
    ):
        print(folder.path)


@_register_command("report", _add_notice_report_args)
def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the typed notice table for a date range."""
    notices = read_stored_notices(
        ParquetWarehouse(spark, args.tables), args.first_day, args.last_day
    )
    _save_or_show(NOTICE_REPORTS[args.name](notices), args)


@_register_command("query", _add_query_args)
def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a report or job on a folder of exported Parquet tables."""
    _save_or_show(PLANS[args.name](spark, args.data), args)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_ROWS_SHOWN, truncate=60)


def _read_table_rows(table: Folder) -> DataFrame:
    if (table / "_spark_metadata").exists():
        return table.spark.read.parquet(table.path)
    return (
        read_keyed_table(table) if is_keyed_table(table) else read_history_table(table)
    )


def _read_notices(spark: SparkSession, args: Namespace) -> DataFrame:
    notices = parse_notices(read_log_files(spark, args.input))
    return with_province(notices, load_provinces(spark, args.provinces))


def _read_takeover_state(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    group, offsets_path, counters_path = args.take_over
    group_offsets = spark.read.parquet(offsets_path).filter(
        F.col("group_name") == group
    )
    if group_offsets.isEmpty():
        raise ValueError(
            f"{offsets_path} has no position of {group!r}, so all would be counted again"
        )
    return group_offsets, spark.read.parquet(counters_path)


def _read_group_offsets(spark: SparkSession, args: Namespace, group: str) -> DataFrame:
    offsets = read_keyed_table(Folder(spark, args.output) / "positions")
    return offsets.select(
        F.lit(group).alias("group_name"), "partition_id", "next_offset"
    )


def _open_counters(
    spark: SparkSession, args: Namespace, mirrors: MirrorSinks
) -> Counters:
    output = Folder(spark, args.output)
    stores = IndicatorCounters(output, mirrors), CounterStore(
        output / "counters", mirrors.hashes
    )
    for store in stores:
        if store.exists():
            return store
    raise ValueError(f"{args.output} holds no totals of an indicators or a resume job")


def _build_clock_settings(args: Namespace) -> WatermarkSettings:
    num_partitions = args.partitions or args.kafka_partitions or 1
    return WatermarkSettings(args.disorder, args.idle_timeout, num_partitions)


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.output, args.checkpoint, args.interval)


def _build_topic(args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(*args.kafka, args.kafka_partitions, dict(args.kafka_option))
    return FolderTopic(args.topic_folder)


def _build_jdbc_warehouse(spark: SparkSession, args: Namespace) -> JdbcWarehouse | None:
    return (
        JdbcWarehouse(spark, args.jdbc_url, dict(args.jdbc_option))
        if args.jdbc_url
        else None
    )


def _build_redis_hashes(args: Namespace) -> RedisHashes | None:
    return RedisHashes(args.redis_url) if args.redis_url else None
