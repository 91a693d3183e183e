"""Output table definitions for the batch jobs."""

from airtally.sinks.warehouse import LoadedTable, Table

_EVENT_WRITE_BUCKETS = 8

FAILURE_REPORT = Table(
    "failure_report",
    "day string, province string, failed bigint, fail_rate double, position int",
    replace_by=("day",),
)

PROVINCE_SUCCESS = Table(
    "province_success",
    "province string, total bigint, success_rate double, position int",
)

HOURLY_TOTALS = Table("hourly_totals", "hour string, paid bigint, money double")

MINUTE_TOTALS = Table(
    "minute_totals",
    "minute string, province string, total bigint, success bigint, paid bigint, money double, "
    "time_ms bigint, day string",
    replace_by=("day",),
)

SNAPSHOT_HISTORY = Table(
    "snapshot_history",
    "slot_start timestamp_ntz, province string, total bigint, success_rate double, position int, "
    "slot_day date",
    replace_by=("slot_day",),
)

PROVINCES = LoadedTable(
    "provinces", "province_code string, province string, load_id string"
)

# A batch of log files includes late-arriving records from earlier days. Rows are overwritten by
# load rather than by day, so loading one batch never deletes other batches' rows for those days.
NOTICES = LoadedTable(
    "notices",
    "request_id string, day string, hour string, minute string, province_code string, "
    "province string, result string, success boolean, fee double, paid boolean, "
    "duration_ms bigint, started_at timestamp_ntz, load_id string",
    layout=("day",),
)

REQUESTS = LoadedTable(
    "requests",
    "request_id string, day string, province_code string, province string, result string, "
    "success boolean, load_id string",
    layout=("day",),
)

FILE_QUARANTINE = LoadedTable(
    "file_quarantine", "source_file string, line string, reason string, load_id string"
)

LOG_QUARANTINE = Table(
    "log_quarantine",
    "gateway string, log_day date, line string, reason string",
    replace_by=("log_day",),
    lanes=_EVENT_WRITE_BUCKETS,
)

RECOVERED_MESSAGES = Table(
    "recovered_messages",
    "partition_id bigint, msg_offset bigint, payload string, kind string, request_id string, "
    "province_code string, result string, success boolean, fee double, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, duration_ms bigint",
)

DISMISSED_MESSAGES = Table(
    "dismissed_messages", "partition_id bigint, msg_offset bigint"
)
