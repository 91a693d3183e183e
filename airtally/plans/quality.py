"""Plans for data quality checks on the service logs."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.intake import quarantine_stored_log
from airtally.jobs.tables import LOG_QUARANTINE
from airtally.operators import quality
from airtally.operators.events import parse_events
from airtally.operators.provinces import with_province
from airtally.plans.events_sql import LOG_EVENTS_SQL
from airtally.plans.replay import new_warehouse
from airtally.sources.dataset import Dataset


def parse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line as the jobs do, to help trace an unexpected metric to its events."""
    data = Dataset(spark, data_dir)
    return with_province(
        parse_events(data.table("service_log")), data.provinces()
    ).select(
        *("gateway", "log_day", "kind", "reason", "request_id", "province"),
        *("success", "fee", "started_at", "ended_at", "duration_ms"),
    )


PARSED_LOG_SQL = f"""{LOG_EVENTS_SQL}
SELECT gateway, log_day, if(reason IS NULL, service, 'rejected') AS kind, reason, request_id,
    province, ok AS success, fee,
    if(service = 'notice', started_at, NULL) AS started_at,
    if(service = 'notice', ended_at, NULL) AS ended_at,
    if(service = 'notice' AND ok, epoch_ms(ended_at) - epoch_ms(started_at), NULL) AS duration_ms
FROM events
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log lines and return them with their source file and rejection reason."""
    warehouse = new_warehouse(spark)
    quarantine_stored_log(Dataset(spark, data_dir).table("service_log"), warehouse)
    return warehouse.read(LOG_QUARANTINE)


REJECTED_LINES_SQL = f"""{LOG_EVENTS_SQL}
SELECT gateway, log_day, line, reason FROM events WHERE reason IS NOT NULL
"""


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by kind and the number of duplicates for each log file."""
    return quality.log_file_audit(Dataset(spark, data_dir).table("service_log"))


LOG_FILE_AUDIT_SQL = f"""{LOG_EVENTS_SQL}
SELECT gateway, log_day, count(*) AS line_count,
    count(*) FILTER (service = 'notice' AND reason IS NULL) AS notices,
    count(*) FILTER (service = 'request' AND reason IS NULL) AS requests,
    count(*) FILTER (service = 'other') AS other_services,
    count(reason) AS rejected,
    count(*) - count(DISTINCT line) AS repeated
FROM events GROUP BY ALL
"""


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields observed for each service, with first-seen and last-seen dates."""
    return quality.log_field_profile(Dataset(spark, data_dir).table("service_log"))


LOG_FIELD_PROFILE_SQL = f"""{LOG_EVENTS_SQL},
maps AS (
    SELECT service, log_day, doc::JSON::MAP(VARCHAR, VARCHAR) AS entries,
        count(*) OVER (PARTITION BY service) AS all_objects
    FROM events WHERE doc IS NOT NULL
),
named AS (SELECT *, unnest(map_keys(entries)) AS field FROM maps)
SELECT service, field, count(*) AS present,
    count(*) FILTER (entries[field] IS NULL) AS null_values,
    max(all_objects) - count(*) AS absent, min(log_day) AS first_day, max(log_day) AS last_day
FROM named GROUP BY service, field
"""


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return province codes missing from the lookup, with event counts and amount charged."""
    data = Dataset(spark, data_dir)
    return quality.unknown_province_codes(data.order_events(), data.provinces())


UNKNOWN_PROVINCE_CODES_SQL = f"""{LOG_EVENTS_SQL}
SELECT coalesce(province_code, '') AS province_code,
    count(*) FILTER (service = 'notice') AS notices,
    count(*) FILTER (service = 'request') AS requests,
    coalesce(sum(charged), 0) AS money, min(log_day) AS first_day, max(log_day) AS last_day
FROM order_events ANTI JOIN provinces USING (province_code)
GROUP BY 1
"""


def gateway_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices per gateway with invalid timestamps, which distort dates and durations."""
    return quality.gateway_clock_errors(Dataset(spark, data_dir).notices())


GATEWAY_CLOCK_ERRORS_SQL = f"""{LOG_EVENTS_SQL}
SELECT gateway, count(*) AS notices, count(*) - count(started_at) AS unreal,
    count(*) FILTER (started_at::DATE > log_day) AS ahead,
    count(*) FILTER (started_at::DATE < log_day - 30) AS behind,
    count(*) FILTER (ended_at < started_at) AS reversed
FROM notices GROUP BY gateway
"""
