"""Failure analysis by province: result codes, trends, spikes and outages."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import failures
from airtally.operators.events import parse_failures
from airtally.operators.provinces import with_province
from airtally.plans.events_sql import LOG_EVENTS_SQL
from airtally.sources.dataset import Dataset


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each province's failed requests and notices by result code."""
    dataset = Dataset(spark, data_dir)
    failed_events = parse_failures(dataset.table("service_log"))
    return failures.failure_code_breakdown(
        with_province(failed_events, dataset.provinces())
    )


FAILURE_CODE_BREAKDOWN_SQL = f"""{LOG_EVENTS_SQL}
SELECT service AS stage, province, result, count(*) AS failed,
    count(*) / sum(count(*)) OVER peers AS share,
    row_number() OVER (peers ORDER BY count(*) DESC, result)::INT AS position
FROM order_events WHERE NOT ok GROUP BY service, province, result
WINDOW peers AS (PARTITION BY service, province)
"""


def province_success_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's daily success rate with its previous-day and rolling 7-day rates."""
    return failures.province_success_trend(Dataset(spark, data_dir).province_notices())


PROVINCE_SUCCESS_TREND_SQL = f"""{LOG_EVENTS_SQL},
days AS (
    SELECT province, day, try_strptime(day, '%Y%m%d')::DATE AS on_date, count(*) AS total,
        count(*) FILTER (ok) AS successes
    FROM notices WHERE left(day, 4) <> '0000' GROUP BY ALL
)
SELECT a.province, a.day, a.total, 100 * a.successes / a.total AS success_rate,
    max(100 * b.successes / b.total) FILTER (b.on_date = a.on_date - 1) AS previous_rate,
    sum(b.total)::BIGINT AS total_7d, 100 * sum(b.successes) / sum(b.total) AS success_rate_7d
FROM days a
JOIN days b ON a.province = b.province AND b.on_date BETWEEN a.on_date - 6 AND a.on_date
GROUP BY a.province, a.day, a.total, a.successes
"""


def failure_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a province's failure rate far exceeds its trailing 7-day baseline."""
    return failures.failure_spike_hours(Dataset(spark, data_dir).province_notices())


FAILURE_SPIKE_HOURS_SQL = f"""{LOG_EVENTS_SQL},
hours AS (
    SELECT province, hour, date_trunc('hour', started_at) AS began, count(*) AS total,
        count(*) FILTER (NOT ok) AS failed
    FROM notices WHERE started_at IS NOT NULL GROUP BY ALL
)
SELECT a.province, a.hour, a.total, a.failed,
    sum(b.total)::BIGINT AS base_total, sum(b.failed)::BIGINT AS base_failed
FROM hours a JOIN hours b
    ON a.province = b.province AND b.began >= a.began - INTERVAL 168 HOUR AND b.began < a.began
GROUP BY a.province, a.hour, a.total, a.failed
HAVING a.failed >= 3 AND a.failed * base_total > 3 * base_failed * a.total
"""


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of high-failure 10-minute slots per province, with length and top failure code."""
    return failures.outage_episodes(Dataset(spark, data_dir).province_notices())


OUTAGE_EPISODES_SQL = f"""{LOG_EVENTS_SQL},
slotted AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, started_at) AS slot
    FROM notices WHERE started_at IS NOT NULL
),
bad AS (
    SELECT province, slot,
        lag(slot) OVER (PARTITION BY province ORDER BY slot)
            IS DISTINCT FROM slot - INTERVAL 10 MINUTE AS opens
    FROM slotted GROUP BY province, slot HAVING 2 * count(*) FILTER (NOT ok) >= count(*)
),
episodes AS (
    SELECT province, slot,
        max(slot) FILTER (opens) OVER (PARTITION BY province ORDER BY slot) AS began
    FROM bad
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY province, began, result) AS same_result
    FROM slotted JOIN episodes USING (province, slot)
)
SELECT province, began, count(DISTINCT slot) AS slots, count(*) AS total,
    count(*) FILTER (NOT ok) AS failed,
    first(result ORDER BY ok, same_result DESC, result) AS top_result
FROM members GROUP BY province, began HAVING failed >= 3
"""
