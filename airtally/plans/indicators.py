"""The business indicators, rebuilt from stored logs or from the retained topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import create_work_folder
from airtally.jobs import rebuilds, tables
from airtally.jobs.days import ALL_DAYS
from airtally.jobs.failure_report import run_failure_report, write_failure_report
from airtally.jobs.success_history import SuccessHistory
from airtally.operators import indicators, revenue
from airtally.operators.counters import COUNTER_KEY
from airtally.operators.events import parse_requests
from airtally.operators.indicators import notice_measures
from airtally.operators.provinces import with_province
from airtally.plans.events_sql import LOG_EVENTS_SQL, TOPIC_EVENTS_SQL, percent_sql
from airtally.plans.replay import log_files, new_warehouse, province_file
from airtally.sinks.counter_store import CounterStore
from airtally.sources.dataset import Dataset


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, success count and total duration per day."""
    return indicators.daily_summary(notice_measures(Dataset(spark, data_dir).notices()))


DAILY_SUMS_SQL = """
SELECT day, count(*) AS total, sum(charged) AS money, count(*) FILTER (ok) AS success,
    coalesce(sum(duration_ms), 0)::BIGINT AS time_ms
"""
DAILY_SUMMARY_SQL = f"{LOG_EVENTS_SQL} {DAILY_SUMS_SQL} FROM notices GROUP BY day"


def hourly_province_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed top-ups per hour and province."""
    notices = Dataset(spark, data_dir).province_notices()
    return indicators.hourly_province_failures(notice_measures(notices, "province"))


HOURLY_FAILURE_COUNTS_SQL = """
SELECT hour, province, count(*) FILTER (NOT ok) AS failed FROM notices GROUP BY ALL
"""
HOURLY_PROVINCE_FAILURES_SQL = LOG_EVENTS_SQL + HOURLY_FAILURE_COUNTS_SQL


def province_success_ranking(
    spark: SparkSession, data_dir: str, n: int | None = None
) -> DataFrame:
    """Append province success rates, ranked by order volume, to their table and read it back."""
    warehouse = new_warehouse(spark)
    rebuilds.append_province_success(
        Dataset(spark, data_dir).province_notices(), warehouse, n
    )
    return warehouse.read(tables.PROVINCE_SUCCESS)


SUCCESS_RATE_SQL = percent_sql("count(*) FILTER (ok)", "count(*)", 1)
PROVINCE_SUCCESS_RANKING_SQL = f"""{LOG_EVENTS_SQL}
SELECT province, count(*) AS total, {SUCCESS_RATE_SQL} AS success_rate,
    row_number() OVER (ORDER BY count(*) DESC, province)::INT AS position
FROM notices GROUP BY province
"""


def minute_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid order count and revenue per minute."""
    return indicators.minute_paid_totals(
        notice_measures(Dataset(spark, data_dir).notices())
    )


MINUTE_PAID_TOTALS_SQL = f"""{LOG_EVENTS_SQL}
SELECT minute, count(*) FILTER (charged <> 0) AS paid, sum(charged) AS money
FROM notices GROUP BY minute
"""


def hourly_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append paid order count and revenue per clock hour to their table and read it back."""
    warehouse = new_warehouse(spark)
    rebuilds.append_hourly_totals(Dataset(spark, data_dir).notices(), warehouse)
    return warehouse.read(tables.HOURLY_TOTALS)


HOURLY_PAID_SUMS_SQL = """
SELECT hour, count(*) FILTER (charged <> 0) AS paid, sum(charged) AS money
FROM notices WHERE on_the_clock GROUP BY hour
"""
HOURLY_PAID_TOTALS_SQL = LOG_EVENTS_SQL + HOURLY_PAID_SUMS_SQL


def daily_failure_report_job(
    spark: SparkSession, data_dir: str, day: str = "20240301"
) -> DataFrame:
    """Run the daily batch job on text files, ranking provinces by failed requests on ``day``."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    with log_files(dataset) as input_path, province_file(dataset) as province_path:
        run_failure_report(spark, input_path, day, province_path, warehouse)
    return warehouse.read(tables.FAILURE_REPORT).filter(F.col("day") == day)


FAILURE_RANKING_SQL = f"""
SELECT day, province, count(*) FILTER (NOT ok) AS failed,
    {percent_sql("failed", "count(*)", 2)} AS fail_rate,
    row_number() OVER (PARTITION BY day ORDER BY failed DESC, province)::INT AS position
FROM requests GROUP BY day, province
"""
DAILY_FAILURE_REPORT_SQL = (
    f"{LOG_EVENTS_SQL} {FAILURE_RANKING_SQL} HAVING day = '20240301'"
)


def daily_failure_top_provinces(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Backfill the failure report for all days, keeping each day's top ``n`` by failure count."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    requests = with_province(
        parse_requests(dataset.table("service_log")), dataset.provinces()
    )
    write_failure_report(requests, warehouse, n)
    return warehouse.read(tables.FAILURE_REPORT)


DAILY_FAILURE_TOP_PROVINCES_SQL = (
    f"{LOG_EVENTS_SQL} {FAILURE_RANKING_SQL} QUALIFY position <= 10"
)


def minute_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of measures per minute and province that feeds all four live indicators."""
    warehouse = new_warehouse(spark)
    rebuilds.write_minute_totals(
        Dataset(spark, data_dir).province_notices(), warehouse, ALL_DAYS
    )
    return warehouse.read(tables.MINUTE_TOTALS).drop("day")


MINUTE_PROVINCE_TOTALS_SQL = f"""{LOG_EVENTS_SQL}
SELECT minute, province, count(*) AS total, count(*) FILTER (ok) AS success,
    count(*) FILTER (charged <> 0) AS paid, sum(charged) AS money,
    coalesce(sum(duration_ms), 0)::BIGINT AS time_ms
FROM notices GROUP BY ALL
"""


def indicator_overview_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four live indicators from the minute table with a single scan of the logs."""
    return indicators.indicator_overview(minute_province_totals(spark, data_dir))


STACKED_INDICATORS_SQL = f"""
SELECT indicator, coalesce(day, hour, 'all') AS period, coalesce(province, 'all') AS province,
    total, success, failed, paid, money, time_ms
FROM (
    SELECT 'day' AS indicator, * FROM ({DAILY_SUMS_SQL} FROM notices GROUP BY day)
    UNION ALL BY NAME SELECT 'hour_province' AS indicator, * FROM ({HOURLY_FAILURE_COUNTS_SQL})
    UNION ALL BY NAME SELECT 'hour' AS indicator, * FROM ({HOURLY_PAID_SUMS_SQL})
    UNION ALL BY NAME
    SELECT 'province' AS indicator, province, count(*) AS total, count(*) FILTER (ok) AS success
    FROM notices GROUP BY province
)
"""
INDICATOR_OVERVIEW_SQL = LOG_EVENTS_SQL + STACKED_INDICATORS_SQL


def indicator_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the indicators by month, day and hour, per province and nationwide, in one table."""
    notices = Dataset(spark, data_dir).province_notices()
    return indicators.indicator_subtotals(notice_measures(notices, "province"))


INDICATOR_SUBTOTALS_SQL = f"""{LOG_EVENTS_SQL},
by_grain AS (
    SELECT *, unnest(['month', 'day', 'hour', 'all']) AS grain,
        unnest([left(day, 6), day, hour, 'all']) AS period
    FROM notices
),
by_area AS (SELECT *, unnest([province, 'all']) AS area FROM by_grain)
SELECT grain, period, area AS province, count(*) AS total, count(*) FILTER (NOT ok) AS failed,
    count(*) FILTER (charged <> 0) AS paid, sum(charged) AS money, avg(duration_ms) AS mean_ms
FROM by_area GROUP BY grain, period, area
"""


def paid_amount_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each province's paid orders and revenue by top-up amount."""
    return revenue.paid_amount_mix(Dataset(spark, data_dir).province_notices())


PAID_AMOUNT_MIX_SQL = f"""{LOG_EVENTS_SQL}
SELECT province, fee, count(*) AS paid, sum(fee) AS money,
    sum(count(*)) OVER (PARTITION BY province ORDER BY fee)
        / sum(count(*)) OVER (PARTITION BY province) AS cumulative_share
FROM notices WHERE charged <> 0 GROUP BY province, fee
"""


def snapshot_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the province ranking for each five-second slot of send time from the topic."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    notices = with_province(dataset.topic_notices(), dataset.provinces())
    rebuilds.write_snapshot_history(notices, warehouse, ALL_DAYS)
    return warehouse.read(tables.SNAPSHOT_HISTORY).drop("slot_day")


SNAPSHOT_HISTORY_SQL = f"""{TOPIC_EVENTS_SQL}
SELECT time_bucket(INTERVAL 5 SECOND, sent_at) AS slot_start, province, count(*) AS total,
    {SUCCESS_RATE_SQL} AS success_rate,
    row_number() OVER (PARTITION BY slot_start ORDER BY count(*) DESC, province)::INT AS position
FROM notices GROUP BY slot_start, province
"""


def snapshot_history_compaction_job(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 11)
) -> DataFrame:
    """Return the success rate history after compacting days before ``cutoff`` to hourly grain."""
    dataset = Dataset(spark, data_dir)
    history = SuccessHistory(create_work_folder(spark, "history"))
    history.record(
        with_province(dataset.topic_notices(), dataset.provinces()), ALL_DAYS
    )
    history.compact(cutoff)
    return history.read()


COMPACTED_HISTORY_SQL = f"""{TOPIC_EVENTS_SQL},
sized AS (SELECT *, if(sent_at < DATE '2024-03-11', 3600, 5) AS slot_seconds FROM notices)
SELECT time_bucket(to_seconds(slot_seconds), sent_at) AS slot_start, province, slot_seconds,
    count(DISTINCT time_bucket(INTERVAL 5 SECOND, sent_at)) AS snapshots,
    count(*) AS total, count(*) FILTER (ok) AS success, {SUCCESS_RATE_SQL} AS success_rate
FROM sized GROUP BY slot_start, province, slot_seconds
"""


def counter_rebuild_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the counter store from the logs and return each counter with its merge action."""
    dataset = Dataset(spark, data_dir)
    store = CounterStore(create_work_folder(spark, "counters"))
    store.open_with(dataset.table("opening_counters"))
    merge_actions = rebuilds.rebuild_counters(
        dataset.province_notices(), store, ALL_DAYS
    )
    return store.read().join(merge_actions.drop("amount"), list(COUNTER_KEY))


COUNTER_INCREMENTS_SQL = """
SELECT unnest([day, day, day, day, hour]) AS counter_key,
    unnest(['total', 'success', 'money', 'time', province]) AS counter_field,
    unnest([1, ok::INT, charged, coalesce(duration_ms, 0), 1 - ok::INT]::DOUBLE[]) AS amount
FROM notices
"""
COUNTER_REBUILD_SQL = f"""{LOG_EVENTS_SQL},
rebuilt AS (
    SELECT counter_key, counter_field, sum(amount) AS amount
    FROM ({COUNTER_INCREMENTS_SQL}) GROUP BY ALL
)
SELECT counter_key, counter_field, coalesce(r.amount, o.amount) AS amount, o.amount AS previous,
    CASE WHEN o.amount IS NULL THEN 'inserted' WHEN r.amount IS NULL THEN 'kept'
        ELSE 'replaced' END AS action
FROM rebuilt r FULL JOIN opening_counters o USING (counter_key, counter_field)
"""
