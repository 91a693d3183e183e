"""Plans that monitor message delivery from the log files through the topic to its consumers."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import delivery, messages
from airtally.plans.events_sql import TOPIC_EVENTS_SQL
from airtally.plans.indicators import DAILY_SUMMARY_SQL
from airtally.plans.live import LIVE_DAILY_SUMMARY_SQL
from airtally.sources.dataset import Dataset


def log_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log files with the topic and return lost, duplicated or unexpected lines."""
    data = Dataset(spark, data_dir)
    return delivery.reconcile_log_with_topic(
        data.table("service_log"), data.table("topup_topic")
    )


LOG_TOPIC_RECONCILIATION_SQL = """
WITH logged AS (SELECT line, count(*) AS copies FROM service_log GROUP BY line),
sent AS (SELECT payload AS line, count(*) AS copies FROM topup_topic GROUP BY payload)
SELECT line, coalesce(logged.copies, 0) AS log_copies, coalesce(sent.copies, 0) AS topic_copies,
    CASE WHEN topic_copies < log_copies THEN 'lost' WHEN log_copies = 0 THEN 'foreign'
        ELSE 'doubled' END AS verdict
FROM logged FULL JOIN sent USING (line)
WHERE line IS NOT NULL AND log_copies <> topic_copies
"""


def log_file_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log file's delivery to the topic as complete, partial or missing."""
    data = Dataset(spark, data_dir)
    return delivery.audit_log_file_delivery(
        data.table("service_log"), data.table("topup_topic")
    )


LOG_FILE_DELIVERY_SQL = """
WITH logged AS (SELECT gateway, log_day, line, count(*) AS copies FROM service_log GROUP BY ALL),
sent AS (SELECT payload AS line, count(*) AS arrived FROM topup_topic GROUP BY ALL),
texts AS (
    SELECT *, count(*) OVER holders = 1 AS is_own,
        greatest(sum(copies) OVER holders - coalesce(arrived, 0), 0) AS shortfall
    FROM logged LEFT JOIN sent USING (line) WINDOW holders AS (PARTITION BY line)
),
losses AS (
    SELECT gateway, log_day,
        coalesce(sum(shortfall) FILTER (is_own) / sum(copies) FILTER (is_own), 0) AS loss
    FROM texts GROUP BY ALL
),
charges AS (
    SELECT *, least(copies, greatest(shortfall + copies - sum(copies) OVER blame, 0)) AS charged
    FROM texts JOIN losses USING (gateway, log_day)
    WINDOW blame AS (PARTITION BY line ORDER BY loss DESC, gateway, log_day)
)
SELECT gateway, log_day, sum(copies)::BIGINT AS line_count, sum(charged)::BIGINT AS undelivered,
    CASE WHEN undelivered = 0 THEN 'complete'
        WHEN loss = 1 OR undelivered = line_count THEN 'missing' ELSE 'partial' END AS verdict
FROM charges GROUP BY gateway, log_day, loss
"""


def live_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far daily live totals drift from the logs, to show when they need a rebuild."""
    data = Dataset(spark, data_dir)
    return delivery.live_total_drift(data.notices(), data.topic_notices())


LIVE_TOTAL_DRIFT_SQL = f"""
SELECT day,
    coalesce(a.total, 0) AS total, coalesce(b.total, 0) - coalesce(a.total, 0) AS total_drift,
    coalesce(a.success, 0) AS success,
    coalesce(b.success, 0) - coalesce(a.success, 0) AS success_drift,
    coalesce(a.money, 0) AS money, coalesce(b.money, 0) - coalesce(a.money, 0) AS money_drift
FROM ({DAILY_SUMMARY_SQL}) a FULL JOIN ({LIVE_DAILY_SUMMARY_SQL}) b USING (day)
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag per consumer group and partition, based on the saved offsets."""
    data = Dataset(spark, data_dir)
    return messages.consumer_lag(data.table("topup_topic"), data.table("saved_offsets"))


CONSUMER_LAG_SQL = """
WITH per_group AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM saved_offsets)) AS group_name
    FROM topup_topic
),
marked AS (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS is_unread
    FROM per_group LEFT JOIN saved_offsets USING (group_name, partition_id)
)
SELECT group_name, partition_id, next_offset, count(*) FILTER (is_unread) AS unread,
    coalesce(sum(strlen(payload)) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
    min(sent_at) FILTER (is_unread) AS oldest_unread
FROM marked GROUP BY ALL
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile notice arrival delays per day, to show when a day's totals become reliable."""
    return messages.arrival_delay_profile(Dataset(spark, data_dir).topic_notices())


ARRIVAL_DELAY_PROFILE_SQL = f"""{TOPIC_EVENTS_SQL},
delays AS (
    SELECT day, (epoch_us(sent_at) - epoch_us(started_at)) / 1e6 AS seconds,
        CASE WHEN seconds < 0 THEN 0 WHEN seconds < 5 THEN 1 WHEN seconds < 60 THEN 2
            WHEN seconds < 3600 THEN 3 WHEN seconds < 86400 THEN 4 ELSE 5 END AS band
    FROM notices WHERE started_at IS NOT NULL
)
SELECT day, band, count(*) AS notices,
    sum(count(*)) OVER (PARTITION BY day ORDER BY band)
        / sum(count(*)) OVER (PARTITION BY day) AS share_arrived
FROM delays GROUP BY day, band
"""


def batch_load_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's peak five-second load per day, which the streaming job must handle."""
    return messages.batch_load_peaks(Dataset(spark, data_dir).table("topup_topic"))


BATCH_LOAD_PEAKS_SQL = """
WITH loads AS (
    SELECT began, count(*) OVER one_batch AS batch_messages,
        coalesce(sum(strlen(payload)) OVER one_batch, 0)::BIGINT AS batch_bytes,
        count(*) OVER (PARTITION BY began, partition_id) AS task_messages
    FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, sent_at) AS began FROM topup_topic)
    WINDOW one_batch AS (PARTITION BY began)
)
SELECT began::DATE AS sent_day, count(*) AS messages, max(batch_messages) AS peak_messages,
    first(began ORDER BY batch_messages DESC, began) AS peak_at, max(batch_bytes) AS peak_bytes,
    max(task_messages) AS peak_partition_messages
FROM loads GROUP BY sent_day
"""
