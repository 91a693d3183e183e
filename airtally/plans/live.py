"""Plans that run each streaming job over the entire stored topic."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import create_work_folder
from airtally.operators.messages import consumer_lag, message_volumes
from airtally.plans.events_sql import TOPIC_EVENTS_SQL
from airtally.plans.indicators import (
    COUNTER_INCREMENTS_SQL,
    DAILY_SUMS_SQL,
    FAILURE_RANKING_SQL,
    HOURLY_FAILURE_COUNTS_SQL,
    HOURLY_PAID_SUMS_SQL,
    STACKED_INDICATORS_SQL,
    SUCCESS_RATE_SQL,
)
from airtally.plans.replay import (
    delivered_topic,
    follow_topic,
    in_offset_order,
    new_stream_settings,
    province_file,
    replay_topic,
)
from airtally.sources.dataset import Dataset
from airtally.streaming.consumer_group import ConsumerGroupJob
from airtally.streaming.deadlines import ClosedHoursJob, OverdueRequestsJob
from airtally.streaming.deduplication import DeduplicatedSummaryJob
from airtally.streaming.failures import FailureAlertsJob, FailureRankingJob
from airtally.streaming.indicators import (
    DailyTotals,
    HourlyFailures,
    HourlyPaidSnapshots,
    IndicatorsJob,
    ProvinceSnapshots,
    SingleIndicatorJob,
)
from airtally.streaming.order_status import OrderStatusJob
from airtally.streaming.positions import PartitionLedgerJob, RecoveryDrill, ResumeJob
from airtally.streaming.raw import ArchiveJob, QuarantineJob
from airtally.streaming.silences import InactivityAlertsJob


def stream_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return all four live indicators as stored."""
    data = Dataset(spark, data_dir)
    with province_file(data) as provinces_path:
        return replay_topic(data, IndicatorsJob, provinces_path).overview()


LIVE_INDICATORS_SQL = TOPIC_EVENTS_SQL + STACKED_INDICATORS_SQL


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily totals of orders, amount charged, successes and duration."""
    return follow_topic(
        Dataset(spark, data_dir), SingleIndicatorJob, DailyTotals
    ).indicator.read()


LIVE_DAILY_SUMMARY_SQL = (
    f"{TOPIC_EVENTS_SQL} {DAILY_SUMS_SQL} FROM notices GROUP BY day"
)


def stream_hourly_province_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of failed top-ups per hour and province."""
    data = Dataset(spark, data_dir)
    return follow_topic(
        data, SingleIndicatorJob, HourlyFailures, data.provinces()
    ).indicator.read()


LIVE_HOURLY_FAILURES_SQL = TOPIC_EVENTS_SQL + HOURLY_FAILURE_COUNTS_SQL


def stream_province_success_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and success rate per province, aggregated over all batch snapshots."""
    data = Dataset(spark, data_dir)
    job = replay_topic(data, SingleIndicatorJob, ProvinceSnapshots, data.provinces())
    return job.indicator.summed()


SUMMED_PROVINCE_SNAPSHOTS_SQL = f"""{TOPIC_EVENTS_SQL}
SELECT province, count(*) AS total, count(*) FILTER (ok) AS success,
    {SUCCESS_RATE_SQL} AS success_rate,
    row_number() OVER (ORDER BY count(*) DESC, province)::INT AS position
FROM notices GROUP BY province
"""


def stream_hourly_paid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders and amount charged per hour, summed over all batch snapshots."""
    job = replay_topic(
        Dataset(spark, data_dir), SingleIndicatorJob, HourlyPaidSnapshots
    )
    return job.indicator.summed()


SUMMED_PAID_SNAPSHOTS_SQL = TOPIC_EVENTS_SQL + HOURLY_PAID_SUMS_SQL


def stream_resume_job(
    spark: SparkSession, data_dir: str, group: str = "group01"
) -> DataFrame:
    """Resume from a consumer group's saved offsets and add its backlog to the initial counters."""
    data = Dataset(spark, data_dir)
    saved_offsets = data.table("saved_offsets").filter(F.col("group_name") == group)
    job = follow_topic(
        data, ResumeJob, data.provinces(), saved_offsets, data.table("opening_counters")
    )
    return job.counters.read()


RESUMED_COUNTERS_SQL = f"""{TOPIC_EVENTS_SQL},
unread AS (
    SELECT * FROM notices n ANTI JOIN saved_offsets s
    ON s.group_name = 'group01' AND s.partition_id = n.partition_id AND n.msg_offset < s.next_offset
),
increments AS (WITH notices AS (SELECT * FROM unread) {COUNTER_INCREMENTS_SQL})
SELECT counter_key, counter_field, sum(amount) AS amount
FROM (SELECT * FROM increments UNION ALL BY NAME SELECT * FROM opening_counters)
GROUP BY ALL
"""


def stream_published_positions_job(
    spark: SparkSession, data_dir: str, group: str = "group01"
) -> DataFrame:
    """Resume the main job for ``group`` and return its totals with every group's offsets and lag.

    After the first batch, a second instance takes over without the first one's checkpoint.
    """
    data = Dataset(spark, data_dir)
    settings = new_stream_settings(spark)
    offsets_path, new_checkpoint = (
        create_work_folder(spark, name).path for name in ("offsets", "checkpoint")
    )
    with province_file(data) as provinces_path, delivered_topic(
        data, in_offset_order
    ) as (topic, batches):
        first_job, second_job = (
            ConsumerGroupJob(
                spark, topic, job_settings, provinces_path, group, offsets_path
            )
            for job_settings in (settings, replace(settings, checkpoint=new_checkpoint))
        )
        first_job.published.upsert(data.table("saved_offsets"))
        for batch_index, _ in enumerate(batches):
            (second_job if batch_index else first_job).catch_up()

    offsets = second_job.published.read()
    lag = consumer_lag(data.table("topup_topic"), offsets)
    total = second_job.daily_totals.read().agg(F.sum("total")).scalar()
    failed = second_job.hourly_failures.read().agg(F.sum("failed")).scalar()
    return offsets.join(lag, offsets.columns, "left").select(
        *offsets.columns,
        F.zeroifnull("unread").alias("unread"),
        F.zeroifnull(total).alias("job_total"),
        F.zeroifnull(failed).alias("job_failed"),
    )


PUBLISHED_POSITIONS_SQL = f"""{TOPIC_EVENTS_SQL},
taken AS (
    SELECT partition_id, msg_offset FROM topup_topic t ANTI JOIN saved_offsets s
    ON s.group_name = 'group01' AND s.partition_id = t.partition_id AND t.msg_offset < s.next_offset
),
counted AS (SELECT ok FROM notices JOIN taken USING (partition_id, msg_offset)),
published AS (
    SELECT group_name, partition_id, max(next_offset) AS next_offset
    FROM (SELECT group_name, partition_id, next_offset FROM saved_offsets
          UNION ALL SELECT 'group01', partition_id, msg_offset + 1 FROM taken)
    GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM topup_topic t
     WHERE t.partition_id = p.partition_id AND t.msg_offset >= p.next_offset) AS unread,
    (SELECT count(*) FROM counted) AS job_total,
    (SELECT count(*) FROM counted WHERE NOT ok) AS job_failed
FROM published p
"""


def stream_crash_recovery(
    spark: SparkSession, data_dir: str, crash_batch_id: int = 1
) -> DataFrame:
    """Return per-partition totals and offsets after recovering from a crash between their writes."""
    data = Dataset(spark, data_dir)
    crash_simulator = RecoveryDrill(crash_batch_id)
    job = replay_topic(
        data,
        PartitionLedgerJob,
        crash_simulator.interrupt,
        order=in_offset_order,
        run=crash_simulator.run,
    )
    return job.read()


PARTITION_LEDGER_SQL = f"""{TOPIC_EVENTS_SQL}
SELECT partition_id, count(*) AS messages, count(ok) AS notices, count(*) FILTER (ok) AS success,
    coalesce(sum(charged), 0) AS money, max(msg_offset) + 1 AS next_offset
FROM topup_topic LEFT JOIN notices USING (partition_id, msg_offset)
GROUP BY partition_id
"""


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid message with its partition, offset and rejection reason."""
    return follow_topic(Dataset(spark, data_dir), QuarantineJob).read()


QUARANTINED_MESSAGES_SQL = f"""{TOPIC_EVENTS_SQL}
SELECT partition_id, msg_offset, payload, reason FROM events WHERE reason IS NOT NULL
"""


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic and return message volumes per day and partition."""
    archive = follow_topic(Dataset(spark, data_dir), ArchiveJob).read()
    return message_volumes(archive, "sent_day", "partition_id")


ARCHIVE_SUMMARY_SQL = """
SELECT sent_at::DATE AS sent_day, partition_id, count(*) AS messages,
    count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM topup_topic GROUP BY ALL
"""


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows where a province's failure rate is at least 50%."""
    data = Dataset(spark, data_dir)
    return follow_topic(data, FailureAlertsJob, data.provinces()).read()


FAILURE_ALERTS_SQL = f"""{TOPIC_EVENTS_SQL},
windowed AS (
    SELECT province, ok,
        time_bucket(INTERVAL 5 MINUTE, started_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM notices WHERE started_at IS NOT NULL
)
SELECT province, window_start, count(*) AS total, count(*) FILTER (NOT ok) AS failed
FROM windowed GROUP BY province, window_start HAVING total >= 5 AND 2 * failed >= total
"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap of over an hour in a province's notices, with the time they resumed."""
    data = Dataset(spark, data_dir)
    return replay_topic(data, InactivityAlertsJob, data.provinces()).read()


INACTIVITY_ALERTS_SQL = f"""{TOPIC_EVENTS_SQL}
SELECT province, sent_at AS last_seen,
    lead(sent_at) OVER (PARTITION BY province ORDER BY sent_at) AS resumed_at
FROM (SELECT DISTINCT province, sent_at FROM notices)
QUALIFY coalesce(resumed_at, (SELECT max(sent_at) FROM topup_topic)) > last_seen + INTERVAL 1 HOUR
"""


def stream_daily_failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by failed requests per day, updating the ranking with each batch."""
    data = Dataset(spark, data_dir)
    return follow_topic(data, FailureRankingJob, data.provinces()).read()


LIVE_FAILURE_RANKING_SQL = TOPIC_EVENTS_SQL + FAILURE_RANKING_SQL


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each order, even if its notices arrive out of order."""
    return follow_topic(Dataset(spark, data_dir), OrderStatusJob, "day").read()


ORDER_STATUS_SQL = f"""{TOPIC_EVENTS_SQL}
SELECT request_id, result, charged AS fee, ended_at, count(*) OVER one_order AS notices
FROM notices WINDOW one_order AS (PARTITION BY request_id)
QUALIFY row_number() OVER (
    one_order ORDER BY ended_at DESC NULLS LAST, sent_at DESC, partition_id DESC, msg_offset DESC
) = 1
"""


def stream_deduplicated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily totals after deduplicating resent messages."""
    return follow_topic(Dataset(spark, data_dir), DeduplicatedSummaryJob).read()


DEDUPLICATED_SUMMARY_SQL = f"""{TOPIC_EVENTS_SQL} {DAILY_SUMS_SQL}
FROM (SELECT DISTINCT payload, day, ok, charged, duration_ms FROM notices) GROUP BY day
"""


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted requests with no matching notice within 30 minutes."""
    job = replay_topic(Dataset(spark, data_dir), OverdueRequestsJob)
    return job.read(stream_ended=True)


OVERDUE_REQUESTS_SQL = f"""{TOPIC_EVENTS_SQL}
SELECT partition_id, msg_offset, request_id, sent_at
FROM requests r ANTI JOIN notices n ON r.request_id = n.request_id
    AND n.sent_at BETWEEN r.sent_at - INTERVAL 30 MINUTE AND r.sent_at + INTERVAL 30 MINUTE
WHERE ok
"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals, finalized two hours after each hour ends, with late notice counts."""
    return replay_topic(Dataset(spark, data_dir), ClosedHoursJob).read()


CLOSED_HOURS_SQL = f"""{TOPIC_EVENTS_SQL},
timed AS (
    SELECT *, sent_at < date_trunc('hour', started_at) + INTERVAL 3 HOUR AS in_time
    FROM notices WHERE started_at IS NOT NULL
)
SELECT hour, count(*) FILTER (in_time) AS total, count(*) FILTER (in_time AND ok) AS success,
    coalesce(sum(charged) FILTER (in_time), 0) AS money, count(*) FILTER (NOT in_time) AS late
FROM timed GROUP BY hour
"""
