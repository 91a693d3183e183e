"""Plans for table loads, incremental merges, topic publishing and quarantine reprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import temporary_folder, create_work_folder
from airtally.jobs import tables
from airtally.jobs.event_tables import load_notices, load_province_table, load_requests
from airtally.jobs.log_replay import replay_log, resend_missing_lines
from airtally.jobs.reprocessing import Quarantine
from airtally.operators.events import REJECTED, filter_by_kind, parse_events
from airtally.operators.spellings import FormatVariants
from airtally.plans.events_sql import LOG_EVENTS_SQL, TOPIC_EVENTS_SQL, events_sql
from airtally.plans.replay import (
    ReplayBatches,
    replay_batch_count,
    gateway_files,
    assign_ordered_batches,
    log_files,
    new_stream_settings,
    new_topic,
    new_warehouse,
    province_file,
)
from airtally.sources.dataset import Dataset
from airtally.streaming.log_files import LateFileMergeJob, LogShippingJob

KNOWN_FORMAT_VARIANTS = FormatVariants(
    {"service_name": "serviceName"}, ["yyyy-MM-dd HH:mm:ss"]
)


def province_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the province text file into a lookup table with one name per code."""
    warehouse = new_warehouse(spark)
    with province_file(Dataset(spark, data_dir)) as path:
        load_province_table(spark, path, warehouse)
    return warehouse.read(tables.PROVINCES).drop("load_id")


PROVINCE_LOOKUP_SQL = f"{LOG_EVENTS_SQL} SELECT province_code, province FROM provinces"


def notice_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed notice table from JSON Lines files."""
    data = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    with log_files(data) as input_path, province_file(data) as provinces_path:
        load_notices(spark, input_path, provinces_path, warehouse)
    return warehouse.read(tables.NOTICES).drop("started_at", "load_id")


NOTICE_TABLE_SQL = f"""{LOG_EVENTS_SQL}
SELECT request_id, day, hour, minute, province_code, province, result, ok AS success,
    charged AS fee, charged <> 0 AS paid, coalesce(duration_ms, 0) AS duration_ms
FROM notices
"""


def request_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed request table from JSON Lines files."""
    data = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    with log_files(data) as input_path, province_file(data) as provinces_path:
        load_requests(spark, input_path, provinces_path, warehouse)
    return warehouse.read(tables.REQUESTS).drop("load_id")


REQUEST_TABLE_SQL = f"""{LOG_EVENTS_SQL}
SELECT request_id, day, province_code, province, result, ok AS success FROM requests
"""


def late_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge batches of whole log days into totals per day and province."""
    data = Dataset(spark, data_dir)
    batch_count = replay_batch_count(data.location("service_log"))
    lines = assign_ordered_batches(
        data.table("service_log").drop("gateway"), F.unix_date("log_day"), batch_count
    )
    with temporary_folder(spark, "logs") as folder:
        batches = ReplayBatches(lines, folder, "text", "log_day")
        job = LateFileMergeJob(
            spark, batches.path, new_stream_settings(spark), data.provinces()
        )
        for _ in batches:
            job.catch_up()
    return job.read()


DAILY_PROVINCE_TOTALS_SQL = f"""{LOG_EVENTS_SQL}
SELECT day, province, count(*) AS total, count(*) FILTER (ok) AS success, sum(charged) AS money,
    coalesce(sum(duration_ms), 0)::BIGINT AS time_ms, max(log_day) AS last_log_day
FROM notices GROUP BY ALL
"""


def log_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log files to a new topic and return its messages."""
    topic = new_topic(spark)
    with log_files(Dataset(spark, data_dir)) as input_path:
        replay_log(spark, input_path, topic)
    return topic.read(spark).select("msg_key", "payload")


REPLAYED_MESSAGES_SQL = (
    "SELECT NULL::VARCHAR AS msg_key, line AS payload FROM service_log"
)


def log_shipping_job(
    spark: SparkSession, data_dir: str, files_per_batch: int = 100
) -> DataFrame:
    """Ship the gateways' daily log files to a new topic in batches and return its messages."""
    topic = new_topic(spark)
    settings = new_stream_settings(spark)
    with gateway_files(Dataset(spark, data_dir)) as input_path:
        LogShippingJob(spark, input_path, settings, topic, files_per_batch).catch_up()
    return topic.read(spark).select("msg_key", "payload")


def lost_line_resend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend log lines missing from the stored topic to a separate topic and return them."""
    data = Dataset(spark, data_dir)
    resend_topic = new_topic(spark)
    with log_files(data) as input_path:
        resend_missing_lines(spark, input_path, data.topic(), resend_topic)
    return resend_topic.read(spark).select("payload")


MISSING_LINES_SQL = """
SELECT line AS payload FROM service_log EXCEPT ALL SELECT payload FROM topup_topic
"""


def quarantine_reprocess_job(
    spark: SparkSession,
    data_dir: str,
    format_variants: FormatVariants = KNOWN_FORMAT_VARIANTS,
) -> DataFrame:
    """Reprocess quarantined messages with the given format variants and return the outcomes."""
    events = parse_events(Dataset(spark, data_dir).table("topup_topic"), "payload")
    quarantine = Quarantine(create_work_folder(spark, "quarantine"))
    quarantine.admit(filter_by_kind(events, REJECTED))
    quarantine.reprocess(format_variants)
    return quarantine.outcomes()


_NORMALIZED_EVENTS_SQL = events_sql(
    f"""({TOPIC_EVENTS_SQL}
        SELECT partition_id, msg_offset, payload FROM events WHERE reason IS NOT NULL)""",
    "payload",
    service_name="coalesce(doc ->> 'serviceName', doc ->> 'service_name')",
    end_text=r"""regexp_replace(doc ->> 'receiveNotifyTime',
        '^(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)$', '\1\2\3\4\5\6' || '000')""",
)

REPROCESSED_MESSAGES_SQL = f"""{_NORMALIZED_EVENTS_SQL}
SELECT partition_id, msg_offset, if(reason IS NULL, service, 'rejected') AS outcome,
    if(outcome IN ('notice', 'request'), request_id, NULL) AS request_id,
    if(outcome = 'notice' AND ok, fee, NULL) AS fee,
    if(outcome = 'notice' AND ok, epoch_ms(ended_at) - epoch_ms(started_at), NULL) AS duration_ms
FROM events
"""
