"""Tests that compare the built-in plans with their reference SQL, executed in DuckDB."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from airtally.plans import (
    estimates,
    failures,
    indicators,
    live,
    loads,
    orders,
    quality,
    transport,
)
from airtally.plans.catalog import PLANS
from airtally.plans.replay import (
    follow_topic,
    in_offset_order,
    in_send_order,
    replay_topic,
)
from airtally.sources import files
from airtally.sources.dataset import Dataset
from airtally.streaming.positions import PartitionLedgerJob
from tests.support import assert_same_rows, to_sorted_rows, run_sql, write_dataset

REFERENCE_SQL = {
    indicators.daily_summary: indicators.DAILY_SUMMARY_SQL,
    indicators.hourly_province_failures: indicators.HOURLY_PROVINCE_FAILURES_SQL,
    indicators.province_success_ranking: indicators.PROVINCE_SUCCESS_RANKING_SQL,
    indicators.minute_paid_totals: indicators.MINUTE_PAID_TOTALS_SQL,
    indicators.hourly_paid_totals: indicators.HOURLY_PAID_TOTALS_SQL,
    indicators.daily_failure_report_job: indicators.DAILY_FAILURE_REPORT_SQL,
    indicators.daily_failure_top_provinces: indicators.DAILY_FAILURE_TOP_PROVINCES_SQL,
    indicators.minute_province_totals: indicators.MINUTE_PROVINCE_TOTALS_SQL,
    indicators.indicator_overview_rebuild: indicators.INDICATOR_OVERVIEW_SQL,
    indicators.indicator_subtotals: indicators.INDICATOR_SUBTOTALS_SQL,
    indicators.paid_amount_mix: indicators.PAID_AMOUNT_MIX_SQL,
    indicators.snapshot_history_rebuild: indicators.SNAPSHOT_HISTORY_SQL,
    indicators.snapshot_history_compaction_job: indicators.COMPACTED_HISTORY_SQL,
    indicators.counter_rebuild_merge: indicators.COUNTER_REBUILD_SQL,
    loads.province_dimension_load: loads.PROVINCE_LOOKUP_SQL,
    loads.notice_table_load: loads.NOTICE_TABLE_SQL,
    loads.request_table_load: loads.REQUEST_TABLE_SQL,
    loads.late_file_merge: loads.DAILY_PROVINCE_TOTALS_SQL,
    loads.log_replay_job: loads.REPLAYED_MESSAGES_SQL,
    loads.log_shipping_job: loads.REPLAYED_MESSAGES_SQL,
    loads.lost_line_resend_job: loads.MISSING_LINES_SQL,
    loads.quarantine_reprocess_job: loads.REPROCESSED_MESSAGES_SQL,
    quality.parse_log: quality.PARSED_LOG_SQL,
    quality.rejected_lines: quality.REJECTED_LINES_SQL,
    quality.log_file_audit: quality.LOG_FILE_AUDIT_SQL,
    quality.log_field_profile: quality.LOG_FIELD_PROFILE_SQL,
    quality.unknown_province_codes: quality.UNKNOWN_PROVINCE_CODES_SQL,
    quality.gateway_clock_errors: quality.GATEWAY_CLOCK_ERRORS_SQL,
    transport.log_topic_reconciliation: transport.LOG_TOPIC_RECONCILIATION_SQL,
    transport.log_file_delivery: transport.LOG_FILE_DELIVERY_SQL,
    transport.live_total_drift: transport.LIVE_TOTAL_DRIFT_SQL,
    transport.consumer_lag: transport.CONSUMER_LAG_SQL,
    transport.arrival_delay_profile: transport.ARRIVAL_DELAY_PROFILE_SQL,
    transport.batch_load_peaks: transport.BATCH_LOAD_PEAKS_SQL,
    orders.order_lifecycle: orders.ORDER_LIFECYCLE_SQL,
    orders.daily_order_funnel: orders.DAILY_ORDER_FUNNEL_SQL,
    orders.fee_mismatches: orders.FEE_MISMATCHES_SQL,
    orders.repeated_notice_overcount: orders.REPEATED_NOTICE_OVERCOUNT_SQL,
    orders.duration_percentiles: orders.DURATION_PERCENTILES_SQL,
    orders.slowest_topups: orders.SLOWEST_TOPUPS_SQL,
    orders.peak_topups_in_flight: orders.PEAK_TOPUPS_IN_FLIGHT_SQL,
    failures.failure_code_breakdown: failures.FAILURE_CODE_BREAKDOWN_SQL,
    failures.province_success_trend: failures.PROVINCE_SUCCESS_TREND_SQL,
    failures.failure_spike_hours: failures.FAILURE_SPIKE_HOURS_SQL,
    failures.outage_episodes: failures.OUTAGE_EPISODES_SQL,
    live.stream_indicators_job: live.LIVE_INDICATORS_SQL,
    live.stream_daily_summary: live.LIVE_DAILY_SUMMARY_SQL,
    live.stream_hourly_province_failures: live.LIVE_HOURLY_FAILURES_SQL,
    live.stream_province_success_snapshots: live.SUMMED_PROVINCE_SNAPSHOTS_SQL,
    live.stream_hourly_paid_snapshots: live.SUMMED_PAID_SNAPSHOTS_SQL,
    live.stream_resume_job: live.RESUMED_COUNTERS_SQL,
    live.stream_crash_recovery: live.PARTITION_LEDGER_SQL,
    live.stream_quarantine: live.QUARANTINED_MESSAGES_SQL,
    live.stream_topic_archive: live.ARCHIVE_SUMMARY_SQL,
    live.stream_failure_alerts: live.FAILURE_ALERTS_SQL,
    live.stream_daily_failure_ranking: live.LIVE_FAILURE_RANKING_SQL,
    live.stream_order_status_upsert: live.ORDER_STATUS_SQL,
    live.stream_deduplicated_summary: live.DEDUPLICATED_SUMMARY_SQL,
    live.stream_overdue_requests: live.OVERDUE_REQUESTS_SQL,
    live.stream_closed_hours: live.CLOSED_HOURS_SQL,
    live.stream_published_positions_job: live.PUBLISHED_POSITIONS_SQL,
    live.stream_silence_alerts: live.INACTIVITY_ALERTS_SQL,
}

READ_IN_PLACE = [
    live.stream_daily_summary,
    live.stream_hourly_province_failures,
    live.stream_resume_job,
    live.stream_quarantine,
    live.stream_topic_archive,
    live.stream_failure_alerts,
    live.stream_daily_failure_ranking,
    live.stream_order_status_upsert,
    live.stream_deduplicated_summary,
]

parametrize_sql_plans = pytest.mark.parametrize(
    "plan", REFERENCE_SQL, ids=lambda plan: plan.__name__
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def three_batches_dir(odd_dir, tmp_path, monkeypatch):
    """Copy the edge-case dataset, splitting its topic round-robin into three single-batch files."""
    monkeypatch.setattr(files, "_BATCH_BYTES_PER_CORE", 1)
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns("topup_*")
    )
    messages = pq.read_table(f"{odd_dir}/topup_topic.parquet")
    for file_index in range(3):
        batch = messages.take(list(range(file_index, len(messages), 3)))
        pq.write_to_dataset(batch, data_dir / "topup_topic.parquet")
    return str(data_dir)


def assert_matches_sql(spark, plan, data_dir):
    result = plan(spark, data_dir)
    expected = run_sql(REFERENCE_SQL[plan], data_dir)
    assert result.columns == expected.column_names
    assert to_arrow_schema(result.schema).types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(to_sorted_rows(result), to_sorted_rows(expected))


@parametrize_sql_plans
def test_matches_sql_on_sample_data(spark, sample_dir, plan):
    assert_matches_sql(spark, plan, sample_dir)


@parametrize_sql_plans
def test_matches_sql_on_edge_cases(spark, odd_dir, plan):
    assert_matches_sql(spark, plan, odd_dir)


@pytest.mark.parametrize("plan", READ_IN_PLACE, ids=lambda plan: plan.__name__)
def test_matches_sql_regardless_of_batch_order(spark, three_batches_dir, plan):
    assert_matches_sql(spark, plan, three_batches_dir)


def test_backlog_is_processed_in_bounded_batches(spark, three_batches_dir, settings):
    job = PartitionLedgerJob(spark, Dataset(spark, three_batches_dir).topic(), settings)
    job.catch_up()
    assert job.totals.last_batch_id() == 2


@pytest.mark.parametrize("run, batches", [(follow_topic, 2), (replay_topic, 3)])
def test_single_file_topic_is_processed_in_multiple_batches(
    spark, odd_dir, run, batches
):
    assert (
        run(Dataset(spark, odd_dir), PartitionLedgerJob).totals.last_batch_id()
        == batches - 1
    )


@pytest.mark.parametrize("order", [in_send_order, in_offset_order])
def test_outlier_message_does_not_skew_delivery_sizes(spark, order):
    offsets = spark.range(1000).selectExpr(
        "0 AS partition_id", "if(id = 0, 1e9, id) AS n"
    )
    messages = offsets.selectExpr(
        "*",
        "bigint(n) AS msg_offset",
        "CAST(timestamp_seconds(n) AS timestamp_ntz) AS sent_at",
    )
    assert to_sorted_rows(order(messages, 4).groupBy("delivery").count()) == [
        (n, 250) for n in range(4)
    ]


@pytest.mark.parametrize("name", PLANS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []


def test_only_estimates_lack_reference_sql():
    plans_without_sql = set(PLANS.values()) - set(REFERENCE_SQL)
    assert {plan.__module__ for plan in plans_without_sql} == {estimates.__name__}
