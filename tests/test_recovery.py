"""Tests that every streaming job recovers from failures and matches an uninterrupted run.

A failure is injected before each table write in a batch, and once more between the batch's last
write and its checkpoint commit. Each restart creates a new job, so only persisted state survives.
"""

import pytest
from pyspark.errors import StreamingQueryException

from airtally.operators.messages import message_volumes
from airtally.plans import live
from airtally.sources.dataset import Dataset
from airtally.streaming.deadlines import ClosedHoursJob, OverdueRequestsJob
from airtally.streaming.deduplication import DeduplicatedSummaryJob
from airtally.streaming.failures import FailureAlertsJob, FailureRankingJob
from airtally.streaming.indicators import IndicatorsJob
from airtally.streaming.order_status import OrderStatusJob
from airtally.streaming.positions import PartitionLedgerJob, ResumeJob
from airtally.streaming.raw import ArchiveJob, QuarantineJob
from airtally.streaming.silences import InactivityAlertsJob
from tests.odd_data import PROVINCE_LINES, edge_case_messages
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_rows,
    fail_each_write_once,
    delete_checkpoint_commit,
    to_sorted_rows,
    run_sql,
    write_lines,
)

REFERENCE_SQL = {
    IndicatorsJob: live.LIVE_INDICATORS_SQL,
    ResumeJob: live.RESUMED_COUNTERS_SQL,
    PartitionLedgerJob: live.PARTITION_LEDGER_SQL,
    QuarantineJob: live.QUARANTINED_MESSAGES_SQL,
    ArchiveJob: live.ARCHIVE_SUMMARY_SQL,
    FailureAlertsJob: live.FAILURE_ALERTS_SQL,
    FailureRankingJob: live.LIVE_FAILURE_RANKING_SQL,
    OrderStatusJob: live.ORDER_STATUS_SQL,
    DeduplicatedSummaryJob: live.DEDUPLICATED_SUMMARY_SQL,
    OverdueRequestsJob: live.OVERDUE_REQUESTS_SQL,
    ClosedHoursJob: live.CLOSED_HOURS_SQL,
    InactivityAlertsJob: live.INACTIVITY_ALERTS_SQL,
}

CUSTOM_READERS = {
    IndicatorsJob: lambda job: job.overview(),
    ResumeJob: lambda job: job.counters.read(),
    ArchiveJob: lambda job: message_volumes(job.read(), "sent_day", "partition_id"),
    OverdueRequestsJob: lambda job: job.read(stream_ended=True),
}


@pytest.fixture(scope="module")
def arguments(spark, odd_dir, tmp_path_factory):
    dataset = Dataset(spark, odd_dir)
    provinces = dataset.provinces()
    saved_offsets = dataset.table("saved_offsets").filter("group_name = 'group01'")
    return {
        IndicatorsJob: [
            write_lines(tmp_path_factory.mktemp("odd") / "p.txt", PROVINCE_LINES)
        ],
        ResumeJob: [provinces, saved_offsets, dataset.table("opening_counters")],
        FailureAlertsJob: [provinces],
        FailureRankingJob: [provinces],
        InactivityAlertsJob: [provinces],
    }


def restart_until_done(create_job):
    for _ in range(10):
        try:
            return create_job().catch_up()
        except StreamingQueryException as exc:
            assert INJECTED_FAILURE_MESSAGE in str(exc)
    pytest.fail("the job never got past its stops")


@pytest.mark.parametrize("job_class", REFERENCE_SQL)
def test_matches_sql_after_failure_recovery(
    spark, odd_dir, arguments, feed, settings, monkeypatch, job_class
):
    def create_job():
        return job_class(spark, feed.topic, settings, *arguments.get(job_class, []))

    messages = sorted(edge_case_messages(), key=lambda message: message[2])
    feed.send_rows(messages[:150])
    create_job().catch_up()

    feed.send_rows(messages[150:900])
    with monkeypatch.context() as patch:
        fail_each_write_once(patch)
        restart_until_done(create_job)
    delete_checkpoint_commit(settings, batch_id=1)
    create_job().catch_up()

    feed.send_rows(messages[900:])
    create_job().catch_up()

    result = CUSTOM_READERS.get(job_class, lambda job: job.read())(create_job())
    assert_same_rows(
        to_sorted_rows(result),
        to_sorted_rows(run_sql(REFERENCE_SQL[job_class], odd_dir)),
    )
