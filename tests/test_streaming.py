"""Tests for streaming job state and output across micro-batches."""

import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.streaming import DataStreamWriter

from airtally.folders import Folder
from airtally.sinks.counter_store import COUNTER_SCHEMA
from airtally.sinks.keyed_table import read_keyed_table
from airtally.sinks.warehouse import Table
from airtally.sources.topics import FolderTopic
from airtally.streaming import topic_clock
from airtally.streaming.deadlines import ClosedHoursJob, OverdueRequestsJob
from airtally.streaming.deduplication import DeduplicatedSummaryJob
from airtally.streaming.failures import FailureAlertsJob, FailureRankingJob
from airtally.streaming.indicators import (
    DailyTotals,
    HourlyFailures,
    IndicatorsJob,
    MirrorSinks,
)
from airtally.streaming.job import StreamSettings
from airtally.streaming.log_files import LateFileMergeJob, LogShippingJob
from airtally.streaming.order_status import OrderStatusJob
from airtally.streaming.positions import PartitionLedgerJob, RecoveryDrill, ResumeJob
from airtally.streaming.raw import ArchiveJob, QuarantineJob
from airtally.streaming.topic_clock import WatermarkSettings, WatermarkTracker
from tests.support import (
    NOON,
    at,
    create_embedded_database,
    delete_checkpoint_commit,
    notice,
    request,
    to_sorted_rows,
    format_timestamp,
    write_lines,
)


def test_indicators_job_updates_totals_and_snapshots(
    spark, feed, settings, hashes, tmp_path
):
    province_file = write_lines(tmp_path / "provinces.txt", ["100 北京"])
    database = create_embedded_database(spark)
    job = IndicatorsJob(
        spark, feed.topic, settings, province_file, MirrorSinks(database, hashes)
    )
    write_lines(tmp_path / "provinces.txt", ["100 renamed-after-the-start"])
    feed.send(notice(), notice(ok=False), "cut {", None)
    query = job.start()
    try:
        query.processAllAvailable()
        feed.send(notice(chargefee="500"), request())
        query.processAllAvailable()
    finally:
        query.stop()

    expected_daily = [("20240301", 3, 1500.0, 2, 3000)]
    expected_failures = [("2024030112", "北京", 1)]
    assert (
        to_sorted_rows(job.daily_totals.read())
        == to_sorted_rows(database.read(DailyTotals.layout))
        == expected_daily
    )
    assert to_sorted_rows(job.hourly_failures.read()) == expected_failures
    assert to_sorted_rows(database.read(HourlyFailures.layout)) == expected_failures
    redis = hashes.connect(hashes.url)
    expected_daily_hash = {
        "total": "3",
        "money": "1500",
        "success": "2",
        "time": "3000",
    }
    assert (redis.hgetall("20240301"), redis.hgetall("2024030112")) == (
        expected_daily_hash,
        {"北京": "1"},
    )
    assert to_sorted_rows(
        job.province_snapshots.read().select("batch_id", "total", "success_rate")
    ) == [
        (0, 2, 50.0),
        (1, 1, 100.0),
    ]
    mirrored_df = database.read(
        Table("hourly_paid_snapshots", "batch_id bigint, money double")
    )
    assert to_sorted_rows(mirrored_df) == [(0, 1000.0), (1, 500.0)]
    assert to_sorted_rows(job.quarantine.read()) == [
        (0, 2, "cut {", "bad_json", 0),
        (0, 3, None, "bad_json", 0),
    ]


def test_default_trigger_is_five_seconds_for_indicators_and_two_for_log_shipping(
    spark, feed, settings, province_file, monkeypatch
):
    def raise_with_interval(writer, **trigger_options):
        raise InterruptedError(trigger_options["processingTime"])

    monkeypatch.setattr(DataStreamWriter, "trigger", raise_with_interval)
    with pytest.raises(InterruptedError, match="^5 seconds$"):
        IndicatorsJob(spark, feed.topic, settings, province_file).start()
    with pytest.raises(InterruptedError, match="^2 seconds$"):
        LogShippingJob(spark, feed.topic.path, settings, feed.topic).start()


def test_rejects_new_checkpoint_for_existing_output(spark, feed, settings, tmp_path):
    feed.send("cut {")
    QuarantineJob(spark, feed.topic, settings).catch_up()
    new_settings = replace(settings, checkpoint=str(tmp_path / "new"))
    with pytest.raises(ValueError, match="checkpoint"):
        QuarantineJob(spark, feed.topic, new_settings).catch_up()


def test_new_job_resumes_from_saved_counters_and_offsets(
    spark, feed, settings, provinces, tmp_path
):
    saved_offsets_df = spark.sql(
        "VALUES (0L, 1L), (31L, 9L) AS saved(partition_id, next_offset)"
    )
    initial_counters_df = spark.createDataFrame(
        [("20240301", "total", 10.0)], COUNTER_SCHEMA
    )

    def run_and_get_state(job):
        job.catch_up()
        total = job.counters.read().filter("counter_field = 'total'").first().amount
        return total, to_sorted_rows(job.positions.read())

    feed.send(notice(order="already read"), notice(), "ping")
    for _ in range(2):
        first_job = ResumeJob(
            spark,
            feed.topic,
            settings,
            provinces,
            saved_offsets_df,
            initial_counters_df,
        )
        assert run_and_get_state(first_job) == (11, [(0, 3), (31, 9)])

    feed.send(notice(order=2))
    saved_state = (first_job.positions.read(), first_job.counters.read())
    new_settings = StreamSettings(str(tmp_path / "successor"))
    resumed_job = ResumeJob(spark, feed.topic, new_settings, provinces, *saved_state)
    assert run_and_get_state(resumed_job) == (12, [(0, 4), (31, 9)])


def test_recovery_drill_interrupts_between_totals_write_and_offset_commit(
    spark, feed, settings, tmp_path
):
    drill = RecoveryDrill(batch_id=1)
    observed_states = []

    def record_state_and_interrupt(batch_id):
        observed_states.append(
            (batch_id, *job.read().select("messages", "next_offset").first())
        )
        drill.interrupt(batch_id)

    job = PartitionLedgerJob(spark, feed.topic, settings, record_state_and_interrupt)
    feed.send(notice())
    drill.run(job)
    (tmp_path / "topic" / "0.parquet").unlink()
    feed.send(notice(), None)
    drill.run(job)
    assert observed_states == [(0, 1, None), (1, 3, 1), (1, 3, 1)]
    assert to_sorted_rows(job.read()) == [(0, 3, 2, 2, 2000.0, 3)]


def test_late_successes_retract_alerts(spark, feed, settings, provinces):
    job = FailureAlertsJob(spark, feed.topic, settings, provinces)
    feed.send(*[notice(ok=False)] * 3, *[notice()] * 3)
    job.catch_up()
    assert to_sorted_rows(job.read()) == [
        ("北京", at(minutes), 6, 3) for minutes in (-10, -5, 0)
    ]
    feed.send(notice(at(5)), sent_at=at(10_000))
    job.catch_up()
    assert to_sorted_rows(job.read()) == [("北京", at(-10), 6, 3)]
    feed.send(notice(at(-10)), sent_at=at(20_000))
    job.catch_up()
    assert to_sorted_rows(job.read()) == []


def test_late_requests_update_ranking_for_their_event_date(
    spark, feed, settings, provinces
):
    job = FailureRankingJob(spark, feed.topic, settings, provinces)
    feed.send(request(ok=False), request(provinceCode="250"))
    job.catch_up()
    feed.send(*[request(ok=False, provinceCode="250")] * 2, sent_at=at(10_000))
    job.catch_up()
    assert to_sorted_rows(job.read().drop("day")) == [
        ("北京", 1, 100.0, 2),
        ("江苏", 2, 66.67, 1),
    ]


def test_deduplicates_messages_across_restarts(spark, feed, settings):
    for payloads in (
        [notice(), notice()],
        [notice()],
        [notice(), notice(memo="another text")],
    ):
        feed.send(*payloads)
        job = DeduplicatedSummaryJob(spark, feed.topic, settings)
        job.catch_up()
    assert to_sorted_rows(job.read()) == [("20240301", 2, 2000.0, 2, 3000)]


def test_older_notice_does_not_overwrite_latest_status(spark, feed, settings):
    job = OrderStatusJob(spark, feed.topic, settings)
    latest_status = (f"{format_timestamp(NOON)}1", "1999", 0.0, at(2))
    steps = [
        (notice(ms=60_000), (f"{format_timestamp(NOON)}1", "0000", 1000.0, at(1), 1)),
        (notice(ms=120_000, ok=False), (*latest_status, 2)),
        (notice(ms=90_000), (*latest_status, 3)),
        (notice(ok=False, receiveNotifyTime=""), (*latest_status, 4)),
    ]
    for payload, expected_status in steps:
        feed.send(payload)
        job.catch_up()
        assert to_sorted_rows(job.read()) == [expected_status]


def test_upsert_rewrites_only_affected_partitions(spark, feed, settings, tmp_path):
    job = OrderStatusJob(spark, feed.topic, settings)
    feed.send(*(notice(at(60 * (order % 4)), order) for order in range(20_000)))
    job.catch_up()
    feed.send(notice(order=0, ok=False, ms=9000), notice(at(60), "new"))
    job.catch_up()
    status_counts_df = (
        read_keyed_table(job.orders.folder).groupBy("result", "notices").count()
    )
    assert to_sorted_rows(status_counts_df) == [("0000", 1, 20_000), ("1999", 2, 1)]
    rewritten_partitions = sorted(
        path.name for path in tmp_path.glob("output/orders/version=1/slice=*")
    )
    assert rewritten_partitions == ["slice=2024030112", "slice=2024030113"]
    with pytest.raises(ValueError, match="not sliced by day"):
        OrderStatusJob(spark, feed.topic, settings, "day")


def test_request_is_reported_overdue_after_timeout(spark, feed, settings):
    batch_ids = iter(range(4))

    def run_batch_and_get_state(minutes, *payloads):
        feed.send(*payloads, sent_at=at(minutes))
        job = OverdueRequestsJob(
            spark, feed.topic, settings, clock=WatermarkSettings(timedelta(0))
        )
        job.catch_up()
        return [
            sorted(row.request_id[-1] for row in df.collect())
            for df in (
                job.read(),
                job.waiting.read(),
                job.answers.after(next(batch_ids)),
            )
        ]

    initial_requests = [
        request(order="a"),
        request(order="b"),
        request(order="x", ok=False),
    ]
    assert run_batch_and_get_state(0, *initial_requests, notice(order="c")) == [
        [],
        ["a", "b"],
        ["c"],
    ]
    assert run_batch_and_get_state(30, request(order="c")) == [[], ["a", "b"], ["c"]]
    assert run_batch_and_get_state(30, notice(order="a", ok=False)) == [
        [],
        ["b"],
        ["a", "c"],
    ]
    assert run_batch_and_get_state(30.001, notice(order="b")) == [["b"], [], ["a", "b"]]


def test_closed_hour_is_emitted_once_and_evicted_from_state(spark, feed, settings):
    job = ClosedHoursJob(spark, feed.topic, settings)
    feed.send(notice(), notice(NOON.replace(year=2031)))
    job.catch_up()
    feed.send(notice(order=2), sent_at=at(179.999))
    feed.send(notice(order="late"), sent_at=at(180))
    job.catch_up()
    assert to_sorted_rows(job.closed.read()) == []

    feed.send(notice(at(185)), sent_at=at(185))
    job.catch_up()
    feed.send(notice(order="overtaken"), sent_at=at(100))
    job.catch_up()
    assert to_sorted_rows(job.closed.read()) == [("2024030112", 2, 2, 2000.0, 2)]
    assert to_sorted_rows(job.open.read().select("hour")) == [
        ("2024030115",),
        ("2031030112",),
    ]
    assert to_sorted_rows(job.late.read().select("sent_at")) == [(at(100),), (at(180),)]


# Partition 0 contains a, b and c in offset order; message x on partition 1 is hours ahead.
LAGGING_MESSAGES = {
    "a": (0, 0, at(0), None, request()),
    "b": (0, 1, at(1), None, notice(order=2)),
    "c": (0, 2, at(20), None, notice()),
    "x": (1, 0, at(600), None, notice(at(600))),
}


@pytest.mark.parametrize("batches", ["abx c", "ab x c", "a x bc", "x a bc"])
def test_deadline_jobs_wait_for_lagging_partition(spark, feed, tmp_path, batches):
    overdue_job = OverdueRequestsJob(
        spark, feed.topic, StreamSettings(str(tmp_path / "overdue"))
    )
    closed_hours_job = ClosedHoursJob(
        spark, feed.topic, StreamSettings(str(tmp_path / "hours"))
    )
    for batch in batches.split():
        feed.send_rows([LAGGING_MESSAGES[name] for name in batch])
        overdue_job.catch_up()
        closed_hours_job.catch_up()
    assert to_sorted_rows(overdue_job.read(stream_ended=True)) == []
    totals_df = closed_hours_job.read().select("hour", "total", "late")
    assert to_sorted_rows(totals_df) == [("2024030112", 2, 0), ("2024030122", 1, 0)]


def test_watermark_stays_behind_pending_messages_for_any_batch_split(spark, tmp_path):
    for arrival_order, separators in product(
        ["xabc", "axbc", "abxc", "abcx"], product(["", "-"], repeat=3)
    ):
        batches = "".join(
            name + separator
            for name, separator in zip(arrival_order, [*separators, ""])
        )
        tracker = WatermarkTracker(
            Folder(spark, str(tmp_path / batches)), WatermarkSettings(partitions=2)
        )
        pending_timestamps = {
            name: message[2] for name, message in LAGGING_MESSAGES.items()
        }
        for batch_id, batch in enumerate(batches.split("-")):
            watermark = tracker.advance(
                {
                    LAGGING_MESSAGES[name][0]: pending_timestamps.pop(name)
                    for name in batch
                },
                batch_id,
            )
            assert all(watermark < sent_at for sent_at in pending_timestamps.values())
        assert watermark == at(15)


def test_watermark_waits_for_unseen_and_idle_partitions(spark, tmp_path, monkeypatch):
    def advance_watermark(batch_id, wall_clock_seconds, latest_by_partition):
        monkeypatch.setattr(
            topic_clock, "time", SimpleNamespace(time=lambda: wall_clock_seconds)
        )
        settings = WatermarkSettings(
            timedelta(minutes=1), timedelta(seconds=100), partitions=2
        )
        return WatermarkTracker(Folder(spark, str(tmp_path)), settings).advance(
            latest_by_partition, batch_id
        )

    assert advance_watermark(0, 0, {1: at(50)}) == datetime.min
    assert advance_watermark(1, 10, {0: at(11)}) == at(10)
    assert advance_watermark(2, 5000, {1: at(61)}) == at(10)
    assert (
        advance_watermark(3, 5099, {1: at(55)})
        == advance_watermark(3, 9000, {1: at(55)})
        == at(10)
    )
    assert advance_watermark(4, 5100, {1: at(55)}) == at(60)
    assert advance_watermark(5, 5101, {0: at(21)}) == at(20)


def test_response_is_written_once_and_expires_with_its_batch(
    spark, feed, settings, tmp_path
):
    job = OverdueRequestsJob(spark, feed.topic, settings)
    for minutes in (0, 20, 40, 60):
        feed.send(notice(order=minutes), sent_at=at(minutes))
        job.catch_up()
    stored_df = spark.read.parquet(str(tmp_path / "output/recent_answers")).select(
        "batch", "sent_at"
    )
    assert to_sorted_rows(stored_df) == [(1, at(20)), (2, at(40)), (3, at(60))]
    assert to_sorted_rows(job.answers.after(3).select("sent_at")) == [
        (at(40),),
        (at(60),),
    ]


def test_archive_stores_all_messages_and_can_be_replayed(
    spark, feed, settings, tmp_path
):
    job = ArchiveJob(spark, feed.topic, settings)
    feed.send(None, "", notice())
    feed.send_rows([(7, 2**40, at(720) + timedelta(microseconds=1), "probe", "ping")])
    job.catch_up()
    assert to_sorted_rows(job.read().drop("sent_day")) == to_sorted_rows(
        feed.topic.read(spark)
    )
    day_partitions = sorted(
        folder.name for folder in tmp_path.glob("output/archive/sent_day=*")
    )
    assert day_partitions == ["sent_day=2024-03-01", "sent_day=2024-03-02"]

    replay_job = QuarantineJob(
        spark, FolderTopic(job.path), StreamSettings(str(tmp_path / "again"))
    )
    replay_job.catch_up()
    assert to_sorted_rows(replay_job.read().select("payload")) == [
        ("",),
        ("ping",),
        (None,),
    ]


def test_incremental_load_reads_only_new_files(spark, settings, provinces, tmp_path):
    def run_incremental_load():
        job = LateFileMergeJob(spark, str(tmp_path / "logs"), settings, provinces)
        job.catch_up()
        return job

    write_lines(tmp_path / "logs/log_day=2024-03-01/gw01.json", [notice(), "cut {"])
    run_incremental_load()
    shutil.rmtree(tmp_path / "logs/log_day=2024-03-01")
    for _ in range(2):
        write_lines(tmp_path / "logs/log_day=2024-03-09/gw01.json", [notice(ok=False)])
        job = run_incremental_load()
    assert to_sorted_rows(job.read()) == [
        ("20240301", "北京", 2, 1, 1000.0, 1500, date(2024, 3, 9))
    ]
    assert to_sorted_rows(job.increments.read().drop("source_file")) == [
        (date(2024, 3, 1), 2, 0),
        (date(2024, 3, 9), 1, 1),
    ]


def test_log_shipping_sends_each_new_file_once(spark, feed, settings, tmp_path):
    for name in ("first", "second"):
        write_lines(tmp_path / "logs" / name, [name, ""])
        LogShippingJob(spark, str(tmp_path / "logs"), settings, feed.topic).catch_up()
    ordered_messages = feed.topic.read(spark).orderBy("msg_offset").collect()
    assert [message.payload for message in ordered_messages] == [
        "first",
        "",
        "second",
        "",
    ]


def test_log_shipping_limits_files_per_batch_and_is_idempotent_on_replay(
    spark, feed, settings, tmp_path
):
    for name in "abcde":
        write_lines(tmp_path / "logs" / name, [name])
    job = LogShippingJob(
        spark, str(tmp_path / "logs"), settings, feed.topic, files_per_batch=2
    )
    job.catch_up()
    delete_checkpoint_commit(settings, batch_id=2)
    job.catch_up()
    segments = sorted(tmp_path.glob("topic/segment-*"))
    assert [spark.read.parquet(str(segment)).count() for segment in segments] == [
        2,
        2,
        1,
    ]
    assert to_sorted_rows(feed.topic.read(spark).select("payload")) == list(
        zip("abcde")
    )
