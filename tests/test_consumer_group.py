"""Tests for committing and resuming from consumer group offsets in the indicators job."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from airtally.sinks.keyed_table import read_keyed_table
from airtally.sources.dataset import TABLE_SCHEMAS
from airtally.streaming.consumer_group import ConsumerGroupJob
from airtally.streaming.indicators import IndicatorsJob
from tests.support import (
    NOON,
    INJECTED_FAILURE_MESSAGE,
    fail_each_write_once,
    notice,
    to_sorted_rows,
)


@pytest.fixture
def new_instance(spark, feed, settings, province_file, tmp_path):
    """Return a factory for jobs that share outputs and committed offsets, but not checkpoints."""
    checkpoint_ids = count()
    offsets_path = str(tmp_path / "offsets")

    def create_job(group="live"):
        job_settings = replace(
            settings, checkpoint=str(tmp_path / f"checkpoint-{next(checkpoint_ids)}")
        )
        return ConsumerGroupJob(
            spark, feed.topic, job_settings, province_file, group, offsets_path
        )

    return create_job


def get_output_counts(job):
    """Return four output totals: daily notices, failures, province notices and paid orders."""
    outputs = job.daily_totals, job.hourly_failures, job.province_snapshots
    output_columns = zip(
        (*outputs, job.hourly_paid_snapshots), ("total", "failed", "total", "paid")
    )
    return [
        sum(row[column] for row in output.read().collect())
        for output, column in output_columns
    ]


def test_offsets_advance_only_for_partitions_consumed_by_group(
    spark, feed, new_instance
):
    saved_offsets = [("live", 0, 5), ("live", 1, 99), ("live", 7, 3), ("other", 0, 1)]
    job = new_instance()
    job.published.upsert(
        spark.createDataFrame(saved_offsets, TABLE_SCHEMAS["saved_offsets"])
    )
    messages = [
        (0, 4, notice()),
        (0, 5, notice()),
        (0, 9, None),
        (1, 0, notice()),
        (2, 3, notice()),
    ]
    feed.send_rows(
        [
            (partition, offset, NOON, None, payload)
            for partition, offset, payload in messages
        ]
    )
    job.catch_up()
    assert to_sorted_rows(read_keyed_table(job.published.folder)) == [
        ("live", 0, 10),
        ("live", 1, 99),
        ("live", 2, 4),
        ("live", 7, 3),
        ("other", 0, 1),
    ]
    assert get_output_counts(job) == [2, 0, 2, 2]


def test_new_instances_count_exactly_once_after_any_write_failure(
    feed, new_instance, monkeypatch
):
    feed.send(notice(), notice(ok=False), "cut {")
    with monkeypatch.context() as patch:
        fail_each_write_once(patch)
        # Successive runs fail before writing the aggregates, outputs, group offsets and job offsets.
        for expected_total, expected_offsets in (
            (0, []),
            (0, []),
            (2, []),
            (2, [("live", 0, 3)]),
        ):
            job = new_instance()
            with pytest.raises(
                (StreamingQueryException, OSError), match=INJECTED_FAILURE_MESSAGE
            ):
                job.catch_up()
            assert (
                get_output_counts(job)[0],
                to_sorted_rows(job.published.read()),
            ) == (expected_total, expected_offsets)
    feed.send(notice())
    new_instance().catch_up()
    assert get_output_counts(job) == [3, 1, 3, 2]
    assert to_sorted_rows(job.quarantine.read()) == [(0, 2, "cut {", "bad_json", 0)]
    assert to_sorted_rows(job.published.read()) == [("live", 0, 4)]


def test_partially_written_batch_is_not_merged_with_newer_messages(
    feed, new_instance, monkeypatch
):
    def inject_failure(*_):
        raise OSError(INJECTED_FAILURE_MESSAGE)

    first_job = new_instance()
    feed.send(notice(), notice(ok=False))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(first_job.hourly_failures, "update", inject_failure)
        first_job.catch_up()
    assert get_output_counts(first_job) == [2, 0, 2, 1]
    for job in (new_instance(), first_job, new_instance("misnamed")):
        feed.send(notice(ok=False))
        job.catch_up()
    assert get_output_counts(first_job) == [5, 4, 5, 1]


def test_switching_to_consumer_group_requires_state_migration(
    spark, feed, settings, province_file, tmp_path
):
    feed.send(notice())
    standalone_job = IndicatorsJob(spark, feed.topic, settings, province_file)
    standalone_job.catch_up()
    group_args = province_file, "live", str(tmp_path / "offsets")
    with pytest.raises(ValueError, match="without a group"):
        ConsumerGroupJob(spark, feed.topic, settings, *group_args).catch_up()

    new_settings = replace(settings, output=str(tmp_path / "successor"))
    job = ConsumerGroupJob(spark, feed.topic, new_settings, *group_args)
    job.take_over(standalone_job.positions.read(), standalone_job.counters.read())
    assert to_sorted_rows(job.published.read()) == [("live", 0, 1)]
    feed.send(notice())
    job.catch_up()
    assert get_output_counts(job) == [2, 0, 1, 1]
    with pytest.raises(ValueError, match="by a consumer group"):
        IndicatorsJob(spark, feed.topic, new_settings, province_file).catch_up()
