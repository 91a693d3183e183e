"""Tests for inactivity alerts across micro-batches."""

import pytest

from airtally.streaming.silences import InactivityAlertsJob
from tests.support import at, notice, request, to_sorted_rows

MICROSECOND_IN_MINUTES = 1 / 60_000_000


@pytest.fixture
def alerts_after(spark, feed, settings, provinces):
    """Return a function that sends messages, restarts the job and returns its alerts.

    Each message is a (minutes after noon, payload) pair.
    """

    def run_batch(*messages):
        for minutes, payload in messages:
            feed.send(payload, sent_at=at(minutes))
        job = InactivityAlertsJob(spark, feed.topic, settings, provinces)
        job.catch_up()
        return to_sorted_rows(job.read())

    return run_batch


def test_alert_opens_after_one_hour_and_closes_on_next_notice(alerts_after):
    assert alerts_after((0, notice()), (0, notice(order=2)), (60, request())) == []
    assert alerts_after((60 + MICROSECOND_IN_MINUTES, None)) == [("北京", at(0), None)]
    assert alerts_after((70, notice(chargefee="N/A"))) == [("北京", at(0), None)]
    assert alerts_after((90, notice(ok=False)), (150, notice())) == [
        ("北京", at(0), at(90))
    ]


def test_province_has_no_alert_before_its_first_notice(alerts_after):
    assert alerts_after((0, "ping"), (200, notice(provinceCode="999"))) == []
    assert alerts_after((300, notice())) == [("未知", at(200), None)]


def test_late_notices_split_and_retract_alerts(alerts_after):
    assert alerts_after((0, notice()), (200, notice())) == [("北京", at(0), at(200))]
    assert alerts_after((80, notice())) == [
        ("北京", at(0), at(80)),
        ("北京", at(80), at(200)),
    ]
    assert alerts_after((140, notice()), (40, notice())) == []
