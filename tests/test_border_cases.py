"""Boundary tests for audits and analyses, using synthetic input and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from airtally.plans import failures, orders, quality, transport
from tests.support import (
    NOON,
    at,
    notice,
    request,
    to_sorted_rows,
    format_timestamp,
    write_dataset,
)

DAY = date(2024, 3, 1)
MILLISECOND = timedelta(milliseconds=1)


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a report runner that takes one log's lines, one partition's payloads, or full tables."""

    def run_report(report, lines=(), payloads=(), **tables):
        default_tables = {
            "service_log": [("gw01", DAY, line) for line in lines],
            "topup_topic": [
                (0, offset, NOON, None, payload)
                for offset, payload in enumerate(payloads)
            ],
            "province_lines": [(1, "100 北京")],
        }
        return to_sorted_rows(
            report(spark, write_dataset(tmp_path, **default_tables | tables))
        )

    return run_report


def outcomes(start, failed, succeeded=0, **fields):
    return [notice(start, ok=False, **fields)] * failed + [notice(start)] * succeeded


def test_clock_errors_start_just_outside_log_day_and_month_bounds(result_of):
    lines = [
        notice(datetime(2024, 3, 2) - MILLISECOND),
        notice(datetime(2024, 3, 2)),
        notice(datetime(2024, 1, 31)),
        notice(datetime(2024, 1, 31) - MILLISECOND),
        notice(ms=0),
        notice(ms=-1),
        notice(ok=False, requestId="20240230120000000"),
    ]
    assert result_of(quality.gateway_clock_errors, lines) == [("gw01", 7, 1, 1, 1, 1)]


def test_peak_load_tie_resolves_to_earliest_batch(result_of):
    messages = [
        (0, 0, "é"),
        (1, 4999, None),
        (0, 5000, "abc"),
        (0, 9999, "d"),
        (0, 10_000, ""),
    ]
    topic_rows = [
        (p, n, NOON + ms * MILLISECOND, None, payload)
        for n, (p, ms, payload) in enumerate(messages)
    ]
    assert result_of(transport.batch_load_peaks, topup_topic=topic_rows) == [
        (DAY, 5, 2, NOON, 4, 2)
    ]


def test_drift_includes_days_missing_from_log_or_topic(result_of):
    lines = [notice(), notice(ok=False), notice(at(1440))]
    payloads = [notice(), notice(), notice(at(2880), chargefee="7")]
    assert result_of(transport.live_total_drift, lines, payloads) == [
        ("20240301", 2, 0, 1, 1, 1000.0, 1000.0),
        ("20240302", 1, -1, 1, -1, 1000.0, -1000.0),
        ("20240303", 0, 1, 0, 1, 0.0, 7.0),
    ]


def test_file_is_missing_only_if_no_line_unique_to_it_was_delivered(result_of):
    lines_by_gateway = {
        "complete": ["a", ""],
        "equal lines": ["b"] * 10,
        "mostly lost": [f"c{n}" for n in range(100)],
        "never sent": ["d", "", "ping"],
        "only shared": ["ping"],
    }
    log_rows = [
        (gateway, DAY, line)
        for gateway, lines in lines_by_gateway.items()
        for line in lines
    ]
    payloads = [
        "a",
        "a",
        "",
        "b",
        *lines_by_gateway["mostly lost"][:49],
        "ping",
        "ping",
        None,
    ]
    assert result_of(
        transport.log_file_delivery, payloads=payloads, service_log=log_rows
    ) == [
        ("complete", DAY, 2, 0, "complete"),
        ("equal lines", DAY, 10, 9, "partial"),
        ("mostly lost", DAY, 100, 51, "partial"),
        ("never sent", DAY, 3, 2, "missing"),
        ("only shared", DAY, 1, 0, "complete"),
    ]


def test_consumer_lag_counts_messages_not_offsets(result_of):
    topic_rows = [
        (0, 10, at(2), None, "é"),
        (0, 15, at(1), None, None),
        (1, 3, at(0), None, "abc"),
    ]
    saved_offsets = [("a", 0, 15), ("a", 1, 99), ("a", 7, 0), ("b", 0, 2)]
    assert result_of(
        transport.consumer_lag, topup_topic=topic_rows, saved_offsets=saved_offsets
    ) == [
        ("a", 0, 15, 1, 0, at(1)),
        ("a", 1, 99, 0, 0, None),
        ("b", 0, 2, 2, 2, at(1)),
        ("b", 1, None, 1, 3, at(0)),
    ]


def test_outage_ends_at_healthy_or_empty_window(result_of):
    lines = [
        *outcomes(at(10) - MILLISECOND, failed=2, succeeded=2, bussinessRst="b"),
        *outcomes(at(10), failed=2, bussinessRst="a"),
        *outcomes(at(20), failed=2, succeeded=3),
        *outcomes(at(30), failed=2),
        *outcomes(at(50), failed=3),
    ]
    assert result_of(failures.outage_episodes, lines) == [
        ("北京", at(0), 2, 6, 4, "a"),
        ("北京", at(50), 1, 3, 3, "1999"),
    ]


@pytest.mark.parametrize(
    "hours_before, failed, succeeded, is_spike",
    [(168, 3, 6, True), (168, 3, 7, False), (168, 2, 0, False), (169, 3, 0, False)],
)
def test_spike_exceeds_three_times_trailing_week_failure_rate(
    result_of, hours_before, failed, succeeded, is_spike
):
    lines = outcomes(at(-60 * hours_before), 1, 9) + outcomes(NOON, failed, succeeded)
    spikes = result_of(failures.failure_spike_hours, lines)
    assert spikes == [("北京", "2024030112", 9, 3, 10, 1)] * is_spike


def test_success_trend_window_uses_calendar_days(result_of):
    daily_counts = [(-1, 1, 1), (0, 0, 2), (5, 3, 1), (6, 4, 0)]
    lines = [
        line
        for day, *counts in daily_counts
        for line in outcomes(at(1440 * day), *counts)
    ]
    assert result_of(failures.province_success_trend, lines) == [
        ("北京", "20240229", 2, 50.0, None, 2, 50.0),
        ("北京", "20240301", 2, 100.0, 50.0, 4, 75.0),
        ("北京", "20240306", 4, 25.0, None, 8, 50.0),
        ("北京", "20240307", 4, 0.0, 25.0, 10, 30.0),
    ]


def test_order_drops_out_of_funnel_at_first_failed_step(result_of):
    lines = [
        *(
            request(order=name)
            for name in ("pending", "failed", "free", "paid", "paid")
        ),
        request(order="refused", ok=False),
        *(notice(order=name) for name in ("refused", "paid", "paid", "orphan")),
        *(notice(order=name, ok=False) for name in ("failed", "paid")),
        notice(order="free", chargefee="0"),
    ]
    assert result_of(orders.daily_order_funnel, lines) == [
        ("20240301", 5, 4, 3, 2, 1, 1)
    ]


def test_fee_mismatches_compare_max_successful_fees(result_of):
    lines = [
        *(request(order="same", chargefee=fee) for fee in ("1000.0", "5", "N/A")),
        *(notice(order=name) for name in ("same", "over", "unasked")),
        request(order="over", chargefee="999.5"),
        request(order="over", ok=False),
        notice(order="over", ok=False, chargefee="9000"),
    ]
    assert result_of(orders.fee_mismatches, lines) == [
        (f"{format_timestamp(NOON)}over", 999.5, 1000.0, 0.5)
    ]


def test_topup_is_in_flight_until_earliest_end_time_exclusive(result_of):
    intervals = [
        ("a", 0, 10),
        ("a", 0, 90),
        ("b", 10, 60),
        ("c", 20, 0),
        ("d", 65, 1),
        ("e", 66, 1),
    ]
    lines = [
        notice(at(start), order, ms=60_000 * minutes)
        for order, start, minutes in intervals
    ]
    assert result_of(orders.peak_topups_in_flight, lines) == [
        ("2024030112", 2, 1, at(0)),
        ("2024030113", 2, 2, at(65)),
    ]
