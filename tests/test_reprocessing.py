"""Tests for format variants and quarantine reprocessing. All malformed lines are synthetic."""

from datetime import datetime

import pytest

from airtally.folders import Folder
from airtally.jobs.reprocessing import Quarantine
from airtally.operators.events import REJECTED, filter_by_kind, parse_events
from airtally.operators.spellings import FormatVariants, parse_events_with_variants
from airtally.plans.loads import KNOWN_FORMAT_VARIANTS
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    fail_each_write_once,
    line,
    create_lines_df,
    notice,
    request,
    to_sorted_rows,
)

ORDER_ID = "202403011200000001"
RENAMED_FIELDS = {"serviceName": None, "service_name": "RECHARGENOTIFYREQ"}
PAYLOADS = [
    notice(),
    notice(**RENAMED_FIELDS),
    notice(receiveNotifyTime="2024-03-01 12:00:07"),
    notice(ok=False, **RENAMED_FIELDS),
    request(serviceName=None, service_name="sendRechargeReq"),
    '{"serviceName": null, "service_name": "queryBalance"}',
    notice(chargefee="N/A", **RENAMED_FIELDS),
    notice(receiveNotifyTime="2024-03-01 12:00:07\n"),
    notice(receiveNotifyTime="2024-02-30 12:00:07"),
    notice(bussinessRst=None, service_name="queryBalance"),
    line(nested={"service_name": "queryBalance"}),
    None,
]
EXPECTED_OUTCOMES = [
    (0, 1, "notice", ORDER_ID, 1000.0, 1500),
    (0, 2, "notice", ORDER_ID, 1000.0, 7000),
    (0, 3, "notice", ORDER_ID, None, None),
    (0, 4, "request", ORDER_ID, None, None),
    (0, 5, "other", None, None, None),
    *((0, offset, "rejected", None, None, None) for offset in range(6, 12)),
]


@pytest.fixture
def rejected(spark, feed):
    feed.send(*PAYLOADS)
    return filter_by_kind(parse_events(feed.topic.read(spark), "payload"), REJECTED)


@pytest.fixture
def quarantine(spark, rejected, tmp_path):
    quarantine = Quarantine(Folder(spark, str(tmp_path / "output")))
    quarantine.admit(rejected)
    return quarantine


def test_reprocess_recovers_messages_once_and_updates_rejection_reasons(
    quarantine, rejected
):
    quarantine.reprocess(
        FormatVariants(time_formats=KNOWN_FORMAT_VARIANTS.time_formats)
    )
    assert to_sorted_rows(quarantine.recovered().select("msg_offset")) == [(2,)]
    for _ in range(2):
        quarantine.admit(rejected)
        quarantine.reprocess(KNOWN_FORMAT_VARIANTS)
        assert to_sorted_rows(quarantine.outcomes()) == EXPECTED_OUTCOMES
    recovered = quarantine.recovered().select("msg_offset", "payload")
    assert to_sorted_rows(recovered) == list(enumerate(PAYLOADS))[1:5]
    reasons = [reason for *_, reason in to_sorted_rows(quarantine.read())]
    assert reasons == [
        "bad_fee",
        "bad_time",
        "bad_time",
        "no_result",
        "no_service",
        "bad_json",
    ]


def test_write_failures_cause_no_data_loss_or_duplicates(quarantine, monkeypatch):
    fail_each_write_once(monkeypatch)
    for _ in range(3):
        with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
            quarantine.reprocess(KNOWN_FORMAT_VARIANTS)
    quarantine.reprocess(FormatVariants())
    assert to_sorted_rows(quarantine.outcomes()) == EXPECTED_OUTCOMES


def test_field_aliases_are_case_sensitive_and_resolved_in_order(spark):
    variants = FormatVariants({"chargeFee": "chargefee", "charge.fee": "chargefee"})
    lines = [
        notice(order=1, chargeFee="2"),
        notice(order=2, chargefee=None, **{"charge.fee": "3", "chargeFee": "2"}),
        notice(order=3, chargefee=None, **{"charge.fee": 3}),
    ]
    events = parse_events_with_variants(create_lines_df(spark, lines), variants)
    assert [fee for _, fee in to_sorted_rows(events.select("request_id", "fee"))] == [
        1000,
        2,
        3,
    ]


def test_time_formats_allow_any_field_order_and_ignore_daylight_saving(spark):
    variants = FormatVariants(
        time_formats=["dd.MM.yyyy (HH:mm)", "yyyy-MM-ddTHH:mm:ss.SSS"]
    )
    end_times = ["10.03.2024 (02:30)", "2024-03-10T02:31:05.250", "10x03x2024 (02:30)"]
    lines = create_lines_df(
        spark, (notice(receiveNotifyTime=end_time) for end_time in end_times)
    )
    assert to_sorted_rows(
        parse_events_with_variants(lines, variants).select("ended_at")
    ) == [
        (datetime(2024, 3, 10, 2, 30),),
        (datetime(2024, 3, 10, 2, 31, 5, 250_000),),
        (None,),
    ]


@pytest.mark.parametrize(
    "names, formats",
    [
        ({"fee": "amount"}, []),
        ({"requestId": "chargefee"}, []),
        ({}, ["HH:mm:ss"]),
        ({}, ["yyyy-MM-dd HH:mm:mm"]),
    ],
)
def test_invalid_format_variants_are_rejected(names, formats):
    with pytest.raises(ValueError):
        FormatVariants(names, formats)
