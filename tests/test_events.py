"""Tests for event parsing and validation. All corrupted lines are synthetic."""

import json
import math
import random
import re
from datetime import datetime

import pytest

from airtally.operators.events import (
    parse_events,
    parse_failures,
    parse_notices,
    parse_requests,
)
from airtally.session import configured
from tests.odd_data import MALFORMED_LINES
from tests.support import create_lines_df, notice, request

LINES_BY_CLASSIFICATION = {
    "bad_json": [
        None,
        "",
        "null",
        '"text"',
        notice()[:-1],
        notice() + notice(),
        notice() + ",",
        notice() + "]",
        notice() + "] {}",
        notice() + "," + notice(),
        f"[{notice()}]",
        notice().replace('"', "'"),
        notice()[:-1] + ",}",
        notice(chargefee=math.nan),
        notice(memo="a b").replace("a b", "a\tb"),
    ],
    "no_service": [
        "{}",
        '{"serviceName": null}',
        notice().replace("serviceName", "servicename"),
    ],
    "no_result": [notice(bussinessRst=None, requestId="x"), request(bussinessRst=None)],
    "bad_request_id": [
        notice(requestId=None),
        notice(requestId="20240301120"),
        notice(requestId="２０240301120000000"),
        notice(requestId=" 20240301120000000"),
        request(requestId="2024030"),
        request(requestId="x\n20240301"),
    ],
    "bad_fee": [
        notice(chargefee=fee, receiveNotifyTime="")
        for fee in (
            None,
            "",
            "N/A",
            "NaN",
            "Infinity",
            "1e999",
            " 5",
            "5\n",
            "5d",
            "0x10",
            True,
        )
    ],
    "bad_time": [
        notice(requestId="202403011200"),
        notice(requestId="20230229120000000"),
        *(
            notice(receiveNotifyTime=end_time)
            for end_time in (
                None,
                "2024030112000100",
                "20241301120001000",
                "20240301240000000",
                "20240301126000000",
                "20240301120060000",
                "00000301120001000",
                "2024-03-01 12:00:01",
            )
        ),
    ],
    "other": [
        notice(serviceName=name, bussinessRst=None)
        for name in ("", "sendRechargeReq ", 7)
    ],
    "request": [
        request(serviceName="SENDRECHARGEREQ", chargefee="N/A"),
        request(requestId="20241399"),
        request(requestId=202403011200000001234567890123),
    ],
    "notice": [
        f" \t{notice()} ",
        notice(chargefee=-2.5, receiveNotifyTime="20240229235959999123"),
        notice(
            ok=False, requestId="209913992599", chargefee=None, receiveNotifyTime=None
        ),
        notice(bussinessRst=0, chargefee=None),
        notice(origin={"serviceName": "other", "hops": [1, {}]}, memo='said "]}"'),
        notice(trace="x" * 200_000),
        notice().replace("reCharge", "\\u0072eCharge"),
        '{"serviceName": "first", ' + notice()[1:],
    ],
}


def get_classifications(spark, lines):
    events_df = parse_events(create_lines_df(spark, lines))
    return {row.line: row.reason or row.kind for row in events_df.collect()}


@pytest.mark.parametrize("verdict", LINES_BY_CLASSIFICATION)
def test_lines_are_classified_by_first_matching_rule(spark, verdict):
    assert get_classifications(
        spark, LINES_BY_CLASSIFICATION[verdict]
    ) == dict.fromkeys(LINES_BY_CLASSIFICATION[verdict], verdict)


def test_classification_does_not_depend_on_ansi_mode(spark):
    expected = {
        line: classification
        for classification, lines in LINES_BY_CLASSIFICATION.items()
        for line in lines
    }
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        assert get_classifications(spark, expected) == expected


@pytest.mark.parametrize(
    "parse, kind", [(parse_notices, "notice"), (parse_requests, "request")]
)
def test_prefilter_does_not_drop_valid_events(spark, parse, kind):
    all_lines_df = create_lines_df(
        spark, [line for lines in LINES_BY_CLASSIFICATION.values() for line in lines]
    )
    assert {row.line for row in parse(all_lines_df).collect()} == set(
        LINES_BY_CLASSIFICATION[kind]
    )


def test_detects_failure_when_line_also_contains_success_code(spark):
    failed = [
        request(bussinessRst="00000"),
        notice(ok=False, origin={"bussinessRst": "0000"}),
        notice(ok=False, memo='said "bussinessRst":"0000"'),
        notice()[:-1] + ', "bussinessRst": 0}',
        notice()[:-1] + ', "\\u0062ussinessRst": "1999"}',
    ]
    succeeded = [
        notice(),
        request(origin={"bussinessRst": "1999"}),
        notice().replace(":", " : "),
    ]
    failures_df = parse_failures(create_lines_df(spark, failed + succeeded))
    assert {row.line for row in failures_df.collect()} == set(failed)


def test_fields_are_typed_and_durations_ignore_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1, 59, 59, 250_000)
    line = notice(start, "x", ms=3_601_001, chargefee=12.5, provinceCode=250)
    event = parse_events(create_lines_df(spark, [line])).drop("line").first()
    assert event.asDict() == {
        "kind": "notice",
        "reason": None,
        "request_id": "20240310015959250x",
        "province_code": "250",
        "result": "0000",
        "success": True,
        "fee": 12.5,
        "started_at": start,
        "ended_at": datetime(2024, 3, 10, 3, 0, 0, 251_000),
        "duration_ms": 3_601_001,
        "day": "20240310",
        "hour": "2024031001",
        "minute": "202403100159",
    }


def test_fuzzed_line_classification_matches_reference_parser(spark):
    rng = random.Random(1)
    seed_lines = [
        notice(),
        notice(ok=False),
        request(),
        notice(hops=[{"a": [1]}]),
        *MALFORMED_LINES[6:],
    ]
    lines = {corrupt_text(rng, rng.choice(seed_lines)) for _ in range(8000)}
    assert get_classifications(spark, lines) == {
        line: reference_classification(line) for line in lines
    }


def corrupt_text(rng, text):
    for _ in range(rng.choice([1, 1, 2, 3])):
        index = rng.choice([rng.randrange(len(text) + 1)] * 5 + [0, len(text)])
        inserted = rng.choice([*'0123456789{}[]",:\\ x', "", "", "],", "null", "é"])
        text = text[:index] + inserted + text[index + rng.choice([0, 1]) :]
    return text


def reference_classification(line):
    try:
        fields = json.loads(line, parse_int=str, parse_float=str)
    except ValueError:
        return "bad_json"
    if not isinstance(fields, dict):
        return "bad_json"
    if fields.get("serviceName") is None:
        return "no_service"
    kind_by_service = {"rechargenotifyreq": "notice", "sendrechargereq": "request"}
    kind = kind_by_service.get(fields["serviceName"].lower(), "other")
    if kind == "other":
        return kind
    if fields.get("bussinessRst") is None:
        return "no_result"
    if not re.match(
        "[0-9]{12}" if kind == "notice" else "[0-9]{8}", fields.get("requestId") or ""
    ):
        return "bad_request_id"
    if kind == "request" or fields["bussinessRst"] != "0000":
        return kind
    if not re.fullmatch("[0-9]+", fields.get("chargefee") or ""):
        return "bad_fee"
    has_valid_timestamps = is_valid_timestamp(
        fields["requestId"]
    ) and is_valid_timestamp(fields.get("receiveNotifyTime"))
    return kind if has_valid_timestamps else "bad_time"


def is_valid_timestamp(text):
    match = re.match("([0-9]{4})" + "([0-9]{2})" * 5 + "[0-9]{3}", text or "")
    try:
        return bool(match and datetime(*map(int, match.groups())))
    except ValueError:
        return False
