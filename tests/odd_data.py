"""A small synthetic test dataset with many ties, boundary values and malformed records."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import line, notice, request, format_timestamp, write_dataset

# The names for codes 300 and 301 sort in opposite orders by code point and by UTF-16 code unit.
PROVINCE_LINES = [
    "100 old",
    "250 江苏 a remark",
    "",
    "064 Lan'ou",
    "707",
    "718\ttabbed",
    " 719 indented",
    "720  double-spaced",
    "100 北京",
    "251 江苏",
    "250",
    "300 ｚ",
    "301 𠀀",
    *(f"4{index:02} region{index}" for index in range(8)),
]
_PROVINCE_CODES = ["100"] * 8 + [
    "250",
    "251",
    250,
    "064",
    "64",
    "707",
    "",
    None,
    "100 ",
    "300",
    "301",
]
_PROVINCE_CODES += [f"4{index:02}" for index in range(8)]

# Just before the end of a leap day, just before US DST starts, and days or years apart.
_BUSY_TIMES = [
    datetime(2024, 2, 29, 23, 40),
    datetime(2024, 3, 3, 1, 50),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 23, 45),
    datetime(2024, 3, 17, 23, 45),
]
_OUTLIER_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50),
    datetime(1500, 2, 28),
    datetime(9999, 12, 28),
]

_FEES = [
    "1000",
    1000,
    "1000.00",
    "5000",
    2.5,
    "0",
    "-0",
    -300,
    "1e3",
    "0.1",
    "N/A",
    "NaN",
    None,
]
_FAILURE_CODES = ["1999", "1999", "E07", "e07", "", "0000 ", 0, "00000"]
_DURATIONS_MS = [
    0,
    1,
    -1000,
    5000,
    5000,
    60_000,
    300_000,
    600_000,
    3_600_000,
    90_000_000,
]
_DELAYS = [
    timedelta(seconds=seconds, microseconds=jitter_us)
    for seconds in (0, 0, 5, 60, 1800, -1800, 3600, 7800, 86_400)
    for jitter_us in (0, 0, -1, 1)
]

MALFORMED_LINES = [
    "",
    " ",
    "ping",
    "null",
    "[]",
    "17",
    "{}",
    "\tat 通道",
    notice()[:-9],
    notice() + notice(),
    notice() + " trailing",
    f"[{notice()}]",
    line(service_name="reChargeNotifyReq"),
    '{"serviceName": null, "memo": null}',
    notice(bussinessRst=None),
    notice(requestId="２０240301120000000"),
    notice(requestId="20240301120", ok=False),
    notice(chargefee=" 1000"),
    notice(receiveNotifyTime="20240230120000000"),
    request(requestId=None),
    request(serviceName="sendRechargeReq "),
]

_EDGE_CASE_LINES = [
    notice(requestId="202413012599", ok=False),
    notice(requestId="202402302400", ok=False),
    notice(requestId="202403011260", ok=False),
    notice(requestId="000000000000", ok=False),
    notice(order="-R1", trace="x" * 40_000, hops=["edge", "core"]),
    request(requestId="00000001", ok=False),
    request(serviceName="walletDebitReq", origin={"serviceName": "reChargeNotifyReq"}),
    notice(order=7).replace("reChargeNotifyReq", "re\\u0043hargeNotifyReq"),
]


def edge_case_messages() -> list[tuple]:
    """Return topic rows in offset order, which only approximates send-time order."""
    rng = random.Random(7)
    events = [
        event
        for order_id in range(700)
        for event in _generate_order_lines(rng, order_id)
    ]
    repeated_notice = notice(_BUSY_TIMES[2], "loop", ok=False)
    events += [
        (_BUSY_TIMES[2] + timedelta(minutes=7 * n), repeated_notice) for n in range(600)
    ]
    events += [
        (rng.choice(_BUSY_TIMES), payload)
        for payload in (*MALFORMED_LINES, *_EDGE_CASE_LINES, None) * 2
    ]
    events.sort(key=lambda event: event[0] + timedelta(minutes=rng.uniform(-20, 20)))
    return [
        (
            rng.randrange(3),
            5_000_000_000 + 3 * index,
            sent_at,
            None if payload else "probe",
            payload,
        )
        for index, (sent_at, payload) in enumerate(events)
    ]


def write_edge_case_dataset(folder: Path) -> str:
    rng = random.Random(8)
    messages = edge_case_messages()
    log_rows = [
        (
            rng.choice(["gw01", "gw02"]),
            sent_at.date() + timedelta(rng.choice([0, 0, 0, 9])),
            payload,
        )
        for _, _, sent_at, _, payload in messages
        for _ in range(rng.choice([1] * 18 + [0, 2]))
        if payload is not None
    ]
    partition, offset = messages[len(messages) // 4][:2]
    return write_dataset(
        folder,
        service_log=[*log_rows, ("gw03", date(2024, 3, 1), "never shipped")],
        topup_topic=rng.sample(messages, len(messages)),
        province_lines=rng.sample(list(enumerate(PROVINCE_LINES)), len(PROVINCE_LINES)),
        saved_offsets=[
            ("group01", partition, offset),
            ("group01", (partition + 1) % 3, 9_000_000_000),
            ("audit", 0, 0),
            ("audit", partition or 1, offset + 1),
            ("retired", 31, 5),
        ],
        opening_counters=[
            ("20240301", "total", 5.0),
            ("20240101", "money", 2.5),
            ("2024030100", "北京", 3.0),
            ("2024030100", "old", 1.0),
            ("note/1", "total", 0.0),
        ],
    )


def _generate_order_lines(
    rng: random.Random, order_id: int
) -> list[tuple[datetime, str]]:
    sent_at = rng.choice(_BUSY_TIMES) + timedelta(minutes=rng.randrange(12) * 5)
    sent_at -= timedelta(milliseconds=rng.choice([0, 0, 1, 2500]))
    start = rng.choice(_OUTLIER_TIMESTAMPS) if order_id % 60 == 0 else sent_at
    failure_rate = 0.8 if (sent_at.day, sent_at.hour) == (10, 2) else 0.15
    common_fields = {
        "provinceCode": rng.choice(_PROVINCE_CODES),
        "chargefee": rng.choice(_FEES),
    }

    def generate_fields() -> dict[str, object]:
        result_code = (
            rng.choice(_FAILURE_CODES) if rng.random() < failure_rate else "0000"
        )
        overrides = rng.choice([{}] * 6 + [{"chargefee": 700}, {"provinceCode": "250"}])
        return common_fields | overrides | {"bussinessRst": result_code}

    events = [
        (sent_at, request(start, order_id, **generate_fields()))
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    for _ in range(rng.choice([0, 1, 1, 2, 3])):
        end = format_timestamp(
            start + timedelta(milliseconds=rng.choice(_DURATIONS_MS))
        )
        payload = notice(
            start,
            order_id,
            receiveNotifyTime=rng.choice([end] * 9 + [""]),
            **generate_fields(),
        )
        events += [
            (sent_at + rng.choice(_DELAYS), payload)
            for _ in range(rng.choice([1, 1, 1, 2]))
        ]
    return events
