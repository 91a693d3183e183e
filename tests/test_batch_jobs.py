"""End-to-end tests for the batch jobs that load text files into tables."""

from collections import Counter
from datetime import datetime

import pytest

from airtally.folders import Folder
from airtally.jobs import tables
from airtally.jobs.days import ALL_DAYS, DayRange
from airtally.jobs.event_tables import load_notices, load_requests
from airtally.jobs.failure_report import run_failure_report, write_failure_report
from airtally.jobs.log_replay import replay_log, resend_missing_lines
from airtally.jobs.rebuilds import (
    rebuild_counters,
    write_minute_totals,
    write_snapshot_history,
)
from airtally.operators.events import parse_notices
from airtally.operators.provinces import with_province
from airtally.sinks.counter_store import CounterStore
from airtally.sinks.loads import list_superseded_loads
from airtally.sources.dataset import Dataset
from airtally.sources.topics import FolderTopic
from tests.odd_data import MALFORMED_LINES
from tests.support import (
    create_embedded_database,
    create_lines_df,
    notice,
    request,
    to_sorted_rows,
    write_lines,
)

NEXT_DAY = datetime(2024, 3, 2, 8)
REQUESTS = [
    request(),
    request(ok=False),
    request(NEXT_DAY, ok=False, provinceCode="250"),
    "cut {",
]
FIRST_REPORT = ("20240301", "北京", 1, 50.0, 1)
SECOND_REPORT = ("20240302", "江苏", 1, 100.0, 1)


def test_failure_report_is_idempotent_and_preserves_other_days(
    spark, tmp_path, province_file, warehouse
):
    log_path = write_lines(tmp_path / "log.json", REQUESTS)
    for day in ("20240301", "20240302", "20240301", "20240303"):
        run_failure_report(spark, log_path, day, province_file, warehouse)
    assert to_sorted_rows(warehouse.read(tables.FAILURE_REPORT)) == [
        FIRST_REPORT,
        SECOND_REPORT,
    ]
    (rejected,) = warehouse.read(tables.FILE_QUARANTINE).collect()
    assert (rejected.line, rejected.reason) == ("cut {", "bad_json")
    assert rejected.source_file.endswith("log.json")


@pytest.mark.parametrize(
    "path, day", [("", "20240301"), ("logs", None), ("logs", "2024-03-01")]
)
def test_failure_report_rejects_invalid_path_or_day(
    spark, province_file, warehouse, path, day
):
    with pytest.raises(ValueError):
        run_failure_report(spark, path, day, province_file, warehouse)


def test_failure_report_writes_to_database(spark, tmp_path, province_file, warehouse):
    log_path = write_lines(tmp_path / "log.json", REQUESTS)
    database = create_embedded_database(spark)
    for _ in range(2):
        run_failure_report(
            spark, log_path, "20240301", province_file, warehouse, reports=database
        )
    assert to_sorted_rows(database.read(tables.FAILURE_REPORT)) == [FIRST_REPORT]


def test_failure_report_prunes_request_table_partitions(
    spark, tmp_path, province_file, warehouse
):
    load_requests(
        spark, write_lines(tmp_path / "log.json", REQUESTS), province_file, warehouse
    )
    # Corrupt the other day's partition so that the test fails if it is scanned.
    (other_day_file,) = tmp_path.glob("warehouse/requests/*/day=20240301/*.parquet")
    other_day_file.write_bytes(b"unreadable")
    write_failure_report(
        warehouse.read(tables.REQUESTS).filter("day = '20240302'"), warehouse
    )
    assert to_sorted_rows(warehouse.read(tables.FAILURE_REPORT)) == [SECOND_REPORT]


parametrize_loaders = pytest.mark.parametrize(
    "load, table, event",
    [(load_notices, tables.NOTICES, notice), (load_requests, tables.REQUESTS, request)],
)


@parametrize_loaders
def test_reloading_corrected_file_replaces_previous_load(
    spark, tmp_path, province_file, warehouse, load, table, event
):
    def load_and_summarize(*lines):
        load(spark, write_lines(tmp_path / "log.json", lines), province_file, warehouse)
        days = [day for (day,) in to_sorted_rows(warehouse.read(table).select("day"))]
        return days, warehouse.read(tables.FILE_QUARANTINE).count()

    future_event = event(NEXT_DAY.replace(year=2031))
    assert load_and_summarize(event(), future_event, "cut {") == (
        ["20240301", "20310302"],
        1,
    )
    assert load_and_summarize(event(), event(NEXT_DAY)) == (["20240301", "20240302"], 0)
    assert load_and_summarize() == ([], 0)
    assert [
        run.name[-2:] for run in list_superseded_loads(warehouse.folder(table))
    ] == ["-0", "-1"]


@parametrize_loaders
def test_rejects_file_already_loaded_via_another_path(
    spark, tmp_path, province_file, warehouse, load, table, event
):
    log_path = write_lines(tmp_path / "logs" / "log.json", [event()])
    load(spark, str(tmp_path / "logs"), province_file, warehouse)
    with pytest.raises(ValueError, match="log.json is already loaded"):
        load(spark, log_path, province_file, warehouse)
    assert warehouse.read(table).count() == 1


@parametrize_loaders
def test_load_partitions_late_events_by_event_day_and_is_idempotent(
    spark, tmp_path, province_file, warehouse, load, table, event
):
    first_path = write_lines(tmp_path / "first.json", [event(), event(), "cut {"])
    second_path = write_lines(
        tmp_path / "second.json", [event(NEXT_DAY), event(order="late")]
    )
    for path in (first_path, second_path, f"file://{first_path}", second_path):
        load(spark, path, province_file, warehouse)
    daily_counts_df = warehouse.read(table).groupBy("day").count()
    assert to_sorted_rows(daily_counts_df) == [("20240301", 3), ("20240302", 1)]
    assert warehouse.read(tables.FILE_QUARANTINE).count() == 1


def test_replay_publishes_all_lines_unchanged_at_new_offsets(spark, tmp_path):
    lines = [*MALFORMED_LINES, notice(), notice(), "x" * 100_000, "a b\x00c"]
    log_path = write_lines(tmp_path / "log.json", lines)
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        replay_log(spark, log_path, topic)
    messages = topic.read(spark).collect()
    assert Counter(message.payload for message in messages) == Counter(lines * 2)
    assert {message.msg_key for message in messages} == {None}
    partition_offsets = {
        (message.partition_id, message.msg_offset) for message in messages
    }
    assert len(partition_offsets) == len(messages)


def test_offsets_keep_increasing_after_empty_publish(spark, feed):
    feed.send("first")
    for lines in ([], ["second"], [], ["third"]):
        feed.topic.publish(create_lines_df(spark, lines))
    messages = to_sorted_rows(feed.topic.read(spark).select("msg_offset", "payload"))
    assert messages == [(0, "first"), (1, "second"), (2, "third")]


def test_resend_publishes_missing_lines_and_is_idempotent(spark, feed, tmp_path):
    log_path = write_lines(
        tmp_path / "log.json", ["whole", "", *["looping"] * 20_003, "doubled"]
    )
    feed.send("whole", "looping", "looping", "doubled", "doubled", "ping", None)
    for _ in range(2):
        resend_missing_lines(spark, log_path, feed.topic)
    payload_counts = dict(feed.topic.read(spark).groupBy("payload").count().collect())
    assert payload_counts == {
        "whole": 1,
        "": 1,
        "looping": 20_003,
        "doubled": 2,
        "ping": 1,
        None: 1,
    }


def test_counter_rebuild_is_idempotent(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    store = CounterStore(Folder(spark, str(tmp_path)))
    store.open_with(dataset.table("opening_counters"))
    rebuild_counters(dataset.province_notices(), store, ALL_DAYS)
    rebuilt_rows = to_sorted_rows(store.read())
    store.open_with(dataset.table("opening_counters"))
    rerun_df = rebuild_counters(dataset.province_notices(), store, ALL_DAYS)
    assert to_sorted_rows(store.read()) == rebuilt_rows
    assert rerun_df.filter("action = 'inserted' OR amount <> previous").isEmpty()


def test_rebuild_does_not_overwrite_earlier_day_with_late_event(
    spark, provinces, warehouse, tmp_path
):
    store = CounterStore(Folder(spark, str(tmp_path / "counters")))
    for day, lines in (
        ("20240301", [notice()] * 3),
        ("20240302", [notice(NEXT_DAY), notice()]),
    ):
        notices_df = with_province(
            parse_notices(create_lines_df(spark, lines)), provinces
        )
        days = DayRange(day, day)
        write_minute_totals(notices_df, warehouse, days)
        write_snapshot_history(
            notices_df.withColumn("sent_at", notices_df.started_at), warehouse, days
        )
        rebuild_counters(notices_df, store, days)
    for table, day in (
        (tables.MINUTE_TOTALS, "day"),
        (tables.SNAPSHOT_HISTORY, "slot_day"),
    ):
        assert [
            total
            for _, total in to_sorted_rows(warehouse.read(table).select(day, "total"))
        ] == [3, 1]
    totals_df = store.read().filter("counter_field = 'total'").drop("counter_field")
    assert to_sorted_rows(totals_df) == [("20240301", 3), ("20240302", 1)]
