"""Tests for compacting old success rate snapshots into hourly aggregates."""

import shutil
from datetime import date, datetime

import pytest

from airtally.folders import Folder
from airtally.jobs.days import ALL_DAYS
from airtally.jobs.success_history import SuccessHistory
from airtally.operators.events import parse_notices
from airtally.operators.provinces import with_province
from airtally.sinks.keyed_table import list_superseded_folders
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    fail_each_write_once,
    notice,
    to_sorted_rows,
)

CUTOFF = date(2024, 3, 2)
MIDNIGHT = datetime(2024, 3, 2)
COMPACTED_ROWS = [
    (datetime(2024, 3, 1, 23), "北京", 3600, 2, 16, 1, 6.3),
    (MIDNIGHT, "北京", 5, 1, 1, 1, 100.0),
]


@pytest.fixture
def history(spark, feed, provinces, tmp_path):
    feed.send(*[notice(ok=False)] * 15, sent_at=datetime(2024, 3, 1, 23, 0, 4))
    feed.send(notice(), sent_at=datetime(2024, 3, 1, 23, 59, 59, 999_999))
    feed.send(notice(), sent_at=MIDNIGHT)
    notices_df = with_province(
        parse_notices(feed.topic.read(spark), "payload"), provinces
    )
    history = SuccessHistory(Folder(spark, str(tmp_path / "output")))
    history.record(notices_df, ALL_DAYS)
    shutil.rmtree(tmp_path / "topic")
    return history


def test_compaction_is_idempotent_and_preserves_recent_files(history):
    recent_files = {
        path for path in history.read().inputFiles() if "slice=20240302" in path
    }
    history.compact(CUTOFF)
    files_after_compaction = set(history.read().inputFiles())
    assert to_sorted_rows(history.read()) == COMPACTED_ROWS
    assert recent_files and recent_files < files_after_compaction
    history.compact(CUTOFF)
    assert set(history.read().inputFiles()) == files_after_compaction
    history.compact(date(2024, 3, 3))
    assert to_sorted_rows(history.read()) == [
        COMPACTED_ROWS[0],
        (MIDNIGHT, "北京", 3600, 1, 1, 1, 100.0),
    ]


def test_failed_compaction_leaves_table_unchanged(history, monkeypatch):
    original_rows = to_sorted_rows(history.read())
    fail_each_write_once(monkeypatch)
    with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        history.compact(CUTOFF)
    assert to_sorted_rows(history.read()) == original_rows
    history.compact(CUTOFF)
    assert to_sorted_rows(history.read()) == COMPACTED_ROWS


def test_superseded_snapshots_are_listed_for_cleanup(history):
    assert list_superseded_folders(history.table.folder) == []
    history.compact(CUTOFF)
    (superseded_folder,) = list_superseded_folders(history.table.folder)
    assert superseded_folder.path.endswith("version=0/slice=20240301")
    shutil.rmtree(superseded_folder.path)
    assert to_sorted_rows(history.read()) == COMPACTED_ROWS
