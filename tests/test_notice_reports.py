"""Tests that reports built from the typed notice table match those built from the raw logs."""

import pytest

from airtally.cli import main
from airtally.jobs.event_tables import load_notices
from airtally.jobs.notice_reports import NOTICE_REPORTS, read_stored_notices
from airtally.plans.catalog import PLANS
from airtally.plans.replay import log_files, new_warehouse, province_file
from airtally.sources.dataset import Dataset
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    warehouse = new_warehouse(spark)
    with log_files(dataset) as input_path, province_file(dataset) as province_path:
        load_notices(spark, input_path, province_path, warehouse)
    return warehouse


@pytest.mark.parametrize("name", NOTICE_REPORTS)
def test_report_from_table_matches_report_from_logs(spark, odd_dir, loaded, name):
    from_logs = PLANS[name](spark, odd_dir)
    from_table = NOTICE_REPORTS[name](read_stored_notices(loaded)).select(
        *from_logs.columns
    )
    assert_same_rows(to_sorted_rows(from_table), to_sorted_rows(from_logs))


def test_report_covers_only_requested_date_range(spark, loaded, tmp_path):
    date_args = ["--first-day=20240301", "--last-day=20240303"]
    main(
        [
            "report",
            "daily_summary",
            f"--tables={loaded.path}",
            f"--output={tmp_path}/out",
            *date_args,
        ]
    )
    summary = spark.read.parquet(f"{tmp_path}/out")
    assert to_sorted_rows(summary.select("day")) == [("20240301",), ("20240303",)]
