"""Scalability tests for large and skewed data: physical plans and hot-key distribution."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from airtally.operators.answers import find_unanswered_requests
from airtally.operators.delivery import find_missing_lines
from airtally.plans import estimates, failures, indicators, orders, quality, transport
from airtally.session import configured
from tests.support import at, to_sorted_rows

# Number of shuffles in each single-pass report.
EXPECTED_SHUFFLE_COUNTS = {
    indicators.daily_summary: 1,
    indicators.hourly_province_failures: 1,
    indicators.minute_paid_totals: 1,
    indicators.indicator_subtotals: 2,
    orders.order_lifecycle: 1,
    orders.daily_order_funnel: 2,
    orders.fee_mismatches: 1,
    orders.repeated_notice_overcount: 2,
    orders.slowest_topups: 2,
    orders.peak_topups_in_flight: 4,
    failures.failure_code_breakdown: 2,
    failures.province_success_trend: 2,
    failures.failure_spike_hours: 2,
    failures.outage_episodes: 2,
    quality.log_file_audit: 2,
    quality.log_field_profile: 3,
    quality.unknown_province_codes: 1,
    quality.gateway_clock_errors: 1,
    transport.arrival_delay_profile: 2,
    estimates.approx_duration_percentiles: 2,
    estimates.approx_distinct_orders: 2,
    estimates.approx_most_repeated_orders: 2,
}

# Disable automatic broadcast joins and AQE so Spark plans small inputs like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

RESPONSE_TIMEOUT = timedelta(minutes=30)
REQUEST_SCHEMA = (
    "partition_id bigint, msg_offset bigint, request_id string, sent_at timestamp_ntz"
)
RESPONSE_SCHEMA = "request_id string, sent_at timestamp_ntz"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "report", EXPECTED_SHUFFLE_COUNTS, ids=lambda report: report.__name__
)
def test_lines_are_parsed_once_and_partially_aggregated_before_shuffle(
    spark, odd_dir, plan_of, report
):
    plan = plan_of(report(spark, odd_dir))
    *later_stages, first_stage = re.split(r"\bExchange ", plan)
    assert len(later_stages) == EXPECTED_SHUFFLE_COUNTS[report]
    assert plan.count("from_json(") == 1
    assert "partial_" in first_stage
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_indicator_scan_prunes_unused_columns(spark, odd_dir, plan_of):
    assert "ReadSchema: struct<line:string>" in plan_of(
        indicators.daily_summary(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "report", [orders.duration_percentiles, indicators.paid_amount_mix]
)
def test_exact_ranks_reuse_exchange_instead_of_rescanning(
    spark, odd_dir, plan_of, report
):
    plan = plan_of(report(spark, odd_dir))
    assert plan.count("from_json(") == 1 and "ReusedExchange" in plan


def test_duplicate_missing_lines_are_spread_across_partitions(spark):
    log_lines = spark.range(600_000).select(F.lit("looping").alias("line"))
    missing_lines = find_missing_lines(log_lines, log_lines.limit(1).toDF("payload"))
    assert missing_lines.count() == 599_999
    assert largest_partition_fraction(missing_lines) < 1 / 4


def test_hot_key_requests_are_spread_across_partitions(spark):
    requests = spark.createDataFrame(
        [(0, n, "loop", at(0)) for n in range(5000)], REQUEST_SCHEMA
    )
    responses = spark.createDataFrame([("loop", at(31))] * 5000, RESPONSE_SCHEMA)
    overdue = find_unanswered_requests(requests, responses, RESPONSE_TIMEOUT)
    assert overdue.count() == 5000
    assert largest_partition_fraction(overdue) < 1 / 4


def test_unanswered_requests_match_brute_force_result(spark):
    rng = random.Random(3)

    def generate_messages(count, hot_key_weight):
        request_ids = [*["loop"] * hot_key_weight, *map(str, range(300))]
        return [
            (rng.choice(request_ids), at(rng.randrange(-1500, 1500, 5)))
            for _ in range(count)
        ]

    requests = [
        (0, offset, *message)
        for offset, message in enumerate(generate_messages(3000, hot_key_weight=150))
    ]
    notices = generate_messages(6000, hot_key_weight=2)
    expected = [
        request
        for request in requests
        if not any(
            request[2] == request_id and abs(request[3] - sent_at) <= RESPONSE_TIMEOUT
            for request_id, sent_at in notices
        )
    ]
    responses = spark.createDataFrame(notices, RESPONSE_SCHEMA)
    overdue = find_unanswered_requests(
        spark.createDataFrame(requests, REQUEST_SCHEMA), responses, RESPONSE_TIMEOUT
    )
    assert to_sorted_rows(overdue) == expected
