"""Tests for the five indicators, using a synthetic log small enough to verify by hand."""

from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from airtally.functions.numbers import rounded_percent
from airtally.operators import indicators
from airtally.operators.counters import counters
from airtally.operators.events import parse_notices, parse_requests
from airtally.operators.provinces import with_province
from airtally.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    create_lines_df,
    notice,
    request,
    to_sorted_rows,
)

LOG = [
    notice(datetime(2024, 4, 12, 0, 30), ms=16_624, provinceCode="250"),
    notice(
        datetime(2024, 4, 12, 1, 15), chargefee=5000, serviceName="rechargenotifyreq"
    ),
    notice(
        datetime(2024, 4, 12, 1, 16), ok=False, chargefee="3000", provinceCode="250"
    ),
    notice(
        datetime(2024, 4, 12, 23, 16), ms=2_640_002, chargefee="0", provinceCode="999"
    ),
    request(datetime(2024, 4, 12, 1, 1)),
    request(datetime(2024, 4, 12, 1, 2), ok=False),
    request(datetime(2024, 4, 12, 1, 3), ok=False, provinceCode="250"),
    request(datetime(2024, 4, 13, 1, 3), provinceCode="250"),
    request(serviceName="payNotifyReq"),
    notice(chargefee=None),
    "not json",
]


@pytest.fixture(scope="module")
def measures(spark, provinces):
    notices = with_province(parse_notices(create_lines_df(spark, LOG)), provinces)
    return indicators.notice_measures(notices, "province")


def test_daily_summary(measures):
    assert to_sorted_rows(indicators.daily_summary(measures)) == [
        ("20240412", 4, 6000.0, 3, 2_658_126)
    ]


def test_hourly_failures_keep_groups_without_failures(measures):
    assert to_sorted_rows(indicators.hourly_province_failures(measures)) == [
        ("2024041200", "江苏", 0),
        ("2024041201", "北京", 0),
        ("2024041201", "江苏", 1),
        ("2024041223", "未知", 0),
    ]


def test_provinces_rank_by_volume_then_by_name(measures):
    ranking = [
        ("江苏", 2, 1, 50.0, 1),
        ("北京", 1, 1, 100.0, 2),
        ("未知", 1, 1, 100.0, 3),
    ]
    assert to_sorted_rows(indicators.province_success(measures)) == sorted(ranking)
    assert to_sorted_rows(indicators.province_success(measures, n=2)) == sorted(
        ranking[:2]
    )
    with pytest.raises(ValueError, match="positive"):
        indicators.province_success(measures, n=0)


def test_hourly_paid_totals_include_midnight_and_exclude_free_topups(measures):
    assert to_sorted_rows(indicators.hourly_paid_totals(measures)) == [
        ("2024041200", 1, 1000.0),
        ("2024041201", 1, 5000.0),
        ("2024041223", 0, 0.0),
    ]


def test_invalid_time_of_day_counts_in_daily_but_not_hourly_totals(spark):
    lines = [
        notice(ok=False, requestId=minute)
        for minute in ("202403012400", "202403011260")
    ]
    measures = indicators.notice_measures(parse_notices(create_lines_df(spark, lines)))
    assert to_sorted_rows(indicators.daily_summary(measures)) == [
        ("20240301", 2, 0.0, 0, 0)
    ]
    assert to_sorted_rows(indicators.hourly_paid_totals(measures)) == []


def test_daily_failure_ranking(spark, provinces):
    requests = with_province(parse_requests(create_lines_df(spark, LOG)), provinces)
    assert to_sorted_rows(
        indicators.daily_failure_ranking(indicators.daily_request_counts(requests))
    ) == [
        ("20240412", "北京", 2, 1, 50.0, 1),
        ("20240412", "江苏", 1, 1, 100.0, 2),
        ("20240413", "江苏", 1, 0, 0.0, 1),
    ]


def test_counters_contain_daily_summary_and_hourly_failures(measures):
    assert to_sorted_rows(counters(indicators.hourly_province_totals(measures))) == [
        ("20240412", "money", 6000.0),
        ("20240412", "success", 3.0),
        ("20240412", "time", 2_658_126.0),
        ("20240412", "total", 4.0),
        *to_sorted_rows(indicators.hourly_province_failures(measures)),
    ]


@pytest.mark.parametrize(
    "indicator",
    [
        indicators.daily_summary,
        indicators.hourly_province_failures,
        indicators.province_success,
        indicators.hourly_paid_totals,
    ],
)
def test_indicator_can_be_rebuilt_from_minute_totals(spark, odd_dir, indicator):
    measures = indicators.notice_measures(
        Dataset(spark, odd_dir).province_notices(), "province"
    )
    rebuilt = indicator(indicators.minute_province_totals(measures))
    assert_same_rows(to_sorted_rows(rebuilt), to_sorted_rows(indicator(measures)))


@pytest.mark.parametrize("decimals", [1, 2])
def test_percentages_round_the_exact_quotient_half_up(spark, decimals):
    denominators = spark.range(1, 161).union(spark.range(4000, 4001))
    pairs = denominators.withColumn("part", F.explode(F.sequence(F.lit(0), "id")))
    rates = pairs.withColumn(
        "rate", rounded_percent(F.col("part"), F.col("id"), decimals)
    )
    for denominator, numerator, rate in rates.collect():
        scaled_percent = int(
            Fraction(numerator, denominator) * 10 ** (decimals + 2) + Fraction(1, 2)
        )
        assert rate == scaled_percent / 10**decimals
