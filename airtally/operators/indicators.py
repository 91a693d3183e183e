"""The five business indicators.

Four of them are sums of the same additive *measures*, so they accept either one row per notice
(:func:`notice_measures`) or rows pre-aggregated by minute and province
(:func:`minute_province_totals`). A job that needs several shuffles the notices only once.
Partial aggregation runs before the shuffle, so a high-volume day or province causes no skew,
and rankings only ever sort one row per province.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import is_valid_minute, extract_period
from airtally.functions.numbers import rounded_percent
from airtally.functions.ranking import is_in_top_n, rank_position

MEASURES = ("total", "success", "paid", "money", "time_ms")

# Label for a rolled-up dimension in a subtotal row.
ALL = "all"


def notice_measures(notices: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return each notice's additive measures, with its ``minute`` and ``passthrough_cols``.

    Only successes contribute money and duration. A zero-fee success does not count as paid.
    """
    success = F.col("success")
    return notices.select(
        *passthrough_cols,
        "minute",
        F.lit(1).cast("bigint").alias("total"),
        success.cast("bigint").alias("success"),
        (success & (F.col("fee") != 0)).cast("bigint").alias("paid"),
        F.when(success, F.col("fee")).otherwise(0.0).alias("money"),
        F.coalesce("duration_ms", F.lit(0)).alias("time_ms"),
    )


def measure_sums() -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in MEASURES]


def sum_measures(measures: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the measures per key."""
    return measures.groupBy(*keys).agg(*measure_sums())


def minute_province_totals(measures: DataFrame) -> DataFrame:
    """Sum the measures at the finest grain, from which every notice indicator can be rebuilt."""
    return sum_measures(measures, "minute", "province")


def hourly_province_totals(measures: DataFrame) -> DataFrame:
    """Sum the measures per hour and province."""
    return sum_measures(measures, extract_period("minute", "hour"), "province")


def daily_summary(measures: DataFrame) -> DataFrame:
    """Sum orders, money, successes and duration by top-up start day."""
    totals = sum_measures(measures, extract_period("minute", "day"))
    return totals.select("day", "total", "money", "success", "time_ms")


def hourly_province_failures(measures: DataFrame) -> DataFrame:
    """Count failed top-ups per hour and province; a group with only successes reports 0."""
    return hourly_province_totals(measures).select("hour", "province", _failed_count())


def province_success(
    measures: DataFrame, within: Sequence[str] = (), n: int | None = None
) -> DataFrame:
    """Rank provinces by order volume and include each one's success rate as a percentage.

    ``within`` lists the columns that partition the ranking; ``n`` keeps the top positions.
    """
    return rank_provinces_by_volume(
        sum_measures(measures, *within, "province"), within
    ).filter(is_in_top_n(n))


def rank_provinces_by_volume(
    totals: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the success rate and volume rank to per-province ``total`` and ``success`` counts."""
    return totals.select(
        *within,
        "province",
        "total",
        "success",
        rounded_percent(F.col("success"), F.col("total"), 1).alias("success_rate"),
        rank_position("total", "province", within),
    )


def minute_paid_totals(measures: DataFrame) -> DataFrame:
    """Sum paid orders and money per minute."""
    return sum_measures(measures, "minute").select("minute", "paid", "money")


def hourly_paid_totals(measures: DataFrame) -> DataFrame:
    """Sum paid orders and money per hour, excluding rows with an invalid minute."""
    valid_measures = measures.filter(is_valid_minute(F.col("minute")))
    return sum_measures(valid_measures, extract_period("minute", "hour")).select(
        "hour", "paid", "money"
    )


def indicator_overview(measures: DataFrame) -> DataFrame:
    """Combine all four notice indicators in one table. Reads ``measures`` once per indicator."""
    indicator_fns = (
        daily_summary,
        hourly_province_failures,
        province_success,
        hourly_paid_totals,
    )
    return stack_indicators(*(indicator_fn(measures) for indicator_fn in indicator_fns))


def stack_indicators(
    summary: DataFrame,
    failures: DataFrame,
    provinces: DataFrame,
    paid_totals: DataFrame,
) -> DataFrame:
    """Union the four indicators, labelled by their grouping keys. Missing measures are null."""
    indicators = {
        "day": summary,
        "hour_province": failures,
        "province": provinces,
        "hour": paid_totals,
    }
    labelled = (
        df.withColumn("indicator", F.lit(name)) for name, df in indicators.items()
    )
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
    return unioned.select(
        "indicator",
        F.coalesce("day", "hour", F.lit(ALL)).alias("period"),
        F.coalesce("province", F.lit(ALL)).alias("province"),
        *("total", "success", "failed", "paid", "money", "time_ms"),
    )


def daily_request_counts(requests: DataFrame) -> DataFrame:
    """Count total and failed requests per day and province."""
    return requests.groupBy("day", "province").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("success")).alias("failed")
    )


def daily_failure_ranking(counts: DataFrame, n: int | None = None) -> DataFrame:
    """Rank each day's provinces in :func:`daily_request_counts` by their failed requests."""
    ranking = counts.select(
        "day",
        "province",
        "requests",
        "failed",
        rounded_percent(F.col("failed"), F.col("requests"), 2).alias("fail_rate"),
        rank_position("failed", "province", ["day"]),
    )
    return ranking.filter(is_in_top_n(n))


def indicator_subtotals(measures: DataFrame) -> DataFrame:
    """Build a drill-down table by hour, day, month and all time, per province and nationwide.

    The eight grouping sets are expanded from hourly totals rather than from notices.
    """
    grains = ("hour", "day", "month")
    hourly_totals = hourly_province_totals(measures).select(
        "*", extract_period("hour", "day"), extract_period("hour", "month")
    )
    time_groupings = [[grain] for grain in grains] + [[]]
    grouping_sets = time_groupings + [
        [*columns, "province"] for columns in time_groupings
    ]
    # Over long periods, durations inflated by years of clock skew could overflow a bigint sum.
    totals = (
        hourly_totals.withColumn("time_ms", F.col("time_ms").cast("double"))
        .groupingSets(grouping_sets, *grains, "province")
        .agg(*measure_sums())
    )
    grain = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in grains), F.lit(ALL)
    )
    return totals.select(
        grain.alias("grain"),
        F.coalesce(*grains, F.lit(ALL)).alias("period"),
        F.coalesce("province", F.lit(ALL)).alias("province"),
        "total",
        _failed_count(),
        "paid",
        "money",
        F.try_divide("time_ms", "success").alias("mean_ms"),
    )


def _failed_count() -> Column:
    return (F.col("total") - F.col("success")).alias("failed")
