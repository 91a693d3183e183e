"""Failure analysis by province: result codes, trends, spikes and outages.

Every window runs over counts per period or per result code, never over raw events, so its
size depends on the number of periods and codes rather than on traffic volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import DAY, HOUR, period_start, slot_number, slot_start
from airtally.functions.ranking import rank_position


def outcome_counts(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Count ``total`` and ``failed`` events per key."""
    return events.groupBy(*keys).agg(
        F.count("*").alias("total"), F.count_if(~F.col("success")).alias("failed")
    )


def failure_code_breakdown(events: DataFrame) -> DataFrame:
    """Break down each province's failures by result code, separately for requests and notices."""
    group_keys = ["stage", "province"]
    counts = (
        events.filter(~F.col("success"))
        .groupBy(F.col("kind").alias("stage"), "province", "result")
        .agg(F.count("*").alias("failed"))
    )
    share = F.col("failed") / F.sum("failed").over(Window.partitionBy(*group_keys))
    return counts.select(
        "*", share.alias("share"), rank_position("failed", "result", group_keys)
    )


def province_success_trend(notices: DataFrame) -> DataFrame:
    """Compute each province's daily, previous-day and rolling 7-day success rates.

    Window frames use calendar days, so a day without notices is a gap rather than being skipped.
    """
    daily_counts = (
        outcome_counts(notices, "province", "day")
        .withColumn("day_number", slot_number(period_start(F.col("day")), DAY))
        .filter(F.isnotnull("day_number"))
    )
    province_window = Window.partitionBy("province").orderBy("day_number")
    week_window = province_window.rangeBetween(-6, 0)
    successes = F.col("total") - F.col("failed")
    rate = 100 * successes / F.col("total")
    return daily_counts.select(
        "province",
        "day",
        "total",
        rate.alias("success_rate"),
        F.max(rate).over(province_window.rangeBetween(-1, -1)).alias("previous_rate"),
        F.sum("total").over(week_window).alias("total_7d"),
        (
            100 * F.sum(successes).over(week_window) / F.sum("total").over(week_window)
        ).alias("success_rate_7d"),
    )


def failure_spike_hours(
    notices: DataFrame, min_failed: int = 3, factor: int = 3, baseline_hours: int = 168
) -> DataFrame:
    """Find hours when a province's failure rate exceeds ``factor`` times its trailing baseline."""
    hourly_counts = outcome_counts(
        notices.filter(F.isnotnull("started_at")), "province", "hour"
    )
    baseline_window = (
        Window.partitionBy("province")
        .orderBy(slot_number(period_start(F.col("hour")), HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly_counts.select(
        "*",
        F.sum("total").over(baseline_window).alias("base_total"),
        F.sum("failed").over(baseline_window).alias("base_failed"),
    )
    # Compare the rates by cross-multiplying, using decimals because bigints could overflow.
    observed = F.col("failed").cast("decimal(18)") * F.col("base_total")
    expected = F.col("base_failed").cast("decimal(18)") * F.col("total")
    return with_baseline.filter(
        (F.col("failed") >= min_failed) & (observed > expected * factor)
    )


def outage_episodes(
    notices: DataFrame, slot: timedelta = timedelta(minutes=10), min_failed: int = 3
) -> DataFrame:
    """Find runs of consecutive time slots in which at least half of a province's top-ups fail."""
    counts = outcome_counts(
        notices.filter(F.isnotnull("started_at")),
        "province",
        slot_number(F.col("started_at"), slot).alias("slot"),
        "result",
    )
    province_window = Window.partitionBy("province").orderBy("slot")
    failures_minus_successes = F.sum(2 * F.col("failed") - F.col("total"))
    is_outage_slot = (
        failures_minus_successes.over(province_window.rangeBetween(0, 0)) >= 0
    )
    # Gaps and islands: slot number minus dense rank is constant across consecutive outage slots.
    outage_slots = (
        counts.withColumn("is_bad", is_outage_slot)
        .filter("is_bad")
        .withColumn("episode", F.col("slot") - F.dense_rank().over(province_window))
    )
    result_totals = outage_slots.groupBy("province", "episode", "result").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("total").alias("total"),
        F.sum("failed").alias("failed"),
    )
    episodes = result_totals.groupBy("province", "episode").agg(
        slot_start(F.min("first_slot"), slot).alias("began"),
        (F.max("last_slot") - F.min("first_slot") + 1).alias("slots"),
        F.sum("total").alias("total"),
        F.sum("failed").alias("failed"),
        F.min_by("result", F.struct(-F.col("failed"), "result")).alias("top_result"),
    )
    return episodes.filter(F.col("failed") >= min_failed).drop("episode")
