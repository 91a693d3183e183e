"""Duration and concurrency metrics for successful top-ups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import HOUR, period_label, slot_number
from airtally.functions.ranking import is_in_top_n, rank_position
from airtally.operators.distributions import exact_percentiles

SLA_PERCENTILES = (50, 95, 99)


def duration_percentiles(notices: DataFrame) -> DataFrame:
    """Compute the exact mean, percentile and maximum durations per day and province."""
    keys = ["day", "province"]
    percents = [*SLA_PERCENTILES, 100]
    percentiles = exact_percentiles(
        notices.filter("success"), keys, "duration_ms", percents
    )
    return percentiles.select(
        *keys,
        F.col("group_size").alias("success"),
        F.col("mean").alias("mean_ms"),
        *(F.col(f"p{percent}").alias(f"p{percent}_ms") for percent in SLA_PERCENTILES),
        F.col("p100").alias("max_ms"),
    )


def slowest_topups(notices: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` slowest orders per province, ranked by each order's maximum duration.

    For ``n`` up to 1,000, Spark keeps only each task's top ``n`` before shuffling by province.
    """
    orders = (
        notices.filter("success")
        .groupBy("province", "request_id")
        .agg(F.max("duration_ms").alias("duration_ms"))
    )
    rank = rank_position("duration_ms", "request_id", ["province"])
    return orders.select("province", rank, "request_id", "duration_ms").filter(
        is_in_top_n(n)
    )


def peak_topups_in_flight(notices: DataFrame) -> DataFrame:
    """Return the start count and peak concurrency at any start, for each hour with a start.

    An order is in flight from its start up to, but excluding, its earliest successful end.
    Concurrency is a running sum over all starts and ends. It is computed within each hour, over at
    most one row per millisecond, then offset by a running sum of the earlier hours' net changes.
    """
    hour_window = Window.partitionBy("slot").orderBy("at")
    cumulative_deltas = (
        _concurrency_deltas(notices)
        .withColumn("slot", slot_number(F.col("at"), HOUR))
        .withColumn("rise", F.sum("change").over(hour_window))
    )
    peak_sort_key = F.struct((-F.col("rise")).alias("order"), "at", "rise")
    hourly_stats = cumulative_deltas.groupBy("slot").agg(
        F.sum("starts").alias("started"),
        F.sum("change").alias("change"),
        F.min(F.when(F.col("starts") > 0, peak_sort_key)).alias("top"),
    )
    initial_concurrency = F.sum("change").over(Window.orderBy("slot")) - F.col("change")
    peaks = hourly_stats.select(
        period_label(F.col("top.at"), "hour"),
        "started",
        (initial_concurrency + F.col("top.rise")).alias("peak"),
        F.col("top.at").alias("peak_at"),
    )
    return peaks.filter(F.col("started") > 0)


def _concurrency_deltas(notices: DataFrame) -> DataFrame:
    """Return the number of starts and the net change in concurrency per timestamp ``at``."""
    topups = (
        notices.filter("success")
        .groupBy("request_id")
        .agg(
            F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at")
        )
        .filter(F.col("ended_at") > F.col("started_at"))
    )
    deltas = F.stack(F.lit(2), "started_at", F.lit(1), "ended_at", F.lit(-1))
    return (
        topups.select(deltas.alias("at", "change"))
        .groupBy("at")
        .agg(
            F.count_if(F.col("change") > 0).alias("starts"),
            F.sum("change").alias("change"),
        )
    )
