"""A seasonal forecast of each province's hourly order volume."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.functions.clock import (
    HOUR,
    timestamp_ntz_literal,
    period_label,
    steps_between,
)

# Hourly volume is capped at this multiple of its median, plus a margin for small counts.
_OUTLIER_FACTOR = 2
_OUTLIER_MARGIN = 5

# Prior strength: a province's own hourly mean gets 50% weight at this many expected notices.
_PRIOR_NOTICES = 10


def hourly_volume_forecast(
    notices: DataFrame,
    history_start: datetime,
    history_days: int = 14,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast hourly volume after the history period, alongside the ``actual`` notice counts.

    The forecast is the province's baseline volume for that hour of the day, times a national
    weekday or weekend factor. Low-volume provinces are shrunk towards the national daily profile.
    Outliers are capped and the factors use medians, so promotions and resend loops are not
    projected forward. Everything after the initial count runs on one row per province and hour.
    """
    history_hours = 24 * history_days
    grid = _hourly_grid(
        notices, history_start, history_hours, history_hours + 24 * horizon_days
    )
    in_history = F.col("offset") < history_hours
    median_volume = F.median(F.when(in_history, F.col("actual"))).over(
        _window_by("province", "hour_of_day")
    )
    capped_volume = F.least("actual", _OUTLIER_FACTOR * median_volume + _OUTLIER_MARGIN)
    features = grid.withColumn("seen", F.when(in_history, capped_volume)).withColumns(
        {
            "national_hour": F.avg("seen").over(_window_by("hour_of_day")),
            "national_day": F.sum("seen").over(_window_by("date")),
        }
    )
    return (
        features.withColumn(
            "forecast", _baseline_volume(history_days) * _day_type_factor()
        )
        .filter(~in_history)
        .select("province", period_label(F.col("began"), "hour"), "forecast", "actual")
    )


def _hourly_grid(
    notices: DataFrame, start: datetime, history_hours: int, total_hours: int
) -> DataFrame:
    """Return zero-filled hourly counts from ``start`` for each province in the history period."""
    offset = steps_between(timestamp_ntz_literal(start), F.col("started_at"), HOUR)
    series = (
        notices.filter(
            (F.col("started_at") >= timestamp_ntz_literal(start))
            & (offset < total_hours)
        )
        .groupBy("province", offset.alias("offset"))
        .count()
        .groupBy("province")
        .agg(
            F.min("offset").alias("first_offset"),
            F.map_from_entries(F.collect_list(F.struct("offset", "count"))).alias(
                "counts"
            ),
        )
        .filter(F.col("first_offset") < history_hours)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.lit(total_hours - 1).cast("bigint"))),
        )
    )
    hour_start = timestamp_ntz_literal(start) + F.lit(HOUR) * F.col("offset")
    return series.select(
        "province",
        "offset",
        hour_start.alias("began"),
        F.to_date(hour_start).alias("date"),
        (F.col("offset") % 24).alias("hour_of_day"),
        (F.weekday(hour_start) >= 5).alias("weekend"),
        F.zeroifnull(F.try_element_at("counts", "offset")).alias("actual"),
    )


def _baseline_volume(history_days: int) -> Column:
    """Return the province's hour-of-day mean, shrunk towards its share of the national profile."""
    province_mean = F.avg("seen").over(_window_by("province", "hour_of_day"))
    national_profile = F.col("national_hour") / F.avg("national_hour").over(
        _window_by("province")
    )
    prior = F.avg("seen").over(_window_by("province")) * national_profile
    weight = prior * history_days / (prior * history_days + _PRIOR_NOTICES)
    return weight * province_mean + (1 - weight) * prior


def _day_type_factor() -> Column:
    """Return the median national weekday or weekend volume relative to the daily mean.

    Partitioning by province is safe because every province has rows for every day.
    """
    median_volume = F.median("national_day").over(_window_by("province", "weekend"))
    return median_volume / F.avg("national_day").over(_window_by("province"))


def _window_by(*columns: str) -> WindowSpec:
    return Window.partitionBy(*columns)
