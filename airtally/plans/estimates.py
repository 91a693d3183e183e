"""Plans for sketches and models. They have no SQL equivalent, so the tests check their accuracy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.models import (
    duration_mixture,
    failure_risk,
    load_clusters,
    volume_forecast,
)
from airtally.operators import estimates
from airtally.sources.dataset import Dataset


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nationwide duration percentiles per day and overall."""
    return estimates.approx_duration_percentiles(Dataset(spark, data_dir).notices())


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts from the notices per day and province, with subtotals."""
    return estimates.approx_distinct_orders(Dataset(spark, data_dir).province_notices())


def approx_most_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders stuck in a retry loop without computing an exact count for every order."""
    return estimates.approx_most_repeated_orders(Dataset(spark, data_dir).notices())


def failure_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Predict the failure rate by province, hour and amount, alongside the holdout outcomes."""
    return failure_risk.predict_failure_risk(
        Dataset(spark, data_dir).province_notices(), train_before
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, history_start: datetime = datetime(2024, 2, 26)
) -> DataFrame:
    """Forecast one week of hourly volume per province from the preceding two weeks."""
    notices = Dataset(spark, data_dir).province_notices()
    return volume_forecast.hourly_volume_forecast(notices, history_start)


def province_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provinces into three clusters by intraday load profile."""
    return load_clusters.province_load_clusters(
        Dataset(spark, data_dir).province_notices()
    )


def duration_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share and typical duration of immediate and queued top-ups."""
    return duration_mixture.fit_duration_mixture(Dataset(spark, data_dir).notices())
