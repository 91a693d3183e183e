"""Streaming failure reports: daily province rankings and sliding-window alerts."""

from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.events import parse_notices, parse_requests
from airtally.operators.failures import outcome_counts
from airtally.operators.indicators import daily_failure_ranking, daily_request_counts
from airtally.operators.provinces import with_province
from airtally.sinks.keyed_table import (
    KeyedTable,
    sum_by_key,
    partition_by_period,
    upsert_by_key,
)
from airtally.sources.topics import MessageSource
from airtally.streaming.job import MicroBatchJob, StatefulJob, StreamSettings


class FailureRankingJob(MicroBatchJob):
    """Maintains the daily failure report. A late request still updates the day it belongs to."""

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        provinces: DataFrame,
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self._provinces = provinces
        self._ranking = KeyedTable(
            self.output / "failure_ranking",
            "day string, province string, requests bigint, failed bigint, fail_rate double, "
            "position int",
            self._add_and_rank,
            partition_by_period("day", "month"),
        )

    def source(self) -> DataFrame:
        requests = parse_requests(self._topic.stream(self.spark), "payload")
        return with_province(requests, self._provinces).select(
            "day", "province", "success"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._ranking.upsert(daily_request_counts(batch), batch_id)

    def read(self) -> DataFrame:
        """Return the ranking for every day, with the same columns as the batch report."""
        return self._ranking.read().drop("requests")

    @staticmethod
    def _add_and_rank(existing: DataFrame, counts: DataFrame) -> DataFrame:
        return daily_failure_ranking(sum_by_key("day", "province")(existing, counts))


class FailureAlertsJob(StatefulJob):
    """Alerts on each province and sliding window in which at least half of the top-ups fail.

    Window counts are kept in Spark's state store. There is no watermark, because arbitrarily late
    notices must be counted; state grows by one row per province and slide, regardless of traffic.
    An updated window upserts its alert, or deletes it if the threshold is no longer met.
    """

    # Every batch commits every state partition, and this state is small enough to need only a few.
    conf: ClassVar[Mapping[str, str]] = {"spark.sql.shuffle.partitions": "8"}

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        provinces: DataFrame,
        *,
        length: str = "15 minutes",
        slide: str = "5 minutes",
        min_total: int = 5,
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self._provinces = provinces
        self._window = F.window("started_at", length, slide)
        self._alerting = (F.col("total") >= min_total) & (
            2 * F.col("failed") >= F.col("total")
        )
        self._alerts = KeyedTable(
            self.output / "alerts",
            "province string, window_start timestamp_ntz, total bigint, failed bigint",
            self._raise_and_withdraw,
            F.year("window_start") * 100 + F.month("window_start"),
        )

    def source(self) -> DataFrame:
        notices = parse_notices(self._topic.stream(self.spark), "payload")
        counts = outcome_counts(
            with_province(notices, self._provinces), "province", self._window
        )
        return counts.withColumn("window_start", F.col("window.start")).drop("window")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read()

    def _raise_and_withdraw(
        self, alerts: DataFrame, window_counts: DataFrame
    ) -> DataFrame:
        return upsert_by_key("province", "window_start")(alerts, window_counts).filter(
            self._alerting
        )
