"""Inactivity alerts for provinces that stop sending notices, which failure rates cannot detect."""

from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import HOUR
from airtally.operators.events import flag_notices
from airtally.operators.provinces import with_province
from airtally.operators.silences import (
    activity_spans,
    merge_spans,
    find_inactivity_gaps,
)
from airtally.sinks.keyed_table import KeyedTable, superseding
from airtally.sources.topics import MessageSource
from airtally.streaming.job import MicroBatchJob, StreamSettings


class InactivityAlertsJob(MicroBatchJob):
    """Maintains an alert for each gap longer than ``limit`` in a province's notices.

    The current event time is the latest ``sent_at`` of any message. An alert is open while its
    ``resumed_at`` is null. A late notice shortens, splits or retracts the alert it falls within, so
    the table is independent of message order and batch boundaries. The job's state is one row per
    alert and per province.
    """

    interval: ClassVar[str] = "1 minute"

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        provinces: DataFrame,
        limit: timedelta = HOUR,
    ) -> None:
        if limit <= timedelta(0):
            raise ValueError("the limit of a silence must be positive")
        super().__init__(spark, settings)
        self._topic = topic
        self._provinces = provinces
        self._limit = limit
        self.spans = KeyedTable(
            self.output / "activity_spans",
            "province string, first_at timestamp_ntz, last_at timestamp_ntz",
            lambda existing, updates: merge_spans(existing.unionByName(updates), limit),
        )
        self.alerts = KeyedTable(
            self.output / "silence_alerts",
            "province string, last_seen timestamp_ntz, resumed_at timestamp_ntz",
            superseding,
        )

    def source(self) -> DataFrame:
        """Stream all messages to advance event time, setting ``province`` only for notices."""
        messages = flag_notices(self._topic.stream(self.spark), "payload")
        province = F.when(F.col("is_notice"), F.col("province")).alias("province")
        return with_province(messages, self._provinces).select(province, "sent_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.spans.upsert(activity_spans(batch, self._limit), batch_id)
        self.alerts.upsert(
            find_inactivity_gaps(self.spans.read(), self._limit), batch_id
        )

    def read(self) -> DataFrame:
        """Return all alerts, open and closed."""
        return self.alerts.read()
