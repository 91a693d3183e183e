"""Streaming daily totals with resent messages deduplicated."""

from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.text import digest
from airtally.operators.events import parse_notices
from airtally.operators.indicators import notice_measures, sum_measures
from airtally.sources.topics import MessageSource
from airtally.streaming.indicators import DailyTotals
from airtally.streaming.job import StatefulJob, StreamSettings


class DeduplicatedSummaryJob(StatefulJob):
    """Adds a notice to the daily totals only in the first batch that contains its exact payload.

    Duplicates can arrive arbitrarily far apart, so the state store retains the SHA-256 digest of
    every notice. This state grows with traffic, so it is kept in RocksDB rather than on the heap.
    """

    conf: ClassVar[Mapping[str, str]] = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count would add a lookup to every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(
        self, spark: SparkSession, topic: MessageSource, settings: StreamSettings
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self._totals = DailyTotals(self.output)

    def source(self) -> DataFrame:
        """Stream notice measures, deduplicated by payload.

        ``dropDuplicates`` would shuffle every copy of a heavily repeated message to one task,
        whereas an aggregation combines them map-side. ``current_timestamp`` is fixed per batch, so
        a payload is new exactly when its minimum and maximum ``seen_at`` are equal.
        """
        notices = parse_notices(self._topic.stream(self.spark), "payload")
        measures = notice_measures(notices, digest("payload"))
        return (
            measures.withColumn("seen_at", F.current_timestamp())
            .groupBy(*measures.columns)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
            .filter("is_new")
            .drop("digest", "is_new")
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return sum_measures(batch, "minute")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._totals.update(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the daily totals."""
        return self._totals.read()
