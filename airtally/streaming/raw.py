"""Jobs that write raw messages to files. Spark's file sink guarantees exactly-once writes."""

from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.operators.events import REJECTED, filter_by_kind, parse_events
from airtally.sources.topics import MESSAGE_SCHEMA, MessageSource
from airtally.streaming.job import StreamJob, StreamSettings

QUARANTINE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, payload string, reason string"
)
QUARANTINE_COLUMNS = ("partition_id", "msg_offset", "payload", "reason")


class QuarantineJob(StreamJob):
    """Quarantines each invalid message with its partition, offset and rejection reason."""

    def __init__(
        self, spark: SparkSession, topic: MessageSource, settings: StreamSettings
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self.path = (self.output / "quarantine").path

    def writer(self) -> DataStreamWriter:
        rejected = filter_by_kind(
            parse_events(self._topic.stream(self.spark), "payload"), REJECTED
        )
        df = rejected.select(*QUARANTINE_COLUMNS)
        return df.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        """Return the quarantined messages."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.path)


class ArchiveJob(StreamJob):
    """Archives all messages, partitioned by ``sent_day``, for use beyond the topic's retention."""

    interval: ClassVar[str] = "1 minute"
    # A task rarely spans more than two days, so concurrent writers let it skip sorting by day.
    conf: ClassVar[Mapping[str, str]] = {
        "spark.sql.maxConcurrentOutputFileWriters": "4"
    }

    def __init__(
        self, spark: SparkSession, topic: MessageSource, settings: StreamSettings
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self.path = (self.output / "archive").path

    def writer(self) -> DataStreamWriter:
        df = self._topic.stream(self.spark).withColumn("sent_day", F.to_date("sent_at"))
        return (
            df.writeStream.format("parquet")
            .partitionBy("sent_day")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        """Return the archived messages."""
        return self.spark.read.schema(f"{MESSAGE_SCHEMA}, sent_day date").parquet(
            self.path
        )
