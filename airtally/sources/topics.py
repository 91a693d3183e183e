"""Message topics for shipped log lines, backed by Kafka or by a directory of Parquet files."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.operators.lookups import materialize_lookup
from airtally.operators.messages import unread_messages
from airtally.sources.files import file_stream

MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, msg_key string, payload string"

# Kafka's sentinel for the earliest offset in a map of starting offsets.
_EARLIEST = -2

# FolderTopic writes one segment per publish, named with this prefix, its base offset and its label.
_SEGMENT = "segment-"


class MessageSource(ABC):
    """A streaming source of partitioned messages that conform to ``MESSAGE_SCHEMA``."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, starting at the earliest offset if there is no checkpoint."""

    def starting_at(self, offsets_df: DataFrame) -> MessageSource:
        """Return a source that starts each ``partition_id`` at its ``next_offset``.

        Partitions without an offset are read from the beginning.
        """
        lookup_df = materialize_lookup(offsets_df.select("partition_id", "next_offset"))
        return _UnreadMessageSource(self.skipping_to(offsets_df), lookup_df)

    def skipping_to(self, offsets_df: DataFrame) -> Self:
        """Return a source that seeks to each ``next_offset``, or ``self`` if it cannot seek."""
        return self


class Topic(MessageSource):
    """A message source that also supports batch reads and writes."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained messages."""

    @abstractmethod
    def publish(self, lines_df: DataFrame, label: str | None = None) -> None:
        """Publish each row's ``line`` column as a message with no key.

        ``label`` is an idempotency key: topics that support it skip repeated publishes.
        """


@dataclass(frozen=True)
class _UnreadMessageSource(MessageSource):
    whole: MessageSource
    positions: DataFrame

    def stream(self, spark: SparkSession) -> DataFrame:
        return unread_messages(self.whole.stream(spark), self.positions)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a Parquet directory, for backfills and deployments without a broker."""

    path: str
    partitions: int = 24
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = file_stream(spark, self.files_per_batch).schema(MESSAGE_SCHEMA)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, lines_df: DataFrame, label: str | None = None) -> None:
        """Write the lines as a new segment, unless one with this label already exists.

        Each task assigns its own offsets above all existing ones, which avoids a shuffle.
        """
        folder, label = (
            Folder(lines_df.sparkSession, self.path),
            label or uuid.uuid4().hex,
        )
        segments = folder.children(_SEGMENT)
        if any(segment.name.endswith(f"-{label}") for segment in segments):
            return
        base_offset = _next_offset(folder, segments)
        messages_df = lines_df.select(
            (F.spark_partition_id() % self.partitions)
            .cast("bigint")
            .alias("partition_id"),
            (F.monotonically_increasing_id() + base_offset).alias("msg_offset"),
            F.localtimestamp().alias("sent_at"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("line").alias("payload"),
        )
        segment = folder / f"{_SEGMENT}{base_offset:020}-{label}"
        segment.publish(lambda staging: messages_df.write.parquet(staging.path))


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``sent_at`` is the record timestamp as local time in the session time zone. Set ``partitions``
    to the topic's partition count to let a resumed job seek to its saved offsets.
    """

    servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def publish(self, lines_df: DataFrame, label: str | None = None) -> None:
        records_df = lines_df.select(F.col("line").alias("value"))
        records_df.write.save(format="kafka", **self.writer_options())

    def skipping_to(self, offsets_df: DataFrame) -> Self:
        """Return a copy with ``startingOffsets`` set, or ``self`` if ``partitions`` is unknown.

        Kafka requires an offset for every partition, so missing ones default to the earliest.
        """
        if self.partitions is None:
            return self
        valid_df = offsets_df.filter(
            F.col("partition_id").between(0, self.partitions - 1)
        )
        saved_offsets = dict(
            valid_df.groupBy("partition_id").agg(F.min("next_offset")).collect()
        )
        starting_offsets = {
            p: saved_offsets.get(p, _EARLIEST) for p in range(self.partitions)
        }
        seek_options = {"startingOffsets": json.dumps({self.name: starting_offsets})}
        return replace(self, options={**self.options, **seek_options})


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def _next_offset(topic_dir: Folder, segments: list[Folder]) -> int:
    """Return the next available offset.

    Only the latest segment is read, so publishing does not slow down as the topic grows.
    Empty segments share a base offset with the following segment and are read along with it.
    """
    topic_dir.create()
    base_offset = int(segments[-1].name.split("-")[1]) if segments else 0
    latest = topic_dir / f"{_SEGMENT}{base_offset:020}*" if segments else topic_dir
    max_offset = (
        FolderTopic(latest.path)
        .read(topic_dir.spark)
        .agg(F.max("msg_offset"))
        .first()[0]
    )
    return base_offset if max_offset is None else max_offset + 1
