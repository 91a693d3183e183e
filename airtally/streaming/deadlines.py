"""Deadline-driven jobs: finalize hourly totals and report unanswered requests.

Event-time progress comes from a :class:`WatermarkTracker`, which waits for the slowest partition.
Spark's built-in watermarks are unsuitable: they follow the fastest partition, a single skewed
gateway clock would advance a watermark on order timestamps, and they silently drop late rows that
these jobs must account for. Pending state is therefore stored in tables, versioned by batch like
every other output.
"""

from datetime import datetime, timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import Folder, OwnedFolder
from airtally.functions.clock import HOUR, timestamp_ntz_literal, period_start
from airtally.operators.answers import downsample_responses, find_unanswered_requests
from airtally.operators.events import (
    NOTICE,
    REQUEST,
    flag_notices,
    filter_by_kind,
    parse_events,
)
from airtally.operators.indicators import notice_measures
from airtally.session import cached, run_concurrently
from airtally.sinks.batch_table import BatchTable
from airtally.sinks.keyed_table import KeyedTable, sum_by_key, superseding
from airtally.sources.topics import MessageSource
from airtally.streaming.job import MicroBatchJob, StreamSettings
from airtally.streaming.topic_clock import (
    BatchMetadataStore,
    WatermarkSettings,
    WatermarkTracker,
    subtract_clamped,
)

_HOUR_SUMS = ("total", "success", "money")
_HOUR_SCHEMA = "hour string, total bigint, success bigint, money double"
_RESPONSE_SCHEMA = "request_id string, sent_at timestamp_ntz"
_MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset", "request_id")
_MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, request_id string, sent_at timestamp_ntz"
)


class ClosedHoursJob(MicroBatchJob):
    """Publishes each hour's totals once, ``grace`` after the hour ends, and evicts its state.

    A notice sent at or after its hour's closing time goes to the ``late`` table instead. So does
    one sent on time that exceeds the delay allowed by ``clock`` and arrives after publication.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        *,
        grace: timedelta = timedelta(hours=2),
        clock: WatermarkSettings = WatermarkSettings(),
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self._closing = period_start(F.col("hour")) + (HOUR + grace)
        self._clock = WatermarkTracker(self.output / "clock", clock)
        self._published = BatchMetadataStore(self.output / "published")
        self.open = _state_table(self.output / "open_hours", _HOUR_SCHEMA)
        self.closed = BatchTable(self.output / "closed_hours", _HOUR_SCHEMA)
        self.late = BatchTable(
            self.output / "late_notices",
            f"{_MESSAGE_SCHEMA}, hour string, success bigint, money double",
        )

    def source(self) -> DataFrame:
        """Stream all messages for the watermark; only notices with a valid start get ``hour``."""
        messages = flag_notices(self._topic.stream(self.spark), "payload")
        hour = F.when(
            F.col("is_notice") & F.isnotnull("started_at"), F.col("hour")
        ).alias("hour")
        return notice_measures(messages, *_MESSAGE_ID_COLUMNS, "sent_at", hour).drop(
            "minute", "time_ms"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        metadata = self._published.read(batch_id - 1)
        published_until = (
            datetime.fromisoformat(metadata["until"]) if metadata else datetime.min
        )
        with cached(
            self._sum_in_time(batch, timestamp_ntz_literal(published_until))
        ) as sums:
            is_closed = self._closing <= timestamp_ntz_literal(
                self._clock.advance(_max_sent_at_by_partition(sums), batch_id)
            )
            is_late = F.isnotnull("msg_offset")
            on_time_sums = sums.filter(~is_late & F.isnotnull("hour")).select(
                "hour", *_HOUR_SUMS
            )
            hourly_totals = sum_by_key("hour")(
                self.open.read(before_batch=batch_id), on_time_sums
            )
            run_concurrently(
                self.spark,
                partial(self.late.append, sums.filter(is_late), batch_id),
                partial(self.closed.append, hourly_totals.filter(is_closed), batch_id),
                partial(self.open.upsert, hourly_totals.filter(~is_closed), batch_id),
                partial(
                    self._note_published,
                    hourly_totals.filter(is_closed),
                    published_until,
                    batch_id,
                ),
            )

    def read(self) -> DataFrame:
        """Return the totals and late-notice count for every hour, closed or open."""
        hourly_totals = (
            self.closed.read().drop("batch_id").unionByName(self.open.read())
        )
        late_notices = self.late.read().select("hour", F.lit(1).alias("late"))
        sum_exprs = [F.zeroifnull(F.sum(c)).alias(c) for c in (*_HOUR_SUMS, "late")]
        return (
            hourly_totals.unionByName(late_notices, allowMissingColumns=True)
            .groupBy("hour")
            .agg(*sum_exprs)
        )

    def _note_published(
        self, closed_hours: DataFrame, published_until: datetime, batch_id: int
    ) -> None:
        max_close_time = (
            closed_hours.agg(F.max(self._closing)).first()[0] or published_until
        )
        self._published.write(
            batch_id, {"until": max(published_until, max_close_time).isoformat()}
        )

    def _sum_in_time(self, batch: DataFrame, closed_until: Column) -> DataFrame:
        """Sum by hour and partition. Late notices keep their ids, so they remain separate rows."""
        is_late = F.isnotnull("hour") & (
            self._closing <= F.greatest("sent_at", closed_until)
        )
        late_id_columns = (
            F.when(F.col("is_late"), F.col(c)).alias(c)
            for c in ("msg_offset", "request_id")
        )
        return (
            batch.withColumn("is_late", is_late)
            .groupBy("hour", "partition_id", *late_id_columns)
            .agg(
                *(F.sum(c).alias(c) for c in _HOUR_SUMS),
                F.max("sent_at").alias("sent_at"),
            )
        )


class OverdueRequestsJob(MicroBatchJob):
    """Reports each accepted request with no notice sent within ``timeout`` before or after it.

    State consists of the pending requests and the send times of notices recent enough to match a
    future request. Both are bounded to one ``timeout`` window of traffic, however long the stream
    runs. Every batch reads this state, so the default trigger interval is one minute.
    """

    interval: ClassVar[str] = "1 minute"

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        *,
        timeout: timedelta = timedelta(minutes=30),
        clock: WatermarkSettings = WatermarkSettings(),
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self._patience = timeout
        self._clock = WatermarkTracker(self.output / "clock", clock)
        self.overdue = BatchTable(self.output / "overdue_requests", _MESSAGE_SCHEMA)
        self.waiting = _state_table(self.output / "waiting_requests", _MESSAGE_SCHEMA)
        self.answers = RecentResponseStore(self.output / "recent_answers")

    def source(self) -> DataFrame:
        """Stream all messages for the watermark; only notices and accepted requests get a kind."""
        events = parse_events(self._topic.stream(self.spark), "payload")
        kind = F.when((F.col("kind") == NOTICE) | F.col("success"), F.col("kind"))
        return events.select(kind.alias("kind"), *_MESSAGE_ID_COLUMNS, "sent_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pending_requests = self.waiting.read(before_batch=batch_id)
        requests = pending_requests.unionByName(
            filter_by_kind(batch, REQUEST).drop("kind")
        )
        notices = filter_by_kind(batch, NOTICE).select("request_id", "sent_at")
        responses = self.answers.after(batch_id - 1).union(notices)
        with cached(batch):
            max_sent_at_by_partition = _max_sent_at_by_partition(batch)
            cutoff = subtract_clamped(
                self._clock.advance(max_sent_at_by_partition, batch_id), self._patience
            )
            is_expired = F.col("sent_at") < timestamp_ntz_literal(cutoff)
            retained_responses = downsample_responses(
                notices.filter(~is_expired), self._patience
            )
            max_sent_at = max(max_sent_at_by_partition.values(), default=cutoff)
            run_concurrently(
                self.spark,
                partial(
                    self._report_or_carry, requests, responses, is_expired, batch_id
                ),
                partial(
                    self.answers.append,
                    retained_responses,
                    max_sent_at,
                    cutoff,
                    batch_id,
                ),
            )

    def read(self, stream_ended: bool = False) -> DataFrame:
        """Return the overdue requests, including those still pending if the stream has ended."""
        overdue = self.overdue.read().drop("batch_id")
        return overdue.unionByName(self.waiting.read()) if stream_ended else overdue

    def _report_or_carry(
        self,
        requests: DataFrame,
        responses: DataFrame,
        is_expired: Column,
        batch_id: int,
    ) -> None:
        with cached(
            find_unanswered_requests(requests, responses, self._patience)
        ) as unanswered_requests:
            self.overdue.append(unanswered_requests.filter(is_expired), batch_id)
            self.waiting.upsert(unanswered_requests.filter(~is_expired), batch_id)


class RecentResponseStore:
    """Stores recent notices' send times. Each batch is written once and expires as a unit."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._latest = BatchMetadataStore(folder / "_latest")
        self._written: dict[str, OwnedFolder] = {}

    def after(self, batch_id: int) -> DataFrame:
        """Return the responses retained after ``batch_id``, which must be one of the last two."""
        paths = [
            (self._folder / batch_dir).path
            for batch_dir in self._latest.read(batch_id) or {}
        ]
        return self._folder.spark.read.schema(_RESPONSE_SCHEMA).parquet(*paths)

    def append(
        self,
        responses: DataFrame,
        max_sent_at: datetime,
        cutoff: datetime,
        batch_id: int,
    ) -> None:
        """Add responses sent up to ``max_sent_at``; expire batches entirely before ``cutoff``."""
        previous_batches = self._latest.read(batch_id - 1) or {}
        batch_dir = f"batch={batch_id}"
        if not (self._folder / batch_dir).exists():
            writer = responses.write
            self._written[batch_dir] = (self._folder / batch_dir).publish(
                lambda target: writer.parquet(target.path)
            )
        batches = previous_batches | {batch_dir: max_sent_at.isoformat()}
        retained_batches = {
            name: sent_at
            for name, sent_at in batches.items()
            if sent_at >= cutoff.isoformat()
        }
        self._latest.write(batch_id, retained_batches)
        for name in self._written.keys() - batches.keys():
            self._written.pop(name).remove()


def _max_sent_at_by_partition(batch: DataFrame) -> dict[int, datetime]:
    """Return the maximum ``sent_at`` for each topic partition."""
    return dict(batch.groupBy("partition_id").agg(F.max("sent_at")).collect())


def _state_table(folder: Folder, schema: str) -> KeyedTable:
    """Create a state table that each batch overwrites in full for the next batch to read."""
    return KeyedTable(folder, schema, superseding, keep_versions=2)
