"""Streaming jobs that also publish their per-partition offsets as a table.

Spark's checkpoint is enough for a restart. The table serves external readers: monitoring, and
replacement consumers that take over the totals together with the corresponding offsets.
"""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.operators.counters import counters
from airtally.operators.events import flag_notices
from airtally.operators.indicators import measure_sums, notice_measures
from airtally.operators.provinces import with_province
from airtally.session import cached
from airtally.sinks.counter_store import CounterStore
from airtally.sinks.keyed_table import KeyedTable, sum_by_key
from airtally.sinks.redis_hashes import RedisHashes
from airtally.sources.topics import MessageSource
from airtally.streaming.job import MicroBatchJob, StreamSettings

_HOUR_AND_CODE = ["hour", "province_code"]
_OFFSET_SCHEMA = "partition_id bigint, next_offset bigint"


def offsets_table(folder: Folder) -> KeyedTable:
    """Return the table of the next offset to read per partition. Offsets never decrease."""
    return KeyedTable(folder, _OFFSET_SCHEMA, _merge_max_offsets)


def group_offsets_table(folder: Folder) -> KeyedTable:
    """Like :func:`offsets_table`, but keyed by ``group_name`` and partition."""
    return KeyedTable(
        folder, f"group_name string, {_OFFSET_SCHEMA}", _merge_max_offsets
    )


class ResumeJob(MicroBatchJob):
    """Resumes from another consumer's counters and offsets, adding only unread messages.

    ``start_offsets`` holds that consumer's ``next_offset`` per ``partition_id``; a partition
    without one is read from its earliest offset. ``opening_counters`` seeds a new store.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        provinces: DataFrame,
        start_offsets: DataFrame,
        opening_counters: DataFrame,
        hashes: RedisHashes | None = None,
    ) -> None:
        super().__init__(spark, settings)
        self._provinces = provinces
        self._topic = topic.starting_at(start_offsets)
        self.counters = CounterStore(self.output / "counters", hashes)
        self.counters.open_with(opening_counters)
        self.positions = offsets_table(self.output / "positions")
        if not self.positions.exists():
            self.positions.upsert(start_offsets)

    def source(self) -> DataFrame:
        return notice_measures(
            flag_notices(self._topic.stream(self.spark), "payload"),
            "partition_id",
            "msg_offset",
            *(
                F.when(F.col("is_notice"), F.col(name)).alias(name)
                for name in _HOUR_AND_CODE
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update hourly notice totals per province and partition offsets from one aggregation."""
        grouped = batch.groupingSets(
            [_HOUR_AND_CODE, ["partition_id"]], *_HOUR_AND_CODE, "partition_id"
        )
        with cached(grouped.agg(*measure_sums(), _next_offset())) as aggregates:
            hourly = with_province(
                aggregates.filter(F.isnotnull("hour")), self._provinces
            )
            self.counters.add(counters(hourly), batch_id)
            self.positions.upsert(
                aggregates.filter(F.isnotnull("partition_id")), batch_id
            )


class PartitionLedgerJob(MicroBatchJob):
    """Counts every message in each partition exactly once, including malformed messages.

    ``before_offset_commit`` is called with the batch id after a batch's totals are written and
    before its offsets are. :class:`RecoveryDrill` injects a failure at this worst-case point.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        before_offset_commit: Callable[[int], None] | None = None,
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self._before_position = before_offset_commit
        self.positions = offsets_table(self.output / "positions")
        self.totals = KeyedTable(
            self.output / "totals",
            "partition_id bigint, messages bigint, notices bigint, success bigint, money double",
            sum_by_key("partition_id"),
        )

    def source(self) -> DataFrame:
        messages = flag_notices(self._topic.stream(self.spark), "payload")
        return messages.select(
            "partition_id", "msg_offset", "is_notice", "success", "fee"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_success = F.col("is_notice") & F.col("success")
        partition_totals = batch.groupBy("partition_id").agg(
            F.count("*").alias("messages"),
            F.count_if("is_notice").alias("notices"),
            F.count_if(is_success).alias("success"),
            F.sum(F.when(is_success, F.col("fee")).otherwise(0.0)).alias("money"),
            _next_offset(),
        )
        with cached(partition_totals):
            self.totals.upsert(partition_totals.drop("next_offset"), batch_id)
            if self._before_position:
                self._before_position(batch_id)
            self.positions.upsert(partition_totals, batch_id)

    def read(self) -> DataFrame:
        """Return each partition's totals and committed offset."""
        return self.totals.read().join(self.positions.read(), "partition_id", "left")


class RecoveryDrill:
    """Injects one failure in a given batch and restarts the job to check for double counting."""

    _REASON = "stopped on purpose by a recovery drill"

    def __init__(self, batch_id: int) -> None:
        self._batch_id = batch_id
        self.has_stopped = False

    def interrupt(self, batch_id: int) -> None:
        """Raise once in the target batch. Used as the job's ``before_offset_commit`` hook."""
        if batch_id == self._batch_id and not self.has_stopped:
            self.has_stopped = True
            raise InterruptedError(self._REASON)

    def run(self, job: PartitionLedgerJob) -> None:
        """Run the job until it catches up, restarting it only after the injected failure."""
        try:
            job.catch_up()
        except StreamingQueryException as exc:
            if self._REASON not in str(exc):
                raise
            job.catch_up()


def _next_offset() -> Column:
    return (F.max("msg_offset") + 1).alias("next_offset")


def _merge_max_offsets(existing: DataFrame, updates: DataFrame) -> DataFrame:
    combined = existing.union(updates.select(*existing.columns))
    key_columns = existing.drop("next_offset").columns
    return combined.groupBy(*key_columns).agg(F.max("next_offset").alias("next_offset"))
