"""Replay a dataset's rows, unchanged, as input for jobs that read text files or consume a topic."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import Folder, OwnedFolder, temporary_folder, create_work_folder
from airtally.functions.clock import (
    DAY,
    MILLISECOND,
    timestamp_ntz_literal,
    slot_number,
)
from airtally.operators.lookups import materialize_lookup
from airtally.session import configured
from airtally.sinks.warehouse import ParquetWarehouse
from airtally.sources.dataset import Dataset
from airtally.sources.files import ALL_FILES, batch_bytes
from airtally.sources.topics import FolderTopic, MessageSource
from airtally.streaming.job import StreamJob, StreamSettings

MIN_REPLAY_BATCHES = 3

# Small row groups let many tasks read one file in parallel. Dictionary encoding is disabled
# because payloads rarely repeat.
_FILE_OPTIONS = {"parquet.block.size": 1024 * 1024, "parquet.enable.dictionary": False}

# With small row group buffers, a task can use concurrent writers instead of sorting its rows by
# the partition columns.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

Job = TypeVar("Job", bound=StreamJob)


def new_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty warehouse on shared storage."""
    return ParquetWarehouse(spark, create_work_folder(spark, "warehouse").path)


def new_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic on shared storage."""
    folder = create_work_folder(spark, "topic")
    folder.create()
    return FolderTopic(folder.path)


def new_stream_settings(spark: SparkSession) -> StreamSettings:
    """Create stream settings with an empty output folder on shared storage.

    Batch size scales with the core count, so the number of shuffle and state partitions does too.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return StreamSettings(create_work_folder(spark, "stream").path, conf=shuffle_conf)


@contextmanager
def log_files(data: Dataset) -> Iterator[str]:
    """Write the stored log lines as text files to a temporary folder and yield its path."""
    with temporary_folder(data.spark, "logs") as folder:
        data.table("service_log").select("line").write.text(folder.path)
        yield folder.path


@contextmanager
def gateway_files(data: Dataset) -> Iterator[str]:
    """Like :func:`log_files`, but write one file per gateway and day, splitting large files."""
    with temporary_folder(data.spark, "logs") as folder:
        logs_df = data.table("service_log").hint("rebalance", "log_day", "gateway")
        logs_df.write.partitionBy("log_day", "gateway").text(folder.path)
        yield folder.path


@contextmanager
def province_file(data: Dataset) -> Iterator[str]:
    """Write the province lines, in order, as text to a temporary folder and yield its path."""
    with temporary_folder(data.spark, "provinces") as folder:
        data.table("province_lines").orderBy("line_no").select("line").write.text(
            folder.path
        )
        yield folder.path


class ReplayBatches:
    """Stage rows once, then move one ``delivery`` partition into ``path`` per iteration."""

    def __init__(
        self, df: DataFrame, folder: OwnedFolder, file_format: str, *layout: str
    ) -> None:
        self._held = folder / "held"
        self._arrived = folder / "arrived"
        self._arrived.create()
        self.path = self._arrived.path
        writer = df.write.options(**_FILE_OPTIONS)
        with configured(folder.spark, _UNSORTED_WRITES):
            writer.save(self._held.path, file_format, partitionBy=["delivery", *layout])

    def __iter__(self) -> Iterator[OwnedFolder]:
        staged_batches = self._held.children("delivery=")
        for batch in sorted(
            staged_batches, key=lambda folder: int(folder.name.partition("=")[2])
        ):
            yield batch.move_to(self._arrived / batch.name)


def replay_batch_count(table_folder: Folder) -> int:
    """Return the batch count for the target batch size, at least ``MIN_REPLAY_BATCHES``."""
    return max(
        MIN_REPLAY_BATCHES,
        math.ceil(table_folder.size() / batch_bytes(table_folder.spark)),
    )


def assign_ordered_batches(df: DataFrame, sort_key: Column, count: int) -> DataFrame:
    """Assign rows to ``count`` batches of roughly equal size, ordered by an integer sort key."""
    boundaries = df.agg(_quantile_boundaries(sort_key, count)).first()[0]
    return df.withColumn(
        "delivery", _bucket_index(sort_key, F.lit(boundaries).cast("array<bigint>"))
    )


def in_send_order(messages: DataFrame, count: int) -> DataFrame:
    """Assign messages to batches by send time across all partitions."""
    return assign_ordered_batches(
        messages, slot_number(F.col("sent_at"), MILLISECOND), count
    )


def in_offset_order(messages: DataFrame, count: int) -> DataFrame:
    """Assign messages to batches by offset within each partition, matching broker ordering."""
    offset = F.col("msg_offset")
    boundaries_df = messages.groupBy("partition_id").agg(
        _quantile_boundaries(offset, count).alias("cuts")
    )
    batch_index = _bucket_index(offset, F.col("cuts")).alias("delivery")
    return messages.join(materialize_lookup(boundaries_df), "partition_id").select(
        *messages.columns, batch_index
    )


@dataclass(frozen=True)
class _BacklogAndLiveSource(MessageSource):
    stored: MessageSource
    is_backlog: Column
    arrivals: MessageSource

    def stream(self, spark: SparkSession) -> DataFrame:
        return (
            self.stored.stream(spark)
            .filter(self.is_backlog)
            .union(self.arrivals.stream(spark))
        )


def follow_topic(
    data: Dataset, job_class: Callable[..., Job], *job_arguments: object
) -> Job:
    """Run a streaming job over the whole stored topic and return it so its output can be read.

    The job reads the backlog in place, in batches of whole files. It is then restarted for the
    last day's messages, which are the only ones copied. Use this for jobs whose output tables do
    not depend on message order or batch boundaries.
    """
    messages = data.table("topup_topic")
    is_backlog = (
        F.col("sent_at")
        <= timestamp_ntz_literal(messages.agg(F.max("sent_at")).first()[0]) - DAY
    )
    with temporary_folder(data.spark, "topic") as live_folder:
        live_folder.create()
        source = _BacklogAndLiveSource(
            data.topic(), is_backlog, FolderTopic(live_folder.path)
        )
        job = job_class(
            data.spark, source, new_stream_settings(data.spark), *job_arguments
        )
        job.catch_up()
        messages.filter(~is_backlog).write.save(
            live_folder.path, "parquet", "append", **_FILE_OPTIONS
        )
        job.catch_up()
    return job


def replay_topic(
    data: Dataset,
    job_class: Callable[..., Job],
    *job_arguments: object,
    order: Callable[[DataFrame, int], DataFrame] = in_send_order,
    run: Callable[[Job], None] = StreamJob.catch_up,
) -> Job:
    """Like :func:`follow_topic`, but use ordered batches throughout, restarting before each.

    This copies the whole topic. Use it for jobs that keep per-batch history or derive the current
    time from message timestamps.
    """
    with delivered_topic(data, order) as (topic, batches):
        job = job_class(
            data.spark, topic, new_stream_settings(data.spark), *job_arguments
        )
        for _ in batches:
            run(job)
    return job


@contextmanager
def delivered_topic(
    data: Dataset, order: Callable[[DataFrame, int], DataFrame]
) -> Iterator[tuple[FolderTopic, ReplayBatches]]:
    """Yield an empty topic and the batches that fill it with stored messages in the given order."""
    messages = order(
        data.table("topup_topic"), replay_batch_count(data.location("topup_topic"))
    )
    with temporary_folder(data.spark, "topic") as folder:
        batches = ReplayBatches(messages, folder, "parquet")
        yield FolderTopic(batches.path, files_per_batch=ALL_FILES), batches


def _quantile_boundaries(value: Column, count: int) -> Column:
    """Return the inclusive upper bound of each batch.

    Unlike equal-width ranges, quantiles are robust to outliers.
    """
    return F.percentile_approx(value, [i / count for i in range(1, count + 1)])


def _bucket_index(value: Column, boundaries: Column) -> Column:
    return F.array_size(F.filter(boundaries, lambda boundary: boundary < value))
