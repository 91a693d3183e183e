"""Jobs that incrementally ingest gateway log files from a landing directory.

The checkpoint tracks processed files, so each run reads only new ones. Use ``catch_up`` from a
scheduler, or ``start`` to monitor the directory continuously.
"""

import hashlib
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import extract_period
from airtally.operators.events import flag_notices
from airtally.operators.indicators import measure_sums, notice_measures
from airtally.operators.provinces import with_province
from airtally.session import cached
from airtally.sinks.batch_table import BatchTable
from airtally.sinks.keyed_table import KeyedTable, partition_by_period
from airtally.sources.files import log_day_of, stream_log_files
from airtally.sources.topics import Topic
from airtally.streaming.job import MicroBatchJob, StreamSettings

_SUMS = ("total", "success", "money", "time_ms")


class LateFileMergeJob(MicroBatchJob):
    """Incrementally merges new log files into totals per day and province.

    Files are expected in ``log_day=YYYY-MM-DD`` directories. A late record updates the day on
    which its order started. ``increments`` records each batch's files and their line counts.
    """

    interval: ClassVar[str] = "5 minutes"

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        settings: StreamSettings,
        provinces: DataFrame,
    ) -> None:
        super().__init__(spark, settings)
        self._input_path = input_path
        self._provinces = provinces
        self.increments = BatchTable(
            self.output / "increments", "source_file string, log_day date, lines bigint"
        )
        self._totals = KeyedTable(
            self.output / "daily_province_totals",
            "day string, province string, total bigint, success bigint, money double, "
            "time_ms bigint, last_log_day date",
            _merge_totals,
            partition_by_period("day", "month"),
        )

    def source(self) -> DataFrame:
        lines = flag_notices(stream_log_files(self.spark, self._input_path))
        return notice_measures(lines, "source_file", "is_notice", "province_code")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write both tables from one small aggregate, in which non-notice lines have a null day."""
        is_notice = F.col("is_notice")
        sums = batch.groupBy(
            "source_file",
            F.when(is_notice, extract_period("minute", "day")).alias("day"),
            F.when(is_notice, F.col("province_code")).alias("province_code"),
        ).agg(*measure_sums())
        log_day = log_day_of("source_file")
        with cached(sums):
            notices = with_province(sums.filter(F.isnotnull("day")), self._provinces)
            self._totals.upsert(notices.withColumn("last_log_day", log_day), batch_id)
            line_counts = sums.groupBy("source_file").agg(F.sum("total").alias("lines"))
            self.increments.append(line_counts.withColumn("log_day", log_day), batch_id)

    def read(self) -> DataFrame:
        """Return the totals for all files loaded so far."""
        return self._totals.read()


class LogShippingJob(MicroBatchJob):
    """Publishes log files to the topic, rate-limited to ``files_per_batch`` per trigger.

    A batch replayed after a crash is deduplicated by a file-based topic, but duplicated in Kafka.
    """

    interval: ClassVar[str] = "2 seconds"

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        settings: StreamSettings,
        destination: Topic,
        files_per_batch: int = 1,
    ) -> None:
        super().__init__(spark, settings)
        self._input_path = input_path
        self._destination = destination
        self._files_per_batch = files_per_batch
        self._sender = hashlib.sha256(self.output.uri().encode()).hexdigest()[:16]

    def source(self) -> DataFrame:
        return stream_log_files(self.spark, self._input_path, self._files_per_batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._destination.publish(batch, f"{self._sender}-{batch_id}")


def _merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        existing.union(updates.select(*existing.columns))
        .groupBy("day", "province")
        .agg(
            *(F.sum(name).alias(name) for name in _SUMS),
            F.max("last_log_day").alias("last_log_day"),
        )
    )
