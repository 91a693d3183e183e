"""The indicators job as a consumer group, resumable from its committed offsets alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.sources.topics import MessageSource
from airtally.streaming.indicators import NO_MIRROR_SINKS, IndicatorsJob, MirrorSinks
from airtally.streaming.job import StreamSettings
from airtally.streaming.positions import group_offsets_table


class ConsumerGroupJob(IndicatorsJob):
    """Maintains the four indicators, resuming from and committing a consumer group's offsets.

    ``offsets_path`` is the directory of a :func:`group_offsets_table`. Rows for other groups and
    for partitions with no new messages are left unchanged. A partition with no committed offset
    is read from the beginning.

    Any instance can take over from a stopped one, with or without its own checkpoint. To allow
    this, each batch's aggregates are saved to a write-ahead log before its outputs are written,
    and the next instance first recovers any incomplete batch. Messages must arrive in offset
    order within each partition, as they do from a broker.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        province_file: str,
        group: str,
        offsets_path: str,
        mirror_sinks: MirrorSinks = NO_MIRROR_SINKS,
    ) -> None:
        super().__init__(spark, topic, settings, province_file, mirror_sinks)
        self._group = group
        self.published = group_offsets_table(Folder(spark, offsets_path))

    def take_over(self, offsets_df: DataFrame, counters_df: DataFrame) -> None:
        super().take_over(offsets_df, counters_df)
        self._publish(offsets_df)

    def prepare_start(self, checkpoint: Folder) -> None:
        if self.has_run() and not self._journal.exists():
            raise ValueError(
                f"{self.output.path} is kept by a job without a group; hand it over"
            )
        self._journal.create()
        self._finish_stored_batch()

    def messages(self) -> DataFrame:
        """Stream messages from the group's committed offsets.

        Messages already in the outputs are also skipped, so a wrong group name cannot double-count.
        """
        committed_df = self.published.read().filter(F.col("group_name") == self._group)
        offsets_df = committed_df.drop("group_name").union(self.positions.read())
        return self._topic.starting_at(offsets_df).stream(self.spark)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Save a batch's aggregates to the write-ahead log, then write its outputs.

        Batch IDs are derived from the outputs, because Spark's IDs reset with each new checkpoint.
        """
        writer = self.sum_batch(batch_df).write
        wal_entry = self._stored_batch().publish(
            lambda staging: writer.parquet(staging.path)
        )
        self._finish_stored_batch()
        wal_entry.remove()

    def save_positions(self, end_offsets_df: DataFrame, batch_id: int) -> None:
        """Commit offsets, writing the job's own table last because it marks the batch complete."""
        self._publish(end_offsets_df)
        super().save_positions(end_offsets_df, batch_id)

    def _publish(self, offsets_df: DataFrame) -> None:
        self.published.upsert(offsets_df.withColumn("group_name", F.lit(self._group)))

    def _next_batch_id(self) -> int:
        return self.positions.last_batch_id() + 1

    def _stored_batch(self) -> Folder:
        return self._journal / f"batch={self._next_batch_id()}"

    def _finish_stored_batch(self) -> None:
        wal_entry = self._stored_batch()
        if wal_entry.exists():
            self.write_outputs(
                self.spark.read.parquet(wal_entry.path), self._next_batch_id()
            )
