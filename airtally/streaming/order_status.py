"""Streaming job that maintains the latest status of each order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.events import parse_notices
from airtally.sinks.keyed_table import KeyedTable, partition_by_period
from airtally.sources.topics import MessageSource
from airtally.streaming.job import MicroBatchJob, StreamSettings

# Sort keys for selecting the latest notice, in priority order. A null end time sorts lowest.
_RECENCY_COLUMNS = ("ended_at", "sent_at", "partition_id", "msg_offset")

_SCHEMA = (
    "request_id string, result string, fee double, ended_at timestamp_ntz, notices bigint, "
    "sent_at timestamp_ntz, partition_id bigint, msg_offset bigint"
)


class OrderStatusJob(MicroBatchJob):
    """Upserts each order's latest notice into a table keyed by ``request_id``.

    The table grows with the order history, so it is partitioned by order start period, and a batch
    rewrites only the affected partitions. Set ``partition_grain`` to "minute" for heavy traffic,
    or to "day" when a batch covers whole days anyway.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        partition_grain: str = "hour",
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self.orders = KeyedTable(
            self.output / "orders",
            _SCHEMA,
            _merge,
            partition_by_period("request_id", partition_grain),
        )
        # Changing the grain would put an order's update and existing row in different partitions.
        grain_marker = self.output / f"_slices={partition_grain}"
        if any(marker != grain_marker for marker in self.output.children("_slices=")):
            raise ValueError(f"{self.output.path} is not sliced by {partition_grain}")
        grain_marker.create()

    def source(self) -> DataFrame:
        return parse_notices(self._topic.stream(self.spark), "payload").select(
            "request_id",
            "result",
            F.when(F.col("success"), F.col("fee")).otherwise(0.0).alias("fee"),
            F.lit(1).cast("bigint").alias("notices"),
            *_RECENCY_COLUMNS,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        """Return one row per order with its latest notice and total notice count."""
        return self.orders.read().select(
            "request_id", "result", "fee", "ended_at", "notices"
        )


def _merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return _get_latest_per_order(existing.unionByName(updates))


def _get_latest_per_order(df: DataFrame) -> DataFrame:
    """Return each order's latest notice and notice count, independent of batch boundaries."""
    return (
        df.groupBy("request_id")
        .agg(
            F.max(F.struct(*_RECENCY_COLUMNS, "result", "fee")).alias("newest"),
            F.sum("notices").alias("notices"),
        )
        .select("request_id", "newest.*", "notices")
    )
