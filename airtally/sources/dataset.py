"""Reader for a Parquet export of the service's logs, topic and small state tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.folders import Folder
from airtally.operators.events import parse_notices, parse_order_events
from airtally.operators.provinces import province_lookup, with_province
from airtally.session import apply_sql_defaults
from airtally.sources.topics import MESSAGE_SCHEMA, FolderTopic

TABLE_SCHEMAS = {
    "service_log": "gateway string, log_day date, line string",
    "topup_topic": MESSAGE_SCHEMA,
    "province_lines": "line_no bigint, line string",
    "saved_offsets": "group_name string, partition_id bigint, next_offset bigint",
    "opening_counters": "counter_key string, counter_field string, amount double",
}


@dataclass(frozen=True)
class Dataset:
    """A directory with a ``<table>.parquet`` file or subdirectory per ``TABLE_SCHEMAS`` entry."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        apply_sql_defaults(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.location(name).path
        )

    def location(self, name: str) -> Folder:
        """Return a table's storage location."""
        return Folder(self.spark, self.path) / f"{name}.parquet"

    def topic(self) -> FolderTopic:
        """Return a streaming source that reads the exported topic in place."""
        # File streams reject a single-file path, but accept a glob that matches only that file.
        return FolderTopic(f"{self.path}/{{topup_topic.parquet}}")

    def provinces(self) -> DataFrame:
        """Return the province lookup table."""
        return province_lookup(self.table("province_lines"))

    def notices(self) -> DataFrame:
        """Parse valid notices from the exported logs."""
        return parse_notices(self.table("service_log"))

    def province_notices(self) -> DataFrame:
        """Return valid notices from the exported logs, enriched with their province."""
        return with_province(self.notices(), self.provinces())

    def order_events(self) -> DataFrame:
        """Parse valid requests and notices from the exported logs."""
        return parse_order_events(self.table("service_log"))

    def topic_notices(self) -> DataFrame:
        """Parse valid notices from the exported topic, with their offsets and send timestamps."""
        return parse_notices(self.table("topup_topic"), "payload")
