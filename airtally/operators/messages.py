"""Transport-level topic metrics: consumer offsets, lag, volumes and delays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import slot_number, slot_start
from airtally.operators.lookups import materialize_lookup

# Lower bounds of delay bands 1 to 5. Band 0 holds notices sent before their order started.
DELAY_BANDS = (
    timedelta(0),
    timedelta(seconds=5),
    timedelta(minutes=1),
    timedelta(hours=1),
    timedelta(hours=24),
)


def unread_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each partition's messages from ``next_offset`` on, or all if it has no offset."""
    already_read = (messages["partition_id"] == offsets["partition_id"]) & (
        messages["msg_offset"] < offsets["next_offset"]
    )
    return messages.join(offsets, already_read, "left_anti")


def consumer_lag(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every non-empty partition.

    Offsets have gaps, so the backlog must be counted. The saved offsets split a partition into
    segments that a group has read either fully or not at all. Messages are aggregated once per
    segment, regardless of the number of groups, and only those totals are replicated per group.
    """
    offset_boundaries = saved_offsets.groupBy("partition_id").agg(
        F.collect_set("next_offset").alias("cuts")
    )
    segment_index = F.size(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    segments = (
        messages.select(
            "partition_id", "msg_offset", "sent_at", _payload_bytes().alias("bytes")
        )
        .join(materialize_lookup(offset_boundaries), "partition_id", "left")
        .groupBy("partition_id", segment_index)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.min("sent_at").alias("oldest"),
        )
    )
    consumer_groups = saved_offsets.agg(F.collect_set("group_name")).scalar()
    is_unread = F.isnull("next_offset") | (
        F.col("first_offset") >= F.col("next_offset")
    )
    return (
        segments.withColumn("groups", consumer_groups)
        .withColumn("group_name", F.explode("groups"))
        .join(saved_offsets, ["group_name", "partition_id"], "left")
        .groupBy("group_name", "partition_id", "next_offset")
        .agg(
            F.sum(F.when(is_unread, F.col("messages")).otherwise(0)).alias("unread"),
            F.sum(F.when(is_unread, F.col("bytes")).otherwise(0)).alias("unread_bytes"),
            F.min(F.when(is_unread, F.col("oldest"))).alias("oldest_unread"),
        )
    )


def arrival_delay_profile(notices: DataFrame) -> DataFrame:
    """Count each day's notices by delay from order start to send, bucketed by ``DELAY_BANDS``."""
    delay = F.col("sent_at") - F.col("started_at")
    band = sum((delay >= F.lit(lower_bound)).cast("int") for lower_bound in DELAY_BANDS)
    counts = (
        notices.filter(F.isnotnull("started_at"))
        .groupBy("day", band.alias("band"))
        .agg(F.count("*").alias("notices"))
    )
    day_window = Window.partitionBy("day")
    cumulative_count = F.sum("notices").over(day_window.orderBy("band"))
    return counts.withColumn(
        "share_arrived", cumulative_count / F.sum("notices").over(day_window)
    )


def message_volumes(messages: DataFrame, *keys: str) -> DataFrame:
    """Compute the message count, payload size and offset range per key."""
    return messages.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("payload")).alias("null_payloads"),
        F.sum(_payload_bytes()).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def batch_load_peaks(
    messages: DataFrame, interval: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Compute each day's peak load per micro-batch ``interval``, for sizing a streaming cluster.

    ``peak_at`` is the start of the first interval with ``peak_messages``. Each partition is read
    by one task, so ``peak_partition_messages`` is the peak load on a single task.
    """
    slot = slot_number(F.col("sent_at"), interval)
    partition_volumes = message_volumes(
        messages.withColumn("slot", slot), "slot", "partition_id"
    )
    batches = partition_volumes.groupBy(
        slot_start(F.col("slot"), interval).alias("began")
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("messages").alias("in_one_partition"),
    )
    return batches.groupBy(F.to_date("began").alias("sent_day")).agg(
        F.sum("messages").alias("messages"),
        F.max("messages").alias("peak_messages"),
        F.min_by("began", F.struct(-F.col("messages"), "began")).alias("peak_at"),
        F.max("payload_bytes").alias("peak_bytes"),
        F.max("in_one_partition").alias("peak_partition_messages"),
    )


def _payload_bytes() -> Column:
    return F.zeroifnull(F.octet_length("payload"))
