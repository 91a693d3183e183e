"""Province success rate history, kept small by rolling up older snapshots into hourly rows."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.functions.clock import (
    HOUR,
    timestamp_ntz_literal,
    period_label,
    slot_number,
    slot_start,
)
from airtally.functions.numbers import rounded_percent
from airtally.jobs.days import DayRange
from airtally.operators.indicators import notice_measures
from airtally.sinks.keyed_table import KeyedTable, superseding

SNAPSHOT_INTERVAL = timedelta(seconds=5)

_SCHEMA = (
    "slot_start timestamp_ntz, province string, slot_seconds int, snapshots bigint, "
    "total bigint, success bigint, success_rate double"
)


class SuccessHistory:
    """Notice and success counts per province and send-time window, stored under ``output``.

    Each write atomically overwrites whole days without touching other days' files. Readers see a
    day as either snapshots or hourly rollups, even if the writer is interrupted.
    """

    def __init__(self, output: Folder) -> None:
        day_key = (
            F.year("slot_start") * 10_000
            + F.month("slot_start") * 100
            + F.day("slot_start")
        )
        self.table = KeyedTable(
            output / "success_history", _SCHEMA, superseding, day_key
        )

    def record(self, topic_notices: DataFrame, days: DayRange) -> None:
        """Write five-second snapshots for the given days, which the notices must fully cover."""
        notices = topic_notices.filter(
            days.include(period_label(F.col("sent_at"), "day"))
        )
        measures = notice_measures(
            notices, F.col("sent_at").alias("slot_start"), "province"
        )
        snapshots = _aggregate_by_slot(measures, SNAPSHOT_INTERVAL, "total", "success")
        self.table.upsert(snapshots.withColumn("snapshots", F.lit(1).cast("bigint")))

    def compact(self, cutoff: date) -> None:
        """Roll up snapshots before ``cutoff`` into hourly rows. No-op if there are none."""
        is_old = F.col("slot_start") < timestamp_ntz_literal(
            datetime.combine(cutoff, time.min)
        )
        snapshots = self.read().filter(is_old & (F.col("slot_seconds") < HOUR.seconds))
        if not snapshots.isEmpty():
            self.table.upsert(
                _aggregate_by_slot(snapshots, HOUR, "snapshots", "total", "success")
            )

    def read(self) -> DataFrame:
        """Return the full history. ``snapshots`` counts the five-second snapshots in each row."""
        return self.table.read()


def _aggregate_by_slot(
    df: DataFrame, interval: timedelta, *count_cols: str
) -> DataFrame:
    """Sum counts per province and window. The rate is derived from the sums, never other rates."""
    start = slot_start(slot_number(F.col("slot_start"), interval), interval).alias(
        "slot_start"
    )
    totals = df.groupBy(start, "province").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    rate = rounded_percent(F.col("success"), F.col("total"), 1)
    return totals.withColumns(
        {"slot_seconds": F.lit(interval.seconds), "success_rate": rate}
    )
