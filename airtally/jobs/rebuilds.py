"""Backfill or repair the streaming indicator tables from stored notices.

Each day's files contain some late-arriving records from earlier days. A rebuild therefore takes
the ``days`` that its input fully covers and leaves all other days unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import checkpoint_to_shared_storage
from airtally.functions.clock import extract_period, period_label
from airtally.jobs.days import DayRange
from airtally.jobs.tables import (
    HOURLY_TOTALS,
    MINUTE_TOTALS,
    PROVINCE_SUCCESS,
    SNAPSHOT_HISTORY,
)
from airtally.operators import indicators
from airtally.operators.counters import COUNTER_KEY, reconcile_counters, counters
from airtally.operators.indicators import notice_measures
from airtally.sinks.counter_store import Counters
from airtally.sinks.warehouse import Warehouse


def append_province_success(
    notices: DataFrame, warehouse: Warehouse, n: int | None = None
) -> None:
    """Append the province ranking by order volume, optionally limited to the top ``n``."""
    ranking = indicators.province_success(notice_measures(notices, "province"), n=n)
    warehouse.append(PROVINCE_SUCCESS, ranking)


def append_hourly_totals(notices: DataFrame, warehouse: Warehouse) -> None:
    """Append the paid order count and amount for each clock hour."""
    warehouse.append(
        HOURLY_TOTALS, indicators.hourly_paid_totals(notice_measures(notices))
    )


def write_minute_totals(
    notices: DataFrame, warehouse: Warehouse, days: DayRange
) -> None:
    """Overwrite the totals per minute and province for the given days."""
    totals = indicators.minute_province_totals(_compute_measures(notices, days))
    warehouse.replace(
        MINUTE_TOTALS, totals.select("*", extract_period("minute", "day"))
    )


def write_snapshot_history(
    topic_notices: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    interval: str = "5 seconds",
) -> None:
    """Write the province ranking for each send-time window, overwriting the given days.

    The streaming job takes a snapshot per micro-batch, so its boundaries depend on processing
    speed. These snapshots use event time, so the same topic always produces the same history.
    """
    notices = topic_notices.filter(days.include(period_label(F.col("sent_at"), "day")))
    windowed = notices.withColumn("slot_start", F.window("sent_at", interval)["start"])
    measures = notice_measures(windowed, "slot_start", "province")
    history = indicators.province_success(measures, within=["slot_start"])
    warehouse.replace(
        SNAPSHOT_HISTORY, history.withColumn("slot_day", F.to_date("slot_start"))
    )


def rebuild_counters(notices: DataFrame, store: Counters, days: DayRange) -> DataFrame:
    """Recompute and overwrite the counters for the given days, leaving other days unchanged.

    Returns the action taken for each counter. The stream that writes to the store must be paused.
    """
    rebuilt = counters(
        indicators.hourly_province_totals(_compute_measures(notices, days))
    )
    repairs = checkpoint_to_shared_storage(reconcile_counters(store.read(), rebuilt))
    store.overwrite(
        repairs.filter(F.col("action") != "kept").select(*COUNTER_KEY, "amount")
    )
    return repairs


def _compute_measures(notices: DataFrame, days: DayRange) -> DataFrame:
    return notice_measures(notices.filter(days.include(F.col("day"))), "province")
