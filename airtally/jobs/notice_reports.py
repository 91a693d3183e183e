"""Reports built from the typed notices table, which is far cheaper than reparsing the logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import MILLISECOND
from airtally.jobs.tables import NOTICES
from airtally.models.duration_mixture import fit_duration_mixture
from airtally.models.load_clusters import province_load_clusters
from airtally.operators import (
    durations,
    estimates,
    failures,
    indicators,
    orders,
    revenue,
)
from airtally.sinks.warehouse import Warehouse

Report = Callable[[DataFrame], DataFrame]


def read_stored_notices(
    warehouse: Warehouse, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Read stored notices in the schema the operators expect, pruning partitions by day.

    The table does not store the fee or end time of failed top-ups, so those values are null.
    """
    notices = warehouse.read(NOTICES).drop("paid", "load_id")
    if first_day:
        notices = notices.filter(F.col("day") >= first_day)
    if last_day:
        notices = notices.filter(F.col("day") <= last_day)
    masked_cols = {
        name: F.when(F.col("success"), F.col(name)) for name in ("fee", "duration_ms")
    }
    ended_at = F.col("started_at") + F.lit(MILLISECOND) * F.col("duration_ms")
    return notices.withColumns(masked_cols).withColumn("ended_at", ended_at)


def _make_indicator_report(indicator: Report) -> Report:
    return lambda notices: indicator(indicators.notice_measures(notices, "province"))


NOTICE_REPORTS: dict[str, Report] = {
    "daily_summary": _make_indicator_report(indicators.daily_summary),
    "hourly_province_failures": _make_indicator_report(
        indicators.hourly_province_failures
    ),
    "province_success_ranking": _make_indicator_report(indicators.province_success),
    "minute_paid_totals": _make_indicator_report(indicators.minute_paid_totals),
    "hourly_paid_totals": _make_indicator_report(indicators.hourly_paid_totals),
    "indicator_subtotals": _make_indicator_report(indicators.indicator_subtotals),
    "paid_amount_mix": revenue.paid_amount_mix,
    "repeated_notice_overcount": orders.repeated_notice_overcount,
    "duration_percentiles": durations.duration_percentiles,
    "slowest_topups": durations.slowest_topups,
    "peak_topups_in_flight": durations.peak_topups_in_flight,
    "province_success_trend": failures.province_success_trend,
    "failure_spike_hours": failures.failure_spike_hours,
    "outage_episodes": failures.outage_episodes,
    "approx_duration_percentiles": estimates.approx_duration_percentiles,
    "approx_distinct_orders": estimates.approx_distinct_orders,
    "approx_most_repeated_orders": estimates.approx_most_repeated_orders,
    "province_load_clusters": province_load_clusters,
    "duration_mixture_fit": fit_duration_mixture,
}
