"""Running totals in the key-field-amount format used by the dashboards' counter store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import PERIOD_WIDTHS, extract_period

COUNTER_KEY = ("counter_key", "counter_field")

# Maps each daily counter field to the measure it stores.
DAY_FIELDS = {
    "total": "total",
    "money": "money",
    "success": "success",
    "time": "time_ms",
}


def counters(hourly_totals: DataFrame) -> DataFrame:
    """Build the daily ``DAY_FIELDS`` counters and the hourly failure counters per province.

    ``hourly_totals`` holds the measures by hour and province. Zero-valued counters are kept.
    """
    failures = _counter(
        F.col("hour"), F.col("province"), F.col("total") - F.col("success")
    )
    increments = hourly_totals.select(
        F.inline(F.array(*_day_counters(extract_period("hour", "day")), failures))
    )
    return increments.groupBy(*COUNTER_KEY).agg(F.sum("amount").alias("amount"))


def summary_counters(summary: DataFrame) -> DataFrame:
    """Convert the daily summary to counter rows."""
    return summary.select(F.inline(F.array(*_day_counters(F.col("day")))))


def failure_counters(failures: DataFrame) -> DataFrame:
    """Convert failure counts per hour and province to counter rows."""
    counter = _counter(F.col("hour"), F.col("province"), F.col("failed"))
    return failures.select(F.inline(F.array(counter)))


def summary_of(stored_counters: DataFrame) -> DataFrame:
    """Pivot the daily counters into a daily summary. Missing fields default to 0."""
    pivoted = (
        _counters_at_grain(stored_counters, "day")
        .groupBy("day")
        .pivot("counter_field", list(DAY_FIELDS))
    )
    return pivoted.sum("amount").fillna(0).withColumnsRenamed(DAY_FIELDS)


def failures_of(stored_counters: DataFrame) -> DataFrame:
    """Extract failure counts per hour and province from the hourly counters."""
    column_mapping = {"counter_field": "province", "amount": "failed"}
    return _counters_at_grain(stored_counters, "hour").withColumnsRenamed(
        column_mapping
    )


def reconcile_counters(
    stored_counters: DataFrame, rebuilt_counters: DataFrame
) -> DataFrame:
    """Merge stored and rebuilt counters, returning each new ``amount`` and its ``previous`` value.

    ``action`` is inserted for rebuilt-only counters, kept for stored-only ones, else replaced.
    """
    joined = rebuilt_counters.join(
        stored_counters.withColumnRenamed("amount", "previous"),
        list(COUNTER_KEY),
        "full",
    )
    action = (
        F.when(F.isnull("previous"), "inserted")
        .when(F.isnull("amount"), "kept")
        .otherwise("replaced")
    )
    return joined.select(
        *COUNTER_KEY,
        F.coalesce("amount", "previous").alias("amount"),
        "previous",
        action.alias("action"),
    )


def _counters_at_grain(stored_counters: DataFrame, grain: str) -> DataFrame:
    grain_counters = stored_counters.filter(
        F.length("counter_key") == PERIOD_WIDTHS[grain]
    )
    return grain_counters.withColumnRenamed("counter_key", grain)


def _day_counters(day: Column) -> list[Column]:
    return [
        _counter(day, F.lit(name), F.col(measure))
        for name, measure in DAY_FIELDS.items()
    ]


def _counter(key: Column, field: Column, amount: Column) -> Column:
    return F.struct(
        key.alias("counter_key"),
        field.alias("counter_field"),
        amount.cast("double").alias("amount"),
    )
