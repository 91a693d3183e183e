"""Detection of inactivity gaps: periods in which no notice was sent for a province.

Send times are sessionized into *spans*, from ``first_at`` to ``last_at``, with no internal gap over
``max_gap``. Spans can be merged in any order, and the inactivity gaps are what remains between them.
The span count scales with the time range rather than traffic, so a busy province is not a hot key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import slot_number


def activity_spans(messages: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build a span per ``province`` and ``sent_at`` slot; no gap in a slot exceeds ``max_gap``."""
    slot = slot_number(F.col("sent_at"), max_gap).alias("slot")
    bounds = F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at")
    return messages.groupBy("province", slot).agg(*bounds).drop("slot")


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each province's spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("province").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("resumes", F.col("first_at") - prev_max_end > F.lit(max_gap))
        .withColumn("span", F.count_if("resumes").over(window))
        .groupBy("province", "span")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .drop("span")
    )


def find_inactivity_gaps(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return each gap over ``max_gap`` after a merged span, from ``last_seen`` to ``resumed_at``.

    A province's trailing gap has a null ``resumed_at`` and is measured to the latest ``last_at``
    across all spans. Spans with a null province only contribute to that timestamp.
    """
    next_start = F.lead("first_at").over(
        Window.partitionBy("province").orderBy("first_at")
    )
    gaps = spans.filter(F.isnotnull("province")).select(
        "province", F.col("last_at").alias("last_seen"), next_start.alias("resumed_at")
    )
    latest_end = spans.agg(F.max("last_at")).scalar()
    return gaps.filter(
        F.coalesce("resumed_at", latest_end) - F.col("last_seen") > F.lit(max_gap)
    )
