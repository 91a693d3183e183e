"""Order-level aggregations over the requests and notices that share a request id.

Requests are matched to notices with a groupBy rather than a join. Partial aggregation reduces each
order to one row before the shuffle, so an order stuck in a retry loop does not become a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import extract_period
from airtally.operators.events import NOTICE, REQUEST


def order_lifecycle(events: DataFrame) -> DataFrame:
    """Return one row per order with its event counts and status.

    An order is ``succeeded`` if any notice succeeded, and ``failed`` if all its notices failed.
    Without a notice it is ``pending`` if a request was accepted, otherwise ``refused``. Fee and
    duration come from the successful notice that ended first, with ties broken by the lowest fee.
    """
    first_success = F.min(
        F.when(_is_successful(NOTICE), F.struct("duration_ms", "fee"))
    )
    status = (
        F.when(F.bool_or(_is_successful(NOTICE)), "succeeded")
        .when(F.bool_or(_is_kind(NOTICE)), "failed")
        .when(F.bool_or(_is_successful(REQUEST)), "pending")
        .otherwise("refused")
    )
    return events.groupBy("request_id").agg(
        F.count_if(_is_kind(REQUEST)).alias("requests"),
        F.count_if(_is_kind(NOTICE)).alias("notices"),
        status.alias("status"),
        first_success["fee"].alias("fee"),
        first_success["duration_ms"].alias("duration_ms"),
    )


def daily_order_funnel(events: DataFrame) -> DataFrame:
    """Count the orders per day that pass each funnel step and all preceding steps.

    ``orphans`` counts the orders that have a notice but no request.
    """
    steps = {
        "requested": _is_kind(REQUEST),
        "accepted": _is_successful(REQUEST),
        "notified": _is_kind(NOTICE),
        "succeeded": _is_successful(NOTICE),
        "paid": _is_successful(NOTICE) & (F.col("fee") != 0),
    }
    orders = events.groupBy("request_id").agg(
        *(F.bool_or(condition).alias(step) for step, condition in steps.items())
    )
    step_counts, passed_all_steps = [], F.lit(True)
    for step in steps:
        passed_all_steps &= F.col(step)
        step_counts.append(F.count_if(passed_all_steps).alias(step))
    return orders.groupBy(extract_period("request_id", "day")).agg(
        *step_counts, F.count_if(~F.col("requested")).alias("orphans")
    )


def fee_mismatches(events: DataFrame) -> DataFrame:
    """Return orders whose highest charged fee differs from their highest accepted request fee."""
    fees = (
        events.filter(F.col("success") & F.isnotnull("fee"))
        .groupBy("request_id")
        .agg(
            F.max(F.when(_is_kind(REQUEST), F.col("fee"))).alias("requested"),
            F.max(F.when(_is_kind(NOTICE), F.col("fee"))).alias("charged"),
        )
    )
    return fees.filter(F.col("requested") != F.col("charged")).withColumn(
        "difference", F.col("charged") - F.col("requested")
    )


def repeated_notice_overcount(notices: DataFrame) -> DataFrame:
    """Compare the raw daily totals with the totals deduplicated by order."""
    charged_fee = F.when(F.col("success"), F.col("fee"))
    orders = notices.groupBy("request_id").agg(
        F.count("*").alias("notices"),
        F.count_if("success").alias("successes"),
        F.sum(charged_fee).alias("money"),
        F.max(charged_fee).alias("highest_fee"),
    )
    has_success = F.col("successes") > 0
    return orders.groupBy(extract_period("request_id", "day")).agg(
        F.sum("notices").alias("notices"),
        F.count("*").alias("orders"),
        F.count_if(has_success & (F.col("successes") < F.col("notices"))).alias(
            "conflicting"
        ),
        (F.sum("successes") - F.count_if(has_success)).alias("extra_successes"),
        F.zeroifnull(F.sum("money")).alias("money"),
        F.zeroifnull(F.sum("highest_fee")).alias("money_once"),
    )


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _is_successful(kind: str) -> Column:
    return _is_kind(kind) & F.col("success")
