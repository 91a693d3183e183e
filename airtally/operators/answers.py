"""Match requests to the response notices sent for the same order within a time window.

Joining on the order id would produce a Cartesian product of resent requests and their duplicate
notices. Instead, both are unioned and sorted by time per order, and each request is checked only
against the latest notice up to its deadline. Hot keys (orders stuck in a resend loop) are salted
to spread them across tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import slot_number
from airtally.operators.estimates import approx_most_repeated_orders

_HOT_KEY_MIN_MESSAGES = 1000
_SALT_BUCKETS = 256


def downsample_responses(responses: DataFrame, timeout: timedelta) -> DataFrame:
    """Keep only the earliest and latest ``sent_at`` per order and time bucket.

    A bucket is no longer than a request's match window. If any response in a bucket falls in that
    window, so does the earliest or the latest, so no matches are lost.
    """
    endpoints = F.array_distinct(F.array(F.min("sent_at"), F.max("sent_at")))
    return (
        responses.groupBy("request_id", slot_number(F.col("sent_at"), 2 * timeout))
        .agg(endpoints.alias("ends"))
        .select("request_id", F.explode("ends").alias("sent_at"))
    )


def find_unanswered_requests(
    requests: DataFrame, responses: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the requests with no response within ``timeout`` before or after their ``sent_at``.

    Both inputs are read more than once, so they should be cached.
    """
    is_hot = _is_hot_key(
        requests.select("request_id").union(responses.select("request_id"))
    )
    salt = F.when(
        is_hot, F.pmod(F.hash("partition_id", "msg_offset"), _SALT_BUCKETS)
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, _SALT_BUCKETS - 1).otherwise(0))
    )
    salted_requests = requests.withColumns(
        {"lane": salt, "at": F.col("sent_at") + timeout}
    )
    salted_responses = (
        responses.filter(~is_hot)
        .unionByName(downsample_responses(responses.filter(is_hot), timeout))
        .withColumnRenamed("sent_at", "answered_at")
        .withColumns({"lane": all_salts, "at": F.col("answered_at")})
    )
    window = Window.partitionBy("request_id", "lane").orderBy("at")
    is_answered = F.max("answered_at").over(window) >= F.col("sent_at") - timeout
    return (
        salted_requests.unionByName(salted_responses, allowMissingColumns=True)
        .withColumn("answered", F.coalesce(is_answered, F.lit(False)))
        .filter(F.isnull("answered_at") & ~F.col("answered"))
        .select(*requests.columns)
    )


def _is_hot_key(messages: DataFrame) -> Column:
    """Return a predicate matching orders with enough messages to need salting.

    The sketch returns at most 1,000 orders. Which ones it selects affects only performance.
    """
    frequent_orders = approx_most_repeated_orders(messages)
    hot_orders = frequent_orders.filter(
        F.col("notices") >= _HOT_KEY_MIN_MESSAGES
    ).collect()
    return F.col("request_id").isin([order.request_id for order in hot_orders])
