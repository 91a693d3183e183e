"""Plans for order outcomes and top-up durations."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import durations, orders
from airtally.plans.events_sql import LOG_EVENTS_SQL
from airtally.sources.dataset import Dataset


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as succeeded, failed, refused or pending."""
    return orders.order_lifecycle(Dataset(spark, data_dir).order_events())


ORDER_LIFECYCLE_SQL = f"""{LOG_EVENTS_SQL},
first_success AS (
    SELECT request_id, fee, duration_ms FROM notices WHERE ok
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ended_at, fee) = 1
),
counts AS (
    SELECT request_id, count(*) FILTER (service = 'request') AS requests,
        count(*) FILTER (service = 'notice') AS notices, bool_or(ok) AS any_ok
    FROM order_events GROUP BY request_id
)
SELECT request_id, requests, notices,
    CASE WHEN fee IS NOT NULL THEN 'succeeded' WHEN notices > 0 THEN 'failed'
        WHEN any_ok THEN 'pending' ELSE 'refused' END AS status,
    fee, duration_ms
FROM counts LEFT JOIN first_success USING (request_id)
"""


def daily_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day at each funnel stage, from request to payment."""
    return orders.daily_order_funnel(Dataset(spark, data_dir).order_events())


DAILY_ORDER_FUNNEL_SQL = f"""{LOG_EVENTS_SQL},
progress AS (
    SELECT DISTINCT day, request_id,
        CASE
            WHEN request_id NOT IN (SELECT request_id FROM requests) THEN 0
            WHEN request_id NOT IN (SELECT request_id FROM requests WHERE ok) THEN 1
            WHEN request_id NOT IN (SELECT request_id FROM notices) THEN 2
            WHEN request_id NOT IN (SELECT request_id FROM notices WHERE ok) THEN 3
            WHEN request_id NOT IN (SELECT request_id FROM notices WHERE charged <> 0) THEN 4
            ELSE 5
        END AS steps
    FROM order_events
)
SELECT day, count(*) FILTER (steps >= 1) AS requested, count(*) FILTER (steps >= 2) AS accepted,
    count(*) FILTER (steps >= 3) AS notified, count(*) FILTER (steps >= 4) AS succeeded,
    count(*) FILTER (steps >= 5) AS paid, count(*) FILTER (steps = 0) AS orphans
FROM progress GROUP BY day
"""


def fee_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose charged amount differs from the requested amount."""
    return orders.fee_mismatches(Dataset(spark, data_dir).order_events())


FEE_MISMATCHES_SQL = f"""{LOG_EVENTS_SQL}
SELECT request_id, requested, charged, charged - requested AS difference
FROM (SELECT request_id, max(fee) AS requested FROM requests WHERE ok GROUP BY request_id)
JOIN (SELECT request_id, max(fee) AS charged FROM notices WHERE ok GROUP BY request_id)
    USING (request_id)
WHERE requested <> charged
"""


def repeated_notice_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and conflicting notices inflate daily order counts and amounts."""
    return orders.repeated_notice_overcount(Dataset(spark, data_dir).notices())


REPEATED_NOTICE_OVERCOUNT_SQL = f"""{LOG_EVENTS_SQL},
marked AS (
    SELECT *, min(ok) OVER one_order <> max(ok) OVER one_order AS in_conflict,
        row_number() OVER (one_order ORDER BY ok DESC, charged DESC) = 1 AS is_highest
    FROM notices WINDOW one_order AS (PARTITION BY request_id)
)
SELECT day, count(*) AS notices, count(DISTINCT request_id) AS orders,
    count(DISTINCT request_id) FILTER (in_conflict) AS conflicting,
    count(*) FILTER (ok AND NOT is_highest) AS extra_successes,
    sum(charged) AS money, sum(charged) FILTER (is_highest) AS money_once
FROM marked GROUP BY day
"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of top-up duration per day and province."""
    return durations.duration_percentiles(Dataset(spark, data_dir).province_notices())


DURATION_PERCENTILES_SQL = f"""{LOG_EVENTS_SQL},
ranked AS (
    SELECT day, province, duration_ms,
        100 * count(*) OVER (peers ORDER BY duration_ms) // count(*) OVER peers AS reached
    FROM notices WHERE ok WINDOW peers AS (PARTITION BY day, province)
)
SELECT day, province, count(*) AS success, avg(duration_ms) AS mean_ms,
    min(duration_ms) FILTER (reached >= 50) AS p50_ms,
    min(duration_ms) FILTER (reached >= 95) AS p95_ms,
    min(duration_ms) FILTER (reached >= 99) AS p99_ms,
    max(duration_ms) AS max_ms
FROM ranked GROUP BY ALL
"""


def slowest_topups(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` slowest successful top-ups for each province."""
    return durations.slowest_topups(Dataset(spark, data_dir).province_notices(), n)


SLOWEST_TOPUPS_SQL = f"""{LOG_EVENTS_SQL}
SELECT province,
    row_number() OVER (PARTITION BY province ORDER BY longest DESC, request_id)::INT AS position,
    request_id, longest AS duration_ms
FROM (SELECT province, request_id, max(duration_ms) AS longest FROM notices WHERE ok GROUP BY ALL)
QUALIFY position <= 10
"""


def peak_topups_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent top-ups per hour across the whole service."""
    return durations.peak_topups_in_flight(Dataset(spark, data_dir).notices())


PEAK_TOPUPS_IN_FLIGHT_SQL = f"""{LOG_EVENTS_SQL},
topups AS (
    SELECT request_id, hour, started_at, min(ended_at) AS first_end
    FROM notices WHERE ok GROUP BY ALL HAVING first_end > started_at
),
levels AS (
    SELECT a.request_id, a.hour, a.started_at, count(*) AS in_flight
    FROM topups a JOIN topups b ON b.started_at <= a.started_at AND a.started_at < b.first_end
    GROUP BY ALL
)
SELECT hour, count(*) AS started, max(in_flight) AS peak,
    first(started_at ORDER BY in_flight DESC, started_at) AS peak_at
FROM levels GROUP BY hour
"""
