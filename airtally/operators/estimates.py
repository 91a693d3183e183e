"""Estimates from mergeable sketches: one pass over the notices, shuffling only the sketches.

Each task builds sketches for its partition. A group's sketches are merged in ``_MERGE_BUCKETS``
separate tasks before the final merge, so no task receives one from every input split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.durations import SLA_PERCENTILES
from airtally.operators.indicators import ALL

_MERGE_BUCKETS = 64

# HyperLogLog with 2^14 registers has a standard error of 0.8 percent.
_HLL_LOG2_REGISTERS = 14

# A KLL sketch of this size has a rank error under 0.1 percent, and is exact for fewer values.
_KLL_SIZE = 4096


def approx_duration_percentiles(notices: DataFrame) -> DataFrame:
    """Estimate duration percentiles per day and overall, with a rank error within 0.5 percent."""
    sketches = (
        notices.filter("success")
        .withColumn("lane", _merge_bucket())
        .groupBy("day", "lane")
        .agg(
            F.count("*").alias("success"),
            F.kll_sketch_agg_bigint("duration_ms", _KLL_SIZE).alias("sketch"),
        )
    )
    merged = sketches.rollup("day").agg(
        F.sum("success").alias("success"),
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )
    return merged.select(
        F.coalesce("day", F.lit(ALL)).alias("period"),
        "success",
        *(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
                f"p{percent}_ms"
            )
            for percent in SLA_PERCENTILES
        ),
    )


def approx_distinct_orders(notices: DataFrame) -> DataFrame:
    """Count notices and distinct orders (within 5 percent) per day and province, with subtotals."""
    sketches = notices.groupBy("day", "province").agg(
        F.count("*").alias("notices"),
        F.hll_sketch_agg("request_id", _HLL_LOG2_REGISTERS).alias("sketch"),
    )
    totals = sketches.cube("day", "province").agg(
        F.sum("notices").alias("notices"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("orders"),
    )
    return totals.fillna(ALL, ["day", "province"])


def approx_most_repeated_orders(notices: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every order with at least ``share`` of all notices, and none below ``share / 2``.

    A frequent-items sketch that tracks ``m`` items has an error of at most ``3.5 / m`` of all rows.
    The sketch is sized to keep that error below ``share / 4``, and the reporting threshold is
    ``0.75 * share``, so both guarantees always hold.
    """
    max_items_tracked = int(16 / share)
    num_candidates = int(2 / share)
    sketches = (
        notices.withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(
            F.count("*").alias("notices"),
            F.expr(f"approx_top_k_accumulate(request_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Without a grouping key, Spark would combine an empty set of sketches too, which fails.
    merged = sketches.groupBy(F.lit(ALL)).agg(
        F.sum("notices").alias("all_notices"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    frequent_items = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {num_candidates})")
    )
    return merged.select(
        frequent_items.alias("request_id", "notices"), "all_notices"
    ).filter(F.col("notices") >= 0.75 * share * F.col("all_notices"))


def _merge_bucket() -> Column:
    return F.spark_partition_id() % _MERGE_BUCKETS
