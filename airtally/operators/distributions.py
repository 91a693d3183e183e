"""Exact ranks and percentiles of groups that are too large to sort in one task.

Rows are first counted per distinct value, and the values are bucketed into narrow ranges. A
running sum over a group's few hundred ranges gives the row count below each range. A second
running sum within each range, distributed across tasks, completes the rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.numbers import magnitude_bucket, integer_divide


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return cumulative row counts, with one row per group and distinct value.

    Each row has the value's ``occurrences``, the rows ``at_or_below`` it and the ``group_size``.
    Keys and values must not be null.
    """
    counts = _value_counts(df, keys, value_col)
    ranked = _add_cumulative_counts(
        counts, _summarize_ranges(counts, keys, value_col), keys, value_col
    )
    return ranked.select(*keys, value_col, "occurrences", "at_or_below", "group_size")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute each group's ``group_size``, ``mean`` and one ``p<percent>`` column per percent.

    A percentile is the smallest value with at least that percentage of the group at or below
    it, so ``p100`` is the maximum. Only the ranges that contain a percentile are sorted.
    """
    counts = _value_counts(df, keys, value_col)
    first_rank = F.col("below") + 1
    last_rank = F.col("below") + F.col("range_size")
    target_ranks = F.array(*(_percentile_rank(percent) for percent in percents))
    ranges = _summarize_ranges(counts, keys, value_col).filter(
        F.exists(target_ranks, lambda r: r.between(first_rank, last_rank))
    )
    return (
        _add_cumulative_counts(counts, ranges, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("group_size").alias("group_size"),
            F.max("mean").alias("mean"),
            *(_percentile(value_col, percent) for percent in percents),
        )
    )


def _percentile(value_col: str, percent: int) -> Column:
    reaches_rank = F.col("at_or_below") >= _percentile_rank(percent)
    return F.min(F.when(reaches_rank, F.col(value_col))).alias(f"p{percent}")


def _percentile_rank(percent: int) -> Column:
    return integer_divide(F.col("group_size") * percent + 99, 100)


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    return counts.withColumn("value_range", magnitude_bucket(F.col(value_col)))


def _summarize_ranges(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    ranges = counts.groupBy(*keys, "value_range").agg(
        F.sum("occurrences").alias("range_size"),
        F.sum(F.col(value_col).cast("double") * F.col("occurrences")).alias(
            "range_sum"
        ),
    )
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("range_size").over(group_window)
    return ranges.withColumns(
        {
            "below": F.sum("range_size").over(group_window.orderBy("value_range"))
            - F.col("range_size"),
            "group_size": group_size,
            "mean": F.sum("range_sum").over(group_window) / group_size,
        }
    )


def _add_cumulative_counts(
    counts: DataFrame, ranges: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``at_or_below``. Join inputs share a shuffle; the window reuses the join's partitions."""
    range_window = Window.partitionBy(*keys, "value_range").orderBy(value_col)
    return counts.join(ranges.hint("shuffle_hash"), [*keys, "value_range"]).withColumn(
        "at_or_below", F.col("below") + F.sum("occurrences").over(range_window)
    )
