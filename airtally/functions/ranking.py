"""Ranking and top-N expressions for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def rank_position(
    rank_by: str, tiebreaker: str, partition_by: Sequence[str] = ()
) -> Column:
    """Rank rows from 1 by ``rank_by`` descending, then ``tiebreaker`` ascending by code point."""
    window = Window.partitionBy(*partition_by).orderBy(F.desc(rank_by), tiebreaker)
    return F.row_number().over(window).alias("position")


def is_in_top_n(n: int | None) -> Column:
    """Check whether a row's position is in the top ``n``; always true if ``n`` is None."""
    if n is None:
        return F.lit(True)
    if n < 1:
        raise ValueError(f"the number of positions to keep must be positive, not {n}")
    return F.col("position") <= n
