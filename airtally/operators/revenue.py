"""Revenue breakdown by top-up amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.distributions import cumulative_counts


def paid_amount_mix(notices: DataFrame) -> DataFrame:
    """Return paid order count, revenue and cumulative order share per province and fee."""
    paid_notices = notices.filter(F.col("success") & (F.col("fee") != 0))
    return cumulative_counts(paid_notices, ["province"], "fee").select(
        "province",
        "fee",
        F.col("occurrences").alias("paid"),
        (F.col("fee") * F.col("occurrences")).alias("money"),
        (F.col("at_or_below") / F.col("group_size")).alias("cumulative_share"),
    )
