"""The province dimension and the lookup that enriches events with province names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.lookups import materialize_lookup

# Fallback name ("unknown") shown in reports for codes missing from the province file.
UNKNOWN_PROVINCE = "未知"


def province_dimension(lines: DataFrame) -> DataFrame:
    """Parse ``code name`` lines into one ``province`` per ``province_code``.

    Lines are split on single spaces and extra tokens are ignored as comments. Lines missing a code
    or a name are dropped. For duplicate codes, the line with the highest ``line_no`` is kept.
    """
    tokens = F.split("line", " ")
    return (
        lines.select(
            "line_no",
            F.get(tokens, 0).alias("province_code"),
            F.get(tokens, 1).alias("province"),
        )
        .filter((F.col("province_code") != "") & (F.col("province") != ""))
        .groupBy("province_code")
        .agg(F.max_by("province", "line_no").alias("province"))
    )


def province_lookup(lines: DataFrame) -> DataFrame:
    """Materialize the province dimension once for use in :func:`with_province`."""
    return materialize_lookup(province_dimension(lines))


def with_province(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add a ``province`` column by joining on ``province_code``; no row is added or dropped."""
    return df.join(provinces, "province_code", "left").withColumn(
        "province", F.coalesce("province", F.lit(UNKNOWN_PROVINCE))
    )
