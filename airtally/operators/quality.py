"""Data quality checks on the logs: malformed and duplicate lines, fields, codes and timestamps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from airtally.functions.text import digest
from airtally.operators.events import (
    NOTICE,
    OTHER,
    REJECTED,
    REQUEST,
    parse_events,
    classify_service,
)
from airtally.operators.json_lines import with_json_object


def log_file_audit(log: DataFrame) -> DataFrame:
    """Count the lines of each kind, and the duplicates, in each gateway's daily file.

    The shuffle is keyed by each line's digest, which spreads even one huge file over all tasks.
    """
    file_keys = ["gateway", "log_day"]
    grouped_by_digest = parse_events(log).groupBy(*file_keys, "kind", digest("line"))
    line_counts = grouped_by_digest.agg(F.count("*").alias("copies"))
    kinds = {
        "notices": NOTICE,
        "requests": REQUEST,
        "other_services": OTHER,
        "rejected": REJECTED,
    }
    return line_counts.groupBy(*file_keys).agg(
        F.sum("copies").alias("line_count"),
        *(
            _sum_if(F.col("kind") == kind, "copies").alias(name)
            for name, kind in kinds.items()
        ),
        F.sum(F.col("copies") - 1).alias("repeated"),
    )


def log_field_profile(log: DataFrame) -> DataFrame:
    """Count how often each top-level field is present, null or absent, per service.

    Lines are pre-aggregated by *layout* (field names and null flags), so fields are exploded for
    the few distinct layouts rather than for every line. As in the parser, a duplicate key takes
    its last value.
    """
    fields = F.col("fields")
    map_schema = MapType(StringType(), StringType())
    # Drop lines that are not JSON objects with explode; a filter would parse each line again.
    json_objects = with_json_object(log, "line", map_schema, "object").select(
        "log_day",
        F.explode(F.when(F.isnotnull("object"), F.array("object"))).alias("fields"),
    )
    names = F.reverse(F.map_keys(fields))
    values = F.reverse(F.map_values(fields))
    layout_counts = json_objects.groupBy(
        classify_service(_lookup_value(F.lit("serviceName"), names, values)).alias(
            "service"
        ),
        names.alias("names"),
        F.transform(values, F.isnull).alias("nulls"),
    ).agg(F.count("*").alias("lines"), *_day_range_aggs("log_day", "log_day"))
    # Add a null sentinel field to every layout; its row holds the service's total object count.
    fields_with_sentinel = F.concat(F.array_distinct("names"), F.array(F.lit(None)))
    is_null = _lookup_value(F.col("field"), F.col("names"), F.col("nulls"))
    profile = (
        layout_counts.withColumn("field", F.explode(fields_with_sentinel))
        .groupBy("service", "field")
        .agg(
            F.sum("lines").alias("present"),
            _sum_if(is_null, "lines").alias("null_values"),
            *_day_range_aggs("first_day", "last_day"),
        )
    )
    absent_count = F.max("present").over(Window.partitionBy("service")) - F.col(
        "present"
    )
    return (
        profile.withColumn("absent", absent_count)
        .filter(F.isnotnull("field"))
        .select(
            "service",
            "field",
            "present",
            "null_values",
            "absent",
            "first_day",
            "last_day",
        )
    )


def unknown_province_codes(events: DataFrame, provinces: DataFrame) -> DataFrame:
    """Summarize traffic for codes missing from the lookup. Null codes count as empty strings."""
    is_notice = F.col("kind") == NOTICE
    code_stats = events.groupBy(
        F.coalesce("province_code", F.lit("")).alias("province_code")
    ).agg(
        F.count_if(is_notice).alias("notices"),
        F.count_if(~is_notice).alias("requests"),
        _sum_if(is_notice & F.col("success"), "fee").alias("money"),
        *_day_range_aggs("log_day", "log_day"),
    )
    return code_stats.join(provinces, "province_code", "left_anti")


def gateway_clock_errors(notices: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Count notices with invalid timestamps per gateway, by error type.

    A start time is ``unreal`` if it is not a valid timestamp, ``ahead`` if it is after its file's
    day and ``behind`` if over ``max_age_days`` earlier. ``reversed`` notices end before they start.
    """
    age_days = F.datediff("log_day", F.to_date("started_at"))
    return notices.groupBy("gateway").agg(
        F.count("*").alias("notices"),
        F.count_if(F.isnull("started_at")).alias("unreal"),
        F.count_if(age_days < 0).alias("ahead"),
        F.count_if(age_days > max_age_days).alias("behind"),
        F.count_if(F.col("ended_at") < F.col("started_at")).alias("reversed"),
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def _day_range_aggs(first_day_col: str, last_day_col: str) -> list[Column]:
    return [
        F.min(first_day_col).alias("first_day"),
        F.max(last_day_col).alias("last_day"),
    ]


def _lookup_value(key: Column, keys: Column, values: Column) -> Column:
    """Return the value at the first index of ``key`` in ``keys``, or null if it is not found."""
    return F.get(values, (F.array_position(keys, key) - 1).cast("int"))
