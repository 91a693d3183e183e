"""The daily report that ranks provinces by failed top-up requests."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs.intake import validated_events
from airtally.jobs.tables import FAILURE_REPORT
from airtally.operators.events import REQUEST
from airtally.operators.indicators import daily_failure_ranking, daily_request_counts
from airtally.operators.provinces import with_province
from airtally.sinks.warehouse import ParquetWarehouse, Warehouse
from airtally.sources.files import load_provinces


def report_day(day: str) -> str:
    """Validate and return a yyyyMMdd day. Any other format would match no requests."""
    if not re.fullmatch("[0-9]{8}", day or ""):
        raise ValueError(f"the day must be given as yyyyMMdd, not {day!r}")
    return day


def run_failure_report(
    spark: SparkSession,
    input_path: str,
    day: str,
    province_file: str,
    warehouse: ParquetWarehouse,
    *,
    reports: Warehouse | None = None,
    n: int | None = None,
) -> None:
    """Add one day's ranking to the failure report, from the log files at ``input_path``.

    Requests are assigned to a day by order start time, regardless of source file. Invalid lines
    are quarantined in ``warehouse``. The report is also written there, unless ``reports``
    specifies another destination, such as a database.
    """
    predicate = (F.col("kind") == REQUEST) & (F.col("day") == report_day(day))
    columns = ["day", "province_code", "success"]
    with validated_events(spark, input_path, warehouse, predicate, columns) as requests:
        enriched_requests = with_province(
            requests, load_provinces(spark, province_file)
        )
        write_failure_report(enriched_requests, reports or warehouse, n)


def write_failure_report(
    requests: DataFrame, reports: Warehouse, n: int | None = None
) -> None:
    """Write the top ``n`` provinces (all by default) for each day in ``requests``.

    Existing rankings are overwritten for those days only. ``requests`` may come from raw logs
    or from the request table, where filtering on ``day`` enables partition pruning.
    """
    reports.replace(
        FAILURE_REPORT, daily_failure_ranking(daily_request_counts(requests), n)
    )
