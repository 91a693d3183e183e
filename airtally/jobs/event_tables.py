"""Load text files into typed tables so downstream jobs do not have to parse them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs.intake import load_events
from airtally.jobs.tables import NOTICES, PROVINCES, REQUESTS
from airtally.operators.events import NOTICE, REQUEST
from airtally.operators.provinces import province_dimension, with_province
from airtally.sinks.loads import Load
from airtally.sinks.warehouse import ParquetWarehouse
from airtally.sources.files import load_provinces, read_province_file


def load_province_table(
    spark: SparkSession, province_file: str, warehouse: ParquetWarehouse
) -> None:
    """Load the province dimension (one name per code), replacing the file's previous load."""
    lines = read_province_file(spark, province_file)
    dimension = province_dimension(lines).withColumn("table", F.lit(PROVINCES.name))
    warehouse.replace_load(Load.of(province_file, lines), dimension, PROVINCES)


def load_notices(
    spark: SparkSession,
    input_path: str,
    province_file: str,
    warehouse: ParquetWarehouse,
) -> None:
    """Load notices from log files into the notice table using :func:`load_events`.

    A failed top-up is stored with a fee and a duration of 0.
    """
    provinces = load_provinces(spark, province_file)
    charged_fee = F.when(F.col("success"), F.col("fee")).otherwise(0.0)

    def enrich(notices: DataFrame) -> DataFrame:
        return with_province(notices, provinces).withColumns(
            {
                "fee": charged_fee,
                "paid": charged_fee != 0,
                "duration_ms": F.zeroifnull("duration_ms"),
            }
        )

    load_events(input_path, NOTICE, enrich, warehouse, NOTICES)


def load_requests(
    spark: SparkSession,
    input_path: str,
    province_file: str,
    warehouse: ParquetWarehouse,
) -> None:
    """Load requests from log files into the request table using :func:`load_events`."""
    provinces = load_provinces(spark, province_file)

    def enrich(requests: DataFrame) -> DataFrame:
        return with_province(requests, provinces)

    load_events(input_path, REQUEST, enrich, warehouse, REQUESTS)
