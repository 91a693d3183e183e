"""Readers for the service's text files: JSON Lines logs and the province list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from airtally.operators.provinces import province_lookup

# By default a file stream skips files that are a week older than the newest one it has seen.
_ANY_FILE_AGE = "36500d"

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# Pass as ``files_per_batch`` to process all available files in a single batch.
ALL_FILES = 2**31 - 1


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the UTF-8 files at a path into ``source_file`` and ``line`` columns."""
    if not path:
        raise ValueError("an input path is required")
    return _log_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_log_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each new log file once, with the same columns as :func:`read_log_files`."""
    return _log_lines(
        file_stream(spark, files_per_batch).text(path, recursiveFileLookup=True)
    )


def log_day_of(path_col: str) -> Column:
    """Extract the date from a ``log_day=YYYY-MM-DD`` directory in a file path, or return null."""
    return F.regexp_extract(path_col, "/log_day=([^/]+)/", 1).try_cast("date")


def read_province_file(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of the province file, with a ``line_no`` that sorts in file order.

    The ordering is independent of input splits. Files in a directory are ordered by name.
    """
    line_no = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return spark.read.text(path).select(
        line_no.alias("line_no"), F.col("value").alias("line")
    )


def load_provinces(spark: SparkSession, path: str) -> DataFrame:
    """Build the province lookup table, reading the province file only once."""
    return province_lookup(read_province_file(spark, path))


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time.

    Batches are limited to ``files_per_batch`` files if set, otherwise to :func:`batch_bytes`.
    """
    reader = spark.readStream.option("maxFileAge", _ANY_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", batch_bytes(spark))


def batch_bytes(spark: SparkSession) -> int:
    """Return a batch size in bytes that uses every core but limits reprocessing after a restart."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _log_lines(text: DataFrame) -> DataFrame:
    source_file = F.col("_metadata.file_path").alias("source_file")
    return text.select(source_file, F.col("value").alias("line"))
