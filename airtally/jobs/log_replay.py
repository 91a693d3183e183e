"""Publish stored log files to the topic to seed or backfill the streaming jobs' input."""

from pyspark.sql import SparkSession

from airtally.operators.delivery import find_missing_lines
from airtally.sources.files import read_log_files
from airtally.sources.topics import Topic


def replay_log(spark: SparkSession, input_path: str, destination: Topic) -> None:
    """Publish each log line as an unkeyed message, in parallel from the executors.

    Lines are not parsed: malformed, empty and duplicate lines are sent unchanged, so consumers
    receive exactly what the gateways wrote.
    """
    destination.publish(read_log_files(spark, input_path))


def resend_missing_lines(
    spark: SparkSession, input_path: str, topic: Topic, destination: Topic | None = None
) -> None:
    """Publish only the log lines that are missing from the topic.

    Replaying whole files would double-count delivered lines in the live totals. Messages already
    delivered from these files must still be within the topic's retention. If ``destination`` is
    set, the missing lines are published there instead.
    """
    (destination or topic).publish(
        find_missing_lines(read_log_files(spark, input_path), topic.read(spark))
    )
