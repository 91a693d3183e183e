"""Reconcile the log files with the topic and measure the resulting drift in the live totals.

Duplicate lines are pre-aggregated before comparison, so a resend loop does not create a hot key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import checkpoint_to_shared_storage
from airtally.functions.text import digest
from airtally.operators.indicators import daily_summary, notice_measures

_COPIES_PER_CHUNK = 10_000


def reconcile_log_with_topic(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the lines whose counts differ between the log files and the topic.

    Both sources are counted in one aggregation, so duplicates are combined before the shuffle.
    """
    log_lines = log.select("line", F.lit(True).alias("logged"))
    topic_lines = messages.select("payload", F.lit(False)).filter(
        F.isnotnull("payload")
    )
    counts = (
        log_lines.union(topic_lines)
        .groupBy("line")
        .agg(
            F.count_if("logged").alias("log_copies"),
            F.count_if(~F.col("logged")).alias("topic_copies"),
        )
    )
    log_copies = F.col("log_copies")
    topic_copies = F.col("topic_copies")
    verdict = (
        F.when(topic_copies < log_copies, "lost")
        .when(log_copies == 0, "foreign")
        .otherwise("doubled")
    )
    return counts.filter(log_copies != topic_copies).withColumn("verdict", verdict)


def find_missing_lines(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one ``line`` row for each logged copy that is missing from the topic.

    Copies are generated in chunks, so no single task has to explode millions of rows for one line.
    """
    missing_count = F.col("log_copies") - F.col("topic_copies")
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    # An explicit partition count stops AQE from coalescing chunks that are small until exploded.
    num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        reconcile_log_with_topic(log, messages)
        .filter(missing_count > 0)
        .select(
            "line",
            F.explode(F.sequence(missing_count, F.lit(1), -chunk_size)).alias(
                "remaining"
            ),
        )
        .repartition(num_partitions, "line", "remaining")
    )
    copies = F.array_repeat(F.lit(True), F.least("remaining", chunk_size).cast("int"))
    return chunks.select("line", F.explode(copies)).select("line")


def audit_log_file_delivery(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each log file's lines that are missing from the topic, including duplicates.

    ``verdict`` is complete if every line arrived, missing if none of the lines exclusive to the
    file arrived, and partial otherwise. A lost copy of a line shared by several files, such as an
    empty line, cannot be traced to its file. The shortfall is allocated first to the file with the
    highest loss rate among its exclusive lines, then by gateway and day. A file with no exclusive
    lines is missing only if its allocated shortfall covers all its lines.
    """
    file_keys = ["gateway", "log_day"]
    line_counts = checkpoint_to_shared_storage(_count_missing_copies(log, messages))
    copies = F.col("copies")
    shortfall = F.col("shortfall")
    is_exclusive = F.isnull("digest")

    def sum_exclusive(count: Column) -> Column:
        return F.sum(F.when(is_exclusive, count)).over(Window.partitionBy(*file_keys))

    with_loss_rate = line_counts.withColumn(
        "loss", F.zeroifnull(sum_exclusive(shortfall) / sum_exclusive(copies))
    )
    digest_window = Window.partitionBy(
        "digest", F.when(is_exclusive, F.struct(*file_keys))
    )
    preceding_copies = (
        F.sum(copies).over(digest_window.orderBy(F.desc("loss"), *file_keys)) - copies
    )
    allocated_shortfall = F.least(
        copies, F.greatest(shortfall - preceding_copies, F.lit(0))
    )
    file_totals = (
        with_loss_rate.withColumn("charged", allocated_shortfall)
        .groupBy(*file_keys, "loss")
        .agg(F.sum(copies).alias("line_count"), F.sum("charged").alias("undelivered"))
    )
    verdict = (
        F.when(F.col("undelivered") == 0, "complete")
        .when(
            (F.col("loss") == 1) | (F.col("undelivered") == F.col("line_count")),
            "missing",
        )
        .otherwise("partial")
    )
    return file_totals.withColumn("verdict", verdict).drop("loss")


def _count_missing_copies(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each shared line's ``copies`` per file and its ``shortfall`` across all files.

    Lines exclusive to a file are aggregated into one row with a null ``digest``.
    """
    file_keys = ["gateway", "log_day"]
    is_logged = F.col("logged")
    digest_window = Window.partitionBy("digest")
    log_digests = log.select(digest("line"), F.lit(True).alias("logged"), *file_keys)
    topic_digests = messages.select(digest("payload"), F.lit(False).alias("logged"))
    counts = (
        log_digests.unionByName(topic_digests, allowMissingColumns=True)
        .groupBy(*log_digests.columns)
        .count()
    )
    count_diff = F.sum(
        F.when(is_logged, F.col("count")).otherwise(-F.col("count"))
    ).over(digest_window)
    is_shared = F.count_if(is_logged).over(digest_window) > 1
    return (
        counts.withColumns(
            {"shortfall": F.greatest(count_diff, F.lit(0)), "shared": is_shared}
        )
        .filter(is_logged)
        .groupBy(*file_keys, F.when(F.col("shared"), F.col("digest")).alias("digest"))
        .agg(F.sum("count").alias("copies"), F.sum("shortfall").alias("shortfall"))
    )


def live_total_drift(log_notices: DataFrame, topic_notices: DataFrame) -> DataFrame:
    """Return the daily log totals and each measure's drift (topic total minus log total)."""
    log_summary, topic_summary = (
        daily_summary(notice_measures(df)) for df in (log_notices, topic_notices)
    )
    columns = []
    for measure in ("total", "success", "money"):
        log_total = F.zeroifnull(log_summary[measure])
        topic_total = F.zeroifnull(topic_summary[measure])
        columns += [
            log_total.alias(measure),
            (topic_total - log_total).alias(f"{measure}_drift"),
        ]
    return log_summary.join(topic_summary, "day", "full").select("day", *columns)
