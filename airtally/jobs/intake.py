"""Log ingestion: parse lines once and quarantine invalid ones with a rejection reason."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.jobs.tables import FILE_QUARANTINE, LOG_QUARANTINE
from airtally.operators.events import REJECTED, filter_by_kind, parse_events
from airtally.session import cached
from airtally.sinks.loads import Load
from airtally.sinks.warehouse import LoadedTable, ParquetWarehouse, Warehouse
from airtally.sources.files import read_log_files


def load_events(
    input_path: str,
    kind: str,
    enrich: Callable[[DataFrame], DataFrame],
    warehouse: ParquetWarehouse,
    table: LoadedTable,
) -> None:
    """Load events of one kind from log files into a table and quarantine invalid lines.

    ``enrich`` adds the columns the table requires. Each task parses and writes in a single pass,
    with no caching or shuffle. Reloading a path replaces its previous load entirely, and a file
    already loaded under another path is rejected.
    """
    lines = read_log_files(warehouse.spark, input_path)
    load = Load.of(input_path, lines)
    load.check_new_to(warehouse.folder(table))
    is_event = F.col("kind") == kind
    columns = [
        name for name in StructType.fromDDL(table.schema).names if name != "load_id"
    ]
    routed_rows = enrich(filter_by_kind(parse_events(lines), kind, REJECTED)).select(
        F.when(is_event, table.name).otherwise(FILE_QUARANTINE.name).alias("table"),
        *(F.when(is_event, F.col(name)).alias(name) for name in columns),
        *_quarantine_columns(),
    )
    warehouse.replace_load(load, routed_rows, FILE_QUARANTINE, table)


@contextmanager
def validated_events(
    spark: SparkSession,
    input_path: str,
    warehouse: ParquetWarehouse,
    predicate: Column,
    columns: Sequence[str],
) -> Iterator[DataFrame]:
    """Quarantine invalid log lines and yield ``columns`` of the events matching ``predicate``.

    The files are parsed once for both outputs. Only rejected lines and the selected columns of
    matching events are cached, which is a small fraction of the raw input.
    """
    lines = read_log_files(spark, input_path)
    is_rejected = F.isnotnull("reason")
    events = (
        parse_events(lines)
        .filter(is_rejected | predicate)
        .select(*columns, *_quarantine_columns())
    )
    with cached(events):
        rejected_rows = events.filter(is_rejected).drop(*columns).hint("rebalance")
        quarantine_rows = rejected_rows.withColumn("table", F.lit(FILE_QUARANTINE.name))
        warehouse.replace_load(
            Load.of(input_path, lines), quarantine_rows, FILE_QUARANTINE
        )
        yield events.filter(~is_rejected).select(*columns)


def quarantine_stored_log(log_lines: DataFrame, warehouse: Warehouse) -> None:
    """Validate complete days of a stored log and write invalid lines to the log quarantine."""
    warehouse.replace(LOG_QUARANTINE, filter_by_kind(parse_events(log_lines), REJECTED))


def _quarantine_columns() -> list[Column]:
    """Return the quarantine column expressions, which are null for valid lines."""
    names = ("source_file", "line", "reason")
    return [
        F.when(F.col("kind") == REJECTED, F.col(name)).alias(name) for name in names
    ]
