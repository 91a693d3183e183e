"""Lookup tables that are broadcast only after their size has been measured."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import checkpoint_to_shared_storage

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def materialize_lookup(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a snapshot of a lookup table for use in joins.

    A table within the row and byte limits is held in memory and broadcast. A larger one is
    checkpointed to shared storage and uses a shuffle join, where AQE handles skewed keys.
    Either way the snapshot is complete, survives executor loss and ignores later changes to
    the table's files, so a long-running stream sees one version.
    """
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows and head.nbytes <= MAX_BROADCAST_BYTES:
        return F.broadcast(table.sparkSession.createDataFrame(head, table.schema))
    return checkpoint_to_shared_storage(table)
