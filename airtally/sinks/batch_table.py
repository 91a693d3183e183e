"""An append-only history table with exactly-once micro-batch writes.

Each batch is first written to its own directory. Completed blocks of batches are compacted into a
few large files, so reads list one directory per block instead of one per batch::

    history/compacted=0
    history/block=1/batch_id=1000
    history/block=1/batch_id=1001
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.types import LongType, StructField, StructType

from airtally.folders import Folder, OwnedFolder

_BLOCK, _COMPACTED = "block=", "compacted="


class BatchTable:
    """A Parquet table with the given schema plus a ``batch_id`` column.

    Each batch is written to a hidden directory and committed with an atomic rename. Spark replays
    a batch if the query stopped before committing its offsets; the replay is skipped because the
    batch directory already exists.
    """

    def __init__(
        self, folder: Folder, schema: str, batches_per_block: int = 1000
    ) -> None:
        self.folder = folder
        self._columns = StructType.fromDDL(schema)
        self._schema = StructType([*self._columns, StructField("batch_id", LongType())])
        self._batches_per_block = batches_per_block
        self._open_block: int | None = None
        self._written: dict[int, OwnedFolder] = {}

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping the write if it is already committed."""
        block_id = batch_id // self._batches_per_block
        target = self._batch_folder(batch_id)
        if not target.exists():
            writer = df.select(*self._columns.names).hint("rebalance").write
            self._written[batch_id] = target.publish(
                lambda staging: writer.parquet(staging.path)
            )
        if block_id and block_id != self._open_block:
            self._compact(block_id - 1)
            self._open_block = block_id

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        compacted, uncompacted = _list_current_paths(self.folder)
        return self._reader().parquet(*compacted).union(self._read_batches(uncompacted))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a batch that was just appended."""
        return self._read_batches([self._batch_folder(batch_id).path])

    def _compact(self, block_id: int) -> None:
        """Compact a block, retaining its batches for one more block so in-flight reads finish."""
        source = self.folder / f"{_BLOCK}{block_id}"
        target = self.folder / f"{_COMPACTED}{block_id}"
        if source.exists() and not target.exists():
            writer = self._read_batches([source.path]).hint("rebalance").write
            target.publish(lambda staging: writer.parquet(staging.path))
        expired_blocks = _folders_by_suffix(self.folder, _COMPACTED).keys() - {
            str(block_id)
        }
        for batch_id in list(self._written):
            if str(batch_id // self._batches_per_block) in expired_blocks:
                self._written.pop(batch_id).remove()

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.schema(self._schema)

    def _read_batches(self, paths: list[str]) -> DataFrame:
        self.folder.create()
        return (
            self._reader()
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .drop("block")
        )

    def _batch_folder(self, batch_id: int) -> Folder:
        block_id = batch_id // self._batches_per_block
        return self.folder / f"{_BLOCK}{block_id}" / f"batch_id={batch_id}"


def read_history_table(table_dir: Folder) -> DataFrame:
    """Read a history table from its directory, inferring the schema."""
    _, uncompacted = _list_current_paths(table_dir)
    if not uncompacted:
        raise FileNotFoundError(f"{table_dir.path} holds no batch of a history table")
    sample_df = table_dir.spark.read.parquet(uncompacted[-1]).drop("batch_id")
    return BatchTable(table_dir, sample_df.schema.toDDL()).read()


def list_compacted_folders(table_dir: Folder) -> list[Folder]:
    """List the block directories made obsolete by compaction, for use by a retention tool.

    A job only cleans up the batches it wrote itself. This function does not delete anything.
    """
    compacted = _folders_by_suffix(table_dir, _COMPACTED)
    return [
        block
        for block_id, block in _folders_by_suffix(table_dir, _BLOCK).items()
        if block_id in compacted
    ]


def _list_current_paths(table_dir: Folder) -> tuple[list[str], list[str]]:
    """Return the paths of the compacted blocks and of the uncompacted blocks."""
    compacted = _folders_by_suffix(table_dir, _COMPACTED)
    blocks = _folders_by_suffix(table_dir, _BLOCK)
    uncompacted = [
        block.path for block_id, block in blocks.items() if block_id not in compacted
    ]
    return [block.path for block in compacted.values()], uncompacted


def _folders_by_suffix(table_dir: Folder, prefix: str) -> dict[str, Folder]:
    return {
        folder.name.removeprefix(prefix): folder
        for folder in table_dir.children(prefix)
    }
