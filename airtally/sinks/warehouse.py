"""Report table definitions and a Parquet-backed warehouse."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.folders import Folder
from airtally.sinks.loads import Load, list_current_loads

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and the key columns used to overwrite rows on a rerun.

    Event-level tables set ``lanes``, the number of salt buckets (parallel writers) per partition.
    """

    name: str
    schema: str
    replace_by: tuple[str, ...] = ()
    lanes: int = 1

    def select(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order."""
        return df.select(*StructType.fromDDL(self.schema).names)


@dataclass(frozen=True)
class LoadedTable(Table):
    """A table overwritten one load at a time. ``layout`` lists each load's partition columns."""

    layout: tuple[str, ...] = ()


class Warehouse(Protocol):
    """Storage interface for report tables."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Write rows, overwriting existing rows with the same ``replace_by`` values."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""


@dataclass(frozen=True)
class ParquetWarehouse:
    """Stores each table in a directory under ``path``, partitioned by ``replace_by``."""

    spark: SparkSession
    path: str

    def append(self, table: Table, df: DataFrame) -> None:
        self._writer(table, df).parquet(self._path(table), mode="append")

    def replace(self, table: Table, df: DataFrame) -> None:
        if not table.replace_by:
            raise ValueError(f"table {table.name} can only be appended to")
        writer = self._writer(table, df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path(table), mode="overwrite")

    def replace_load(self, load: Load, df: DataFrame, *tables: LoadedTable) -> None:
        """Overwrite a load's data in each table, including tables for which it now has no rows.

        The ``table`` column routes each row to its table. All tables are populated by a single
        write, without a shuffle.
        """
        partition_cols = max((table.layout for table in tables), key=len)
        staging = Folder(self.spark, self.path).new_child("_pending")
        try:
            df.write.parquet(staging.path, partitionBy=["table", *partition_cols])
            for table in tables:
                table_staging = staging / f"table={table.name}"
                for column in () if table.layout else partition_cols:
                    table_staging /= f"{column}={_NULL_PARTITION}"
                load.publish(table_staging, self.folder(table))
        finally:
            staging.remove()

    def read(self, table: Table) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        paths = [self._path(table)]
        if isinstance(table, LoadedTable):
            reader.option("basePath", self._path(table))
            paths = [
                load.path for load in list_current_loads(self.folder(table)).values()
            ] or paths
        return table.select(reader.parquet(*paths))

    def folder(self, table: Table) -> Folder:
        """Return the table's directory."""
        return Folder(self.spark, self._path(table))

    def _path(self, table: Table) -> str:
        return f"{self.path}/{table.name}"

    @staticmethod
    def _writer(table: Table, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer for the salted and rebalanced rows.

        Small partitions get one file per salt bucket, and large ones are split further.
        """
        salted_df = table.select(df).withColumn(
            "lane", F.spark_partition_id() % table.lanes
        )
        rebalanced_df = salted_df.hint("rebalance", *table.replace_by, "lane").drop(
            "lane"
        )
        return rebalanced_df.write.partitionBy(*table.replace_by)
