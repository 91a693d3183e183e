"""DataFrame utilities shared by the corpus operators."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from airtally.folders import Folder, OwnedFolder, create_work_folder
from airtally.session import configured

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Broadcasts outlive their joins, so iterative jobs divide the broadcast limit by this factor.
_BROADCAST_SIZE_DIVISOR = 16

# Bloom filter dimensions (16 MB at most): number of Spark bitmaps and bit width of a position.
_SIEVE_BITMAPS, _POSITION_BITS = 4096, 15

# By default, Spark does not split a skewed join key if an aggregate can reuse the partitioning.
_FORCE_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@dataclass(frozen=True)
class StoredTable:
    """A materialised DataFrame backed by a folder on shared storage."""

    rows: DataFrame
    folder: OwnedFolder

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small.

        Larger tables use a shuffle join. Because this side is a plain table scan, adaptive query
        execution can split the other side's skewed keys across tasks.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows

    def for_iterative_join(self) -> DataFrame:
        """Return the DataFrame hinted for an iterative job: broadcast if tiny, else sort-merge.

        Without a hint, Spark would broadcast based on file size, although narrow rows take many
        times that space in a hash table. Skewed keys are split as in :meth:`for_join`.
        """
        return F.broadcast(self.rows) if self._is_tiny else self.rows.hint("merge")

    def joined_to(self, wide_df: DataFrame, key: str) -> DataFrame:
        """Inner join with wide rows, such as documents, shuffling few of the unmatched ones."""
        if self._is_worth_a_sieve:
            wide_df, _ = self._sieved(wide_df, key)
        return wide_df.join(self.for_join(), key)

    def removed_from(self, wide_df: DataFrame, key: str) -> DataFrame:
        """Anti join ``wide_df`` against this table, shuffling few rows, and drop the join key."""
        keys = self.for_join().select(key)
        if not self._is_worth_a_sieve:
            return wide_df.join(keys, key, "left_anti").drop(key)
        candidates, unmatched = self._sieved(wide_df, key)
        return (
            candidates.join(keys, key, "left_anti").drop(key).union(unmatched.drop(key))
        )

    def _sieved(self, wide_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite misses using a single-hash Bloom filter."""
        bucket_col = temp_column_name()
        bitmap_col = temp_column_name()
        hit_col = temp_column_name()
        bucket = F.pmod(F.xxhash64(key), _SIEVE_BITMAPS)
        position = F.shiftrightunsigned(F.xxhash64(key), 64 - _POSITION_BITS)
        bloom = (
            self.rows.groupBy(bucket)
            .agg(F.bitmap_construct_agg(position))
            .toDF(bucket_col, bitmap_col)
        )
        byte = F.substring(bitmap_col, (F.shiftright(position, 3) + 1).cast("int"), 1)
        bit = F.getbit(
            F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
        )
        joined = wide_df.join(F.broadcast(bloom), bucket == F.col(bucket_col), "left")
        flagged = joined.withColumn(hit_col, bit.eqNullSafe(1)).drop(
            bucket_col, bitmap_col
        )
        return flagged.filter(F.col(hit_col)).drop(hit_col), flagged.filter(
            ~F.col(hit_col)
        ).drop(hit_col)

    @cached_property
    def _is_worth_a_sieve(self) -> bool:
        """Whether the table is too large to broadcast but would not saturate the Bloom filter."""
        return (
            not self.is_small and self.rows.count() <= _SIEVE_BITMAPS << _POSITION_BITS
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether it fits the broadcast limit on disk and in memory, where it can be far larger."""
        return self._fits(MAX_BROADCAST_BYTES)

    @cached_property
    def _is_tiny(self) -> bool:
        return self._fits(MAX_BROADCAST_BYTES // _BROADCAST_SIZE_DIVISOR)

    def _fits(self, max_bytes: int) -> bool:
        if self.folder.size() > max_bytes:
            return False
        row_size = sum(
            map(_field_size, self.rows.schema.fields), F.lit(16).cast("long")
        )
        return self.rows.select(F.zeroifnull(F.sum(row_size))).first()[0] <= max_bytes


def store(df: DataFrame, parent: Folder | None = None) -> StoredTable:
    """Materialise a DataFrame as Parquet on shared storage, so it survives executor loss."""
    spark = df.sparkSession
    folder = parent.new_child("table") if parent else create_work_folder(spark, "table")
    with configured(spark, _FORCE_SKEW_JOIN_CONF):
        df.write.parquet(folder.path)
    return StoredTable(spark.read.schema(df.schema).parquet(folder.path), folder)


def _field_size(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 16
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(F.array_size(field.name), F.lit(0)) * 8 + 24
    return F.lit(8)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def row_key() -> Column:
    """Build a document key from its id and text hashes, since ids may be null or duplicated.

    Unlike a row number, the key is deterministic across reads.
    """
    text = F.col("text").cast("string")
    return F.concat_ws(
        ":", "doc_id", F.hex(F.xxhash64(text)), F.hex(F.crc32(text.cast("binary")))
    )


def kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, with all columns unchanged.

    ``decisions`` has one row per document, identified by :func:`row_key`. If several rows share a
    key, at most one can be kept: the one whose JSON representation sorts first.
    """
    key = temp_column_name()
    keys_with_drops = store(
        decisions.groupBy(F.col("row_key").alias(key))
        .agg(F.bool_or("kept").alias("one_kept"), F.bool_and("kept").alias("all_kept"))
        .filter(~F.col("all_kept"))
    )
    retained_docs = keys_with_drops.removed_from(docs.withColumn(key, row_key()), key)
    duplicate_keys = keys_with_drops.for_join().filter("one_kept").select(key)
    if duplicate_keys.isEmpty():
        return retained_docs
    deduplicated = (
        docs.select(row_key().alias(key), F.struct("*").alias("row"))
        .join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return retained_docs.union(deduplicated.select("row.*"))
