"""A Parquet table with one row per key and exactly-once micro-batch merges.

Parquet files are immutable, and overwriting them in place would lose the running totals if the job
failed mid-write. The table is therefore copy-on-write: rows are partitioned by a ``slice`` column,
such as the month, and an upsert rewrites only the affected partitions::

    totals/version=0/slice=202402
    totals/version=0/slice=202403
    totals/version=1/slice=202403    <- supersedes the partition above

Each version is committed with an atomic rename. Its manifest maps each partition to the version
that stores it and records the last committed batch ID, so replayed batches are detected and
skipped. Only the latest manifest is read, so upsert cost does not grow with the number of
versions. Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Collection
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.folders import Folder, OwnedFolder
from airtally.functions.clock import extract_period
from airtally.session import cached

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the affected partitions' existing rows and the updates, and returns their new rows."""

NO_BATCH = -1

_MANIFEST = "_manifest"
_LATEST = "_latest"


def sum_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that adds the updates to the existing values for each key."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in updates_df.columns if name not in keys
        ]
        return (
            existing_df.select(*updates_df.columns)
            .union(updates_df)
            .groupBy(*keys)
            .agg(*sums)
        )

    return merge


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that replaces rows with matching keys and inserts the rest."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )

    return merge


def superseding(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge by overwriting the affected partitions with the updates."""
    return updates_df


def partition_by_period(column: str, grain: str) -> Column:
    """Return a partition expression for the month, day or hour prefix of a key column."""
    return F.coalesce(extract_period(column, grain).try_cast("bigint"), F.lit(0))


class _Version(NamedTuple):
    number: int
    last_batch_id: int
    holders: dict[str, int]


_NO_VERSION = _Version(-1, NO_BATCH, {})


class KeyedTable:
    """A table with the given schema in which ``merge_fn`` maintains one row per key.

    ``slices`` is the partition expression, a non-null integer derived from the key. Without it,
    the table has a single partition. Superseded partitions are retained for ``keep_versions``
    more upserts so that in-flight reads can finish.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge_fn: MergeFunction,
        slices: Column | None = None,
        keep_versions: int = 24,
    ) -> None:
        self.folder = folder
        self._schema = StructType.fromDDL(schema)
        self._merge = merge_fn
        self._slices = slices
        self._recent: deque[_Version] = deque(maxlen=keep_versions + 1)
        self._written: dict[int, tuple[OwnedFolder, set[str]]] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return is_keyed_table(self.folder)

    def last_batch_id(self) -> int:
        """Return the last committed batch ID, or ``NO_BATCH`` if there is none."""
        return _read_latest_version(self.folder).last_batch_id

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot from before a recent batch."""
        version = _read_latest_version(self.folder)
        if before_batch is not None:
            version = _version_before_batch(self.folder, version, before_batch)
        return self._read(version, version.holders)

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch of updates into the table, unless that batch is already committed.

        Without ``batch_id``, the updates are always applied and the last batch ID is unchanged.
        Use this to seed a table before its stream starts or to repair it while the stream is paused.
        """
        previous = _read_latest_version(self.folder)
        last_id = previous.last_batch_id
        if batch_id == last_id:
            return
        if batch_id is not None and batch_id < last_id:
            raise ValueError(
                f"{self.folder.path} includes batch {last_id} but was given batch {batch_id}; "
                "it belongs to another checkpoint"
            )
        version_id = previous.number + 1
        write = partial(
            self._write_merged,
            updates_df,
            previous,
            last_id if batch_id is None else batch_id,
        )
        version_dir = _version_folder(self.folder, version_id).publish(write)
        (self.folder / _LATEST).write_bytes(str(version_id).encode(), update=True)
        version = _read_manifest(self.folder, version_id)
        partitions = {name for name, v in version.holders.items() if v == version_id}
        self._written[version_id] = version_dir, partitions
        self._recent.append(version)
        self._expire(self._recent[0])

    def _write_merged(
        self, updates_df: DataFrame, previous: _Version, batch_id: int, staging: Folder
    ) -> None:
        affected = set(previous.holders)
        prune_partitions = bool(affected) and self._slices is not None
        with cached(updates_df) if prune_partitions else nullcontext():
            if prune_partitions:
                affected &= self._touched(updates_df)
            merged_df = self._merge(self._read(previous, affected), updates_df)
            output_df = merged_df.select(
                *self._schema.names, self._slice_number().alias("slice")
            )
            output_df.hint("rebalance", "slice").write.parquet(
                staging.path, partitionBy="slice"
            )
        version_id = previous.number + 1
        partition_versions = {
            name: v for name, v in previous.holders.items() if name not in affected
        }
        partition_versions |= {
            folder.name: version_id for folder in staging.children("slice=")
        }
        (staging / _MANIFEST).write_bytes(
            json.dumps(_Version(version_id, batch_id, partition_versions)).encode()
        )
        if _find_latest_version_number(self.folder) != previous.number:
            raise RuntimeError(
                f"another writer changed {self.folder.path} during this upsert"
            )

    def _expire(self, oldest_retained: _Version) -> None:
        """Delete partitions this instance wrote that are superseded as of ``oldest_retained``."""
        for version_id in [v for v in self._written if v < oldest_retained.number]:
            folder, partitions = self._written[version_id]
            stale = {
                name
                for name in partitions
                if oldest_retained.holders.get(name) != version_id
            }
            partitions -= stale
            for stale_dir in (
                [folder / name for name in stale] if partitions else [folder]
            ):
                stale_dir.remove()
            if not partitions:
                del self._written[version_id]

    def _slice_number(self) -> Column:
        return F.lit(0) if self._slices is None else self._slices

    def _touched(self, updates_df: DataFrame) -> set[str]:
        partition_values = updates_df.select(self._slice_number()).distinct().collect()
        return {f"slice={value}" for (value,) in partition_values}

    def _read(self, version: _Version, partitions: Collection[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self._schema)
        return reader.parquet(*_partition_paths(self.folder, version, partitions))


def is_keyed_table(table_dir: Folder) -> bool:
    """Return whether a directory contains a committed version of a keyed table."""
    return _find_latest_version_number(table_dir) >= 0


def read_keyed_table(table_dir: Folder) -> DataFrame:
    """Read a keyed table from its directory, inferring the schema."""
    version = _read_latest_version(table_dir)
    if not version.holders:
        raise FileNotFoundError(f"{table_dir.path} holds no rows of a keyed table")
    return table_dir.spark.read.parquet(
        *_partition_paths(table_dir, version, version.holders)
    )


def list_superseded_folders(table_dir: Folder) -> list[Folder]:
    """List the version and partition directories no longer needed for reads or batch replays.

    A job only cleans up what it wrote itself, so every run leaves its last versions behind.
    This function lists them for a retention tool and does not delete anything.
    """
    retained, stale_dirs = _read_latest_version(table_dir), []
    if retained.last_batch_id != NO_BATCH:
        retained = _version_before_batch(table_dir, retained, retained.last_batch_id)
    for version_id in sorted(
        v for v in _list_version_numbers(table_dir) if v < retained.number
    ):
        version_dir = _version_folder(table_dir, version_id)
        referenced = {name for name, v in retained.holders.items() if v == version_id}
        candidates = version_dir.children("slice=") if referenced else [version_dir]
        stale_dirs += [folder for folder in candidates if folder.name not in referenced]
    return stale_dirs


def _version_folder(table_dir: Folder, version_id: int) -> Folder:
    return table_dir / f"version={version_id}"


def _partition_paths(
    table_dir: Folder, version: _Version, partitions: Collection[str]
) -> list[str]:
    return [
        (_version_folder(table_dir, version.holders[name]) / name).path
        for name in partitions
    ]


def _read_manifest(table_dir: Folder, version_id: int) -> _Version:
    if version_id < 0:
        return _NO_VERSION
    return _Version(
        *json.loads((_version_folder(table_dir, version_id) / _MANIFEST).read_bytes())
    )


def _read_latest_version(table_dir: Folder) -> _Version:
    return _read_manifest(table_dir, _find_latest_version_number(table_dir))


def _find_latest_version_number(table_dir: Folder) -> int:
    """Return the latest version number, or -1 if there is none.

    The version hint file avoids a directory listing, but may be stale, truncated or missing.
    """
    try:
        hint_file = table_dir / _LATEST
        version_id = int(hint_file.read_bytes() if hint_file.exists() else "")
    except (Py4JJavaError, ValueError):
        version_id = max(_list_version_numbers(table_dir), default=-1)
    while _version_folder(table_dir, version_id + 1).exists():
        version_id += 1
    return version_id


def _list_version_numbers(table_dir: Folder) -> list[int]:
    return [
        int(folder.name.removeprefix("version="))
        for folder in table_dir.children("version=")
    ]


def _version_before_batch(
    table_dir: Folder, version: _Version, batch_id: int
) -> _Version:
    while version.number >= 0 and version.last_batch_id >= batch_id:
        version = _read_manifest(table_dir, version.number - 1)
    return version
