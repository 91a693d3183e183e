"""Storage for running totals, with one amount per counter key and field."""

from typing import Protocol

from pyspark.sql import DataFrame

from airtally.folders import Folder
from airtally.operators.counters import COUNTER_KEY
from airtally.sinks.keyed_table import (
    KeyedTable,
    sum_by_key,
    partition_by_period,
    upsert_by_key,
)
from airtally.sinks.redis_hashes import RedisHashes

COUNTER_SCHEMA = "counter_key string, counter_field string, amount double"


class Counters(Protocol):
    """Interface to running totals in ``COUNTER_SCHEMA``, used for repairs and job handovers."""

    def exists(self) -> bool:
        """Return whether the counters have been initialized."""

    def read(self) -> DataFrame:
        """Read all counters."""

    def overwrite(self, counters_df: DataFrame) -> None:
        """Upsert the given counters, replacing their current amounts."""


class CounterStore:
    """Counters that are incremented by a stream and overwritten when seeding or repairing.

    If ``redis_sink`` is given, every updated counter is mirrored to it.
    """

    def __init__(self, folder: Folder, redis_sink: RedisHashes | None = None) -> None:
        month_expr = partition_by_period("counter_key", "month")
        self._increments = KeyedTable(
            folder, COUNTER_SCHEMA, sum_by_key(*COUNTER_KEY), month_expr
        )
        self._overwrites = KeyedTable(
            folder, COUNTER_SCHEMA, upsert_by_key(*COUNTER_KEY), month_expr
        )
        self._hashes = redis_sink

    def exists(self) -> bool:
        """Return whether the store has been initialized."""
        return self._overwrites.exists()

    def open_with(self, counters_df: DataFrame) -> None:
        """Seed a new store with initial counters. Do nothing if the store already exists."""
        if not self.exists():
            self.overwrite(counters_df)

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's increments exactly once, creating any missing counters."""
        self._increments.upsert(increments_df, batch_id)
        self._mirror(increments_df)

    def overwrite(self, counters_df: DataFrame) -> None:
        """Upsert the given counters, replacing their current amounts."""
        self._overwrites.upsert(counters_df)
        self._mirror(counters_df)

    def read(self) -> DataFrame:
        """Read all counters."""
        return self._increments.read()

    def _mirror(self, updates_df: DataFrame) -> None:
        if self._hashes:
            self._hashes.overwrite(
                self.read().join(updates_df, list(COUNTER_KEY), "left_semi")
            )
