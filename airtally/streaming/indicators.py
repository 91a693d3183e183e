"""The four streaming indicators, run as separate jobs or as one job that parses the input once."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.folders import Folder
from airtally.operators import indicators
from airtally.operators.counters import (
    failure_counters,
    failures_of,
    summary_counters,
    summary_of,
)
from airtally.operators.events import NOTICE, REJECTED, parse_events, parse_notices
from airtally.operators.indicators import measure_sums, notice_measures
from airtally.operators.provinces import with_province
from airtally.session import cached, run_concurrently
from airtally.sinks.batch_table import BatchTable
from airtally.sinks.keyed_table import (
    KeyedTable,
    MergeFunction,
    sum_by_key,
    partition_by_period,
    upsert_by_key,
)
from airtally.sinks.redis_hashes import RedisHashes
from airtally.sinks.warehouse import Table, Warehouse
from airtally.sources.files import load_provinces
from airtally.sources.topics import MessageSource
from airtally.streaming.job import MicroBatchJob, StreamSettings
from airtally.streaming.positions import offsets_table
from airtally.streaming.raw import QUARANTINE_COLUMNS, QUARANTINE_SCHEMA


@dataclass(frozen=True)
class MirrorSinks:
    """Dashboard sinks: ``database`` mirrors every indicator, ``hashes`` the running totals.

    Both receive absolute values rather than increments, so replaying a batch is idempotent.
    """

    database: Warehouse | None = None
    hashes: RedisHashes | None = None


NO_MIRROR_SINKS = MirrorSinks()


class LiveIndicator(ABC):
    """Base class for an indicator stored in a table under ``output``."""

    layout: ClassVar[Table]

    def __init__(self, output: Folder, mirrors: MirrorSinks = NO_MIRROR_SINKS) -> None:
        self._folder = output / self.layout.name
        self._mirrors = mirrors

    @staticmethod
    @abstractmethod
    def compute(measures: DataFrame) -> DataFrame:
        """Compute the indicator for one batch."""

    @abstractmethod
    def update(self, measures: DataFrame, batch_id: int) -> None:
        """Apply one batch idempotently."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored rows."""


class RunningTotals(LiveIndicator):
    """Cumulative totals across batches, partitioned by the month of ``sliced_by`` if it is set."""

    sliced_by: ClassVar[str | None] = None

    @cached_property
    def _table(self) -> KeyedTable:
        return self._merged_by(sum_by_key(*self.layout.replace_by))

    @staticmethod
    @abstractmethod
    def as_counters(totals: DataFrame) -> DataFrame:
        """Convert table rows to the counter schema."""

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._table.exists()

    def overwrite(self, totals: DataFrame) -> None:
        """Overwrite the given totals by key. Call only while the stream is not running."""
        table = self._merged_by(upsert_by_key(*self.layout.replace_by))
        self._upsert(
            table, totals.to(StructType.fromDDL(self.layout.schema)), batch_id=None
        )

    def update(self, measures: DataFrame, batch_id: int) -> None:
        self._upsert(self._table, self.compute(measures), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def _merged_by(self, merge: MergeFunction) -> KeyedTable:
        partition_expr = (
            partition_by_period(self.sliced_by, "month") if self.sliced_by else None
        )
        return KeyedTable(self._folder, self.layout.schema, merge, partition_expr)

    def _upsert(
        self, table: KeyedTable, updates: DataFrame, batch_id: int | None
    ) -> None:
        if self._mirrors == NO_MIRROR_SINKS:
            table.upsert(updates, batch_id)
            return
        with cached(updates):
            table.upsert(updates, batch_id)
            updated_totals = self.read().join(
                updates, list(self.layout.replace_by), "left_semi"
            )
            if self._mirrors.database:
                self._mirrors.database.replace(self.layout, updated_totals)
            if self._mirrors.hashes:
                self._mirrors.hashes.overwrite(self.as_counters(updated_totals))


class Snapshots(LiveIndicator):
    """An append-only history of non-cumulative, per-batch results, tagged with ``batch_id``."""

    @classmethod
    def history_layout(cls) -> Table:
        """Return the database table definition, which includes ``batch_id``."""
        schema = f"batch_id bigint, {cls.layout.schema}"
        return Table(cls.layout.name, schema, replace_by=("batch_id",))

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(self._folder, self.layout.schema)

    def update(self, measures: DataFrame, batch_id: int) -> None:
        self._table.append(self.compute(measures), batch_id)
        if self._mirrors.database:
            snapshot = self._table.read_batch(batch_id)
            self._mirrors.database.replace(self.history_layout(), snapshot)

    def read(self) -> DataFrame:
        return self._table.read()


class DailyTotals(RunningTotals):
    """Order count, amount, success count and processing time per day."""

    layout = Table(
        "daily_totals",
        "day string, total bigint, money double, success bigint, time_ms bigint",
        replace_by=("day",),
    )
    compute = staticmethod(indicators.daily_summary)
    as_counters = staticmethod(summary_counters)


class HourlyFailures(RunningTotals):
    """Failed top-ups per hour and province."""

    layout = Table(
        "hourly_failures",
        "hour string, province string, failed bigint",
        replace_by=("hour", "province"),
    )
    sliced_by = "hour"
    compute = staticmethod(indicators.hourly_province_failures)
    as_counters = staticmethod(failure_counters)


class IndicatorCounters:
    """Exposes the two running-total tables under ``output`` as a single counter store."""

    def __init__(self, output: Folder, mirrors: MirrorSinks = NO_MIRROR_SINKS) -> None:
        self._days = DailyTotals(output, mirrors)
        self._hours = HourlyFailures(output, mirrors)

    def exists(self) -> bool:
        """Return whether both tables have been initialized."""
        return self._days.exists() and self._hours.exists()

    def open_with(self, counters: DataFrame) -> None:
        """Initialize missing tables from ``counters``, leaving existing tables unchanged."""
        for totals, extract_totals in (
            (self._days, summary_of),
            (self._hours, failures_of),
        ):
            if not totals.exists():
                totals.overwrite(extract_totals(counters))

    def overwrite(self, counters: DataFrame) -> None:
        """Overwrite the given counters. A day's four counters are set together."""
        self._days.overwrite(summary_of(counters))
        self._hours.overwrite(failures_of(counters))

    def read(self) -> DataFrame:
        """Return all counters."""
        return summary_counters(self._days.read()).union(
            failure_counters(self._hours.read())
        )


class ProvinceSnapshots(Snapshots):
    """Per-batch ranking of provinces by order volume, with success rates."""

    layout = Table(
        "province_snapshots",
        "province string, total bigint, success bigint, success_rate double, position int",
    )
    compute = staticmethod(indicators.province_success)

    def summed(self) -> DataFrame:
        """Return the province ranking aggregated over all batches."""
        sum_exprs = [F.sum(name).alias(name) for name in ("total", "success")]
        return indicators.rank_provinces_by_volume(
            self.read().groupBy("province").agg(*sum_exprs)
        )


class HourlyPaidSnapshots(Snapshots):
    """Per-batch paid order count and amount by hour."""

    layout = Table("hourly_paid_snapshots", "hour string, paid bigint, money double")
    compute = staticmethod(indicators.hourly_paid_totals)

    def summed(self) -> DataFrame:
        """Return the hourly totals aggregated over all batches."""
        sum_exprs = [F.sum(name).alias(name) for name in ("paid", "money")]
        return self.read().groupBy("hour").agg(*sum_exprs)


class SingleIndicatorJob(MicroBatchJob):
    """Maintains one indicator. Indicators grouped by province require the ``provinces`` lookup."""

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        indicator_cls: type[LiveIndicator],
        provinces: DataFrame | None = None,
        mirrors: MirrorSinks = NO_MIRROR_SINKS,
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self._provinces = provinces
        self.indicator = indicator_cls(self.output, mirrors)

    def source(self) -> DataFrame:
        notices = parse_notices(self._topic.stream(self.spark), "payload")
        if self._provinces is None:
            return notice_measures(notices)
        return notice_measures(with_province(notices, self._provinces), "province")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.indicator.update(batch, batch_id)


class IndicatorsJob(MicroBatchJob):
    """The main streaming job: maintains all four indicators and quarantines invalid messages.

    Each batch is parsed once and aggregated once by minute and province; the indicators are then
    written concurrently from that small aggregate. A notice is attributed to the period in which
    its order started, however late it arrives. The province file is read once, at job creation.
    After each batch's outputs are written, ``positions`` exposes each partition's read offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: MessageSource,
        settings: StreamSettings,
        province_file: str,
        mirrors: MirrorSinks = NO_MIRROR_SINKS,
    ) -> None:
        super().__init__(spark, settings)
        self._topic = topic
        self._provinces = load_provinces(spark, province_file)
        self.daily_totals = DailyTotals(self.output, mirrors)
        self.hourly_failures = HourlyFailures(self.output, mirrors)
        self.province_snapshots = ProvinceSnapshots(self.output, mirrors)
        self.hourly_paid_snapshots = HourlyPaidSnapshots(self.output, mirrors)
        self.quarantine = BatchTable(self.output / "quarantine", QUARANTINE_SCHEMA)
        self.positions = offsets_table(self.output / "positions")
        self.counters = IndicatorCounters(self.output, mirrors)
        self._journal = self.output / "_journal"

    def take_over(self, offsets: DataFrame, counters: DataFrame) -> None:
        """Resume from a previous job's offsets and counters. Pass the same values on restart."""
        self._topic = self._topic.starting_at(offsets)
        self.counters.open_with(counters)
        if not self.positions.exists():
            self.positions.upsert(offsets)

    def prepare_start(self, checkpoint: Folder) -> None:
        """Reject output with a consumer group journal, whose batch ids are not the checkpoint's."""
        if self._journal.exists():
            raise ValueError(
                f"{self.output.path} is kept by a consumer group; name that group"
            )
        super().prepare_start(checkpoint)

    def messages(self) -> DataFrame:
        """Return the input message stream."""
        return self._topic.stream(self.spark)

    def source(self) -> DataFrame:
        def null_unless_kind(kind: str, column_names: Iterable[str]) -> list[Column]:
            return [
                F.when(F.col("kind") == kind, F.col(name)).alias(name)
                for name in column_names
            ]

        return notice_measures(
            parse_events(self.messages(), "payload"),
            F.col("partition_id").alias("read_partition"),
            F.col("msg_offset").alias("read_offset"),
            F.when(F.col("kind") == NOTICE, F.col("minute")).alias("notice_minute"),
            *null_unless_kind(NOTICE, ["province_code"]),
            *null_unless_kind(REJECTED, QUARANTINE_COLUMNS),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self.sum_batch(batch)) as sums:
            # Materialize the cache so the concurrent writes do not race to compute it.
            sums.count()
            self.write_outputs(sums, batch_id)

    def sum_batch(self, batch: DataFrame) -> DataFrame:
        """Aggregate to one row per minute and province, per rejected message and per partition."""
        # Only rejected messages keep their partition and offset, so each forms its own group.
        group_keys = ["notice_minute", "province_code", *QUARANTINE_COLUMNS]
        sums = (
            batch.groupingSets(
                [group_keys, ["read_partition"]], *group_keys, "read_partition"
            )
            .agg(*measure_sums(), (F.max("read_offset") + 1).alias("next_offset"))
            .withColumnRenamed("notice_minute", "minute")
        )
        return with_province(sums, self._provinces)

    def write_outputs(self, sums: DataFrame, batch_id: int) -> None:
        """Write a batch's aggregates to every output idempotently, then commit its offsets."""
        measures, rejected = (
            sums.filter(F.isnotnull(name)) for name in ("minute", "reason")
        )
        run_concurrently(
            self.spark,
            partial(self.quarantine.append, rejected, batch_id),
            partial(self.daily_totals.update, measures, batch_id),
            partial(self.hourly_failures.update, measures, batch_id),
            partial(self.province_snapshots.update, measures, batch_id),
            partial(self.hourly_paid_snapshots.update, measures, batch_id),
        )
        end_offsets = sums.select(
            F.col("read_partition").alias("partition_id"), "next_offset"
        )
        self.save_positions(end_offsets.filter(F.isnotnull("partition_id")), batch_id)

    def save_positions(self, end_offsets: DataFrame, batch_id: int) -> None:
        """Store the ``next_offset`` of each partition that a batch has read."""
        self.positions.upsert(end_offsets, batch_id)

    def overview(self) -> DataFrame:
        """Return all four indicators in one table, with snapshots summed across batches."""
        return indicators.stack_indicators(
            self.daily_totals.read(),
            self.hourly_failures.read(),
            self.province_snapshots.summed(),
            self.hourly_paid_snapshots.summed(),
        )
