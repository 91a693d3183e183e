"""Reprocess quarantined messages once the producer's format is known."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.jobs.tables import DISMISSED_MESSAGES, RECOVERED_MESSAGES
from airtally.operators.events import NOTICE, OTHER, REJECTED, REQUEST, filter_by_kind
from airtally.operators.spellings import FormatVariants, parse_events_with_variants
from airtally.session import cached
from airtally.sinks.keyed_table import KeyedTable, superseding
from airtally.sinks.warehouse import Table
from airtally.streaming.raw import QUARANTINE_COLUMNS, QUARANTINE_SCHEMA

_MESSAGE_KEY_COLUMNS = ["partition_id", "msg_offset"]


class Quarantine:
    """Tracks rejected messages under ``output``, both quarantined and released by reprocessing.

    Notices and requests are released to the recovered messages table, and records from other
    services to the dismissed messages table. A message is written there before it is removed from
    quarantine and is never reprocessed afterwards. A run can therefore be interrupted at any point,
    or repeated with different format variants, without losing or duplicating messages.
    """

    def __init__(self, output: Folder) -> None:
        self._output = output
        self._held = KeyedTable(
            output / "quarantined_messages", QUARANTINE_SCHEMA, superseding
        )

    def admit(self, rejected: DataFrame) -> None:
        """Add rejected messages, skipping partition offsets already quarantined or released."""
        existing = self.read()
        new_messages = self._unreleased(rejected).join(
            existing, _MESSAGE_KEY_COLUMNS, "left_anti"
        )
        self._held.upsert(existing.union(new_messages.select(*QUARANTINE_COLUMNS)))

    def reprocess(self, variants: FormatVariants) -> None:
        """Reparse quarantined messages, updating the reason for those that are still rejected."""
        quarantined = self._unreleased(self.read()).drop("reason")
        with cached(
            parse_events_with_variants(quarantined, variants, "payload")
        ) as events:
            self._release(RECOVERED_MESSAGES, filter_by_kind(events, NOTICE, REQUEST))
            self._release(DISMISSED_MESSAGES, filter_by_kind(events, OTHER))
            self._held.upsert(filter_by_kind(events, REJECTED))

    def read(self) -> DataFrame:
        """Return the quarantined messages with their rejection reasons."""
        return self._held.read()

    def recovered(self) -> DataFrame:
        """Return recovered notices and requests as typed rows with offsets and raw payloads."""
        return self._released(RECOVERED_MESSAGES)

    def outcomes(self) -> DataFrame:
        """Return each message's outcome. Only successful notices have a fee and a duration."""
        is_charged = (F.col("kind") == NOTICE) & F.col("success")
        outcomes = self.recovered().select(
            *_MESSAGE_KEY_COLUMNS,
            F.col("kind").alias("outcome"),
            "request_id",
            *(
                F.when(is_charged, F.col(name)).alias(name)
                for name in ("fee", "duration_ms")
            ),
        )
        for kind, df in (
            (OTHER, self._released(DISMISSED_MESSAGES)),
            (REJECTED, self.read()),
        ):
            labeled = df.select(*_MESSAGE_KEY_COLUMNS, F.lit(kind).alias("outcome"))
            outcomes = outcomes.unionByName(labeled, allowMissingColumns=True)
        return outcomes

    def _unreleased(self, messages: DataFrame) -> DataFrame:
        for table in (RECOVERED_MESSAGES, DISMISSED_MESSAGES):
            messages = messages.join(
                self._released(table), _MESSAGE_KEY_COLUMNS, "left_anti"
            )
        return messages

    def _release(self, table: Table, events: DataFrame) -> None:
        """Atomically write this run's events as a new partition of the table."""
        if not events.isEmpty():
            run_dir = self._output / table.name / f"run={len(self._runs(table))}"
            writer = table.select(events).hint("rebalance").write
            run_dir.publish(lambda staging_dir: writer.parquet(staging_dir.path))

    def _released(self, table: Table) -> DataFrame:
        return self._output.spark.read.schema(table.schema).parquet(*self._runs(table))

    def _runs(self, table: Table) -> list[str]:
        return [
            run_dir.path for run_dir in (self._output / table.name).children("run=")
        ]
