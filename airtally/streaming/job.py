"""Base classes for streaming jobs, handling triggers, checkpoints and restarts."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.folders import Folder
from airtally.session import cached, configured

_STARTED_MARKER = "_started"


@dataclass(frozen=True)
class StreamSettings:
    """Output path, checkpoint location and trigger interval for a streaming job.

    ``checkpoint`` defaults to a directory under ``output`` and ``interval`` to the job's own
    interval. ``conf`` holds Spark SQL settings that apply only to this stream.
    """

    output: str
    checkpoint: str | None = None
    interval: str | None = None
    conf: Mapping[str, str] = field(default_factory=dict)


class StreamJob(ABC):
    """A streaming query that can be stopped at any point and safely restarted.

    Spark commits a batch to the checkpoint only after its outputs are written. If the job stops in
    between, the batch is replayed with the same id and rows, and the outputs skip it.
    """

    interval: ClassVar[str] = "5 seconds"
    conf: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, settings: StreamSettings) -> None:
        self.spark = spark
        self.settings = settings
        self.output = Folder(spark, settings.output)

    def start(self) -> StreamingQuery:
        """Run in the background, one batch per trigger interval, until stopped."""
        return self._start(processingTime=self.settings.interval or self.interval)

    def catch_up(self) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self._start(availableNow=True).awaitTermination()

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the query from source to sink, without a trigger or checkpoint location."""

    def has_run(self) -> bool:
        """Return whether a job was ever started on this output."""
        return (self.output / _STARTED_MARKER).exists()

    def prepare_start(self, checkpoint: Folder) -> None:
        """Validate before each start, raising if the run would corrupt the outputs."""
        if self.has_run() and not checkpoint.exists():
            raise ValueError(
                f"{self.output.path} is in use, but its checkpoint is not at {checkpoint.path}; "
                "a new one would number its batches from 0 again"
            )

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        checkpoint = self.settings.checkpoint or (self.output / "_checkpoint").path
        self.prepare_start(Folder(self.spark, checkpoint))
        with configured(self.spark, {**self.conf, **self.settings.conf}):
            query = (
                self.writer().trigger(**trigger).start(checkpointLocation=checkpoint)
            )
        (self.output / _STARTED_MARKER).create()
        return query


class MicroBatchJob(StreamJob):
    """A job that passes each micro-batch of ``source`` to ``process`` via ``foreachBatch``."""

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch's outputs. Must be idempotent for a given batch."""

    def writer(self) -> DataStreamWriter:
        return self.source().writeStream.foreachBatch(self.process)


class StatefulJob(MicroBatchJob):
    """A job whose ``source`` is a stateful aggregation; each batch contains the updated groups."""

    def writer(self) -> DataStreamWriter:
        return (
            self.source()
            .writeStream.outputMode("update")
            .foreachBatch(self._commit_and_process)
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Prepare a batch for ``process``. Override to pre-aggregate if there are many groups."""
        return batch

    def _commit_and_process(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the batch first, so state is committed even if the outputs skip a replay."""
        with cached(self.condense(batch)) as prepared_batch:
            prepared_batch.count()
            self.process(prepared_batch, batch_id)
