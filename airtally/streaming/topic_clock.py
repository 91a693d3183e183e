"""Event-time watermark for a topic, based on the latest ``sent_at`` of its slowest partition."""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from airtally.folders import Folder, OwnedFolder


@dataclass(frozen=True)
class WatermarkSettings:
    """Controls how long the watermark waits for late messages and idle partitions.

    A message can arrive up to ``disorder`` behind the latest in its partition. A partition holds
    back the watermark until it has been absent from batches for ``idle_timeout`` of processing
    time. There is no watermark until the number of partitions seen reaches ``partitions`` or that
    timeout has elapsed.
    """

    disorder: timedelta = timedelta(minutes=5)
    idle_timeout: timedelta = timedelta(minutes=15)
    partitions: int = 1


class BatchMetadataStore:
    """Persists a small JSON object per batch for the next batch to read."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._written: dict[int, OwnedFolder] = {}

    def read(self, batch_id: int) -> dict | None:
        """Return a batch's metadata, if any. Intended for the current or previous batch."""
        path = self._folder / f"batch={batch_id}"
        return json.loads(path.read_bytes()) if path.exists() else None

    def write(self, batch_id: int, metadata: dict) -> dict:
        """Write and return the metadata. A retried batch gets its first attempt's metadata."""
        if (existing := self.read(batch_id)) is not None:
            return existing
        content = json.dumps(metadata).encode()
        target = self._folder / f"batch={batch_id}"
        self._written[batch_id] = target.publish(
            lambda staging: staging.write_bytes(content)
        )
        if expired := self._written.pop(batch_id - 2, None):
            expired.remove()
        return metadata


class WatermarkTracker:
    """Tracks each partition's maximum ``sent_at`` across batches and restarts."""

    def __init__(self, folder: Folder, settings: WatermarkSettings) -> None:
        self._notes = BatchMetadataStore(folder)
        self._settings = settings

    def advance(self, max_sent_at: Mapping[int, datetime], batch_id: int) -> datetime:
        """Record a batch and return the watermark, up to which input is assumed to be complete.

        ``max_sent_at`` maps each partition in the batch to its maximum ``sent_at``.
        """
        now = time.time()
        timeout = self._settings.idle_timeout.total_seconds()
        previous = self._notes.read(batch_id - 1) or {
            "began": now,
            "reached": {},
            "silent": {},
        }
        current = {str(p): sent_at.isoformat() for p, sent_at in max_sent_at.items()}
        latest = {
            p: max(current.get(p, ts), ts)
            for p, ts in (current | previous["reached"]).items()
        }
        idle_since = {
            p: previous["silent"].get(p, now) for p in latest if p not in current
        }
        active_times = [
            ts
            for p, ts in latest.items()
            if p in current or now - idle_since[p] < timeout
        ]
        is_ready = (
            len(latest) >= self._settings.partitions
            or now - previous["began"] >= timeout
        )
        min_event_time = min(active_times, default=None) if is_ready else None
        state = previous | {
            "reached": latest,
            "silent": idle_since,
            "slowest": min_event_time,
        }
        min_event_time = self._notes.write(batch_id, state)["slowest"]
        if min_event_time is None:
            return datetime.min
        return subtract_clamped(
            datetime.fromisoformat(min_event_time), self._settings.disorder
        )


def subtract_clamped(timestamp: datetime, duration: timedelta) -> datetime:
    """Subtract ``duration`` from ``timestamp``, clamping at ``datetime.min``."""
    return timestamp - min(duration, timestamp - datetime.min)
