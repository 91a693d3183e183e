"""A sink that writes running totals to Redis hashes for dashboards."""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row

from airtally.operators.counters import COUNTER_KEY

_COMMANDS_PER_REQUEST = 1000


def _redis_client(url: str) -> Any:
    try:
        import redis
    except ImportError as exc:
        raise ImportError(
            "writing to Redis needs the redis package on the executors"
        ) from exc
    return redis.Redis.from_url(url)


@dataclass(frozen=True)
class RedisHashes:
    """Writes one hash per counter key to ``url``, using at most ``connections`` connections.

    Fields are set rather than incremented, so task retries and batch replays are idempotent.
    ``connect`` creates a client from the URL; override it to use Redis Cluster or Sentinel.
    """

    url: str = field(repr=False)
    connections: int = 20
    connect: Callable[[str], Any] = _redis_client

    def overwrite(self, counters_df: DataFrame) -> None:
        """Upsert the given counters, replacing their current amounts."""
        output_df = counters_df.select(*COUNTER_KEY, "amount")
        output_df.coalesce(self.connections).foreachPartition(self._set)

    def _set(self, rows: Iterator[Row]) -> None:
        with closing(self.connect(self.url)) as client:
            while chunk := list(islice(rows, _COMMANDS_PER_REQUEST)):
                pipeline = client.pipeline(transaction=False)
                for key, field_name, amount in chunk:
                    pipeline.hset(
                        key, field_name, int(amount) if amount.is_integer() else amount
                    )
                pipeline.execute()
