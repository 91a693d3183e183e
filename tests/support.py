"""Test helpers for building synthetic log lines, topics and datasets, and for comparing rows."""

import json
import math
import os
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Self

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from airtally.folders import Folder, OwnedFolder
from airtally.sinks.jdbc import JdbcWarehouse
from airtally.sources.topics import FolderTopic
from airtally.streaming.job import StreamSettings

NOON = datetime(2024, 3, 1, 12)
PROVINCE_LINES = ["100 北京", "250 江苏"]
INJECTED_FAILURE_MESSAGE = "made-up stop"

_COLUMNS = {
    "service_log": {
        "gateway": pa.string(),
        "log_day": pa.date32(),
        "line": pa.string(),
    },
    "topup_topic": {
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "sent_at": pa.timestamp("us"),
        "msg_key": pa.string(),
        "payload": pa.string(),
    },
    "province_lines": {"line_no": pa.int64(), "line": pa.string()},
    "saved_offsets": {
        "group_name": pa.string(),
        "partition_id": pa.int64(),
        "next_offset": pa.int64(),
    },
    "opening_counters": {
        "counter_key": pa.string(),
        "counter_field": pa.string(),
        "amount": pa.float64(),
    },
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after noon on 1 March 2024."""
    return NOON + timedelta(minutes=minutes)


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the gateway log format, ``yyyyMMddHHmmssSSS``."""
    return (
        f"{timestamp.year:04}{timestamp:%m%d%H%M%S}{timestamp.microsecond // 1000:03}"
    )


def line(**fields: object) -> str:
    """Build a JSON log line, omitting fields that are None."""
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return json.dumps(non_null_fields, ensure_ascii=False)


def request(
    start: datetime = NOON, order: object = 1, ok: bool = True, **fields: object
) -> str:
    """Build a valid request log line, with optional field overrides."""
    defaults = {
        "serviceName": "sendRechargeReq",
        "bussinessRst": "0000" if ok else "1999",
        "chargefee": "1000",
        "requestId": f"{format_timestamp(start)}{order}",
        "provinceCode": "100",
    }
    return line(**defaults | fields)


def notice(
    start: datetime = NOON,
    order: object = 1,
    ok: bool = True,
    ms: int = 1500,
    **fields: object,
) -> str:
    """Build a valid notification received ``ms`` after ``start``, with optional field overrides."""
    end = format_timestamp(start + timedelta(milliseconds=ms))
    defaults = {"serviceName": "reChargeNotifyReq", "receiveNotifyTime": end}
    return request(start, order, ok, **defaults | fields)


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(pa.table({"line": pa.array(list(lines), pa.string())}))


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path)


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    columns = _COLUMNS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_dataset(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for table_name in _COLUMNS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a dataset's tables."""
    with duckdb.connect() as connection:
        for table_name in _COLUMNS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def create_embedded_database(spark: SparkSession) -> JdbcWarehouse:
    """Create an empty in-memory Derby database in Spark's JVM, without opening a port."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return JdbcWarehouse(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


class FileBackedRedis:
    """Fake Redis client that stores each hash as a directory so all Spark workers can access it."""

    def __init__(self, url: str) -> None:
        self._root = Path(url)
        self._queued: list[tuple] = []

    def pipeline(self, transaction: bool) -> Self:
        return self

    def hset(self, key: str, field: str, value: float) -> None:
        self._queued.append((key, field, value))

    def execute(self) -> None:
        while self._queued:
            key, field, value = self._queued.pop(0)
            write_lines(self._root / key / field, [repr(value)])

    def hgetall(self, key: str) -> dict[str, str]:
        return {
            path.name: path.read_text().strip() for path in (self._root / key).iterdir()
        }

    def close(self) -> None:
        assert not self._queued


class TopicProducer:
    """Test producer for a file-backed topic. ``send`` writes all messages to partition 0."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self._folder = folder
        self._next_offset = 0
        self.topic = FolderTopic(str(folder))

    def send(self, *payloads: str | None, sent_at: datetime = NOON) -> None:
        offset_payloads = enumerate(payloads, self._next_offset)
        self.send_rows(
            [(0, offset, sent_at, None, payload) for offset, payload in offset_payloads]
        )

    def send_rows(self, messages: Sequence[tuple]) -> None:
        staging_path = self._folder / f".{self._next_offset}"
        write_table(staging_path, "topup_topic", messages)
        staging_path.rename(self._folder / f"{self._next_offset}.parquet")
        self._next_offset += len(messages)


def delete_checkpoint_commit(settings: StreamSettings, batch_id: int) -> None:
    """Simulate a crash after a batch's outputs are written but before its checkpoint commit."""
    commits_dir = Path(settings.output, "_checkpoint", "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def fail_each_write_once(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the first attempt to publish each folder with ``INJECTED_FAILURE_MESSAGE``."""
    original_move_to = OwnedFolder.move_to
    failed_paths = set()

    def move_to(folder: OwnedFolder, target: Folder) -> OwnedFolder:
        if target.path not in failed_paths:
            failed_paths.add(target.path)
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original_move_to(folder, target)

    monkeypatch.setattr(OwnedFolder, "move_to", move_to)


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls last."""
    if isinstance(table, pa.Table):
        rows = [tuple(row.values()) for row in table.to_pylist()]
    else:
        rows = [tuple(row) for row in table.collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that sorted rows match, tolerating float differences caused by summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
    return a == b
