"""Tests that sinks stay consistent across batch replays, failures and restarts."""

import shutil
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.sinks.batch_table import (
    BatchTable,
    list_compacted_folders,
    read_history_table,
)
from airtally.sinks.counter_store import COUNTER_SCHEMA, CounterStore
from airtally.sinks.keyed_table import (
    KeyedTable,
    sum_by_key,
    partition_by_period,
    upsert_by_key,
    list_superseded_folders,
)
from airtally.sinks.warehouse import Table
from tests.support import create_embedded_database, to_sorted_rows

SCHEMA = "day string, total bigint"
FEBRUARY, MARCH = "20240229", "20240301"


@pytest.fixture
def totals(spark):
    def create_totals_df(totals_by_day):
        values = ", ".join(
            f'("{day}", {total}L)' for day, total in totals_by_day.items()
        )
        return spark.sql(f"VALUES {values} AS totals(day, total)")

    return create_totals_df


@pytest.fixture
def open_table(spark, tmp_path):
    def open_keyed_table(merge=None, **options):
        folder = Folder(spark, str(tmp_path))
        partitioning = partition_by_period("day", "month")
        return KeyedTable(
            folder, SCHEMA, merge or sum_by_key("day"), partitioning, **options
        )

    return open_keyed_table


def inject_failure(df):
    return df.withColumn("total", F.raise_error("made-up failure").cast("bigint"))


def list_stored_slices(tmp_path):
    return sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("version=*/slice=*")
    )


def test_upsert_rewrites_only_affected_partitions(open_table, totals, tmp_path):
    table = open_table()
    table.upsert(totals({FEBRUARY: 1, MARCH: 2, "20240302": 4}), 0)
    table.upsert(totals({MARCH: 10}), 1)
    assert to_sorted_rows(table.read()) == [(FEBRUARY, 1), (MARCH, 12), ("20240302", 4)]
    assert to_sorted_rows(table.read(before_batch=1)) == [
        (FEBRUARY, 1),
        (MARCH, 2),
        ("20240302", 4),
    ]
    assert list_stored_slices(tmp_path)[2:] == ["version=1/slice=202403"]


def test_upsert_skips_replayed_batch_and_rejects_older_batch(open_table, totals):
    for batch_id in (0, 0, 1, 1):
        open_table().upsert(totals({MARCH: 1}), batch_id)
    assert to_sorted_rows(open_table().read()) == [(MARCH, 2)]
    with pytest.raises(ValueError, match="another checkpoint"):
        open_table().upsert(totals({MARCH: 1}), 0)


def test_failed_upsert_leaves_table_unchanged(open_table, totals):
    table = open_table()
    table.upsert(totals({MARCH: 1}), 0)
    with pytest.raises(PySparkException):
        table.upsert(inject_failure(totals({MARCH: 5})), 1)
    assert to_sorted_rows(table.read()) == [(MARCH, 1)]
    assert table.folder.children("_pending") == []
    table.upsert(totals({MARCH: 5}), 1)
    assert to_sorted_rows(table.read()) == [(MARCH, 6)]


def test_repair_upsert_does_not_advance_streaming_batch_id(open_table, totals):
    streaming_table = open_table()
    streaming_table.upsert(totals({MARCH: 1}), 0)
    open_table(upsert_by_key("day")).upsert(totals({MARCH: 100}))
    streaming_table.upsert(totals({MARCH: 1}), 0)
    streaming_table.upsert(totals({MARCH: 5}), 1)
    assert to_sorted_rows(streaming_table.read()) == [(MARCH, 105)]


def test_upsert_fails_on_concurrent_write(open_table, totals):
    def merge_with_concurrent_write(existing, updates):
        open_table(upsert_by_key("day")).upsert(totals({MARCH: 100}))
        return sum_by_key("day")(existing, updates)

    with pytest.raises(RuntimeError, match="another writer"):
        open_table(merge_with_concurrent_write).upsert(totals({MARCH: 1}), 0)
    open_table().upsert(totals({MARCH: 1}), 0)
    assert to_sorted_rows(open_table().read()) == [(MARCH, 101)]


def test_upsert_file_system_call_count_is_constant_across_restarts(
    open_table, totals, monkeypatch
):
    open_table().upsert(totals({MARCH: 1}), 0)
    calls, listed_folders = [], []
    file_system = Folder._file_system
    children = Folder.children
    monkeypatch.setattr(
        Folder,
        "_file_system",
        lambda folder: calls.append(folder) or file_system(folder),
    )
    monkeypatch.setattr(
        Folder,
        "children",
        lambda folder, *args: listed_folders.append(folder) or children(folder, *args),
    )
    call_counts = []
    for batch_id in range(1, 8):
        open_table().upsert(totals({MARCH: 1}), batch_id)
        call_counts.append(len(calls))
        calls.clear()
    assert len(set(call_counts)) == 1
    assert open_table().folder not in listed_folders


@pytest.mark.parametrize("note", [b"0", b"", None])
def test_finds_latest_version_when_pointer_is_stale_empty_or_missing(
    open_table, totals, tmp_path, note
):
    table = open_table()
    for batch_id in range(3):
        table.upsert(totals({MARCH: 1}), batch_id)
    if note is None:
        shutil.rmtree(tmp_path / "version=0")
        (tmp_path / "_latest").unlink()
    else:
        (table.folder / "_latest").write_bytes(note, update=True)
    assert to_sorted_rows(open_table().read()) == [(MARCH, 3)]


def test_upsert_can_delete_last_row_of_partition(open_table, totals):
    table = open_table(
        lambda existing, updates: sum_by_key("day")(existing, updates).filter(
            "total > 0"
        )
    )
    table.upsert(totals({FEBRUARY: 1, MARCH: 1}), 0)
    table.upsert(totals({MARCH: -1}), 1)
    assert to_sorted_rows(table.read()) == [(FEBRUARY, 1)]


def test_run_expires_only_its_own_superseded_partitions(open_table, totals, tmp_path):
    open_table().upsert(totals({MARCH: 1}), 0)
    table = open_table(keep_versions=1)
    table.upsert(totals({FEBRUARY: 1, MARCH: 1}), 1)
    for batch_id in (2, 3, 4):
        table.upsert(totals({MARCH: 1}), batch_id)
    assert list_stored_slices(tmp_path) == [
        "version=0/slice=202403",
        "version=1/slice=202402",
        "version=3/slice=202403",
        "version=4/slice=202403",
    ]
    (superseded_folder,) = list_superseded_folders(table.folder)
    assert superseded_folder.name == "version=0"
    shutil.rmtree(superseded_folder.path)
    assert to_sorted_rows(table.read()) == [(FEBRUARY, 1), (MARCH, 5)]
    assert to_sorted_rows(table.read(before_batch=4)) == [(FEBRUARY, 1), (MARCH, 4)]


def test_batch_table_append_is_atomic_and_idempotent(spark, totals, tmp_path):
    table = BatchTable(Folder(spark, str(tmp_path / "history")), SCHEMA)
    assert to_sorted_rows(table.read()) == []
    with pytest.raises(PySparkException):
        table.append(inject_failure(totals({MARCH: 1})), 0)
    for batch_id in (0, 0, 1, 123_456):
        table.append(totals({MARCH: 7}), batch_id)
    assert to_sorted_rows(table.read()) == [
        (MARCH, 7, 0),
        (MARCH, 7, 1),
        (MARCH, 7, 123_456),
    ]
    assert to_sorted_rows(table.read_batch(1)) == [(MARCH, 7, 1)]


def test_batch_table_compacts_completed_blocks(spark, totals, tmp_path):
    folder = Folder(spark, str(tmp_path))
    BatchTable(folder, SCHEMA, batches_per_block=2).append(totals({MARCH: 0}), 0)
    table = BatchTable(folder, SCHEMA, batches_per_block=2)
    for batch_id in (1, 2, 2, 3, 4):
        table.append(totals({MARCH: batch_id}), batch_id)
    expected = [(MARCH, batch_id, batch_id) for batch_id in range(5)]
    assert to_sorted_rows(table.read()) == expected
    assert [path.name for path in tmp_path.glob("block=0/*")] == ["batch_id=0"]

    assert [block.name for block in list_compacted_folders(folder)] == [
        "block=0",
        "block=1",
    ]
    for block in list_compacted_folders(folder):
        shutil.rmtree(block.path)
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(read_history_table(folder))
        == expected
    )
    assert len(table.read().inputFiles()) == 3


@pytest.fixture(params=["parquet", "jdbc"])
def any_warehouse(request, spark, warehouse):
    return warehouse if request.param == "parquet" else create_embedded_database(spark)


def test_replace_preserves_rows_with_other_keys(any_warehouse, totals):
    report = Table("report", SCHEMA, replace_by=("day",))
    any_warehouse.replace(report, totals({"00000001": 1, "it's 北京": 2}))
    any_warehouse.replace(report, totals({"it's 北京": 3, MARCH: 4}))
    assert to_sorted_rows(any_warehouse.read(report)) == [
        ("00000001", 1),
        (MARCH, 4),
        ("it's 北京", 3),
    ]


def test_append_preserves_existing_rows(any_warehouse, totals):
    history = Table("history", SCHEMA)
    for _ in range(2):
        any_warehouse.append(history, totals({MARCH: 1}))
    assert to_sorted_rows(any_warehouse.read(history)) == [(MARCH, 1), (MARCH, 1)]
    with pytest.raises(ValueError, match="appended"):
        any_warehouse.replace(history, totals({MARCH: 1}))


def test_failed_database_load_is_rolled_back(spark, totals):
    database = create_embedded_database(spark)
    report = Table("report", SCHEMA, replace_by=("day",))
    database.replace(
        report, totals({MARCH: 1}).withColumn("total", F.col("total").cast("int"))
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.replace(report, totals({MARCH: 2**40}))
    assert to_sorted_rows(database.read(report)) == [(MARCH, 1)]
    tables = spark.read.jdbc(database.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert to_sorted_rows(tables.select("TABLENAME")) == [("REPORT",)]


def test_database_key_index_is_created_once(spark, totals):
    database = create_embedded_database(spark)
    for instance in (database, replace(database)):
        instance.replace(
            Table("report", SCHEMA, replace_by=("day",)), totals({MARCH: 1})
        )
    index_query = (
        "(SELECT CONGLOMERATENAME FROM SYS.SYSCONGLOMERATES WHERE ISINDEX) AS named"
    )
    assert (
        to_sorted_rows(spark.read.jdbc(database.url, index_query)).count(
            ("REPORT_KEY",)
        )
        == 1
    )


def test_redis_hashes_mirror_counter_store_and_ignore_replayed_batch(
    spark, hashes, tmp_path
):
    def create_counters_df(**fields):
        return spark.createDataFrame(
            [(MARCH, *field) for field in fields.items()], COUNTER_SCHEMA
        )

    store = CounterStore(Folder(spark, str(tmp_path / "counters")), hashes)
    store.open_with(create_counters_df(total=10.0, success=9.0))
    for _ in range(2):
        store.add(create_counters_df(total=2.0, money=0.5), batch_id=0)
    stored = hashes.connect(hashes.url).hgetall(MARCH)
    assert stored == {"total": "12", "success": "9", "money": "0.5"}


def test_redis_overwrite_handles_counters_spanning_multiple_requests(spark, hashes):
    columns = (
        "'key' AS counter_key",
        "string(id) AS counter_field",
        "double(id) AS amount",
    )
    hashes.overwrite(spark.range(2500, numPartitions=1).selectExpr(*columns))
    assert hashes.connect(hashes.url).hgetall("key") == {
        str(n): str(n) for n in range(2500)
    }
