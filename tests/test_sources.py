"""Tests for province files, lookup tables, Kafka topics and shared folders."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest

from airtally.folders import (
    Folder,
    get_shared_root,
    temporary_folder,
    create_work_folder,
)
from airtally.operators.lookups import materialize_lookup
from airtally.operators.provinces import with_province
from airtally.session import configured
from airtally.sources.files import load_provinces, read_province_file
from airtally.sources.topics import KafkaTopic, from_kafka_records
from tests.support import to_sorted_rows, write_lines


def test_load_provinces_keeps_last_line_per_code_across_file_splits(spark, tmp_path):
    path = write_lines(
        tmp_path / "provinces.txt", [f"{n % 3} name{n}" for n in range(300)]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert read_province_file(spark, path).rdd.getNumPartitions() > 10
        lookup = load_provinces(spark, path)
    assert to_sorted_rows(lookup) == [
        ("0", "name297"),
        ("1", "name298"),
        ("2", "name299"),
    ]


def test_load_provinces_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "provinces.txt").write_bytes("100 北京\r\n250 江苏".encode("utf-8-sig"))
    lookup = load_provinces(spark, str(tmp_path / "provinces.txt"))
    assert to_sorted_rows(lookup) == [("100", "北京"), ("250", "江苏")]


@pytest.mark.parametrize("max_rows, is_broadcast", [(100, True), (99, False)])
def test_lookup_keeps_all_rows_and_is_broadcast_only_within_row_limit(
    spark, max_rows, is_broadcast
):
    lookup = spark.range(100).selectExpr(
        "string(id) AS province_code", "'p' || id AS province"
    )
    codes = spark.range(101).selectExpr("string(id) AS province_code")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = with_province(codes, materialize_lookup(lookup, max_rows))
        assert to_sorted_rows(joined) == sorted(
            [*to_sorted_rows(lookup), ("100", "未知")]
        )
    assert (
        "BroadcastHashJoin" in joined._jdf.queryExecution().toString()
    ) == is_broadcast


def test_kafka_records_are_converted_to_messages(spark):
    records = spark.sql(
        """SELECT 3 AS partition, 7L AS offset, timestamp '2024-03-01 12:00:00' AS timestamp,
        binary(NULL) AS key, binary('北京') AS value"""
    )
    assert to_sorted_rows(from_kafka_records(records)) == [
        (3, 7, datetime(2024, 3, 1, 12), None, "北京")
    ]


def test_kafka_starts_at_saved_offsets_and_defaults_to_earliest(spark):
    topic = KafkaTopic(
        "broker:9092", "topups", partitions=3, options={"minPartitions": "96"}
    )
    assert topic.reader_options()["startingOffsets"] == "earliest"
    saved_offsets = spark.sql(
        "VALUES (1, 42), (31, 5) AS saved(partition_id, next_offset)"
    )
    options = topic.skipping_to(saved_offsets).reader_options()
    assert json.loads(options["startingOffsets"]) == {
        "topups": {"0": -2, "1": 42, "2": -2}
    }
    assert options["minPartitions"] == "96"


def test_work_folders_are_unique_and_under_shared_root(spark):
    first = create_work_folder(spark, "test")
    second = create_work_folder(spark, "test")
    assert first != second
    assert first.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "test") as folder:
        folder.create()
        raise ZeroDivisionError
    assert not folder.exists()


def test_folder_move_fails_if_destination_exists(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    source = root.new_child("own")
    destination = root / "taken"
    source.create()
    destination.create()
    with pytest.raises(OSError, match="cannot move"):
        source.move_to(destination)
