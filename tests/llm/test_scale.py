"""Test that operators handle skewed keys and tables that are too large to broadcast."""

import pytest

from airtally.llm import queries, tables
from airtally.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from airtally.llm.main_text import with_main_text
from airtally.llm.mixing import mix_sources
from airtally.llm.simhash import near_duplicates
from airtally.llm.tasks import BATCH_BYTES, make_batch_udf
from airtally.plans.estimates import failure_risk_model
from airtally.session import configured
from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    edge_case_rows,
    run_sql,
    add_conflicting_columns,
)
from tests.support import to_sorted_rows

# Lower the thresholds so that Spark plans a few thousand rows as it would billions.
SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    with configured(spark, SMALL_PARTITION_CONF):
        yield


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        near_duplicates,
        with_main_text,
        lambda docs_df: mix_sources(docs_df, queries.TRAINING_MIXTURE),
    ],
)
def test_skewed_key_is_split_across_tasks(spark, no_broadcasts, operator):
    keys_df = spark.range(3000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as name"
    )
    skewed_df = keys_df.selectExpr(
        "id as doc_id",
        "string(name) as source",
        "concat('text ', name) as text",
        "concat('http://h', name) as url",
        "sha(string(id)) as html",
    )
    plan = get_executed_plan(operator(skewed_df))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_warc_round_trip_matches_sql_without_broadcasts(
    spark, no_broadcasts, odd_corpus
):
    expected = to_sorted_rows(run_sql(queries.WARC_RECORDS_SQL, odd_corpus))
    assert to_sorted_rows(queries.warc_round_trip(spark, odd_corpus)) == expected


def test_bitmap_prefilter_reduces_shuffle_without_losing_rows(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(tables, "_SIEVE_BITMAPS", 2)
    probe_df = spark.range(20_000).selectExpr(
        "id", "if(id = 1, null, string(id)) as key"
    )
    table = tables.store(probe_df.filter("id % 10 = 0").select("key"))
    candidates_df, _ = table._sieved(probe_df, "key")
    assert 2000 < candidates_df.count() < 3000
    assert to_sorted_rows(table.joined_to(probe_df, "key").drop("key")) == list(
        zip(range(0, 20_000, 10))
    )
    assert to_sorted_rows(table.removed_from(probe_df, "key")) == [
        (n,) for n in range(20_000) if n % 10
    ]


def test_exact_dedup_result_is_unchanged_without_broadcasts(spark, request):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*edge_case_rows(), (40, "ONE", "web")])
    )
    expected = to_sorted_rows(drop_exact_duplicates(docs_df))
    request.getfixturevalue("no_broadcasts")
    deduped_df = drop_exact_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns and to_sorted_rows(deduped_df) == expected
    )
    assert len(expected) == docs_df.count() - 3


def test_broadcast_decision_uses_uncompressed_size(spark):
    one_row_df = spark.range(1, numPartitions=1)
    small, large = (
        tables.store(one_row_df.selectExpr(f"space({n}) as s")) for n in (9, 20_000_000)
    )
    assert large.folder.size() < tables.MAX_BROADCAST_BYTES
    assert small.for_join() is not small.rows and large.for_join() is large.rows


def test_udf_batch_size_is_bounded_regardless_of_session_config(spark):
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        batch_size_udf = make_batch_udf(
            lambda batch: [batch.nbytes] * len(batch), "long"
        )
        texts_df = spark.range(200, numPartitions=1).selectExpr(
            "space(100000 + id) as text"
        )
        sizes = [size for (size,) in texts_df.select(batch_size_udf("text")).collect()]
    assert len(sizes) == 200 and max(sizes) <= 2 * BATCH_BYTES


def test_fitted_models_remain_serializable_after_measuring_table_size(spark, odd_dir):
    assert tables.store(spark.range(1)).is_small
    assert failure_risk_model(spark, odd_dir).collect()
