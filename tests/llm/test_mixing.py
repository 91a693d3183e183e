"""Tests for per-source targets, sampling rates and source mixing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtally.llm.mixing import Mixture, mix_sources, compute_source_rates, with_copies
from airtally.llm.queries import source_mix
from airtally.session import configured
from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    edge_case_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def compute_source_targets(spark, sizes, mixture):
    docs = create_documents_df(
        spark, [(0, "w " * size, source) for source, size in sizes.items()]
    )
    return to_sorted_rows(
        compute_source_rates(docs, mixture).rows.select("source", "target")
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Splitting 900 words 3:1:2:3 puts "B" over its cap immediately, and "é" only after the
    # excess from "B" is redistributed.
    sizes = {"B": 10, "a": 240, "é": 110, None: 240}
    expected = [("B", 20.0), ("a", 180.0), ("é", 220.0), (None, 480.0)]
    assert_same_rows(
        compute_source_targets(spark, sizes, Mixture((3, 1, 2), 1.5, 2)), expected
    )


def test_unlisted_and_empty_sources_get_zero_target_and_surplus_budget_is_unused(spark):
    mixture = Mixture({"a": 1, "empty": 5, None: 1}, budget=10, max_repeats=3)
    targets = compute_source_targets(
        spark, {"a": 10, "empty": 0, "other": 50, None: 1}, mixture
    )
    assert targets == [("a", 30.0), ("empty", 0.0), ("other", 0.0), (None, 3.0)]


def test_weights_are_assigned_round_robin_across_partitions(spark):
    docs = spark.range(300).selectExpr(
        "id as doc_id", "'w' as text", "lpad(id, 3, '0') as source"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rates = compute_source_rates(docs, Mixture((3, 1, 2), budget=2)).rows
    assert [rate for _, rate in to_sorted_rows(rates.select("source", "rate"))] == [
        3,
        1,
        2,
    ] * 100


def test_mix_samples_documents_at_source_rate_without_python_udfs(spark):
    docs = spark.range(9000).selectExpr(
        "id as doc_id", "'a b' as text", "id < 3000 as source"
    )
    mixture = Mixture({"true": 4, "false": 1}, budget=1)
    mix = mix_sources(docs, mixture)
    assert not any(
        node in get_executed_plan(mix) for node in ("Python", "Arrow", "Exchange hash")
    )
    copy_counts = Counter(row.doc_id for row in mix.collect())
    assert {copy_counts[n] for n in range(3000)} == {2, 3}
    assert {copy_counts[n] for n in range(3000, 9000)} == {0, 1}
    assert sum(copy_counts[n] for n in range(3000)) == pytest.approx(7200, abs=110)
    assert sum(copy_counts[n] for n in range(3000, 9000)) == pytest.approx(
        1800, abs=140
    )

    planned_copies = with_copies(docs.repartition(5), mixture).filter("copies > 0")
    assert dict(planned_copies.select("doc_id", "copies").collect()) == copy_counts


def test_edge_case_rows_and_extra_columns_pass_through_unchanged(spark):
    docs = add_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    doubled = mix_sources(docs, Mixture((1,), budget=9, max_repeats=2), size=F.lit(1))
    assert (doubled.columns, to_sorted_rows(doubled)) == (
        docs.columns,
        to_sorted_rows(docs.union(docs)),
    )


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": -2}])
def test_rejects_empty_or_negative_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights)


def test_source_mix_approximates_targets_with_whole_copies(spark, large_sample_dir):
    mix = source_mix(spark, large_sample_dir)
    assert mix.filter("taken not in (0, size, 2 * size)").isEmpty()
    for _, target, sampled_size in (
        mix.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.15)
