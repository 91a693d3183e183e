"""Test SimHash fingerprints, edges and connected components against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash

from airtally.folders import Folder
from airtally.llm.components import connected_components
from airtally.llm.queries import simhash_components
from airtally.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicates,
    simhash,
)
from airtally.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    get_inner_join_strategies,
    prose,
    texts_by_id,
    add_conflicting_columns,
)
from tests.support import to_sorted_rows


def reference_fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[n : n + shingle_size]), seed=42).intdigest()
        for n in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component."""
    bits = np.unpackbits(np.array(fingerprints, np.uint64).view(np.uint8)).reshape(
        -1, 64
    )
    adjacency = np.array([(bits != row).sum(axis=1) <= max_distance for row in bits])
    roots = np.arange(len(bits))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(bits)).min(axis=1), roots
    ):
        roots = new_roots
    return roots.tolist()


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, length):
    texts = [*EDGE_CASE_TEXTS, "four words tie often", prose(1), prose(2, 70_000)]
    fingerprints_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", simhash("text", length)
    )
    assert [value % 2**64 for _, value in to_sorted_rows(fingerprints_df)] == [
        reference_fingerprint(text, length) for text in texts
    ]


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(3, 256), (3, 20), (4, 60), (0, 256)]
)
def test_clustering_is_exact_with_oversized_buckets(
    spark, tmp_path, max_distance, bucket_size
):
    rng, values = random.Random(2), set()
    for bits, count in [(range(64), 3)] * 150 + [
        (range(24), 150),
        (range(20, 64), 150),
    ]:
        centre = rng.getrandbits(64)
        for _ in range(count):
            flipped_bits = rng.sample(bits, rng.randint(1, 3 if count == 3 else 6))
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed = sorted(value - 2**64 * (value >> 63) for value in values)
    roots = reference_components([value % 2**64 for value in signed], max_distance)
    expected = [(signed[n], signed[root]) for n, root in enumerate(roots) if root != n]
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long").coalesce(2)
    scratch_dir = Folder(spark, str(tmp_path))
    components_df = cluster_fingerprints(
        fingerprints_df, max_distance, bucket_size, scratch_dir
    )
    assert to_sorted_rows(components_df) == expected


def test_probe_to_bucket_joins_use_sort_merge_at_every_index_level(spark, link_plans):
    texts = [f"{prose(1, 600)} {prose(seed, 9)}" for seed in range(60)]
    roots = reference_components([reference_fingerprint(text) for text in texts], 3)
    verdicts_df = near_duplicates(
        create_documents_df(spark, enumerate(texts)), bucket_size=3
    )
    assert to_sorted_rows(verdicts_df.select("doc_id", "component_id")) == list(
        enumerate(roots)
    )
    (plan,) = link_plans
    assert "Union" in plan
    assert get_inner_join_strategies(plan) == {"SortMergeJoin"}


def test_large_near_duplicate_tables_are_not_broadcast(spark, large_table_plans):
    texts = [f"{prose(1, 600)} {prose(seed % 40, 9)}" for seed in range(60)]
    roots = reference_components([reference_fingerprint(text) for text in texts], 3)
    verdicts_df = near_duplicates(
        create_documents_df(spark, enumerate(texts)), bucket_size=3
    )
    assert to_sorted_rows(verdicts_df.select("doc_id", "component_id")) == list(
        enumerate(roots)
    )
    plans = [*large_table_plans, get_executed_plan(verdicts_df)]
    assert any("LeftSemi" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_large_edge_tables_are_not_broadcast(spark, tmp_path, large_table_plans):
    nodes_df = spark.range(1, 30, numPartitions=3)
    adjacency_df = nodes_df.selectExpr("id as node", "array(id - 1) as neighbours")
    components_df = connected_components(
        adjacency_df, Folder(spark, str(tmp_path))
    ).rows
    assert to_sorted_rows(components_df) == [(n, 0) for n in range(1, 30)]
    assert any("Join" in plan for plan in large_table_plans)
    assert not any("Broadcast" in plan for plan in large_table_plans)


@pytest.mark.parametrize("groups, broadcast", [(100, True), (30_000, False)])
def test_duplicate_group_table_is_broadcast_only_when_small(spark, groups, broadcast):
    ids_df = spark.range(2 * groups, numPartitions=2)
    verdicts_df = near_duplicates(
        ids_df.selectExpr("id as doc_id", f"string(id % {groups}) as text")
    )
    result_df = verdicts_df.select("doc_id", "component_id", "kept")
    assert to_sorted_rows(result_df) == [
        (n, n % groups, n < groups) for n in range(2 * groups)
    ]
    assert ("Broadcast" in get_executed_plan(result_df)) == broadcast


def test_components_are_found_across_partitions(spark, tmp_path):
    nodes = random.Random(3).sample(range(-60, 60), 120)
    chain, star = nodes[:80], nodes[80:]
    adjacency = [(a, [b]) for a, b in zip(chain, chain[1:])] + [(star[0], star[1:])]
    adjacency_df = spark.createDataFrame(
        adjacency, "node long, neighbours array<long>"
    ).repartition(3)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, no_aqe_conf):
        components_df = connected_components(
            adjacency_df, Folder(spark, str(tmp_path))
        ).rows
    expected = [
        (n, min(members))
        for members in (chain, star)
        for n in members
        if n != min(members)
    ]
    assert to_sorted_rows(components_df) == sorted(expected)


def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = prose(1, 5000)
    expected = [
        (1, long_text),
        (4, None),
        (5, prose(2)),
        (5, prose(3)),
        (None, prose(4)),
    ]
    duplicates = [
        (2, f"{long_text} more"),
        (None, long_text.upper()),
        (6, " "),
        (5, prose(2)),
        (None, prose(4)),
    ]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, duplicates + expected))
    )
    assert to_sorted_rows(deduped_df) == to_sorted_rows(
        add_conflicting_columns(create_documents_df(spark, expected))
    )


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    ids, texts = zip(*sorted(texts_by_id(sample_dir).items()))
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_components(fingerprints, 3)
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[r], r == n) for n, r in enumerate(roots)
    ]
    assert to_sorted_rows(simhash_components(spark, sample_dir)) == expected
